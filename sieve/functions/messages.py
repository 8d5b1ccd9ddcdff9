"""Column expressions for raw SMS lines.

A delivered line is tab-separated: ``phone_id, create_time, app_name,
main_call_no, msg``. Trailing tabs are dropped before splitting (so empty
trailing fields never count), fields after the fifth are ignored, and the
fingerprint of a message is the SHA-1 of fields 0, 1, 3 and 4 joined without
a separator. ``app_name`` is deliberately not part of the fingerprint: the
same message re-sent under another sender name is still the same message.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("phone_id", "create_time", "app_name", "main_call_no", "msg")
# Positions of the fields that make up the fingerprint, in hashing order.
KEY_FIELD_POSITIONS = (0, 1, 3, 4)

# "Blank": empty or only Unicode whitespace (U+3000 included). (?U) makes
# \s follow the Unicode White_Space property in Java regular expressions.
BLANK_REGEX = r"(?U)^\s*\z"

# create_time accepted as an epoch-second value: optional sign and digits,
# within [0, 253402300799] (up to 9999-12-31 23:59:59 UTC).
# \z is the very end; $ would also match before a final line break.
EPOCH_TEXT_REGEX = r"^[+-]?[0-9]+\z"
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400

REASON_TOO_FEW = "too_few_fields"
REASON_BLANK = "blank_key"


def split_line(line: Column) -> Column:
    """Array of fields: trailing tabs dropped, then split on every tab.

    ``rtrim`` with a tab works on the stored UTF-8 bytes; a regular
    expression would decode every line first.
    """
    return F.split(F.rtrim(line, F.lit("\t")), "\t", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` of a split line, or null when the line is too short."""
    return F.get(fields, i)


def key_text(fields: Column, separator: str = "") -> Column:
    """The text a fingerprint hashes: fields 0, 1, 3, 4 joined.

    With the default empty separator ('1','23') and ('12','3') collide; that
    keeps keys compatible with ledgers written before. A separator avoids it.
    """
    parts = [field(fields, i) for i in KEY_FIELD_POSITIONS]
    if separator:
        return F.concat_ws(separator, *parts)
    return F.concat(*parts)


def is_blank(text: Column) -> Column:
    """Most texts start with a visible ASCII character, which settles it without
    decoding them for the regular expression."""
    return F.when(F.ascii(text).between(33, 126), F.lit(False)).otherwise(text.rlike(BLANK_REGEX))


def fingerprint(fields: Column, separator: str = "") -> Column:
    """Lower-case hex SHA-1 of the UTF-8 key text (strings are stored as
    UTF-8, so the cast to binary is the encoding); null when it is blank.

    Null also for lines with fewer than five fields.
    """
    text = key_text(fields, separator)
    return F.when((F.size(fields) >= 5) & ~is_blank(text), F.sha1(text.cast("binary")))


def file_no(file_name: Column) -> Column:
    """A delivered file's number: its name up to (not including) the first dot."""
    return F.substring_index(file_name, ".", 1)


def epoch_seconds(create_time: Column) -> Column:
    """create_time as epoch seconds when usable, else null.

    Surrounding spaces are removed; the rest must be an optional sign and
    digits with a value in [0, MAX_EPOCH_SECONDS]. Longer digit strings fail
    the cast and count as unusable, as do dates, decimals and scientific text.
    """
    text = F.trim(create_time)
    value = F.when(text.rlike(EPOCH_TEXT_REGEX), text.try_cast("bigint"))
    return F.when((value >= 0) & (value <= MAX_EPOCH_SECONDS), value)


def utc_time_text(seconds: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of epoch seconds in UTC.

    Computed with integer arithmetic so the result never depends on the
    session time zone.
    """
    days = F.floor(seconds / SECONDS_PER_DAY)
    second_of_day = seconds - days * SECONDS_PER_DAY
    return F.when(seconds.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    ))


def event_time(create_time: Column, zone: str = "UTC") -> Column:
    """Formatted message time in ``zone``; null when create_time is unusable."""
    utc = utc_time_text(epoch_seconds(create_time))
    if zone.upper() == "UTC":
        return utc
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.to_timestamp_ntz(utc))
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


def partition_date(event_time_text: Column) -> Column:
    """The message table's ``thedate``: the event time's date or 'unknown'."""
    return F.coalesce(F.substring(event_time_text, 1, 10), F.lit("unknown"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn``.

    Catalyst inlines aliases into every reference when it merges projections
    or pushes filters down, so a split used by several expressions would be
    recomputed for each. A one-element ``transform`` binds it to a lambda
    variable instead.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def _reason(fields: Column) -> Column:
    return (F.when(F.size(fields) < 5, F.lit(REASON_TOO_FEW))
            .when(is_blank(key_text(fields)), F.lit(REASON_BLANK)))


def _is_plain(line: Column) -> Column:
    """True for most valid lines: a visible ASCII character first, so that the key
    isn't blank, and four tabs or more, none at the end."""
    return (F.ascii(line).between(33, 126) & ~F.endswith(line, F.lit("\t"))
            & (F.substring_index(line, "\t", 4) != line))


def malformed_reason(line: Column) -> Column:
    """Why a raw line cannot be fingerprinted; null when it can.

    Only lines that aren't plain are split to find out.
    """
    return F.when(~F.coalesce(_is_plain(line), F.lit(False)), let(split_line(line), _reason))


def row_key(line: Column) -> Column:
    """``fingerprint`` of a raw line, splitting it once."""
    return let(split_line(line), lambda fields: fingerprint(fields))


def _key_info(fields: Column) -> Column:
    return F.struct(fingerprint(fields).alias("row_key"), _reason(fields).alias("reason"))


def key_info(line: Column) -> Column:
    """struct(row_key, reason) of a raw line, splitting it once."""
    return let(split_line(line), _key_info)


def _named_fields(fields: Column) -> list[Column]:
    return [F.when(F.size(fields) >= 5, field(fields, i)).alias(name) for i, name in enumerate(FIELDS)]


def _parsed(fields: Column) -> Column:
    return F.struct(*_named_fields(fields), _reason(fields).isNotNull().alias("malformed"))


def parsed(line: Column) -> Column:
    """struct of the five fields (null when too few) and ``malformed``."""
    return let(split_line(line), _parsed)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the five message fields (null when the line has too few fields)."""
    return (lines.withColumn("_p", let(split_line(F.col(line_col)), lambda fields: F.struct(*_named_fields(fields))))
            .select(*lines.columns, *[F.col("_p")[name].alias(name) for name in FIELDS]))


def parse_messages(lines: DataFrame) -> DataFrame:
    """Split raw lines into the five fields and flag malformed lines."""
    return (lines.select("file_name", "line", parsed(F.col("line")).alias("_p"))
            .select("file_name", "line", "_p.*"))


def fingerprint_messages(lines: DataFrame) -> DataFrame:
    """row_key per line with at least five fields (null for a blank key)."""
    return (lines.select("file_name", "line", key_info(F.col("line")).alias("_i"))
            .where(F.col("_i.reason").isNull() | (F.col("_i.reason") == REASON_BLANK))
            .select("file_name", "line", F.col("_i.row_key").alias("row_key")))


def derive_file_no(lines: DataFrame) -> DataFrame:
    """One row per distinct file name with its file number."""
    return (lines.select("file_name").distinct()
            .select("file_name", file_no(F.col("file_name")).alias("file_no")))


def format_event_time(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Formatted event time and partition date per distinct usable-shape line."""
    staged = (lines.select("line").distinct()
              .withColumn("_f", split_line(F.col("line"))).where(F.size("_f") >= 5)
              .select("line", field(F.col("_f"), 1).alias("create_time")))
    staged = staged.withColumn("event_time", event_time(F.col("create_time"), zone))
    return staged.select("line", "create_time", "event_time",
                         partition_date(F.col("event_time")).alias("thedate"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be fingerprinted, each with its reason."""
    return (lines.select("file_name", "line", "arrived_at",
                         malformed_reason(F.col("line")).alias("reason"))
            .where(F.col("reason").isNotNull()))
