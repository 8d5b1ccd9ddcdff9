"""Versioned, sparse keyed data ("cells") as long-format DataFrames.

A cell is ``(row_key, family, qualifier, version) -> value``; the triple
``(row_key, family, qualifier)`` is a *coordinate*. A raw cell table is a log
of writes with a ``write_seq`` that orders them.

Stored cells are what a reader sees:

* an empty family reads as ``default``;
* writes with a null value are ignored;
* for one coordinate and version the highest ``write_seq`` wins (identical
  rows are copies and count once; a tie on ``write_seq`` goes to the
  greatest value, so the result is deterministic).

Newest-version reads use one partially aggregated ``max`` over
``struct(version, write_seq, value)`` per coordinate: resolving rewrites and
picking the newest version happen in the same aggregation. Entities (one
attribute map per row and version) are built after one shuffle by
``(row_key, version)``, so both the per-qualifier resolution and the map
building run in that stage. Filters on keys, families, qualifiers and
versions are applied to the raw table first, so they reach the Parquet scan.

Mutations take DataFrames and return a new cells DataFrame; writing it to a
new location is the caller's choice (see ``write_cells``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FAMILY = "default"
MAX_VERSIONS = 100          # versions kept per cell by default
DEFAULT_PAGE_SIZE = 100     # search hits per page when size is 0
COORD = ("row_key", "family", "qualifier")
CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")


# --------------------------------------------------------------------------
# Normalisation


def family_col(family: Column | None = None) -> Column:
    """The family as read: empty means 'default'."""
    family = F.col("family") if family is None else family
    return F.when(family == "", F.lit(DEFAULT_FAMILY)).otherwise(family)


def family_is(name: str) -> Column:
    """Raw-table predicate for one family (empty family counts as default)."""
    if name == DEFAULT_FAMILY:
        return F.col("family").isin(DEFAULT_FAMILY, "")
    return F.col("family") == name


def readable_writes(cells: DataFrame) -> DataFrame:
    """Writes that readers consider: non-null value, family normalised."""
    return (cells.where(F.col("value").isNotNull())
            .withColumn("family", family_col()))


def _pick(*fields: str) -> Column:
    return F.max(F.struct(*fields))


def stored_cells(cells: DataFrame) -> DataFrame:
    """One row per coordinate and version: the value that a reader sees."""
    return (readable_writes(cells)
            .groupBy(*COORD, "version")
            .agg(_pick("write_seq", "value").alias("w"))
            .select(*COORD, "version", F.col("w.value").alias("value")))


def newest_cells(cells: DataFrame) -> DataFrame:
    """One row per coordinate: its greatest version and that version's value."""
    return (readable_writes(cells)
            .groupBy(*COORD)
            .agg(_pick("version", "write_seq", "value").alias("w"))
            .select(*COORD, F.col("w.version").alias("version"), F.col("w.value").alias("value")))


# --------------------------------------------------------------------------
# Scans


def scan_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every cell."""
    return newest_cells(cells)


def select_cell_columns(cells: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Newest version of the listed ``family:qualifier`` columns only."""
    cond = F.lit(False)
    for spec in columns:
        fam, _, qual = spec.partition(":")
        cond = cond | (family_is(fam or DEFAULT_FAMILY) & (F.col("qualifier") == qual))
    return newest_cells(cells.where(cond))


def row_range(start: str | None, stop: str | None) -> Column:
    """[start, stop) on row_key in byte order; an empty bound is open."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= start)
    if stop:
        cond = cond & (F.col("row_key") < stop)
    return cond


def scan_row_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Newest version of every cell whose row key is in [start, stop)."""
    return newest_cells(cells.where(row_range(start, stop)))


def scan_at_version(cells: DataFrame, version: int) -> DataFrame:
    """Stored cells written at exactly ``version`` (not an as-of read)."""
    return stored_cells(cells.where(F.col("version") == F.lit(version)))


def scan_version_range(cells: DataFrame, min_version: int, max_version: int) -> DataFrame:
    """Newest cell among versions in [min, max); min 0 gives an as-of read."""
    return newest_cells(cells.where((F.col("version") >= F.lit(min_version))
                                    & (F.col("version") < F.lit(max_version))))


def get_latest_column(cells: DataFrame, keys: DataFrame, family: str | None, qualifier: str | None,
                      key_col: str = "phone_id") -> DataFrame:
    """For every key with a stored cell at family:qualifier, its newest
    version and value. Keys without one give no row.

    When family or qualifier is empty, every column of every family is
    returned instead (one row per key and coordinate, with family and
    qualifier columns).
    """
    wanted = keys.select(F.col(key_col).alias("row_key")).distinct()
    if not family or not qualifier:
        return (newest_cells(cells.join(wanted, "row_key", "left_semi"))
                .withColumnRenamed("row_key", key_col))
    newest = newest_cells(cells.where(family_is(family) & (F.col("qualifier") == qualifier)))
    return (newest.join(wanted, "row_key", "left_semi")
            .select(F.col("row_key").alias(key_col), "version", "value"))


def keys_exist(cells: DataFrame, keys: DataFrame, key_col: str = "phone_id") -> DataFrame:
    """For every key row, whether any stored cell has exactly that row key."""
    stored_keys = (cells.where(F.col("value").isNotNull())
                   .select("row_key").distinct()
                   .select(F.col("row_key").alias("_k"), F.lit(True).alias("_hit")))
    return (keys.join(stored_keys, F.col(key_col) == F.col("_k"), "left")
            .select(key_col, F.coalesce(F.col("_hit"), F.lit(False)).alias("has_cells")))


# --------------------------------------------------------------------------
# Entities: one attribute map per row key and version


def entities(cells: DataFrame) -> DataFrame:
    """Attribute maps per (row_key, version) over all families.

    Values at other versions are not carried forward. When two families hold
    the same qualifier, the greatest family name wins (resolved before the
    map is built, so map keys never repeat).
    """
    per_qualifier = (readable_writes(cells)
                     .repartition("row_key", "version")
                     .groupBy("row_key", "version", "qualifier")
                     .agg(_pick("family", "write_seq", "value").alias("w")))
    return (per_qualifier
            .groupBy("row_key", "version")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct("qualifier", F.col("w.value").alias("value"))))).alias("row_data")))


def cells_to_entities(cells: DataFrame) -> DataFrame:
    return entities(cells)


def get_row_history(cells: DataFrame, row_key: str, family: str = DEFAULT_FAMILY) -> DataFrame:
    """All versions of one row in one family, one attribute map per version."""
    return entities(cells.where((F.col("row_key") == row_key) & family_is(family)))


def multi_get(cells: DataFrame, keys: DataFrame, family: str = DEFAULT_FAMILY,
              version: int = 0, key_col: str = "phone_id") -> DataFrame:
    """Entities of many row keys in one family.

    ``version`` 0 means all versions, otherwise exactly that version. A
    repeated key counts once; absent keys give nothing; rows never share data.
    """
    sel = cells.where(family_is(family))
    if version:
        sel = sel.where(F.col("version") == F.lit(version))
    wanted = keys.select(F.col(key_col).alias("row_key")).distinct()
    return entities(sel.join(wanted, "row_key", "left_semi"))


def _winning_values(cells: DataFrame, qualifier: str) -> DataFrame:
    """(row_key, version, value) of one qualifier as entity maps would hold it."""
    return (readable_writes(cells.where(F.col("qualifier") == qualifier))
            .groupBy("row_key", "version")
            .agg(_pick("family", "write_seq", "value").alias("w"))
            .select("row_key", "version", F.col("w.value").alias("value")))


def search_entities(cells: DataFrame, equals: Mapping[str, str] | None = None,
                    version: int = 0, where: Column | None = None) -> DataFrame:
    """Entities matching every criterion; ``version`` 0 means any version.

    ``equals`` maps attribute to required value. Those criteria are decided on
    the attribute's own cells first, so maps are built only for matching
    entities. ``where`` is any further Column predicate over ``row_data``.
    """
    sel = cells if not version else cells.where(F.col("version") == F.lit(version))
    hits = None
    for attr, value in (equals or {}).items():
        match = (_winning_values(sel, attr).where(F.col("value") == F.lit(value))
                 .select("row_key", "version"))
        hits = match if hits is None else hits.join(match, ["row_key", "version"], "left_semi")
    if hits is not None:
        sel = sel.join(hits, ["row_key", "version"], "left_semi")
    out = entities(sel)
    return out.where(where) if where is not None else out


def term_counts(cells: DataFrame, attribute: str) -> DataFrame:
    """Entities per value of one attribute (entities without it don't count)."""
    return (_winning_values(cells, attribute)
            .groupBy(F.col("value").alias("term"))
            .agg(F.count(F.lit(1)).alias("entities")))


def page_by_key(cells: DataFrame, start_row: str, page_size: int) -> DataFrame:
    """Entities of the next ``page_size`` distinct row keys >= ``start_row``.

    Each row carries ``next_start_row``: the following key (an inclusive
    cursor for the next call) or null on the last page. Keys are made
    distinct before the top-k, so a key with many cells sends one row per
    task; only the page's keys are joined back to the table.
    """
    keys = (cells.where((F.col("row_key") >= start_row) & F.col("value").isNotNull())
            .select("row_key").distinct().orderBy("row_key").limit(page_size + 1))
    following = F.lead("row_key").over(Window.orderBy("row_key"))
    page = keys.select("row_key", F.row_number().over(Window.orderBy("row_key")).alias("place"),
                       following.alias("following"))
    cursor = F.max(F.when(F.col("place") == page_size, F.col("following"))).over(Window.partitionBy())
    page = page.select("row_key", "place", cursor.alias("next_start_row")).where(F.col("place") <= page_size).drop("place")
    return entities(cells.join(page, "row_key", "left_semi")).join(page, "row_key")


def page_search_hits(cells: DataFrame, attribute: str, offset: int = 0, size: int = 0) -> DataFrame:
    """One page of the entities that have ``attribute``, ordered by
    (row_key, version); size 0 means 100.

    The page is cut from the hits' keys, so maps are built for its entities
    only. Each task keeps at most ``offset + size`` keys.
    """
    keys = (readable_writes(cells.where(F.col("qualifier") == attribute))
            .select("row_key", "version").distinct()
            .orderBy("row_key", "version").offset(offset).limit(size or DEFAULT_PAGE_SIZE))
    return entities(cells.join(keys, ["row_key", "version"], "left_semi")).orderBy("row_key", "version")


def latest_labels(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Per row key: each qualifier's value at its greatest version in one
    family, and the greatest version of any of those cells."""
    newest = newest_cells(cells.where(family_is(family)))
    return (newest.groupBy("row_key")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("qualifier", "value"))))
                 .alias("labels"),
                 F.max("version").alias("last_version")))


# --------------------------------------------------------------------------
# Writes and mutations


def pairs_to_cells(pairs: DataFrame, key_col: str, value_col: str, family: str,
                   qualifier: str, version: Column | int | None = None) -> DataFrame:
    """Key/value pairs as cells of one column; null values write nothing.

    ``version`` defaults to the write time in epoch milliseconds.
    """
    if version is None:
        ver = F.unix_millis(F.current_timestamp())
    else:
        ver = version if isinstance(version, Column) else F.lit(version).cast("bigint")
    return (pairs.where(F.col(value_col).isNotNull())
            .select(F.col(key_col).alias("row_key"), F.lit(family).alias("family"),
                    F.lit(qualifier).alias("qualifier"), ver.cast("bigint").alias("version"),
                    F.col(value_col).cast("string").alias("value")))


def entities_to_cells(entities_df: DataFrame, family: str = DEFAULT_FAMILY,
                      map_col: str = "entity", null_value: str | None = None) -> DataFrame:
    """One cell per (row_key, version, attribute) of attribute maps.

    Null and empty maps write nothing; a null value writes nothing unless
    ``null_value`` gives a replacement. Identical rows count once; of
    differing values for one cell the greatest (binary) is kept.
    """
    exploded = entities_df.select("row_key", "version",
                                  F.explode(F.col(map_col)).alias("qualifier", "value"))
    if null_value is not None:
        exploded = exploded.withColumn("value", F.coalesce(F.col("value"), F.lit(null_value)))
    return (exploded.where(F.col("value").isNotNull())
            .groupBy("row_key", "version", "qualifier")
            .agg(F.max("value").alias("value"))
            .select("row_key", F.lit(family).alias("family"), "qualifier", "version", "value"))


def delete_version(cells: DataFrame, requests: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Remove the requested (row_key, version) pairs from one family.

    Other families and versions stay; rows are otherwise unchanged. No
    tombstone is kept, so a later write at that version is visible again.
    """
    req = requests.select("row_key", "version").distinct().alias("r")
    c = cells.alias("c")
    cond = ((F.col("c.row_key") == F.col("r.row_key"))
            & (F.col("c.version") == F.col("r.version"))
            & family_is(family))
    return c.join(req, cond, "left_anti")


def upsert_cells(cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Merge a batch of new cells over the stored view of a raw cell log.

    New cells replace stored ones at the same coordinate and version. Both
    sides meet in one aggregation that also resolves the log's rewrites.
    """
    writes = (readable_writes(cells).select(*CELL_COLUMNS, "write_seq", F.lit(False).alias("is_new"))
              .unionByName(new_cells.select(*CELL_COLUMNS, F.lit(None).cast("bigint").alias("write_seq"),
                                            F.lit(True).alias("is_new"))))
    return (writes.groupBy(*COORD, "version").agg(_pick("is_new", "write_seq", "value").alias("w"))
            .select(*COORD, "version", F.col("w.value").alias("value")))


def label_changes(cells: DataFrame, old_point: int, new_point: int) -> DataFrame:
    """Coordinates whose value changed between two points in time.

    The value at a point is that of the greatest version below it. A newer
    version that repeats the old value is no change. ``old_value`` is null
    where there was none; ``version`` is the new value's.
    """
    write = F.struct("version", "write_seq", "value")
    both = (readable_writes(cells.where(F.col("version") < new_point)).groupBy(*COORD)
            .agg(F.max(F.when(F.col("version") < old_point, write)).alias("old"), F.max(write).alias("new")))
    return (both.where(~F.col("old.value").eqNullSafe(F.col("new.value")))
            .select(*COORD, F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
                    F.col("new.version").alias("version")))


def table_to_cells(table: DataFrame, key_col: str, columns: Iterable[str],
                   version: Column, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Each listed column of a table as cells (qualifier = column name).

    Values are written as text (integers as plain decimals); nulls write
    nothing. One ``unpivot`` keeps it a single narrow stage.
    """
    cols = list(columns)
    wide = table.select(F.col(key_col).alias("row_key"), version.cast("bigint").alias("version"),
                        *[F.col(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot(["row_key", "version"], cols, "qualifier", "value")
    return (long.where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "version", "value"))


def sets_to_cells(table: DataFrame, key_col: str, set_col: str, family: str, qualifier: str,
                  version: int, separator: str = ",") -> DataFrame:
    """Each key's string set as one cell: distinct non-null members sorted
    in binary order and joined; an empty set gives ''."""
    members = F.array_join(
        F.array_sort(F.array_distinct(F.filter(F.col(set_col), lambda x: x.isNotNull()))),
        separator)
    return (table.where(F.col(set_col).isNotNull())
            .select(F.col(key_col).alias("row_key"), F.lit(family).alias("family"),
                    F.lit(qualifier).alias("qualifier"), F.lit(version).cast("bigint").alias("version"),
                    members.alias("value")))


def rewrite_family(cells: DataFrame, source: str, target: str, version: int) -> DataFrame:
    """Copy the newest value of every cell of one family into another family
    at one version; every qualifier of a row is copied."""
    newest = newest_cells(cells.where(family_is(source)))
    return newest.select("row_key", F.lit(target).alias("family"), "qualifier",
                         F.lit(version).cast("bigint").alias("version"), "value")


def expire_cells(cells: DataFrame, now_ms: int, ttl_ms: int) -> DataFrame:
    """Writes still inside the retention horizon (version + ttl >= now)."""
    return cells.where(F.col("version") >= F.lit(now_ms - ttl_ms))


def retain_versions(stored: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """At most the ``max_versions`` greatest versions of every coordinate.

    ``row_number() <= n`` lets Spark cut each group to n rows on the map side
    before the shuffle, so a hot coordinate with many versions stays cheap.
    That is why ``stored_cells`` shuffles by version too, before this step:
    one shuffle by coordinate would bring a hot one to a single task whole.
    """
    w = Window.partitionBy(*COORD).orderBy(F.col("version").desc())
    return (stored.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= max_versions).drop("_rn"))


def compact(cells: DataFrame, now_ms: int, ttl_ms: int,
            max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Resolve rewrites, drop expired versions and cap versions per cell."""
    return retain_versions(stored_cells(expire_cells(cells, now_ms, ttl_ms)), max_versions)


def write_cells(cells: DataFrame, path: str) -> None:
    """Write a cell table to a new location, clustered and sorted by key so
    Parquet statistics skip files for key and range reads. A key with very
    many cells is spread over several files."""
    (cells.repartitionByRange(*COORD, "version").sortWithinPartitions(*COORD, "version")
     .write.mode("errorifexists").parquet(path))
