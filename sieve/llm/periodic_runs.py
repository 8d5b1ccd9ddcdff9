"""Stretches of a text that repeat with a period, such as looped phrases.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
identical) that is at least ``max(6, 4 * q)`` words long and that no
neighbouring word continues. Periods are searched by octave, ``P`` to
``2 * P - 1``:

1. Every document is laid out in overlapping tiles around anchors ``2 * P``
   words apart. A tile whose anchor can't lie in a run is left out at once:
   in a run, the ``P`` words after some anchor return one period later.
2. The remaining tiles are dealt over all tasks. Each is solved on its own:
   Z-functions of the words before and after the anchor tell how far every
   period of the octave holds in both directions.
3. These fragments are shuffled by document and period, and stitched where
   they touch.

Work grows with ``n * log(n)`` of a document's words, also for a text that is
one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHORTEST_RUN = 6
REPEATS = 4

# Neighbouring tiles travel in one row of about this many words, or of one tile.
ROW_WORDS = 2048

TILE_SCHEMA = "key struct<id:string,text_hash:bigint>, octave int, first int, anchor int, tiles int, words array<int>"
FRAGMENT_SCHEMA = "key struct<id:string,text_hash:bigint>, period int, first int, last int"
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def word_numbers(text: str | None) -> np.ndarray:
    """A number per word of the text, equal for equal words. Words are
    separated by ASCII white space, which is what splitting bytes does."""
    numbers: dict[bytes, int] = {}
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))


def _fours(words: np.ndarray) -> np.ndarray:
    """A hash of every four successive words; equal words have equal hashes."""
    w = words.astype(np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    hashed = w[:-3]
    for i in (1, 2, 3):
        hashed = hashed * factor + w[i:len(w) - 3 + i]
    return hashed


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """octave, first word, first anchor, number of tiles and words of all
    neighbouring tiles that may touch a run.

    A run of period ``p`` has at least ``3 * p`` words that return one period
    later. An anchor is therefore followed by ``P`` of them (four if ``P`` is
    1, three if it is 2), and only hashes of four words are compared here.
    """
    n = len(words)
    if n < SHORTEST_RUN:
        return
    fours = _fours(words)
    octave = 1
    while REPEATS * octave <= n:
        step = 2 * octave
        if octave == 2:
            # Three words are sure to return, so compare those.
            w = words.astype(np.int64)
            grams = (w[:-2] * 1_000_003 + w[1:-1]) * 1_000_003 + w[2:]
        else:
            grams = fours
        # Row j holds the grams that start 1 to 2 octaves after anchor j * step.
        rows = -(-max(0, len(grams) - octave) // step)
        later = np.zeros(rows * step, grams.dtype)
        later[:min(len(grams) - octave, rows * step)] = grams[octave:octave + rows * step]
        inside = np.arange(rows * step).reshape(rows, step)[:, :octave] < len(grams) - octave
        same = (later.reshape(rows, step)[:, :octave] == grams[:rows * step:step][:rows, None]) & inside
        row, offset = np.nonzero(same)
        probe = 4
        while probe + 4 <= octave and len(row):
            here, there = row * step + probe, row * step + octave + offset + probe
            fits = there < len(fours)
            fits[fits] = fours[here[fits]] == fours[there[fits]]
            row, offset = row[fits], offset[fits]
            probe *= 2
        anchors = np.unique(row)
        # Tiles that follow each other share most words: cut where they don't,
        # and where a row is full.
        cuts = np.flatnonzero((np.diff(anchors) > 1) | (np.diff(anchors // max(1, ROW_WORDS // step)) > 0)) + 1
        for group in np.split(anchors * step, cuts) if len(anchors) else []:
            first = max(0, int(group[0]) - step)
            yield octave, first, int(group[0]), len(group), words[first:group[-1] + 5 * octave + 4]
        octave *= 2


def z_function(s: list[int]) -> list[int]:
    """For each position, how many items from there equal the list's start."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _is_repeated(period: int, z: list[int]) -> bool:
    """Whether the first ``period`` words are themselves a shorter repeat."""
    rest, factor = period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            if z[period // factor] >= period - period // factor:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return rest > 1 and z[period // rest] >= period - period // rest


def solve_tile(octave: int, first: int, anchor: int, words: list[int]) -> Iterator[tuple[int, int, int]]:
    """period, first and last of the words around the anchor that return one
    period later, for each period of the octave. ``last`` is exclusive.

    Stretches that end inside the tile and are too short for a run are left
    out, and so are periods whose words repeat a shorter one.
    """
    at, step = anchor - first, 2 * octave
    reach = 3 * octave + 4
    after = words[at:]
    ahead = z_function(after)
    before = words[:at][::-1]
    # The words that end one period after the anchor, read backwards.
    shifted = words[max(0, at - octave):at + step - 1][::-1]
    back = z_function(before + [-1] + shifted)
    missing = at + step - 1 - min(len(words), at + step - 1)
    for period in range(octave, min(step, len(after))):
        forward = min(ahead[period], reach)
        if not forward or _is_repeated(period, ahead):
            continue
        backward = back[len(before) + step - period - missing]
        ends_inside = backward < step and forward < min(reach, len(after) - period)
        if ends_inside and forward + backward < max(SHORTEST_RUN, REPEATS * period) - period:
            continue
        yield period, anchor - backward, anchor + forward


def solve_tiles(key: dict, octave: int, first: int, anchor: int, tiles: int, words: list[int]) -> Iterator[tuple]:
    """Fragments of neighbouring tiles, joined where they touch."""
    open_ends: dict[int, tuple[int, int]] = {}
    for at in range(anchor, anchor + tiles * 2 * octave, 2 * octave):
        start = max(0, at - 2 * octave)
        for period, low, high in solve_tile(octave, start, at, words[start - first:at + 5 * octave + 4 - first]):
            before = open_ends.get(period)
            if before and low <= before[1]:
                open_ends[period] = before[0], max(before[1], high)
            else:
                if before:
                    yield period, *before
                open_ends[period] = low, high
    for period, ends in open_ends.items():
        yield period, *ends


def _tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.struct([("id", pa.string()), ("text_hash", pa.int64())])), ("octave", pa.int32()),
                        ("first", pa.int32()), ("anchor", pa.int32()), ("tiles", pa.int32()), ("words", pa.list_(pa.int32()))])
    for batch in batches:
        rows, held = [], 0
        for key, text in zip(batch.column(0), batch.column(1)):
            for row in tiles(word_numbers(text.as_py())):
                rows.append((key.as_py(), *row))
                held += len(row[-1])
                if held > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _fragment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.struct([("id", pa.string()), ("text_hash", pa.int64())])), ("period", pa.int32()),
                        ("first", pa.int32()), ("last", pa.int32())])
    for batch in batches:
        rows = [(row["key"], *fragment) for row in batch.to_pylist() for fragment in solve_tiles(**row)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def document_key(id_column: str, text_column: str) -> Column:
    """Tells documents apart, also those that share an id."""
    return F.struct(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"),
                    F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_hash"))


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per run: ``key`` (see ``document_key``), ``start``, ``length``
    and ``period``, counted in words from 0.

    Null and empty texts have no runs. Rows with equal id and text share a
    key, and their runs are listed once.
    """
    keyed = docs.select(document_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    # A stated number of tasks: small as the rows are, each takes long to solve.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled = keyed.mapInArrow(_tile_batches, TILE_SCHEMA).repartition(tasks, "key", "octave", "anchor")
    fragments = tiled.mapInArrow(_fragment_batches, FRAGMENT_SCHEMA)
    in_order = Window.partitionBy("key", "period").orderBy("first", "last")
    earlier = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (earlier.isNull() | (F.col("first") > earlier)).cast("int")
    stitched = (fragments.withColumn("opens", opens)
                .withColumn("stretch", F.sum("opens").over(in_order))
                .groupBy("key", "period", "stretch").agg(F.min("first").alias("start"), F.max("last").alias("last")))
    length = (F.col("last") - F.col("start") + F.col("period")).cast("long")
    return (stitched.select("key", F.col("start").cast("long").alias("start"), length.alias("length"),
                            F.col("period").cast("long").alias("period"))
            .where(F.col("length") >= F.greatest(F.lit(SHORTEST_RUN), REPEATS * F.col("period"))))


def collapse(text: str | None, runs: list[dict]) -> str:
    """The text's words joined by one space, with each run cut to one period."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def with_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id with ``runs`` (by start, then period) and
    ``collapsed_text``, in which every run is cut to its first period.

    One row per input row; null and empty texts collapse to an empty text.
    """
    @F.udf("string", useArrow=True)
    def collapsed(text, runs):
        return collapse(text, runs)

    per_document = (find_runs(docs, id_column, text_column).groupBy("key")
                    .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("found")))
    runs = F.transform("found", lambda r: F.struct(r["start"], r["length"], r["period"]))
    return (docs.select(F.col(id_column), F.col(text_column).alias("text"), document_key(id_column, text_column).alias("key"))
            .join(per_document, "key", "left")
            .select(F.col(id_column), "text", F.coalesce(runs, F.array().cast(RUNS_TYPE)).alias("runs"))
            .select(F.col(id_column), "runs", collapsed("text", "runs").alias("collapsed_text")))
