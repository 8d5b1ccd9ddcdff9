"""SimHash near-duplicate groups by bit-sliced comparison.

A text's 64-bit fingerprint takes each bit by majority over the hashes of its
word shingles. Texts whose fingerprints differ in at most ``radius`` bits are
linked, and groups are the connected components of those links.

Finding the links: copies collapse into distinct fingerprints first. The 64
bits are cut into 8 bands; fingerprints within the radius agree on all bands
but ``radius`` of them, so one bucket per choice of the agreeing bands holds
every link. Members of a bucket differ in at most 8 * radius bits, which
bounds a bucket at 65,536 fingerprints for radius 2, whatever the data.
Inside a bucket the fingerprints are stored as bit planes and compared with
carry-save counters, a whole block of members per bitwise operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.components import connected_components
from sieve.llm.staging import materialize

BANDS = 8
BLOCK_MEMBERS = 1024
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text as an unsigned 64-bit number.

    A-Z are lower-cased, words are separated by ASCII white space, shingles
    are joined by one space and count as often as they occur. Fewer words
    than a shingle: the whole sequence is the only shingle; none: 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count, ones = 0, np.zeros(64, np.int64)
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for _, s in
                              zip(range(HASHES_AT_ONCE), shingles, strict=False)), np.uint64)
        if not len(hashes):
            break
        count += len(hashes)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``simhash`` of a text column as a long with the same 64 bits."""
    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))
    return column(text)


class PlaneBlock:
    """Up to ``BLOCK_MEMBERS`` fingerprints stored as vertical bit planes:
    integer ``planes[b]`` has bit i set if member i has the b-th bit set."""

    def __init__(self, bits: np.ndarray):
        self.full = (1 << len(bits)) - 1
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(row.tobytes(), "little") for row in packed]

    def within(self, query: list[int], radius: int) -> int:
        """Members at most ``radius`` bits from the query, as a bit set.

        The counters of all members start so that the radius-plus-first
        difference carries out of the top one; the block is abandoned once
        that has happened to every member.
        """
        width = radius.bit_length()
        start = (1 << width) - 1 - radius
        counters = [self.full if start >> i & 1 else 0 for i in range(width)]
        far = 0
        for plane, bit in zip(self.planes, query, strict=True):
            carry = plane ^ self.full if bit else plane
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            far |= carry
            if far == self.full:
                return 0
        return self.full & ~far


def _positions(members: int) -> Iterator[int]:
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def linked_groups(fingerprints: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Groups of two or more of distinct 64-bit ``fingerprints`` connected by
    links of at most ``radius`` differing bits."""
    bits = np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = bits[:, bits.any(axis=0) & ~bits.all(axis=0)]  # planes that tell members apart
    blocks = [PlaneBlock(bits[i:i + BLOCK_MEMBERS]) for i in range(0, len(bits), BLOCK_MEMBERS)]
    unseen = [b.full for b in blocks]
    for seed in range(len(bits)):
        block, place = divmod(seed, BLOCK_MEMBERS)
        if not unseen[block] >> place & 1:
            continue
        unseen[block] ^= 1 << place
        group, waiting = [seed], [seed]
        while waiting:
            query = bits[waiting.pop()].tolist()
            for k, members in enumerate(blocks):
                if not unseen[k]:
                    continue
                near = members.within(query, radius) & unseen[k]
                unseen[k] ^= near
                found = [k * BLOCK_MEMBERS + i for i in _positions(near)]
                group += found
                waiting += found
        if len(group) > 1:
            yield fingerprints[group]


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``node, root`` that connect distinct fingerprints (column
    ``fingerprint``) exactly as all pairs within ``radius`` bits would."""
    if not 0 < radius < BANDS:
        raise ValueError(f"radius must be from 1 to {BANDS - 1}")
    width = 64 // BANDS
    masks = [sum(((1 << width) - 1) << (width * band) for band in agreeing)
             for agreeing in combinations(range(BANDS), BANDS - radius)]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))) for m in masks])
    buckets = (distinct.where("fingerprint is not null")
               .select("fingerprint", F.posexplode(keys).alias("choice", "bucket"))
               .repartition("choice", "bucket")
               .sortWithinPartitions("choice", "bucket"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [np.empty(0, np.int64)] * 3

        def search(prints: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            ends = np.append(starts[1:], len(prints))
            nodes, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for k in np.flatnonzero(ends - starts > 1):
                for group in linked_groups(prints[starts[k]:ends[k]], radius):
                    nodes.append(group[group != group.min()])
                    roots.append(np.full(len(nodes[-1]), group.min()))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))], ["node", "root"])

        for batch in batches:
            rows = [np.concatenate([a, batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)])
                    for a, c in zip(last, ("choice", "bucket", "fingerprint"), strict=True)]
            if not len(rows[0]):
                continue
            new = (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)
            starts = np.append(0, np.flatnonzero(new) + 1)
            yield search(rows[2][:starts[-1]], starts[:-1])
            last = [r[starts[-1]:] for r in rows]  # the bucket may go on in the next batch
        if len(last[0]):
            yield search(last[2], np.array([0]))

    return buckets.mapInArrow(links, "node long, root long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group of every row: ``<id>, fingerprint (long), component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null and blank texts share fingerprint 0 and are linked like
    any others; repeated rows are kept; null ids get their group's id (null
    if no member has one). An empty table gives no rows.
    """
    prints = materialize(docs.select(F.col(id_column).alias("id"),
                                     fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
                         "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    components = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
