"""Jobs written for one file at a time, applied to every delivered file."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Result rows handed back to Spark at a time.
ROWS_PER_BATCH = 10_000

DIGEST_SCHEMA = "file_name string, lines bigint, content_key string"


def transform_by_file(lines: DataFrame, fn: Callable[[str, Iterator[str]], Iterable[tuple]],
                      schema: str) -> DataFrame:
    """Call ``fn(file_name, lines)`` once for each file; union its rows.

    ``fn`` returns or yields tuples in the order of ``schema``. It gets the
    file's lines in binary order as an iterator that reads on as it is used,
    so a file of any size needs only the memory that ``fn`` itself takes.
    Files without lines have no rows in ``lines`` and are not called for;
    rows without a file name are left out. Files run in parallel, one task
    per file at most.
    """
    result = to_arrow_schema(T.StructType.fromDDL(schema))

    def call(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (line for batch in batches for line in batch.column("line").to_pylist())
        for rows in batched(fn(key[0].as_py(), texts), ROWS_PER_BATCH):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), result)]
            yield pa.RecordBatch.from_arrays(columns, schema=result)

    ordered = (lines.where(F.col("file_name").isNotNull()).select("file_name", "line")
               .repartition("file_name").sortWithinPartitions("file_name", "line"))
    return ordered.groupBy("file_name").applyInArrow(call, schema)


def file_digest(name: str, lines: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Line count and SHA-1 of one file's lines, each ended by a newline."""
    digest, count = hashlib.sha1(usedforsecurity=False), 0
    for line in lines:
        digest.update(f"{line}\n".encode())
        count += 1
    yield name, count, digest.hexdigest()


def file_digests(lines: DataFrame) -> DataFrame:
    """``file_digest`` of every file. Lines come sorted, so files that hold
    the same lines in another order have the same key."""
    return transform_by_file(lines, file_digest, DIGEST_SCHEMA)


def with_first_file(digests: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``first_file_name``: of the files with the same content, the one
    that arrived first (then the smallest name). ``digests`` is read twice."""
    arrivals = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    first = (digests.join(arrivals, "file_name").groupBy("content_key")
             .agg(F.min(F.struct("arrived_at", "file_name")).alias("first")))
    return digests.join(first, "content_key").select(
        "file_name", "lines", "content_key", F.col("first.file_name").alias("first_file_name"))
