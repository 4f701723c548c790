"""Shared steps of the corpus operators: session setup, written intermediate
tables and walking Arrow batches in slices of bounded size."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker.runtime import checkpoint_root, ship_package, table

# Text that a Python worker turns into words or arrays at one time.
SLICE_BYTES = 4 * 1024 * 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `documents` table, with the package ready on Python workers."""
    ship_package(spark)
    return table(spark, tables_dir, "documents")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` once into the shared checkpoint folder, with the given write options, and read it back.

    The plan behind it runs once however often the result is used, and a lost
    executor costs only a reread.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/whisker/{name}/{uuid.uuid4().hex[:12]}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_share(buckets: int, *columns) -> Column:
    """A repeatable bucket 0..buckets-1 of each row, from a hash of `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


def text_slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts sum to about `max_bytes`; one longer text stands alone."""
    start, size = 0, 0
    lengths = pc.binary_length(batch.column(text)).to_pylist()
    for i, n in enumerate(lengths):
        if size and size + (n or 0) > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def encoded(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, empty for null."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def entry_bytes(*parts: str | bytes) -> int:
    """About what a dict entry with these strings takes in memory."""
    return 100 + sum(map(sys.getsizeof, parts))
