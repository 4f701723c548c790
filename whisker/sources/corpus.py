"""The image corpus as tables: file listing, manifest and decoded pixels.

The corpus arrives as a file table (path, modified_at, length, content). An
image file is a path ending in '.png'; its image_id is the path after
'/corpus/' and its folder the first segment of that id.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whisker import runtime
from whisker.functions.arrow import emit_bounded, iter_rows
from whisker.functions.columns import folder_of, image_id_of, is_image_file
from whisker.functions.png import decode_png

IMAGES_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

# Readers take up to 4,096 rows of a row group at once, which is too much of pixels.
PIXEL_FILES = {"parquet.block.row.count.limit": "64"}
CARRIED = {"modified_at": pa.timestamp("us", "UTC"), "length": pa.int64()}


def scan_image_files(files: DataFrame) -> DataFrame:
    """Image files of the corpus with ids and folder; no pixels are read.

    Stray files ('.PNG', 'desktop.ini', 'notes.txt') are left out; empty or
    broken '.png' files stay, since nothing is decoded here. The filter is a
    plain string predicate, so it runs before the content column is touched.
    """
    return (files.filter(is_image_file(F.col("path")))
            .select("path",
                    image_id_of(F.col("path")).alias("image_id"),
                    folder_of(F.col("path")).alias("folder"),
                    "length", "content"))


def list_corpus_files(files: DataFrame, out_path: str | None = None) -> DataFrame:
    """Every corpus path, unfiltered; written as text, one path per line.

    Only the path column is read, so the scan skips the file bytes.
    """
    paths = files.select("path")
    if out_path is not None:
        paths.write.mode("overwrite").text(out_path)
    return paths


def _decode_batches(batches, with_pixels=True, carried=()):
    arrow_schema = pa.schema([
        ("image_id", pa.string()), ("folder", pa.string()), ("status", pa.string()),
        ("height", pa.int32()), ("width", pa.int32()), ("channels", pa.int32()),
        ("data", pa.binary()),
    ])

    for name, kind in carried:
        arrow_schema = arrow_schema.append(pa.field(name, kind))

    def rows():
        columns = ["image_id", "folder", "content", *(name for name, _ in carried)]
        for image_id, folder, content, *others in iter_rows(batches, columns):
            got = decode_png(content, pixels=with_pixels)
            known = {"image_id": image_id, "folder": folder} | {name: value for (name, _), value in zip(carried, others)}
            if got is None:
                yield known | {"status": "undecodable",
                       "height": None, "width": None, "channels": None, "data": None}
            else:
                h, w, c, data = got
                yield known | {"status": "ok",
                       "height": h, "width": w, "channels": c,
                       "data": data if with_pixels else None}

    yield from emit_bounded(rows(), arrow_schema, lambda r: len(r["data"] or b"") + 64)


def decode_images(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode every image file into (image_id, folder, status, height, width,
    channels, data): rows of B, G, R(, A) bytes from the top left.

    Files that are not a complete 8-bit PNG get status 'undecodable' and null
    pixels. Decoding is a narrow map: pixels never cross a shuffle. The
    columns of `files` named in `carry` (modified_at, length) come along.
    """
    runtime.ship_package(files.sparkSession)
    src = runtime.spread(files.filter(is_image_file(F.col("path"))).select(
        image_id_of(F.col("path")).alias("image_id"), folder_of(F.col("path")).alias("folder"), "content", *carry))
    carried = [(name, CARRIED[name]) for name in carry]
    return src.mapInArrow(lambda batches: _decode_batches(batches, carried=carried),
                          T.StructType(IMAGES_SCHEMA.fields + [files.schema[name] for name in carry]))


def _probe_batches(batches):
    yield from _decode_batches(batches, with_pixels=False)


def probe_images(files: DataFrame) -> DataFrame:
    """decode_images without the pixel column: status and size per image
    file. Used by reports and joins that only need to know whether and how
    large a file decodes; no pixel bytes are materialized downstream."""
    runtime.ship_package(files.sparkSession)
    src = runtime.spread(scan_image_files(files).select("image_id", "folder", "content"))
    return src.mapInArrow(_probe_batches, IMAGES_SCHEMA).drop("data")


PROBE_DIGEST_SCHEMA = ("image_id string, folder string, path string, length long, digest string, "
                       "status string, height int, width int, channels int")


def _probe_digest_batches(batches):
    schema = pa.schema([("image_id", pa.string()), ("folder", pa.string()), ("path", pa.string()),
                        ("length", pa.int64()), ("digest", pa.string()), ("status", pa.string()),
                        ("height", pa.int32()), ("width", pa.int32()), ("channels", pa.int32())])

    def rows():
        cols = ["image_id", "folder", "path", "length", "digest", "content"]
        for image_id, folder, path, length, digest, content in iter_rows(batches, cols):
            got = decode_png(content, pixels=False)
            h, w, c = (got[0], got[1], got[2]) if got is not None else (None, None, None)
            yield {"image_id": image_id, "folder": folder, "path": path, "length": length, "digest": digest,
                   "status": "ok" if got is not None else "undecodable", "height": h, "width": w, "channels": c}

    yield from emit_bounded(rows(), schema, lambda r: 200)


def probe_with_digest(files: DataFrame) -> DataFrame:
    """One pass over the file bytes giving both the decode status and size
    (as probe_images) and a SHA-256 digest of the content (for copies), so
    reports that need both read the bytes once."""
    runtime.ship_package(files.sparkSession)
    src = runtime.spread(scan_image_files(files).select(
        "image_id", "folder", "path", "length", F.sha2(F.col("content"), 256).alias("digest"), "content"))
    return src.mapInArrow(_probe_digest_batches, PROBE_DIGEST_SCHEMA)


def write_images(images: DataFrame, out_path: str) -> None:
    """Write a decoded-image table partitioned by folder."""
    images.write.mode("overwrite").options(**PIXEL_FILES).partitionBy("folder").parquet(out_path)


# ---- jobs over a folder of input tables ---------------------------------

def scan_image_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_image_files(runtime.table(spark, tables_dir, "image_files"))


def list_corpus_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "corpus_manifest")
    list_corpus_files(runtime.table(spark, tables_dir, "image_files"), out)
    return spark.read.text(out).withColumnRenamed("value", "path")


def decoded_images_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the corpus once, write it partitioned by folder and read it back.

    Later steps read the written table, so pixels are decoded a single time
    and the lineage back to the raw bytes is cut.
    """
    out = runtime.run_folder(spark, "images")
    write_images(decode_images(runtime.table(spark, tables_dir, "image_files")), out)
    return spark.read.parquet(out)


def decode_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_images_table(spark, tables_dir).select(
        "image_id", "status", "height", "width", "channels", "data")


# Reference SQL over the image_files table.
LIST_CORPUS_FILES_SQL = "SELECT path FROM image_files"

SCAN_IMAGE_FILES_SQL = r"""
SELECT path, substr(path, 9) AS image_id, split_part(substr(path, 9), '/', 1) AS folder, length, content
FROM image_files WHERE suffix(path, '.png')
"""

REFERENCE_SQL = {"list_corpus_files": LIST_CORPUS_FILES_SQL, "scan_image_files": SCAN_IMAGE_FILES_SQL}
