"""Streams over the detector's hit log.

Hit rows land as Parquet files. Three jobs keep derived tables current:

* a summary per (run, image);
* hourly counts per model;
* the detections table, equal to hits_to_detections over all rows so far.

Each micro-batch is merged into the stored rows, and the keys it touched are
computed again from all their stored rows, then merged: insert, update, or
delete where a key has lost its result. A row however late or often it arrives
counts once, and the streams keep no state besides the stored rows. Those are
keyed by batch, so a batch replayed after a stop replaces itself, and sorted by
the result's keys, so a batch reads little besides the rows near its own keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whisker import runtime
from whisker.operators import boxes
from whisker.sources.tables import KeyedTable, same_keys

HITS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
])
KEY = ["run_id", "image_path"]


def summarize_hits(hits: DataFrame) -> DataFrame:
    """Per run and image: distinct hits, best weight, first and last scan time."""
    return (hits.dropDuplicates(HITS_SCHEMA.fieldNames()).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_hits"), F.max("weight").alias("best_weight"),
                 F.min("scanned_at").alias("first_scanned_at"), F.max("scanned_at").alias("last_scanned_at")))


def with_hour(hits: DataFrame) -> DataFrame:
    """Adds window_start, the whole UTC hour of the scan."""
    return hits.withColumn("window_start", F.timestamp_seconds(F.floor(F.unix_seconds("scanned_at") / 3600) * 3600))


def count_by_hour(hits: DataFrame) -> DataFrame:
    """Per model and window_start: distinct hits, images and runs."""
    return (hits.dropDuplicates(HITS_SCHEMA.fieldNames()).groupBy("model_path", "window_start")
            .agg(F.count(F.lit(1)).alias("n_hits"), F.countDistinct("image_path").alias("n_images"),
                 F.countDistinct("run_id").alias("n_runs")))


def within_range(rows: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys lie, column by column, between the least and the greatest of `touched`.

    Spark skips files by such ranges. Rows with a null key stay.
    """
    times = {k for k, kind in touched.dtypes if kind == "timestamp" and k in keys}
    plain = touched.select(*((F.unix_micros(k) if k in times else F.col(k)).alias(k) for k in keys))
    ends = plain.agg(*(end(k).alias(f"{end.__name__} {k}") for k in keys for end in (F.min, F.max))).first()
    for k in keys:
        low, high = (F.lit(ends[f"{end} {k}"]) for end in ("min", "max"))
        if k in times:
            low, high = F.timestamp_micros(low), F.timestamp_micros(high)
        rows = rows.filter(F.col(k).between(low, high) | F.col(k).isNull())
    return rows


def _keep_current(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int,
                  keys: list[str], compute: Callable[[DataFrame], DataFrame],
                  prepare: Callable[[DataFrame], DataFrame] = lambda hits: hits) -> None:
    """Keep `<table>/result` equal to `compute` over all rows landed so far."""
    result, store = KeyedTable(spark, f"{table}/result"), KeyedTable(spark, f"{table}/rows", sort_by=keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = store.merge(prepare(batch).withColumn("batch", F.lit(batch_id)), ["batch"])
        touched = runtime.cut_lineage(rows.filter(F.col("batch") == batch_id).select(*keys).distinct())
        affected = within_range(rows, touched, keys)
        affected = affected.join(touched, same_keys(affected, touched, keys), "left_semi").drop("batch")
        result.merge(compute(affected), keys, deleted=touched)

    stream = spark.readStream.schema(HITS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def hit_summary_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int = 1000) -> None:
    """Keep `<table>/result` equal to summarize_hits over all rows landed."""
    _keep_current(spark, landing, table, checkpoint, files_per_batch, KEY, summarize_hits)


def hits_per_hour_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int = 1000) -> None:
    """Keep `<table>/result` equal to count_by_hour over all rows landed."""
    _keep_current(spark, landing, table, checkpoint, files_per_batch, ["model_path", "window_start"], count_by_hour,
                  with_hour)


def detections_upsert_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             files_per_batch: int = 1000) -> None:
    """Keep `<table>/result` equal to hits_to_detections over all rows landed."""
    _keep_current(spark, landing, table, checkpoint, files_per_batch, KEY, boxes.hits_to_detections)


# ---- jobs over a folder of input tables ---------------------------------

def _over_table(spark: SparkSession, tables_dir: str, job: str, run, schema: str) -> DataFrame:
    out = runtime.run_folder(spark, job)
    run(spark, runtime.stream_path(tables_dir, "window_hits"), out, runtime.checkpoint_folder(spark, job))
    found = KeyedTable(spark, f"{out}/result").read()
    return spark.createDataFrame([], schema) if found is None else found


def stream_hit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "hit_summary_stream", hit_summary_stream,
                       "run_id long, image_path string, n_hits long, best_weight double, "
                       "first_scanned_at timestamp, last_scanned_at timestamp")


def stream_hits_per_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "hits_per_hour_stream", hits_per_hour_stream,
                       "model_path string, window_start timestamp, n_hits long, n_images long, n_runs long")


def stream_detections_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _over_table(spark, tables_dir, "detections_stream", detections_upsert_stream,
                       "run_id long, image_path string, x1 int, y1 int, x2 int, y2 int, score double")
