"""Watching a detector over time: which score cutoff suits each model, and
what changed between one run and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whisker import runtime
from whisker.functions.columns import folder_of, last_segment
from whisker.operators.boxes import KEY, hits_to_detections

TRAINING_LIST, TEST_LIST = "cat_trainval.txt", "cat_test.txt"


def listed_truth(parsed_labels: DataFrame, list_name: str) -> DataFrame:
    """`name`, `image_file` and 0/1 `truth` of a list's names, by the first line that has a label."""
    return (parsed_labels.filter(F.col("path").endswith(list_name) & F.col("label").isNotNull())
            .groupBy("name").agg(F.min_by(F.struct("label", "image_file"), F.struct("path", "line_no")).alias("t"))
            .select("name", "t.image_file", F.col("t.label").alias("truth")))


def scene_scores(hits: DataFrame, detections: DataFrame) -> DataFrame:
    """Per model and scene file it has hits on: its best detection's `score`, or null.

    A run belongs to its smallest model path; runs without one are left out.
    """
    models = hits.groupBy("run_id").agg(F.min("model_path").alias("model_path")).filter(F.col("model_path").isNotNull())
    seen = hits.filter(folder_of(F.col("image_path")) == "scenes").select(*KEY).distinct()
    return (seen.join(detections.select(*KEY, "score"), KEY, "left").join(models, "run_id")
            .groupBy("model_path", last_segment(F.col("image_path")).alias("image_file")).agg(F.max("score").alias("score")))


def _best_cutoffs(judged: DataFrame, partitions: int) -> DataFrame:
    """Per model the cutoff with the most right verdicts, and that number.

    Going down the distinct scores, each one turns its names positive. The
    counts run on across range partitions, so no task holds a whole model.
    """
    gain = F.when(F.col("truth") == 1, 1).otherwise(-1)
    steps = (judged.filter(F.col("score").isNotNull()).select("model_path", (F.col("score") + 0.0).alias("cutoff"), gain.alias("gain"))
             .unionByName(judged.select("model_path", F.lit(0.0).alias("cutoff"), F.lit(0).alias("gain")).distinct())
             .groupBy("model_path", "cutoff").agg(F.sum("gain").alias("gain"))
             .repartitionByRange(partitions, "model_path", F.col("cutoff").desc()).withColumn("part", F.spark_partition_id()))
    steps = runtime.cut_lineage(steps)
    before = Window.partitionBy("model_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (steps.groupBy("model_path", "part").agg(F.sum("gain").alias("total"))
              .select("model_path", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("model_path", "part").orderBy(F.desc("cutoff"))
    reached = steps.join(starts, ["model_path", "part"]).withColumn("right", F.col("start") + F.sum("gain").over(within))
    return reached.groupBy("model_path").agg(F.max_by("cutoff", F.struct("right", -F.col("cutoff"))).alias("cutoff"))


def calibrate_cutoffs(hits: DataFrame, detections: DataFrame, parsed_labels: DataFrame) -> DataFrame:
    """Choose each model's score cutoff on the training scenes and judge it on the test scenes.

    An image is positive when its score reaches the cutoff. Candidates are 0
    and every score on a training scene; the one with the most right verdicts
    wins, the smallest among equals. Models without a training scene are left
    out; test_accuracy is null without a test scene.
    """
    scores = runtime.cut_lineage(scene_scores(hits, detections))
    training, test = (runtime.cut_lineage(scores.join(listed_truth(parsed_labels, name), "image_file")) for name in (TRAINING_LIST, TEST_LIST))
    cutoffs = _best_cutoffs(training, int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def judged(scenes: DataFrame, kind: str) -> DataFrame:
        positive = F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False))
        return (scenes.join(cutoffs, "model_path").groupBy("model_path", "cutoff")
                .agg(F.count(F.lit(1)).alias(f"n_{kind}"), F.avg((positive == (F.col("truth") == 1)).cast("double")).alias(f"{kind}_accuracy")))

    return (judged(training, "train").join(judged(test, "test").drop("cutoff"), "model_path", "left")
            .select("model_path", "cutoff", "n_train", "train_accuracy", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "test_accuracy"))


def detection_changes(hits: DataFrame, detections: DataFrame) -> DataFrame:
    """Each image's detection next to that of the run before, the last smaller run with a hit on the image.

    change is 'both', 'gained', 'lost' or 'neither'. When both runs have a
    box, iou is the shared part of their joint area (null without an area)
    and score_change this score minus the previous one.
    """
    box = F.struct("x1", "y1", "x2", "y2", "score").alias("box")
    runs = hits.select(*KEY).distinct().join(detections.select(*KEY, box), KEY, "left")
    earlier = Window.partitionBy("image_path").orderBy("run_id")
    pairs = runs.withColumn("earlier", F.lag(F.struct("run_id", "box")).over(earlier)).filter(F.col("earlier").isNotNull())
    now, then = F.col("box"), F.col("earlier.box")

    def area(b):
        return (b.x2 - b.x1).cast("long") * (b.y2 - b.y1)

    sides = [F.greatest(F.least(now[f"{c}2"], then[f"{c}2"]) - F.greatest(now[f"{c}1"], then[f"{c}1"]), F.lit(0)).cast("long") for c in "xy"]
    shared = sides[0] * sides[1]
    change = (F.when(now.isNotNull() & then.isNotNull(), "both").when(now.isNotNull(), "gained")
              .when(then.isNotNull(), "lost").otherwise("neither"))
    return pairs.select("run_id", "image_path", F.col("earlier.run_id").alias("previous_run_id"), change.alias("change"),
                        F.try_divide(shared.cast("double"), area(now) + area(then) - shared).alias("iou"),
                        (now.score - then.score).alias("score_change"))


# ---- jobs over a folder of input tables ---------------------------------

def calibrate_cutoffs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from whisker.sources.labels import parse_label_list_job
    hits = runtime.table(spark, tables_dir, "window_hits")
    return calibrate_cutoffs(hits, hits_to_detections(hits), parse_label_list_job(spark, tables_dir))


def detection_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = runtime.table(spark, tables_dir, "window_hits")
    return detection_changes(hits, hits_to_detections(hits))
