"""Multi-scale sliding-window detection over the corpus.

One Arrow map per image does everything that touches pixels: decode, fit to
a longest side of 288, build the pyramid, compute each level's block grid
once and correlate it with every broadcast model, emitting only windows whose
margin reaches the threshold. Only those hits (a few numbers each) are
shuffled, by (run, image), into the grouping, suppression and pick steps of
whisker.operators.boxes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker import runtime
from whisker.functions.arrow import iter_rows
from whisker.functions.imaging import DETECTION_HOG, as_image, grid_scores, resize_area, resize_bilinear, window_grid
from whisker.functions.png import decode_png
from whisker.operators import boxes
from whisker.operators.images import FIT_SIDE, LEVEL_SCALE, PAD, STRIDE, WINDOW, fitted_size
from whisker.sources import corpus as corpus_src

#: Models that one pass over the images scores; their weights take some 23 MB.
MODELS_PER_PASS = 1_000
SCAN_TASKS_PER_CORE = 4

HITS_DDL = ("image_id string, model_id string, level int, x int, y int, "
            "x1 int, y1 int, x2 int, y2 int, weight double")


def _levels(fitted: np.ndarray):
    h, w = fitted.shape[:2]
    k = 0
    while True:
        f = LEVEL_SCALE ** k
        lw, lh = round(w / f), round(h / f)
        if lw < WINDOW or lh < WINDOW:
            return
        yield k, f, (fitted if k == 0 else resize_bilinear(fitted, lw, lh))
        k += 1


def scan_image(img: np.ndarray, models: dict, threshold: float = 0.0):
    """Hits of one decoded image for every model, as column arrays per
    (level, model): (model_id, level, x, y, x1, y1, x2, y2, margin), boxes in
    the fitted image."""
    if img.ndim == 3 and img.shape[2] == 4:
        img = img[:, :, :3]
    h, w = img.shape[:2]
    nw, nh, _ = fitted_size(w, h, FIT_SIDE)
    if nw < 1 or nh < 1:
        return
    fitted = resize_area(img, nw, nh)
    for k, f, level in _levels(fitted):
        side = round(WINDOW * f)
        grid = window_grid(level, DETECTION_HOG, PAD)
        for model_id, (weights, intercept) in models.items():
            scores = grid_scores(grid, weights, intercept, DETECTION_HOG)
            ii, jj = np.nonzero(scores >= threshold)
            if len(ii) == 0:
                continue
            xs, ys = jj * STRIDE - PAD, ii * STRIDE - PAD
            # half-to-even rounding of the level coordinates into the fitted image
            x1, y1 = np.rint(xs * f).astype(np.int32), np.rint(ys * f).astype(np.int32)
            yield model_id, k, xs.astype(np.int32), ys.astype(np.int32), x1, y1, x1 + side, y1 + side, scores[ii, jj]


SCAN_SCHEMA = pa.schema([("image_id", pa.string()), ("model_id", pa.string()), ("level", pa.int32()),
                         ("x", pa.int32()), ("y", pa.int32()), ("x1", pa.int32()), ("y1", pa.int32()),
                         ("x2", pa.int32()), ("y2", pa.int32()), ("weight", pa.float64())])


def _scan_batches(batches, plan, threshold):
    models = plan.value
    for image_id, content in iter_rows(batches, ["image_id", "content"]):
        got = decode_png(content)
        if got is None:
            continue
        h, w, c, data = got
        for model_id, k, xs, ys, x1, y1, x2, y2, margin in scan_image(as_image(data, h, w, c), models, threshold):
            n = len(xs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([image_id] * n, pa.string()), pa.array([model_id] * n, pa.string()),
                 pa.array(np.full(n, k, dtype=np.int32)), pa.array(xs), pa.array(ys), pa.array(x1), pa.array(y1),
                 pa.array(x2.astype(np.int32)), pa.array(y2.astype(np.int32)), pa.array(margin.astype(np.float64))],
                schema=SCAN_SCHEMA)


def model_blocks(models: DataFrame) -> Iterator[dict]:
    """Weights and intercept by model id, about MODELS_PER_PASS models at a time."""
    blocks = max(1, math.ceil(models.count() / MODELS_PER_PASS))
    for block in range(blocks):
        rows = models.where(F.pmod(F.xxhash64("model_id"), F.lit(blocks)) == block).select("model_id", "weights", "intercept")
        yield {r["model_id"]: (np.asarray(r["weights"], dtype=np.float64), float(r["intercept"])) for r in rows.collect()}


def images_to_scan(files: DataFrame) -> DataFrame:
    """The image files, spread over all cores before anything joins them.

    Each core gets several tasks, so that none is left with a whole one at the end.
    """
    tasks = SCAN_TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    return runtime.spread(corpus_src.scan_image_files(files).select("image_id", "content"), tasks)


def score_windows(images: DataFrame, models: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Every window of every image scored by every model; keeps margins >=
    threshold. `images` carries image_id and content (PNG bytes), see
    images_to_scan. The images are read once for each block of models."""
    spark = images.sparkSession
    runtime.ship_package(spark)
    content = images.select("image_id", "content")

    def scan(block: dict) -> DataFrame:
        plan = spark.sparkContext.broadcast(block)
        return content.mapInArrow(lambda batches: _scan_batches(batches, plan, threshold), HITS_DDL)

    return reduce(DataFrame.unionAll, map(scan, model_blocks(models)))


def hits_as_log(hits: DataFrame) -> DataFrame:
    """Scanner hits in the hit-log layout, one run per model."""
    return hits.select(F.xxhash64("model_id").alias("run_id"),
                       F.concat(F.lit("/corpus/"), F.col("image_id")).alias("image_path"),
                       "level", F.col("x1").alias("x"), F.col("y1").alias("y"),
                       (F.col("x2") - F.col("x1")).alias("w"), (F.col("y2") - F.col("y1")).alias("h"),
                       "weight", "model_id")


def detect(images: DataFrame, models: DataFrame, threshold: float = 0.0, cutoff: float = 0.0) -> DataFrame:
    """At most one box per image and model: scan, group, best group,
    suppress and pick. Boxes are in fitted-image coordinates.

    The scan feeds the single shuffle of the box pipeline directly; each
    model is one run, and the model ids come back through a join with the
    model table rather than a second pass over hits.
    """
    log = hits_as_log(score_windows(images, models, threshold))
    runs = models.select(F.xxhash64("model_id").alias("run_id"), "model_id")
    found = boxes.hits_to_detections(log.drop("model_id"), cutoff)
    return (found.join(runs, "run_id")
            .select("model_id", F.regexp_replace("image_path", "^/corpus/", "").alias("image_id"),
                    "x1", "y1", "x2", "y2", "score"))


def pick_detection_model(models: DataFrame) -> DataFrame:
    """The default detector: a final texture model when there is one, else
    the texture preset, else the first usable model by id."""
    ranked = models.withColumn(
        "pref", F.when(F.col("model_id").contains("_FINAL") & (F.col("variant") == "texture"), 0)
                 .when(F.col("model_id").contains("texture"), 1).otherwise(2))
    first = ranked.orderBy("pref", "model_id").select("model_id").first()
    return models.filter(F.col("model_id") == first["model_id"]) if first else models.limit(0)


def evaluate_detection(test_images: DataFrame, truth: DataFrame, models: DataFrame,
                       cutoffs: tuple = (0.0, 1.2, 2.3)) -> DataFrame:
    """TP, FP, TN, FN, accuracy, precision and recall per model and cutoff
    for per-image verdicts on the test scenes. `truth`: image_id, truth."""
    found = detect(test_images, models)
    best = found.groupBy("model_id", "image_id").agg(F.max("score").alias("score"))
    # One verdict per (model, test image); images without a detection are
    # negative. Each truth row is repeated once per evaluated model, whose
    # ids come from the fixed, measured model table.
    model_ids = sorted(r["model_id"] for r in models.select("model_id").collect())
    pairs = truth.withColumn("model_id", F.explode(F.array(*[F.lit(m) for m in model_ids]))) if model_ids \
        else truth.withColumn("model_id", F.lit(None).cast("string")).limit(0)
    judged = pairs.join(best, ["model_id", "image_id"], "left")
    levels = F.array(*[F.lit(float(c)) for c in cutoffs])
    per = judged.select("model_id", "truth", "score", F.explode(levels).alias("cutoff"))
    positive = F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False))
    tally = per.groupBy("model_id", "cutoff").agg(
        F.count_if((F.col("truth") == 1) & positive).alias("tp"),
        F.count_if((F.col("truth") == 0) & positive).alias("fp"),
        F.count_if((F.col("truth") == 0) & ~positive).alias("tn"),
        F.count_if((F.col("truth") == 1) & ~positive).alias("fn"))
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return tally.select("model_id", "cutoff", "tp", "fp", "tn", "fn",
                        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total).alias("accuracy"),
                        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
                        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"))


# ---- jobs over a folder of input tables ---------------------------------

def _files(spark, tables_dir):
    return runtime.table(spark, tables_dir, "image_files")


def _usable_models(spark, tables_dir):
    from whisker.sources.models import parse_model_lines_job, usable_models
    return runtime.cut_lineage(usable_models(parse_model_lines_job(spark, tables_dir)))


def score_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = images_to_scan(_files(spark, tables_dir))
    model = pick_detection_model(_usable_models(spark, tables_dir))
    return score_windows(images, model)


def detect_faces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "detect_faces")
    images = images_to_scan(_files(spark, tables_dir))
    model = pick_detection_model(_usable_models(spark, tables_dir))
    detect(images, model).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def test_scene_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scene files named by the test lists, with the first 0/1 label per name."""
    from whisker.operators.corpus import scene_files
    from whisker.sources.labels import parse_label_list_job
    lines = parse_label_list_job(spark, tables_dir)
    first = (lines.filter(F.col("path").endswith("cat_test.txt") & F.col("label").isNotNull())
             .groupBy("name").agg(F.min_by(F.struct("label", "image_file"), F.struct("path", "line_no")).alias("t"))
             .select(F.col("t.label").alias("truth"), F.col("t.image_file").alias("file_name")))
    return (first.join(scene_files(_files(spark, tables_dir)), "file_name")
            .select("image_id", "truth"))


def evaluate_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    truth = runtime.cut_lineage(test_scene_truth(spark, tables_dir))
    files = images_to_scan(_files(spark, tables_dir))
    test_images = files.join(truth.select("image_id"), "image_id", "left_semi")
    models = _usable_models(spark, tables_dir).filter(F.col("model_id").contains("_FINAL"))
    return evaluate_detection(test_images, truth, models)
