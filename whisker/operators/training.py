"""Training, search and evaluation of linear SVMs over example tables.

Splits are hash draws on example_id, so they are repeatable, independent of
partitioning, and keep repeated lines in one split. Fitting runs many SVMs
per pass (whisker.functions.svm): every parameter set of a grid, every
repeat, the hold-out refit and the full refit advance together.

Fits learn from all rows of a variant unless told otherwise. The rows are
shuffled to the tasks that fit; each task gets one variant's rows and keeps a
bounded part of them in memory. Errors are counted over all examples in one pass. Only fitted weights reach the driver.
"""

from __future__ import annotations

import itertools
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from whisker import runtime
from whisker.functions.columns import unit_draw
from whisker.functions.row_blocks import RowBlocks
from whisker.functions.svm import fit_in_memory
from whisker.operators.fitting import feature_matrix

DIM = 2904
SEED = 42
REPEATS = 10
HOLDOUT_FIT = 11   # dataset: all non-test rows, evaluated on the test rows
FULL_FIT = 12      # dataset: all rows, evaluated on all rows
SAMPLE_LOTS = 64
FITS_PER_TASK = 64
# A stopped search fits again only the chunks it had not finished.
SEARCH_CHUNKS = 4

# Grid axes in the order of the parameter tuple; the last axis varies fastest.
# (iterations, step, reg_param, mini_batch_fraction, initial_weights,
#  reg_type, fit_intercept, validate_data, convergence_tol)
WIDE_GRID = [
    [100, 1000],
    [0.01, 0.1, 0.5, 1.0, 2.0],
    [0.00001, 0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1],
    [1.0],
    [None],
    ["l2", None],
    [False],
    [True],
    [0.001, 0.0001],
]
NARROW_GRID = [
    [1000],
    [0.01, 0.1, 0.5],
    [0.00001, 0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5],
    [1.0],
    [None],
    ["l2", None],
    [False],
    [True],
    [0.0001],
]
# Preset parameter sets per variant: (iterations, step, reg_param, reg_type, tol).
PRESETS = {
    "shape": (1000, 0.5, 0.0001, None, 0.0001),
    "texture": (1000, 0.1, 0.001, "l2", 0.0001),
}

WIDE_GRID_ROWS = list(itertools.product(*WIDE_GRID))
NARROW_GRID_ROWS = list(itertools.product(*NARROW_GRID))

PARAMS_SCHEMA = T.StructType([
    T.StructField("param_id", T.IntegerType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("mini_batch_fraction", T.DoubleType()),
    T.StructField("initial_weights", T.ArrayType(T.DoubleType())),
    T.StructField("reg_type", T.StringType()),
    T.StructField("fit_intercept", T.BooleanType()),
    T.StructField("validate_data", T.BooleanType()),
    T.StructField("convergence_tol", T.DoubleType()),
])

# What tells the fits of a variant apart.
FIT_KEY = ["traj_id", "dataset", "cap", "tol"]
FITS_SCHEMA = ("variant string, traj_id int, dataset int, cap int, tol double, iterations_run int, "
               "weights array<double>")
FITS_ARROW = pa.schema([("variant", pa.string()), ("traj_id", pa.int32()), ("dataset", pa.int32()),
                        ("cap", pa.int32()), ("tol", pa.float64()), ("iterations_run", pa.int32()),
                        ("weights", pa.list_(pa.float64()))])
COUNTS_SCHEMA = "variant string, traj_id int, dataset int, cap int, tol double, n long, errors long"
COUNTS_ARROW = pa.schema([("variant", pa.string()), ("traj_id", pa.int32()), ("dataset", pa.int32()),
                          ("cap", pa.int32()), ("tol", pa.float64()), ("n", pa.int64()), ("errors", pa.int64())])


# ---- parameter grids ------------------------------------------------------

def grid_rows(axes) -> list[tuple]:
    rows = []
    for pid, p in enumerate(itertools.product(*axes)):
        it, step, reg, mbf, init, rtype, icpt, valid, tol = p
        rows.append((pid, int(it), float(step), float(reg), float(mbf), init, rtype, icpt, valid, float(tol)))
    return rows


def param_grid(spark: SparkSession, kind: str = "wide") -> DataFrame:
    """Ordered Cartesian product of the nine axes: 360 rows (wide) or 48
    (narrow); param_id follows the product order."""
    axes = {"wide": WIDE_GRID, "narrow": NARROW_GRID}[kind]
    return spark.createDataFrame(grid_rows(axes), PARAMS_SCHEMA)


def effective_lambda(reg_param: float, reg_type) -> float:
    if reg_type not in (None, "l2"):
        raise ValueError(f"searches and presets take no {reg_type} regularisation; see whisker.operators.refitting")
    return float(reg_param) if reg_type == "l2" else 0.0


# ---- splits ---------------------------------------------------------------

def with_split_flags(examples: DataFrame, seed: int = SEED, repeats: int = REPEATS) -> DataFrame:
    """Adds is_test (u('0') < 0.1) and val_mask, whose bit r-1 marks a
    validation row of repeat r (u(r) < 0.2); test rows carry no bits."""
    key = F.col("example_id")
    is_test = unit_draw(seed, "0", key) < 0.1
    bits = [F.when(unit_draw(seed, str(r), key) < 0.2, F.lit(1 << (r - 1))).otherwise(F.lit(0))
            for r in range(1, repeats + 1)]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask.bitwiseOR(b)
    return (examples.withColumn("is_test", is_test)
            .withColumn("val_mask", F.when(F.col("is_test"), F.lit(0)).otherwise(mask)))


def split_examples(examples: DataFrame, seed: int = SEED, repeats: int = REPEATS) -> DataFrame:
    """One row per example row and repeat: 'test', 'validate' or 'train'."""
    flagged = with_split_flags(examples, seed, repeats)
    reps = F.sequence(F.lit(1), F.lit(repeats))
    return (flagged.select("path", "line_no", "variant", "is_test", "val_mask", F.explode(reps).alias("repeat"))
            .select("path", "line_no", "variant", F.col("repeat").cast("int").alias("repeat"),
                    F.when(F.col("is_test"), "test")
                     .when(F.expr("val_mask & shiftleft(1, repeat - 1)") != 0, "validate")
                     .otherwise("train").alias("split")))


# ---- fit specifications ---------------------------------------------------

def dataset_masks(is_test: np.ndarray, val_mask: np.ndarray, dataset: int):
    """(training rows, evaluation rows) of a dataset code."""
    if dataset == FULL_FIT:
        everything = np.ones(len(is_test), dtype=bool)
        return everything, everything
    if dataset == HOLDOUT_FIT:
        return ~is_test, is_test
    validate = (val_mask & (1 << (dataset - 1))) != 0
    return (~is_test) & ~validate, validate


def trajectory_specs(params: list[tuple], datasets: list[int]):
    """Map parameter sets to shared trajectories.

    params: (param_id, iterations, step, reg_param, reg_type, tol).
    Returns (specs, links): specs are (traj_id, dataset, step, lam,
    [(cap, tol)]) and links (param_id, traj_key_index, cap, tol).
    """
    keys: dict[tuple[float, float], int] = {}
    wanted: dict[int, set] = {}
    links = []
    for pid, iters, step, reg, rtype, tol in params:
        key = (float(step), effective_lambda(reg, rtype))
        k = keys.setdefault(key, len(keys))
        wanted.setdefault(k, set()).add((int(iters), float(tol)))
        links.append((pid, k, int(iters), float(tol)))
    specs = []
    for (step, lam), k in keys.items():
        for ds in datasets:
            specs.append((k, ds, step, lam, sorted(wanted[k])))
    return specs, links


# ---- fitting --------------------------------------------------------------

def fit_sample(examples: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The rows that fits learn from: all, or when asked for at most `max_rows` of every
    variant, the first by a hash of path and line number, which name one row each.

    Hashes are ranked within lots before they are ranked within a variant, so
    no task ranks a whole variant, and only hashes are shuffled.
    """
    if max_rows is None:
        return examples
    drawn = examples.withColumn("draw", F.xxhash64("path", "line_no"))
    in_lot = F.row_number().over(Window.partitionBy("variant", "lot").orderBy("draw"))
    in_variant = F.row_number().over(Window.partitionBy("variant").orderBy("draw"))
    cuts = (drawn.select("variant", "draw", F.pmod("draw", F.lit(SAMPLE_LOTS)).alias("lot"))
            .withColumn("place", in_lot).filter(F.col("place") <= max_rows)
            .withColumn("place", in_variant).filter(F.col("place") <= max_rows)
            .groupBy("variant").agg(F.max("draw").alias("cut")))
    # one row per variant is broadcast
    return drawn.join(F.broadcast(cuts), "variant").filter("draw <= cut").drop("draw", "cut")


def _split_arrays(rows):
    """(labels, is_test, val_mask) of an Arrow batch or table."""
    return tuple(np.asarray(rows.column(name).to_numpy(zero_copy_only=False), dtype=kind)
                 for name, kind in (("label", np.float64), ("is_test", bool), ("val_mask", np.int64)))


def _fit_rows(variant: str, batches, specs: list[tuple]) -> pa.RecordBatch:
    blocks, flags = RowBlocks(), []
    for batch in batches:
        flags.append(_split_arrays(batch))
        blocks.append(feature_matrix(batch.column("features")))
    labels, is_test, val_mask = (np.concatenate(f) for f in zip(*flags))
    masks = np.array([dataset_masks(is_test, val_mask, dataset)[0] for _, dataset, _, _, _ in specs])
    state = fit_in_memory(blocks, 2.0 * labels - 1.0, masks, [s[2] for s in specs], [s[3] for s in specs],
                          [s[4] for s in specs])
    return pa.RecordBatch.from_pylist(
        [{"variant": variant, "traj_id": specs[j][0], "dataset": specs[j][1], "cap": cap, "tol": tol,
          "iterations_run": t_run, "weights": w} for (j, cap, tol), (t_run, w) in sorted(state.snapshots.items())],
        schema=FITS_ARROW)


def fit_specs(sample: DataFrame, specs_by_variant: dict) -> DataFrame:
    """Run the given trajectories on the rows of fit_sample.

    Each task runs up to FITS_PER_TASK trajectories of one variant to their
    end and gets its own copy of the variant's rows by a shuffle. Tasks of a
    variant are of equal size, and each has a partition to itself.
    """
    spark = sample.sparkSession
    runtime.ship_package(spark)
    work = []
    for v, specs in specs_by_variant.items():
        tasks = -(-len(specs) // FITS_PER_TASK)
        work += [(v, specs[i * len(specs) // tasks:(i + 1) * len(specs) // tasks]) for i in range(tasks)]
    tasks = spark.createDataFrame([(v, i) for i, (v, _) in enumerate(work)], "variant string, task int")
    # the task list is as long as the grid asks for, whatever the data
    rows = (sample.select("variant", "path", "line_no", "label", "is_test", "val_mask", "features")
            .join(F.broadcast(tasks), "variant")
            .repartitionById(max(1, len(work)), "task")
            .sortWithinPartitions("path", "line_no")
            .select("task", "label", "is_test", "val_mask", "features"))

    def fit(batches):
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is not None:
            variant, specs = work[first.column("task")[0].as_py()]
            yield _fit_rows(variant, itertools.chain([first], batches), specs)

    return rows.mapInArrow(fit, FITS_SCHEMA)


def _count_errors(batches, fits):
    """Rows judged and wrong predictions of every fit, summed over a partition."""
    totals = {v: np.zeros((2, len(keys)), dtype=np.int64) for v, (keys, _, _, _) in fits.value.items()}
    for batch in batches:
        variants = np.array(batch.column("variant").to_pylist(), dtype=object)
        labels, is_test, val_mask = _split_arrays(batch)
        X = feature_matrix(batch.column("features"))
        for v, (_, datasets, column, W) in fits.value.items():
            mine = variants == v
            if not mine.any():
                continue
            judged = np.stack([dataset_masks(is_test[mine], val_mask[mine], d)[1] for d in datasets], axis=1)[:, column]
            wrong = (X[mine] @ W > 0) != (labels[mine] > 0)[:, None]
            totals[v] += judged.sum(axis=0), (judged & wrong).sum(axis=0)
    yield pa.RecordBatch.from_pylist(
        [{"variant": v, "traj_id": k[0], "dataset": k[1], "cap": k[2], "tol": k[3], "n": int(n), "errors": int(e)}
         for v, (keys, _, _, _) in fits.value.items() for k, n, e in zip(keys, *totals[v])], schema=COUNTS_ARROW)


def with_errors(fits: DataFrame, examples: DataFrame) -> DataFrame:
    """Fits with the rows they are judged on (eval_n) and those they get wrong
    (eval_errors), counted over all examples in one pass.

    All fits are broadcast: their number is set by the grid, not by the data
    (about 110 MB for the wide grid and two variants).
    """
    by_variant: dict[str, list] = {}
    for r in fits.select("variant", *FIT_KEY, "weights").toArrow().to_batches():
        for v, *key, w in zip(*(r.column(i).to_pylist() for i in range(5)), feature_matrix(r.column("weights"))):
            by_variant.setdefault(v, []).append((tuple(key), w))
    packed = {}
    for v, found in by_variant.items():
        datasets, column = np.unique([key[1] for key, _ in found], return_inverse=True)
        packed[v] = ([key for key, _ in found], datasets.tolist(), column, np.stack([w for _, w in found], axis=1))
    plan = fits.sparkSession.sparkContext.broadcast(packed)
    counted = (examples.select("variant", "label", "is_test", "val_mask", "features")
               .mapInArrow(lambda batches: _count_errors(batches, plan), COUNTS_SCHEMA)
               .groupBy("variant", *FIT_KEY).agg(F.sum("n").alias("eval_n"), F.sum("errors").alias("eval_errors")))
    return fits.join(counted, ["variant", *FIT_KEY])


# ---- single fits, prediction and error rates -----------------------------

def train_svm(examples: DataFrame, presets: dict | None = None, max_fit_rows: int | None = None) -> DataFrame:
    """One model per variant, fitted with its parameter set (default: the
    variant's preset) on all its rows, or on `max_fit_rows` of them when given;
    train_error is over all of them. Labels must be 0 or 1."""
    presets = presets or PRESETS
    flagged = runtime.cut_lineage(with_split_flags(examples.filter(F.col("label").isin(0.0, 1.0))))
    specs = {}
    for v, (it, step, reg, rtype, tol) in presets.items():
        specs[v], _links = trajectory_specs([(0, it, step, reg, rtype, tol)], [FULL_FIT])
    fits = with_errors(runtime.cut_lineage(fit_specs(fit_sample(flagged, max_fit_rows), specs)), flagged)
    return fits.select("variant", "iterations_run", "weights", F.lit(0.0).alias("intercept"),
                       F.try_divide(F.col("eval_errors").cast("double"), F.col("eval_n")).alias("train_error"))


def join_models(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Pair every example with every model of its variant.

    The variant key has only a few values, so a shuffle join would put a whole
    variant into one task. The models side is broadcast when its measured
    size allows; otherwise each model is replicated over salt buckets and
    examples are spread over the same buckets.
    """
    mcols = models.select("model_id", F.col("variant").alias("m_variant"), "weights", "intercept")
    size = F.size("weights") * 8 + 128
    if runtime.fits_broadcast(mcols, size):
        return examples.join(F.broadcast(mcols), examples["variant"] == mcols["m_variant"])
    salts = 64
    ex = examples.withColumn("salt", F.pmod(F.xxhash64(*examples.columns), F.lit(salts)))
    ms = mcols.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return ex.join(ms, (ex["variant"] == ms["m_variant"]) & (ex["salt"] == ms["salt"])).drop("salt")


def margin_of(weights, features, intercept):
    dot = F.aggregate(F.zip_with(weights, features, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return dot + intercept


def _complete_rows(features: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the rows that hold `length` numbers and no null."""
    fits = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(features), length), False))
    places = np.flatnonzero(fits)
    values = features.take(pa.array(places)).flatten()
    matrix = values.to_numpy(zero_copy_only=False).reshape(len(places), length)
    if values.null_count:
        whole = ~np.asarray(values.is_null()).reshape(matrix.shape).any(axis=1)
        places, matrix = places[whole], matrix[whole]
    return places, matrix


def _margin_batches(batches, models, names):
    """One record batch for each model and batch of examples, of the examples of the model's variant."""
    for batch in batches:
        for variant in pc.unique(batch.column("variant")).drop_null().to_pylist():
            rows = batch.filter(pc.equal(batch.column("variant"), variant))
            complete = {}
            for model_id, weights, intercept in models.get(variant, ()):
                margins, known = np.zeros(rows.num_rows), np.zeros(rows.num_rows, bool)
                if weights is not None:
                    if len(weights) not in complete:
                        complete[len(weights)] = _complete_rows(rows.column("features"), len(weights))
                    places, matrix = complete[len(weights)]
                    # unlike a BLAS product, this rounds equal rows alike wherever they stand
                    margins[places] = np.einsum("ij,j->i", matrix, weights) + intercept
                    known[places] = True
                yield pa.RecordBatch.from_arrays(
                    [rows.column("path"), rows.column("line_no"), pa.array([model_id] * rows.num_rows, pa.string()), rows.column("label"),
                     pa.array(margins, mask=~known)], names=names)


def predict_margins(examples: DataFrame, models: DataFrame) -> DataFrame:
    """margin = w . x + b for every example and model of equal variant;
    prediction 1.0 when the margin is strictly above 0.

    Models whose measured size allows it go to every task, which multiplies
    them with whole batches of examples. More models than that are joined. An
    example with nulls, or of another length than the weights, has no margin.
    """
    mcols = models.select(F.col("model_id").cast("string"), "variant", "weights", "intercept")
    if runtime.fits_broadcast(mcols, F.coalesce(F.size("weights"), F.lit(0)) * 8 + 128):
        runtime.ship_package(examples.sparkSession)
        by_variant: dict[str, list] = {}
        for model_id, variant, weights, intercept in mcols.collect():
            known = weights and None not in weights and intercept is not None
            by_variant.setdefault(variant, []).append((model_id, np.array(weights, np.float64) if known else None, intercept))
        shared = examples.sparkSession.sparkContext.broadcast(by_variant)
        types = dict(examples.dtypes)
        names = ["path", "line_no", "model_id", "label", "margin"]
        margins = examples.select("path", "line_no", "variant", "label", F.col("features").cast("array<double>")).mapInArrow(
            lambda batches: _margin_batches(batches, shared.value, names),
            f"path {types['path']}, line_no {types['line_no']}, model_id string, label {types['label']}, margin double")
    else:
        margin = margin_of(F.col("weights"), F.col("features"), F.col("intercept"))
        margins = join_models(examples, models).select("path", "line_no", "model_id", "label", margin.alias("margin"))
    return margins.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))


def error_rates(predictions: DataFrame) -> DataFrame:
    """Rows, wrong predictions and error rate per model."""
    return (predictions.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("prediction") != F.col("label")).alias("errors"))
            .withColumn("error", F.col("errors") / F.col("n")))


def ranking_metrics(predictions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Areas under the ROC and PR curves per model, exact.

    Thresholds are the distinct margins, high to low. Counts per distinct
    margin are range-partitioned by (model, margin desc); cumulative counts
    come from a per-partition prefix plus the totals of earlier partitions
    (a table of partitions x models rows), so no task holds a whole model.
    """
    spark = predictions.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pts = (predictions.select("model_id", (F.col("margin") + F.lit(0.0)).alias("m"), "label")
           .groupBy("model_id", "m")
           .agg(F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") != 1.0).alias("neg"))
           .repartitionByRange(n_parts, "model_id", F.col("m").desc())
           .withColumn("pid", F.spark_partition_id()))
    pts = runtime.cut_lineage(pts)
    part_tot = pts.groupBy("model_id", "pid").agg(F.sum("pos").alias("p_pos"), F.sum("neg").alias("p_neg"))
    before = Window.partitionBy("model_id").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (part_tot.withColumn("off_pos", F.coalesce(F.sum("p_pos").over(before), F.lit(0)))
               .withColumn("off_neg", F.coalesce(F.sum("p_neg").over(before), F.lit(0)))
               .select("model_id", "pid", "off_pos", "off_neg"))
    totals = pts.groupBy("model_id").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # offsets and totals hold one row per (model, partition) and per model;
    # AQE broadcasts them when they measure small
    within = Window.partitionBy("model_id", "pid").orderBy(F.col("m").desc())
    cum = (pts.join(offsets, ["model_id", "pid"])
           .withColumn("tp", F.col("off_pos") + F.sum("pos").over(within))
           .withColumn("fp", F.col("off_neg") + F.sum("neg").over(within))
           .withColumn("tp0", F.col("tp") - F.col("pos"))
           .withColumn("fp0", F.col("fp") - F.col("neg"))
           .join(totals, "model_id"))
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    tp, fp, tp0, fp0 = (F.col(c).cast("double") for c in ("tp", "fp", "tp0", "fp0"))
    roc_piece = F.try_divide(fp - fp0, N) * F.try_divide(tp + tp0, P) / 2.0
    prec = F.try_divide(tp, tp + fp)
    prec0 = F.try_divide(tp0, tp0 + fp0)
    recall_step = F.try_divide(tp - tp0, P)
    # The PR curve starts at (0, precision at the first threshold), so the
    # first piece has equal ends.
    pr_piece = recall_step * (prec + F.coalesce(prec0, prec)) / 2.0
    areas = (cum.groupBy("model_id", "P", "N")
             .agg(F.sum(roc_piece).alias("roc_auc"), F.sum(pr_piece).alias("pr_auc")))
    has_both = (F.col("P") > 0) & (F.col("N") > 0)
    return areas.select("model_id", F.when(has_both, F.col("roc_auc")).alias("roc_auc"),
                        F.when(has_both, F.col("pr_auc")).alias("pr_auc"))


# ---- grid search ----------------------------------------------------------

def _variants(examples: DataFrame) -> list[str]:
    return sorted(r["variant"] for r in examples.select("variant").distinct().collect())


def run_search_fits(examples: DataFrame, params: DataFrame, variants: list[str] | None = None,
                    state_dir: str | None = None, max_fit_rows: int | None = None):
    """Fit every parameter set of `params` per variant: ten repeats, the
    hold-out refit and the full refit, as shared trajectories.

    With a state_dir the fits are written in chunks of trajectories; a
    restarted run reads finished chunks back instead of refitting them.
    Returns (fits DataFrame, links DataFrame mapping param_id to fits).
    """
    spark = examples.sparkSession
    if not params.filter("mini_batch_fraction <> 1 OR initial_weights IS NOT NULL OR fit_intercept").isEmpty():
        raise ValueError("searches fit all rows from zero weights without an intercept; see whisker.operators.refitting")
    flagged = runtime.cut_lineage(with_split_flags(examples.filter(F.col("label").isin(0.0, 1.0))))
    variants = variants or _variants(flagged)
    prows = [(r["param_id"], r["iterations"], r["step"], r["reg_param"], r["reg_type"], r["convergence_tol"])
             for r in params.orderBy("param_id").collect()]
    datasets = list(range(1, REPEATS + 1)) + [HOLDOUT_FIT, FULL_FIT]
    specs, links = trajectory_specs(prows, datasets)
    link_rows = [(v, pid, traj, cap, tol) for v in variants for pid, traj, cap, tol in links]
    links_df = spark.createDataFrame(link_rows, "variant string, param_id int, traj_id int, cap int, tol double")
    sample = fit_sample(flagged.filter(F.col("variant").isin(variants)), max_fit_rows)
    if state_dir is None:
        return with_errors(runtime.cut_lineage(fit_specs(sample, dict.fromkeys(variants, specs))), flagged), links_df
    paths = [f"{state_dir}/fits/chunk={i}" for i in range(SEARCH_CHUNKS)]
    missing = [i for i, path in enumerate(paths) if not runtime.finished(spark, path)]
    if missing:
        sample = runtime.cut_lineage(sample)

        def write_chunk(i: int) -> None:
            chunk = [s for s in specs if s[0] % SEARCH_CHUNKS == i]
            fit_specs(sample, dict.fromkeys(variants, chunk)).write.mode("overwrite").parquet(paths[i])

        # one job for each chunk, side by side, so that each is kept as soon as it is done
        with ThreadPoolExecutor(len(missing)) as jobs:
            list(jobs.map(inheritable_thread_target(spark)(write_chunk), missing))
    return with_errors(spark.read.schema(FITS_SCHEMA).parquet(*paths), flagged), links_df


def trials_from_fits(fits: DataFrame, links: DataFrame) -> DataFrame:
    """(variant, param_id, repeat, n, errors, error) from the repeat fits."""
    rep = fits.filter(F.col("dataset") <= REPEATS)
    return (links.join(rep, ["variant", "traj_id", "cap", "tol"])
            .select("variant", "param_id", F.col("dataset").alias("repeat"),
                    F.col("eval_n").alias("n"), F.col("eval_errors").alias("errors"),
                    F.when(F.col("eval_n") > 0, F.col("eval_errors") / F.col("eval_n")).alias("error")))


def shortlist_params(trials: DataFrame, slack: float = 0.01) -> DataFrame:
    """Per variant in param_id order with gate = 2.0: keep a set when its
    mean error < gate + slack, then gate = its mean. An ordered fold over at
    most a grid's worth of rows per variant, evaluated in the JVM."""
    means = trials.groupBy("variant", "param_id").agg(F.avg("error").alias("mean_error"))
    per_variant = means.groupBy("variant").agg(
        F.sort_array(F.collect_list(F.struct("param_id", "mean_error"))).alias("sets"))
    init = F.struct(F.lit(2.0).alias("gate"),
                    F.filter(F.array(F.struct(F.lit(0).alias("param_id"), F.lit(False).alias("kept"))),
                             lambda x: F.lit(False)).alias("out"))
    folded = F.aggregate(
        "sets", init,
        lambda acc, s: F.when(s["mean_error"] < acc["gate"] + slack,
                              F.struct(s["mean_error"].alias("gate"),
                                       F.concat(acc["out"], F.array(F.struct(s["param_id"].alias("param_id"),
                                                                             F.lit(True).alias("kept")))).alias("out")))
                        .otherwise(F.struct(acc["gate"].alias("gate"),
                                            F.concat(acc["out"], F.array(F.struct(s["param_id"].alias("param_id"),
                                                                                  F.lit(False).alias("kept")))).alias("out"))))
    decided = per_variant.select("variant", F.inline(folded["out"]))
    return means.join(decided, ["variant", "param_id"]).select("variant", "param_id", "mean_error", "kept")


def select_best_params(shortlist: DataFrame, holdout: DataFrame) -> DataFrame:
    """Walk kept sets in param_id order with best = 2.0; record a set when
    its hold-out error < best. winner marks each variant's last record.

    holdout: (variant, param_id, holdout_error)."""
    kept = shortlist.filter("kept").join(holdout, ["variant", "param_id"])
    per_variant = kept.groupBy("variant").agg(
        F.sort_array(F.collect_list(F.struct("param_id", "holdout_error"))).alias("sets"))
    init = F.struct(F.lit(2.0).alias("best"),
                    F.filter(F.array(F.struct(F.lit(0).alias("param_id"), F.lit(0.0).alias("holdout_error"))),
                             lambda x: F.lit(False)).alias("out"))
    folded = F.aggregate(
        "sets", init,
        lambda acc, s: F.when(s["holdout_error"] < acc["best"],
                              F.struct(s["holdout_error"].alias("best"),
                                       F.concat(acc["out"], F.array(s)).alias("out")))
                        .otherwise(acc))
    recorded = per_variant.select("variant", F.posexplode(folded["out"]).alias("pos", "r"),
                                  F.size(folded["out"]).alias("n"))
    return recorded.select("variant", "r.param_id", "r.holdout_error",
                           (F.col("pos") == F.col("n") - 1).alias("winner"))


def holdout_from_fits(fits: DataFrame, links: DataFrame) -> DataFrame:
    return (links.join(fits.filter(F.col("dataset") == HOLDOUT_FIT), ["variant", "traj_id", "cap", "tol"])
            .select("variant", "param_id",
                    F.when(F.col("eval_n") > 0, F.col("eval_errors") / F.col("eval_n")).alias("holdout_error"),
                    "weights", "iterations_run"))


def search_grid(examples: DataFrame, params: DataFrame, variants: list[str] | None = None,
                state_dir: str | None = None, max_fit_rows: int | None = None):
    """Repeated validation, shortlist, hold-out selection and the winner's
    refit on all rows, per variant. Returns a dict of DataFrames: trials,
    shortlist, recorded, final."""
    fits, links = run_search_fits(examples, params, variants, state_dir, max_fit_rows)
    fits = runtime.cut_lineage(fits)
    trials = trials_from_fits(fits, links)
    shortlist = shortlist_params(trials)
    holdout = holdout_from_fits(fits, links)
    recorded = select_best_params(shortlist, holdout.select("variant", "param_id", "holdout_error"))
    winners = recorded.filter("winner").select("variant", "param_id", "holdout_error")
    full = (links.join(fits.filter(F.col("dataset") == FULL_FIT), ["variant", "traj_id", "cap", "tol"])
            .select("variant", "param_id", "weights", "iterations_run",
                    F.when(F.col("eval_n") > 0, F.col("eval_errors") / F.col("eval_n")).alias("train_error")))
    final = (winners.join(full, ["variant", "param_id"])
             .select("variant", "param_id", "holdout_error", "train_error", "weights",
                     F.lit(0.0).alias("intercept")))
    recorded_models = recorded.join(holdout.select("variant", "param_id", "weights", "iterations_run"),
                                    ["variant", "param_id"])
    return {"trials": trials, "shortlist": shortlist, "recorded": recorded,
            "recorded_models": recorded_models, "final": final, "fits": fits, "links": links}


def model_folder_name(fit_count, variant, seconds, error, final: bool) -> F.Column:
    """'weights_<fit count>_<sha|tex>_<epoch seconds>_<error>[_FINAL].model'."""
    tag = F.when(variant == "shape", "sha").when(variant == "texture", "tex").otherwise(variant)
    return F.concat(F.lit("weights_"), fit_count.cast("string"), F.lit("_"), tag, F.lit("_"),
                    seconds.cast("string"), F.lit("_"), F.format_number(error, 4).alias("e"),
                    F.lit("_FINAL") if final else F.lit(""), F.lit(".model"))


def save_models(models: DataFrame, out_root: str) -> None:
    """Write each model as text (weights then intercept, %.16f) in a folder
    named after model_id, in one distributed write."""
    from whisker.sources.models import format_model_line
    lines = models.select("model_id", format_model_line(F.col("weights"), F.col("intercept")).alias("line"))
    runtime.write_text_folders(lines, "model_id", out_root)


# ---- jobs over a folder of input tables ---------------------------------

def _examples(spark, tables_dir):
    from whisker.sources.examples import examples_table
    return examples_table(spark, tables_dir)


def split_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from whisker.sources.examples import parse_example_lines_job
    return split_examples(parse_example_lines_job(spark, tables_dir))


def train_svm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_svm(_examples(spark, tables_dir)).drop("train_error")


def train_final_presets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "final_models")
    fitted = runtime.cut_lineage(train_svm(_examples(spark, tables_dir)))
    stamp = int(time.time())
    named = fitted.withColumn("model_id", F.concat(F.lit("svm_"), F.col("variant"), F.lit(f"_{stamp}_FINAL.model")))
    save_models(named, out)
    return fitted.select("variant", "iterations_run", "train_error", "weights", "intercept")


def _models(spark, tables_dir):
    from whisker.sources.models import parse_model_lines_job, usable_models
    return usable_models(parse_model_lines_job(spark, tables_dir))


def predict_margins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_margins(_examples(spark, tables_dir), _models(spark, tables_dir)).drop("label")


def error_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_rates(predict_margins(_examples(spark, tables_dir), _models(spark, tables_dir)))


def ranking_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_metrics(predict_margins(_examples(spark, tables_dir), _models(spark, tables_dir)))


def holdout_error_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples = with_split_flags(_examples(spark, tables_dir)).filter("is_test")
    preds = runtime.cut_lineage(predict_margins(examples, _models(spark, tables_dir)))
    return (error_rates(preds).join(ranking_metrics(preds), "model_id", "left")
            .select("model_id", "n", "errors", "error", "roc_auc", "pr_auc"))


def _search_folder(examples: DataFrame, params: DataFrame, job: str) -> str:
    """Where a search over these examples and parameters keeps its fits.

    The folder is named after both, so a restarted search finds what it has
    fitted, and changed examples or parameters start afresh.
    """
    def digest(df: DataFrame) -> str:
        # a sum of hashes does not depend on the order of the rows
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        return f"{row[0]}_{int(row[1] or 0) % (1 << 64):016x}"

    known = digest(examples.select("variant", "example_id", "label"))
    return f"{runtime.output_root(examples.sparkSession)}/whisker/{job}/{known}_{digest(params)}"


def _search_job(spark, tables_dir, kind, variants):
    examples = _examples(spark, tables_dir)
    params = param_grid(spark, kind)
    state = _search_folder(examples, params, f"search_{kind}")
    grid_size = len(WIDE_GRID_ROWS if kind == "wide" else NARROW_GRID_ROWS)
    result = search_grid(examples, params, variants, state_dir=state)
    if not runtime.finished(spark, f"{state}/trials"):
        result["trials"].write.mode("overwrite").parquet(f"{state}/trials")
    stamp = int(time.time())
    rec = result["recorded_models"]
    # fits run when the set was recorded: ten validation fits per set so far
    numbered = rec.withColumn("fit_count", ((F.col("param_id") + 1) * REPEATS).cast("int"))
    recorded = numbered.select(
        model_folder_name(F.col("fit_count"), F.col("variant"), F.lit(stamp), F.col("holdout_error"), False).alias("model_id"),
        "weights", F.lit(0.0).alias("intercept"))
    final = result["final"].select(
        model_folder_name(F.lit(grid_size * REPEATS), F.col("variant"), F.lit(stamp), F.col("holdout_error"), True)
        .alias("model_id"),
        "weights", "intercept")
    save_models(recorded.unionByName(final), f"{state}/models/{stamp}")
    return result["final"]


def search_svm_wide_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search_job(spark, tables_dir, "wide", None)


def search_svm_narrow_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search_job(spark, tables_dir, "narrow", ["texture"])


def repeated_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples, params = _examples(spark, tables_dir), param_grid(spark, "wide")
    state = _search_folder(examples, params, "repeated_validation")
    fits, links = run_search_fits(examples, params, state_dir=state)
    if not runtime.finished(spark, f"{state}/trials"):
        trials_from_fits(fits, links).write.mode("overwrite").parquet(f"{state}/trials")
    return spark.read.parquet(f"{state}/trials")


def shortlist_params_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fits, links = run_search_fits(_examples(spark, tables_dir), param_grid(spark, "wide"))
    return shortlist_params(trials_from_fits(runtime.cut_lineage(fits), links))


def select_best_params_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = runtime.run_folder(spark, "select_best")
    result = search_grid(_examples(spark, tables_dir), param_grid(spark, "wide"), state_dir=state)
    stamp = int(time.time())
    rec = result["recorded_models"]
    named = rec.select(model_folder_name(((F.col("param_id") + 1) * REPEATS), F.col("variant"), F.lit(stamp), F.col("holdout_error"), False)
                       .alias("model_id"), "weights", F.lit(0.0).alias("intercept"))
    save_models(named, f"{state}/models")
    return result["recorded"]

