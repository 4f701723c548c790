"""Detector hits to detections: grouping similar windows, choosing the best
group, overlap joins, greedy suppression and the final pick.

All steps are keyed by (run_id, image_path). A detector run emits at most one
hit per window of an image fitted to a longest side of 288, so one key holds
at most a few thousand hits however large the log grows; the test image that
every run scans is spread over runs by the run_id half of the key. Spark
keeps the hash partitioning of the first grouping, so grouping, best box,
suppression and pick share a single shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whisker import runtime
from whisker.functions.arrow import map_sorted_groups

KEY = ["run_id", "image_path"]

GROUPS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("group_id", T.IntegerType()),
    T.StructField("x1", T.IntegerType()),
    T.StructField("y1", T.IntegerType()),
    T.StructField("x2", T.IntegerType()),
    T.StructField("y2", T.IntegerType()),
    T.StructField("n_hits", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def clean_window_hits(hits: DataFrame) -> DataFrame:
    """Distinct hit rows with weight >= 0 and how often each was delivered.

    One aggregation over all columns (nulls group together), combined
    map-side so repeated deliveries shrink before the shuffle.
    """
    cols = hits.columns
    return (hits.filter(F.col("weight") >= 0)
            .groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("copies")))


def negative_hits(hits: DataFrame) -> DataFrame:
    """Hits below the zero threshold, set aside as a quarantine."""
    return hits.filter(~(F.col("weight") >= 0) | F.col("weight").isNull())


def _expand_ranges(lo: np.ndarray, hi: np.ndarray):
    """Indices (owner, position) for the half-open ranges [lo, hi)."""
    counts = np.maximum(hi - lo, 0)
    owner = np.repeat(np.arange(len(lo)), counts)
    starts = np.repeat(lo - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return owner, starts + np.arange(counts.sum())


def _similar_pairs(x, y, w, h, eps):
    """All pairs (i < j) of similar boxes without comparing every pair.

    Two boxes can only be similar when their sizes differ by at most
    2 * delta, delta = eps * (min w + min h) / 2, so boxes are taken size
    class by size class; within a pair of classes delta is fixed and a grid
    of cell delta means only the 3 x 3 neighbouring cells need checking.
    """
    x2, y2 = x + w, y + h
    sizes, cls = np.unique(np.stack([w, h], axis=1), axis=0, return_inverse=True)
    cls = cls.reshape(-1)
    members = [np.nonzero(cls == c)[0] for c in range(len(sizes))]
    firsts, seconds = [], []
    for a in range(len(sizes)):
        for b in range(a, len(sizes)):
            (wa, ha), (wb, hb) = sizes[a], sizes[b]
            delta = eps * (min(wa, wb) + min(ha, hb)) / 2.0
            if abs(wa - wb) > 2 * delta or abs(ha - hb) > 2 * delta:
                continue
            ia, ib = members[a], members[b]
            cell = max(delta, 1e-9)
            gx_b = np.floor(x[ib] / cell).astype(np.int64)
            gy_b = np.floor(y[ib] / cell).astype(np.int64)
            span = int(gy_b.max() - gy_b.min()) + 3 if len(ib) else 3
            key_b = gx_b * span + (gy_b - gy_b.min() + 1)
            order = np.argsort(key_b, kind="stable")
            sorted_keys = key_b[order]
            gx_a = np.floor(x[ia] / cell).astype(np.int64)
            gy_a = np.floor(y[ia] / cell).astype(np.int64)
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    gyo = gy_a + dy - gy_b.min() + 1
                    valid = (gyo >= 0) & (gyo < span)
                    target = (gx_a + dx) * span + gyo
                    lo = np.searchsorted(sorted_keys, target, "left")
                    hi = np.searchsorted(sorted_keys, target, "right")
                    hi = np.where(valid, hi, lo)
                    owner, pos = _expand_ranges(lo, hi)
                    i, j = ia[owner], ib[order[pos]]
                    keep = ((np.abs(x[i] - x[j]) <= delta) & (np.abs(y[i] - y[j]) <= delta)
                            & (np.abs(x2[i] - x2[j]) <= delta) & (np.abs(y2[i] - y2[j]) <= delta))
                    if a == b:
                        keep &= i < j
                    firsts.append(np.minimum(i, j)[keep])
                    seconds.append(np.maximum(i, j)[keep])
    if not firsts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(firsts), np.concatenate(seconds)


def _components(x, y, w, h, eps):
    """Connected components of the similarity relation: labels propagate
    along similar pairs to the smallest index, with pointer jumping, until
    they settle."""
    ii, jj = _similar_pairs(x, y, w, h, eps)
    labels = np.arange(len(x))
    while True:
        new = labels.copy()
        np.minimum.at(new, ii, labels[jj])
        np.minimum.at(new, jj, labels[ii])
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def group_boxes(x, y, w, h, weight, min_hits: int = 2, eps: float = 0.2):
    """Group hits (x, y, w, h, weight arrays) of one image: components of
    similar boxes, lone hits dropped, nested small groups removed.

    Returns a list of (x, y, w, h, n_hits, score) with the mean box rounded
    half to even.
    """
    x, y, w, h = (np.asarray(a, dtype=np.float64) for a in (x, y, w, h))
    weight = np.asarray(weight, dtype=np.float64)
    if len(x) == 0:
        return []
    labels = _components(x, y, w, h, eps)
    groups = []
    for lab in np.unique(labels):
        m = labels == lab
        n = int(m.sum())
        if n < min_hits:
            continue
        gx, gy, gw, gh = (int(np.rint(v[m].sum() / n)) for v in (x, y, w, h))
        groups.append((gx, gy, gw, gh, n, float(weight[m].max())))
    kept = []
    for i, (x1, y1, w1, h1, n1, s1) in enumerate(groups):
        nested = False
        for j, (xx, yy, ww, hh, n2, _s) in enumerate(groups):
            if i == j:
                continue
            dx, dy = int(np.rint(ww * eps)), int(np.rint(hh * eps))
            if (x1 >= xx - dx and y1 >= yy - dy and x1 + w1 <= xx + ww + dx
                    and y1 + h1 <= yy + hh + dy and (n2 > max(3, n1) or n1 < 3)):
                nested = True
                break
        if not nested:
            kept.append((x1, y1, w1, h1, n1, s1))
    return kept


HIT_COLUMNS = ["run_id", "image_path", "scanned_at", "level", "x", "y", "w", "h", "weight", "model_path"]


def _distinct_group(table: pa.Table):
    """(x, y, w, h, weight) arrays of a key group with copies collapsed: a
    row delivered twice shares its key, so copies always meet here."""
    cols = [c for c in HIT_COLUMNS if c in table.column_names]
    distinct = table.select(cols).group_by(cols, use_threads=False).aggregate([])

    def arr(name):
        return np.asarray(distinct.column(name).to_numpy(), dtype=np.float64)

    return arr("x"), arr("y"), arr("w"), arr("h"), arr("weight")


def _key_arrays(table: pa.Table, k: int):
    run_id = table.column("run_id")[0].as_py()
    image_path = table.column("image_path")[0].as_py()
    return pa.array([run_id] * k, pa.int64()), pa.array([image_path] * k, pa.string())


GROUPS_ARROW = pa.schema([(f.name, {"LongType": pa.int64(), "StringType": pa.string(), "IntegerType": pa.int32(),
                                    "DoubleType": pa.float64()}[type(f.dataType).__name__])
                          for f in GROUPS_SCHEMA.fields])


def _group_table(table: pa.Table):
    found = group_boxes(*_distinct_group(table))
    k = len(found)
    if k == 0:
        return None
    arr = np.array([g[:5] for g in found], dtype=np.int64).reshape(k, 5)
    run_ids, paths = _key_arrays(table, k)
    return pa.RecordBatch.from_arrays([
        run_ids, paths, pa.array(np.arange(k, dtype=np.int32)),
        pa.array(arr[:, 0].astype(np.int32)), pa.array(arr[:, 1].astype(np.int32)),
        pa.array((arr[:, 0] + arr[:, 2]).astype(np.int32)), pa.array((arr[:, 1] + arr[:, 3]).astype(np.int32)),
        pa.array(arr[:, 4].astype(np.int32)), pa.array(np.array([g[5] for g in found], dtype=np.float64))],
        schema=GROUPS_ARROW)


def group_hits_with_ids(hits: DataFrame) -> DataFrame:
    """Grouped boxes per (run_id, image_path) with a group_id per image.
    One shuffle: rows are hashed by key, and copies collapse inside the group."""
    runtime.ship_package(hits.sparkSession)
    return map_sorted_groups(hits.filter(F.col("weight") >= 0), KEY, _group_table, GROUPS_SCHEMA.simpleString())


def detect_in_image(boxes_xywh, scores, cutoff: float = 0.0, threshold: float = 0.6):
    """Best group, greedy suppression and pick for the groups of one image.

    boxes_xywh: grouped boxes (x, y, w, h); returns (x1, y1, x2, y2, score)
    or None. The same rules as best_detection, suppress_boxes and pick_box.
    """
    if len(scores) == 0:
        return None
    b = [(x, y, x + w, y + h, s) for (x, y, w, h), s in zip(boxes_xywh, scores)]
    likely = max(b, key=lambda r: (r[4], -r[1], -r[0], -r[2], -r[3]))
    if likely[4] < cutoff:
        return None
    remaining = sorted(b, key=lambda r: (r[3], r[4], r[0], r[2], r[1]), reverse=True)
    kept = []
    for cand in remaining:
        covered = False
        for k in kept:
            ow = max(0, min(k[2], cand[2]) - max(k[0], cand[0]) + 1)
            oh = max(0, min(k[3], cand[3]) - max(k[1], cand[1]) + 1)
            if ow * oh / ((cand[2] - cand[0] + 1) * (cand[3] - cand[1] + 1)) > threshold:
                covered = True
                break
        if not covered:
            kept.append(cand)
    area = (likely[2] - likely[0]) * (likely[3] - likely[1])
    best, best_ratio = None, None
    for k in kept:
        dx = min(k[2], likely[2]) - max(k[0], likely[0])
        dy = min(k[3], likely[3]) - max(k[1], likely[1])
        inter = dx * dy if dx >= 0 and dy >= 0 else 0
        if inter <= 0 or area <= 0:
            continue
        ratio = inter / area
        if ratio > threshold and (best_ratio is None or ratio > best_ratio):
            best, best_ratio = k, ratio
    if best is None:
        return None
    return best[0], best[1], best[2], best[3], likely[4]


DETECTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("x1", T.IntegerType()),
    T.StructField("y1", T.IntegerType()),
    T.StructField("x2", T.IntegerType()),
    T.StructField("y2", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


DETECTIONS_ARROW = pa.schema([("run_id", pa.int64()), ("image_path", pa.string()), ("x1", pa.int32()),
                              ("y1", pa.int32()), ("x2", pa.int32()), ("y2", pa.int32()), ("score", pa.float64())])


def _detect_table(table: pa.Table, cutoff: float):
    found = group_boxes(*_distinct_group(table))
    got = detect_in_image([g[:4] for g in found], [g[5] for g in found], cutoff)
    if got is None:
        return None
    run_ids, paths = _key_arrays(table, 1)
    return pa.RecordBatch.from_arrays(
        [run_ids, paths] + [pa.array([int(v)], pa.int32()) for v in got[:4]] + [pa.array([float(got[4])])],
        schema=DETECTIONS_ARROW)


def group_hits(hits: DataFrame) -> DataFrame:
    """Merge similar hits into groups (see group_boxes); x2 = x + w, y2 = y + h."""
    return group_hits_with_ids(hits).select(*KEY, "x1", "y1", "x2", "y2", "n_hits", "score")


def best_detection(groups: DataFrame, cutoff: float = 0.0) -> DataFrame:
    """Top-scoring group per key, ties to the smallest y1, x1, x2, y2; kept
    when its score reaches the cutoff."""
    order = F.struct(F.col("score"), -F.col("y1"), -F.col("x1"), -F.col("x2"), -F.col("y2"))
    best = groups.groupBy(*KEY).agg(F.max_by(F.struct("x1", "y1", "x2", "y2", "score"), order).alias("b"))
    return (best.select(*KEY, "b.x1", "b.y1", "b.x2", "b.y2", "b.score")
            .filter(F.col("score") >= cutoff))


def _extent(inclusive: bool) -> int:
    return 1 if inclusive else 0


def box_overlaps(groups: DataFrame, inclusive: bool = False, cell: int = 64) -> DataFrame:
    """Ordered pairs of distinct groups of one key whose boxes intersect.

    A grid join: each box is listed under the cells it touches and pairs are
    formed per (key, cell), so only nearby boxes meet; a pair is reported
    only in the cell that holds the top-left corner of its intersection.
    """
    add = _extent(inclusive)
    # both sides of the join use the groups: group the hits once
    g = runtime.cut_lineage(groups.select(*KEY, "group_id", "x1", "y1", "x2", "y2"))
    cells = (g.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x1") / cell).cast("int"),
                                                     F.floor((F.col("x2") - 1 + add) / cell).cast("int"))))
              .withColumn("cy", F.explode(F.sequence(F.floor(F.col("y1") / cell).cast("int"),
                                                     F.floor((F.col("y2") - 1 + add) / cell).cast("int")))))
    a = cells.select(*KEY, "cx", "cy", *[F.col(c).alias(f"a_{c}") for c in ["group_id", "x1", "y1", "x2", "y2"]])
    b = cells.select(*KEY, "cx", "cy", *[F.col(c).alias(f"b_{c}") for c in ["group_id", "x1", "y1", "x2", "y2"]])
    j = a.join(b, [*KEY, "cx", "cy"]).filter(F.col("a_group_id") != F.col("b_group_id"))
    dx = F.least("a_x2", "b_x2") - F.greatest("a_x1", "b_x1") + add
    dy = F.least("a_y2", "b_y2") - F.greatest("a_y1", "b_y1") + add
    owner = ((F.floor(F.greatest("a_x1", "b_x1") / cell) == F.col("cx"))
             & (F.floor(F.greatest("a_y1", "b_y1") / cell) == F.col("cy")))
    inter = F.when((dx > 0) & (dy > 0), dx.cast("long") * dy).otherwise(F.lit(0).cast("long"))
    area_a = (F.col("a_x2") - F.col("a_x1") + add).cast("long") * (F.col("a_y2") - F.col("a_y1") + add)
    area_b = (F.col("b_x2") - F.col("b_x1") + add).cast("long") * (F.col("b_y2") - F.col("b_y1") + add)
    return (j.withColumn("inter", inter).filter((F.col("inter") > 0) & owner)
            .select(*KEY, "a_x1", "a_y1", "a_x2", "a_y2", "b_x1", "b_y1", "b_x2", "b_y2", "inter",
                    F.try_divide(F.col("inter"), area_a).alias("cover_a"),
                    F.try_divide(F.col("inter"), area_b).alias("cover_b")))


def _inclusive_cover(k: Column, b: Column) -> Column:
    """Intersection of k and b over b's own area, sides counted inclusively."""
    ow = F.greatest(F.lit(0), F.least(k["x2"], b["x2"]) - F.greatest(k["x1"], b["x1"]) + 1)
    oh = F.greatest(F.lit(0), F.least(k["y2"], b["y2"]) - F.greatest(k["y1"], b["y1"]) + 1)
    area = (b["x2"] - b["x1"] + 1) * (b["y2"] - b["y1"] + 1)
    return (ow * oh).cast("double") / area


def suppress_boxes(groups: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Greedy suppression per key: take the remaining box reaching lowest
    (largest y2; ties: higher score, larger x1, larger x2), keep it, drop
    boxes whose inclusive overlap with it exceeds `threshold` of their own
    area; repeat. rank numbers kept boxes in taking order.

    Evaluated as an ordered fold in the JVM (aggregate over the sorted box
    list): a box survives when no box kept before it covers it.
    """
    boxes = groups.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("y2", "score", "x1", "x2", "y1")), asc=False).alias("boxes"))
    empty = F.filter(F.col("boxes"), lambda b: F.lit(False))
    kept = F.aggregate(
        F.col("boxes"), empty,
        lambda acc, b: F.when(F.exists(acc, lambda k: _inclusive_cover(k, b) > threshold), acc)
                        .otherwise(F.concat(acc, F.array(b))))
    return (boxes.select(*KEY, F.posexplode(kept).alias("pos", "k"))
            .select(*KEY, (F.col("pos") + 1).cast("int").alias("rank"),
                    "k.x1", "k.y1", "k.x2", "k.y2", "k.score"))


def pick_box(survivors: DataFrame, likely: DataFrame, threshold: float = 0.6) -> DataFrame:
    """The survivor covering most of the likely box (exclusive sides), when
    that share exceeds `threshold`; ties go to the smallest rank."""
    l = likely.select(*KEY, *[F.col(c).alias(f"l_{c}") for c in ["x1", "y1", "x2", "y2"]])
    j = survivors.join(l, KEY)
    dx = F.least("x2", "l_x2") - F.greatest("x1", "l_x1")
    dy = F.least("y2", "l_y2") - F.greatest("y1", "l_y1")
    inter = F.when((dx >= 0) & (dy >= 0), dx * dy).otherwise(F.lit(0))
    area = (F.col("l_x2") - F.col("l_x1")) * (F.col("l_y2") - F.col("l_y1"))
    scored = j.withColumn("inter", inter).withColumn("ratio", F.try_divide(F.col("inter").cast("double"), area))
    best = (scored.filter((F.col("inter") > 0) & (F.col("ratio") > threshold))
            .groupBy(*KEY)
            .agg(F.max_by(F.struct("x1", "y1", "x2", "y2", "ratio"),
                          F.struct(F.col("ratio"), -F.col("rank"))).alias("p")))
    return best.select(*KEY, "p.x1", "p.y1", "p.x2", "p.y2", "p.ratio")


def hits_to_detections(hits: DataFrame, cutoff: float = 0.0) -> DataFrame:
    """At most one box per (run_id, image_path): group, best group, suppress
    and pick; score is the best group's score.

    The whole chain runs inside one Arrow map over key-sorted partitions
    after a single shuffle of the hits by key (copies collapse inside the
    group). The composed
    DataFrame operators (hits_to_detections_composed) give the same rows.
    """
    runtime.ship_package(hits.sparkSession)
    return map_sorted_groups(hits.filter(F.col("weight") >= 0), KEY,
                             lambda table: _detect_table(table, cutoff), DETECTIONS_SCHEMA.simpleString())


def hits_to_detections_composed(hits: DataFrame, cutoff: float = 0.0) -> DataFrame:
    """hits_to_detections written with the separate operators; the grouped
    boxes are checkpointed once and shared by the three branches."""
    groups = runtime.cut_lineage(group_hits_with_ids(hits))
    likely = best_detection(groups, cutoff)
    survivors = suppress_boxes(groups)
    picked = pick_box(survivors, likely)
    return (picked.join(likely.select(*KEY, "score"), KEY)
            .select(*KEY, "x1", "y1", "x2", "y2", "score"))


def detection_counts_by_run(hits: DataFrame, detections: DataFrame) -> DataFrame:
    """Per run: model, rows, distinct rows, images, final detections and the
    scan time span."""
    cols = hits.columns
    per_row = hits.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_run = per_row.groupBy("run_id").agg(
        F.min("model_path").alias("model_path"),
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_hits"),
        F.countDistinct("image_path").alias("n_images"),
        F.min("scanned_at").alias("first_scanned_at"),
        F.max("scanned_at").alias("last_scanned_at"))
    detected = detections.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_detected"))
    return (per_run.join(detected, "run_id", "left")
            .select("run_id", "model_path", "n_rows", "n_hits", "n_images",
                    F.coalesce("n_detected", F.lit(0)).cast("long").alias("n_detected"),
                    "first_scanned_at", "last_scanned_at"))


def hit_score_quantiles(hits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate q25, q50, q75 and q99 of distinct hit weights per run
    (Greenwald-Khanna sketch, merged across tasks); n is exact."""
    distinct = hits.dropDuplicates()
    return distinct.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("weight", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q")
    ).select("run_id", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])])


def approx_distinct_images(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct images per model (HyperLogLog++, 1% relative
    standard deviation); null model_path is its own group."""
    return hits.groupBy("model_path").agg(F.approx_count_distinct("image_path", rsd).alias("n_images"))


def confusion_at_cutoffs(parsed_labels: DataFrame, detections: DataFrame,
                         cutoffs: tuple = (0.0, 1.2, 2.3)) -> DataFrame:
    """TP, FP, TN, FN of per-image verdicts on the test lists at each cutoff.

    Truth: the first test-list line per name with a 0/1 label. An image's
    score is its best detection over all runs, matched by scene file name;
    images never detected are negative at every cutoff.
    """
    truth = (parsed_labels.filter(F.col("path").endswith("cat_test.txt") & F.col("label").isNotNull())
             .groupBy("name").agg(F.min_by(F.struct("label", "image_file"), F.struct("path", "line_no")).alias("t"))
             .select("name", F.col("t.label").alias("truth"), F.col("t.image_file").alias("image_file")))
    scores = (detections.filter(F.col("image_path").contains("/scenes/"))
              .select(F.substring_index("image_path", "/", -1).alias("image_file"), "score")
              .groupBy("image_file").agg(F.max("score").alias("score")))
    judged = truth.join(scores, "image_file", "left")
    levels = F.array(*[F.lit(float(c)) for c in cutoffs])
    per = judged.select("truth", "score", F.explode(levels).alias("cutoff"))
    positive = F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False))
    return (per.groupBy("cutoff").agg(
        F.count_if((F.col("truth") == 1) & positive).alias("tp"),
        F.count_if((F.col("truth") == 0) & positive).alias("fp"),
        F.count_if((F.col("truth") == 0) & ~positive).alias("tn"),
        F.count_if((F.col("truth") == 1) & ~positive).alias("fn")))


# ---- jobs over a folder of input tables ---------------------------------

def _hits(spark, tables_dir):
    return runtime.table(spark, tables_dir, "window_hits")


def clean_window_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "clean_hits")
    hits = _hits(spark, tables_dir)
    negative_hits(hits).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean_window_hits(hits).write.mode("overwrite").parquet(f"{out}/hits")
    return spark.read.parquet(f"{out}/hits")


def group_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_hits(_hits(spark, tables_dir))


def best_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_detection(group_hits_with_ids(_hits(spark, tables_dir)))


def box_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_overlaps(group_hits_with_ids(_hits(spark, tables_dir)))


def suppress_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppress_boxes(group_hits_with_ids(_hits(spark, tables_dir)))


def pick_box_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    groups = runtime.cut_lineage(group_hits_with_ids(_hits(spark, tables_dir)))
    return pick_box(suppress_boxes(groups), best_detection(groups))


def detections_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hits_to_detections over the hit log, written keyed by run and image."""
    out = runtime.run_folder(spark, "detections")
    # Rows leave the grouped map hash-partitioned by (run_id, image_path);
    # writing them as they are keeps one run from landing in one task.
    hits_to_detections(_hits(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hits_to_detections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detections_table(spark, tables_dir)


def detection_counts_by_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = _hits(spark, tables_dir)
    return detection_counts_by_run(hits, hits_to_detections(hits))


def hit_score_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_score_quantiles(_hits(spark, tables_dir))


def approx_distinct_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_images(_hits(spark, tables_dir))


def confusion_at_cutoffs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from whisker.sources.labels import parse_label_list_job
    return confusion_at_cutoffs(parse_label_list_job(spark, tables_dir),
                                hits_to_detections(_hits(spark, tables_dir)))


# Reference SQL over the window_hits table: distinct non-negative hits.
CLEAN_WINDOW_HITS_SQL = r"""
SELECT run_id, image_path, scanned_at, level, x, y, w, h, weight, model_path, CAST(count(*) AS INTEGER) AS copies
FROM window_hits WHERE weight >= 0
GROUP BY run_id, image_path, scanned_at, level, x, y, w, h, weight, model_path
"""

REFERENCE_SQL = {"clean_window_hits": CLEAN_WINDOW_HITS_SQL}
