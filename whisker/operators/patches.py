"""Aligned face patches, background patches and their descriptors.

The alignment plan (border, shift, rotation, scale, crop) is computed with
Spark column expressions from the landmarks and the image size, without
touching pixels. Pixel work then happens in one Arrow map per image: decode,
gray, warp, crop and, for featurization, the descriptor, so decoded pixels
never cross a shuffle. The only shuffle joins small per-image rows (plan or
landmarks) to the compressed file bytes; Spark turns it into a broadcast join
on its own when the small side measures under its threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whisker import runtime
from whisker.functions.arrow import emit_bounded, iter_rows
from whisker.functions.columns import folder_of, image_id_of, is_image_file
from whisker.functions.imaging import (TRAINING_HOG, HogConfig, aligned_patch, as_image, hog_descriptor, negative_patch,
                                       resize_area, to_gray)
from whisker.functions.png import decode_png
from whisker.operators.images import fitted_size
from whisker.sources import corpus as corpus_src
from whisker.sources import landmarks as landmarks_src
from whisker.sources.examples import format_example_line

PATCH = 48
# Per variant: left anchor point, right anchor point, anchor distance after
# scaling, and how far below the anchors the crop centre sits.
VARIANTS = {
    "texture": (0, 1, 30, 9),
    "shape": (4, 7, 38, 22),
}


def _r(x: Column) -> Column:
    """Round half to even, as an int."""
    return F.bround(x, 0).cast("int")


def alignment_plan(sized: DataFrame, variant: str) -> DataFrame:
    """Alignment plan per image for one variant.

    `sized` carries image_id, width, height and points (nine x/y structs).
    Adds border, shift_x, shift_y, theta, angle_deg, scale, crop_x, crop_y
    and plan_status ('ok', 'degenerate_anchors', 'crop_off_canvas').
    """
    li, ri, dist, drop = VARIANTS[variant]
    w, h = F.col("width"), F.col("height")
    pts = F.col("points")
    b = F.abs(h - w)
    staged = (sized
              .withColumn("border", b.cast("int"))
              .withColumn("cW", w + 2 * F.col("border"))
              .withColumn("cH", h + 2 * F.col("border"))
              .withColumn("cx", _r(F.col("cW") / 2.0))
              .withColumn("cy", _r(F.col("cH") / 2.0))
              .withColumn("shift_x", F.col("cx") - (pts[2]["x"] + F.col("border")))
              .withColumn("shift_y", F.col("cy") - (pts[2]["y"] + F.col("border")))
              .withColumn("Lx", pts[li]["x"] + F.col("border") + F.col("shift_x"))
              .withColumn("Ly", pts[li]["y"] + F.col("border") + F.col("shift_y"))
              .withColumn("Rx", pts[ri]["x"] + F.col("border") + F.col("shift_x"))
              .withColumn("Ry", pts[ri]["y"] + F.col("border") + F.col("shift_y"))
              .withColumn("theta", F.atan2(F.col("Ry") - F.col("Ly"), F.col("Rx") - F.col("Lx"))))
    cos_t, sin_t = F.cos("theta"), F.sin("theta")

    def turn(px: str, py: str):
        u = F.col(px) - F.col("cx")
        v = F.col(py) - F.col("cy")
        return _r(F.col("cx") + u * cos_t + v * sin_t), _r(F.col("cy") + v * cos_t - u * sin_t)

    lx, ly = turn("Lx", "Ly")
    rx, ry = turn("Rx", "Ry")
    staged = (staged.withColumn("Lx1", lx).withColumn("Ly1", ly).withColumn("Rx1", rx).withColumn("Ry1", ry)
              .withColumn("d", F.col("Rx1") - F.col("Lx1")))
    ok_d = F.col("d") > 0
    scale = F.when(ok_d, (F.lit(float(dist)) * F.col("cW") / F.col("d")) / F.col("cW"))
    staged = (staged.withColumn("scale", scale)
              .withColumn("Lx2", _r(F.col("Lx1") * F.col("scale")))
              .withColumn("Ly2", _r(F.col("Ly1") * F.col("scale")))
              .withColumn("Rx2", _r(F.col("Rx1") * F.col("scale")))
              .withColumn("crop_x", ((F.col("Lx2") + F.col("Rx2")) / 2.0).cast("int") - PATCH // 2)
              .withColumn("crop_y", F.col("Ly2") + drop - PATCH // 2)
              .withColumn("sW", _r(F.col("cW") * F.col("scale")))
              .withColumn("sH", _r(F.col("cH") * F.col("scale"))))
    off = ((F.col("crop_x") < 0) | (F.col("crop_y") < 0)
           | (F.col("crop_x") + PATCH > F.col("sW")) | (F.col("crop_y") + PATCH > F.col("sH")))
    status = F.when(~ok_d, "degenerate_anchors").when(off, "crop_off_canvas").otherwise("ok")
    keep = [c for c in sized.columns]
    return staged.select(
        *keep, F.lit(variant).alias("variant"), "border", "shift_x", "shift_y", "theta",
        F.degrees("theta").alias("angle_deg"),
        F.when(ok_d, F.col("scale")).alias("scale"),
        F.when(ok_d, F.col("crop_x")).alias("crop_x"),
        F.when(ok_d, F.col("crop_y")).alias("crop_y"),
        status.alias("plan_status"))


def png_size(content: Column):
    """(width, height) from the PNG header, read by JVM expressions; null
    when the bytes do not start like a PNG."""
    looks = F.hex(F.substring(content, 1, 8)) == "89504E470D0A1A0A"
    width = F.conv(F.hex(F.substring(content, 17, 4)), 16, 10).cast("long")
    height = F.conv(F.hex(F.substring(content, 21, 4)), 16, 10).cast("long")
    small = (width > 0) & (height > 0) & (width < 1 << 20) & (height < 1 << 20)
    return (F.when(looks & small, width.cast("int")), F.when(looks & small, height.cast("int")))


# ---- Arrow kernels ----------------------------------------------------------

PATCH_OUT = pa.schema([("image_id", pa.string()), ("variant", pa.string()), ("status", pa.string()),
                       ("data", pa.binary())])
FEATURE_OUT = pa.schema([("image_id", pa.string()), ("variant", pa.string()), ("status", pa.string()),
                         ("label", pa.float64()), ("features", pa.list_(pa.float64()))])
PATCH_DDL = "image_id string, variant string, status string, data binary"
FEATURE_DDL = "image_id string, variant string, status string, label double, features array<double>"
PLAN_COLS = ["image_id", "variant", "content", "pre_status", "border", "shift_x", "shift_y", "theta",
             "scale", "crop_x", "crop_y"]


def _patch_rows(batches):
    for image_id, variant, content, pre, border, sx, sy, theta, scale, cx, cy in iter_rows(batches, PLAN_COLS):
        got = decode_png(content)
        status, patch = ("undecodable", None) if got is None else (pre, None)
        if status == "ok":
            h, w, c, data = got
            patch = aligned_patch(to_gray(as_image(data, h, w, c)), border, sx, sy, theta, scale, cx, cy)
            if patch is None:
                status = "crop_off_canvas"
        yield {"image_id": image_id, "variant": variant, "status": status,
               "data": patch.tobytes() if patch is not None else None}


def _patch_batches(batches):
    yield from emit_bounded(_patch_rows(batches), PATCH_OUT, lambda r: 2400)


NEG_COLS = ["image_id", "content"]


def _negative_rows(batches, describe: bool, variants):
    for image_id, content in iter_rows(batches, NEG_COLS):
        got = decode_png(content)
        patch = None
        if got is None:
            status = "undecodable"
        else:
            h, w, c, data = got
            patch = negative_patch(to_gray(as_image(data, h, w, c)))
            status = "ok" if patch is not None else "crop_off_canvas"
        if describe:
            feats = hog_descriptor(patch, TRAINING_HOG) if patch is not None else None
            for v in variants:
                yield {"image_id": image_id, "variant": v, "status": status,
                       "label": 0.0 if feats is not None else None, "features": feats}
        else:
            yield {"image_id": image_id, "variant": None, "status": status,
                   "data": patch.tobytes() if patch is not None else None}


def _negative_patch_batches(batches):
    yield from emit_bounded(_negative_rows(batches, False, ()), PATCH_OUT, lambda r: 2400)


def _negative_feature_batches(batches):
    yield from emit_bounded(_negative_rows(batches, True, ("shape", "texture")), FEATURE_OUT, lambda r: 23300)


# ---- DataFrame operators ----------------------------------------------------

PLAN_FIELDS = ["variant", "pre_status", "border", "shift_x", "shift_y", "theta", "scale", "crop_x", "crop_y"]


def face_plans(files: DataFrame, landmarks: DataFrame, variants=("texture", "shape")) -> DataFrame:
    """One row per face image file with its content and, per variant, a plan
    struct: a pre-status from the landmarks ('no_landmarks', 'bad_landmarks'
    or the plan status) and the alignment plan. Image size comes from the
    PNG header, so nothing is decoded yet; an undecodable file is caught by
    the pixel kernel. All variants ride on one row, so each image is read,
    joined and decoded once however many variants are wanted."""
    faces = runtime.spread(
        files.filter(is_image_file(F.col("path")))
        .select(image_id_of(F.col("path")).alias("image_id"), folder_of(F.col("path")).alias("folder"), "content")
        .filter(F.col("folder") == "faces"))
    width, height = png_size(F.col("content"))
    staged = (faces.withColumn("width", width).withColumn("height", height)
              .join(landmarks.select("image_id", "points", F.col("status").alias("lm_status")), "image_id", "left"))
    for v in variants:
        planned = alignment_plan(staged, v)
        pre = (F.when(F.col("lm_status").isNull(), "no_landmarks")
               .when(F.col("lm_status") != "ok", "bad_landmarks")
               .when(F.col("width").isNull(), "undecodable")
               .otherwise(F.col("plan_status")))
        plan = F.struct(F.lit(v).alias("variant"), pre.alias("pre_status"),
                        *[F.col(c) for c in PLAN_FIELDS[2:]])
        staged = planned.select(*staged.columns, plan.alias(f"plan_{v}"))
    return staged.select("image_id", "content", F.array(*[F.col(f"plan_{v}") for v in variants]).alias("plans"))


def _face_feature_rows(batches):
    for image_id, content, plans in iter_rows(batches, ["image_id", "content", "plans"]):
        got = decode_png(content)
        gray = None
        if got is not None:
            h, w, c, data = got
            gray = to_gray(as_image(data, h, w, c))
        for p in plans:
            status, feats = ("undecodable", None) if gray is None else (p["pre_status"], None)
            if status == "ok":
                patch = aligned_patch(gray, p["border"], p["shift_x"], p["shift_y"], p["theta"], p["scale"],
                                      p["crop_x"], p["crop_y"])
                if patch is None:
                    status = "crop_off_canvas"
                else:
                    feats = hog_descriptor(patch, TRAINING_HOG)
            yield {"image_id": image_id, "variant": p["variant"], "status": status,
                   "label": 1.0 if feats is not None else None, "features": feats}


def _face_feature_batches(batches):
    yield from emit_bounded(_face_feature_rows(batches), FEATURE_OUT, lambda r: 23300)


def featurize_faces(files: DataFrame, landmarks: DataFrame, variants=("texture", "shape")) -> DataFrame:
    """Gray, aligned, described face patches with label 1, one row per face
    image file and variant; status: 'undecodable', 'no_landmarks',
    'bad_landmarks', the plan status, or 'ok'. One decode per image."""
    runtime.ship_package(files.sparkSession)
    return face_plans(files, landmarks, tuple(variants)).mapInArrow(_face_feature_batches, FEATURE_DDL)


def featurize_positives(files: DataFrame, landmarks: DataFrame, variant: str) -> DataFrame:
    """featurize_faces for one variant."""
    return featurize_faces(files, landmarks, (variant,))


def face_patches(files: DataFrame, plans: DataFrame) -> DataFrame:
    """48x48 gray patches for the rows of an alignment plan (one variant)."""
    runtime.ship_package(files.sparkSession)
    content = runtime.spread(files.filter(is_image_file(F.col("path")))
                             .select(image_id_of(F.col("path")).alias("image_id"), "content"))
    j = (plans.join(content, "image_id")
         .withColumn("pre_status", F.col("status")))
    return j.select(*PLAN_COLS).mapInArrow(_patch_batches, PATCH_DDL).select("image_id", "variant", "status", "data")


def negative_patches(negative_files: DataFrame) -> DataFrame:
    """Background patch per negative scene file that decodes."""
    runtime.ship_package(negative_files.sparkSession)
    return (negative_files.select(*NEG_COLS).mapInArrow(_negative_patch_batches, PATCH_DDL)
            .filter(F.col("status") != "undecodable").select("image_id", "status", "data"))


def featurize_negatives(negative_files: DataFrame) -> DataFrame:
    """Descriptor of the background patch per negative scene file, label 0,
    one row per variant (both share the patch)."""
    runtime.ship_package(negative_files.sparkSession)
    return negative_files.select(*NEG_COLS).mapInArrow(_negative_feature_batches, FEATURE_DDL)


def write_example_files(featurized: DataFrame, out_root: str, kind: str, mode: str = "append") -> None:
    """Append (or, by `mode`, overwrite with) ok rows to `<out_root>/<variant>/hog_<kind>.data` as text: label
    then the descriptor, %.8f, comma-separated."""
    lines = featurized.filter(F.col("status") == "ok").select(
        "variant", format_example_line(F.col("label"), F.col("features")).alias("value"))
    for variant in VARIANTS:
        lines.filter(F.col("variant") == variant).select("value").write.mode(mode).text(f"{out_root}/{variant}/hog_{kind}.data")


def append_example_files(featurized: DataFrame, out_root: str, kind: str) -> None:
    """Append the ok rows of images that are not in it yet to each variant's example file `hog_<kind>.data`.

    The images already there are kept by number of append, written after its
    lines. An append that stopped half-way is therefore done again under the
    same number, and a repeated one adds nothing. Appends must not overlap.
    """
    spark = featurized.sparkSession
    known = f"{out_root}/images_{kind}"
    done = [name for name in runtime.child_folders(spark, known) if runtime.finished(spark, f"{known}/{name}")]
    rows = featurized.filter(F.col("status") == "ok")
    if done:
        rows = rows.join(spark.read.parquet(*(f"{known}/{name}" for name in done)), ["image_id", "variant"], "left_anti")
    if rows.isEmpty():
        return
    number = 1 + max((int(name.removeprefix("append-")) for name in done), default=0)
    line = format_example_line(F.col("label"), F.col("features")).alias("value")
    for variant in VARIANTS:
        (rows.filter(F.col("variant") == variant).select(line)
         .write.mode("overwrite").text(f"{out_root}/{variant}/hog_{kind}.data/append-{number}"))
    rows.select("image_id", "variant").write.mode("overwrite").parquet(f"{known}/append-{number}")


def _describe_batches(batches, size, config):
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            found = [hog_descriptor(np.frombuffer(data, np.uint8).reshape(size, size), config)
                     if data is not None and len(data) == size * size else None for data in batch.column("data").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "features"])


def describe_patches(patch_table: DataFrame, size: int = PATCH, config: HogConfig = TRAINING_HOG) -> DataFrame:
    """Add the descriptor of each gray patch (`data` of size*size bytes) as `features`.

    Any patch extractor composes with it through DataFrame.transform. All
    other columns stay with their patch; rows whose data is missing or
    mis-sized get null. A column called features is replaced.
    """
    runtime.ship_package(patch_table.sparkSession)
    patches = runtime.spread(patch_table.drop("features"))
    schema = T.StructType([*patches.schema.fields, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return patches.mapInArrow(lambda batches: _describe_batches(batches, size, config), schema)


def _cut_box_batches(batches):
    def rows():
        for image_id, variant, content, x1, y1, x2, y2 in iter_rows(batches, ["image_id", "variant", "content", "x1", "y1", "x2", "y2"]):
            h, w, c, data = decode_png(content)
            width, height, _ = fitted_size(w, h)
            gray = to_gray(resize_area(as_image(data, h, w, c), width, height))
            box = np.zeros((y2 - y1, x2 - x1), np.uint8)
            top, left = max(y1, 0), max(x1, 0)
            inside = gray[top:max(y2, 0), left:max(x2, 0)]
            box[top - y1:top - y1 + inside.shape[0], left - x1:left - x1 + inside.shape[1]] = inside
            yield {"image_id": image_id, "variant": variant, "status": "ok", "data": resize_area(box, PATCH, PATCH).tobytes()}

    yield from emit_bounded(rows(), PATCH_OUT, lambda r: 2400)


def cut_boxes(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """48x48 gray patches of boxes (image_id, variant, x1, y1, x2, y2) in the fitted image, black outside of it."""
    runtime.ship_package(images.sparkSession)
    return images.select("image_id", "content").join(boxes, "image_id").mapInArrow(_cut_box_batches, PATCH_DDL)


# ---- jobs over a folder of input tables ---------------------------------

def _files(spark, tables_dir):
    return runtime.table(spark, tables_dir, "image_files")


def _landmarks(spark, tables_dir):
    return landmarks_src.parse_landmarks_job(spark, tables_dir)


def alignment_plan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alignment_plan over attach_landmarks rows with landmark status 'ok'
    and a decoded size, for both variants."""
    from whisker.operators.corpus import attach_landmarks
    attached = attach_landmarks(corpus_src.probe_images(_files(spark, tables_dir)), _landmarks(spark, tables_dir))
    ready = attached.filter((F.col("landmark_status") == "ok") & F.col("width").isNotNull())
    ready = runtime.cut_lineage(ready)
    plans = [alignment_plan(ready, v) for v in VARIANTS]
    return plans[0].unionByName(plans[1])


def alignment_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alignment_plan_rows(spark, tables_dir).select(
        "image_id", "variant", "border", "shift_x", "shift_y", "angle_deg", "scale",
        "crop_x", "crop_y", F.col("plan_status").alias("status"))


def _patches_job(spark, tables_dir, variant):
    plans = (alignment_plan_rows(spark, tables_dir).filter(F.col("variant") == variant)
             .withColumnRenamed("plan_status", "status"))
    return face_patches(_files(spark, tables_dir), plans)


def texture_patches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _patches_job(spark, tables_dir, "texture")


def shape_patches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _patches_job(spark, tables_dir, "shape")


def negative_scene_files(spark: SparkSession, tables_dir: str, list_name: str = "") -> DataFrame:
    """Scene files routed 'negative' by the label lists, or by those whose path ends in `list_name`, with content."""
    from whisker.operators.corpus import curate_scene_corpus, match_labels_to_files, scene_files
    from whisker.sources.labels import parse_label_list_job
    files = _files(spark, tables_dir)
    routed = curate_scene_corpus(match_labels_to_files(parse_label_list_job(spark, tables_dir), scene_files(files)))
    negatives = routed.filter((F.col("class") == "negative") & F.col("list_path").endswith(list_name)).select("image_id")
    content = runtime.spread(
        files.filter(is_image_file(F.col("path"))).select(image_id_of(F.col("path")).alias("image_id"), "content"))
    return content.join(negatives, "image_id", "left_semi")


def negative_patches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_patches(negative_scene_files(spark, tables_dir))


def example_folder(spark: SparkSession) -> str:
    """Where the featurizing jobs collect example files, run after run."""
    return f"{runtime.output_root(spark)}/whisker/examples"


def _featurize_positive_job(spark, tables_dir, variant):
    out = runtime.run_folder(spark, f"featurize_{variant}")
    feats = featurize_positives(_files(spark, tables_dir), _landmarks(spark, tables_dir), variant)
    feats.write.mode("overwrite").parquet(f"{out}/status")
    written = spark.read.parquet(f"{out}/status")
    append_example_files(written, example_folder(spark), "pos")
    return written


def featurize_texture_positives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _featurize_positive_job(spark, tables_dir, "texture")


def featurize_shape_positives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _featurize_positive_job(spark, tables_dir, "shape")


def featurize_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "featurize_negatives")
    featurize_negatives(negative_scene_files(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/status")
    written = spark.read.parquet(f"{out}/status")
    append_example_files(written, example_folder(spark), "neg")
    return written


def hog_descriptors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-preset descriptor of every aligned face patch, both variants,
    from one pass over the face images."""
    feats = featurize_faces(_files(spark, tables_dir), _landmarks(spark, tables_dir))
    return (feats.filter(F.col("status") == "ok")
            .select("image_id", "variant", F.size("features").alias("n_values"), "features"))
