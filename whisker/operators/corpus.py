"""Corpus joins, aggregations and curation: landmarks to images, label lines
to scene files, duplicate detection, coverage reports and class routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whisker import runtime
from whisker.functions.columns import last_segment
from whisker.sources import corpus as corpus_src
from whisker.sources import examples as examples_src
from whisker.sources import labels as labels_src
from whisker.sources import landmarks as landmarks_src


def attach_landmarks(probed: DataFrame, landmarks: DataFrame) -> DataFrame:
    """One row per image in 'faces' with its size and parsed sidecar;
    landmark_status 'missing' when there is no sidecar.

    A left equi-join on image_id; parse_landmarks already has one row per
    sidecar, so a sidecar delivered twice cannot duplicate an image.
    """
    faces = probed.filter(F.col("folder") == "faces").select("image_id", "height", "width")
    return (faces.join(landmarks.select("image_id", "points", F.col("status").alias("landmark_status")),
                       "image_id", "left")
            .select("image_id", "height", "width", "points",
                    F.coalesce("landmark_status", F.lit("missing")).alias("landmark_status")))


def scene_files(files: DataFrame) -> DataFrame:
    """Scene image files keyed by their last path segment; the content column
    is pruned from the scan."""
    return (corpus_src.scan_image_files(files)
            .filter(F.col("folder") == "scenes")
            .select("image_id", last_segment(F.col("path")).alias("file_name")))


def match_labels_to_files(parsed: DataFrame, scenes: DataFrame) -> DataFrame:
    """Every parsed label line with each scene file it names (exact,
    case-sensitive file name), or one row with a null image_id."""
    joined = parsed.join(scenes, parsed["image_file"] == scenes["file_name"], "left")
    return joined.select("path", "line_no", "name", "label_text", "image_id",
                         F.col("image_id").isNotNull().alias("matched"))


def label_list_stats(matched: DataFrame) -> DataFrame:
    """Lines, names and matched lines per (list, label_text)."""
    return (matched.groupBy("path", "label_text")
            .agg(F.countDistinct("line_no").alias("n_lines"),
                 F.countDistinct("name").alias("n_names"),
                 F.countDistinct(F.when(F.col("matched"), F.col("line_no"))).alias("n_matched")))


def corpus_stats(probed: DataFrame) -> DataFrame:
    """Image files and bytes per (folder, decode status), from probe_with_digest."""
    return (probed.groupBy("folder", "status")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes")))


def duplicate_images(files: DataFrame) -> DataFrame:
    """Image files whose bytes equal another file's: path, keeper (smallest
    path of the group) and n_copies.

    Files are grouped on (length, SHA-256 of the content), computed where the
    bytes are read, so only short keys are shuffled, never the content. The
    keys are kept, so the bytes are read once.
    """
    keyed = (corpus_src.scan_image_files(files)
             .select("path", "length", F.sha2(F.col("content"), 256).alias("digest")))
    return duplicates_from_digests(runtime.cut_lineage(keyed))


def duplicates_from_digests(keyed: DataFrame) -> DataFrame:
    """duplicate_images over rows that already carry (path, length, digest)."""
    keyed = keyed.filter(F.col("length") > 0).select("path", "length", "digest")
    groups = (keyed.groupBy("length", "digest")
              .agg(F.count(F.lit(1)).cast("int").alias("n_copies"), F.min("path").alias("keeper"))
              .filter(F.col("n_copies") >= 2))
    # Groups are aggregated map-side; the join back is skew-split by AQE when
    # one content hash holds a large share of the files.
    return keyed.join(groups, ["length", "digest"]).select("path", "keeper", "n_copies")


def corpus_quality_report(files: DataFrame, probed: DataFrame, landmarks: DataFrame,
                          matched: DataFrame, duplicates: DataFrame) -> DataFrame:
    """One row per corpus folder: files, images, undecodable, small, missing
    and bad sidecars, unlabeled images and extra copies.

    Each input is reduced to one small per-image flag row before the joins,
    and everything ends in one aggregation keyed by folder.
    """
    all_files = (files.select(F.split(F.regexp_replace("path", "^/corpus/", ""), "/", 2)
                              .getItem(0).alias("folder"))
                 .groupBy("folder").agg(F.count(F.lit(1)).alias("n_files")))
    matched_ids = matched.filter("matched").select("image_id").distinct().withColumn("labeled", F.lit(True))
    copies = (corpus_src.scan_image_files(files).select("path", "image_id")
              .join(duplicates.select("path", "keeper"), "path")
              .select("image_id", (F.col("path") != F.col("keeper")).alias("extra_copy")))
    flags = (probed.select("image_id", "folder", "status", "height", "width")
             .join(landmarks.select("image_id", F.col("status").alias("sidecar_status")), "image_id", "left")
             .join(matched_ids, "image_id", "left")
             .join(copies, "image_id", "left"))
    per_folder = flags.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(F.col("status") != "ok").alias("n_undecodable"),
        F.count_if((F.col("status") == "ok") & ((F.col("width") < 48) | (F.col("height") < 48))).alias("n_small"),
        F.count_if(F.col("sidecar_status").isNull()).alias("n_no_sidecar"),
        F.count_if(F.col("sidecar_status").isNotNull() & (F.col("sidecar_status") != "ok")).alias("n_bad_sidecar"),
        F.count_if(F.col("labeled").isNull()).alias("n_unlabeled"),
        F.count_if(F.coalesce("extra_copy", F.lit(False))).alias("n_extra_copies"))
    counts = ["n_images", "n_undecodable", "n_small", "n_no_sidecar", "n_bad_sidecar",
              "n_unlabeled", "n_extra_copies"]
    return (all_files.join(per_folder, "folder", "left")
            .select("folder", "n_files", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def curate_scene_corpus(matched_lines: DataFrame) -> DataFrame:
    """Route scene files to 'positive' (label '1') or 'negative' ('-1'); the
    first routing line by (list path, line_no) decides each file.

    One aggregation keyed by image_id with min_by, combined map-side, so a
    file named by many lines costs one partial row per task.
    """
    routing = (matched_lines.filter(F.col("matched") & F.col("label_text").isin("1", "-1"))
               .select("image_id", "label_text", F.col("path").alias("list_path"), "line_no"))
    first = routing.groupBy("image_id").agg(
        F.min_by(F.struct("label_text", "list_path", "line_no"),
                 F.struct("list_path", "line_no")).alias("first"))
    return first.select(
        "image_id",
        F.when(F.col("first.label_text") == "1", "positive").otherwise("negative").alias("class"),
        F.col("first.list_path").alias("list_path"),
        F.col("first.line_no").alias("line_no"))


def assemble_training_set(examples: DataFrame, per_class: int = 9000, seed: int = 42,
                          buckets: int = 64) -> DataFrame:
    """Cap each (variant, label) at per_class rows in a repeatable hash order:
    md5('<seed>:cap:' + example_id), then path, then line_no.

    Exact top-k in two stages so no single task sorts a whole class: each of
    `buckets` hash buckets keeps its own first per_class rows, then one
    window per class ranks at most buckets * per_class survivors.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:cap:"), F.col("example_id")))
    order = [F.col("h"), F.col("path"), F.col("line_no")]
    staged = (examples.select("variant", "label", "path", "line_no", "example_id")
              .withColumn("h", h)
              .withColumn("bucket", F.pmod(F.xxhash64("path", "line_no"), F.lit(buckets))))
    local = Window.partitionBy("variant", "label", "bucket").orderBy(*order)
    survivors = staged.withColumn("r", F.row_number().over(local)).filter(F.col("r") <= per_class)
    final = Window.partitionBy("variant", "label").orderBy(*order)
    return (survivors.withColumn("r", F.row_number().over(final))
            .filter(F.col("r") <= per_class)
            .select("variant", "label", "path", "line_no", "example_id"))


def validate_landmarks(landmarks: DataFrame, probed: DataFrame) -> DataFrame:
    """Issues per sidecar (sorted): parse, no_image, undecodable, multi_line,
    coincident_eyes, coincident_ear_tips, outside."""
    img = probed.select("image_id", F.col("status").alias("image_status"), "height", "width")
    j = landmarks.join(img, "image_id", "left")
    ok = F.col("status") == "ok"
    p = F.col("points")
    decodes = F.col("image_status") == "ok"
    outside = F.exists(p, lambda q: (q["x"] < 0) | (q["y"] < 0) | (q["x"] >= F.col("width")) | (q["y"] >= F.col("height")))
    issues = F.array(
        F.when(~ok, F.lit("parse")),
        F.when(F.col("image_status").isNull(), F.lit("no_image")),
        F.when(F.col("image_status") == "undecodable", F.lit("undecodable")),
        F.when(F.col("n_lines") > 1, F.lit("multi_line")),
        F.when(ok & (p[0] == p[1]), F.lit("coincident_eyes")),
        F.when(ok & (p[4] == p[7]), F.lit("coincident_ear_tips")),
        F.when(ok & decodes & outside, F.lit("outside")))
    return j.select("image_id", F.array_sort(F.filter(issues, lambda s: s.isNotNull())).alias("issues"))


# ---- jobs over a folder of input tables ---------------------------------

def _files(spark, tables_dir):
    return runtime.table(spark, tables_dir, "image_files")


def _probed(spark, tables_dir):
    return corpus_src.probe_images(_files(spark, tables_dir))


def _matched(spark, tables_dir):
    return match_labels_to_files(labels_src.parse_label_list_job(spark, tables_dir),
                                 scene_files(_files(spark, tables_dir)))


def attach_landmarks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_landmarks(_probed(spark, tables_dir), landmarks_src.parse_landmarks_job(spark, tables_dir))


def match_labels_to_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matched(spark, tables_dir)


def label_list_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_list_stats(_matched(spark, tables_dir))


def corpus_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_stats(corpus_src.probe_with_digest(_files(spark, tables_dir)))


def duplicate_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_images(_files(spark, tables_dir))


def corpus_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir)
    # decode status and content digest from a single pass over the bytes
    probed = runtime.cut_lineage(corpus_src.probe_with_digest(files))
    return corpus_quality_report(files, probed.drop("digest"),
                                 landmarks_src.parse_landmarks_job(spark, tables_dir),
                                 _matched(spark, tables_dir), duplicates_from_digests(probed))


def curate_scene_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route scenes, write the routed manifest partitioned by class, a count
    per class and the label lines naming no file; return the routed files."""
    out = runtime.run_folder(spark, "curated_scenes")
    matched = _matched(spark, tables_dir)
    routed = curate_scene_corpus(matched)
    routed.write.mode("overwrite").partitionBy("class").parquet(f"{out}/routed")
    written = spark.read.parquet(f"{out}/routed")
    written.groupBy("class").count().write.mode("overwrite").parquet(f"{out}/per_class")
    matched.filter(~F.col("matched")).write.mode("overwrite").parquet(f"{out}/unmatched_lines")
    return written.select("image_id", "class", "list_path", "line_no")


def assemble_training_set_job(spark: SparkSession, tables_dir: str, per_class: int = 9000) -> DataFrame:
    out = runtime.run_folder(spark, "training_set")
    kept = assemble_training_set(examples_src.parse_example_lines_job(spark, tables_dir), per_class)
    kept.write.mode("overwrite").partitionBy("variant").parquet(out)
    return spark.read.parquet(out).select("variant", "label", "path", "line_no", "example_id")


def validate_landmarks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "landmark_checks")
    checked = validate_landmarks(landmarks_src.parse_landmarks_job(spark, tables_dir), _probed(spark, tables_dir))
    checked.write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    result.filter(F.size("issues") > 0).write.mode("overwrite").parquet(f"{out}_quarantine")
    return result


# Reference SQL over label_lines and image_files.
_SCENE_FILES_SQL = r"""
SELECT substr(path, 9) AS image_id, regexp_extract(path, '[^/]*$') AS file_name
FROM image_files WHERE suffix(path, '.png') AND split_part(substr(path, 9), '/', 1) = 'scenes'
"""

MATCH_LABELS_TO_FILES_SQL = (
    "WITH p AS (" + labels_src.PARSE_LABEL_LIST_SQL + "), f AS (" + _SCENE_FILES_SQL + ")\n"
    "SELECT p.path, p.line_no, p.name, p.label_text, f.image_id, f.image_id IS NOT NULL AS matched\n"
    "FROM p LEFT JOIN f ON p.image_file = f.file_name")

LABEL_LIST_STATS_SQL = (
    "WITH m AS (" + MATCH_LABELS_TO_FILES_SQL + ")\n"
    "SELECT path, label_text, count(DISTINCT line_no) AS n_lines, count(DISTINCT name) AS n_names,\n"
    "       count(DISTINCT CASE WHEN matched THEN line_no END) AS n_matched\n"
    "FROM m GROUP BY path, label_text")

CURATE_SCENE_CORPUS_SQL = (
    "WITH m AS (" + MATCH_LABELS_TO_FILES_SQL + "), r AS (\n"
    "  SELECT image_id, label_text, path, line_no,\n"
    "         row_number() OVER (PARTITION BY image_id ORDER BY path, line_no) AS rn\n"
    "  FROM m WHERE matched AND label_text IN ('1', '-1'))\n"
    "SELECT image_id, CASE WHEN label_text = '1' THEN 'positive' ELSE 'negative' END AS class,\n"
    "       path AS list_path, line_no FROM r WHERE rn = 1")

DUPLICATE_IMAGES_SQL = r"""
WITH f AS (SELECT path, content FROM image_files WHERE suffix(path, '.png') AND length > 0),
g AS (SELECT content, count(*) AS n, min(path) AS keeper FROM f GROUP BY content HAVING count(*) >= 2)
SELECT f.path, g.keeper, CAST(g.n AS INTEGER) AS n_copies FROM f JOIN g ON f.content = g.content
"""

REFERENCE_SQL = {"match_labels_to_files": MATCH_LABELS_TO_FILES_SQL, "label_list_stats": LABEL_LIST_STATS_SQL,
                 "curate_scene_corpus": CURATE_SCENE_CORPUS_SQL, "duplicate_images": DUPLICATE_IMAGES_SQL}

ASSEMBLE_TRAINING_SET_SQL = (
    "WITH p AS (" + examples_src.PARSE_EXAMPLE_LINES_SQL + "), r AS (\n"
    "  SELECT variant, label, path, line_no, example_id,\n"
    "         row_number() OVER (PARTITION BY variant, label\n"
    "                            ORDER BY md5('42:cap:' || example_id), path, line_no) AS rn\n"
    "  FROM p)\n"
    "SELECT variant, label, path, line_no, example_id FROM r WHERE rn <= 9000")

REFERENCE_SQL["assemble_training_set"] = ASSEMBLE_TRAINING_SET_SQL
