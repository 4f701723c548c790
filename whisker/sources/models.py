"""Saved linear models: a folder `/models/<model_id>/part-0000N` holding an
optional `w` line and one line of comma-separated weights, intercept last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker import runtime
from whisker.functions.columns import segment_after, trim_space
from whisker.sources.tables import KeyedTable

DIM = 2904
MODEL_NAME_PATTERN = r"^weights_([0-9]+)_([^_]+)_([0-9]+)_([0-9.]+?)(_FINAL)?\.model$"


def variant_of_model(model_id) -> F.Column:
    return (F.when(model_id.contains("_sha_") | model_id.contains("shape"), F.lit("shape"))
            .when(model_id.contains("_tex_") | model_id.contains("texture"), F.lit("texture")))


def parse_model_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """One row per model folder: model_id, variant, n_values, weights,
    intercept and status ('ok' for dim + 1 values, else 'wrong_length').

    Both saved layouts load: the 'w' marker line and empty lines are
    skipped. Models are a handful of rows, so the per-folder aggregation is
    cheap; the weight parsing stays in JVM expressions.
    """
    text = trim_space(F.col("value"))
    kept = (lines.select(segment_after(F.col("path"), "/models/").alias("model_id"),
                         "path", "line_no", text.alias("text"))
            .filter((F.col("text") != "w") & (F.col("text") != "")))
    first = (kept.groupBy("model_id")
             .agg(F.min_by("text", F.struct("path", "line_no")).alias("text")))
    values = F.transform(F.split("text", ","), lambda t: (t).try_cast("double"))
    staged = first.withColumn("vals", values).withColumn("n_values", F.size("vals").cast("int"))
    ok = (F.col("n_values") == dim + 1) & F.forall("vals", lambda v: v.isNotNull())
    return staged.select(
        "model_id",
        variant_of_model(F.col("model_id")).alias("variant"),
        "n_values",
        F.when(ok, F.slice("vals", 1, dim)).alias("weights"),
        F.when(ok, F.element_at("vals", -1)).alias("intercept"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("wrong_length")).alias("status"))


def usable_models(models: DataFrame) -> DataFrame:
    """'ok' models that name a variant."""
    return models.filter((F.col("status") == "ok") & F.col("variant").isNotNull())


def format_model_line(weights, intercept) -> F.Column:
    """Weights then intercept, each with exactly 16 decimals, joined by ','."""
    values = F.concat(weights, F.array(intercept))
    return F.array_join(F.transform(values, lambda v: F.format_string("%.16f", v)), ",")


def export_models_text(models: DataFrame, out_root: str | None = None) -> DataFrame:
    """One text line per 'ok' model; with out_root, each model is written as
    a text folder `<out_root>/<model_id>` (no 'w' line)."""
    out = (models.filter(F.col("status") == "ok")
           .select("model_id", format_model_line(F.col("weights"), F.col("intercept")).alias("line")))
    if out_root is not None:
        runtime.write_text_folders(out, "model_id", out_root)
    return out


def model_registry_rows(models: DataFrame) -> DataFrame:
    """Provenance parsed from the folder name 'weights_<count>_<tag>_<seconds>_<error>[_FINAL].model'."""
    mid = F.col("model_id")
    matches = mid.rlike(MODEL_NAME_PATTERN)

    def part(i):
        return F.regexp_extract(mid, MODEL_NAME_PATTERN, i)

    return models.select(
        "model_id", "variant",
        F.when(matches, (part(1)).try_cast("int")).alias("fit_count"),
        F.when(matches, F.timestamp_seconds((part(3)).try_cast("long"))).alias("created_at"),
        F.when(matches, (part(4)).try_cast("double")).alias("holdout_error"),
        mid.contains("_FINAL").alias("is_final"),
        "status", "n_values")


# ---- jobs over a folder of input tables ---------------------------------

def parse_model_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_model_lines(runtime.table(spark, tables_dir, "model_lines"))


def export_models_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "models_text")
    models = runtime.cut_lineage(parse_model_lines_job(spark, tables_dir))
    export_models_text(models, out)
    return export_models_text(models)


def register_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = KeyedTable(spark, runtime.run_folder(spark, "model_registry"))
    rows = model_registry_rows(parse_model_lines_job(spark, tables_dir))
    registry.merge(rows, ["model_id"])
    # A second delivery of the same models leaves one row per model_id.
    return registry.merge(rows, ["model_id"])


# Reference SQL over the model_lines table: one parsed row per model folder.
PARSE_MODEL_LINES_SQL = r"""
WITH k AS (
  SELECT split_part(substr(path, 9), '/', 1) AS model_id, path, line_no,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS text
  FROM model_lines
), f AS (
  SELECT model_id, arg_min(text, (path, line_no)) AS text FROM k WHERE text <> 'w' AND text <> '' GROUP BY model_id
), v AS (
  SELECT model_id, list_transform(string_split(text, ','), lambda t: TRY_CAST(t AS DOUBLE)) AS vals FROM f
)
SELECT model_id,
       CASE WHEN model_id LIKE '%\_sha\_%' ESCAPE '\' OR model_id LIKE '%shape%' THEN 'shape'
            WHEN model_id LIKE '%\_tex\_%' ESCAPE '\' OR model_id LIKE '%texture%' THEN 'texture' END AS variant,
       CAST(len(vals) AS INTEGER) AS n_values,
       CASE WHEN len(vals) = 2905 AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)) THEN vals[1:2904] END
         AS weights,
       CASE WHEN len(vals) = 2905 AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)) THEN vals[2905] END
         AS intercept,
       CASE WHEN len(vals) = 2905 AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)) THEN 'ok'
            ELSE 'wrong_length' END AS status
FROM v
"""

REFERENCE_SQL = {"parse_model_lines": PARSE_MODEL_LINES_SQL}
