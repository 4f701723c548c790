"""Landmark sidecars: `<image>.png.cat` text, one ignored token then 18
integers giving x, y of nine points (left eye, right eye, nose, three left-ear
points, three right-ear points)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker import runtime
from whisker.functions.columns import image_id_of, tokens

N_POINTS = 9
POINT_NAMES = ["left_eye", "right_eye", "nose", "left_ear_left", "left_ear_tip",
               "left_ear_right", "right_ear_left", "right_ear_tip", "right_ear_right"]

INT_PATTERN = r"^-?[0-9]+$"


def parse_landmarks(lines: DataFrame) -> DataFrame:
    """One row per sidecar: image_id, points (nine x/y structs), status, n_lines.

    Only line 1 counts, and copies of a line count once. status is 'short'
    when fewer than 19 tokens, 'not_integer' when one of tokens 2-19 is not an
    integer, else 'ok'; points is null unless 'ok'. One aggregation per path:
    a single shuffle on the sidecar path.
    """
    per_file = (lines.groupBy("path")
                .agg(F.min(F.when(F.col("line_no") == 1, F.col("value"))).alias("first_line"),
                     F.countDistinct("line_no").cast("int").alias("n_lines")))
    toks = tokens(F.coalesce(F.col("first_line"), F.lit("")))
    coords = F.slice(F.col("toks"), 2, 2 * N_POINTS)
    all_int = F.forall(coords, lambda t: t.rlike(INT_PATTERN))
    status = (F.when(F.size("toks") < 2 * N_POINTS + 1, F.lit("short"))
              .when(~all_int, F.lit("not_integer"))
              .otherwise(F.lit("ok")))
    ints = F.transform(coords, lambda t: (t).try_cast("int"))
    # An all-digit token too large for an int is not a usable coordinate.
    status = F.when((status == "ok") & F.exists(ints, lambda v: v.isNull()),
                    F.lit("not_integer")).otherwise(status)
    points = F.transform(
        F.sequence(F.lit(0), F.lit(N_POINTS - 1)),
        lambda i: F.struct(F.element_at(ints, i * 2 + 1).alias("x"),
                           F.element_at(ints, i * 2 + 2).alias("y")))
    return (per_file
            .withColumn("toks", toks)
            .withColumn("status", status)
            .select(
                F.regexp_replace(image_id_of(F.col("path")), r"\.cat$", "").alias("image_id"),
                F.when(F.col("status") == "ok", points).alias("points"),
                "status", "n_lines"))


def parse_landmarks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_landmarks(runtime.table(spark, tables_dir, "landmark_lines"))


# Reference SQL over the landmark_lines table: one parsed row per sidecar.
PARSE_LANDMARKS_SQL = r"""
WITH g AS (
  SELECT path, min(CASE WHEN line_no = 1 THEN value END) AS first_line,
         CAST(count(DISTINCT line_no) AS INTEGER) AS n_lines
  FROM landmark_lines GROUP BY path
), t AS (
  SELECT path, n_lines,
         regexp_split_to_array(regexp_replace(coalesce(first_line, ''), '^\s+|\s+$', '', 'g'), '[ \t]+') AS toks
  FROM g
), s AS (
  SELECT *, CASE WHEN len(toks) < 19 THEN 'short'
                 WHEN NOT list_bool_and(list_transform(toks[2:19], lambda x: regexp_full_match(x, '-?[0-9]+')))
                   THEN 'not_integer'
                 ELSE 'ok' END AS status
  FROM t
)
SELECT regexp_replace(substr(path, 9), '\.cat$', '') AS image_id,
       CASE WHEN status = 'ok' THEN list_transform(range(0, 9),
            lambda i: {'x': CAST(toks[2 + 2 * i] AS INTEGER), 'y': CAST(toks[3 + 2 * i] AS INTEGER)}) END AS points,
       status, n_lines
FROM s
"""

REFERENCE_SQL = {"parse_landmarks": PARSE_LANDMARKS_SQL}
