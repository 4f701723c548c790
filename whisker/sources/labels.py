"""Label lists: lines `<name> <label>` naming scene image `<name>.png`, where
1 marks a cat face, -1 none and 0 a difficult case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker import runtime
from whisker.functions.columns import tokens, trim_space


def parse_label_list(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: path, line_no, name, image_file,
    label_text (token 2 or null) and label (1 for '1', 0 for '-1', else null).

    Repeated and conflicting names keep their own rows. A narrow projection.
    """
    toks = tokens(F.col("value"))
    parsed = (lines.filter(trim_space(F.col("value")) != "")
              .select("path", F.col("line_no").cast("int").alias("line_no"),
                      toks.getItem(0).alias("name"),
                      F.try_element_at(toks, F.lit(2)).alias("label_text")))
    return parsed.select(
        "path", "line_no", "name",
        F.concat(F.col("name"), F.lit(".png")).alias("image_file"),
        "label_text",
        F.when(F.col("label_text") == "1", F.lit(1))
         .when(F.col("label_text") == "-1", F.lit(0))
         .cast("int").alias("label"))


def label_conflicts(parsed: DataFrame) -> DataFrame:
    """Names listed on two or more lines: n_lines, the sorted distinct label
    texts and whether they disagree. One aggregation keyed by name."""
    return (parsed.groupBy("name")
            .agg(F.count(F.lit(1)).cast("int").alias("n_lines"),
                 F.array_sort(F.collect_set("label_text")).alias("labels"))
            .filter(F.col("n_lines") >= 2)
            .withColumn("conflict", F.size("labels") > 1))


def parse_label_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_label_list(runtime.table(spark, tables_dir, "label_lines"))


def label_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_conflicts(parse_label_list_job(spark, tables_dir))


# Reference SQL over the label_lines table: parsed label-list lines.
PARSE_LABEL_LIST_SQL = r"""
WITH t AS (
  SELECT path, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM label_lines
), s AS (
  SELECT path, line_no, regexp_split_to_array(v, '[ \t]+') AS toks FROM t WHERE v <> ''
)
SELECT path, CAST(line_no AS INTEGER) AS line_no, toks[1] AS name, toks[1] || '.png' AS image_file,
       CASE WHEN len(toks) >= 2 THEN toks[2] END AS label_text,
       CASE WHEN len(toks) >= 2 AND toks[2] = '1' THEN 1
            WHEN len(toks) >= 2 AND toks[2] = '-1' THEN 0 END AS label
FROM s
"""

# Reference SQL: names on two or more parsed lines and their distinct labels.
LABEL_CONFLICTS_SQL = r"""
WITH p AS (""" + PARSE_LABEL_LIST_SQL + r""")
SELECT name, CAST(count(*) AS INTEGER) AS n_lines,
       coalesce(list_sort(list_distinct(list(label_text) FILTER (WHERE label_text IS NOT NULL))), []::VARCHAR[]) AS labels,
       len(coalesce(list_distinct(list(label_text) FILTER (WHERE label_text IS NOT NULL)), []::VARCHAR[])) > 1 AS conflict
FROM p GROUP BY name HAVING count(*) >= 2
"""

REFERENCE_SQL = {"parse_label_list": PARSE_LABEL_LIST_SQL, "label_conflicts": LABEL_CONFLICTS_SQL}
