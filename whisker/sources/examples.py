"""Feature examples: headerless CSV lines, the label then 2,904 descriptor
values, stored as `/features/<variant>/<batch>/hog_{pos,neg}.data`.

Parsing keeps one array column rather than 2,905 columns, and every check is a
JVM-side higher-order function, so nothing leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker import runtime
from whisker.functions.columns import segment_after, trim_space

DIM = 2904
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

EXAMPLE_COLUMNS = ["path", "line_no", "variant", "example_id", "label", "features"]


def classify_example_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Every distinct (path, line_no) with its parse: variant, example_id,
    label, features, n_tokens and reason (null when usable).

    reason is the first failure of: 'empty', 'wrong_length', 'not_number',
    'bad_label'. Copies of a (path, line_no) collapse with dropDuplicates,
    which Spark plans as one shuffle on the key with map-side combining.
    """
    distinct = lines.dropDuplicates(["path", "line_no"])
    trimmed = trim_space(F.col("value"))
    staged = (distinct
              .select("path", F.col("line_no").cast("long").alias("line_no"),
                      trimmed.alias("text"))
              .withColumn("toks", F.split("text", ",")))
    n_tok = F.size("toks")
    # a number of the right form may still be too large for a double
    numeric = F.forall("toks", lambda t: t.rlike(NUMBER_PATTERN) & (F.abs(t.try_cast("double")) < float("inf")))
    label = (F.col("toks").getItem(0)).try_cast("double")
    reason = (F.when(F.col("text") == "", F.lit("empty"))
              .when(n_tok != dim + 1, F.lit("wrong_length"))
              .when(~numeric, F.lit("not_number"))
              .when(~label.isin(0.0, 1.0), F.lit("bad_label")))
    return staged.select(
        "path", "line_no",
        segment_after(F.col("path"), "/features/").alias("variant"),
        F.md5("text").alias("example_id"),
        F.when(reason.isNull(), label).alias("label"),
        F.when(reason.isNull(),
               F.transform(F.slice("toks", 2, dim), lambda t: t.cast("double"))).alias("features"),
        n_tok.cast("int").alias("n_tokens"),
        reason.alias("reason"))


def parse_example_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Usable examples, one row per valid distinct (path, line_no)."""
    return classify_example_lines(lines, dim).filter(F.col("reason").isNull()).select(*EXAMPLE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("path", "line_no", "reason", "n_tokens")


def write_classified(classified: DataFrame, out_path: str) -> None:
    """One pass over the input writes both the examples table and the
    quarantine, as the partitions disposition=valid / disposition=quarantine."""
    (classified
     .withColumn("disposition", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("disposition").parquet(out_path))


def format_example_line(label, features) -> F.Column:
    """label then features, each printed with exactly eight decimals, joined by ','."""
    values = F.concat(F.array(label), features)
    return F.array_join(F.transform(values, lambda v: F.format_string("%.8f", v)), ",")


def export_examples_csv(examples: DataFrame, out_path: str | None = None) -> DataFrame:
    """Fixed-format CSV text lines (31,954 characters each); written as a
    text folder, one example per line, when out_path is given."""
    out = examples.select("path", "line_no", format_example_line(F.col("label"), F.col("features")).alias("line"))
    if out_path is not None:
        out.select("line").write.mode("overwrite").text(out_path)
    return out


def class_balance(examples: DataFrame) -> DataFrame:
    """Rows and distinct examples per (variant, label)."""
    return (examples.groupBy("variant", "label")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("example_id").alias("n_distinct")))


# ---- jobs over a folder of input tables ---------------------------------

def example_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.table(spark, tables_dir, "example_lines")


def parse_example_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_example_lines(example_lines(spark, tables_dir))


def examples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and validate the example lines once, write examples and
    quarantine, and return the written examples."""
    out = runtime.run_folder(spark, "examples")
    write_classified(classify_example_lines(example_lines(spark, tables_dir)), out)
    return spark.read.parquet(out).filter(F.col("disposition") == "valid").select(*EXAMPLE_COLUMNS)


def validate_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "examples")
    write_classified(classify_example_lines(example_lines(spark, tables_dir)), out)
    return (spark.read.parquet(out).filter(F.col("disposition") == "quarantine")
            .select("path", "line_no", "reason", "n_tokens"))


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_balance(parse_example_lines_job(spark, tables_dir))


def export_examples_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = runtime.run_folder(spark, "examples_csv")
    export_examples_csv(parse_example_lines_job(spark, tables_dir), out)
    return export_examples_csv(parse_example_lines_job(spark, tables_dir))


def upsert_examples(spark: SparkSession, table_path: str, quarantine_path: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery of example lines into the examples table keyed by
    (path, line_no): a line delivered again replaces the stored row (and a
    line that now fails validation removes it), re-running a delivery changes
    nothing. The quarantine is keyed in the same way: it holds each line that
    is rejected as last delivered, with its reason.
    """
    from whisker.sources.tables import KeyedTable

    classified = runtime.cut_lineage(classify_example_lines(delivery))
    valid = classified.filter(F.col("reason").isNull()).select(*EXAMPLE_COLUMNS)
    rejected = classified.filter(F.col("reason").isNotNull()).select("path", "line_no")
    KeyedTable(spark, quarantine_path).merge(
        quarantined_lines(classified), ["path", "line_no"], deleted=valid.select("path", "line_no"))
    return KeyedTable(spark, table_path).merge(valid, ["path", "line_no"], deleted=rejected)


# Reference SQL over the example_lines table: each distinct line classified.
CLASSIFIED_EXAMPLE_LINES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (path, line_no) path, line_no, value FROM example_lines),
t AS (SELECT path, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM d),
s AS (SELECT path, line_no, v, string_split(v, ',') AS toks FROM t)
SELECT path, line_no, v, toks,
       CASE WHEN v = '' THEN 'empty'
            WHEN len(toks) <> 2905 THEN 'wrong_length'
            WHEN NOT list_bool_and(list_transform(toks,
                 lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'not_number'
            WHEN TRY_CAST(toks[1] AS DOUBLE) NOT IN (0, 1) THEN 'bad_label' END AS reason
FROM s
"""

PARSE_EXAMPLE_LINES_SQL = r"""
WITH c AS (""" + CLASSIFIED_EXAMPLE_LINES_SQL + r""")
SELECT path, line_no, split_part(substr(path, 11), '/', 1) AS variant, md5(v) AS example_id,
       CAST(toks[1] AS DOUBLE) AS label, list_transform(toks[2:], lambda x: CAST(x AS DOUBLE)) AS features
FROM c WHERE reason IS NULL
"""

VALIDATE_EXAMPLES_SQL = r"""
WITH c AS (""" + CLASSIFIED_EXAMPLE_LINES_SQL + r""")
SELECT path, line_no, reason, CAST(len(toks) AS INTEGER) AS n_tokens FROM c WHERE reason IS NOT NULL
"""

CLASS_BALANCE_SQL = r"""
SELECT variant, label, count(*) AS n_rows, count(DISTINCT example_id) AS n_distinct
FROM (""" + PARSE_EXAMPLE_LINES_SQL + r""") GROUP BY variant, label
"""

SPLIT_EXAMPLES_SQL = r"""
WITH p AS (""" + PARSE_EXAMPLE_LINES_SQL + r"""), r AS (SELECT * FROM p, range(1, 11) t(rep))
SELECT path, line_no, variant, CAST(rep AS INTEGER) AS repeat,
       CASE WHEN ('0x' || substr(md5('42:0:' || example_id), 1, 8))::BIGINT / 4294967296.0 < 0.1 THEN 'test'
            WHEN ('0x' || substr(md5('42:' || rep || ':' || example_id), 1, 8))::BIGINT / 4294967296.0 < 0.2
              THEN 'validate'
            ELSE 'train' END AS split
FROM r
"""

REFERENCE_SQL = {"parse_example_lines": PARSE_EXAMPLE_LINES_SQL, "validate_examples": VALIDATE_EXAMPLES_SQL,
                 "class_balance": CLASS_BALANCE_SQL, "split_examples": SPLIT_EXAMPLES_SQL}
