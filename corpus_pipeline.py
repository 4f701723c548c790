"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept, written as Parquet in
between. A stage takes (spark, docs, tables_dir); all but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker.llm import language, packing, repeated_passages, simhash, toxicity
from whisker.llm.common import documents, staged
from whisker.runtime import ship_package, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic."""
    scored = toxicity.with_toxicity(docs, docs, table(spark, tables_dir, "labels"))
    return scored.where("NOT toxic").select(docs.columns)


def drop_undetermined(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a letter in them, each with the `lang` that its text is found to be in.

    If no document has a `lang`, there is none to predict, and it stays null.
    """
    ship_package(spark)
    model = language.train_languages(docs)
    found = language.with_language(docs.where(F.col("text").rlike(r"\p{L}")), model)
    predicted = F.nullif(F.col("lang_pred"), F.lit(language.UNDETERMINED))
    return found.withColumn("lang", F.coalesce(predicted, "lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur before; those with nothing left go."""
    ship_package(spark)
    cut = repeated_passages.remove_repeated_passages(docs)
    return cut.where("n_removed = 0 OR n_removed < n_words").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of one language each."""
    ship_package(spark)
    return packing.pack_documents(docs, apart="lang")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns what the last one does."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
