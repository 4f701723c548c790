"""Toxicity categories predicted by a chain of linear models.

Categories are predicted one after another. Each model sees the words of the
text and the probabilities of the categories before it. While training, those
probabilities come from models that did not see the row (out-of-fold), so a
later model learns how far the earlier ones can be trusted on new text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain as joined

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker.llm.common import documents, encoded, hash_share, text_slices
from whisker.runtime import table

#: Labelled texts the models are fitted on, at most about this many; one task holds them.
MAX_TRAINING_ROWS = 15_000
#: The models know the words found in this many training texts, and at most the commonest so many.
MIN_TEXTS, MAX_WORDS = 4, 1 << 17
FOLDS = 3
ITERATIONS = 40
PENALTY = 1e-4
CATEGORIES = ["low_quality", "toxic"]
WORD = regex.compile(r"[\p{L}\p{N}]+")


@dataclass
class ToxicityChain:
    """`weights[i]` holds category i's weight of each word (0: any text) and then of each earlier category."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row for each text, one column for each category."""
        features = _features([_distinct_words(t) for t in texts], self.words)
        found = np.zeros((len(texts), 0))
        for weights in self.weights:
            found = np.column_stack((found, _probability(weights, *features, found)))
        return found


def _distinct_words(text: bytes) -> set[str]:
    return set(WORD.findall(text.decode().lower()))


def _features(texts: list[set[str]], words: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the known words of all texts in a row, each text led by 0, and where each text begins."""
    return _in_a_row([[0, *(words[w] for w in text if w in words)] for text in texts])


def _in_a_row(texts: list) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *map(len, texts[:-1])])
    return np.fromiter(joined.from_iterable(texts), np.int32, sum(map(len, texts))), starts


def _number_words(rows: pa.Table) -> tuple[list[str], list[np.ndarray]]:
    """The known words, commonest first, and the numbers (from 1) of those in each text, led by 0.

    Texts are read slice by slice, and only their words' numbers are kept.
    """
    seen: dict[str, int] = {}
    texts = [np.fromiter((seen.setdefault(w, len(seen)) for w in _distinct_words(t)), np.int32)
             for batch in rows.select(["text"]).to_batches() for part in text_slices(batch, "text") for t in encoded(part.column("text"))]
    counts = np.zeros(len(seen), np.int64)
    for text in texts:
        counts[text] += 1
    known = sorted((w for w, i in seen.items() if counts[i] >= MIN_TEXTS), key=lambda w: (-counts[seen[w]], w))[:MAX_WORDS]
    numbers = np.zeros(len(seen), np.int32)
    numbers[[seen[w] for w in known]] = np.arange(1, len(known) + 1)
    found = (numbers[text] for text in texts)
    return known, [np.insert(own[own > 0], 0, 0) for own in found]


def _probability(weights: np.ndarray, words: np.ndarray, starts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    n = earlier.shape[1]
    margins = np.add.reduceat(weights[words], starts) + earlier @ weights[len(weights) - n:]
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _fit(words: np.ndarray, starts: np.ndarray, earlier: np.ndarray, labels: np.ndarray, n_words: int) -> np.ndarray:
    """Logistic regression by L-BFGS: each step follows the curvature that the last ones met."""
    text = np.repeat(np.arange(len(labels)), np.diff(np.append(starts, len(words))))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        chance = _probability(weights, words, starts, earlier)
        error = (chance - labels) / len(labels)
        slope = np.concatenate((np.bincount(words, error[text], n_words), earlier.T @ error))
        value = -np.log(np.where(labels == 1, chance, 1 - chance)).mean() + PENALTY / 2 * weights @ weights
        return value, slope + PENALTY * weights

    weights = np.zeros(n_words + earlier.shape[1])
    value, slope = loss(weights)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(ITERATIONS):
        direction, used = -slope, []
        for moved, turned in reversed(steps):
            used.append(moved @ direction / (moved @ turned))
            direction = direction - used[-1] * turned
        if steps:
            direction = direction * (steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]))
        for (moved, turned), share in zip(steps, reversed(used)):
            direction = direction + (share - turned @ direction / (moved @ turned)) * moved
        size = 1.0
        while (found := loss(weights + size * direction))[0] > value + 1e-4 * size * (slope @ direction) and size > 1e-6:
            size /= 2
        moved, turned = size * direction, found[1] - slope
        weights, (value, slope) = weights + moved, found
        if moved @ turned > 1e-12:
            steps = [*steps[-7:], (moved, turned)]
        if np.abs(slope).max() < 1e-6:
            break
    return weights


def _fit_chain(rows: pa.Table, categories: list[str], folds: int) -> pa.Table:
    """Word, its weights in order of the categories; earlier categories' weights stand under "0 ", "1 ", ..."""
    known, texts = _number_words(rows)
    fold = rows["fold"].to_numpy()
    found, earlier = [], np.zeros((len(texts), 0))
    for i, category in enumerate(categories):
        labels = rows[category].to_numpy().astype(float)
        found.append(_fit(*_in_a_row(texts), earlier, labels, len(known) + 1))
        if i + 1 < len(categories):
            unseen = np.zeros(len(texts))
            for k in range(folds):
                inside, outside = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
                if len(inside):
                    weights = _fit(*_in_a_row([texts[t] for t in outside]), earlier[outside], labels[outside],
                                   len(known) + 1) if len(outside) else found[-1]
                    unseen[inside] = _probability(weights, *_in_a_row([texts[t] for t in inside]), earlier[inside])
            earlier = np.column_stack((earlier, unseen))
    names = ["", *known, *(f"{i} " for i in range(len(categories) - 1))]
    weights = np.zeros((len(names), len(categories)))
    for i, own in enumerate(found):
        weights[:len(own), i] = own
    return pa.table({"word": names, "weights": pa.array(list(weights), pa.list_(pa.float64()))})


def train_chain(labelled: DataFrame, categories: list[str], text: str = "text", key: str = "doc_id",
                folds: int = FOLDS) -> ToxicityChain | None:
    """Fit one model per category, in order, on `labelled` rows (0/1 columns).

    The rows must be few enough for one task. Those with a null label are
    left out; without any row the result is None.
    """
    rows = labelled.select(F.col(text).alias("text"), F.coalesce(hash_share(folds, F.col(key), F.lit("fold")), F.lit(0)).alias("fold"),
                           *(F.col(c).cast("int").alias(c) for c in categories)).dropna(subset=categories)
    found = rows.withColumn("chain", F.lit("")).groupBy("chain").applyInArrow(
        lambda t: _fit_chain(t, categories, folds), "word string, weights array<double>").toPandas()
    if found.empty:
        return None
    weights = np.stack(found["weights"])
    n_words = len(found) - len(categories) + 1
    words = {word: i for i, word in enumerate(found["word"][:n_words]) if i}
    return ToxicityChain(categories, words, [weights[:n_words + i, i] for i in range(len(categories))])


def score_toxicity(docs: DataFrame, chain: ToxicityChain | None, categories: list[str], text: str = "text") -> DataFrame:
    """Add `p_<category>` for each category to every row of `docs`.

    A null or empty text has the probabilities of a text without known words;
    without a trained chain all are 0. Input columns of the same names are
    replaced.
    """
    names = [f"p_{c}" for c in categories]
    docs = docs.drop(*names)
    if chain is None:
        return docs.withColumns({n: F.lit(0.0) for n in names})
    columns = docs.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), *(f"`{n}` double" for n in names)])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                found = shared.value.probabilities(encoded(part.column(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(p) for p in found.T.copy())], names=[*columns, *names])

    return docs.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts with their labels: all of them, or a hash sample of about `max_rows`.

    A document labelled more than once counts as toxic, or as poor, if any of
    its labels says so.
    """
    per_doc = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        (1 - F.min("quality")).alias("low_quality"), F.max("toxic").alias("toxic"))
    total = per_doc.count()
    if total > max_rows:
        lowest = -(1 << 63)
        per_doc = per_doc.where(F.xxhash64("doc_id") < lowest + (max_rows << 64) // total)
    # the sample is bounded by max_rows, so the texts stay where they are
    return docs.select("doc_id", "text").join(F.broadcast(per_doc), "doc_id")


def with_toxicity(docs: DataFrame, training_docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add `p_low_quality`, `p_toxic` and `toxic` to every document."""
    chain = train_chain(labelled_sample(training_docs, labels), CATEGORIES)
    return score_toxicity(docs.drop("toxic"), chain, CATEGORIES).withColumn("toxic", F.col("p_toxic") >= threshold)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its category probabilities and whether it is toxic."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return with_toxicity(docs, docs, table(spark, tables_dir, "labels")).select(
        "doc_id", "toxic", "p_toxic", "p_low_quality")
