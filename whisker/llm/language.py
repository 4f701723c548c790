"""Language identification in two steps: the language family, then the language.

Families differ plainly, so one linear model each tells them apart. Related
languages share most letter sequences; within a family, a linear support
vector machine for each two of its languages decides on the few that differ,
and the language that wins most of its comparisons is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker.llm.common import documents, encoded, text_slices

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "rm", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"), "celtic": ("br", "cy", "ga", "gd"), "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "sd", "ur"),
    "semitic": ("am", "ar", "he", "mt"), "dravidian": ("kn", "ml", "ta", "te"), "malayic": ("id", "jv", "ms", "su"),
}
UNDETERMINED = "und"
SLOTS = 1 << 12
#: Texts of each language that the models are fitted on, at most about this many.
MAX_ROWS_PER_LANGUAGE = 1_500
LETTER = regex.compile(r"\p{L}")


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def _sequences(text: bytes) -> np.ndarray:
    """Slots of all two- and three-byte sequences of a text, white space unified."""
    text = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    two = text[:-1] << np.uint32(8) | text[1:]
    three = two[:-1] << np.uint32(8) | text[2:]
    found = np.concatenate((two + np.uint32(1 << 24), three)) * np.uint32(2654435761)
    return found >> np.uint32(32 - SLOTS.bit_length() + 1)


@dataclass
class LanguageModel:
    """Weights per slot and model; the first models are the families', then the pairs'."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and a score from 0 to 1: how sure the family and the language are."""
        if not self.languages or not LETTER.search(text.decode()):
            return UNDETERMINED, 0.0
        slots = np.bincount(_sequences(text), minlength=SLOTS)
        counts = np.sqrt(slots)
        margins = counts / np.linalg.norm(counts) @ self.weights + self.intercepts
        sure = 1 / (1 + np.exp(-2 * margins))
        score = 1.0
        family = self.families[0]
        if len(self.families) > 1:
            best = int(margins[:len(self.families)].argmax())
            family, score = self.families[best], float(sure[best])
        members = [name for name in self.languages if family_of(name) == family]
        won = dict.fromkeys(members, 0)
        support = dict.fromkeys(members, 0.0)
        for (first, second), p in zip(self.pairs, sure[len(self.families) if len(self.families) > 1 else 0:]):
            if first in won:
                won[first if p >= 0.5 else second] += 1
                support[first] += p
                support[second] += 1 - p
        winner = max(members, key=lambda name: (won[name], support[name]))
        return winner, score * (support[winner] / (len(members) - 1) if len(members) > 1 else 1.0)


def _features(rows: DataFrame) -> DataFrame:
    """`lang` and the vector of square-rooted sequence counts, of length one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                for start in range(0, part.num_rows, 256):
                    few = part.slice(start, 256)
                    counts = np.sqrt([np.bincount(_sequences(t), minlength=SLOTS) for t in encoded(few.column("text"))])
                    counts /= np.linalg.norm(counts, axis=1, keepdims=True)
                    yield pa.RecordBatch.from_arrays(
                        [few.column("lang"), pa.ListArray.from_arrays(np.arange(0, counts.size + 1, SLOTS, np.int32), counts.ravel())],
                        names=["lang", "counts"])

    return rows.select("lang", "text").mapInArrow(run, "lang string, counts array<double>").select(
        "lang", array_to_vector("counts").alias("features"))


def train_languages(labelled: DataFrame, key: str = "doc_id", max_rows: int = MAX_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the models on rows with `text` and `lang`, about `max_rows` of each language.

    Rows without a language or a letter are left out. With no rows at all the
    model predicts nothing but `und`.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    below = F.lit(False)
    for name, n in counts.items():
        chosen = F.lit(True) if n <= max_rows else F.xxhash64(key) < -(1 << 63) + (max_rows << 64) // n
        below = F.when(F.col("lang") == name, chosen).otherwise(below)
    rows = _features(usable.where(below)).persist()

    def fit(df: DataFrame, positive) -> tuple[np.ndarray, float]:
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(
            df.select("features", positive.cast("double").alias("label")))
        return model.coefficients.toArray(), model.intercept

    try:
        families = sorted({family_of(name) for name in languages})
        pairs = [p for p in combinations(languages, 2) if family_of(p[0]) == family_of(p[1])]
        fitted = [fit(rows, F.col("lang").isin([n for n in languages if family_of(n) == f]))
                  for f in (families if len(families) > 1 else [])]
        fitted += [fit(rows.where(F.col("lang").isin(*pair)), F.col("lang") == pair[0]) for pair in pairs]
    finally:
        rows.unpersist()
    weights = np.array([w for w, _ in fitted]).reshape(-1, SLOTS).T
    return LanguageModel(languages, families, pairs, weights, np.array([b for _, b in fitted]))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` from the text alone; null or letterless texts are `und`.

    Input columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "lang_pred string, score double"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                names, scores = zip(*map(shared.value.predict, encoded(part.column(text))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*columns, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", held_out)
    model = train_languages(docs.where("NOT coalesce(held_out, false)"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
