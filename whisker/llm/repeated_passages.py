"""Removing passages that occur before, in the same or another document.

A window of consecutive words is repeated if its word sequence starts earlier
too. Comparing all windows exactly would shuffle one row per word of the
corpus, so a count-min sketch goes first. Each window is counted under its
representative, the part of it (half its words) with the lowest hash: equal
windows have equal representatives, and only about one part in six is one.
Each task counts its own; the merged sketch can only overestimate, so every
window that it has seen once at most is certainly unrepeated. The rest are
grouped exactly, by 128-bit keys, to find each one's first occurrence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker.llm.common import documents, encoded, shuffle_partitions, text_slices

WINDOW_WORDS = 20
#: Cells in each of the two rows of the sketch: two bitmaps of 16 MB reach each task.
SKETCH_CELLS = 1 << 27
BLOCK_CELLS = 1 << 20
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _spans(words: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """Polynomial hash of every run of `size` words, built from runs of doubling length."""
    count = len(words) - size + 1
    run, length, factor = words, 1, base
    total, covered = np.zeros(len(words), np.uint64), 0
    while True:
        if size & length:
            total = total[:len(run) - covered] * factor + run[covered:]
            covered += length
        if covered == size:
            return total[:count]
        run = run[:-length] * factor + run[length:]
        length, factor = 2 * length, np.uint64(int(factor) ** 2 % (1 << 64))


def _extreme(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Minimum or maximum (`pick`) of every run of `size` values."""
    count, length = len(values) - size + 1, 1
    while 2 * length <= size:
        values = pick(values[:-length], values[length:])
        length *= 2
    return pick(values[:count], values[size - length:size - length + count])


def _representatives(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's representative, and the representatives by position, once each."""
    part = (window + 1) // 2
    parts = _spans(words, part, BASES[0])
    parts ^= parts >> np.uint64(29)
    parts *= np.uint64(0xBF58476D1CE4E5B9)
    width = window - part + 1
    lowest = _extreme(parts, width, np.minimum)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)))
    return lowest, parts[_extreme(padded, width, np.maximum) == parts]


def _cells(representatives: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each representative in either row; the second row follows the first."""
    mask = np.uint64(cells - 1)
    return representatives >> np.uint64(32) & mask, (representatives & mask) + np.uint64(cells)


def repeated_cells(docs: DataFrame, text: str, window: int, cells: int) -> Broadcast:
    """Bitmap of the sketch cells counted more than once, merged over all partitions.

    Its size is set by `cells`, whatever the size of the corpus.
    """
    block = min(BLOCK_CELLS, cells)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found = [np.concatenate(_cells(_representatives(_hash_words(w), window)[1], cells))
                         for w in map(bytes.split, encoded(part.column("_text"))) if len(w) >= window]
                if not found:
                    continue
                found = np.sort(np.concatenate(found))
                blocks = (found // np.uint64(block)).astype(np.int32)
                inside = (found % np.uint64(block)).astype("<u4")
                starts = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks[starts]),
                     pa.array([inside[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(found)])], pa.binary())],
                    names=["block", "counted"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fold the counts of one block after another; a cell stops counting at two."""
        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())],
                                              names=["block", "repeated"])

        current, once, twice = None, None, None
        for batch in batches:
            for number, counted in zip(batch.column("block").to_pylist(), batch.column("counted").to_pylist()):
                if number != current:
                    if current is not None:
                        yield full()
                    current, once, twice = number, np.zeros(block, bool), np.zeros(block, bool)
                found = np.frombuffer(counted, "<u4")
                twice[found[1:][found[1:] == found[:-1]]] = True
                twice[found[once[found]]] = True
                once[found] = True
        if current is not None:
            yield full()

    spark = docs.sparkSession
    sketches = docs.select(F.col(text).alias("_text")).mapInArrow(count, "block int, counted binary")
    merged = (sketches.repartition(shuffle_partitions(spark), "block").sortWithinPartitions("block")
              .mapInArrow(merge, "block int, repeated binary"))
    bitmap = np.zeros(2 * cells // 8, np.uint8)
    for row in merged.toLocalIterator():
        bitmap[row["block"] * block // 8:(row["block"] + 1) * block // 8] = np.frombuffer(row["repeated"], np.uint8)
    return spark.sparkContext.broadcast(bitmap)


def _candidates(words: np.ndarray, window: int, cells: int, bitmap: np.ndarray) -> np.ndarray:
    """Starts of the windows that the sketch has counted more than once."""
    lowest, _ = _representatives(words, window)
    first, second = (bitmap[c >> np.uint64(3)] >> (np.uint64(7) - (c & np.uint64(7))).astype(np.uint8) & 1
                     for c in _cells(lowest, cells))
    return np.flatnonzero(first & second)


def first_occurrences(docs: DataFrame, text: str, window: int, cells: int, bitmap: Broadcast) -> DataFrame:
    """`_copy`, `start` of the first occurrence of every window that may be repeated."""
    schema = "high long, low long, doc_id long, start int, _copy long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found = []
                for row, text_bytes in enumerate(encoded(part.column("_text"))):
                    words = text_bytes.split()
                    if len(words) < window:
                        continue
                    words = _hash_words(words)
                    starts = _candidates(words, window, cells, bitmap.value)
                    if len(starts):
                        found.append((*(_spans(words, window, b)[starts].view(np.int64) for b in BASES),
                                      np.full(len(starts), row), starts.astype(np.int32)))
                if found:
                    high, low, rows, starts = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(high), pa.array(low), part.column("doc_id").take(pa.array(rows)), pa.array(starts),
                         part.column("_copy").take(pa.array(rows))], names=["high", "low", "doc_id", "start", "_copy"])

    # min() combines within each task first, so a window in very many documents stays cheap
    return (docs.select("doc_id", F.col(text).alias("_text"), "_copy").mapInArrow(run, schema)
            .groupBy("high", "low").agg(F.min(F.struct("doc_id", "start", "_copy")).alias("first"))
            .select("first._copy", "first.start"))


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                             sketch_cells: int = SKETCH_CELLS) -> DataFrame:
    """Cut every word covered by a window that also starts earlier out of `text`.

    Earlier means in a document with a smaller `doc_id`, or further up in the
    same one. Windows are judged on the input, not on what is left. White
    space goes with the word before it; a text without repeats stays as it
    is, and so does null. Adds `n_words`, `n_removed` and `kept_sha256` (of
    the kept words joined by one space); input columns of these names are
    replaced. Rows that repeat both `doc_id` and text count as one document.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256", "_copy", "_first")
    docs = docs.withColumn("_copy", F.xxhash64("doc_id", text))
    bitmap = repeated_cells(docs, text, window, sketch_cells)
    firsts = (first_occurrences(docs, text, window, sketch_cells, bitmap)
              .groupBy("_copy").agg(F.collect_list("start").alias("_first")))
    columns = [c for c in docs.columns if c != "_copy"]
    joined = docs.join(firsts, "_copy", "left").select(*columns, "_first")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-1]),
                        "n_words long, n_removed long, kept_sha256 string"])

    def cut(text_bytes: bytes, first: np.ndarray) -> tuple[bytes, int, int, str]:
        words = text_bytes.split()
        removed = np.zeros(len(words), bool)
        if len(words) >= window:
            starts = np.setdiff1d(_candidates(_hash_words(words), window, sketch_cells, bitmap.value), first)
            edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
            removed = np.cumsum(edges)[:-1] > 0
        n_removed = int(removed.sum())
        kept = words
        if n_removed:
            kept = [words[i] for i in np.flatnonzero(~removed)]
            begins = [m.start() for m in WORD.finditer(text_bytes)] + [len(text_bytes)]
            turns = [0, *(np.flatnonzero(removed[1:] != removed[:-1]) + 1), len(words)]
            text_bytes = b"".join(text_bytes[begins[a]:begins[b]] for a, b in zip(turns, turns[1:]) if not removed[a])
        return text_bytes, len(words), n_removed, hashlib.sha256(b" ".join(kept)).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                firsts = [np.array(f or [], np.int64) for f in part.column("_first").to_pylist()]
                texts, n_words, n_removed, digests = zip(*map(cut, encoded(part.column(text)), firsts))
                valid = part.column(text).is_valid().to_pylist()
                texts = pa.array([t if v else None for t, v in zip(texts, valid)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(texts if c == text else part.column(c) for c in columns),
                     pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests)],
                    names=[*columns, "n_words", "n_removed", "kept_sha256"])

    return joined.mapInArrow(run, schema)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 20 words are cut."""
    return remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")
