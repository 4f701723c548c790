"""Scoring text by context-tree weighting, next to a word-frequency baseline.

Every byte is eight yes-or-no decisions, each made knowing the bits before it
in the byte and up to five bytes before that. For every such context the
corpus gives two counts, and these a Krichevsky-Trofimov estimate. Longer
contexts are sharper but seen less often; context-tree weighting mixes the
estimates of all depths by how well each would have coded the corpus. A
text's code length per byte says how predictable it is.

Training counts byte sequences and words of all training texts in one pass.
The counts are a table that grows with the corpus, in parts that share their
last three bytes of context; only what lies above these parts goes through the
driver. Texts are scored in chunks. A chunk asks each part about the different
words and byte sequences that it holds, and gets back just those values.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from itertools import chain
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whisker.llm.common import documents, encoded, hash_share, shuffle_partitions, staged, text_slices

DEPTH = 5
#: Contexts of this many bytes are computed together; shorter ones on the driver, 2**24 nodes at most.
SPLIT = 3
#: Text that is scored together; one longer text is a chunk of its own.
CHUNK_BYTES = 16 * 1024 * 1024
#: Counts that one part of the model holds, about.
PART_ROWS = 1 << 18
#: Chunks that ask one copy of a part.
CHUNKS_PER_COPY = 512
END = 0x0A
WORD, SEQUENCE = 0, 1
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Spreads contexts over parts; small enough for a product with SPLIT bytes.
PART_MULTIPLIER = 2_654_435_761


# --- counting -----------------------------------------------------------------

def _line(words: list[bytes]) -> bytes:
    """A text as it is scored: words joined by one space, then an end."""
    return b" ".join(words) + b"\n"


def _sequences(lines: list[bytes]) -> np.ndarray:
    """For every byte of the lines, it and the DEPTH bytes before it as one number."""
    start = bytes([END]) * DEPTH
    joined = np.frombuffer(start + start.join(lines), np.uint8)
    keys = np.zeros(len(joined) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        keys = keys << np.uint64(8) | joined[i:len(keys) + i]
    lengths = np.array([len(line) for line in lines])
    own = np.ones(len(keys), bool)  # what only leads up to the next line is no content
    gaps = np.cumsum(lengths)[:-1] + DEPTH * np.arange(len(lines) - 1)
    own[(gaps[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[own]


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its counts)."""
    if counts is None:
        keys = np.sort(keys)
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return keys[starts], np.diff(np.append(starts, len(keys)))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts, axis=0)


def _hash_words(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """`kind`, `key`, `n`: how often each word and each byte sequence occurs in all `docs`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {WORD: [], SEQUENCE: []}
            for part in text_slices(batch, "_text"):
                words = [t.lower().split() for t in encoded(part.column("_text"))]
                found[SEQUENCE].append(_tally(_sequences([_line(w) for w in words]).view(np.int64)))
                times = Counter(chain.from_iterable(words))
                times[b"\n"] = len(words)
                found[WORD].append(_tally(_hash_words(times), np.fromiter(times.values(), np.int64, len(times))))
            for kind, parts in found.items():
                if parts:
                    keys, counts = _tally(*map(np.concatenate, zip(*parts)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(counts)], names=["kind", "key", "n"])

    counted = docs.select(F.col(text).alias("_text")).mapInArrow(run, "kind byte, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


# --- the tree -----------------------------------------------------------------

@dataclass
class Nodes:
    """Decisions at one depth: context and bits so far as `key`, and counts of 0 and 1."""

    key: np.ndarray
    counts: np.ndarray
    coded: np.ndarray | None = None  # log of the weighted probability of all counts from here down
    own: np.ndarray | None = None  # share of this depth's own estimate in it

    @property
    def estimate(self) -> np.ndarray:
        """Krichevsky-Trofimov probability of a 1."""
        return (self.counts[:, 1] + 0.5) / (self.counts.sum(axis=1) + 1)


def _nodes(sequences: np.ndarray, n: np.ndarray, depth: int) -> Nodes:
    last = sequences & 0xFF
    context = (sequences >> 8) & ((1 << 8 * depth) - 1)
    keys, counts = [], []
    for bit in range(8):
        value = last >> (7 - bit) & 1
        keys.append(context << 8 | 1 << bit | last >> (8 - bit))
        counts.append(np.stack((n * (1 - value), n * value), axis=1))
    return Nodes(*_tally(np.concatenate(keys), np.concatenate(counts)))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(np.multiply.reduce([x + i for i in range(8)]))


def _parent(keys: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions, knowing one byte less."""
    return (keys >> 8 & ((1 << 8 * (depth - 1)) - 1)) << 8 | keys & 0xFF


def _weigh(nodes: Nodes, below: np.ndarray | None) -> None:
    """Mix each node's own estimate with what its longer contexts make of the same counts."""
    zeros, ones = nodes.counts.T
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)
    if below is None:
        nodes.coded, nodes.own = own, np.ones(len(own))
    else:
        nodes.coded = np.logaddexp(own, below) - np.log(2)
        nodes.own = np.exp(own - np.log(2) - nodes.coded)


def _below(nodes: Nodes, children: Nodes, depth: int) -> np.ndarray:
    return np.bincount(np.searchsorted(nodes.key, _parent(children.key, depth + 1)), children.coded, len(nodes.key))


def _descend(nodes: Nodes, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Final probability of a 1 where no longer context is known, and what goes on to longer ones.

    `mixed` is the part of the probability that shorter contexts have settled,
    `left` the weight that they have left.
    """
    final = mixed + left * nodes.estimate
    return final, mixed + left * nodes.own * nodes.estimate, left * (1 - nodes.own)


def _subtree(sequences: np.ndarray, n: np.ndarray) -> dict[int, Nodes]:
    """All nodes from SPLIT to DEPTH under complete contexts of SPLIT bytes, weighed."""
    found: dict[int, Nodes] = {}
    for depth in range(DEPTH, SPLIT - 1, -1):
        found[depth] = _nodes(sequences, n, depth)
        _weigh(found[depth], _below(found[depth], found[depth + 1], depth) if depth < DEPTH else None)
    return found


def _whole(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray] | None:
    columns = [(b.column("key").to_numpy(), b.column("n").to_numpy()) for b in batches if b.num_rows]
    return tuple(map(np.concatenate, zip(*columns))) if columns else None


@dataclass
class Top:
    """The tree above the parts, for contexts shorter than SPLIT bytes."""

    #: For each depth, decisions in order and their probabilities of a 1.
    levels: dict[int, tuple[np.ndarray, np.ndarray]]
    #: What the deepest of them hand on: decisions, settled probability, weight left.
    handed: tuple[np.ndarray, np.ndarray, np.ndarray]


def _part(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """As `part_of`, for keys of one kind."""
    if kind == SEQUENCE:
        keys = (keys >> 8 & ((1 << 8 * SPLIT) - 1)) * PART_MULTIPLIER >> 16
    return keys % parts


def part_of(parts: int) -> Column:
    """The part of the model that holds a `key` of a `kind`; all sequences after the same SPLIT bytes share one."""
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
    spread = F.shiftright(context * F.lit(PART_MULTIPLIER), 16)
    return F.pmod(F.when(F.col("kind") == SEQUENCE, spread).otherwise(F.col("key")), F.lit(parts)).cast("int")


def weigh_top(counts: DataFrame, parts: int) -> Top:
    """Weigh the whole tree of `counts` (with `part`), and keep what lies above the parts."""
    def upward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _whole(batches)) is not None:
            top = _subtree(*rows)[SPLIT]
            keys, sums = _tally(_parent(top.key, SPLIT), np.column_stack((top.counts, top.coded)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, np.ascontiguousarray(sums.T))],
                                             names=["key", "zeros", "ones", "coded"])

    summed = (counts.where(F.col("kind") == SEQUENCE).repartition(parts, "part").select("key", "n")
              .mapInArrow(upward, "key long, zeros double, ones double, coded double")
              .groupBy("key").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("coded"))
              .orderBy("key").toPandas())
    nodes = {SPLIT - 1: Nodes(summed["key"].to_numpy(np.int64), summed[["zeros", "ones"]].to_numpy(np.float64))}
    if summed.empty:
        return Top({}, (nodes[SPLIT - 1].key, np.zeros(0), np.zeros(0)))
    _weigh(nodes[SPLIT - 1], summed["coded"].to_numpy())
    for depth in range(SPLIT - 2, -1, -1):
        longer = nodes[depth + 1]
        nodes[depth] = Nodes(*_tally(_parent(longer.key, depth + 1), longer.counts))
        _weigh(nodes[depth], _below(nodes[depth], longer, depth))
    levels, handed = {}, None
    for depth in range(SPLIT):
        levels[depth], handed = _settle(nodes[depth], depth, handed)
    return Top(levels, handed)


def _settle(nodes: Nodes, depth: int, handed: tuple | None) -> tuple[tuple, tuple]:
    """Probabilities of one depth, from what the depth above hands on, and what this one hands on."""
    mixed, left = np.zeros(len(nodes.key)), np.ones(len(nodes.key))
    if handed is not None:
        at = np.searchsorted(handed[0], _parent(nodes.key, depth))
        mixed, left = handed[1][at], handed[2][at]
    final, mixed, left = _descend(nodes, mixed, left)
    return (nodes.key, final), (nodes.key, mixed, left)


def _decide(sequences: np.ndarray, levels: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 probability of the last byte of each sequence.

    Its bits are decided one by one, each after the longest context in which
    training has seen the bits before it.
    """
    total = np.zeros(len(sequences))
    last = sequences & 0xFF
    for bit in range(8):
        prefix = 1 << bit | last >> (8 - bit)
        chance = np.full(len(sequences), 0.5)
        unknown = np.arange(len(sequences))
        for depth in sorted(levels, reverse=True):
            keys, chances = levels[depth]
            wanted = (sequences[unknown] >> 8 & ((1 << 8 * depth) - 1)) << 8 | prefix[unknown]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted
            chance[unknown[known]] = chances[at[known]]
            unknown = unknown[~known]
        total += np.log10(np.where(last >> (7 - bit) & 1, chance, 1 - chance))
    return total


def sequence_scores(sequences: np.ndarray, keys: np.ndarray, n: np.ndarray, top: Top) -> np.ndarray:
    """log10 probability of the last byte of each sequence, by the counts `n` of the training sequences `keys` of its part."""
    levels, handed = dict(top.levels), top.handed
    if len(keys):
        nodes = _subtree(keys, n)
        for depth in range(SPLIT, DEPTH + 1):
            levels[depth], handed = _settle(nodes[depth], depth, handed)
    return _decide(sequences, levels)


# --- scoring ------------------------------------------------------------------

#: How the values of each kind are sent: counts of words exactly, scores of sequences in short.
VALUES = {WORD: np.dtype("<f8"), SEQUENCE: np.dtype("<f4")}


def _in_chunks(docs: DataFrame, text: str) -> DataFrame:
    """Adds `_chunk`, a number for each CHUNK_BYTES of neighbouring texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(part.num_rows, chunk))], names=[*part.schema.names, "_chunk"])
                size += pc.sum(pc.binary_length(part.column(text))).as_py() or 0
                if size >= CHUNK_BYTES:
                    chunk, size = chunk + 1, 0

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("_chunk", T.LongType())]))


def _questions(chunks: DataFrame, text: str, parts: int) -> DataFrame:
    """What each chunk asks each part: `kind`, `part`, `_chunk` and the different `keys` in order."""
    def asked(chunk: int, found: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for kind, keys in found.items():
            keys = np.unique(np.concatenate(keys))
            part = _part(kind, keys, parts)
            order = np.argsort(part, kind="stable")
            used, starts = np.unique(part[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), kind, np.int8)), pa.array(used.astype(np.int32)), pa.array(np.full(len(used), chunk)),
                 pa.array([k.tobytes() for k in np.split(keys[order], starts[1:])], pa.binary())], names=["kind", "part", "_chunk", "keys"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, found = None, {}
        for batch in batches:
            numbers = batch.column("_chunk").to_numpy()
            starts = np.flatnonzero(np.diff(numbers, prepend=numbers[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(numbers)]):
                if numbers[start] != chunk:
                    if found:
                        yield from asked(chunk, found)
                    chunk, found = numbers[start], {WORD: [], SEQUENCE: []}
                for part in text_slices(batch.slice(start, end - start), text):
                    words = [t.lower().split() for t in encoded(part.column(text))]
                    found[WORD].append(_hash_words({b"\n"}.union(*words)))
                    found[SEQUENCE].append(np.unique(_sequences([_line(w) for w in words]).view(np.int64)))
        if found:
            yield from asked(chunk, found)

    return chunks.select(text, "_chunk").mapInArrow(run, "kind byte, part int, _chunk long, keys binary")


def _answers(questions: DataFrame, counts: DataFrame, top: Top, copies: int) -> DataFrame:
    """The questions with `found`: how often each word occurs in training, and the score of each sequence.

    Each part of the model has `copies`, so that many chunks can ask it in tasks of bounded size.
    """
    shared = questions.sparkSession.sparkContext.broadcast(top)
    schema = "_chunk long, kind byte, keys binary, found binary"

    def run(model: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows:
            kind = asked["kind"][0].as_py()
            own = [np.frombuffer(k, np.int64) for k in asked["keys"].to_pylist()]
            wanted, places = np.unique(np.concatenate(own), return_inverse=True)
            keys, n = model["key"].to_numpy(), model["n"].to_numpy()
            if kind == SEQUENCE:
                values = sequence_scores(wanted, keys, n, shared.value)
            else:
                order = np.argsort(keys)
                at = np.searchsorted(keys[order], wanted)
                known = np.append(keys[order], 0)[at] == wanted
                values = np.where(known & (at < len(keys)), np.append(n[order], 0)[at], 0)
            ends = np.cumsum([len(k) for k in own])[:-1]
            found = [v.tobytes() for v in np.split(values.astype(VALUES[kind])[places], ends)]
        return pa.table({"_chunk": asked["_chunk"], "kind": asked["kind"], "keys": asked["keys"], "found": pa.array(found, pa.binary())})

    keys = ("kind", "part", "copy")
    model = counts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    asked = questions.withColumn("copy", hash_share(copies, "_chunk").cast("int"))
    return model.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, schema)


class Lookup:
    """Values by key, with a direct way to most of them."""

    BITS = 21

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        self.keys, self.values = keys[order], values[order]
        self.at = np.zeros(1 << self.BITS, np.int32)
        self.at[self._places(self.keys)] = np.arange(len(keys), dtype=np.int32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * MULTIPLIER >> np.uint64(64 - self.BITS)).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.at[self._places(keys)]
        others = np.flatnonzero(self.keys[at] != keys)
        at[others] = np.searchsorted(self.keys, keys[others])
        return self.values[at]


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Score every row of `docs` by models learned from all rows of `training`.

    Letters A-Z count as a-z and white space as one space. Adds `n_tokens`
    (words and the end of the text), `n_known` (those that `training` has),
    `train_tokens`, `base_score` (sum of log10 word frequencies, 0.1 added to
    each count), `score` (log10 probability by the context tree) and
    `bits_per_byte`. Null is the empty text. Without training texts every bit
    has probability 1/2. Input columns of the new names are replaced.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    docs = docs.drop(*added, "_chunk")
    counts = staged(count_corpus(training, text), "corpus-counts")
    sizes = {r["kind"]: r for r in counts.groupBy("kind").agg(F.count("n").alias("keys"), F.sum("n").alias("n")).collect()}
    total, distinct = (sizes[WORD][c] if WORD in sizes else 0 for c in ("n", "keys"))
    parts = max(shuffle_partitions(spark), -(-sum(r["keys"] for r in sizes.values()) // PART_ROWS))
    counts = counts.withColumn("part", part_of(parts))
    chunks = staged(_in_chunks(docs, text), "text-chunks")
    copies = max(1, -(-chunks.select("_chunk").distinct().count() // CHUNKS_PER_COPY))
    answers = _answers(_questions(chunks, text, parts), counts, weigh_top(counts, parts), copies)
    weight = float(np.log10(total + 0.1 * (distinct + 1)))
    others = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*others, T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score", "bits_per_byte"))])

    def score(rows: pa.Table, answered: pa.Table) -> pa.Table:
        known: dict[int, tuple[list, list]] = {WORD: ([], []), SEQUENCE: ([], [])}
        for kind, keys, found in zip(*(answered[c].to_pylist() for c in ("kind", "keys", "found"))):
            known[kind][0].append(np.frombuffer(keys, np.int64))
            known[kind][1].append(np.frombuffer(found, VALUES[kind]))
        times, scores = (Lookup(*map(np.concatenate, known[kind])) for kind in (WORD, SEQUENCE))
        done = []
        for part in (p for batch in rows.to_batches() for p in text_slices(batch, text)):
            words = [t.lower().split() for t in encoded(part.column(text))]
            lines = [_line(w) for w in words]
            ends = np.cumsum([len(line) for line in lines])
            sums = np.add.reduceat(scores(_sequences(lines).view(np.int64)).astype(np.float64), np.append(0, ends[:-1]))
            for own in words:
                own.append(b"\n")
            different = list(set(chain.from_iterable(words)))
            count = dict(zip(different, times(_hash_words(different)).tolist()))
            lengths = np.array([len(own) for own in words])
            each = np.fromiter(map(count.__getitem__, chain.from_iterable(words)), np.float64, lengths.sum())
            starts = np.append(0, np.cumsum(lengths)[:-1])
            base = np.add.reduceat(np.log10(each + 0.1), starts) - lengths * weight
            bits = -sums / np.log10(2) / np.diff(ends, prepend=0)
            done.append(pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in others), *map(pa.array, (lengths, np.add.reduceat((each > 0).astype(np.int64), starts), base, sums, bits))],
                names=schema.names))
        return pa.Table.from_batches(done)

    scored = chunks.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).select(*(f.name for f in others), *added)


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's scores; a tenth of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out")
    docs = documents(spark, tables_dir).select("doc_id", "text", held_out)
    return score_texts(docs, docs.where("NOT held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
