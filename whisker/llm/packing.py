"""Packing tokenised documents into as few training sequences as possible.

Only the number of documents of each length matters for a plan, so planning
works on a histogram with one entry per length, however many documents there
are. A sequence is completed around the largest document left: the fillings
of the space beside it are enumerated, leaving out those that another one
dominates, and the search gives up a branch once its waste exceeds what the
best known plan allows. Best-fit gives the first plan to beat.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whisker.llm.bpe import byte_of_character
from whisker.llm.common import documents, encoded, entry_bytes, hash_share, shuffle_partitions, staged, text_slices

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
#: Steps that the search for better plans may take.
PLAN_STEPS = 6_000
#: Memory for the words that a worker remembers before it starts afresh.
MAX_REMEMBERED_BYTES = 64 << 20

#: One kind of sequence: its document lengths, and how many are filled that way.
Pattern = tuple[tuple[int, ...], int]


def _fillings(counts: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated sets of lengths for `room`, least waste first and up to `most_waste`, found as they are asked for.

    Every length that fits is tried, from the largest down. A set is dominated
    if one more document, or a larger one in place of one of its own, still fits.
    None comes in between when the search for the next set takes long.
    """
    sizes = [int(s) for s in np.flatnonzero(counts[:room + 1])]
    sums, within = [1], (1 << room + 1) - 1  # bit n of sums[i]: the i smallest lengths can fill n
    for size in sizes:
        reached, copies, step = sums[-1], min(int(counts[size]), room // size), 1
        while copies:
            step = min(step, copies)
            reached |= reached << step * size & within
            copies -= step
            step *= 2
        sums.append(reached)

    steps = 0
    for waste in range(min(room, most_waste) + 1):
        stack = [((), room - waste, len(sizes))] if sums[-1] >> room - waste & 1 else []
        while stack:
            steps += 1
            if steps % 256 == 0:
                yield None
            chosen, left, i = stack.pop()
            if i == 0:
                yield chosen
                continue
            # lengths below the i-th can fill what is left; the largest of them is taken some times or not at all
            size = sizes[i - 1]
            most = min(int(counts[size]), left // size)
            larger = sizes[i:bisect_right(sizes, size + waste)]
            if most and any(chosen.count(s) < counts[s] for s in larger):
                most = 0
            least = int(counts[size]) if size <= waste else 0
            if not left and not waste:
                yield chosen
                continue
            stack += [((*chosen, *[size] * n), left - n * size, i - 1) for n in range(least, most + 1) if sums[i - 1] >> left - n * size & 1]


def _times(counts: np.ndarray, pattern: tuple[int, ...]) -> int:
    sizes, needed = np.unique(pattern, return_counts=True)
    return int((counts[sizes] // needed).min())


def _best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Complete each sequence by the largest length that still fits, again and again."""
    counts, plan = counts.copy(), []
    while counts.any():
        chosen, left = [], capacity
        trial = counts.copy()
        while (sizes := np.flatnonzero(trial[:left + 1])).size:
            size = int(sizes[-1])
            n = min(int(trial[size]), left // size)
            chosen += [size] * n
            trial[size] = 0
            left -= n * size
        copies = _times(counts, tuple(chosen))
        np.subtract.at(counts, chosen, copies)
        plan.append((tuple(chosen), copies))
    return plan


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Patterns that place `counts[n]` documents of each length n (1 to `capacity`)."""
    counts = np.asarray(counts, np.int64)
    total = int((counts * np.arange(len(counts))).sum())
    best = _best_fit(counts, capacity)
    size = sum(n for _, n in best)
    plan: list[tuple[tuple[int, ...], int, int, Iterator]] = []  # pattern, copies, waste so far, other fillings

    def options() -> Iterator[tuple[int, ...]]:
        largest = int(np.flatnonzero(left)[-1])
        beside = left.copy()
        beside[largest] -= 1
        most_waste = (size - 1) * capacity - total - waste
        return (f if f is None else (largest, *f) for f in _fillings(beside, capacity - largest, most_waste))

    left, waste, steps = counts.copy(), 0, 0
    others = options() if left.any() else iter(())
    while size > -(-total // capacity) and steps < PLAN_STEPS:
        steps += 1
        pattern = next(others, ())
        if pattern is None:
            continue
        if not pattern or waste > (size - 1) * capacity - total:
            if not plan:
                break
            pattern, copies, waste, others = plan.pop()
            np.add.at(left, list(pattern), copies)
            continue
        copies = _times(left, pattern)
        np.subtract.at(left, list(pattern), copies)
        plan.append((pattern, copies, waste, others))
        waste += copies * (capacity - sum(pattern))
        if left.any():
            others = options()
        elif sum(n for _, n, *_ in plan) < size:
            best = [(p, n) for p, n, *_ in plan]
            size = sum(n for _, n in best)
            others = iter(())
        else:
            others = iter(())
    return best


def _places(plan: list[Pattern]) -> dict[str, np.ndarray]:
    """Runs of documents of one length: the n-th of them goes to the n-th sequence from `sequence`."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, copies in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + copies
            offset += length
        sequence += copies
    rows.sort()
    return dict(zip(("length", "rank", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, order: tuple[str, ...] = ("doc_id", "piece"),
         apart: str | None = None) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of `length` 1 to `capacity`.

    With `apart`, the name of a column of a few texts such as languages, a
    sequence holds pieces of one value only.

    Every piece has one place; places in a sequence follow each other from 0.
    Pieces of one length are interchangeable: they are numbered within hash
    buckets, and a bucket's numbers start after those of the buckets before.
    The driver sees only the count of each length (and value of `apart`).
    """
    spark = pieces.sparkSession
    buckets = shuffle_partitions(spark)
    values = [] if apart is None else sorted(r[0] for r in pieces.select(apart).distinct().collect() if r[0] is not None)
    group = F.coalesce(F.array_position(F.array(*map(F.lit, values)), F.col(apart)), F.lit(0)) if values else F.lit(0)
    # a kind is a length within a group
    pieces = (pieces.drop("sequence_id", "offset", "_bucket", "_rank", "_kind").withColumn("_bucket", hash_share(buckets, *order))
              .withColumn("_kind", group.cast("long") * (capacity + 1) + F.col("length")))
    by_bucket = staged(pieces.groupBy("_bucket", "_kind").count(), "piece-counts")
    counts = np.zeros((len(values) + 1, capacity + 1), np.int64)
    for row in by_bucket.groupBy("_kind").agg(F.sum("count").alias("n")).collect():
        counts.flat[row["_kind"]] = row["n"]
    plans, sequences = [], 0
    for i, own in enumerate(counts):
        if own.any():
            plan = plan_sequences(own, capacity)
            found = _places(plan)
            plans.append(found | {"kind": found["length"] + i * (capacity + 1), "sequence": found["sequence"] + sequences})
            sequences += sum(copies for _, copies in plan)
    places = spark.sparkContext.broadcast({name: np.concatenate([p[name] for p in plans] or [np.zeros(0, np.int64)])
                                           for name in ("kind", "rank", "sequence", "offset")})
    before = by_bucket.select("_bucket", "_kind", (F.sum("count").over(
        Window.partitionBy("_kind").orderBy("_bucket")) - F.col("count")).alias("_before"))
    ranked = (pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket", "_kind").orderBy(*order)) - 1)
              .join(before, ["_bucket", "_kind"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
              .select(*(c for c in pieces.columns if c not in ("_bucket", "_kind")), "_kind", "_rank"))
    names = ranked.columns[:-2]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-2])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = places.value
        key = at["kind"] << 40 | at["rank"]
        for batch in batches:
            kind, rank = (batch.column(c).to_numpy() for c in ("_kind", "_rank"))
            place = np.searchsorted(key, kind << 40 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(at["sequence"][place] + rank - at["rank"][place]), pa.array(at["offset"][place])],
                names=[*names, "sequence_id", "offset"])

    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


# The vocabulary parts a word from the mark after it, so the two can be looked up apart.
_BEFORE_MARK = re.compile(rb"(?<=[a-z])[.,](?=[ \n])")
# Words of printable ASCII characters and small accented letters, which normalising leaves as they are,
# and how the vocabulary splits them before it merges: endings, letters, digits, marks.
_LATIN = re.compile(r"[!-~ß-öø-ÿ]+")
_LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# The vocabulary writes bytes as characters; ASCII ones are the same.
_CHARACTER_OF_BYTE = {ord(byte): shown for shown, byte in byte_of_character().items()}
_AS_BYTES = {c: "".join(_CHARACTER_OF_BYTE[b] for b in chr(c).encode()) for c in range(ord("ß"), 256)}


class _WordIds:
    """Token ids of white-space-separated words, tokenised once and remembered.

    The vocabulary ignores case and white space and never joins across the
    latter, so a text's ids are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _learn(self, words: set[bytes]) -> None:
        """Tokenise Latin words by the merge rules alone, as normalising changes nothing in them.

        Other words of letters are tokenised all in one text, where each ends
        with a word-end token, and the rest one by one.
        """
        texts, merge = {}, self.model.tokenize
        for word in words:
            text = word.decode()
            if text.isascii() and text.isalpha():
                self.known[word] = array("I", [t.id for t in merge(text)]).tobytes()
            elif _LATIN.fullmatch(text) and not any(s in text for s in self.special):
                self.known[word] = array("I", [t.id for part in _LATIN_PARTS.findall(text) for t in merge(part.translate(_AS_BYTES))]).tobytes()
            else:
                texts[word] = text
        words = set(texts)
        plain = [w for w, t in texts.items() if t.isalpha()]
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(map(texts.get, plain))], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(ends) == len(plain):  # else some letter came apart when normalised
                found = ids.tobytes()
                self.known.update(zip(plain, map(found.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
                words = words.difference(plain)
        others = list(words)
        if not others:
            return
        for word, found in zip(others, self.tokenizer.encode_batch_fast([texts[w] for w in others], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def __call__(self, text: bytes) -> bytes:
        words = _BEFORE_MARK.sub(rb" \g<0>", text.lower()).split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            new = set(words).difference(self.known)
            self._learn(new)
            self.known_bytes += sum(entry_bytes(w, self.known[w]) for w in new)
            found = b"".join(map(self.known.__getitem__, words))
            if self.known_bytes > MAX_REMEMBERED_BYTES:
                self.known, self.known_bytes = {}, 0
            return found


_tokenizers: dict[str, _WordIds] = {}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every document's token ids, ended by id 0, into pieces of at most `capacity`.

    Gives `doc_id`, `piece`, `start`, `length` and `ids` (unsigned 32-bit,
    little-endian, as bytes). A null or blank text is the end id alone.
    The columns of `docs` named in `carry` come along.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _tokenizers:
            _tokenizers[vocabulary] = _WordIds(vocabulary)
        tokenize = _tokenizers[vocabulary]
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch, "_text"):
                rows = []
                for row, value in enumerate(encoded(part.column("_text"))):
                    ids = tokenize(value) + end
                    rows += [(row, i, i * capacity, ids[i * capacity * 4:(i + 1) * capacity * 4])
                             for i in range(-(-len(ids) // (4 * capacity)))]
                row, piece, start, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     *(part.column(c).take(pa.array(row)) for c in carry)],
                    names=["doc_id", "piece", "start", "length", "ids", *carry])

    carried = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select("doc_id", F.col(text).alias("_text"), *carry).mapInArrow(
        run, f"doc_id long, piece int, start long, length long, ids binary{carried}")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, apart: str | None = None) -> DataFrame:
    """Every piece of every document with its checksum and place in the packed sequences; see `pack` for `apart`."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = token_pieces(docs, path, carry=(apart,) if apart else ()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(staged(pieces, "pieces"), apart=apart)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(documents(spark, tables_dir))
