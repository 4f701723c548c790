"""Byte-pair encoding by backtracking over longest matches, and decoding.

A token sequence is what the merge rules make of a text exactly if every two
neighbours are what the rules make of their own joined bytes. The encoder
therefore needs no merging: at each position it takes the longest token that
fits there and is compatible with the one before, and steps back when none is.
Each position is given up at most once, so the work is linear in the text. A
trie of all tokens finds the longest one at a position.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from whisker.llm.common import documents, entry_bytes, text_slices

VOCABULARY = "byte_bpe_50k.json"
# The byte-level splitting pattern of this family of vocabularies: endings, letters, digits, other signs, space.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"""
SPLIT = regex.compile(_WORDS.format(r"\p{L}", r"\p{N}", r"\s"))
#: The same for texts of ASCII characters alone, which the simpler engine splits in less than half the time.
SPLIT_ASCII = re.compile(_WORDS.format("A-Za-z", "0-9", r"\t-\r "))
#: Token pairs, and memory for words, that a worker remembers before it starts afresh.
MAX_PAIRS = 400_000
MAX_REMEMBERED_BYTES = 64 << 20


def byte_of_character() -> dict[str, str]:
    """Vocabulary files write bytes as printable characters; here each is the character of its number."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = str.maketrans(byte_of_character())
        self.ids = {token.translate(to_byte): i for token, i in spec["model"]["vocab"].items()}
        self.ranks = {tuple(part.translate(to_byte) for part in pair): rank
                      for rank, pair in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.around_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.trie = ahocorasick.Automaton()
        for token in self.ids:
            self.trie.add_word(token, True)
        self.compatible: dict[tuple[str, str], bool] = {}
        self.follows: dict[tuple[str, str], str] = {}
        self.shorter: dict[str, str] = {}
        self.halves: dict[str, tuple[int, str, str]] = {}
        self.words: dict[str, bytes] = {}
        self.words_bytes = 0
        content = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pieces = [content.get(i, b"") for i in range(max(content) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _merged(self, text: str, enough: int = 1) -> list[str]:
        """What the merge rules make of a text, stopping when `enough` parts are left."""
        parts = list(text)
        while len(parts) > enough:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _last_merge(self, token: str) -> tuple[int, str, str]:
        """Rank and parts of the merge that completes `token`; a single byte was there before all merges."""
        known = self.halves.get(token)
        if known is None:
            left, right = self._merged(token, 2) if len(token) > 1 else (token, "")
            known = self.halves[token] = (self.ranks.get((left, right), -1), left, right)
        return known

    def _apart(self, before: str, token: str) -> bool:
        """Whether no merge joins the end of `before` with the start of `token`.

        Merges are undone from the last to the first. The two parts that then
        touch would have merged if their rank comes before that of the merge
        undone; of equal ranks the left one comes first.
        """
        ranks, undone = self.ranks, float("inf")
        while True:
            rank = ranks.get((before, token))
            if rank is not None and rank < undone:
                return False
            left_rank, _, left_end = self._last_merge(before)
            right_rank, right_start, _ = self._last_merge(token)
            if left_rank > right_rank:
                before, undone = left_end, left_rank
            elif right_rank >= 0:
                token, undone = right_start, right_rank + 0.5
            else:
                return True

    def _fits(self, before: str, token: str) -> bool:
        """Whether `token` may follow `before` (empty at the start of a word)."""
        known = self.compatible.get((before, token))
        if known is None:
            if len(self.compatible) >= MAX_PAIRS:
                self.compatible.clear()
            known = self._fits("", token) and self._apart(before, token) if before else self._merged(token) == [token]
            self.compatible[before, token] = known
        return known

    def _shorter(self, token: str) -> str:
        """The longest other token that a token, or the start of one, begins with, empty if there is none."""
        known = self.shorter.get(token)
        if known is None:
            known = self.shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")
        return known

    def _longest(self, text: str) -> str:
        """The longest token that `text` begins with."""
        shared = text[:self.trie.longest_prefix(text)]  # with some token, which may go on differently
        return shared if shared in self.ids else self._shorter(shared)

    def _longest_fit(self, before: str, longest: str) -> str:
        """The longest start of `longest`, or all of it, that is a token and may follow `before`; empty if there is none."""
        token = longest
        while token and not self._fits(before, token):
            token = self._shorter(token)
        if len(self.follows) >= MAX_PAIRS:
            self.follows.clear()
        self.follows[before, longest] = token
        return token

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as one character per byte."""
        if word in self.ids and self._fits("", word):
            return [self.ids[word]]
        end, follows = len(word), self.follows
        chosen, given_up, position, before = [], set(), 0, ""
        token = self._longest(word)
        while True:
            if given_up:
                while token and (position + len(token) in given_up or not self._fits(before, token)):
                    token = self._shorter(token)
            else:
                known = follows.get((before, token))
                token = self._longest_fit(before, token) if known is None else known
            if token:
                chosen.append(token)
                position += len(token)
                if position == end:
                    return [self.ids[t] for t in chosen]
                before, token = token, self._longest(word[position:])
            else:
                given_up.add(position)
                token = chosen.pop()
                position -= len(token)
                token, before = self._shorter(token), chosen[-1] if chosen else ""

    def _ordinary(self, text: str) -> bytes:
        """Ids (little-endian, 32 bits each) of a text without special tokens."""
        words = (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)
        known = self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            for word in set(words).difference(known):
                known[word] = array("i", self.encode_word(word.encode().decode("latin-1"))).tobytes()
                self.words_bytes += entry_bytes(word, known[word])
            if self.words_bytes > MAX_REMEMBERED_BYTES:
                self.words, self.words_bytes = {}, 0
            return b"".join(map(known.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        if self.around_special is None or not self.around_special.search(text):
            return np.frombuffer(self._ordinary(text), "<i4")
        return np.frombuffer(b"".join(
            np.array([self.special[part]], "<i4").tobytes() if part in self.special else self._ordinary(part)
            for part in self.around_special.split(text)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids: every byte is read at its token's offset plus its place in the token."""
        begins, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
        return self.bytes[places].tobytes().decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """One codec per vocabulary file and worker; what it has learned stays between tasks."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def _replace_column(df: DataFrame, old: str, new: str, kind, convert) -> DataFrame:
    """Put `convert(path's rows)` of column `old` in its place, under the name `new`."""
    fields = [f for f in df.schema.fields if f.name != new or f.name == old]
    schema = ", ".join(f"`{new if f.name == old else f.name}` {(kind if f.name == old else f.dataType).simpleString()}" for f in fields)
    names = [f.name for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, old) if kind == ArrayType(IntegerType()) else (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                yield pa.RecordBatch.from_arrays([convert(part.column(n)) if n == old else part.column(n) for n in names],
                                                 names=[new if n == old else n for n in names])

    return df.select(names).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace `text` by its token ids (array of int), null texts by no tokens.

    `vocabulary` is the path of a byte-level vocabulary file on every worker.
    Special tokens are recognised where their strings stand in a text. Other
    columns stay, but for one that is already called `ids`.
    """
    def convert(column: pa.Array) -> pa.Array:
        encoder = codec(vocabulary)
        found = [encoder.encode(t or "") for t in column.to_pylist()]
        return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32),
                                        np.concatenate(found) if found else np.zeros(0, np.int32))

    return _replace_column(docs, text, ids, ArrayType(IntegerType()), convert)


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace token `ids` by the text they stand for; null becomes the empty text."""
    def convert(column: pa.Array) -> pa.Array:
        decoder = codec(vocabulary)
        return pa.array([decoder.decode(np.array(i.values if i.is_valid else [], np.int64)) for i in column], pa.string())

    return _replace_column(encoded, ids, text, StringType(), convert)


def token_digests_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_texts(documents(spark, tables_dir).select("doc_id", "text"), path)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
