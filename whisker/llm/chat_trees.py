"""Formatting reply trees as conversations for training.

Messages answer one another, so a thread is a tree and each way from its
first message to an unanswered one is a conversation. Ways are found by
joining the message table with itself; each join doubles the distance that a
message can jump, so a thread of a thousand turns takes ten joins. Only the
best branches of each tree are then walked, and written out with marked turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whisker.llm.common import staged
from whisker.runtime import ship_package

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_TURN = re.compile(re.escape(TURN_START) + r"(.*?)\n(.*?)" + re.escape(TURN_END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into every `<|`, so that no text can hold a turn mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans in it to learn from: the assistant's texts."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        # a role stands on one line
        head = f"{TURN_START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, TURN_END, "\n"]
        length += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that `format_turns` wrote, exactly."""
    def role(text: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))

    return [(role(head), unescape(body)) for head, body in _TURN.findall(formatted)]


def _join_in_tree(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join by `key` within a tree; messages without a `tree_id` are one tree."""
    right = right.withColumnsRenamed({"tree_id": "_tree", key: "_key"})
    return left.join(right, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col(key) == F.col("_key")), how).drop("_tree", "_key")


def _ends(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Unanswered messages with the `length` and `score` of their ways, and the jumps to walk these.

    The n-th table of jumps leads from each message (`tree_id`, `node`) to
    the one 2**n messages `above` it, where there is one.
    """
    nodes = messages.select("tree_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    answered = nodes.where("parent IS NOT NULL").select("tree_id", F.col("parent").alias("node"), F.lit(True).alias("answered")).distinct()
    known = _join_in_tree(_join_in_tree(nodes, parents, "parent", "left"), answered, "node", "left")
    steps = staged(known.select("tree_id", "node", F.when(F.col("known"), F.col("parent")).alias("above"),
                                F.lit(1).cast("long").alias("length"), F.col("score").alias("total"),
                                F.col("answered").isNull().alias("leaf")), "reply-steps")
    longest = steps.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    done, jumps = [steps.where("above IS NULL")], []
    for _ in range(max(0, longest - 1).bit_length()):
        open_ends = steps.where("above IS NOT NULL")
        if open_ends.isEmpty():
            break
        jumps.append(open_ends.select("tree_id", "node", "above"))
        # messages that know their whole way are only looked up, so a long thread costs the short ones nothing
        upper = reduce(DataFrame.unionByName, [*done, open_ends]).select(
            "tree_id", F.col("node").alias("above"), F.col("above").alias("_above"), F.col("length").alias("_length"), F.col("total").alias("_total"))
        steps = staged(_join_in_tree(open_ends, upper, "above").select(
            "tree_id", "node", F.col("_above").alias("above"), (F.col("_length") + F.col("length")).alias("length"),
            (F.col("_total") + F.col("total")).alias("total"), "leaf"), "reply-steps")
        done.append(steps.where("above IS NULL"))
    ends = reduce(DataFrame.unionByName, done).where("leaf")
    return ends.select("tree_id", F.col("node").alias("leaf"), "length", (F.col("total") / F.col("length")).alias("score")), jumps


def _walk(ends: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """One row for each message on the way to each of `ends`: `node`, and its `turn` from 0.

    The longest jumps come first, so each message is reached once, by the
    jumps that its distance from the end is the sum of.
    """
    reached = ends.withColumn("node", F.col("leaf")).withColumn("turn", F.col("length") - 1)
    for n in reversed(range(len(jumps))):
        higher = _join_in_tree(reached.where(F.col("turn") >= 1 << n), jumps[n], "node")
        higher = higher.withColumn("node", F.col("above")).withColumn("turn", F.col("turn") - (1 << n)).drop("above")
        reached = reached.unionByName(staged(higher, "reply-ways"))
    return reached


def reply_paths(messages: DataFrame) -> DataFrame:
    """All ways from a first message to an unanswered one: `tree_id`, `leaf`, `path`, `score`.

    `messages` has `tree_id`, `node`, `parent` and `score`; `node` is unique
    within its tree. A message without a parent, or whose parent is missing,
    begins a conversation. The score of a way is the mean of its messages'
    scores, null counting as 0. Messages that answer each other in a circle
    are in no way from a first message and are left out.
    """
    return _walk(*_ends(messages)).groupBy("tree_id", "leaf").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("turn", "node"))), lambda s: s.node).alias("path"), F.first("score").alias("score"))


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best `branches` conversations of each tree, formatted.

    `messages` also has `role` and `text`, null counting as empty. Gives
    `tree_id`, `branch` (1 is best; ties go to the smaller leaf), `n_turns`,
    `formatted` and `learned`, the spans of the assistant's texts in it.
    """
    ship_package(messages.sparkSession)
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    ends, jumps = _ends(messages)
    chosen = staged(ends.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches), "best-branches")
    turns = (_join_in_tree(_walk(chosen, jumps).select("tree_id", "branch", "turn", "node"), messages.select("tree_id", "node", "role", "text"), "node")
             .groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(F.struct(
                 "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                talks = [[(t["role"], t["text"]) for t in turns] for turns in part.column("turns").to_pylist()]
                texts, learned = zip(*map(format_turns, talks))
                yield pa.RecordBatch.from_arrays(
                    [part.column("tree_id"), part.column("branch"), pa.array(map(len, talks), pa.int64()), pa.array(texts, pa.string()),
                     pa.array([[{"start": a, "end": b} for a, b in s] for s in learned], spans)],
                    names=["tree_id", "branch", "n_turns", "formatted", "learned"])

    return turns.mapInArrow(run, "tree_id long, branch int, n_turns long, formatted string, learned array<struct<start:long,end:long>>")


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (`conv_id`, `turn`, `role`, `text`), each answering the turn before.

    Turns that repeat a number follow each other, by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
    return numbered.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def verify_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they say and what is learned from them.

    Gives `conv_id` (the tree), `n_turns`, `turns_sha256` (role, line break,
    text, line break for each turn), `loss_chars` and `loss_sha256` of the
    learned text, and `formatted_chars`. Comparing these with digests of the
    messages shows whether anything was lost or forged.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, learned in zip(*(batch.column(c).to_pylist() for c in ("tree_id", "formatted", "learned"))):
                turns = parse_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in learned)
                rows.append((conv_id, len(turns), _digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), _digest(loss), len(text)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
