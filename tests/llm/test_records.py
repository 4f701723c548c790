"""Reply trees and nearest neighbours against plain versions."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from whisker.llm import chat_trees
from whisker.llm.chat_trees import format_conversations, format_turns, parse_turns, reply_paths, threads, unescape, verify_conversations
from whisker.llm.common import staged
from whisker.llm.neighbours import nearest, usable_vectors
from whisker.runtime import ship_package

PARTS = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "assistant", "\n", "\\", "<", "|", "<\\|", "é", " "]), max_size=8).map("".join)


# Made up: chat turns that hold turn marks and parts of them.
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | PARTS, PARTS), max_size=5))
def test_turns_survive_formatting(turns):
    text, spans = format_turns(turns)
    assert parse_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]


def test_best_branch_of_a_tree(spark):
    # Made up: one question with two answers, a reply to the first, and a circle.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 0.2), (1, 3, 1, "assistant", "b", 0.9), (1, 4, 2, "user", None, 0.1),
            (2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0), (3, 5, 4, "user", "orphan", None)]
    messages = spark.createDataFrame(rows, "tree_id long, node long, parent long, role string, text string, score double")
    assert {(r["tree_id"], tuple(r["path"])) for r in reply_paths(messages).collect()} == {(1, (1, 3)), (1, (1, 2, 4)), (3, (5,))}
    best = {r["tree_id"]: r["formatted"] for r in format_conversations(messages).collect()}
    assert parse_turns(best[1]) == [("user", "q"), ("assistant", "b")]
    assert verify_conversations(format_conversations(messages, branches=2)).count() == 3
    assert reply_paths(messages.limit(0)).count() == 0


def test_conversation_without_an_id(spark):
    # Made up: turns of two conversations, one of which has no id.
    rows = [(None, 0, "user", "q"), (None, 1, "assistant", "a"), (None, 2, "user", "thanks"), (1, 0, "user", "hello")]
    got = format_conversations(threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()
    assert {r["tree_id"]: parse_turns(r["formatted"]) for r in got} == {
        None: [("user", "q"), ("assistant", "a"), ("user", "thanks")], 1: [("user", "hello")]}


def test_long_threads_store_no_ways_for_answered_messages(spark, monkeypatch):
    # Made up: a thread of 300 turns with a side branch.
    rows = [(1, i, i - 1 if i else None, 0.5) for i in range(300)] + [(1, 300, 7, 0.1)]
    messages = spark.createDataFrame(rows, "tree_id long, node long, parent long, score double")
    written = []
    monkeypatch.setattr(chat_trees, "staged", lambda df, name: written.append(staged(df, name)) or written[-1])
    spoken = messages.withColumn("role", F.lit("user")).withColumn("text", F.col("node").cast("string"))
    got = format_conversations(spoken).collect()
    assert [text for _, text in parse_turns(got[0]["formatted"])] == [str(i) for i in range(300)]
    assert not any(kind.startswith("array") for df in written for _, kind in df.dtypes)
    assert max(df.count() for df in written) <= len(rows)


def test_neighbours_match_brute_force(spark):
    ship_package(spark)
    rng = np.random.default_rng(5)
    vectors = np.concatenate((rng.normal(size=(300, 16)), np.tile(rng.normal(size=16), (40, 1)))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16), (0, rows[0][1])]
    table = usable_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"))
    got = nearest(table, table.where("id % 50 = 0")).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, rows in got.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(len(scores)), -np.round(scores, 12)))[:5]
        hits += len(set(best) & set(rows["vec_id"]))
        assert sorted(rows["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(rows["score"], scores[rows["vec_id"]], atol=1e-14)
    assert hits >= 0.9 * 5 * got["query_id"].nunique() == 31.5
    assert got[got["query_id"] == 300].sort_values("rank")["vec_id"].tolist() == [301, 302, 303, 304, 305]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_repeated_neighbours_take_one_place(spark):
    ship_package(spark)
    # Made up: the nearest vector has many equal rows, the next one many rows that differ.
    angles = [(0, 0.0), *[(1, 0.01)] * 9, *((2, 0.02 + i / 1e5) for i in range(100)), (3, 0.1), (4, 0.2), (5, 0.3), (6, 0.4)]
    table = usable_vectors(spark.createDataFrame([(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in angles], "vec_id long, embedding array<double>"))
    got = nearest(table, table.where("id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5]


def test_queries_meet_vectors_of_their_own_length(spark):
    ship_package(spark)
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=3 if i in (7, 8) else 8).tolist()) for i in range(60)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest(table, table.where("id % 10 = 0 OR id = 7")).toPandas().groupby("query_id")["vec_id"].apply(list)
    assert {q: len(found) for q, found in got.items()} == {0: 5, 7: 1, 10: 5, 20: 5, 30: 5, 40: 5, 50: 5} and got[7] == [8]
