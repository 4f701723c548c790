"""Text operators against brute force, other libraries and held-out labels."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import product
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import tables_dir
from whisker.llm import bpe, context_tree, language, packing, repeated_passages, toxicity
from whisker.llm.imatch import build_lexicon, likeness, with_fingerprint
from whisker.runtime import ship_package

DOCS = "doc_id long, text string, kept_sha256 int"
# Made up: a passage that several texts share, and odd rows around it.
PASSAGE = " ".join(f"word{i}" for i in range(25))
ROWS = [(1, f"one {PASSAGE} end", 0), (2, f"Two\n{PASSAGE}\ttail, here", 0), (3, None, 0), (4, "", 0), (5, " \n", 0),
        (6, f"{PASSAGE} {PASSAGE}", 0), (7, "a " * 60, 0), (8, f"one {PASSAGE} end", 0), (8, f"one {PASSAGE} end", 0), (None, "no id", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame(ROWS, DOCS).persist()


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return path, tokenizer


def test_repeated_passages_match_brute_force(docs):
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs, sketch_cells=1 << 20).collect()}
    seen = set()
    for doc_id, text, _ in sorted(dict.fromkeys(ROWS), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, g in zip(words, gone) if not g]
        row = got[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(gone))
        assert row["kept_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert row["text"] == text if not any(gone) else row["text"].split() == kept
    assert repeated_passages.remove_repeated_passages(docs.limit(0), sketch_cells=1 << 20).count() == 0


def test_bpe_equals_the_tokenizer_library(docs):
    path, tokenizer = vocabulary("byte_bpe_50k.json")
    codec = bpe.codec(path)
    for text in ["", "a" * 3000, "<|endoftext|>x <|endoftext|>", "don't  stop\n\n é日本 12345 \u00a0!?", *(r[1] or "" for r in ROWS)]:
        ids = codec.encode(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    draw = random.Random(5)
    for _ in range(3000):  # made-up words of few letters meet many merges, and odd white space tells the splitters apart
        text = "".join(draw.choice("aabeinst'  \n\t\x1c\x85é中9²_-") for _ in range(draw.randint(0, 60)))
        assert codec.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    back = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    assert sorted(str(r["text"]) for r in back.collect()) == sorted(r[1] or "" for r in ROWS)


def test_pieces_equal_the_tokenizer_library(docs):
    path, tokenizer = vocabulary("word_bpe_49k.json")
    texts = ["Then, it's 12.5 (ok), or not?\n", "A.\x1cb C\u0301 \u212b.", "x" * 9000]
    frame = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["piece"]): r for r in packing.token_pieces(frame, path, 64).collect()}
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece in range(-(-len(ids) // 64)):
            assert np.frombuffer(got[doc_id, piece]["ids"], "<u4").tolist() == ids[piece * 64:piece * 64 + 64]


def test_latin_words_need_the_merge_rules_alone():
    path, tokenizer = vocabulary("word_bpe_49k.json")
    words = packing._WordIds(path)
    draw = random.Random(6)
    texts = ["".join(draw.choice("abestST019'.,%|<>- \nßéüñÿ") for _ in range(40)) for _ in range(500)]  # made up
    words.tokenizer = None
    for text in texts:
        assert np.frombuffer(words(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [[7] * 5 + [3] * 5, [10], [1] * 25, [6, 6, 6, 4, 4, 2], []])
def test_plans_place_everything(lengths):
    counts = np.bincount(lengths, minlength=11)
    plan = packing.plan_sequences(counts, 10)
    placed = [n for pattern, copies in plan for n in pattern * copies]
    assert sorted(placed) == sorted(lengths) and all(sum(p) <= 10 for p, _ in plan)
    assert sum(n for _, n in plan) == -(-sum(lengths) // 10)  # all of these can be packed without a gap


def test_plans_try_every_length_beside_the_largest():
    counts = np.bincount([1048, 700, 698, 650, 500, 500] * 600, minlength=2049)
    assert sum(n for _, n in packing.plan_sequences(counts)) == 1200


def test_packed_sequences_have_no_gaps(docs):
    got = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    assert len(got) == len(ROWS)
    for _, rows in got.groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *(rows["offset"] + rows["length"]).tolist()[:-1]]
        assert rows["length"].sum() <= 2048


def test_scores_are_those_of_a_complete_distribution(docs):
    scored = {r["doc_id"]: r for r in context_tree.score_texts(docs, docs.where("doc_id < 5")).collect()}
    assert scored[1]["n_known"] == scored[1]["n_tokens"] == 28
    assert scored[3]["score"] == scored[4]["score"] == scored[5]["score"]
    assert scored[1]["bits_per_byte"] < 2 < scored[7]["bits_per_byte"] * 10


def plain_context_tree(lines):
    """log10 probability of a byte after five others, straight from the definition of the weighted tree."""
    depth, ones, seen = context_tree.DEPTH, Counter(), Counter()
    for line in lines:
        padded = b"\n" * depth + line
        for i in range(depth, len(padded)):
            bits = f"{padded[i]:08b}"
            for bit, d in product(range(8), range(depth + 1)):
                node = (padded[i - d:i], bits[:bit])
                seen[node] += 1
                ones[node] += bits[bit] == "1"
    children = {}
    for context, bits in seen:
        children.setdefault((context[1:], bits, len(context) - 1), []).append((context, bits))

    def own(node):
        return lgamma(ones[node] + 0.5) + lgamma(seen[node] - ones[node] + 0.5) - log(pi) - lgamma(seen[node] + 1)

    @cache
    def coded(node):
        if len(node[0]) == depth:
            return own(node)
        longer = sum(coded(child) for child in children[*node, len(node[0])])
        return log(exp(own(node)) / 2 + exp(longer) / 2)

    def chance(context, bits, d):
        node, longer = (context[depth - d:], bits), (context[depth - d - 1:], bits)
        if node not in seen:
            return 0.5
        estimate = (ones[node] + 0.5) / (seen[node] + 1)
        if d == depth or longer not in seen:
            return estimate
        share = exp(own(node) - coded(node)) / 2
        return share * estimate + (1 - share) * chance(context, bits, d + 1)

    def score(context, byte):
        bits = f"{byte:08b}"
        return sum(log10(c if bits[i] == "1" else 1 - c) for i in range(8) for c in [chance(context, bits[:i], 0)])

    return score


def test_scores_match_a_plain_tree_and_plain_word_counts(spark, monkeypatch):
    # Made up: short texts with shared and unseen contexts, odd ones among them.
    trained = ["abab abba", "Abab\tcab", "", None, "é ab", "bbbb"]
    asked = [*trained, "abab zab", "ab ab", "q", "bbbbbb é", "abab zab"]
    monkeypatch.setattr(context_tree, "PART_ROWS", 5)
    docs, training = (spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, N_known int") for texts in (asked, trained))
    training = training.repartition(3)
    score = plain_context_tree([b" ".join((t or "").lower().encode().split()) + b"\n" for t in trained])
    words = Counter(w for t in trained for w in [*(t or "").lower().split(), "\n"])
    total = sum(words.values())
    numbered = docs.withColumnRenamed("N_known", "place")
    got = {r["place"]: r for r in context_tree.score_texts(numbered, training).collect()}
    assert len(got) == len(asked)
    for place, text in enumerate(asked):
        line = b"\n" * 5 + b" ".join((text or "").lower().encode().split()) + b"\n"
        tokens = [*(text or "").lower().split(), "\n"]
        row = got[place]
        assert row["score"] == pytest.approx(sum(score(line[i - 5:i], line[i]) for i in range(5, len(line))), rel=1e-5)
        assert row["base_score"] == pytest.approx(sum(log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in tokens))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in words for w in tokens), total)
    assert "N_known" not in context_tree.score_texts(docs, training).columns


def test_untrained_scores(docs):
    row = context_tree.score_texts(docs.where("doc_id = 4"), docs.limit(0)).first()
    assert (row["train_tokens"], row["n_known"], row["base_score"]) == (0, 0, pytest.approx(0))
    assert row["bits_per_byte"] == pytest.approx(8)


def test_languages_on_held_out_texts(spark):
    table = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet")).select("doc_id", "text", "lang")
    model = language.train_languages(table.where("doc_id % 5 <> 0"))
    got = language.with_language(table.where("doc_id % 5 = 0"), model).where("lang IS NOT NULL").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.97
    assert got["score"].between(0, 1).all()
    assert model.predict(b"12 !?") == ("und", 0.0)
    assert language.with_language(table.limit(3), language.train_languages(table.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_texts_without_any_known_language_stay(docs):
    unlabelled = docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    got = corpus_pipeline.drop_undetermined(docs.sparkSession, unlabelled, "").collect()
    assert sorted(r["text"] for r in got) == sorted(text for _, text, _ in ROWS if text and text.strip())
    assert {r["lang"] for r in got} == {None}


def test_toxicity_chain_on_held_out_texts(spark):
    # Made up: "grumble" marks texts as poor, and "zounds" in a poor text marks it as toxic.
    rows = [(i, f"plain words {i % 7} " + "grumble " * (i % 2) + "zounds" * (i % 4 == 1), i % 2, int(i % 4 == 1)) for i in range(200)]
    table = spark.createDataFrame([*rows, (999, None, None, 1)], "doc_id long, text string, poor int, toxic int")
    chain = toxicity.train_chain(table.where("doc_id < 150 OR doc_id = 999"), ["poor", "toxic"])
    got = toxicity.score_toxicity(table, chain, ["poor", "toxic"]).where("doc_id BETWEEN 150 AND 199").toPandas()
    assert ((got["p_poor"] > 0.5) == (got["poor"] == 1)).all() and ((got["p_toxic"] > 0.5) == (got["toxic"] == 1)).all()
    assert toxicity.train_chain(table.limit(0), ["poor", "toxic"]) is None


def test_fingerprints_follow_the_text(docs):
    texts = docs.where("doc_id IS NOT NULL")
    lexicon = build_lexicon(texts, commonest=1.0)
    marked = with_fingerprint(texts, lexicon, name="f").select("doc_id", "f").distinct()
    pairs = marked.alias("a").join(marked.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    got = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.f"), F.col("b.f"))).collect()}
    assert got[1, 1] == got[1, 8] == got[3, 4] == 1 and got[1, 7] < 0.3 < got[1, 2] < 1


def test_only_terms_of_the_band_count(spark):
    # Made up: every text has one word of its own, "the", and one of 40 words of middling frequency.
    rows = [(i, f"the own{i} middling{i % 40}") for i in range(4000)] + [(4000, "alpha beta"), (4001, "gamma delta")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    marked = with_fingerprint(texts, build_lexicon(texts), name="f")
    assert len(marked._jdf.queryExecution().toString()) < 100_000
    found = {r["doc_id"]: r["f"] for r in marked.collect()}
    assert all(found[i] == found[i % 40] for i in range(4000)) and len(set(found.values())) == 42
    assert marked.where("doc_id = 4000").select(likeness(F.col("f"), F.lit(found[4001]))).first()[0] == 0


def test_sequences_of_one_language(spark):
    # Made up: lengths that would share sequences if languages did not part them.
    rows = [(i, 0, 3 + i % 5, ("en", "fr", None)[i % 3]) for i in range(60)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, lang string")
    got = packing.pack(pieces, 10, apart="lang").toPandas()
    assert len(got) == 60 and (got.groupby("sequence_id")["lang"].nunique(dropna=False) == 1).all()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 10
