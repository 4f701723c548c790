"""Document fingerprints from terms of middling frequency (I-Match).

Very common terms say little about a text and very rare ones are often noise,
so only terms within a band of inverse document frequency count. Hashing all
of them at once would change with any one of them. Instead the lexicon is cut
into randomised subsets, and the sorted distinct terms of each subset are
hashed on their own; likeness is the share of subsets that agree. Subsets are
thinned in steps of four, and a text uses the two steps at which a subset
holds about one of its terms, whatever the text's length.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whisker.llm.common import staged

#: Terms in at least one in 1,000 and at most one in 20 documents: an inverse
#: document frequency between ln 20 and ln 1,000.
RAREST, COMMONEST = 0.001, 0.05
LEXICON_SLOTS = 1 << 14
SUBSETS = 32
DIGITS = 4


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def _terms(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(LEXICON_SLOTS)).cast("int")


def build_lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> Column:
    """The 8-byte hashes of the terms within the band over all `docs`, by slot, as the one value of a written table.

    All slots are as wide as the fullest one. A term of the band is in at
    least a share `rarest` of the texts, and in two of them, which bounds the
    lexicon however many texts there are. The empty term never counts. An
    empty table gives an empty lexicon.
    """
    terms = docs.select(F.explode(F.array_distinct(_terms(F.col(text)))).alias("term")).where("term <> ''")
    total = docs.count()
    banded = (terms.groupBy(F.xxhash64("term").alias("hash")).count()
              .where(F.col("count").between(max(2.0, rarest * total), max(2.0, commonest * total))))
    slots = (docs.sparkSession.range(LEXICON_SLOTS).withColumn("hash", F.lit(None).cast("long"))
             .unionByName(banded.select(F.pmod("hash", F.lit(LEXICON_SLOTS)).alias("id"), "hash"))
             .groupBy("id").agg(F.array_join(F.collect_list(F.lpad(F.hex("hash"), 16, "0")), "").alias("hashes")))
    sorted_slots = slots.agg(F.array_sort(F.collect_list(F.struct("id", "hashes"))).alias("slots"))
    width = F.array_max(F.transform("slots", lambda s: F.length(s.hashes)))
    lexicon = _let(width, lambda w: F.unhex(F.array_join(F.transform("slots", lambda s: F.rpad(s.hashes, w, "0")), "")))
    return staged(sorted_slots.select(lexicon.alias("lexicon")), "lexicon").scalar()


def with_fingerprint(docs: DataFrame, lexicon: Column, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each text as `<step>:` and four hex digits for each subset.

    A subset without a term of the text has dots. If no term of a text is in
    the lexicon, all its terms count. Null is the empty text. Equal texts have
    equal fingerprints. An input column called `name` is replaced.
    """
    # plans name the lexicon's table in place of spelling out its bytes
    given = docs.drop(name).withColumn("_lexicon", lexicon)
    found = _let(F.struct(F.col("_lexicon").alias("table"), F.col(text).alias("text")), lambda row: _fingerprint(row.text, row.table))
    return given.withColumn(name, found).drop("_lexicon")


def _fingerprint(text: Column, table: Column) -> Column:
    width = F.floor(F.length(table) / LEXICON_SLOTS).cast("int")

    def in_band(term: Column) -> Column:
        return F.contains(F.substring(table, _slot(term) * width + 1, width), F.unhex(F.lpad(F.hex(F.xxhash64(term)), 16, "0")))

    distinct = F.filter(F.array_distinct(_terms(text)), lambda t: t != "")
    banded = _let(distinct, lambda terms: _let(F.filter(terms, in_band), lambda own: F.array_sort(F.when(F.size(own) > 0, own).otherwise(terms))))

    def subsets(terms: Column, step: Column) -> Column:
        spread = F.lit(SUBSETS) * F.pow(F.lit(4), step).cast("long")
        numbered = F.filter(F.transform(terms, lambda t: F.struct(
            F.pmod(F.xxhash64(t, step), spread).alias("subset"), t.alias("term"))), lambda s: s.subset < SUBSETS)
        return _let(numbered, lambda kept: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: _let(
            F.filter(kept, lambda s: s.subset == k), lambda own: F.when(F.size(own) == 0, "." * DIGITS).otherwise(
                F.substring(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), 1, DIGITS)))), ""))

    def written(terms: Column) -> Column:
        step = F.floor(F.greatest(F.lit(0.0), F.log(F.greatest(F.size(terms), F.lit(1)) / SUBSETS) / F.log(F.lit(4.0)))).cast("int")
        return _let(step, lambda s: F.concat(s.cast("string"), F.lit(":"), subsets(terms, s), subsets(terms, s + 1)))

    return _let(banded, written)


def likeness(first: Column, second: Column) -> Column:
    """Share of subsets, of those that either text has terms in, with equal hashes (0 to 1).

    Only steps that both fingerprints have are compared; with none, or with
    no terms there, the result is 1 for equal fingerprints and 0 otherwise.
    """
    width = SUBSETS * DIGITS

    def compared(pair: Column) -> Column:
        shift = F.split(pair.b, ":")[0].cast("int") - F.split(pair.a, ":")[0].cast("int")
        a, b = F.split(pair.a, ":")[1], F.split(pair.b, ":")[1]
        # with b one step on, a's second half meets b's first
        common = F.when(shift == 0, F.struct(a.alias("a"), b.alias("b"))).when(
            shift == 1, F.struct(F.substring(a, width + 1, width).alias("a"), F.substring(b, 1, width).alias("b"))).when(
            shift == -1, F.struct(F.substring(a, 1, width).alias("a"), F.substring(b, width + 1, width).alias("b"))).otherwise(
            F.struct(F.lit("").alias("a"), F.lit("").alias("b")))
        return _let(common, lambda c: _let(
            F.filter(F.transform(F.sequence(F.lit(0), F.greatest(F.length(c.a) / DIGITS, F.lit(1)).cast("int") - 1), lambda i: F.struct(
                c.a.substr(i * DIGITS + 1, F.lit(DIGITS)).alias("a"), c.b.substr(i * DIGITS + 1, F.lit(DIGITS)).alias("b"))),
                lambda s: (s.a != "." * DIGITS) | (s.b != "." * DIGITS)),
            lambda pairs: F.when((F.length(c.a) > 0) & (F.size(pairs) > 0),
                                 F.size(F.filter(pairs, lambda s: s.a == s.b)) / F.size(pairs))))

    return F.when(first == second, 1.0).otherwise(F.coalesce(_let(F.struct(first.alias("a"), second.alias("b")), compared), F.lit(0.0)))
