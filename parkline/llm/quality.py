"""Document quality rules whose cutoffs carry a guarantee.

Each rule rejects documents in which a ratio exceeds a cutoff. Cutoffs are not hand-picked: for
every stratum (language) the labelled good documents are a holdout on which each candidate cutoff is
tested with the exact binomial tail. A cutoff may be used only if, with the given confidence over all
tests together (Bonferroni), it rejects no more than the allowed share of good documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import WORD, let, packed, table, word_chars, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10

# Candidate cutoffs per rule, from strict to lax.
CUTOFFS = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 2.0],
    "repeated_line_share": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
}


def repeated_words(tokens: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more in the text, first ones included.

    Equal windows become neighbours when window hashes are sorted with their positions. The positions of
    repeated windows, sorted again, give the words they cover. Texts without a repeat skip both sorts.
    """
    hashes = F.when(F.size(tokens) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]))).otherwise(F.expr("CAST(array() AS array<bigint>)"))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # let() binds a computed array once: a lambda argument is not evaluated again at each use.
        starts = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(s, j + 1)["h"]).eqNullSafe(True)), lambda x: x["i"])))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - i, F.lit(WINDOW)))),
            F.lit(0), lambda acc, n: acc + n))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        covered(h))).cast("long")


def measures(text: Column) -> Column:
    """Counts of one text as a struct: words, their characters, symbols, lines, repeated lines and words."""
    whole = F.coalesce(text, F.lit(""))
    symbols = (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long")

    def counts(tokens):
        lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"), word_chars(text).alias("word_chars"),
            symbols.alias("n_symbols"), F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"))

    return let(words(text), counts)


def base_failed(m: Column) -> Column:
    """Too short, or over a fifth of the words repeat within the document."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * 20)


def ratios(text: Column) -> dict[str, Column]:
    """The rules' ratios straight from the text, without building its words."""
    whole = F.coalesce(text, F.lit(""))
    n_words = F.greatest(F.regexp_count(whole, F.lit(WORD)), F.lit(1))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    return {
        "symbols_per_word": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))) / n_words,
        "repeated_line_share": (F.size(lines) - F.size(F.array_distinct(lines))) / F.greatest(F.size(lines), F.lit(1)),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space; 1 where k reaches the mean.

    The sum has at most n * p terms, because larger k can't pass any test of interest.
    """
    odds = math.log(p) - math.log1p(-p)
    first = n * F.lit(math.log1p(-p))
    start = F.struct(first.alias("term"), F.exp(first).alias("total"))

    def add(acc, i):
        term = acc["term"] + F.log((n - i + 1) / i) + F.lit(odds)
        return F.struct(term.alias("term"), (acc["total"] + F.exp(term)).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)).cast("long"))).otherwise(
        F.expr("CAST(array() AS array<bigint>)"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(terms, start, add, lambda acc: acc["total"]))


def safe_cutoffs(docs: DataFrame, labels: DataFrame, limit: float = 0.01, risk: float = 0.05,
                 price: int = 10) -> DataFrame:
    """One row per stratum (``lang``) and rule whose best cutoff is proven safe: lang, rule, cutoff.

    ``limit`` is the largest share of good documents that all rules together may reject in a stratum, and
    ``risk`` the chance that any guarantee fails. Among safe cutoffs the one is taken that rejects most bad
    documents, a good one counting ``price`` times; ties go to the laxest. Strata with too few labelled good
    documents get no cutoff, so nothing is rejected there. Repeated labels of one document count once, as
    bad if any says so.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    measured = docs.select("doc_id", "lang", F.struct(*[v.alias(k) for k, v in ratios(F.col("text")).items()]).alias("r"))
    held_out = measured.join(known, "doc_id")
    good = F.col("quality") == 1
    rejected = [F.struct(F.count_if(good & (F.col("r")[rule] > c)).alias("k"),
                         F.count_if(~good & (F.col("r")[rule] > c)).alias("bad"),
                         F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"))
                for rule, cutoffs in CUTOFFS.items() for c in cutoffs]
    counts = held_out.groupBy("lang").agg(F.count_if(good).alias("n"), F.array(*rejected).alias("tests"))
    tested = counts.select("lang", "n", F.count(F.lit(1)).over(Window.partitionBy()).alias("strata"),
                           F.explode("tests").alias("t")).select("lang", "n", "strata", "t.*")
    allowed = F.lit(risk / len(rejected)) / F.col("strata")
    gain = F.col("bad") - F.col("k") * price
    safe = tested.filter((gain > 0) & (binomial_tail(F.col("k"), F.col("n"), limit / len(CUTOFFS)) <= allowed))
    return safe.groupBy("lang", "rule").agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, limit: float = 0.01, risk: float = 0.05) -> DataFrame:
    """``row`` (the whole input row), ``measures``, ``base_failed`` and ``kept`` for every row of ``docs``.

    NULL and empty texts have no words and fail the base rules. A NULL language is a stratum of its own.
    Without labels no cutoff is proven, and only the base rules reject.
    """
    cut = safe_cutoffs(docs, labels, limit, risk).groupBy("lang").agg(
        *[F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(rule) for rule in CUTOFFS])
    cut = F.broadcast(cut.select(F.struct("*").alias("_cutoffs")))  # one row per stratum
    judged = docs.select(packed(docs), F.col("lang").alias("lang"), measures(F.col("text")).alias("measures"))
    judged = judged.withColumn("base_failed", base_failed(F.col("measures")))
    judged = judged.join(cut, F.col("lang").eqNullSafe(F.col("_cutoffs.lang")), "left")
    m = F.col("measures")
    found = {"symbols_per_word": m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)),
             "repeated_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1))}
    over = F.lit(False)
    for rule, ratio in found.items():
        over = over | F.coalesce(ratio > F.col(f"_cutoffs.{rule}"), F.lit(False))
    return judged.select("row", "measures", "base_failed", (~F.col("base_failed") & ~over).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, as they are."""
    return judge(docs, labels).filter("kept").select("row.*")


def judge_documents(spark, folder: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs learned from the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = judge(docs, table(spark, folder, "labels"))
    return judged.select("row.doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")
