"""Mix corpus sources to target weights with whole-corpus word budgets.

Every document gets a hash-random key. The key's top bits name a range of keys, so each
source is range-sorted by (range, key) without sampling. Word counts are summed per range,
summed up over the ranges of each source, and summed up again inside a range; a document
then knows how many words of its source come before it and is cut at the source's budget.
No task ever holds more than one range of one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import WORD, packed, word_count

RANGE_BITS = 12  # 4096 key ranges per source


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Target words of each source from ``sizes`` (source, source_size), which has one row per source.

    Sources in code-point order (NULL last) take ``weights`` in turn and share the words of all
    sources. A target never exceeds ``max_epochs`` times its source; what that leaves over goes to
    the others by weight. Filling sources in order of their limit per weight gives the common
    level directly: it is the highest level at which the next source still stays under its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = (sizes.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(max_epochs))
              .withColumn("per_weight", F.col("limit") / F.col("weight")))
    by_limit = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / weight_left
    return (capped.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("per_weight"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("level") * F.col("weight"), F.col("limit").cast("double")).alias("target")))


def allocate(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 17,
             text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``row`` (the whole input row), size, source_size, target and taken. Whole epochs take
    every document once each; the rest of the budget goes to the documents with the lowest keys, the
    last of them in part, so a source's ``taken`` adds up to its rounded target. NULL texts have size 0
    and take nothing; NULL is a source of its own; repeated rows count each time. The same rows give
    the same mix, however they are partitioned. An empty table gives an empty mix.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", text, source)])
    sized = (docs.select(packed(docs), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                         key.alias("key"))
             .withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS)))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights,
                             max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .drop("range_size").withColumnsRenamed({"source": "range_source", "range": "range_no"})
              .join(targets, F.col("range_source").eqNullSafe(F.col("source"))).drop("source"))
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_no")))
    inside = (Window.partitionBy("source", "range").orderBy("key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select("row", "size", "source_size", "target",
                         (whole * F.col("size") + part).cast("long").alias("taken"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3,
                    seed: int = 17) -> DataFrame:
    """The mixed corpus: each document once per epoch, and the document at a source's cut up to the cut.

    Keeps the input's columns; ``n_chars`` follows the text. A document without words has nothing to take
    and is left out.
    """
    shares = allocate(docs, weights, max_epochs, seed).filter("taken > 0")
    copies = shares.select("row", "size", F.explode(F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1),
        lambda i: F.least(F.col("size"), F.col("taken") - i * F.col("size")))).alias("words"))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("row.text"), F.col("words"))).otherwise(
        F.col("row.text"))
    mixed = copies.withColumn("new_text", text)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return mixed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_documents(spark, folder: str) -> DataFrame:
    """Words that the 5:2:1 mix takes of every document in ``documents``."""
    from .text import table

    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return allocate(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken")
