"""SpotSigs fingerprints of documents and their likeness.

A spot signature is a common word and the chain of content words that follow it. Running prose is full of
such spots, menus and boilerplate are not, so the set of spot signatures stands for what a text says.
Two sets are compared by Jaccard likeness, pruned by length: the shorter length over the longer bounds it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import let, packed, table

# Common words of English, German, French and Spanish. They start spots and are skipped inside chains.
ANCHORS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les en un du une que est pour qui dans par plus pas au sur se "
    "el y los del las por con no su para al lo como más o pero sus le ha me si sin"
).split()
CHAIN = 2  # content words in a signature
RANGE_ROWS = 5000  # documents ordered together
MAX_RANGES = 100_000


def spots(text: Column) -> Column:
    """The distinct spot signatures of a text as 48-bit numbers, in ascending order.

    The text is cut after every content word, so each piece is a content word after the common words that lead
    to it. A piece that starts with common words is a spot; its chain goes on with the content words of the pieces
    that follow. A text without spots is its own only signature: equal texts always have equal fingerprints.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    marked = F.array_join(F.transform(
        tokens, lambda w: F.concat(w, F.when(w.isin(ANCHORS), F.lit(" ")).otherwise(F.lit("\n")))), "")

    def signatures(pieces):
        chain = lambda i: [F.substring_index(F.get(pieces, i + k), " ", -1) for k in range(1, CHAIN)]
        return F.array_compact(F.transform(pieces, lambda piece, i: F.when(
            piece.contains(" ") & (i + CHAIN < F.size(pieces)), F.shiftrightunsigned(F.xxhash64(piece, *chain(i)), 16))))

    own = F.shiftrightunsigned(F.xxhash64(text), 16)
    return let(F.array_distinct(let(F.split(marked, "\n"), signatures)),
               lambda found: F.when(F.size(found) > 0, F.sort_array(found)).otherwise(F.array(own)))


def fingerprint(spot_set: Column) -> Column:
    """A spot set as text: its numbers in hexadecimal, joined by dots."""
    return F.array_join(F.transform(spot_set, lambda s: F.lower(F.hex(s))), ".")


def length_band(spot_set: Column, at_least: float) -> Column:
    """Partition of set lengths: sets two or more bands apart can't be ``at_least`` alike."""
    return F.floor(F.log(F.size(spot_set)) / F.lit(-math.log(at_least))).cast("int")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two spot sets; 0 where their lengths alone rule out ``at_least``."""
    shared = let(F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n))
    if at_least <= 0:
        return shared
    far = F.abs(length_band(a, at_least) - length_band(b, at_least)) > 1
    possible = F.least(F.size(a), F.size(b)) >= F.greatest(F.size(a), F.size(b)) * F.lit(at_least)
    return F.when(far | ~possible, F.lit(0.0)).otherwise(shared)


def with_next(docs: DataFrame, values: list[str]) -> DataFrame:
    """Add ``next_<value>``: each value of the next row by ascending ``doc_id``; the last row's next is the first.

    Rows are ordered within ranges of ids. Each range also gets a copy of the row that starts the next one, so
    nothing is ordered globally. The first rows are at most ``MAX_RANGES`` ids. NULL ids come first; rows with one id
    follow the order of ``values``.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    ranges = min(MAX_RANGES, max(1, rows // RANGE_ROWS))
    width = max(1, ((high or 0) - (low or 0)) // ranges + 1)
    own = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width)), F.lit(-1)).cast("long")
    ranged = docs.withColumn("_range", own)
    firsts = ranged.groupBy("_range").agg(F.min("doc_id").alias("_first"))
    order = Window.orderBy("_range")
    last = F.max("_range").over(Window.partitionBy())
    firsts = firsts.select("_first", F.col("_range").alias("_own"),
                           F.coalesce(F.lag("_range").over(order), last).alias("_before"))
    starts = F.col("_first").eqNullSafe(F.col("doc_id")) & (F.col("_own") == F.col("_range"))
    placed = ranged.join(F.broadcast(firsts), starts, "left")
    copies = F.when(F.col("_own").isNull(), F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")),
                F.struct(F.col("_before").alias("r"), F.lit(True).alias("guest"))))
    spread = placed.withColumn("_at", F.explode(copies)).drop("_range", "_first", "_own", "_before")
    ahead = Window.partitionBy("_at.r").orderBy("_at.guest", F.col("doc_id").asc_nulls_first(), *values)
    return (spread.withColumns({f"next_{v}": F.lead(v).over(ahead) for v in values})
            .filter(~F.col("_at.guest")).drop("_at"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, whose second half is the start of the next text.

    Returns ``row`` (the whole input row), n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next. NULL texts count as empty. A single row is its own next.
    """
    read = docs.select("doc_id", packed(docs.drop("text")), F.coalesce("text", F.lit("")).alias("text"))
    follow = with_next(read.withColumn("spots", spots(F.col("text"))), ["text", "spots"])
    length, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    both = follow.select("row", "spots", "next_spots", length.cast("long").alias("n_chars"), let(
        edited, lambda e: F.struct(F.sha2(F.encode(e, "UTF-8"), 256).alias("sha256"), spots(e).alias("spots"))).alias("edited"))
    return both.select("row", "n_chars", F.col("edited.sha256").alias("edited_sha256"),
                       fingerprint(F.col("spots")).alias("fingerprint"),
                       fingerprint(F.col("edited.spots")).alias("edited_fingerprint"),
                       likeness(F.col("spots"), F.col("edited.spots")).alias("near_edited"),
                       likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def fingerprint_documents(spark, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    compared = compare_with_next(table(spark, folder, "documents").select("doc_id", "text"))
    return compared.select("row.doc_id", *[c for c in compared.columns if c != "row"])
