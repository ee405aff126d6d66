"""Group the spelling variants of a corpus: words one edit apart, each led back to the common word it stems from.

Two words one edit apart have letter counts at a squared distance of one (a letter more) or two (another letter), so
matrix products of letter-count blocks find all candidates, which are then compared letter by letter. Blocks hold
words alike in length and in the number of letters of each letter class. One edit changes at most two of these
numbers, so every block only meets its neighbours. There are more classes for larger vocabularies, which keeps
blocks small; the choice of classes never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, ship_package
from .text import lower_ascii

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES = 10  # a form occurs at least so many times as often as its variant
BLOCK = 4096  # words of a block in one comparison
_COLUMNS = 64  # letters share columns; this adds candidates at most


def occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every maximal run of Latin letters in every text, with A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the index of each one's word."""
    texts = words.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return letters, np.repeat(np.arange(len(texts)), [len(t) for t in texts])


def _table(words: pa.Array) -> np.ndarray:
    """One row of code points per word, filled up with zeros. Words that meet in a block are of almost one length."""
    texts = np.array(words.to_pylist(), str)
    return texts.view("u4").reshape(len(texts), -1)


def letter_counts(table: np.ndarray) -> np.ndarray:
    row, column = np.nonzero(table)
    counts = np.bincount(row * _COLUMNS + table[row, column] % _COLUMNS, minlength=len(table) * _COLUMNS)
    exact = "f4" if table.shape[1] < 2000 else "f8"
    return counts.reshape(-1, _COLUMNS).astype(exact)


def _ends(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first three and the last three letters of each word as one number each."""
    length, row = (table > 0).sum(1), np.arange(len(table))
    pack = lambda at: sum(table[row, at + k].astype("i8") << 21 * k for k in range(3))
    return pack(np.zeros(len(table), "i8")), pack(length - 3)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row of two tables differ by exactly one inserted, deleted or replaced letter."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    gap = (b > 0).sum(1) - (a > 0).sum(1)
    short, long = np.where((gap < 0)[:, None], b, a), np.where((gap < 0)[:, None], a, b)
    lead = np.cumprod(short == long, axis=1).sum(1)
    rest = np.cumprod((short[:, :-1] == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return np.where(gap == 0, (a != b).sum(1) == 1, (np.abs(gap) == 1) & (lead + rest >= width - 1))


def near_pairs(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``a``, in ``b``) of all words one edit apart. Words need six letters or more."""
    right = _table(b)
    counts, (first, last) = letter_counts(right), _ends(right)
    facing = np.column_stack([counts, np.ones_like(counts[:, 0]), (counts ** 2).sum(1) / -2]).T
    rows, columns = [np.zeros(0, "i8")], [np.zeros(0, "i8")]
    for start in range(0, len(a), BLOCK):
        left = _table(a.slice(start, BLOCK))
        own, (begins, ends) = letter_counts(left), _ends(left)
        product = np.column_stack([own, (own ** 2).sum(1) / -2, np.ones_like(own[:, 0])]) @ facing  # -distance**2 / 2
        i, j = np.divmod(np.flatnonzero(product.ravel() >= -1), len(b))
        alike = (begins[i] == first[j]) | (ends[i] == last[j])  # one edit leaves one end as it is
        i, j = i[alike], j[alike]
        same = one_edit(left[i], right[j])
        rows.append(i[same] + start)
        columns.append(j[same])
    return np.concatenate(rows), np.concatenate(columns)


def _class_weights(classes: int) -> np.ndarray:
    """One number for each letter class; a block's key is the sum over its words' letters."""
    return np.random.default_rng(classes).integers(1, 1 << 36, classes)


def _steps(weights: np.ndarray) -> list[int]:
    """Differences between the keys of neighbouring blocks, in one direction: a letter more, or one of another class."""
    replaced = [int(x - y) for i, x in enumerate(weights) for y in weights[:i]]
    return [int(w) for w in weights] + replaced


def near_words(counted: DataFrame) -> DataFrame:
    """(word, near, near_n) for every word of ``counted`` (word, n) and every other word one edit apart."""
    spark = counted.sparkSession
    ship_package(spark)
    weights = _class_weights(max(1, len(str(counted.count())) - 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, owner = _letters(batch["word"])
            block = np.zeros(batch.num_rows, "i8")
            np.add.at(block, owner, weights[letters % len(weights)])
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(block)], ["word", "n", "block"])

    placed = counted.mapInArrow(place, "word string, n long, block long").checkpoint()
    large = placed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))

    def dealt(rows: DataFrame, part: Column) -> DataFrame:
        return rows.join(large, "block", "left").select("block", part.alias("part"), "side", "word", "n")

    stored = dealt(placed.withColumn("side", F.lit(0)), F.pmod(F.xxhash64("word"), parts).cast("int"))
    steps = F.array(*[F.struct(F.lit(s).cast("long").alias("step"), F.lit(1 if s == 0 else 2).alias("side"))
                      for s in [0, *_steps(weights)]])
    sent = placed.withColumn("to", F.explode(steps)).select(
        (F.col("block") + F.col("to.step")).alias("block"), "to.side", "word", "n")
    asked = dealt(sent, F.explode(F.sequence(F.lit(0), parts - 1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block, the stored words (side 0) before those to compare them with."""
        at, stored = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch.select(["word", "n"])])
            keys = np.stack([batch[c].to_numpy().astype("i8") for c in ("block", "part", "side")])
            cuts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, batch.num_rows]
            found = []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                group, side = tuple(keys[:2, low]) if high > low else None, keys[2, low] if high > low else 0
                part = rows.slice(low, high - low)
                if side == 0:
                    stored = pa.concat_tables([stored, part]) if group == at else part
                    at = group
                elif group == at:
                    i, j = near_pairs(part["word"].combine_chunks(), stored["word"].combine_chunks())
                    found.append((part.take(pa.array(i)), stored.take(pa.array(j))))
                    if side == 2:  # words of one block are sent to each other, so their pairs come up from both ends
                        found.append(found[-1][::-1])
            for one, near in found:
                yield from pa.table([one["word"], near["word"], near["n"]], ["word", "near", "near_n"]).to_batches()

    ordered = stored.unionByName(asked).repartition("block", "part").sortWithinPartitions("block", "part", "side")
    return ordered.mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms that starts at each word. Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.drop("next")
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def variants(words: DataFrame) -> DataFrame:
    """Every distinct word of ``words`` (word, one row per occurrence) with the form that it is a variant of.

    Words of under ``LEAST_LETTERS`` letters or ``LEAST_COUNT`` occurrences are left out, NULL too. A word's ``form``
    is the most frequent of the words one edit apart (of equally frequent ones the first in code-point order) if it
    occurs at least ``TIMES`` times as often, else NULL; ``root`` follows forms to the last one. ``n`` and ``form_n``
    count occurrences, ``n_near`` the words one edit apart.
    """
    checkpoint_dir(words.sparkSession)
    counted = (words.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") >= LEAST_COUNT).checkpoint())
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank") >= TIMES * F.col("n")
    judged = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.rank")).alias("form_n")).checkpoint()
    return judged.join(_roots(judged.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
