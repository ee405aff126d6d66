"""Rounding rules and the spike score, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int) -> Column:
    """Half away from zero, as on a decimal (Spark's ``round`` on numbers)."""
    return F.round(col, scale)


def js_round(col: Column) -> Column:
    """Whole-number rounding with halves towards +infinity: ``floor(x + 0.5)``, so -2.5 gives -2."""
    return F.floor(col + F.lit(0.5)).cast("long")


def score_spikes(df: DataFrame, value: str, partition: list[str], threshold: float = 1.25,
                 min_buckets: int = 3) -> DataFrame:
    """Add ``z_score`` and ``is_spike`` to one row per non-empty bucket.

    Within each partition: population mean and deviation of ``value``;
    ``z = (value - mean) / deviation`` (0 when the deviation is 0). A spike needs
    the unrounded z at or above ``threshold`` and more than ``min_buckets`` buckets.
    ``z_score`` is z rounded half away from zero to one decimal. The input is
    already aggregated (one row per bucket), so each window partition is small.
    """
    w = Window.partitionBy(*partition)
    v = F.col(value).cast("double")
    mean = F.avg(v).over(w)
    dev = F.stddev_pop(v).over(w)
    n = F.count(F.lit(1)).over(w)
    z = F.when(dev > 0, (v - mean) / dev).otherwise(F.lit(0.0))
    return (
        df.withColumn("_z", z)
        .withColumn("_n", n)
        .withColumn("z_score", F.round(F.col("_z"), 1))
        .withColumn("is_spike", (F.col("_z") >= F.lit(threshold)) & (F.col("_n") > F.lit(min_buckets)))
        .drop("_z", "_n")
    )
