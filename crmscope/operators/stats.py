"""Exact order statistics per group without gathering a group into one task.

``percentile``-style aggregates keep every value of a group in one buffer.
Here each group's value range is cut into equal-width bins; one pass counts
rows per bin (with partial aggregation, so a group holding a third of all
rows is counted on every executor), the bin holding the wanted position is
kept and cut again, until it holds a single value. Each round narrows the
range by the number of bins, so a handful of rounds is enough for everyday
values. Only the per-group state (one row per group) and the per-bin counts
travel; no group's rows are collected anywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmscope.plans.storage import shared_root


def _null_safe_on(keys: list[str]):
    """Null-safe equality of ``keys`` with their ``_k_`` copies (still planned as a hash join)."""
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])


def _bin(bins: int):
    """Bin index of ``_v`` within [``_lo``, ``_hi``]: monotone in the value, 0..bins-1."""
    # Halved before subtracting, so that a range across most of the doubles stays finite.
    share = (F.col("_v") / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
    # The top value has a bin of its own: each round parts the lowest value from the highest.
    return F.when(F.col("_v") >= F.col("_hi"), F.lit(bins)).otherwise(
        F.least(F.floor(share * F.lit(bins)), F.lit(bins - 1))).cast("int")


def lower_quantile(df: DataFrame, keys: list[str], value: str, q: float = 0.5, bins: int = 1024,
                   out: str = "quantile") -> DataFrame:
    """Per group of ``keys``, the value at position ceil(q * n) in ascending order (NULL and NaN skipped).

    For q = 0.5 this is the lower median. Groups are matched null-safely, so a
    NULL key is a group of its own. Returns ``keys`` + ``out``; groups without
    values give no row. ``keys`` must not be empty.
    """
    if not keys:
        raise ValueError("lower_quantile needs at least one group key")
    shared_root(df.sparkSession)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null and not isnan(_v)")
    # Per group: wanted position within the current range, and the range itself.
    state = vals.groupBy(*keys).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) * F.lit(q)), F.lit(1)).cast("bigint").alias("_target"),
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
    ).checkpoint()
    renamed = [F.col(k).alias(f"_k_{k}") for k in keys]
    while True:
        wide = state.where(F.col("_lo") < F.col("_hi"))
        if wide.isEmpty():
            return state.select(*keys, F.col("_lo").alias(out))
        inside = vals.join(wide.select(*renamed, "_lo", "_hi"), _null_safe_on(keys)).where(
            (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
        )
        counts = inside.groupBy(*keys, _bin(bins).alias("_b")).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
        )
        upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # The bin that holds the wanted position; its own lowest and highest value become the range.
        narrowed = (
            counts.withColumn("_upto", F.sum("_n").over(upto))
            .join(wide.select(*renamed, "_target"), _null_safe_on(keys))
            .where((F.col("_upto") >= F.col("_target")) & (F.col("_upto") - F.col("_n") < F.col("_target")))
            .select(*keys, (F.col("_target") - F.col("_upto") + F.col("_n")).alias("_target"), "_lo", "_hi")
        )
        state = state.where(F.col("_lo") == F.col("_hi")).unionByName(narrowed).checkpoint()
