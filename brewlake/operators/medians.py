"""Exact medians of groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.session import shared_root


def medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, n, median) of the non-null ``value`` of each group; the mean of the two middle ones where ``n`` is even.

    Equal values are counted first. The counts are sorted over the whole cluster, so that a large group spreads over several sorted parts.
    The number of values in earlier parts then tells which part holds a group's middle.
    """
    shared_root(values.sparkSession)  # names the checkpoint folder of a local session
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_"))
    # stored, so that parts stay the same when they are read twice
    parts = counts.repartitionByRange(*keys, value).withColumn("part_", F.spark_partition_id()).checkpoint()
    by_part = Window.partitionBy(*keys).orderBy("part_")
    offsets = parts.groupBy(*keys, "part_").agg(F.sum("n_").alias("size_")).select(
        *[F.col(k).alias(f"{k}_of_part") for k in keys], F.col("part_").alias("part_of"),
        F.coalesce(F.sum("size_").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_"),
        F.sum("size_").over(Window.partitionBy(*keys)).alias("total_"))
    in_part = Window.partitionBy(*keys, "part_").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("place_", F.sum("n_").over(in_part))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of_part")) for k in keys]
    placed = placed.join(offsets, [F.col("part_") == F.col("part_of"), *same])
    last = F.col("before_") + F.col("place_")
    lower, upper = F.floor((F.col("total_") + 1) / 2), F.floor(F.col("total_") / 2) + 1
    holds = [(last >= middle) & (last - F.col("n_") < middle) for middle in (lower, upper)]
    found = placed.where(holds[0] | holds[1]).groupBy(*keys).agg(
        F.max("total_").alias("n"), F.min(value).alias("low_"), F.max(value).alias("high_"))
    return found.select(*keys, "n", ((F.col("low_") + F.col("high_")) / 2).alias("median"))
