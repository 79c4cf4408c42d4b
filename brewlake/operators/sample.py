"""Stratified review sample: about one percent of each state, at least five rows per state.

For a state with ``r`` rows the sample size is ``n = min(r, max(min_rows, ceil(fraction * r)))``
and the rows are drawn uniformly without replacement: the ``n`` rows with the smallest
pseudo-random key ``u``, derived from a hash of the seed and the row's values, so the same seed
always draws the same rows whatever the partitioning.

Ranking a whole state by ``u`` would put the hot state in one task.  Instead ``u`` is bucketed
(``buckets`` equal slices of [0, 1)) and counted per (state, bucket) - a partial aggregate.  The
running counts give, per state, the bucket holding the ``n``-th smallest key: rows in earlier
buckets are taken whole, and only the rows of that one boundary bucket (about ``r / buckets``)
are ranked.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCALE = float(2 ** 63)


def _uniform(seed: int, columns) -> F.Column:
    """A number in [0, 1) derived from the seed and the row's values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.abs(h.cast("double")) / F.lit(_SCALE)


def stratified_sample(df: DataFrame, strata: str = "state", fraction: float = 0.01,
                      min_rows: int = 5, seed: int = 42, order_columns=None, buckets: int = 4096) -> DataFrame:
    """Exactly ``n`` row occurrences per stratum, a sub-multiset of the input."""
    cols = list(order_columns or df.columns)
    keyed = df.withColumn("__u", _uniform(seed, cols)).withColumn(
        "__b", F.least(F.floor(F.col("__u") * buckets), F.lit(buckets - 1)).cast("int"))
    hist = keyed.groupBy(strata, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(strata).orderBy("__b")
    running = hist.withColumn("__cum", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = running.groupBy(strata).agg(F.max("__cum").alias("__r"))
    n = F.least(F.col("__r"), F.greatest(F.lit(min_rows), F.ceil(F.col("__r") * fraction)))
    plan = running.join(sizes.select(strata, n.alias("__n")), strata)
    # The boundary bucket: the first whose running count reaches n.
    boundary = (plan.filter(F.col("__cum") >= F.col("__n"))
                .groupBy(strata).agg(F.min_by(F.struct("__b", (F.col("__cum") - F.col("__c")).alias("__before"),
                                                       "__n"), F.col("__b")).alias("s"))
                .select(strata, F.col("s.__b").alias("__edge"), (F.col("s.__n") - F.col("s.__before")).alias("__take")))
    tagged = keyed.join(boundary, strata)
    whole = tagged.filter(F.col("__b") < F.col("__edge"))
    edge = tagged.filter(F.col("__b") == F.col("__edge"))
    ranked = edge.withColumn("__rank", F.row_number().over(
        Window.partitionBy(strata, "__b").orderBy("__u", *cols))).filter(F.col("__rank") <= F.col("__take"))
    return whole.select(*df.columns).unionByName(ranked.select(*df.columns))
