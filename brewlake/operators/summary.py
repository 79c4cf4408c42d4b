"""Silver to gold, and the group-by reports built on silver.

Every count here is a two-phase hash aggregate: a partial count per map task before the shuffle
and a final merge after it, so a hot key (one state holds a large share of the rows) costs one
partial row per task, not its rows, in the exchange.  Windows run only over already-aggregated
rows, never over raw records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, Contract
from brewlake.functions.columns import stamp, to_int_checked


def count_by(df: DataFrame, keys, alias: str = "n") -> DataFrame:
    """Rows per combination of ``keys`` present in the input; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def summarize(silver: DataFrame, contract: Contract = BREWERIES, at: dt.datetime | None = None) -> DataFrame:
    """Gold: silver rows per (state, brewery_type) as INT, stamped once for the write."""
    counts = count_by(silver, contract.group_keys, contract.count_alias)
    counts = counts.withColumn(contract.count_alias, to_int_checked(contract.count_alias))
    return stamp(counts, at)


def type_shares(silver: DataFrame) -> DataFrame:
    """Each brewery type's share of its state's silver rows."""
    pairs = count_by(silver, ("state", "brewery_type"), "quantity")
    w = Window.partitionBy("state")
    total = F.sum("quantity").over(w)
    return pairs.select(
        "state", "brewery_type", "quantity",
        total.alias("state_total"),
        (F.col("quantity") / total).cast("double").alias("share"),
    )


def state_type_rollup(silver: DataFrame) -> DataFrame:
    """Counts per (state, type), a subtotal per state and a grand total (one ROLLUP aggregate)."""
    rolled = silver.rollup("state", "brewery_type").agg(
        F.count(F.lit(1)).alias("quantity"),
        F.grouping_id().alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, "pair").when(F.col("gid") == 1, "state").otherwise("all"))
    return rolled.select(level.alias("level"), "state", "brewery_type", "quantity")


def top_cities(silver: DataFrame, n: int = 5) -> DataFrame:
    """Per state, the ``n`` cities with most distinct ids; ties by city in binary order."""
    per_city = (silver.filter(F.col("city").isNotNull())
                .groupBy("state", "city").agg(F.countDistinct("id").alias("breweries")))
    w = Window.partitionBy("state").orderBy(F.col("breweries").desc(), F.col("city").asc())
    ranked = per_city.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("state", F.col("rank").cast("int"), "city", "breweries")


def partition_skew(silver: DataFrame) -> DataFrame:
    """How silver rows spread over state partitions: rows, share and rank per state."""
    per_state = count_by(silver, ("state",), "rows")
    w_all = Window.partitionBy()
    rank_w = Window.orderBy(F.col("rows").desc(), F.col("state").asc())
    # One row per state: the global window runs over the aggregate, whose size is the number
    # of distinct states, not the number of records.
    return per_state.select(
        "state", "rows",
        (F.col("rows") / F.sum("rows").over(w_all)).cast("double").alias("share"),
        F.row_number().over(rank_w).cast("int").alias("rank"),
    )


def name_tokens(silver: DataFrame, n: int = 20) -> DataFrame:
    """Per brewery type, the ``n`` words found in the most distinct (id, type, name) triples."""
    from brewlake.functions.text import word_tokens

    triples = (silver.filter(F.col("name").isNotNull())
               .select("id", "brewery_type", "name").distinct())
    tokens = triples.select(
        "brewery_type", F.explode(F.array_distinct(word_tokens("name"))).alias("token"))
    counts = count_by(tokens, ("brewery_type", "token"), "names")
    w = Window.partitionBy("brewery_type").orderBy(F.col("names").desc(), F.col("token").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "brewery_type", F.col("rank").cast("int"), "token", "names")


def type_pivot(silver: DataFrame, types) -> DataFrame:
    """Silver rows per state with one column per listed type, 'other' for the rest, and a total."""
    bucket = F.when(F.col("brewery_type").isin(list(types)), F.col("brewery_type")).otherwise(F.lit("other"))
    values = list(types) + ["other"]
    wide = silver.select("state", bucket.alias("t")).groupBy("state").pivot("t", values).agg(F.count(F.lit(1)))
    wide = wide.na.fill(0, values)
    total = sum((F.col(v) for v in values), F.lit(0))
    return wide.select("state", *[F.col(v).cast("long").alias(v) for v in values], total.cast("long").alias("total"))


def preview(df: DataFrame, n: int = 50, order_by=()) -> DataFrame:
    """Up to ``n`` rows for a person to read; in the given key order when keys are given."""
    if order_by:
        df = df.orderBy(*[F.col(k).asc() for k in order_by])
    return df.limit(n)

