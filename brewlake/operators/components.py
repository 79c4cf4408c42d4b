"""Connected components by alternating star contractions.

A round turns edges towards smaller ids twice. First each id hands its larger neighbours to its smallest
neighbour, then each id hands its smaller ones to the smallest of them. Both keep the components as they are and
pull long chains together, so the number of rounds grows with the logarithm of a chain's length, whatever the order
of the ids along it. It ends when every id hangs directly on the smallest of its component.
Each round is written to the checkpoint folder, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import shared_root


def _hang(edges: DataFrame) -> DataFrame:
    """Hands the neighbours ``b`` of each ``a`` to the smallest of ``a`` and all its ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, component) for every id on an edge of the first two columns; the component is its smallest id.

    Edges may repeat, point either way or lead from an id to itself. Edges with a null end are no edges.
    """
    shared_root(spark)  # names the checkpoint folder of a local session
    a, b = edges.columns[:2]
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    # The larger end comes first. An id keeps an edge to itself, so that none gets lost.
    now = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = now.union(now.select("b", "a")).where("a != b")
        # What is read twice is stored, and both ends come from one row, so that each join runs once.
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        ends_of = F.explode(F.when(F.col("b") != F.col("m"), F.array("b", "a")).otherwise(F.array("a")))
        now = _hang(large).select(ends_of.alias("a"), F.col("m").alias("b")).distinct().checkpoint()
    own = ends.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return own.join(now.withColumnRenamed("a", "id"), "id", "left").select("id", F.coalesce("b", "id").alias("component"))
