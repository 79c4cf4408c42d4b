"""Duplicate listings: shared names, linked clusters, merged directory and fuzzy pairs.

Grouping evidence never emits all pairs of a group: every member is linked to the group's
smallest id (a star), so a group of ``k`` ids costs ``k`` edges.  Clusters are the connected
components of those edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.text import digits_only, match_key
from brewlake.operators.components import connected_components


def name_groups(silver: DataFrame) -> DataFrame:
    """(state, city key, name key, id) for silver rows with a name and a city, name key non-empty."""
    keyed = (silver.filter(F.col("name").isNotNull() & F.col("city").isNotNull())
             .select("state", match_key("city").alias("city_key"), match_key("name").alias("name_key"), "id"))
    return keyed.filter(F.col("name_key") != "").distinct()


def near_duplicate_names(silver: DataFrame) -> DataFrame:
    """Groups of two or more distinct ids sharing state, city key and name key."""
    grouped = name_groups(silver).groupBy("state", "city_key", "name_key").agg(
        F.array_sort(F.collect_list("id")).alias("ids"))
    return (grouped.withColumn("n_ids", F.size("ids").cast("int"))
            .filter(F.col("n_ids") >= 2))


def evidence_edges(silver: DataFrame) -> DataFrame:
    """Star edges (id, root) linking each id to the smallest id of every group it shares.

    Groups: same state, city key and non-empty name key; or same state and a phone with exactly
    ten ASCII digits.
    """
    by_name = name_groups(silver).select(F.concat_ws("\u0001", F.lit("n"), "state", "city_key", "name_key").alias("g"), "id")
    digits = digits_only("phone")
    by_phone = (silver.filter(F.length(digits) == 10)
                .select(F.concat_ws("\u0001", F.lit("p"), "state", digits).alias("g"), "id").distinct())
    members = by_name.unionByName(by_phone)
    roots = members.groupBy("g").agg(F.min("id").alias("root"), F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1)
    return members.join(roots, "g").filter(F.col("id") != F.col("root")).select("id", "root").distinct()


def clusters(spark: SparkSession, silver: DataFrame) -> DataFrame:
    """(id, cluster_id, cluster_size) for ids in a cluster of two or more."""
    comp = connected_components(spark, evidence_edges(silver))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return comp.join(sizes, "component").select("id", F.col("component").alias("cluster_id"), "cluster_size")


def deduplicated(spark: SparkSession, silver: DataFrame, id_rows: DataFrame, fields) -> DataFrame:
    """One row per cluster (singletons included): the survivor's values and the merged ids."""
    member = clusters(spark, silver).select("id", "cluster_id")
    ids = id_rows.select("id").join(member, "id", "left").select(
        "id", F.coalesce("cluster_id", "id").alias("cluster_id"))
    merged = (ids.filter(F.col("id") != F.col("cluster_id"))
              .groupBy("cluster_id").agg(F.array_sort(F.collect_list("id")).alias("merged_ids")))
    survivors = id_rows.join(ids.filter(F.col("id") == F.col("cluster_id")).select("id"), "id", "left_semi")
    out = survivors.join(merged, survivors["id"] == merged["cluster_id"], "left")
    return out.select(*[survivors[f] for f in fields],
                      F.coalesce("merged_ids", F.array().cast("array<string>")).alias("merged_ids"))
