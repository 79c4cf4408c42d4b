"""Runnable jobs about where breweries are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.geo import DECIMAL_TEXT, valid_point
from brewlake.operators import history, refine
from brewlake.operators.medians import medians
from brewlake.plans.history import META, ROWS_PER_ID_SQL
from brewlake.plans.layers import resolve_day
from brewlake.sources.feed import FeedTables, day_rows

CITY = ["country", "state", "city"]


def estimate_missing_coordinates(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """For each brewery of a day without valid coordinates, the median position of the others in its city."""
    feed = FeedTables(spark, data_dir).feed()
    rows = history.rows_per_id(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date)), keep=META))
    rows = rows.withColumn("placed", F.coalesce(valid_point("longitude", "latitude"), F.lit(False)))
    peers = rows.where("placed and city is not null")
    middles = [medians(peers.withColumn(axis, F.col(axis).cast("double")), CITY, axis).withColumnRenamed("median", f"{axis}_")
               for axis in ("latitude", "longitude")]
    cities = [m.select(*[F.col(c).alias(f"{c}_{k}") for c in CITY], F.col("n").alias(f"n_{k}"), f"{axis}_")
              for k, (m, axis) in enumerate(zip(middles, ("latitude", "longitude"), strict=True))]

    def same_city(k: int):
        return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_{k}")) for c in CITY])

    found = rows.where("not placed").select("id", *CITY)
    for k, city in enumerate(cities):
        found = found.join(city, same_city(k), "left")
    return found.select("id", *CITY, F.coalesce("n_0", F.lit(0)).cast("long").alias("peers"), F.col("latitude_").alias("latitude"),
                        F.col("longitude_").alias("longitude"))


# --------------------------------------------------------------------------- reference SQL

_DECIMAL = DECIMAL_TEXT.removesuffix(r"\z") + "$"
_LON, _LAT = "TRY_CAST(longitude AS DOUBLE)", "TRY_CAST(latitude AS DOUBLE)"

ESTIMATE_MISSING_COORDINATES_SQL = f"""WITH r AS (SELECT * FROM ({ROWS_PER_ID_SQL}) a WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_feed)),
p AS (SELECT id, country, state, city, {_LON} AS lon, {_LAT} AS lat,
    coalesce(regexp_matches(longitude, '{_DECIMAL}') AND regexp_matches(latitude, '{_DECIMAL}') AND NOT ({_LON} = 0 AND {_LAT} = 0)
             AND abs({_LON}) <= 180 AND abs({_LAT}) <= 90, false) AS placed FROM r)
SELECT a.id, a.country, a.state, a.city, count(b.id) AS peers, median(b.lat) AS latitude, median(b.lon) AS longitude
FROM p a LEFT JOIN p b ON b.placed AND b.country IS NOT DISTINCT FROM a.country AND b.state = a.state AND b.city = a.city
WHERE NOT a.placed GROUP BY ALL"""
