"""The brewery directory's data contract.

Everything the pipeline would otherwise hard-code about the feed lives here: the record fields as
the source serves them, the 14 columns of the refined (silver) table, the keys that must be
present, the unique key, the partition column and the summary (gold) grouping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 16 record fields in the order the source serves them.
RECORD_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)

# The 14 silver contract columns, in table order (state last, as the partition column).
SILVER_FIELDS = (
    "id", "name", "brewery_type", "street", "address_2", "address_3", "city", "postal_code",
    "country", "longitude", "latitude", "phone", "website_url", "state",
)

# Fields a record must carry (non-NULL, non-empty) to be refined, in reporting order.
REQUIRED_FIELDS = ("state", "id", "brewery_type")

# The brewery types the source documents.
BREWERY_TYPES = (
    "micro", "brewpub", "planning", "closed", "regional", "contract", "large", "proprietor",
    "nano", "bar",
)

GOLD_KEYS = ("state", "brewery_type")
GOLD_COUNT = "brewery_quantity"
STAMP = "dt_ingestion"

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SILVER_FIELDS]
    + [T.StructField(STAMP, T.TimestampType(), True)]
)

GOLD_SCHEMA = T.StructType([
    T.StructField("state", T.StringType(), True),
    T.StructField("brewery_type", T.StringType(), True),
    T.StructField(GOLD_COUNT, T.IntegerType(), True),
    T.StructField(STAMP, T.TimestampType(), True),
])

# The record schema as declared: every field is text, as served.
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_FIELDS])

# Columns of the parsed daily snapshot table (one row per served record).
FEED_KEYS = ("snapshot_date", "page", "landed_at")


@dataclass(frozen=True)
class Contract:
    """What the refined and summary layers promise about a feed."""

    fields: tuple[str, ...] = SILVER_FIELDS
    required: tuple[str, ...] = REQUIRED_FIELDS
    normalized: tuple[str, ...] = ("state",)
    unique_key: tuple[str, ...] = ("id",)
    partition_by: tuple[str, ...] = ("state",)
    group_keys: tuple[str, ...] = GOLD_KEYS
    count_alias: str = GOLD_COUNT


BREWERIES = Contract()
