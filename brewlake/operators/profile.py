"""Profiles of the raw feed: field statistics, spelling variants, repeats and conflicts.

The wide profiles avoid one DISTINCT aggregate per column (which Spark would run as an
``Expand`` copying every row once per column).  Instead the fields are unpivoted and counted per
(field, value) first - a partial aggregate that collapses repeated values before the shuffle - and
the per-field statistics are taken over those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.contract import BREWERY_TYPES, RECORD_FIELDS
from brewlake.functions.columns import date_path
from brewlake.functions.text import ascii_lower, clean_text, state_key

# The Unicode White_Space characters, as a regular-expression class.
WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _present(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def column_profile(df: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Per field: rows, NULL, empty, blank, distinct non-NULL values, lengths and non-ASCII values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("value"))
                                for f in fields]))
    melted = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    per_value = melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    non_null = v.isNotNull()
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~non_null, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).alias("empty"),
        F.sum(F.when((v != "") & v.rlike(f"^{WHITE_SPACE}+$"), F.col("n")).otherwise(0)).alias("blank"),
        F.count_if(non_null).alias("distinct_values"),
        F.min(F.length(v)).cast("int").alias("min_len"),
        F.max(F.length(v)).cast("int").alias("max_len"),
        F.sum(F.when(F.length(v) != F.octet_length(v), F.col("n")).otherwise(0)).alias("non_ascii"),
    ).select("column_name", *[F.col(c).cast("long") for c in
                              ("rows", "nulls", "empty", "blank", "distinct_values")],
             "min_len", "max_len", F.col("non_ascii").cast("long"))


def clean_values(df: DataFrame, column: str = "state") -> DataFrame:
    """Each distinct raw value (NULL included) with its cleaned text."""
    return df.select(F.col(column).alias("raw")).distinct().select("raw", clean_text("raw").alias("cleaned"))


def state_keys(df: DataFrame, column: str = "state") -> DataFrame:
    """Each distinct raw state (NULL included) with its grouping key and row count."""
    counts = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", state_key("raw").alias("state_key"), "rows")


def state_variants(df: DataFrame) -> DataFrame:
    """Raw state spellings grouped by the key they clean to."""
    pairs = (df.filter(F.col("state").isNotNull())
             .groupBy("state", "country").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("state_key", state_key("state")))
    per_key = pairs.groupBy("state_key").agg(
        F.countDistinct("state").alias("variants"),
        F.sum("n").alias("rows"),
        F.countDistinct("country").alias("countries"))
    per_variant = pairs.groupBy("state_key", "state").agg(F.sum("n").alias("n"))
    top = per_variant.groupBy("state_key").agg(
        F.min_by("state", F.struct((-F.col("n")).alias("neg"), F.col("state"))).alias("top_variant"))
    return per_key.join(top, "state_key").select(
        "state_key", "variants", "rows", "top_variant", "countries")


def type_vocabulary(df: DataFrame, canonical=BREWERY_TYPES) -> DataFrame:
    """Every raw brewery_type with its count and folded form (ASCII lower case, white space trimmed)."""
    counts = df.groupBy("brewery_type").agg(F.count(F.lit(1)).alias("rows"))
    folded = F.regexp_replace(ascii_lower("brewery_type"), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    is_canonical = F.coalesce((folded == F.col("brewery_type")) & folded.isin(list(canonical)), F.lit(False))
    return counts.select("brewery_type", folded.alias("folded"), "rows", is_canonical.alias("canonical"))


def phone_digits(df: DataFrame) -> DataFrame:
    """Each distinct raw phone with its ASCII digits, a ten-digit flag and its row count."""
    from brewlake.functions.text import digits_only

    counts = df.groupBy("phone").agg(F.count(F.lit(1)).alias("rows"))
    digits = digits_only("phone")
    return counts.select("phone", digits.alias("digits"),
                         F.coalesce(F.length(digits) == 10, F.lit(False)).alias("ten_digits"), "rows")


def postal_formats(df: DataFrame) -> DataFrame:
    """Rows and distinct ids per (country, postal-code shape)."""
    from brewlake.functions.text import postal_shape

    return (df.select("country", postal_shape("postal_code").alias("shape"), "id")
            .groupBy("country", "shape")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.when(_present("id"), F.col("id"))).alias("distinct_ids")))


def website_hosts(df: DataFrame) -> DataFrame:
    """Rows and distinct ids per normalized website host."""
    from brewlake.functions.text import website_host

    return (df.filter(_present("website_url"))
            .select(website_host("website_url").alias("host"), "id")
            .groupBy("host")
            .agg(F.countDistinct(F.when(_present("id"), F.col("id"))).alias("breweries"),
                 F.count(F.lit(1)).alias("rows")))


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Full rows (NULL equal to NULL) occurring more than once, with their number of copies."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def key_conflicts(df: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """(day, id) served more than once whose rows disagree, naming the disagreeing fields.

    A field disagrees when its non-NULL values differ (min != max) or when NULL and non-NULL
    values are mixed; both tests keep constant state per group, so a key with very many rows
    costs no more memory than any other.
    """
    keyed = df.filter(_present("id"))
    # Only keys carried by several rows can conflict: find them with a cheap count first, so the
    # wide per-field aggregate runs over repeated keys only.
    repeated = (keyed.groupBy("snapshot_date", "id").agg(F.count(F.lit(1)).alias("k"))
                .filter(F.col("k") > 1).select("snapshot_date", "id"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max"), F.count(f).alias(f"{f}__n")]
    grouped = keyed.join(repeated, ["snapshot_date", "id"], "left_semi").groupBy("snapshot_date", "id").agg(*aggs)
    flags = [
        F.when((F.col(f"{f}__min") != F.col(f"{f}__max"))
               | ((F.col(f"{f}__n") > 0) & (F.col(f"{f}__n") < F.col("rows"))), F.lit(f))
        for f in sorted(fields)
    ]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (grouped.select("snapshot_date", "id", "rows", differing.alias("differing"))
            .filter(F.size("differing") > 0))


def snapshot_row_counts(df: DataFrame) -> DataFrame:
    """Per day: raw rows, distinct ids, pages, late rows, refined rows and rejected rows.

    Each distinct count is its own two-phase aggregate over (day, value) and the per-day results
    are joined, instead of several DISTINCT aggregates in one pass (which would copy every raw row
    once per distinct column).
    """
    refined = _present(F.upper(clean_text("state"))) & _present("id") & _present("brewery_type")
    late = F.to_date("landed_at") > F.col("snapshot_date")
    per_day = df.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(refined).alias("silver_rows"),
    )
    ids = (df.filter(_present("id")).groupBy("snapshot_date", "id").agg(F.lit(1).alias("x"))
           .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("distinct_ids")))
    pages = (df.groupBy("snapshot_date", "page").agg(F.lit(1).alias("x"))
             .filter(F.col("page").isNotNull())
             .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("pages")))
    joined = per_day.join(ids, "snapshot_date", "left").join(pages, "snapshot_date", "left")
    return joined.select(
        "snapshot_date", "raw_rows",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        "late_rows", "silver_rows",
        (F.col("raw_rows") - F.col("silver_rows")).alias("rejected_rows"))


def lifespans(df: DataFrame) -> DataFrame:
    """Per id: first and last day served, days present, missing days between, rows."""
    per_id = df.filter(_present("id")).groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.countDistinct("snapshot_date").cast("int").alias("days_present"),
        F.count(F.lit(1)).alias("rows"))
    span = F.datediff("last_seen", "first_seen") + 1
    return per_id.select("id", "first_seen", "last_seen", "days_present",
                         (span - F.col("days_present")).cast("int").alias("gaps"), "rows")


def late_landings(df: DataFrame) -> DataFrame:
    """Page landings written after their snapshot day ended, with whole minutes late."""
    landings = df.groupBy("snapshot_date", "page", "landed_at").agg(F.count(F.lit(1)).alias("records"))
    late = landings.filter(F.to_date("landed_at") > F.col("snapshot_date"))
    day_end = F.to_timestamp(F.date_add("snapshot_date", 1))
    minutes = F.floor((F.unix_micros("landed_at") - F.unix_micros(day_end)) / F.lit(60_000_000))
    return late.select("snapshot_date", "page", "landed_at", minutes.cast("long").alias("minutes_late"), "records")


def date_paths(df: DataFrame) -> DataFrame:
    """Records per snapshot day with the day's zero-padded folder path."""
    return (df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("records"))
            .select("snapshot_date", date_path("snapshot_date").alias("date_path"), "records"))
