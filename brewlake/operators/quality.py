"""Data-quality checks and the gates between layers.

A check returns a verdict DataFrame ``(check_name, passed, violations)`` in which ``passed`` always
means the data is good.  A gate unions its checks, evaluates all of them in one small action and,
when enforced, raises :class:`QualityError` naming every failed check.  Only verdict rows (a handful
per gate) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.contract import BREWERIES, GOLD_KEYS, SILVER_FIELDS

VERDICT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), False),
    T.StructField("passed", T.BooleanType(), False),
    T.StructField("violations", T.LongType(), False),
])


class QualityError(RuntimeError):
    """A gate failed; ``failed`` lists the names of the failing checks."""

    def __init__(self, layer: str, failed: list[str]):
        super().__init__(f"{layer} gate failed: {', '.join(failed)}")
        self.layer = layer
        self.failed = failed


def _verdict(name: str, violations: Column) -> list[Column]:
    v = F.coalesce(violations.cast("long"), F.lit(0).cast("long"))
    return [F.lit(name).alias("check_name"), (v == 0).alias("passed"), v.alias("violations")]


def not_empty_violations(df: DataFrame) -> DataFrame:
    """One row ``violations``: 0 when the input has a row, else 1 (reads at most one row)."""
    return df.limit(1).agg(F.when(F.count(F.lit(1)) > 0, 0).otherwise(1).cast("long").alias("violations"))


def check_not_empty(df: DataFrame) -> DataFrame:
    return not_empty_violations(df).select(*_verdict("not_empty", F.col("violations")))


def duplicate_keys(df: DataFrame, keys, alias: str = "quantity") -> DataFrame:
    """Key values carried by more than one row, with how many; NULL keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)).filter(F.col(alias) > 1)


def check_unique_key(df: DataFrame, keys) -> DataFrame:
    """Violations = distinct key values on more than one row (an empty input passes)."""
    dups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return dups.agg(*_verdict("unique_key", F.count_if(F.col("n") > 1)))


def null_counts(df: DataFrame, columns) -> DataFrame:
    """NULL (and, for FLOAT/DOUBLE columns, NaN) cells per column in one pass; one row."""
    types = dict(df.dtypes)
    exprs = []
    for c in columns:
        bad = F.col(c).isNull()
        if types[c] in ("float", "double"):
            bad = bad | F.isnan(F.col(c))
        exprs.append(F.count_if(bad).alias(c))
    return df.agg(*exprs)


def check_no_nulls(df: DataFrame, columns) -> DataFrame:
    counts = null_counts(df, columns)
    total = sum((F.col(c) for c in columns), F.lit(0))
    return counts.select(*_verdict("no_nulls", total))


def missing_columns(expected, present) -> list[str]:
    """Expected names absent from ``present`` (case-sensitive), in ascending order."""
    have = set(present)
    return sorted(c for c in expected if c not in have)


def check_required_columns(spark: SparkSession, expected, present) -> DataFrame:
    """One verdict row plus ``missing``, the absent names in ascending order."""
    missing = missing_columns(expected, present)
    schema = T.StructType(list(VERDICT_SCHEMA.fields) + [
        T.StructField("missing", T.ArrayType(T.StringType(), False), False)])
    return spark.createDataFrame(
        [("required_columns", not missing, len(missing), missing)], schema)


def required_columns_from_keys(keys: DataFrame, expected=SILVER_FIELDS) -> DataFrame:
    """``required_columns`` verdict over a distributed set of observed field names (column ``field``)."""
    exp = F.array(*[F.lit(c) for c in expected])
    seen = keys.agg(F.collect_set("field").alias("seen"))
    missing = F.array_sort(F.array_except(exp, F.coalesce(F.col("seen"), F.array().cast("array<string>"))))
    return seen.select(
        F.lit("required_columns").alias("check_name"),
        (F.size(missing) == 0).alias("passed"),
        F.size(missing).cast("long").alias("violations"),
        missing.alias("missing"),
    )


# ---------------------------------------------------------------- gates


def silver_checks(silver: DataFrame, key=BREWERIES.unique_key) -> DataFrame:
    """not_empty and unique_key on ``id`` from one shuffle on the key."""
    per_key = silver.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("n") > 1).alias("dups"))
    return agg.select(F.explode(F.array(
        F.struct(*_verdict("not_empty", F.when(F.col("groups") > 0, 0).otherwise(1))),
        F.struct(*_verdict("unique_key", F.col("dups"))),
    )).alias("v")).select("v.*")


def gold_checks(gold: DataFrame, silver: DataFrame | None = None, keys=GOLD_KEYS,
                count_col: str = BREWERIES.count_alias) -> DataFrame:
    """not_empty on silver, unique_key on gold's keys, no_nulls on gold's keys and count.

    Gold is empty exactly when silver is, so without ``silver`` the emptiness test runs on gold.
    """
    base = silver if silver is not None else gold
    empty = not_empty_violations(base).select(*_verdict("not_empty", F.col("violations")))
    return empty.unionByName(check_unique_key(gold, keys)).unionByName(
        check_no_nulls(gold, list(keys) + [count_col]))


def evaluate(report: DataFrame) -> list:
    """Run a gate's checks (one small action) and return the verdict rows."""
    return report.collect()


def enforce(layer: str, verdicts: list) -> None:
    failed = [r["check_name"] for r in verdicts if not r["passed"]]
    if failed:
        raise QualityError(layer, failed)


def daily_verdicts(feed: DataFrame, silver: DataFrame, expected=SILVER_FIELDS) -> DataFrame:
    """Every gate check for every snapshot day, without stopping at failures.

    ``silver`` carries ``snapshot_date``.  Bronze: the day has rows, and the contract columns are
    among the table's columns.  Silver: rows exist and ``id`` is unique.  Gold: silver has rows,
    (state, brewery_type) is unique and no key or count is NULL.  One shuffle per layer covers all
    days.
    """
    missing = len(missing_columns(expected, feed.columns))
    days = feed.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    per_id = silver.groupBy("snapshot_date", "id").agg(F.count(F.lit(1)).alias("n"))
    silver_day = per_id.groupBy("snapshot_date").agg(
        F.sum("n").alias("silver_rows"), F.count_if(F.col("n") > 1).alias("dup_ids"))
    gold = silver.groupBy("snapshot_date", "state", "brewery_type").agg(F.count(F.lit(1)).alias("q"))
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in ("state", "brewery_type", "q")), F.lit(0))
    gold_day = gold.groupBy("snapshot_date", "state", "brewery_type").agg(F.count(F.lit(1)).alias("m"), null_cells.alias("nulls")) \
        .groupBy("snapshot_date").agg(F.count_if(F.col("m") > 1).alias("dup_pairs"), F.sum("nulls").alias("null_cells"))
    j = days.join(silver_day, "snapshot_date", "left").join(gold_day, "snapshot_date", "left").na.fill(0)

    def row(layer: str, name: str, violations: Column) -> Column:
        v = violations.cast("long")
        return F.struct(F.lit(layer).alias("layer"), F.lit(name).alias("check_name"),
                        (v == 0).alias("passed"), v.alias("violations"))

    empty_silver = F.when(F.col("silver_rows") > 0, 0).otherwise(1)
    checks = F.array(
        row("bronze", "not_empty", F.when(F.col("raw_rows") > 0, 0).otherwise(1)),
        row("bronze", "required_columns", F.lit(missing)),
        row("silver", "not_empty", empty_silver),
        row("silver", "unique_key", F.col("dup_ids")),
        row("gold", "not_empty", empty_silver),
        row("gold", "unique_key", F.col("dup_pairs")),
        row("gold", "no_nulls", F.col("null_cells")),
    )
    return j.select("snapshot_date", F.explode(checks).alias("c")).select("snapshot_date", "c.*")
