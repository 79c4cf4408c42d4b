"""Bronze to silver: clean the state key, keep rows with the required keys, conform, stamp.

The whole refinement is one narrow stage (no shuffle): per row, ``state`` is cleaned once, the
filter tests the cleaned value together with ``id`` and ``brewery_type`` as given, and the select
keeps the contract columns.  Repeated rows and repeated ids are kept on purpose - the silver gate
detects them, it never removes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, SILVER_FIELDS, Contract
from brewlake.functions.columns import stamp
from brewlake.functions.text import clean_text


class ContractError(ValueError):
    """Raised when input lacks a contract column."""


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def require_values(df: DataFrame, columns=BREWERIES.required, cleaned=BREWERIES.normalized) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL and not '' (``cleaned`` ones after cleaning).

    Values made only of spaces pass; a state made only of combining marks cleans to '' and fails.
    """
    cond = F.lit(True)
    for c in columns:
        value = clean_text(c) if c in cleaned else F.col(c)
        cond = cond & _present(value)
    return df.filter(cond)


def rejection_reasons(columns=BREWERIES.required, cleaned=BREWERIES.normalized) -> Column:
    """Array of the required fields a row fails, in the order given (empty when the row is kept)."""
    flags = [
        F.when(~_present(clean_text(c) if c in cleaned else F.col(c)), F.lit(c))
        for c in columns
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def conform(df: DataFrame, fields=SILVER_FIELDS, keep=()) -> DataFrame:
    """Select the contract columns in order, as STRING; a missing one (case-sensitive) is an error.

    ``keep`` names further columns carried unchanged after the contract columns.
    """
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ContractError(f"input lacks contract columns: {missing}")
    return df.select(*[F.col(f"`{f}`").cast("string").alias(f) for f in fields], *[F.col(k) for k in keep])


def with_state_key(df: DataFrame, contract: Contract = BREWERIES) -> DataFrame:
    """Replace each normalized column by its cleaned value, keeping the others as given."""
    for c in contract.normalized:
        df = df.withColumn(c, clean_text(c))
    return df


def refine_rows(raw: DataFrame, contract: Contract = BREWERIES, keep=()) -> DataFrame:
    """Silver rows without the stamp: clean, filter, upper-case, keep the contract columns.

    Cleaning precedes the filter and the upper-casing ('Gießen' -> 'GIE_EN', not 'GIESSEN').
    Only the normalized columns change; ``brewery_type`` keeps its case and spaces.  ``keep``
    names raw columns (such as ``snapshot_date``) carried after the contract columns.
    """
    cleaned = with_state_key(raw, contract)
    cond = F.lit(True)
    for c in contract.required:
        cond = cond & _present(F.col(c))
    kept = cleaned.filter(cond)
    for c in contract.normalized:
        kept = kept.withColumn(c, F.upper(F.col(c)))
    return conform(kept, contract.fields, keep)


def refine(raw: DataFrame, contract: Contract = BREWERIES, at: dt.datetime | None = None) -> DataFrame:
    """The silver layer of one snapshot: refined rows plus one ingestion stamp."""
    return stamp(refine_rows(raw, contract), at)


def rejects(raw: DataFrame, contract: Contract = BREWERIES) -> DataFrame:
    """The rows the silver filter drops, with the failing fields, in the required-field order."""
    with_reasons = raw.withColumn("reasons", rejection_reasons(contract.required, contract.normalized))
    return with_reasons.filter(F.size("reasons") > 0)
