"""Raw page files: choosing the latest landing, validating bodies and parsing records.

A page body is the text of one file: an indented JSON array of record objects.  Everything here is
native Spark SQL:

* a body is valid when the whole text is one JSON array whose elements are all objects (``[]`` is valid),
  whatever its size;
* records are parsed with ``from_json`` against a declared all-text schema.  Spark's JSON reader
  turns a bare number such as ``-97.50`` into ``-97.5`` when it is read as text, so member values
  that are bare numbers are first wrapped in quotes where they stand, by one regular expression
  with possessive quantifiers (linear, and safe on very long values);
* keys and value kinds (string, number, null) come from objects read as maps of text, in which string values
  are first marked by a letter.  That works for bodies of any size, for repeated keys, and for keys whose
  values are all null.

Pages are small (200 records), so one body is one row and no work ever spans pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.contract import RECORD_FIELDS

_NUMBER = r'-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# From where the last match ended: whole strings and other text up to a key, its colon and a bare number.
_MEMBER_NUMBER = (r'(?s)\G((?:[^"]++|' + _STRING + r'(?!\s*+:\s*+[-0-9]))*+' + _STRING + r'\s*+:\s*+)('
                  + _NUMBER + r')(?=\s*+[,}\]])')
# The same up to a key, its colon and a string value, which is taken in whole.
_MEMBER_STRING = (r'(?s)\G((?:[^"]++|' + _STRING + r'(?!\s*+:\s*+"))*+' + _STRING + r'\s*+:\s*+")((?:[^"\\]++|\\.)*+")')

VALID = "valid"
INVALID_JSON = "invalid_json"
NOT_ARRAY = "not_array"

PAGE_KEYS = ("snapshot_date", "page")


class MalformedPageError(ValueError):
    """Raised when a page body that must be read is not a JSON array of objects."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_objects(body: Column | str) -> Column:
    """The body as an array of maps of text, one for each record; NULL unless it is an array of objects."""
    return F.from_json(_col(body), "array<map<string,string>>")


def count_objects(body: Column | str) -> Column:
    """The number of objects in a JSON array, whatever else it holds; NULL for other bodies."""
    records = record_objects(body)
    mixed = F.try_variant_get(F.try_parse_json(_col(body)), "$", "array<variant>")
    return F.when(records.isNotNull() & F.forall(records, lambda o: o.isNotNull()), F.size(records)).otherwise(
        F.size(F.filter(mixed, lambda e: F.schema_of_variant(e).startswith("OBJECT"))))


def body_status(body: Column | str) -> Column:
    """'valid', 'invalid_json' (does not parse) or 'not_array' (parses, but not an array of objects)."""
    b = _col(body)
    # Spark's parser stops after the first complete value. With a second one behind it, the text is read to its end.
    one_value = F.json_array_length(F.concat(F.lit("["), b, F.lit(',"end"]'))) == 2
    objects = record_objects(b)
    is_array = F.json_array_length(b).isNotNull() & F.ltrim(F.regexp_replace(F.substring(b, 1, 100), r"\s", "")).startswith("[")
    all_objects = objects.isNotNull() & F.forall(objects, lambda o: o.isNotNull())
    return (F.when(~F.coalesce(one_value, F.lit(False)), F.lit(INVALID_JSON))
            .when(~(is_array & F.coalesce(all_objects, F.lit(False))), F.lit(NOT_ARRAY))
            .otherwise(F.lit(VALID)))


def is_valid_body(body: Column | str) -> Column:
    return body_status(body) == VALID


def quote_numbers(body: Column | str) -> Column:
    """The body with every bare JSON number that is an object member's value wrapped in quotes.

    Each match begins where the last one ended and passes over whole strings, so it can't begin inside
    one, and text such as ``": 5, hi"`` stays as it is.  One ``regexp_replace`` with possessive
    quantifiers, so it is linear in the body and safe on very long values.
    """
    return F.regexp_replace(_col(body), _MEMBER_NUMBER, "$1\"$2\"")


def record_schema(fields=RECORD_FIELDS) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in fields]))


def parse_records(body: Column | str, fields=RECORD_FIELDS, fail_fast: bool = False) -> Column:
    """The body's record objects as an array of structs of text fields.

    JSON strings are kept as they are, numbers as written, null and missing keys become NULL, and
    keys outside ``fields`` are ignored.  With ``fail_fast`` a malformed body fails the query
    instead of yielding NULL.
    """
    options = {"mode": "FAILFAST"} if fail_fast else {"mode": "PERMISSIVE"}
    return F.from_json(quote_numbers(body), record_schema(fields), options)


def latest_landings(pages: DataFrame) -> DataFrame:
    """One row per (snapshot_date, page): its latest landing and how many landings it had.

    A partial aggregate keeps one candidate per page per task before the shuffle, so re-landed
    pages never move more than one body per task across the network.
    """
    latest = F.max_by(F.struct("landed_at", "file_name", "body"), F.col("landed_at"))
    return (pages.groupBy(*PAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("landings"), latest.alias("l"))
            .select(*PAGE_KEYS, "landings", "l.landed_at", "l.file_name", "l.body"))


def explode_records(pages: DataFrame, fields=RECORD_FIELDS, keep=("snapshot_date", "page"),
                    fail_fast: bool = False, with_position: bool = False) -> DataFrame:
    """One row per record object of each page body, with the page columns in ``keep``."""
    parsed = pages.select(*keep, parse_records("body", fields, fail_fast).alias("records"))
    if with_position:
        out = parsed.select(*keep, F.posexplode("records").alias("position", "r"))
        return out.select(*keep, F.col("position").cast("int"), *[F.col(f"r.`{f}`").alias(f) for f in fields])
    out = parsed.select(*keep, F.explode("records").alias("r"))
    return out.select(*keep, *[F.col(f"r.`{f}`").alias(f) for f in fields])


def field_occurrences(pages: DataFrame, keep=("snapshot_date",)) -> DataFrame:
    """One row per (record object, key) of valid bodies: the key and the kind of its value.

    ``kind`` is 'string', 'number', 'null' or 'other' (booleans, nested objects and arrays).  A key that
    an object repeats counts once, with its last value.
    """
    marked = F.regexp_replace("body", _MEMBER_STRING, "$1s$2")
    objects = pages.select(*keep, F.explode(record_objects(marked)).alias("o"))
    keys, entries = F.map_keys("o"), F.map_entries("o")
    last_of_each = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(F.map_keys("o"), i + 2, F.size("o")), e["key"]))
    entries = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_of_each)
    value = F.col("e.value")
    kind = (F.when(value.isNull(), "null").when(value.startswith("s"), "string").when(value.rlike("^[-0-9]"), "number")
            .otherwise("other"))
    return objects.select(*keep, F.explode(entries).alias("e")).select(*keep, F.col("e.key").alias("field"), kind.alias("kind"))


def page_contents(pages: DataFrame) -> DataFrame:
    """(n_records, fields) of each valid body: how many record objects it has, and the keys found in them.

    A body is parsed once for both, and gives one row however many records it has.
    """
    parsed = pages.select(record_objects("body").alias("records"))
    fields = F.array_sort(F.array_distinct(F.flatten(F.transform("records", lambda o: F.map_keys(o)))))
    return parsed.select(F.size("records").cast("long").alias("n_records"), fields.alias("fields"))


def discover_fields(pages: DataFrame, known=RECORD_FIELDS) -> list[str]:
    """Every key found in any record object: known fields in their order, then others sorted.

    The distinct key set is the schema, so its size is bounded by the feed's width, not its rows.
    """
    keys = field_occurrences(pages, keep=()).select("field").distinct()
    found = {r[0] for r in keys.collect()}
    return [f for f in known if f in found] + sorted(found - set(known))
