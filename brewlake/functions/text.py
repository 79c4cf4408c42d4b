"""Text functions as native column expressions (no Python UDF in the plan).

``clean_text`` is the pipeline's key-cleaning rule; ``state_key`` is the silver grouping key built
on it; ``match_key`` is the looser form used to compare names and cities when looking for
duplicate listings.  All of them keep NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewlake.functions.unicode_fold import HANGUL_FIRST, HANGUL_LAST, HANGUL_TRAILS, fold_tables

_SEP = "\u0001"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _expansion_map() -> Column:
    t = fold_tables()
    keys = F.split(F.lit(_SEP.join(t.expand_keys)), _SEP)
    values = F.split(F.lit(_SEP.join(t.expand_values)), _SEP)
    return F.map_from_arrays(keys, values)


def _expand_char(ch: Column, table: Column) -> Column:
    cp = F.ascii(ch)
    hangul = F.when(((cp - HANGUL_FIRST) % HANGUL_TRAILS) == 0, F.lit("__")).otherwise(F.lit("___"))
    return (F.when(cp.between(HANGUL_FIRST, HANGUL_LAST), hangul)
            .otherwise(F.coalesce(F.try_element_at(table, ch), ch)))


def clean_text(c: Column | str) -> Column:
    """NFKD-decompose, drop combining marks, and turn every code point outside [a-zA-Z0-9 ] into '_'.

    Nothing is trimmed, case is kept, a supplementary character gives one '_', NULL stays NULL.
    ASCII values (byte length equals character length) need one ``regexp_replace``.  Other values
    first go through one ``translate`` (a hash lookup per character); only values holding a
    character that expands to several (ligatures, fractions, Hangul syllables) - detected by
    deleting those characters with another ``translate`` and comparing lengths - take the
    per-character path.
    """
    t = fold_tables()
    s = _col(c)
    table = _expansion_map()
    chars = F.regexp_extract_all(s, F.lit("(?s)."), 0)
    expanded = F.array_join(F.transform(chars, lambda ch: _expand_char(ch, table)), "")
    has_expander = F.length(F.translate(s, t.expanders, "")) < F.length(s)
    folded = F.translate(F.when(has_expander, expanded).otherwise(s), t.translate_from, t.translate_to)
    is_ascii = F.length(s) == F.octet_length(s)
    return F.regexp_replace(F.when(is_ascii, s).otherwise(folded), "[^a-zA-Z0-9 ]", "_")


def state_key(c: Column | str) -> Column:
    """The silver grouping key: the cleaned text in upper case (cleaning first: 'Gießen' -> 'GIE_EN')."""
    return F.upper(clean_text(c))


def match_key(c: Column | str) -> Column:
    """Loose comparison form: cleaned, ASCII lower case, runs of other characters as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(clean_text(c)), "[^a-z0-9]+", " "))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased, as an array."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{N}]+"), 0), lambda token: F.lower(token))


def digits_only(c: Column | str) -> Column:
    """The ASCII digits of a value in their order ('' when there are none, NULL for NULL)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def postal_shape(c: Column | str) -> Column:
    """A code's shape: each ASCII digit becomes '9', each ASCII letter 'A', others are kept."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[0-9]", "9"), "[A-Za-z]", "A")


def website_host(c: Column | str) -> Column:
    """Host of a web address: scheme, path, query, fragment and port removed, lower case, no 'www.'."""
    s = F.regexp_replace(_col(c), "^(?i)https?://", "")
    s = F.regexp_extract(s, "^[^/?#:]*", 0)
    s = ascii_lower(s)
    return F.regexp_replace(s, "^www\\.", "")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; other characters are kept as they are."""
    return F.translate(_col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_blank(c: Column | str) -> Column:
    """Non-empty and made only of Unicode white space."""
    return (F.length(_col(c)) > 0) & _col(c).rlike(r"^[\p{IsWhite_Space}]+$")
