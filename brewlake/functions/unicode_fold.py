"""Per-code-point tables that let the text cleaner run as native Spark expressions.

The cleaning rule is: NFKD-decompose, drop code points whose canonical combining class is not 0,
then turn every code point outside ``[a-zA-Z0-9 ]`` into ``_``.  NFKD decomposes each code point on
its own and only reorders combining marks, which are dropped anyway, so the rule can be evaluated
code point by code point.  Each code point falls into exactly one class:

* unchanged or replaced by ``_`` - handled by one final ``regexp_replace``;
* dropped (combining marks, or decompositions made only of them) - deleted by ``translate``;
* replaced by one letter, digit or space (``é`` -> ``e``, no-break space -> `` ``) - ``translate``;
* expanded to several characters (``ﬁ`` -> ``fi``, ``½`` -> ``1_2``) - a map lookup, applied only
  to values that contain such a character;
* Hangul syllables, which decompose algorithmically into two or three jamo, each a ``_``.

The tables are derived from Python's ``unicodedata`` once per process, on the driver, and enter the
plan as literals.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from dataclasses import dataclass

_KEEP = re.compile(r"[a-zA-Z0-9 ]")

HANGUL_FIRST = 0xAC00
HANGUL_LAST = 0xD7A3
HANGUL_TRAILS = 28  # syllables with (cp - first) % 28 == 0 have no trailing consonant


def clean_reference(text: str | None) -> str | None:
    """The cleaning rule on one Python string; used to build and to check the tables."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(c for c in decomposed if not unicodedata.combining(c))
    return "".join(c if _KEEP.fullmatch(c) else "_" for c in kept)


@dataclass(frozen=True)
class FoldTables:
    translate_from: str   # single-character replacements, then the characters to delete
    translate_to: str     # replacements for the first len(translate_to) characters
    expand_keys: tuple[str, ...]
    expand_values: tuple[str, ...]
    expanders: str        # every expanding code point, Hangul syllables included


@functools.lru_cache(maxsize=1)
def fold_tables() -> FoldTables:
    single_from, single_to, dropped = [], [], []
    expand_k, expand_v = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF or HANGUL_FIRST <= cp <= HANGUL_LAST:
            continue
        ch = chr(cp)
        if not unicodedata.combining(ch) and not unicodedata.decomposition(ch):
            continue  # maps to itself, so the final regexp_replace gives '_'
        out = clean_reference(ch)
        if out == "":
            dropped.append(ch)
        elif len(out) == 1:
            if out != "_":
                single_from.append(ch)
                single_to.append(out)
        else:
            expand_k.append(ch)
            expand_v.append(out)
    return FoldTables(
        translate_from="".join(single_from) + "".join(dropped),
        translate_to="".join(single_to),
        expand_keys=tuple(expand_k),
        expand_values=tuple(expand_v),
        expanders="".join(expand_k) + "".join(chr(c) for c in range(HANGUL_FIRST, HANGUL_LAST + 1)),
    )
