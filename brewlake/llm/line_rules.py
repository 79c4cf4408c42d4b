"""Quality rules: measures of single documents, and lines that many documents of a host share.

Menus, notices and other boilerplate survive text extraction as lines that recur across a host's
documents. Each line is normalised (case, digits, white space) and hashed, and the documents of the host that hold
it are counted; exact copies of a document count as one. Lines that reach the limit are taken out, and a document that has
little text left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.batches import id_and_text, map_rows

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Limits:
    """When a line is boilerplate and when a document is depleted or repetitive."""

    line_documents: int = 10  # a line in so many different documents of a host is taken out, however large the host
    words_left: float = 0.3  # share of a document's words that must be left
    least_words: int = 10
    repeat_share: float = 0.2


def repeated_words(words: list[list[bytes]], size: int = 5) -> np.ndarray:
    """For each text, how many of its words lie in a run of ``size`` words that occurs in it more than once."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    codes = np.fromiter((hash(x) for w in words for x in w), np.int64, len(owner)).view(np.uint64)
    n = len(codes) - size + 1
    if n < 1:
        return np.zeros(len(words), np.int64)
    runs = owner[:n].astype(np.uint64)
    for k in range(size):
        runs = (runs ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    inside = np.flatnonzero(owner[:n] == owner[size - 1:])
    order = inside[np.argsort(runs[inside], kind="stable")]
    same = runs[order[1:]] == runs[order[:-1]]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    covered = np.zeros(len(codes), bool)
    for k in range(size):
        covered[twice + k] = True
    return np.bincount(owner[covered], minlength=len(words))


def measure(docs: DataFrame) -> DataFrame:
    """Adds the measures to each row of ``doc_id`` and ``text``, in place of the text, and the text's hash."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            texts = [text.encode() for _, text, _ in rows]
            words = [t.split() for t in texts]  # of bytes: cut at ASCII white space only
            again = repeated_words(words).tolist()
            out = []
            for (doc_id, text, key), data, own, repeats in zip(rows, texts, words, again, strict=True):
                spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
                symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
                lines = [x for x in data.split(b"\n") if x.strip()]
                out.append((doc_id, key, len(own), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeats))
            yield out

    return map_rows(docs, f"doc_id long, text_key long, {MEASURES}", work)


def judge_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    limits: Limits = Limits()) -> DataFrame:
    """Each document's measures, ``share_left`` after frequent lines are out, ``base_failed`` and ``kept``.

    A null text is an empty one, which fails. Documents without a host form a host of their own. Repeated rows are
    judged alike. An empty table gives no rows. Other columns are not read.
    """
    key = F.xxhash64("text")
    rows = id_and_text(docs, id_col, text_col, host_col).withColumnRenamed(host_col, "host").withColumn("text_key", key)
    plain = F.translate(F.lower("text"), "123456789", "000000000")
    line = F.trim(F.regexp_replace(F.col("line"), r"[\x20\x09\x0B-\x0D]+", " "))
    spaces = F.char_length("line") - F.char_length(F.replace("line", F.lit(" "), F.lit("")))
    lines = (rows.select("doc_id", "text_key", F.coalesce("host", F.lit("")).alias("host"), F.explode(F.split(plain, "\n")).alias("line"))
             .withColumn("line", line).where("line != ''")
             .select("doc_id", "text_key", "host", F.xxhash64("line").alias("line"), (spaces + 1).alias("words")))
    frequent = (lines.groupBy("host", "line").agg(F.countDistinct("text_key").alias("documents"))
                .where(F.col("documents") >= limits.line_documents).select("host", "line", F.lit(True).alias("frequent")))
    left = (lines.join(frequent, ["host", "line"], "left").groupBy("doc_id", "text_key")
            .agg((F.sum(F.when(F.col("frequent").isNull(), F.col("words")).otherwise(0)) / F.sum("words")).alias("share_left")))
    measured = measure(rows.select("doc_id", "text", "text_key")).alias("m")
    same = F.col("m.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("m.text_key") == F.col("l.text_key"))
    words, share = F.col("n_words"), F.coalesce("share_left", F.lit(0.0))
    failed = (words < limits.least_words) | (F.col("n_repeat_words") > limits.repeat_share * words)
    return measured.join(left.alias("l"), same, "left").select(
        "m.doc_id", *[c.split()[0] for c in MEASURES.split(", ")], failed.alias("base_failed"),
        (~failed & (share >= limits.words_left) & (share * words >= limits.least_words)).alias("kept"),
        share.alias("share_left"))
