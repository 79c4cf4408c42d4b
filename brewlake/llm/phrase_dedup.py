"""Removal of repeated passages by a dictionary of phrases and their sorted suffixes.

A rolling hash over the bytes of a text picks triggers: in each stretch as long as the shortest passage, the place of
its smallest hash. Triggers cut the text into phrases, each with the bytes that passages starting in it reach into. As triggers
depend on nothing but the bytes around them, equal passages have the same trigger at the same place, wherever they occur.

So repeated text gives repeated phrases, and few different ones are left to sort: a dictionary of phrases by trigger, each
with the first document that has it. A later document with a known phrase has all its passages from there. Different
phrases with the same trigger may still share some; their suffixes, cut to the length of a passage, are brought into order and equal
ones found. Longer suffixes need not be told apart, so the order of whole texts is never built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.batches import map_rows
from brewlake.llm.shared_hashes import shared_hashes
from brewlake.llm.word_hashes import BASE, CODES, mix
from brewlake.session import new_work_dir

GRAM = 20


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place on."""
    parts, at, step, power = None, 0, 1, np.array([BASE])
    whole = CODES[data]
    while size:
        if size & 1:
            if parts is None:
                parts = whole
            else:
                n = len(whole) - at
                parts = parts[:n] * power + whole[at:]
            at += step
        size >>= 1
        if size:
            whole = whole[:-step] * power + whole[step:]
            power, step = power * power, step * 2
    return parts


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The place of the smallest of the ``size`` values from each place on, the first of equal ones."""
    place, step = np.arange(len(values), dtype=np.int32), 1
    while step < size:
        move = min(step, size - step)
        right = values[move:] < values[:-move]
        place = np.where(right, place[move:], place[:-move])
        values = np.where(right, values[move:], values[:-move])
        step += move
    return place


def phrases(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, start, end, trigger, hash of the trigger) of each phrase; passages start from ``start`` to before ``end``.

    Places count from the start of all texts in a row. Texts shorter than ``length`` have no phrases.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros((5, 0), np.int64))
    hashes = mix(rolling(data, GRAM)[:len(data) - GRAM + 1])
    trigger = smallest(hashes, length - GRAM + 1)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    inside = owner[:len(trigger)] == owner[length - 1:]
    new = np.ones(len(trigger), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    over = np.flatnonzero(np.concatenate([new[1:] | ~inside[1:], [True]]) & inside) + 1
    return owner[start], start, over, trigger[start], hashes[trigger[start]], ends - sizes


def shared_triggers(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, triggers): for each document, the triggers that others have too."""

    def find(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        owner, _, _, _, hashes, *_ = phrases([t for _, t in rows], length)
        return owner, hashes

    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    triggers = 2 * size // (length - GRAM + 2)  # the smallest of k random values changes about every k / 2 places
    return shared_hashes(docs.select("doc_id", "data"), find, triggers).select("doc_id", F.col("hashes").alias("triggers"))


def known_ranges(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end): where passages start that a document with a smaller id has too.

    ``docs`` has (doc_id, data, triggers), in ascending order of ids within each partition.
    """

    def occurrences(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        seen: dict[tuple, int] = {}
        for rows in lists:
            texts = [data for _, data, _ in rows]
            owner, start, end, trigger, hashes, *begins = phrases(texts, length)
            if not len(owner):
                continue
            data, begin, out = b"".join(texts), begins[0], []
            shared = [np.frombuffer(t, "<u8") for _, _, t in rows]
            cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
            wanted = np.concatenate([np.isin(hashes[cuts[k]:cuts[k + 1]], shared[k]) for k in range(len(rows))])
            for k, a, b, t, h in zip(*(x[wanted].tolist() for x in (owner, start, end, trigger, hashes.view(np.int64))), strict=True):
                doc_id, phrase = rows[k][0], data[a:b + length - 1]
                first = seen.setdefault((h, phrase, t - a), doc_id)
                at = a - int(begin[k])
                # What an earlier document of this task has is settled, and needs no meeting place.
                out.append((doc_id ^ h, None, t - a, doc_id, at, b - a) if first < doc_id else (h, phrase, t - a, doc_id, at, b - a))
            if len(seen) > 100_000:
                seen.clear()
            yield out

    def settle(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        homes: dict[tuple, list] = {}
        now = None

        def partly() -> list[tuple]:
            """Passages that different phrases of one trigger share."""
            if len(homes) < 2:
                return []
            suffixes = sorted((before - at, phrase[at:at + length], doc_id, place + at) for (phrase, before), (doc_id, places) in homes.items()
                              for at in range(len(phrase) - length + 1) for place in places)
            out, first = [], suffixes[0]
            for s in suffixes:
                if s[:2] != first[:2]:
                    first = s
                elif s[2] > first[2]:
                    out.append((s[2], s[3], s[3] + 1))
            return out

        for rows in lists:
            out = []
            for trigger, phrase, before, doc_id, at, n in rows:
                if phrase is None:
                    out.append((doc_id, at, at + n))
                    continue
                if trigger != now:
                    out += partly()
                    homes, now = {}, trigger
                first, places = homes.setdefault((phrase, before), (doc_id, []))
                if first < doc_id:
                    out.append((doc_id, at, at + n))
                else:
                    places.append(at)
            yield out
        yield partly()

    schema = "trigger long, phrase binary, before int, doc_id long, at int, n int"
    met = map_rows(docs.select("doc_id", "data", "triggers"), schema, occurrences, rows=200)
    in_order = met.repartition("trigger").sortWithinPartitions("trigger", "doc_id")
    return map_rows(in_order, "doc_id long, start int, end int", settle, rows=5000)


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   as_text: bool = False) -> DataFrame:
    """(doc_id, text_key, n_bytes, n_removed, n_spans, kept) for each document, ``kept`` being the bytes that are left of its text.

    ``text_key`` is the hash of the text's bytes, which tells rows with the same id apart.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller id. Strings are
    those of the original texts and don't reach across documents. A null text is empty. Rows with a null id are left out, repeated rows are cut alike.
    An empty table gives no rows. Other columns are not read. With ``as_text``, ``kept`` is a string without what is left of
    characters that were cut.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "phrases")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("data")).where("doc_id is not null")
    rows = rows.withColumn("text_key", F.xxhash64("data"))
    texts = rows.select("doc_id", "text_key", F.sha2("data", 256).alias("text"), F.octet_length("data").alias("n_bytes")).where(f"n_bytes >= {length}")
    first = texts.groupBy("text").agg(F.min("doc_id").alias("first"), F.count("*").alias("k")).where("k > 1")
    texts.join(first, "text").where("doc_id != first").select("doc_id", "text_key", "n_bytes").write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    # The other texts are read three times and joined by id twice, so they are stored in buckets of ids.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "phrases_" + work.rsplit("-", 1)[1]
    (rows.join(copies.select("doc_id", "text_key"), ["doc_id", "text_key"], "left_anti").repartition(buckets, "doc_id").write.option("path", f"{work}/texts")
     .bucketBy(buckets, "doc_id").sortBy("doc_id").saveAsTable(name))
    own = spark.table(name)
    shared = shared_triggers(own, length)
    known_ranges(own.join(shared.hint("shuffle_merge"), "doc_id").sortWithinPartitions("doc_id"), length).write.parquet(f"{work}/ranges")
    ranges = spark.read.parquet(f"{work}/ranges").groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for some in lists:
            out = []
            for doc_id, key, data, starts, ends in some:
                if not starts:
                    out.append((doc_id, key, len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.array(starts), 1)
                np.add.at(change, np.array(ends) + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((doc_id, key, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield [(*r[:-1], r[-1].decode("utf-8", "ignore")) for r in out] if as_text else out

    schema = f"doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    left = map_rows(own.join(ranges, "doc_id", "left").select("doc_id", "text_key", "data", "starts", "ends"), schema, cut, rows=200)
    n = F.col("n_bytes").cast("long")
    return left.union(copies.select("doc_id", "text_key", n, n, F.lit(1).cast("long"), F.lit("" if as_text else b"")))
