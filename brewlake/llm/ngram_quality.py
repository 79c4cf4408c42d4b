"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of word pairs.

The model is trained on trusted text and predicts each word from the one before it. It knows every pair of words that all trusted
documents have, so it grows with them, and no task holds it whole: pairs are dealt over shards by a word, counted there, and the pairs
of all documents meet the counts of their shard.

Within a shard a pair's probability needs nothing from elsewhere. With ``c`` occurrences of a pair, a discount ``d`` and what all
discounts of its first word add up to (``freed``), it is ``share of the first word that is freed * ((c - d) / freed + p(second word))``. The first factor
belongs to a word that is itself the second one of the pair before, so it is added there. A document's logarithm is then a sum over shards.

Pairs travel in blocks of many documents: sorted, as differences, and compressed, since they would otherwise take several times the text.

A trusted text is judged as if pairs that no other one has were unseen, as they are for texts that the model was not trained on.
Copies of a text are the same one here: each text has a mark from 1 to 255, and a pair has that of its texts, or 0 if they differ.
Languages differ in how predictable they are, so a document is held against the trusted documents of its language.

A text that says one good word over and over is as predictable as any. So the variety of a text, the share of its pairs of
neighbouring words that are different, is held against that of trusted documents too.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.batches import map_rows
from brewlake.llm.word_hashes import mix, shingle_sets, word_hashes
from brewlake.session import new_work_dir

#: Most ids of trusted documents that are sent to all tasks; more meet the texts by a shuffle.
MOST_SENT = 2_000_000
#: Pairs of words that are packed together, and characters of trusted text for each shard.
IN_BLOCK, IN_SHARD = 1_500_000, 12_000_000
#: Stands before the first word of a text and after the last.
BREAK = np.uint64(1)
HALF = np.uint64(32)
#: Scripts that put no spaces between words; their characters count as words.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")

ABOUT = "array<struct<doc_id:long,lang:string,n_chars:int,n_words:long,known:boolean,variety:double>>"
PIECES = f"shard int, block long, pairs binary, amounts binary, marks binary, places binary, about {ABOUT}"
#: Blocks with these numbers hold the model of a shard: its pairs, and its words as first ones of a pair.
MODEL_PAIRS, MODEL_WORDS = -2, -1


def packed(numbers: np.ndarray, rising: bool = False) -> bytes:
    """The numbers, or their differences if they rise, with bytes of equal weight next to each other, compressed."""
    values = np.diff(numbers, prepend=numbers.dtype.type(0)) if rising else np.ascontiguousarray(numbers)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return struct.pack("<Q", len(planes)) + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type, rising: bool = False) -> np.ndarray:
    planes = pa.decompress(data[8:], struct.unpack_from("<Q", data)[0], "zstd", asbytes=True)
    values = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


def word_pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of neighbouring words as one number, the second word in its upper half, and the number of the pair's text."""
    data = [(t if t.isascii() else UNSPACED.sub(r" \1 ", t)).lower().encode("utf-8", "replace") for t in texts]
    words, owner = word_hashes(data)
    count = np.bincount(owner, minlength=len(data))
    ends = np.cumsum(count + 2) - 1
    row = np.full(len(words) + 2 * len(data), BREAK)
    row[np.arange(len(words)) + 2 * owner + 1] = np.maximum(words >> HALF, BREAK + BREAK)
    return np.delete(row[1:] << HALF | row[:-1], ends[:-1]), np.repeat(np.arange(len(data)), count + 1)


def turned(pairs: np.ndarray) -> np.ndarray:
    """Pairs with their halves exchanged."""
    return pairs << HALF | pairs >> HALF


def by_shard(pairs: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where the pairs of each shard are; the word in the upper half decides."""
    shard = (mix(pairs >> HALF) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    ends = np.cumsum(np.bincount(shard, minlength=shards))
    for k, at in enumerate(np.split(order, ends[:-1])):
        if len(at):
            yield k, at


def in_blocks(lists: Iterator[list[tuple]], measure: bool = False) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]]:
    """Rows whose texts have ``IN_BLOCK`` pairs together, the texts' marks, all those pairs, and the number of each one's row.

    The text is a row's last value. It is left out, or replaced by its length and variety.
    """
    rows, parts, size = [], [], 0
    for some in lists:
        texts = [r[-1] for r in some]
        pairs, owner = word_pairs(texts)
        marks = np.array([zlib.crc32(t.encode("utf-8", "replace")) % 255 + 1 for t in texts], np.uint8)
        parts.append((marks, pairs, (owner + len(rows)).astype(np.int32)))
        rows += [(*r[:-1], len(r[-1]), v) for r, v in zip(some, varieties(texts), strict=True)] if measure else [r[:-1] for r in some]
        size += len(pairs)
        if size >= IN_BLOCK:
            yield rows, *map(np.concatenate, zip(*parts, strict=True))
            rows, parts, size = [], [], 0
    if rows:
        yield rows, *map(np.concatenate, zip(*parts, strict=True))


def starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])


def postings(pairs: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs, which of them each posting is for, its text, and how often the text has the pair."""
    order = np.argsort(pairs, kind="stable")
    pairs, owner = pairs[order], owner[order]
    first = np.concatenate([[True], pairs[1:] != pairs[:-1]])
    fresh = np.flatnonzero(first | np.concatenate([[True], owner[1:] != owner[:-1]]))
    return pairs[first], np.cumsum(first)[fresh] - 1, owner[fresh], np.diff(fresh, append=len(pairs))


def discounts(often: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many things are counted one to four times."""
    n = np.maximum(1, often)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *[min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]])


def how_often(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def shared_mark(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The mark that all have from each place in ``at`` to the next, or 0."""
    low = np.minimum.reduceat(marks, at)
    return np.where(low == np.maximum.reduceat(marks, at), low, 0).astype(np.uint8)


def count_pairs(texts: DataFrame, shards: int) -> DataFrame:
    """The counts of all pairs in the ``text`` of all rows, one row for each shard of first words.

    ``counts`` has each pair's occurrences and ``marks`` the mark of its texts, ``often`` how many pairs occur one to four times.
    """

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for _, marks, pairs, owner in in_blocks(lists):
            pairs, which, text, times = postings(turned(pairs), owner)
            counts, marks = np.bincount(which, times).astype(np.uint32), shared_mark(marks[text], starts(which))
            for shard, at in by_shard(pairs, shards):
                yield [(shard, packed(pairs[at], True), packed(counts[at]), packed(marks[at]))]

    def merge(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        def merged() -> tuple:
            pairs = np.concatenate([unpacked(r[1], np.uint64, True) for r in held])
            order = np.argsort(pairs, kind="stable")
            at = starts(pairs[order])
            counts = np.add.reduceat(np.concatenate([unpacked(r[2], np.uint32) for r in held])[order].astype(np.int64), at)
            marks = shared_mark(np.concatenate([unpacked(r[3], np.uint8) for r in held])[order], at)
            return held[0][0], packed(pairs[order][at], True), packed(counts), packed(marks), len(at), how_often(counts).tolist()

        held: list[tuple] = []
        for row, in lists:
            if held and held[0][0] != row[0]:
                yield [merged()]
                held = []
            held.append(row)
        if held:
            yield [merged()]

    found = map_rows(texts.select("text"), "shard int, pairs binary, counts binary, marks binary", work)
    return map_rows(found.repartition(shards, "shard").sortWithinPartitions("shard"),
                    "shard int, pairs binary, counts binary, marks binary, n long, often array<long>", merge, rows=1)


def weigh_pairs(counted: DataFrame, shards: int, often: np.ndarray) -> DataFrame:
    """The model in ``PIECES``, in shards of second words: ``(c - d) / freed`` of each pair and the freed share of each first word."""
    less = discounts(often)

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for (shard, pairs, counts, marks), in lists:
            pairs, counts, marks = unpacked(pairs, np.uint64, True), unpacked(counts, np.int64), unpacked(marks, np.uint8)
            first = starts(pairs >> HALF)
            off = less[np.minimum(counts, 3)]
            freed = np.add.reduceat(off, first)
            share = np.log(freed / np.add.reduceat(counts, first)).astype(np.float32)
            yield [(shard, MODEL_WORDS, packed(pairs[first] >> HALF, True), packed(share), None, None, None)]
            weight = ((counts - off) / np.repeat(freed, np.diff(first, append=len(pairs)))).astype(np.float32)
            weight = (weight.view(np.uint32) + 0x400 & 0xFFFFF800).view(np.float32)  # four digits are enough, and take less room
            pairs = turned(pairs)
            order = np.argsort(pairs)
            pairs, weight, marks = pairs[order], weight[order], marks[order]
            for to, at in by_shard(pairs, shards):
                yield [(to, MODEL_PAIRS, packed(pairs[at], True), packed(weight[at]), packed(marks[at]), None, None)]

    return map_rows(counted.select("shard", "pairs", "counts", "marks"), PIECES, work, rows=1)


def pack_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The pairs of (doc_id, lang, text, known) in ``PIECES``, and for each block of documents one row ``about`` them."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        from pyspark import TaskContext

        for k, (rows, marks, pairs, owner) in enumerate(in_blocks(lists, measure=True)):
            block = TaskContext.get().partitionId() << 32 | k
            n_words = np.bincount(owner, minlength=len(rows)).tolist()
            about = [{"doc_id": i, "lang": lang, "known": known, "n_chars": n_chars, "variety": variety, "n_words": n}
                     for (i, lang, known, n_chars, variety), n in zip(rows, n_words, strict=True)]
            yield [(block % shards, block, None, None, None, None, about)]
            known = packed(marks * np.array([r[2] for r in rows], np.uint8))
            pairs, which, text, times = postings(pairs, owner)
            ends = np.cumsum(np.bincount(which))
            for shard, at in by_shard(pairs, shards):
                size = ends[at] - np.where(at > 0, ends[at - 1], 0)
                of = np.repeat(np.arange(len(at)), size)
                some = np.arange(len(of)) + np.repeat(ends[at] - np.cumsum(size), size)
                yield [(shard, block, packed(pairs[at], True), packed(np.minimum(times[some], 2**32 - 1).astype(np.uint32)), known,
                        packed(of * len(rows) + text[some], True), None)]

    return map_rows(docs.select("doc_id", "lang", "known", "text"), PIECES, work)


class ShardModel:
    """What a shard knows of its words; ``n_pairs`` is the number of different pairs in all shards."""

    def __init__(self, rows: list[tuple], n_pairs: int):
        of = [[r for r in rows if r[1] == kind] for kind in (MODEL_PAIRS, MODEL_WORDS)]
        none = [np.zeros(0, np.uint64)]
        self.pairs, self.firsts = (np.concatenate(none + [unpacked(r[2], np.uint64, True) for r in some]) for some in of)
        self.weight, self.share = (np.concatenate([np.zeros(0, np.float32)] + [unpacked(r[3], np.float32) for r in some]) for some in of)
        self.marks = np.concatenate([np.zeros(0, np.uint8)] + [unpacked(r[4], np.uint8) for r in of[0]])
        order = np.argsort(self.pairs)
        self.pairs, self.weight, self.marks = self.pairs[order], self.weight[order], self.marks[order]
        at = starts(self.pairs >> HALF)
        self.words = self.pairs[at] >> HALF
        before = np.diff(at, append=len(self.pairs))  # a word counts once for each different word before it
        off = discounts(how_often(before))[np.minimum(before, 3)]
        self.unseen = (off.mean() if len(off) else 1.0) / max(1, n_pairs)
        self.alone = (before - off) / max(1, n_pairs) + self.unseen

    @staticmethod
    def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        if not len(keys):
            return np.full(len(wanted), missing)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def log_sums(self, pairs: np.ndarray, times: np.ndarray, known: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What the pairs of this shard add to the log probability of each document of a block.

        ``known`` has the marks of trusted documents, and 0 for others.
        """
        word = pairs >> HALF
        p = self.look_up(self.words, self.alone, word, self.unseen)
        share = self.look_up(self.firsts, self.share, word, 0.0)
        full = np.log(p + self.look_up(self.pairs, self.weight, pairs, 0.0)) + share
        own, marks = np.log(p) + share, self.look_up(self.pairs, self.marks, pairs, 0)
        which, doc = np.divmod(places, len(known))
        return np.bincount(doc, np.where((known[doc] > 0) & (known[doc] == marks[which]), own[which], full[which]) * times, minlength=len(known))


def perplexities(docs: DataFrame, shards: int, model: DataFrame, n_pairs: int) -> DataFrame:
    """Replaces the ``text`` of (doc_id, lang, text, known) by its length, perplexity and variety; an empty text has no perplexity."""

    def score(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        shard, parts, ready = None, [], None
        for row, in lists:
            if row[0] != shard:
                shard, parts, ready = row[0], [], None
            if row[1] < 0:
                parts.append(row)
            elif row[6] is not None:
                yield [(row[1], None, row[6])]
            else:
                ready = ready or ShardModel(parts, n_pairs)
                sums = ready.log_sums(unpacked(row[2], np.uint64, True), unpacked(row[3], np.uint32), unpacked(row[4], np.uint8),
                                      unpacked(row[5], np.int64, True))
                yield [(row[1], packed(sums.astype(np.float32)), None)]

    def add(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        total = 0.0
        for (_, sums, about), in lists:
            if about is None:
                total = total + unpacked(sums, np.float32).astype(np.float64)
                continue
            yield [(d["doc_id"], d["lang"], d["n_chars"], d["n_words"], float(np.exp(-t / d["n_words"])) if d["n_chars"] else None, d["variety"], d["known"])
                   for d, t in zip(about, total, strict=True)]
            total = 0.0

    pieces = model.unionByName(pack_documents(docs, shards)).repartition(shards, "shard").sortWithinPartitions("shard", "block")
    sums = map_rows(pieces, f"block long, sums binary, about {ABOUT}", score, rows=1)
    return map_rows(sums.repartition("block").sortWithinPartitions("block", F.col("about").isNotNull()),
                    "doc_id long, lang string, n_chars int, n_words long, perplexity double, variety double, known boolean", add, rows=1)


def varieties(texts: list[str], prior: int = 10) -> list[float]:
    """The share of different ones among each text's pairs of neighbouring words; ``prior`` more pairs count as different."""
    data = [t.encode("utf-8", "replace") for t in texts]
    pairs = np.maximum(np.bincount(word_hashes(data)[1], minlength=len(data)) - 1, 0)
    different = np.minimum([len(s) for s in shingle_sets(data, 2)], pairs)  # a single word is no pair
    return ((different + prior) / (pairs + prior)).tolist()


def judge_quality(docs: DataFrame, trusted: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  quantile: float = 0.99, margin: float = 1.25, prior_words: int = 10,
                  variety_margin: float = 2.0) -> DataFrame:
    """(doc_id, lang, n_chars, perplexity, threshold, variety, kept) for each document.

    ``trusted`` has the ids of documents known to be good; the model learns from all of them. A document is kept if its perplexity is
    at most ``margin`` times that ``quantile`` of the trusted documents of its language; of all trusted ones if its language has none
    or is null. Its variety must be at least that of the same share of trusted documents, divided by ``variety_margin``. Empty and null texts are not kept. Repeated rows are judged alike. Without trusted documents there
    is nothing to compare with, and all texts that aren't empty are kept. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    good = trusted.select(F.col(id_col).alias("doc_id"), F.lit(True).alias("good")).distinct()
    if good.count() <= MOST_SENT:  # so few ids go to the texts, not the texts to the ids
        good = F.broadcast(good)
    rows = rows.join(good, "doc_id", "left").withColumn("known", F.col("good").isNotNull()).drop("good")
    texts = rows.where("known and text != ''")
    shards = 1 + (texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // IN_SHARD
    path = new_work_dir(spark, "perplexity")
    count_pairs(texts, shards).write.parquet(f"{path}/pairs")
    counted = spark.read.parquet(f"{path}/pairs")
    n, *often = counted.agg(F.sum("n"), *[F.sum(F.col("often")[k]) for k in range(4)]).first()
    model = weigh_pairs(counted, shards, np.array([k or 0 for k in often]))
    perplexities(rows, shards, model, n or 0).write.parquet(f"{path}/documents")
    scored = spark.read.parquet(f"{path}/documents")
    known = scored.where("known")
    limits = F.percentile_approx("perplexity", [0.5, quantile], 10_000)
    least = F.percentile_approx("variety", 1 - quantile, 10_000)
    by_language = known.where("lang is not null").groupBy("lang").agg(limits.alias("own"), least.alias("own_least"))
    overall = known.agg(limits.alias("of_all"), least.alias("least_of_all"))
    judged = scored.join(by_language, "lang", "left").crossJoin(F.broadcast(overall))  # one row
    usual = F.coalesce("own", "of_all")
    varied = F.col("variety") * variety_margin >= F.coalesce("own_least", "least_of_all")
    threshold = usual[1] * margin
    mean_log = ((F.col("n_words") * F.log("perplexity") + prior_words * F.log(usual[0])) / (F.col("n_words") + prior_words))
    return judged.select("doc_id", "lang", "n_chars", "perplexity", threshold.alias("threshold"), "variety",
                         (F.col("perplexity").isNotNull() & F.coalesce((mean_log <= F.log(threshold)) & varied, F.lit(True))).alias("kept"))
