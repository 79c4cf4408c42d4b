"""Near-duplicate documents by an exact Jaccard join of word shingles with grouped prefixes.

Two sets that are alike enough share one of their first few shingles, in any order that is the same for all. A quarter of all
shingles, chosen by their hashes, come first, those that fewest documents have before others; their exact counts are
exchanged between tasks. Shingles that a table of fixed size shows to be very common, and the other three quarters, come after
them. So lists of shingles stay short as the corpus grows, and a shingle that only one document has needs no list.

Documents with the same set are one. Those that share their prefix and size form a group, which stands in the lists of its shingles
once. Within each list, pairs of groups pass filters by size, by place and by difference; pairs that pass are expanded and verified on the
whole sets. A long list is dealt into blocks, and pairs of blocks meet in tasks of their own.

The place filter looks at how many shingles follow the shared one in both sets: if it is the first that a similar pair shares, as it is in one
of their lists, enough must follow.

The difference filter compares short parity bitmaps: each shingle flips one bit, so two bitmaps differ in no more
bits than the sets do in shingles. A group has the bitmap of its head, the member with the smallest id, and a radius,
the most bits in which a member differs from the head. No similar pair is lost.

Many near copies of one text would still give very many pairs. So the first passes take one partner for each group, the nearest by bitmap
that it isn't connected with, and link members to their heads, which connects most copies. The last takes all pairs that are still not connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.batches import id_and_text, map_rows
from brewlake.llm.shared_hashes import shared_hashes
from brewlake.llm.word_hashes import mix, shingle_sets
from brewlake.operators.components import connected_components
from brewlake.session import HadoopFs, new_work_dir

COUNTERS = 1 << 20
#: One in so many shingles is counted exactly.
COUNTED = 4
#: Groups of a list that are compared with each other in one task.
IN_BLOCK = 4000
#: Passes that take one partner for each group before all pairs are taken.
PARTNER_PASSES = 2
BITMAP_WORDS = 8


def least_shared(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles that a set of ``n`` shares with a similar one."""
    return -(-n * percent // 100)


def table_name(path: str) -> str:
    return "shingles_" + path.rsplit("-", 1)[1].split("/")[0]


def shingle_table(docs: DataFrame, words: int, path: str) -> DataFrame:
    """Stores each document's shingles in buckets of ids, so that joins by id leave them where they are."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            sets = shingle_sets([text.encode().lower() for _, text in rows], words)
            yield [(i, len(s), int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0, s.tobytes())
                   for (i, _), s in zip(rows, sets, strict=True)]

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = map_rows(docs.repartition(buckets, "doc_id"), "doc_id long, n long, set_key long, shingles binary", work)
    sets.write.option("path", path).bucketBy(buckets, "doc_id").saveAsTable(table_name(path))
    return docs.sparkSession.table(table_name(path))


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur over all sets, by counter: a table of fixed size, added up in slices."""
    slices = 64

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        counts = np.zeros(COUNTERS, np.int64)
        for rows in lists:
            data = np.frombuffer(b"".join(r[0] for r in rows), np.uint64)
            counts += np.bincount((data % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield [(k, part.astype("<i8").tobytes()) for k, part in enumerate(np.split(counts, slices)) if part.any()]

    def add(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        sums: dict[int, np.ndarray] = {}
        for rows in lists:
            for k, part in rows:
                sums[k] = sums.get(k, 0) + np.frombuffer(part, "<i8")
        yield [(k, part.tobytes()) for k, part in sums.items()]

    parts = map_rows(sets.select("shingles"), "slice int, counts binary", work)
    total = np.zeros((slices, COUNTERS // slices), np.int64)
    for k, part in map_rows(parts.repartition(slices, "slice"), "slice int, counts binary", add).collect():  # always 8 MB
        total[k] = np.frombuffer(part, "<i8")
    return total.ravel()


def with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Each document's prefix, bitmap and group: those that share prefix and size.

    ``prefix`` has the shingles that others may have, and ``places`` where they stand in the document's order.
    """
    spark = sets.sparkSession
    counts = shingle_counts(sets)
    total = int(counts.sum())
    levels = spark.sparkContext.broadcast(np.log2(counts + 1).astype(np.uint8))
    common = int(np.log2(16 * total / COUNTERS + 256)) + 1  # what reaches this level is left out of the exchange

    def counted(s: np.ndarray) -> np.ndarray:
        return (mix(s) % np.uint64(COUNTED) == 0) & (levels.value[(s % np.uint64(COUNTERS)).astype(np.int64)] < common)

    def find(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        s = np.frombuffer(b"".join(r[1] for r in rows), np.uint64)
        owner = np.repeat(np.arange(len(rows)), [len(r[1]) // 8 for r in rows])
        chosen = counted(s)
        return owner[chosen], s[chosen]

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            out = []
            for doc_id, n, key, data, hashes, often in rows:
                s = np.frombuffer(data, np.uint64)
                first = counted(s)
                rank = np.where(first, 0, 100 + levels.value[(s % np.uint64(COUNTERS)).astype(np.int64)].astype(np.int64))
                if hashes:
                    shared = np.frombuffer(hashes, "<u8")
                    at = np.minimum(np.searchsorted(s, shared), n - 1)
                    known = s[at] == shared  # rows with the same id may have other texts
                    rank[at[known]] = np.frombuffer(often, np.uint8)[known]
                order = np.lexsort([s, rank])[:n - least_shared(n, percent) + 1]
                prefix = s[order]
                places = np.flatnonzero(rank[order] > 0)
                bits = np.bincount((mix(s) >> np.uint64(55)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
                size = 4 << int(n).bit_length()  # at most a byte for each shingle
                wide = np.bincount((s % np.uint64(size)).astype(np.int64), minlength=size) & 1
                group = mix(np.array([mix(prefix).sum(dtype=np.uint64) + np.uint64(n)])).view(np.int64)[0]
                out.append((doc_id, n, key, int(group), prefix[places].view(np.int64).tolist(), places.tolist(),
                            np.packbits(bits.astype(bool)).tobytes(), np.packbits(wide.astype(bool)).tobytes()))
            yield out

    some = sets.where("n > 0")
    shared = shared_hashes(some.select("doc_id", "shingles"), find, total // COUNTED)
    return map_rows(some.join(shared.hint("shuffle_merge"), "doc_id", "left").select("doc_id", "n", "set_key", "shingles", "hashes", "levels"),
                    "doc_id long, n long, set_key long, prefix_group long, prefix array<long>, places array<int>, bitmap binary, wide binary", work)


def radii(members: DataFrame, heads: DataFrame) -> DataFrame:
    """(head, radius) of the groups with several members."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            yield [(head, sum(x.bit_count() for x in np.bitwise_xor(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)).tolist()))
                   for head, a, b in rows]

    far = members.where("doc_id != head").join(heads.select(F.col("doc_id").alias("head"), F.col("bitmap").alias("own")), "head")
    return map_rows(far.select("head", "bitmap", "own"), "head long, apart long", work).groupBy("head").agg(F.max("apart").alias("radius"))


def candidate_pairs(lists_of: DataFrame, percent: int, nearest_only: bool) -> DataFrame:
    """Pairs of groups within each list that may have similar members and differ in ``label``.

    With ``nearest_only``, each group has one partner at most: of its nearest ones in each list, the most frequent.
    """

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        held: list[tuple] = []

        def pairs_of(some: list[tuple]) -> Iterator[list[tuple]]:
            ids, n, label, radius, place, block = (np.array([r[k] for r in some]) for k in range(3, 9))
            bits = np.frombuffer(b"".join(r[9] for r in some), np.uint64).reshape(len(some), BITMAP_WORDS)
            low = np.searchsorted(n, least_shared(n, percent))
            across = some[0][1] != some[0][2]
            for i in range(1, len(some)):
                a = int(low[i])
                new = label[a:i] != label[i]
                near = a + np.flatnonzero(new & (block[a:i] != block[i]) if across else new)
                # of u shingles in either set, at most (100 - percent) % are in just one, and the others follow the first shared one
                follow = np.minimum(n[near] - place[near], n[i] - place[i])
                near = near[follow * (100 + percent) >= (n[near] + n[i]) * percent]
                for at in range(0, len(near), 10_000):
                    part = near[at:at + 10_000]
                    apart = np.bitwise_count(bits[part] ^ bits[i]).sum(1, dtype=np.int64) - radius[part] - radius[i]
                    passed = apart * (100 + percent) <= (n[part] + n[i]) * (100 - percent)
                    part, apart = part[passed], apart[passed]
                    if len(part):
                        yield [(int(ids[k]), int(ids[i])) for k in (part[[apart.argmin()]] if nearest_only else part)]

        for rows in lists:
            for row in rows:
                if held and held[0][:3] != row[:3]:
                    if len(held) > 1:
                        yield from pairs_of(held)
                    held = []
                held.append(row)
        if len(held) > 1:
            yield from pairs_of(held)

    # Every block of a list meets every other one, and itself, under the numbers of both.
    own, other = F.pmod(F.xxhash64("head"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = lists_of.select("*", own.alias("block"), other.alias("other")).select(
        "shingle", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "head", "n", "label", "radius", "place", "block", "bitmap")
    in_order = dealt.repartition("shingle", "x", "y").sortWithinPartitions("shingle", "x", "y", "n", "head")
    found = map_rows(in_order, "a long, b long", work, rows=5000).groupBy("a", "b").agg(F.count("*").alias("lists"))
    if nearest_only:
        return found.groupBy("b").agg(F.max_by("a", F.struct("lists", "a")).alias("a")).select("a", "b")
    return found.select("a", "b")


def likely(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar by bitmaps as wide as the sets are large, a small part of the size of the sets."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            out = []
            for a, b, n, m, x, y in rows:
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                while len(x) != len(y):  # half as wide a bitmap is the difference of the two halves
                    x, y = (x, y) if len(x) > len(y) else (y, x)
                    x = x[:len(x) // 2] ^ x[len(x) // 2:]
                if int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) * (100 + percent) <= (n + m) * (100 - percent):
                    out.append((a, b))
            yield out

    side = prefixes.select("doc_id", "n", "wide")
    both = pairs.join(side.toDF("a", "n", "x"), "a").join(side.toDF("b", "m", "y"), "b")
    return map_rows(both.select("a", "b", "n", "m", "x", "y"), "a long, b long", work)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            out = []
            for a, b, x, y in rows:
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    out.append((a, b))
            yield out

    side = sets.select("doc_id", "shingles")
    both = (pairs.join(side.toDF("a", "x"), "a").join(side.toDF("b", "y"), "b")).select("a", "b", "x", "y")
    return map_rows(both, "a long, b long", work, rows=200)


def link_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that a document is linked to, if only through others.

    Two documents are linked if at least ``percent`` % of the shingles in either are in both. ASCII letters are
    lower-cased, other text is taken as it is. A null, empty or blank text has no shingles and no links. Rows with a null id
    are left out, repeated ids count once. An empty table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "shingles")
    sets = shingle_table(id_and_text(docs, id_col, text_col).where("doc_id is not null"), words, f"{work}/sets")
    with_prefixes(sets, percent).write.parquet(f"{work}/prefixes")
    prefixes = spark.read.parquet(f"{work}/prefixes")
    # Of equal sets only one goes on; its row is found by its id. Groups are formed by keys alone, so that prefixes travel once.
    key = ["doc_id", "n", "set_key"]
    ids = prefixes.groupBy("doc_id").agg(F.min(F.struct("n", "set_key", "prefix_group")).alias("own")).select("doc_id", "own.*")
    same = ids.groupBy("set_key", "n", "prefix_group").agg(F.min("doc_id").alias("first"))
    copies = ids.join(same, ["set_key", "n"]).select("doc_id", "first")
    heads_of = same.groupBy("prefix_group", "n").agg(F.min("first").alias("head"))
    one = same.join(heads_of, ["prefix_group", "n"]).select(F.col("first").alias("doc_id"), "n", "set_key", "head")
    (prefixes.join(one, key).dropDuplicates(key).select("doc_id", "head", "n", "bitmap", "prefix", "places", "wide")
     .write.parquet(f"{work}/members"))
    members = spark.read.parquet(f"{work}/members")
    heads = members.where("doc_id = head").drop("doc_id", "wide")
    entries = heads.select("head", F.inline(F.arrays_zip(F.col("prefix").alias("shingle"), F.col("places").alias("place"))))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("k")).where("k > 1").select(
        "shingle", F.ceil(F.col("k") / IN_BLOCK).cast("int").alias("blocks"))
    entries.join(shared, "shingle").write.parquet(f"{work}/lists")
    lists_of = spark.read.parquet(f"{work}/lists")
    # Bitmaps join the lists only on the way to where lists meet.
    far = radii(members, members.where("doc_id = head"))
    (heads.select("head", "n", "bitmap").join(far, "head", "left").withColumn("radius", F.coalesce("radius", F.lit(0)))
     .write.parquet(f"{work}/groups"))
    about = spark.read.parquet(f"{work}/groups")

    pairs = members.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    labels = about.select("head", F.col("head").alias("label"))
    tried, linked = [], []
    for k in range(PARTNER_PASSES):
        partners = candidate_pairs(lists_of.join(about.join(labels, "head"), "head"), percent, True)
        pairs = partners.join(spark.read.parquet(*tried), ["a", "b"], "left_anti") if tried else partners.union(pairs)
        tried.append(f"{work}/tried-{k}")
        pairs.write.parquet(tried[-1])
        linked.append(f"{work}/links-{k}")
        verified(likely(spark.read.parquet(tried[-1]), members, percent), sets, percent).write.parquet(linked[-1])

        found = connected_components(spark, spark.read.parquet(*linked)).select(F.col("id").alias("doc_id"), "component")
        placed = members.select("doc_id", "head").join(found, "doc_id", "left").select(
            "doc_id", "head", F.coalesce("component", "doc_id").alias("label"))
        # A group whose members are in several components is like no other, so that it meets all of them, and itself.
        groups = placed.groupBy("head").agg(F.min("label").alias("label"), F.max("label").alias("other"))
        labels = groups.select("head", F.when(F.col("label") == F.col("other"), F.xxhash64(F.lit(0), "label"))
                               .otherwise(F.xxhash64(F.lit(1), "head")).alias("label"))
    pairs = candidate_pairs(lists_of.join(about.join(labels, "head"), "head"), percent, False)
    pairs = pairs.union(groups.where("label != other").select(F.col("head").alias("a"), F.col("head").alias("b")))
    rest = (pairs.withColumnsRenamed({"a": "head_a", "b": "head_b"}).join(placed.toDF("a", "head_a", "label_a"), "head_a")
            .join(placed.toDF("b", "head_b", "label_b"), "head_b").where("label_a != label_b").select("a", "b")
            .join(spark.read.parquet(*tried), ["a", "b"], "left_anti"))
    linked.append(f"{work}/links")
    verified(likely(rest, members, percent), sets, percent).write.parquet(linked[-1])
    every = copies.where("doc_id != first").union(spark.read.parquet(*linked))
    components = connected_components(spark, every).select(F.col("id").alias("doc_id"), "component")
    result = new_work_dir(spark, "linked")
    (sets.select("doc_id", "n").dropDuplicates(["doc_id"]).join(components, "doc_id", "left")
     .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")).write.parquet(result))
    spark.sql(f"DROP TABLE {table_name(work)}")
    HadoopFs(spark, work).delete_own(work)  # the shingles take more room than the texts
    return spark.read.parquet(result)
