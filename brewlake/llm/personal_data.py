"""Personal data in texts: known formats, and identifiers found by the words that stand before them.

E-mail and IP addresses, card and phone numbers have formats that can be checked. They are the seeds, and so are long keys given
to names such as "password". The words before them are lexical patterns: a label with its sign, such as "token = ", or else the
last two words. The same patterns stand before other tokens that look like identifiers. Patterns and
instances form a graph. A pattern is as reliable as its instances are on average. A seed counts in full, another instance as the
best reliable pattern that it follows elsewhere, never as the pattern being scored, and a few rounds of joins carry the scores from the
seeds through the graph. What follows a reliable pattern is personal data too.

All of it is built-in column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like. No match starts inside a run where an earlier start would match, and repeats never
#: step back where that can't help, so long runs take linear time and no stack.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{16})(?=[A-Za-z_+/-]{0,64}+[0-9])"
              r"(?<=(?i:token|secret|password|passwd|key|credential)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9_+/-]++=*+",
    "id": r"(?<![A-Za-z0-9_.@+-])(?=[A-Za-z_-]{0,16}+[0-9])[A-Za-z0-9_-]{6,64}+(?![A-Za-z0-9_@-])",
}
#: A label with the signs after it, or two words, or the only word, at the end of what stands before a value.
PATTERN = r"([\p{L}\p{N}]+\s*[:=#(\[<\"'][^\p{L}\p{N}]*|\S+\s+[\p{L}\p{N}]+\s+|^[\p{L}\p{N}]+\s+)$"
#: A character without which there is no match.
SIGN = {"email": "@", "phone": "+", "ip": "."}
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the end counts twice, less 9 above 9."""
    number = F.reverse(digits(value))
    places = F.sequence(F.lit(1), F.greatest(F.char_length(number), F.lit(1)))

    def worth(at: Column) -> Column:
        digit = F.substring(number, at, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.char_length(digits(value)).between(9, 15)
    return F.lit(True)


def spans_of(text: Column, kind: str) -> Column:
    """The leftmost non-overlapping matches that are valid, with code point places and the pattern before each."""
    pattern = F.lit(FORMATS[kind])
    between = F.split(text, FORMATS[kind], -1)
    parts = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,pattern:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["value"])
        before = F.lower(F.regexp_extract(F.right(part["gap"], F.lit(40)), PATTERN, 1))
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("pattern"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(found))).alias("found"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    valid = F.filter(spans, lambda s: is_valid(kind, s["value"]))
    return F.when(F.contains(text, F.lit(SIGN[kind])), valid).otherwise(none) if kind in SIGN else valid


def apart(spans: str, taken: Column) -> Column:
    """The spans that overlap none of those taken."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def reliable_patterns(seeds: DataFrame, others: DataFrame, *, rounds: int, least_seeds: int, least_score: float) -> DataFrame:
    """The ``pattern`` values that mostly stand before personal data, from (pattern, value) rows of both kinds.

    Only patterns that reach ``least_score`` vouch for their instances elsewhere; so patterns with the same few seeds can't raise each other.
    """
    edges = (seeds.select("pattern", F.xxhash64("value").alias("instance"), F.lit(1.0).alias("seed"))
             .union(others.select("pattern", F.xxhash64("value"), F.lit(0.0)))
             .where("trim(pattern) != ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    edges = edges.checkpoint()

    def reliable(scored: DataFrame) -> DataFrame:
        return (scored.groupBy("pattern").agg(F.avg("score").alias("reliable"), F.sum("seed").alias("seeds"))
                .where((F.col("seeds") >= least_seeds) & (F.col("reliable") >= least_score)))

    scored = edges.withColumn("score", F.col("seed"))
    best_first = Window.partitionBy("instance").orderBy(F.desc("reliable"), "pattern")
    for _ in range(rounds):
        best = (edges.join(reliable(scored).select("pattern", "reliable"), "pattern")
                .withColumn("place", F.row_number().over(best_first)).where("place <= 2")
                .groupBy("instance").agg(F.max(F.when(F.col("place") == 1, F.col("pattern"))).alias("first"),
                                         F.max("reliable").alias("best"), F.max(F.when(F.col("place") == 2, F.col("reliable"))).alias("second")))
        elsewhere = F.when(F.col("first") == F.col("pattern"), F.col("second")).otherwise(F.col("best"))
        scored = edges.join(best, "instance", "left").select(
            "pattern", "instance", "seed", F.greatest("seed", F.coalesce(elsewhere, F.lit(0.0))).alias("score")).checkpoint()
    return reliable(scored).select("pattern")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (),
                       rounds: int = 3, least_seeds: int = 5, least_score: float = 0.8) -> DataFrame:
    """The columns in ``keep``, ``doc_id``, and arrays ``base`` and ``learned`` of (kind, start, end, value, pattern) for each row.

    ``base`` has the seeds of the four ``KINDS`` by kind and then start. ``learned`` has secrets, and identifiers of 6 to 64 characters
    after patterns that have at least ``least_seeds`` different seeds and a score of at least ``least_score``; they never overlap seeds. A null or empty text has
    none. Rows with null or repeated ids are all returned. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "personal-data")
    text = F.coalesce(text_col, F.lit(""))
    (docs.select(*keep, F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                 F.concat(*[spans_of(text, k) for k in KINDS]).alias("base"), spans_of(text, "secret").alias("secret"),
                 spans_of(text, "id").alias("other"))
     .withColumn("secret", apart("secret", F.col("base"))).withColumn("other", apart("other", F.concat("base", "secret")))
     .write.parquet(path))
    found = spark.read.parquet(path)
    others = found.select("row", F.inline("other"))
    patterns = reliable_patterns(found.select(F.inline(F.concat("base", "secret"))), others, rounds=rounds, least_seeds=least_seeds, least_score=least_score)
    learned = (others.join(patterns, "pattern").groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "value", "pattern"))).alias("learned")))
    none = F.filter("secret", lambda s: F.lit(False))
    return found.join(learned, "row", "left").select(*keep, "doc_id", "base", F.concat(F.coalesce("learned", none), "secret").alias("learned"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; spans within earlier ones are left out."""
    in_order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        added = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at"))).otherwise(
            F.struct(added.alias("text"), s["end"].alias("at")))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(in_order, begin, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
