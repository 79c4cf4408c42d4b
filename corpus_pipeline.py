"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written before the next one reads it. All but the
last return documents with the columns they came with, whatever those are called. Rows without a ``doc_id`` go in each of these
stages, as documents are judged by their ids; repeated rows stay as many as they were. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import jaccard_join, jobs, ngram_quality, packing, personal_data, phrase_dedup
from brewlake.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are far less predictable than trusted ones of their language."""
    judged = ngram_quality.judge_quality(docs, jobs.trusted_documents(spark, data_dir))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    linked = jaccard_join.link_documents(docs)
    others = linked.where("doc_id != component_id").select("doc_id")
    return docs.where("doc_id is not null").join(others, "doc_id", "left_anti").select(docs.columns)


def aside(docs: DataFrame) -> Column:
    """All columns but id and text as one, so that their names can't clash with others."""
    return F.struct(F.lit(0).alias("doc_id"), *[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]).alias("aside")


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``doc_id``, the new ``text`` and what was put ``aside``, with the columns of ``docs``."""
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*[new.get(c, F.col("aside")[c]).alias(c) for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents of which nothing is left go."""
    key = ["doc_id", "text_key"]
    left = phrase_dedup.remove_repeats(docs, as_text=True).where("kept != ''").select(*key, F.col("kept").alias("text")).dropDuplicates(key)
    text_key = F.xxhash64(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_key")
    return with_text(docs, docs.select("doc_id", text_key, aside(docs)).join(left, key))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts a kind in angle brackets in place of each piece of personal data; a missing text stays missing."""
    found = personal_data.find_personal_data(docs.where("doc_id is not null").select("doc_id", "text", aside(docs)), keep=("text", "aside"))
    text = personal_data.masked(F.col("text"), F.concat("base", "learned"))
    return with_text(docs, found.select("doc_id", text.alias("text"), "aside"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of equal length and about equal cost."""
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = jobs.table(spark, data_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
