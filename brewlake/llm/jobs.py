"""The operators of this package applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)``. Jobs that need vocabulary files read them from the folder in the
environment variable ``TOKENIZER_DIR`` unless told otherwise.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import bloom_fingerprint, jaccard_join, line_rules, ngram_quality, packing, personal_data, phrase_dedup, rank_queue_bpe, token_alignment, token_files, vector_search, wrapper_induction
from brewlake.session import new_work_dir


def vocabulary(name: str, folder: str | None = None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, one row for each piece of a document."""
    return packing.pack_documents(table(spark, data_dir, "documents"),
                                  vocabulary("byte_bpe_50k.json", tokenizer_dir)).drop("ids")


def token_file_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents to token files and reads them back: place, length and checksum of each one's ids."""
    path = f"{new_work_dir(spark, 'tokens')}/documents"
    token_files.write_token_files(table(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json", tokenizer_dir))
    return token_files.read_token_files(
        spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda doc_id, start, ids: (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes all documents: number and digest of each one's ids, and digest of the decoded bytes."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = rank_queue_bpe.encode_documents(table(spark, data_dir, "documents"), ranks)
    return rank_queue_bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike it is to that and to another document.

    In the edited version the second half of the text is replaced by the start of the next document's,
    in descending order of ids.
    """
    rows = bloom_fingerprint.with_next_text(table(spark, data_dir, "documents"))
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next", F.lit(1), half))
    digests = bloom_fingerprint.paragraph_digests
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "text", "next", edited.alias("edited")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digests(F.col("text")).alias("digests"),
        digests(F.col("edited")).alias("edited"), digests(F.col("next")).alias("next"))
    found = bloom_fingerprint.compare_versions(rows, {"edited": "near_edited", "next": "near_next"},
                                               keep=["doc_id", "n_chars", "edited_sha256"])
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = wrapper_induction.extract_pages(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality rules."""
    return line_rules.judge_documents(table(spark, data_dir, "documents"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their runs of three words, directly or through others."""
    return jaccard_join.link_documents(table(spark, data_dir, "documents"), words=3, percent=90)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of documents that people have labelled as good."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document, and whether it is within what trusted documents of its language have."""
    return ngram_quality.judge_quality(table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in personal_data.KINDS]
    counts = [(F.size("base") - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, personal_data.KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.concat("base", "learned")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier ones have."""
    found = phrase_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    return vector_search.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    found = token_alignment.align_documents(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json", tokenizer_dir),
                                            vocabulary("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
