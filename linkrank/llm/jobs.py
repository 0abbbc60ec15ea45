"""The corpus operators applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document or page,
with digests in place of long texts and token lists.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (host_rules, mixing, near_duplicates, neighbour_votes, packing, secret_scan,
                          token_counts, vector_codes, warc, whitening, word_ids)
from linkrank.llm.frames import small_side, stored
from linkrank.sources.tables import read_table
from linkrank.workspace import new_run_dir


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights 3, 1, 2 and 150% of their words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by all text rules and its source's record."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return host_rules.judge(host_rules.text_metrics(docs).drop("text"), alone=host_rules.ALL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(pieces.drop("text", "ids"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over 512."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document: counts by kind, and all spans as ``kind:start:end``.

    The documents come in two deliveries, those in English first. Both use one
    ledger, so contents that the first one holds are not scanned again.
    """
    docs, ledger = read_table(spark, data_dir, "documents"), new_run_dir(spark, "secret-ledger")
    first = F.col("lang").eqNullSafe("en")
    deliveries = [docs.where(part).select("doc_id", "text") for part in (first, ~first)]
    found = F.col("findings")
    base = F.filter(found, lambda finding: finding["place"] < 3)

    def kind(finding: Column) -> Column:
        return F.split_part(finding["rule"], F.lit(":"), F.lit(1))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda finding: F.concat_ws(
            ":", kind(finding), finding["start"].cast("string"), finding["end"].cast("string"))), ",")

    def count(name: str) -> Column:
        return F.size(F.filter(found, lambda finding: kind(finding) == name)).cast("bigint")

    scanned = [secret_scan.scan(delivery, ledger=ledger) for delivery in deliveries]
    return scanned[0].union(scanned[1]).select(
        "doc_id", *(count(name).alias(f"n_{name}") for name in ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, each payload once, and list the records read back."""
    return warc.archived(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose two-word shingles are at least 80% alike."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.link_documents(docs, width=2).drop("text", "chosen")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = neighbour_votes.fit(neighbour_votes.labelled_sample(docs, labels))
    scored = neighbour_votes.with_scores(docs, model).drop("text")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode these again: counts and digests of both."""
    docs = word_ids.encoded(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all vectors to codes of eight bytes; with the squared error of each vector and of each label."""
    codes, entries = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    codes = stored(codes, "codes")
    labels = small_side(stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "labels"))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened principal components of every vector."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
