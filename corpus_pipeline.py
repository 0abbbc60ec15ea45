"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what goes on to the
next; all but the last return the columns of the documents table. :func:`run`
applies them one after the other and keeps each result as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import host_rules, mixing, near_duplicates, packing, secret_scan
from linkrank.llm.frames import stored
from linkrank.sources.tables import read_table


#: Columns that the operators read. All others go through them in one struct, so that results cannot replace them.
READ = ("doc_id", "text", "source")


def _wrapped(docs: DataFrame) -> DataFrame:
    others = [name for name in docs.columns if name not in READ]
    read = [name for name in READ if name in docs.columns]
    return docs.select(*read, *([F.struct(*others).alias("others")] if others else []))


def _unwrapped(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """``rows`` with the columns of ``docs``, apart from those ``changed``."""
    return rows.select(*(changed.get(name, F.col(name) if name in READ else F.col("others")[name]).alias(name)
                         for name in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any of the text rules or come from a rejected source."""
    judged = host_rules.judge(host_rules.text_metrics(_wrapped(docs)), alone=host_rules.ALL_RULES)
    return _unwrapped(judged.where("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, or one of several with it."""
    return _unwrapped(near_duplicates.link_documents(_wrapped(docs)).where("chosen"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    found = secret_scan.scan(_wrapped(docs))
    text = F.when(F.size("findings") > 0, secret_scan.redacted(F.col("text"), F.col("findings"))).otherwise(F.col("text"))
    redacted = found.withColumn("text", text)
    n_chars = F.when(F.size("findings") > 0, F.length("text").cast("bigint")).otherwise(F.col("others.n_chars"))
    return _unwrapped(redacted, docs, n_chars=n_chars)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return _unwrapped(mixing.repeated(mixing.mix_sources(_wrapped(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text")).drop("text"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
