"""Every document operator on odd rows: nulls, empty and long texts, repeats, clashing names, empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.llm import (fingerprints, host_rules, mixing, near_duplicates, neighbour_votes, packing, secret_scan,
                          token_counts, warc)

SCHEMA = "doc_id bigint, text string, source string, size string, row string, kept string, tokens string"
LONG = " ".join(f"word{i}" for i in range(20_000))
ROWS = [(1, "a b c", "x", "s", "r", "k", "t"), (1, "a b c", "x", "s", "r", "k", "t"), (2, None, "x", None, None, None, None),
        (3, "", None, "s", "r", "k", "t"), (4, " \n\t ", "y", "s", "r", "k", "t"), (None, "a b c", None, "s", "r", "k", "t"),
        (5, LONG, "y", "s", "r", "k", "t"), (6, "x" * 50_000, "y", "s", "r", "k", "t")]


def votes(docs):
    model = neighbour_votes.fit(docs.select("text", F.lit(1).alias("label")).limit(3))
    return neighbour_votes.with_scores(docs, model)


OPERATORS = {
    "mixing": mixing.mix_sources,
    "near duplicates": near_duplicates.link_documents,
    "host rules": lambda docs: host_rules.judge(host_rules.text_metrics(docs)),
    "fingerprints": lambda docs: docs.withColumn("print", fingerprints.fingerprint(F.col("text"))),
    "neighbour votes": votes,
    "secrets": secret_scan.scan,
    "token counts": token_counts.with_token_counts,
    "archives": lambda docs: warc.archived(docs.selectExpr("doc_id page_id", "source url", "text html", "size", "row")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_out_for_each_row_in(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    out = OPERATORS[name](docs)
    assert len(out.collect()) == len(ROWS)
    assert len({column.lower() for column in out.columns}) == len(out.columns)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_packing_cuts_only_long_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    pieces = packing.pack(packing.token_pieces(docs)).collect()
    assert {piece.doc_id for piece in pieces if piece.piece} <= {5, 6}
    assert sum(piece.piece == 0 for piece in pieces) == len(ROWS)
    assert packing.pack(packing.token_pieces(docs.limit(0))).collect() == []
