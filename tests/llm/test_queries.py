"""Whole-table jobs against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import jobs, neighbour_votes, secret_scan, tool_calls


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_archived_pages(spark, data_root, table):
    pages = [(row.page_id, (row.html or "").encode()) for row in spark.read.parquet(f"{data_root}/{table}/pages.parquet").collect()]
    copies = defaultdict(list)
    for page_id, payload in pages:
        if len(payload) >= 1000:
            copies[payload].append(page_id)
    expected = []
    for page_id, payload in pages:
        original = max(copies.get(payload, [page_id]))
        digest = hashlib.sha1(payload).hexdigest()
        expected.append((page_id, len(payload), digest, *(("response", -1) if page_id == original else ("revisit", original))))
    found = jobs.archived_pages(spark, f"{data_root}/{table}").fillna(-1, ["refers_to"])
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_equal_numbers_are_written_alike(spark):
    texts = [(1, '{"a":1e2,"b":[100.0,-0.50],"c":"1e2 \\" 3.0"}'), (2, '{"a":100,"b":[100,-0.5],"c":"1e2 \\" 3.0"}'),
             (3, '{"a":1.0E7,"b":2.5e-9}'), (4, '{"a":10000000,"b":0.0000000025}')]
    rows = spark.createDataFrame(texts, "id int, json string").select("id", tool_calls.with_plain_numbers(F.col("json")).alias("json"))
    found = {row.id: row.json for row in rows.collect()}
    assert found[1] == found[2] == '{"a":100,"b":[100,-0.5],"c":"1e2 \\" 3.0"}'
    assert found[3] == found[4]


def test_votes_do_not_depend_on_the_order_of_neighbours():
    pick = np.random.default_rng(3)
    vectors, labels = np.repeat(np.eye(4, dtype=np.float32), 30, axis=0), pick.integers(0, 2, 120).astype(float)
    counts = np.vstack([np.zeros(4), np.eye(4)[0], pick.random(4)]).astype(np.float32)
    results = []
    for order in (np.arange(120), pick.permutation(120)):
        model = neighbour_votes.Model(np.eye(4, dtype=np.float32), vectors[order], labels[order])
        results.append(model.scores(counts))
    assert np.allclose(*results, rtol=0, atol=1e-12)
    assert np.isclose(results[0][0], labels.mean()) and np.isclose(results[0][1], labels[:30].mean())


#: Patterns of the first three kinds, the group that holds the secret, and the length from which it counts.
KINDS = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
         "access": (r"(AKIA[A-Z0-9]+)", 1, 20), "hex": (r"([0-9a-f]+)", 1, 24)}


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``start, place of the kind, end`` of every secret, found with a plain loop."""
    return sorted((match.start(), place, match.end()) for place, (pattern, group, least) in enumerate(KINDS.values())
                  for match in re.finditer(pattern, text or "") if len(match[group]) >= least)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_document_secrets(spark, data_root, table):
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in docs:
        spans = [(list(KINDS)[place], start, end) for start, place, end in plain_spans(text)]
        digest = hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()
        expected.append((doc_id, *(sum(kind == name for kind, *_ in spans) for name in KINDS), digest))
    found = jobs.document_secrets(spark, f"{data_root}/{table}").drop("spans")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_later_deliveries_skip_contents_of_earlier_ones(spark, tmp_path):
    # The credentials are made up for the test.
    rows = [(1, "password=abcdef1", "en"), (2, "password=abcdef1", "fr"), (3, "plain", None), (4, "plain", "en"), (5, "token=zzzzzz9", "de")]
    spark.createDataFrame(rows, "doc_id int, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    scanned = []
    scan = secret_scan.scan
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(secret_scan, "scan", lambda files, ledger: scanned.append(ledger) or scan(files, ledger=ledger))
        found = {row.doc_id: row.n_assign for row in jobs.document_secrets(spark, str(tmp_path)).collect()}
    assert found == {1: 1, 2: 1, 3: 0, 4: 0, 5: 1}
    assert scanned[0] == scanned[1] and spark.read.parquet(f"{scanned[0]}/run-*").count() == 3


def test_texts_with_many_secrets(spark, monkeypatch):
    # All credentials are random characters, made up for the test.
    monkeypatch.setattr(secret_scan, "RUN", 3)
    pick = np.random.default_rng(5)
    parts = ["é ", "😀", "secret=", "token: ", "0af3" * 6, "abc", "AKIA" + "B7" * 8, "password='", "' ", "\n"]
    texts = ["".join(pick.choice(parts, size)) for size in (0, 1, 5, 40, 41, 42, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = secret_scan.scan(docs).withColumn("clean", secret_scan.redacted(F.col("text"), F.col("findings"))).collect()
    for row in found:
        spans = plain_spans(row.text)
        assert [(x.start, x.place, x.end) for x in row.findings] == spans
        clean, at = "", 0
        for start, _, end in spans:
            clean += row.text[at:start] + "[REDACTED]" if start >= at else ""
            at = max(at, end)
        assert row.clean == clean + row.text[at:]
