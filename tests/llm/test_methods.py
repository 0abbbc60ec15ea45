"""The corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkrank.llm import (components, fingerprints, host_rules, mixing, near_duplicates, neighbour_votes, packing,
                          secret_scan, token_counts, tool_calls, warc)
from linkrank.llm.frames import stored
from linkrank.workspace import StepTables


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    texts = ["Hello  world", " a   b ", "it's 1234 l'été\n \n x", "a<|endoftext|> b", "tab\t \tend ", "日本語 mixed😀", "\x1c \x85 \xa0",
             "don't\r\n stop", " ".join(prose(1, 300)), "a\n  b", "a \n\n b  "]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.TokenCounter(path)
    pick = random.Random(2)
    texts += ["".join(pick.choices(" \n\t\xa0ab'sé1.,", k=12)) for _ in range(3000)]
    for text in texts:
        assert counter(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_pieces_hold_the_library_ids(spark):
    texts = ["Hello, World!! it's", "a <|endoftext|>b", "ÀÉ  é \t x\x1cy", "ΑΣ Σ", " ".join(prose(3, 900)), "x y \x85z"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = defaultdict(dict)
    for piece in packing.token_pieces(docs, capacity=64).collect():
        assert piece.start == 64 * piece.piece and piece.length == len(piece.ids) // 4 <= 64
        found[piece.doc_id][piece.piece] = np.frombuffer(piece.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        ids = list(itertools.chain(*(found[i][k] for k in sorted(found[i]))))
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_plan_places_every_piece_once_without_gaps():
    pick = np.random.default_rng(4)
    for _ in range(200):
        capacity = int(pick.integers(1, 40))
        counts = pick.integers(0, 6, capacity + 1)
        counts[0] = 0
        lengths = [n for n in range(capacity, 0, -1) for _ in range(counts[n])]
        places = packing.plan(counts, capacity)
        held = defaultdict(list)
        for place, end in zip(places, [p.first for p in places[1:]] + [len(lengths)]):
            for turn in range(end - place.first):
                assert lengths[place.first + turn] == place.length
                held[place.sequence + turn // place.each].append((place.offset + turn % place.each * place.length, place.length))
        assert sum(map(len, held.values())) == len(lengths)
        for pieces in held.values():
            pieces.sort()
            assert [at for at, _ in pieces] == [0, *itertools.accumulate(n for _, n in pieces[:-1])]
            assert sum(n for _, n in pieces) <= capacity


def test_packing_fills_sequences(spark):
    sizes = np.random.default_rng(5).integers(1, 2049, 4000).tolist()
    packed = packing.pack(spark.createDataFrame([(n,) for n in sizes], "length int"))
    assert packed.select("sequence_id").distinct().count() <= 1.03 * sum(sizes) / 2048 + 1


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(prose(i, 1 + i % 50)), None if i % 5 == 4 else "abcd"[i % 5]) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    sources = defaultdict(list)
    for row in mixed:
        sources[row.source].append(row)
        assert row.taken in (0, row["size"], 2 * row["size"])
    assert sum(rows[0].target for rows in sources.values()) == pytest.approx(1.5 * sum(row["size"] for row in mixed))
    for rows in sources.values():
        assert rows[0].target <= 2 * rows[0].source_size
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 26
    again = mixing.mix_sources(spark.createDataFrame([(r.doc_id, r.text, r.source) for r in mixed],
                                                     "doc_id int, text string, source string")).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in mixed)


@pytest.mark.parametrize("block, rounds", [(near_duplicates.BLOCK, near_duplicates.STAR_ROUNDS), (2, 0)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block, rounds):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "STAR_ROUNDS", rounds)
    pick = random.Random(6)
    texts = []
    for group in range(12):
        base = prose(group, 60)
        for _ in range(12):
            words = list(base)
            for _ in range(pick.randrange(6)):
                words[pick.randrange(60)] = f"new{pick.random()}"
            texts.append(" ".join(words))
    sets = [frozenset(zip(*(text.split()[i:] for i in range(2)))) for text in texts]
    group_of = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group_of[a], group_of[b]), reverse=True)
            group_of = [new if x == old else x for x in group_of]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: row for row in near_duplicates.link_documents(docs, width=2).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group_of
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())


def test_one_row_of_each_group_goes_on(spark):
    a, b, c, d = (" ".join(prose(seed, 60)) for seed in range(4))
    rows = [(1, a), (1, a), (1, f"{a} more"), (7, a), (None, b), (None, b), (None, f"{b} more"), (None, c), (5, c), (5, c),
            (1, d), (2, ""), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(5)
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert Counter((row.doc_id, row.text[:20]) for row in left) == Counter(
        (i, text[:20]) for i, text in [(1, a), (None, b), (5, c), (1, d), (2, ""), (2, "")])
    assert near_duplicates.link_documents(docs).where("kept").count() == 11


def test_unused_texts_are_not_joined(spark):
    """Without the text in the result, the join that adds the groups does not read it again."""
    docs = spark.range(40).selectExpr("id doc_id", "concat('one two three four five ', id % 8) text")
    found = near_duplicates.link_documents(docs, width=2).drop("text")
    schemas = re.findall(r"ReadSchema: (.*)", found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert any("doc_id" in schema for schema in schemas) and not any("text" in schema for schema in schemas)
    assert {(row.doc_id, row.component_id) for row in found.collect()} == {(i, i % 8) for i in range(40)}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id a", "id + 1 b").union(spark.range(1000, 1003).selectExpr("id a", "1000L b"))
    roots = dict(components.components(links).collect())
    assert roots == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1003)}


def test_text_metrics_equal_a_plain_count(spark):
    texts = [" ".join(prose(i, 5 + 7 * i, 3 + i)) + "\n# x\n\n# x\n" * (i % 3) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in host_rules.text_metrics(docs).collect():
        words = row.text.split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        uses = Counter(windows)
        repeated = {j for i, window in enumerate(windows) if uses[window] > 1 for j in range(i, i + 8)}
        lines = [line for line in row.text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), row.text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_bad_host_is_rejected_with_all_its_documents(spark):
    good, bad = " ".join(prose(1, 40)), " ".join(f"{word}####" for word in prose(2, 40))
    rows = [("good", good)] * 95 + [("good", bad)] * 5 + [("bad", bad)] * 40 + [("bad", good), ("new", bad), (None, bad)]
    judged = host_rules.judge(host_rules.text_metrics(spark.createDataFrame(rows, "source string, text string")))
    kept = {(row.source, row.kept) for row in judged.select("source", "kept").distinct().collect()}
    assert kept == {("good", True), ("bad", False), ("new", True), (None, True)}


def test_each_rule_drops_single_documents_of_good_hosts(spark):
    good = " ".join(prose(1, 40))
    texts = {"good": good, "short": "a b c", "repetitive": "one two three four five six seven eight " * 5,
             "symbols": " ".join(f"{word}##" for word in prose(2, 40)), "odd words": " ".join(f"{i}abcdefghijklm" for i in range(40)),
             "lines": "\n".join(prose(3, 40, 10))}
    rows = [(name, text, "host", len(text)) for name, text in [*texts.items(), *[("good", good)] * 95]]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string, n_chars int")
    assert {row.doc_id for row in corpus_pipeline.keep_good_quality(spark, docs, "").collect()} == {"good"}
    judged = host_rules.judge(host_rules.text_metrics(docs), alone=host_rules.ALL_RULES).where("base_failed")
    assert {row.doc_id for row in judged.collect()} == {"short", "repetitive"}


def test_fingerprints_estimate_similarity():
    errors = []
    for seed in range(40):
        words = prose(seed, 400, 5000)
        changed = words[:200 + 5 * seed] + prose(seed + 100, 200 - 5 * seed, 5000)
        sets = [{tuple(text[i:i + 5]) for i in range(len(text) - 4)} for text in (words, changed)]
        alike = fingerprints.likeness_of(*(fingerprints.fingerprint_of(" ".join(text)) for text in (words, changed)))
        errors.append(alike - len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05
    assert fingerprints.likeness_of("", "") == 1 and fingerprints.likeness_of("", fingerprints.fingerprint_of("a")) == 0


def test_texts_are_compared_in_one_pass(spark):
    texts = [" ".join(prose(1, 80)), " ".join(prose(1, 79)), None, "", "a b"]
    rows = [(a, b, c) for a in texts for b in texts for c in texts[:2]]
    table = spark.createDataFrame(rows, "a string, b string, c string")
    found = table.select("a", "b", "c", fingerprints.compared(F.col("a"), F.col("b"), F.col("c")).alias("found"))
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for row in found.collect():
        own, *others = map(fingerprints.fingerprint_of, row[:3])
        assert row.found.fingerprint == own
        assert [tuple(x) for x in row.found.others] == [(x, fingerprints.likeness_of(own, x)) for x in others]


def test_stored_steps_give_python_functions_small_batches(spark):
    size = F.pandas_udf(lambda ids: ids * 0 + len(ids), "bigint")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows = spark.conf.get(name), spark.range(0, 5000, 1, 1).select(size("id").alias("size"))
    for table in (stored(rows, "batches"), StepTables(spark, "batches").store(rows, "sizes")):
        assert table.count() == 5000 and table.agg(F.max("size")).first()[0] <= 1000
    assert spark.conf.get(name) == before


def test_secrets_are_scanned_once_and_redacted(spark, tmp_path):
    # All credentials here are made up for the test.
    texts = ['é password = "hunter2222" end', "token: abc", "AKIA" + "A1" * 8, "x " + "0af3" * 6, None, "secret= 'token' : abcdefg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    ledger = str(tmp_path / "ledger")
    found = {row.id: row for row in secret_scan.scan(docs, ledger=ledger).withColumn(
        "clean", secret_scan.redacted(F.col("text"), F.col("findings"))).collect()}
    assert [[(x.start, x.end, x.rule) for x in found[i].findings] for i in range(6)] == [
        [(2, 24, "assign:1")], [], [(0, 20, "access:1")], [(2, 26, "hex:1")], [], []]
    assert found[0].clean == 'é [REDACTED]" end' and found[1].clean == "token: abc"
    more = docs.union(spark.createDataFrame([(9, texts[0]), (10, "api_key=abcdef99")], docs.schema))
    assert {row.id for row in secret_scan.scan(more, ledger=ledger).where("size(findings) > 0").collect()} == {0, 2, 3, 9, 10}
    runs = sorted(spark.read.parquet(str(path)).count() for path in (tmp_path / "ledger").glob("run-*"))
    assert runs == [1, 6]


def test_private_keys_are_redacted_with_their_body(spark):
    # These keys are random characters, made up for the test.
    pick = random.Random(7)
    lines = ["".join(pick.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(25)] + ["Qx7+abc="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body, fields = "\n".join(lines), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    whole = [f"{begin}\n{body}\n{end}", f"{begin}\n{fields}{body}\n{end}", f"{begin} {' '.join(lines)} {end}",
             f"{begin}\\n" + "\\n".join(lines) + f"\\n{end}", f"{begin}\r\n" + "\r\n".join(lines), f"{begin}\n{body}",
             f"{begin}\n{fields}{body}", f"{begin}\n" + "\n".join(f"  {line}" for line in lines), f"{begin}\\n" + "\\n".join(lines),
             f"{begin}\n" + f"{body}\n" * 2000 + end, f"{begin}\n" + "\n".join(lines * 2000)]
    texts = [f"é before {key}\nand after - it" for key in whole]
    texts += [f"a {begin}\n{body}\n\nthen {begin}\n{body}\n{end} b", f"a line {begin} is no key", f"{begin}\n{body[:700]}"]
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    clean = secret_scan.scan(found).select("id", secret_scan.redacted(F.col("text"), F.col("findings"))).collect()
    assert [text for _, text in sorted(clean)] == ["é before [REDACTED]\nand after - it"] * len(whole) + [
        "a [REDACTED]\n\nthen [REDACTED] b", "a line [REDACTED] is no key", "[REDACTED]"]


def test_archives_hold_each_payload_once(spark, tmp_path):
    big, tricky = "é" * 600, "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    rows = [(1, "http://a/ b", big), (7, None, big), (3, "http://c", big), (4, "u", "small"), (5, "u", "small"), (6, "u", tricky)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {row.page_id: row for row in warc.archived(pages, str(tmp_path / "warc")).collect()}
    assert {i: (row.record_type, row.refers_to) for i, row in found.items()} == {
        1: ("revisit", 7), 3: ("revisit", 7), 7: ("response", None), 4: ("response", None), 5: ("response", None),
        6: ("response", None)}
    assert found[1].payload_bytes == 1200 and found[1].payload_digest == found[7].payload_digest
    payloads = {row.page_id: row.payload for row in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert payloads[6].decode() == tricky and payloads[7].decode() == big and not payloads[1]


def test_votes_tell_styles_apart_on_held_out_texts(spark):
    rows = [(" ".join(f"{word}***" if i % 3 == 0 else word for word in prose(i, 80)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "text string, label int")
    model = neighbour_votes.fit(docs.limit(200))
    scored = neighbour_votes.with_scores(docs, model).toPandas()
    assert (scored["predicted"] == scored["label"]).mean() > 0.98


def test_shape_covers_the_whole_of_a_long_word():
    start = "a" * 100
    plain, mixed = (neighbour_votes.term_counts(start + end)[:neighbour_votes.SHAPES] for end in ("bcd", "B1!c"))
    assert (plain != mixed).any()
    assert (plain == neighbour_votes.term_counts("word")[:neighbour_votes.SHAPES]).all()


def test_tool_calls_are_ordered_and_checked(spark):
    # These tool calls are made up for the test.
    calls = spark.createDataFrame([
        (1, "c", "b", "find", '{"q": "x", "n": 1}'), (1, "b", "a", "find", '{"n": "1"}'), (1, "a", None, "find", '{"z":2,"q":"y"}'),
        (1, "d", "e", "find", '{"q": "x"}'), (1, "e", "d", "find", '{"q": "x"}'), (2, "a", "gone", "none", "{}"),
        (2, None, None, "find", "no json")], "conv_id int, call_id string, after string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "found")], "conv_id int, call_id string, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)],
                                  "name string, field string, type string, required boolean")
    found = {(row.conv_id, row.call_id): row for row in tool_calls.linked_calls(calls, results, tools).collect()}
    assert {key: (row.step, row.problems) for key, row in found.items()} == {
        (1, "a"): (0, ["unknown z"]), (1, "b"): (1, ["missing q", "wrong type n"]), (1, "c"): (2, []),
        (1, "d"): (None, ["circular"]), (1, "e"): (None, ["circular"]), (2, "a"): (0, ["unknown tool"]),
        (2, None): (0, ["arguments are no JSON object"])}
    assert found[1, "a"].message == '{"arguments":{"q":"y","z":2},"id":"a","name":"find","result":"found"}'


def test_no_tool_result_is_lost(spark):
    # These tool calls and results are made up for the test.
    calls = spark.createDataFrame([(1, "a", None, "find", "{}"), (1, "a", None, "find", "{}"), (1, None, None, "find", "{}")],
                                  "conv_id int, call_id string, after string, name string, arguments string")
    results = spark.createDataFrame([
        (1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (1, "a", None), (1, "b", "z"), (1, "b", "w"), (2, "a", None), (1, None, "v"),
        (None, "a", "u")], "conv_id int, call_id string, content string")
    tools = spark.createDataFrame([("find", "q", "string", False)], "name string, field string, type string, required boolean")
    found = tool_calls.linked_calls(calls, results, tools).collect()
    linked = [row for row in found if row.answered is not None]
    assert sorted((row.answered, row.message) for row in linked) == [
        (False, '{"arguments":{},"name":"find"}')] + [(True, '{"arguments":{},"id":"a","name":"find","result":"x"}')] * 2
    spare = Counter((row.conv_id, row.call_id, *row.problems, row.message) for row in found if row.answered is None)
    assert spare == Counter([
        (1, "a", "further result", '{"id":"a","result":"y"}'), (1, "a", "further result", '{"id":"a"}'),
        (1, "b", "result without call", '{"id":"b","result":"z"}'), (1, "b", "result without call", '{"id":"b","result":"w"}'),
        (2, "a", "result without call", '{"id":"a"}'), (1, None, "result without call", '{"result":"v"}'),
        (None, "a", "result without call", '{"id":"a","result":"u"}')])
