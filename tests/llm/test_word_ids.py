"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm import jobs, word_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_ids.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_of_random_strings(library):
    pick = random.Random(1)
    texts = ["Hello World!!'s it's", "a<|endoftext|>b <|startoftext|><|endoftext|>", "ÀÉ é \t x\x1cy ß", "ΑΣ Σ", "日本語 mixed😀",
             "x" * 5000, "ab" * 3000 + "'" * 99, "é ́ a　b\x85c\xa0d", "", "  ", "<|x <|endoftext|", "a\x00b \x00", "\x85",
             "x" * 45 + "abcdé" * 9]
    for letters, n in ((" abcdeinthoslé'!.,19-", 40), ("ainteros", 25), ("aA !-=*e", 25), ("日éüи кА'a1 \x85\x1c\u0301😀<|>ª²", 12)):
        texts += ["".join(pick.choices(letters, k=pick.randrange(n))) for _ in range(5000)]
    words = word_ids.WordVocabulary(PATH)
    for text, ids, expected in zip(texts, words.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, repr(text)
        assert word_ids.decode(ids, words.tokens) == library.decode(expected.ids, skip_special_tokens=False)


def test_border_check_equals_merging():
    """A border between two tokens stays if and only if merging their symbols gives these two tokens again."""
    words = word_ids.WordVocabulary(PATH)

    def symbols(token: int) -> list[int]:
        if words.born[token] < 0:
            return [token]
        return [symbol for part in words.parts[token].tolist() for symbol in symbols(part)]

    pick = random.Random(2)
    inner = [i for i in range(512, 3000) if not words.tokens[i].endswith(word_ids.END)
             and word_ids.merged(symbols(i), words.merges) == [i]]
    left, right = pick.choices(inner, k=3000), pick.choices(inner, k=3000)
    stays = words.stay_apart(np.array(left), np.array(right)).tolist()
    assert stays == [word_ids.merged(symbols(a) + symbols(b), words.merges) == [a, b] for a, b in zip(left, right)]
    assert 0 < sum(stays) < len(stays)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5, 6), (1, None, 5, 6), (2, "", 5, 6), (3, "Ab c", 5, 6)], "id int, text string, ids int, row int")
    rows = word_ids.encoded(docs)
    assert rows.columns == ["id", "row", "ids", "decoded"]
    found = rows.withColumn("again", word_ids.text_of(F.col("ids"))).collect()
    assert sorted((row.id, len(row.ids), row.decoded, row.again) for row in found) == [
        (1, 0, "", ""), (1, 0, "", ""), (2, 0, "", ""), (3, 8, "ab</w> c</w>", "ab</w> c</w>")]
    assert word_ids.encoded(docs.limit(0)).collect() == []


def test_encoded_documents(spark, sf001, library):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.encoded_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
