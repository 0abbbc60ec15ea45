"""Document quality by a vote of the most similar labelled documents.

Documents are described by how often they use each word and each word shape
(capitals, digits, punctuation). A latent-semantic projection, fitted to a
bounded sample of labelled documents, turns this into short vectors. The vectors
of that sample are broadcast; every document is compared with all of them, block
by block, and its nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm.frames import as_rows, with_results

#: Terms are hashed to so many word shapes and words.
SHAPES, WORDS = 1024, 1024
TERMS = SHAPES + WORDS + 1
#: Labelled documents used at most, dimensions of the vectors, neighbours that vote, documents in a block.
SAMPLE, DIMENSIONS, NEIGHBOURS, BLOCK = 4000, 48, 7, 256
#: Words whose terms are remembered, and the most characters that such a word has.
REMEMBERED, SHORT = 300_000, 64
RUN = re.compile(r"(.)\1+")


class _Terms(dict):
    """Term numbers of words: the shape's and the word's own."""

    def __missing__(self, word: str) -> int:
        shape = RUN.sub(r"\1", "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
                                       for c in word))
        code = xxh64_intdigest(shape) % SHAPES * WORDS + xxh64_intdigest(word.lower()) % WORDS
        if len(word) <= SHORT and len(self) < REMEMBERED:
            self[word] = code
        return code


_terms = _Terms()


def term_counts(text: str | None) -> np.ndarray:
    """Damped counts of the text's word shapes, words and immediately repeated words, relative to its length."""
    words = (text or "").split()
    codes = np.fromiter(map(_terms.__getitem__, words), np.int64, len(words))
    counts = np.concatenate([np.bincount(codes // WORDS, minlength=SHAPES), np.bincount(codes % WORDS, minlength=WORDS),
                             [np.count_nonzero(codes[1:] == codes[:-1])]])
    return np.sqrt(counts / max(1, len(words))).astype(np.float32)


class Model(NamedTuple):
    """Labelled documents as unit vectors, and the projection that makes such vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest neighbours, weighted by similarity.

        All neighbours that are as near as the last one vote too, so their order
        does not matter. A text without words is equally far from all of them.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        likeness = np.round(_unit(counts @ self.projection) @ self.vectors.T, 5)
        last = -np.partition(-likeness, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, min(NEIGHBOURS, len(self.labels)) - 1]
        weights = np.where(likeness >= last[:, None], np.maximum(likeness, 1e-6), 0).astype(np.float64)
        return (weights @ self.labels) / weights.sum(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, *, text: str = "text", label: str = "label", sample: int = SAMPLE) -> Model:
    """Fit the projection to ``labelled``, which must have at most ``sample`` rows; rows without a label are left out."""
    @F.pandas_udf("binary")  # as bytes, a row takes a few KB on the way to the driver and there
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: term_counts(x).tobytes())

    rows = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), counted(F.coalesce(text, F.lit(""))).alias("counts"))
    found = rows.limit(sample + 1).toPandas()
    if len(found) > sample:
        raise ValueError(f"fit to at most {sample} labelled documents")
    if found.empty:
        return Model(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    counts = np.frombuffer(b"".join(found["counts"]), np.float32).reshape(len(found), TERMS)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    _, directions = np.linalg.eigh((counts.T @ counts) * rarity[:, None] * rarity)
    projection = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return Model(projection, _unit(counts @ projection), found["label"].to_numpy())


def score(text: Column, model: Model) -> Column:
    """Score of each text from 0 to 1; higher means that label 1 is likelier. A null text counts as empty."""
    @F.pandas_udf("double")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [model.scores(np.stack([term_counts(x) for x in texts.iloc[at:at + BLOCK]]))
                      for at in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    return vote(F.coalesce(text, F.lit("")))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality",
                    sample: int = SAMPLE) -> DataFrame:
    """``text, label`` of at most ``sample`` labelled documents, chosen by the hash of their id."""
    chosen = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
              .orderBy(F.xxhash64(key), key, "label").limit(sample))
    return docs.join(F.broadcast(chosen), key).select("text", "label").limit(sample)


def with_scores(docs: DataFrame, model: Model, *, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on); input columns of these names are replaced."""
    rows = as_rows(docs).withColumn("score", score(F.col("row").getField(text), model))
    return with_results(rows.withColumn("predicted", (F.col("score") >= threshold).cast("int")), "score", "predicted")
