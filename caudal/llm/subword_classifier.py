"""Supervised subword embeddings for judging documents.

A document is the average of the learned vectors of its hashed words and of its hashed
stretches of three and four bytes; a softmax over that average gives the class. Training is
stochastic gradient descent in numpy over a bounded sample of labelled rows. As the softmax
of an average is linear in the vectors, a trained model folds into one weight for each hash
bucket: 1 MB, whatever the corpus, which scores all texts in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import col, scan_texts
from caudal.llm.textscan import Texts

BUCKET_BITS = 18
SAMPLE_ROWS = 3000
_REPEAT = 0


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every feature. A word equal to the one before it counts as
    a repeat, whatever the word."""
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends, of_word = texts.words()
    hashes = texts.hashes(starts, ends)
    words = (hashes >> shift).astype(np.int64)
    words[1:][(hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])] = _REPEAT
    of_byte = np.repeat(np.arange(len(texts)), texts.n_bytes)
    found, owner = [words], [of_word]
    data = texts.data.astype(np.uint32)
    for n in (3, 4):
        count = len(data) - n + 1
        if count <= 0:
            continue
        gram = np.full(count, n, np.uint32)
        for k in range(n):
            gram = gram * np.uint32(257) + data[k: k + count]
        gram = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1)
        same = of_byte[:count] == of_byte[n - 1:]
        found.append((gram >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)[same])
        owner.append(of_byte[:count][same])
    return np.concatenate(found), np.concatenate(owner)


@dataclass(frozen=True)
class SubwordModel:
    """Weight of each bucket and the bias, in log-odds of class 1."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        texts = Texts(column)
        bucket, owner = _features(texts)
        total = np.bincount(owner, self.weights[bucket], len(texts))
        mean = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def train(
    texts: pa.Array, labels: np.ndarray, dims: int = 8, epochs: int = 6, rate: float = 2.0, seed: int = 1
) -> SubwordModel:
    """Fit class 0 against class 1. With one class only, or no rows, the model gives the
    smoothed share of class 1."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << BUCKET_BITS, dims)).astype(np.float32)
    output = np.zeros((dims, 2), np.float32)
    bias = np.log([1 - prior, prior])
    if 0 < labels.sum() < len(labels):
        rows = []
        for i in range(len(texts)):
            bucket, n = np.unique(_features(Texts(texts[i: i + 1]))[0], return_counts=True)
            rows.append((bucket.astype(np.int32), (n / max(n.sum(), 1)).astype(np.float32)))
        output += rng.normal(0, 0.1, output.shape).astype(np.float32)
        for step in range(epochs * len(rows)):
            if step % len(rows) == 0:
                order = rng.permutation(len(rows))
            i = order[step % len(rows)]
            bucket, share = rows[i]
            pace = rate * (1 - step / (epochs * len(rows)))
            hidden = share @ vectors[bucket]
            odds = hidden @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error.astype(np.float32)
            output -= np.float32(pace) * np.outer(hidden, error).astype(np.float32)
            bias -= 0.1 * pace * error
            vectors[bucket] -= np.outer(np.float32(pace * len(bucket) ** 0.5) * share, back)
    folded = vectors @ (output[:, 1] - output[:, 0])
    return SubwordModel(folded.astype(np.float32), float(bias[1] - bias[0]))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, id: str = "doc_id", text: str = "text"
) -> tuple[pa.Array, np.ndarray]:
    """At most ``rows`` labelled documents, chosen by a hash of their id. Rows without a
    label of 0 or 1 are left out."""
    chosen = (
        labels.where(col(label).isin(0, 1)).select(col(id).alias("chosen"), col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("chosen"), "chosen", "label").limit(rows)
    )
    table = (
        docs.select(col(id).alias("id"), col(text).alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("chosen"))
        .select("id", "text", "label").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    )
    return table["text"].combine_chunks(), table["label"].to_numpy().astype(np.int64)


def score_documents(docs: DataFrame, model: SubwordModel, text: str = "text", score: str = "score") -> DataFrame:
    """Every row of ``docs`` with the probability of class 1 as ``score``. NULL and empty
    texts get the model's bias. A column named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scan_texts(docs, text, f"`{score}` double", lambda column: [pa.array(shared.value.score(column))])
