"""The byte-wise language model against a plain version, bit by bit, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caudal.llm import language_model as lm

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    "the cat sat on the mat and the dog sat on the cat", "El niño comió la piña  y\tel NIÑO durmió.", None, "", "  ",
    "the dog and the cat ran to the mat " * 12, "one", "zzzq " * 40, "the end\r\n", "a mat, a cat, a dog: " * 30,
]


def spelled(text):
    """Tokens of a text as the bytes that spell them."""
    words = [bytes(b + 32 if 65 <= b <= 90 else b for b in w.encode()) for w in WORDS.findall(text or "")]
    return [w + b" " for w in words] + [b"\0"]


def contexts(data, i):
    """Table slots for the byte at ``i``: the last one, two and three bytes, nearest lowest."""
    before = [data[i - k] if i >= k else 0 for k in (1, 2, 3)]
    for order in (1, 2, 3):
        context = sum(b << 8 * k for k, b in enumerate(before[:order]))
        yield order, (context * 0x9E3779B1 % (1 << 32)) >> 32 - lm.SLOT_BITS


def plain_scores(training, texts):
    words, after = Counter(), Counter()
    for text in training:
        tokens = spelled(text)
        words.update(tokens)
        data = b"".join(tokens)
        after.update((*c, data[i]) for i in range(len(data)) for c in contexts(data, i))

    def odds(order, slot, bits):
        """Log-odds that a 1 follows the first bits of a byte."""
        def mass(prefix):
            free = 8 - len(prefix)
            low = int(prefix, 2) << free
            return sum(after[order, slot, b] + 0.002 for b in range(low, low + (1 << free)))
        return math.log((mass(bits + "1") + 0.02) / (mass(bits + "0") + 0.02))

    for text in texts:
        tokens = spelled(text)
        data, bits_cost = b"".join(tokens), []
        weights = [[w] * 8 for w in lm.FIRST_WEIGHTS]
        for start in range(0, len(data), lm.BLOCK):
            change = np.zeros((4, 8))
            for i in range(start, min(start + lm.BLOCK, len(data))):
                bits, cost = f"{data[i]:08b}", 0.0
                for k in range(8):
                    sign = 1 if bits[k] == "1" else -1
                    inputs = [sign * odds(*c, bits[:k]) for c in contexts(data, i)] + [sign]
                    right = 1 / (1 + math.exp(-max(-8, min(8, sum(x * w[k] for x, w in zip(inputs, weights))))))
                    cost += math.log10(right)
                    change[:, k] += [(1 - right) * x for x in inputs]
                bits_cost.append(cost)
            weights = [[w + lm.RATE * c for w, c in zip(*row)] for row in zip(weights, change)]
        total, at, known = 0.0, 0, 0
        for place, token in enumerate(tokens):
            trust = (known + 9) / (place + 10)
            by_spelling = 10 ** sum(bits_cost[at: at + len(token)]) * (1 - trust + 1e-3)
            total += math.log10(by_spelling + trust * words[token] / max(words.total(), 1))
            at, known = at + len(token), known + (token in words)
        yield total


@pytest.mark.parametrize("cut", [8, 0])
def test_scores_equal_the_plain_version(spark, cut):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r["score"] for r in lm.score_texts(df, F.col("doc_id") < cut).collect()}
    wanted = list(plain_scores(TEXTS[:cut], TEXTS))
    assert [got[i] for i in range(len(TEXTS))] == pytest.approx(wanted, rel=2e-3, abs=2e-3)


@pytest.mark.parametrize("most", [1, 4, 9])
def test_words_beyond_the_frequent_ones_count_too(spark, monkeypatch, most):
    monkeypatch.setattr(lm, "HEAD_WORDS", most)
    texts = TEXTS + TEXTS[:2]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in lm.score_texts(df, F.col("doc_id") < 8).collect()}
    assert [got[i]["score"] for i in range(len(texts))] == pytest.approx(list(plain_scores(texts[:8], texts)), rel=2e-3, abs=2e-3)
    known = {token for text in texts[:8] for token in spelled(text)}
    assert [got[i].n_known for i in range(len(texts))] == [sum(t in known for t in spelled(text)) for text in texts]


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    model = lm.MixingModel(np.empty(0, np.uint64), np.empty(0, np.int64), [lm._tree(rng.integers(0, 9, (1 << lm.SLOT_BITS, 256))) for _ in range(3)])
    inputs = model.inputs((np.uint32(0x61626300) + np.arange(256)).astype(np.uint32))
    right = sum(x * w for x, w in zip(inputs, lm.FIRST_WEIGHTS))[:256]
    assert (1 / (1 + np.exp(-right))).prod(axis=1).sum() == pytest.approx(1, abs=1e-3)


def test_spelling_and_place_matter(spark):
    """A long unknown word costs more than a short one, and what a text has shown lasts to its end."""
    common = "the cat sat on the mat and the dog sat on the cat "
    texts = [common * 20, common + "xqzv", common + "xqzv" * 30, "qx " * 300, "qx " * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r["score"] for r in lm.score_texts(df, F.col("doc_id") == 0).collect()}
    short, long = score[1] - score[0] / 20, score[2] - score[0] / 20
    assert long < 10 * short < 0
    assert score[4] / 9000 > score[3] / 300  # the later words of the long text cost less than its first


def test_texts_do_not_depend_on_their_neighbours():
    column = pa.array([t or "" for t in TEXTS])
    model = lm.MixingModel(np.empty(0, np.uint64), np.empty(0, np.int64), [lm._tree(np.arange(256 << lm.SLOT_BITS).reshape(-1, 256) % 7) for _ in range(3)])
    together = model.spelling(lm.Tokens(column))
    alone = np.concatenate([model.spelling(lm.Tokens(column.slice(i, 1))) for i in range(len(TEXTS))])
    assert together == pytest.approx(alone)
