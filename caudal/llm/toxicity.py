"""Toxicity scores from class-conditional Kneser-Ney language models.

Toxic and ordinary documents each get a bigram model with absolute discounting. Both back off
to their class's word counts and from there to one shared distribution, the continuation
counts that a word has in both classes, so that an expression which neither class knows well
speaks for neither. A document's evidence is the difference of the two log-likelihoods, each divided by
the document's length; a logistic curve fitted on held-back sample rows turns evidence and
length into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caudal.llm.frames import scan_texts
from caudal.llm.textscan import Texts, mix, slices

SAMPLE_ROWS = 6000
DISCOUNT = 1.5
PAIR_DISCOUNT = 30
#: Log-likelihood ratio from which a word speaks for a class by itself.
CLEAR = 1.5


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word without case and punctuation, hash of it with the word before it,
    and the index of its text. The first word of a text follows an empty one."""
    texts = Texts(column, fold_case=True)
    starts, ends, owner = texts.words(punctuation=False)
    words = texts.hashes(starts, ends)
    before = np.zeros_like(words)
    before[1:] = np.where(owner[1:] == owner[:-1], words[:-1], np.uint64(0))
    return words, before, owner


def _all_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts, at = [], 0
    for part in slices(iter([pa.record_batch([column], ["text"])]), "text"):
        words, before, owner = _tokens(part.column(0))
        parts.append((words, before, owner + at))
        at += part.num_rows
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in the sorted ``table``; its length where the key is missing."""
    at = np.searchsorted(table, keys)
    known = np.append(table, np.uint64(0))[at] == keys
    return np.where(known & (at < len(table)), at, len(table))


@dataclass(frozen=True)
class ClassModels:
    """Both classes' models in one table for words and one for word pairs; the last entry of
    each serves what is missing. Axis 0 of the values is the class."""

    words: np.ndarray
    word_chance: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_chance: np.ndarray
    curve: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def evidence(self, words: np.ndarray, before: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """For each text, the log-likelihood ratio of its words divided by their number: of
        all words, and of what exceeds ``CLEAR``, with and without weight for long texts."""
        now, past = _find(self.words, words), _find(self.words, before)
        pair = _find(self.pairs, mix(before) + words)
        chance = self.pair_chance[:, pair] + self.backoff[:, past] * self.word_chance[:, now]
        ratio = np.log(chance[1]) - np.log(chance[0])
        count = np.maximum(np.bincount(owner, minlength=n), 1)
        mean = np.bincount(owner, ratio, n) / count
        clear = np.bincount(owner, np.maximum(ratio - CLEAR, 0), n) / count
        return np.stack([np.ones(n), mean, 100 * clear, np.sqrt(count) * clear], axis=1)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ np.array(self.curve), -30, 30)))

    def score(self, column: pa.Array) -> np.ndarray:
        return self.probability(self.evidence(*_tokens(column), len(column)))


def _models(words: np.ndarray, before: np.ndarray, toxic: np.ndarray) -> ClassModels:
    """Count all words of both classes; ``toxic`` tells each word's class. For the shared
    distribution the larger class is scaled down to the smaller one's size, so that it does
    not decide alone which words both have."""
    pair = mix(before) + words
    triple = mix(np.concatenate([[np.uint64(0)], pair[:-1]])) + words
    known, at = np.unique(words, return_inverse=True)
    pairs, first, pair_at = np.unique(pair, return_index=True, return_inverse=True)
    past, size = _find(known, before[first]), len(known) + 1
    pair_counts, word_counts = [], []
    for label in (False, True):
        own = np.flatnonzero(toxic == label)
        own = own[np.unique(triple[own], return_index=True)[1]]
        pair_counts.append(np.bincount(pair_at[own], minlength=len(pairs)))
        word_counts.append(np.bincount(at[first], pair_counts[-1] > 0, size))
    sums = [max(count.sum(), 1) for count in word_counts]
    shared = np.minimum(*[count * (min(sums) / total) for count, total in zip(word_counts, sums)]) + DISCOUNT
    shared /= shared.sum()
    chance, backoff, pair_chance = [], [], []
    for pair_count, count in zip(pair_counts, word_counts):
        cut = np.minimum(count, DISCOUNT)
        chance.append((count - cut + max(cut.sum(), 1) * shared) / max(count.sum(), 1))
        context = np.bincount(past, pair_count, size)
        cut = np.minimum(pair_count, PAIR_DISCOUNT)
        backoff.append(np.where(context > 0, np.bincount(past, cut, size) / np.maximum(context, 1), 1.0))
        pair_chance.append(np.append((pair_count - cut) / np.maximum(context[past], 1), 0))
    return ClassModels(known, np.array(chance), np.array(backoff), pairs, np.array(pair_chance))


def train(column: pa.Array, toxic: np.ndarray, folds: int = 4) -> ClassModels:
    """Fit the models on all labelled texts, and the curve on the evidence that each fold gets
    from the others. With one class only, every text gets that class's smoothed share."""
    toxic = np.asarray(toxic, bool)
    words, before, owner = _all_tokens(column)
    models = _models(words, before, toxic[owner])
    prior = np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
    if toxic.all() or not toxic.any():
        return ClassModels(**{**models.__dict__, "curve": (float(prior), 0.0, 0.0, 0.0)})
    x, fold = np.zeros((len(toxic), 4)), np.arange(len(toxic)) % folds
    for k in range(folds):
        own = fold[owner] == k
        part = _models(words[~own], before[~own], toxic[owner[~own]])
        x[fold == k] = part.evidence(words[own], before[own], owner[own], len(toxic))[fold == k]
    curve = np.array([prior, 0.0, 0.0, 0.0])
    for _ in range(50):  # Newton steps with a light ridge
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - toxic) + 1e-2 * curve
        curve = curve - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-2 * np.eye(4), slope)
    return ClassModels(**{**models.__dict__, "curve": tuple(map(float, curve))})


def score_toxicity(docs: DataFrame, models: ClassModels, text: str = "text", score: str = "score") -> DataFrame:
    """Every row of ``docs`` with the probability of toxicity as ``score``. NULL and empty
    texts get the curve's start. A column named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return scan_texts(docs, text, f"`{score}` double", lambda column: [pa.array(shared.value.score(column))])
