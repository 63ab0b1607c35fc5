"""Log-probabilities of texts from online logistic mixing of byte contexts.

A text is coded as its words without ASCII case, a space after each, and one closing byte. Each
byte is eight binary decisions. Every decision is predicted from the one, two and three bytes
before it: the contexts are hashed into tables that hold how the whole training corpus went
on. A logistic mixer adds the predictions with weights gated by the place of the bit, and
corrects the weights from block to block, so a model follows a text's language and style from
its first byte to its last. A word costs what its bytes cost, or less if training knows it:
its spelling is averaged with its frequency, weighted by the share of known words in the text
so far.

Word counts grow with the corpus. Only the most frequent words travel to all tasks, up to a
fixed number; the counts of all others are joined to the texts that use them before these are
scored, so every word counts as it occurs in training. The context tables have a fixed size,
whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import col, one, settled
from caudal.llm.textscan import Texts, slices

ORDERS = 3
SLOT_BITS = 15
BLOCK = 64
RATE = 0.004
FIRST_WEIGHTS = (0.15, 0.3, 0.65, 0.0)
HEAD_WORDS = 1 << 18
SLICE_BYTES = 1 << 20
_SPREAD = 0x9E3779B1
_END = np.uint64(1)
_MERGE_KEYS = 1 << 22
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Tokens:
    """The tokens of a slice of texts: ``words`` (hashes), ``owner`` (index of the text), and
    ``data``, the bytes that spell them, token ``i`` from ``starts[i]`` on."""

    def __init__(self, column: pa.Array):
        texts = Texts(column, fold_case=True)
        begin, end, owner = texts.words()
        self.size = len(texts)
        close = np.searchsorted(owner, np.arange(self.size), side="right")
        self.words = np.insert(texts.hashes(begin, end), close, _END)
        self.owner = np.insert(owner, close, np.arange(self.size))
        ends = np.cumsum(np.insert(end - begin, close, 0) + 1)
        self.starts = np.concatenate([[0], ends[:-1]])
        edge = np.zeros(len(texts.data) + 1, np.int8)
        edge[begin] += 1
        edge[end] -= 1
        inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
        spelled = np.ones(int(ends[-1]) if len(ends) else 0, bool)
        spelled[ends - 1] = False
        self.data = np.full(len(spelled), 32, np.uint8)
        self.data[spelled] = _FOLD[texts.data[inside]]
        self.first = self.starts[np.searchsorted(self.owner, np.arange(self.size))] if self.size else self.starts[:0]
        self.data[np.concatenate([self.first[1:], [len(self.data)]]) - 1] = 0

    def grams(self) -> np.ndarray:
        """Every byte with the three before it, the nearest lowest but one; zeros stand before a text."""
        out = self.data.astype(np.uint32)
        for k in range(1, ORDERS + 1):
            before = np.zeros(len(self.data), np.uint32)
            before[k:] = self.data[:-k]
            for early in range(k):
                at = self.first + early
                before[at[at < len(before)]] = 0
            out |= before << np.uint32(8 * k)
        return out


def _slots(contexts: np.ndarray) -> np.ndarray:
    """Place of each context in its table."""
    return (contexts * np.uint32(_SPREAD)) >> np.uint32(32 - SLOT_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's words (``kind`` 0) and of its runs of four bytes (``kind`` 1)."""
    waiting: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]

    def rows(kind: int) -> pa.RecordBatch:
        keys, n = (np.concatenate(x) for x in zip(*waiting[kind]))
        known, at = np.unique(keys, return_inverse=True)
        waiting[kind] = []
        columns = [np.full(len(known), kind, np.int32), known.astype(np.int64), np.bincount(at, n, len(known)).astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "token", "n"])

    for part in slices(batches, "text", SLICE_BYTES):
        tokens = Tokens(part.column("text"))
        for kind, keys in enumerate((tokens.words, tokens.grams())):
            waiting[kind].append(np.unique(keys, return_counts=True))
            if sum(len(keys) for keys, _ in waiting[kind]) > _MERGE_KEYS:
                yield rows(kind)
    for kind in (0, 1):
        if waiting[kind]:
            yield rows(kind)


def _context_counts(grams: DataFrame) -> DataFrame:
    """``at`` and ``n``: how often each byte follows the contexts of each table slot. There
    are at most ``ORDERS`` tables of ``2 ** SLOT_BITS`` slots of 256 bytes."""
    byte = F.col("token").bitwiseAND(255)
    places = []
    for order in range(1, ORDERS + 1):
        context = F.shiftright("token", 8).bitwiseAND((1 << 8 * order) - 1)
        # The low 32 bits of the product, taken in two parts to stay within 64 bits.
        low = (context.bitwiseAND(0xFFFF) * _SPREAD + F.shiftleft((F.shiftright(context, 16) * _SPREAD).bitwiseAND(0xFFFF), 16)).bitwiseAND(0xFFFFFFFF)
        places.append(((order - 1) << SLOT_BITS + 8) + F.shiftright(low, 32 - SLOT_BITS) * 256 + byte)
    return grams.select(F.explode(F.array(*places)).alias("at"), "n").groupBy("at").agg(F.sum("n").alias("n"))


def _tree(leaves: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 at each node of the tree of bytes, from counts of its leaves. Slots
    that were rarely seen give odds near even."""
    mass = leaves.astype(np.float32) + np.float32(0.002)
    odds = np.zeros(leaves.shape, np.float16)
    for depth in range(7, -1, -1):
        left, right = mass[:, ::2], mass[:, 1::2]
        odds[:, 1 << depth: 2 << depth] = np.log((right + 0.02) / (left + 0.02))
        mass = left + right
    return odds


def _counts_of(words: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each word, 0 if it is not in ``known``, which is in order."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, counts[at], 0)


def _with_rare_words(texts: DataFrame, rare: DataFrame, model: Broadcast) -> DataFrame:
    """``texts`` with the words of ``rare`` that each text uses, and their counts. Equal texts
    are told by their digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("digest"), model.value.others(part.column("text"))], ["digest", "others"])

    keyed = texts.withColumn("digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    used = (
        keyed.select("digest", "text").mapInArrow(run, "digest binary, others array<long>")
        .select(F.col("digest").alias("of"), F.explode("others").alias("token")).join(rare, "token")
        .groupBy("of").agg(F.collect_set(F.struct("token", "n")).alias("e"))
        .select("of", F.col("e.token").alias("rare"), F.col("e.n").alias("rare_counts"))
    )
    return keyed.join(used, F.col("digest") == F.col("of"), "left").select("id", "text", "rare", "rare_counts")


@dataclass(frozen=True)
class MixingModel:
    """What the training corpus gives to every task: frequent words in order of their hashes,
    their counts, the odds of each context table, and the number of all tokens."""

    head: np.ndarray
    head_counts: np.ndarray
    odds: list[np.ndarray]
    total: int = 0

    def inputs(self, grams: np.ndarray) -> list[np.ndarray]:
        """Predictions of the eight bits of each gram's last byte, positive if they are right,
        for each context, and last for none. A row of zeros stands at the end."""
        step = np.arange(8)
        byte = (grams & np.uint32(255)).astype(np.int64)[:, None]
        node, sign = (byte + 256) >> (8 - step), ((byte >> (7 - step)) & 1) * 2 - 1
        out = np.zeros((ORDERS + 1, len(grams) + 1, 8), np.float32)
        for order, odds in enumerate(self.odds, 1):
            context = (grams >> np.uint32(8)) & np.uint32((1 << 8 * order) - 1)
            out[order - 1, :-1] = odds[_slots(context)[:, None], node] * sign
        out[ORDERS, :-1] = sign
        return list(out)

    def spelling(self, tokens: Tokens) -> np.ndarray:
        """log10 of the probability of each byte. All texts of the slice are read side by side,
        block by block; a text's weights stay with it to its end."""
        known, at = np.unique(tokens.grams(), return_inverse=True)
        inputs = self.inputs(known)
        length = np.diff(np.append(tokens.first, len(tokens.data)))
        order = np.argsort(-length, kind="stable")
        first, length = tokens.first[order], length[order]
        # A block of rows without predictions lets the last block of a text run over its end.
        at = np.append(at, np.full(BLOCK, len(known)))
        weights = [np.full((len(order), 1, 8), w, np.float32) for w in FIRST_WEIGHTS]
        out, step = np.zeros(len(at)), np.arange(BLOCK)
        for start in range(0, int(length[0]) if len(length) else 0, BLOCK):
            n = int(np.searchsorted(-length, -start))
            place = first[:n, None] + start + step
            beyond = start + step >= length[:n, None]
            place[beyond] = len(tokens.data)
            rows = at[place]
            seen = [x.take(rows, axis=0) for x in inputs]
            right = seen[0] * weights[0][:n]
            missed = np.empty_like(right)
            for x, w in zip(seen[1:], weights[1:]):
                right += np.multiply(x, w[:n], out=missed)
            np.exp(np.clip(right, -8, 8, out=right), out=right)
            np.reciprocal(np.add(right, 1, out=missed), out=missed)
            right *= missed
            half = right[..., :4] * right[..., 4:]
            half = half[..., :2] * half[..., 2:]
            out[place] = np.log10(half[..., 0] * half[..., 1])
            for x, w in zip(seen, weights):
                w[:n, 0] += np.float32(RATE) * np.einsum("lbd,lbd->ld", missed, x)
        return out[: len(tokens.data)]

    def others(self, column: pa.Array) -> pa.Array:
        """The words of each text that are not among the frequent ones, each once."""
        texts = Texts(column, fold_case=True)
        begin, end, owner = texts.words()
        words = texts.hashes(begin, end)
        rare = _counts_of(words, self.head, self.head_counts) == 0
        words, owner = words[rare], owner[rare]
        order = np.lexsort((words, owner))
        words, owner = words[order], owner[order]
        first = np.ones(len(words), bool)
        first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words[first].astype(np.int64)))

    def score(self, part: pa.RecordBatch) -> list[pa.Array]:
        """Per text: tokens, log10 probability, the sum of log10(count + 1) and the number of
        known tokens. ``rare`` and ``rare_counts`` hold the known words beyond the frequent ones."""
        tokens = Tokens(part.column("text"))
        size, words, owner = tokens.size, tokens.words, tokens.owner
        rare, first = np.unique(part.column("rare").flatten().to_numpy().astype(np.uint64), return_index=True)
        rare_counts = part.column("rare_counts").flatten().to_numpy()[first]
        counts = _counts_of(words, self.head, self.head_counts) + _counts_of(words, rare, rare_counts)
        known = counts > 0
        spelled = np.add.reduceat(self.spelling(tokens), tokens.starts) if size else np.zeros(0)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        before = np.cumsum(known) - known
        trust = (before - before[np.arange(len(owner)) - place] + 9) / (place + 10)
        share = np.log10(np.maximum(counts / max(self.total, 1), 1e-300) * trust)
        both = np.logaddexp(share * np.log(10), (spelled + np.log10(1 - trust + 1e-3)) * np.log(10)) / np.log(10)
        return [
            pa.array(np.bincount(owner, minlength=size), pa.int64()),
            pa.array(np.bincount(owner, both, size)),
            pa.array(np.bincount(owner, np.log10(counts + 1), size)),
            pa.array(np.bincount(owner, known, size).astype(np.int64)),
        ]


def score_texts(docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``, its id and the log10 probability of its text.

    The model learns from the rows for which ``training`` holds. Tokens are words without
    ASCII case plus one end; NULL texts are empty. Columns: ``n_tokens``; ``n_known``, the
    tokens that occur in training; ``train_tokens``, all training tokens; ``base_score``, the
    log10 probability by word counts alone with one added to each; ``score``, that of the
    mixing model, in which an unknown word costs what its spelling does. Without training rows
    every token is unknown. Equal rows each get their score.
    """
    light = docs.select(col(id).alias("id"), col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counted, _ = settled(
        light.where("training").select("text").mapInArrow(_count, "kind int, token long, n long")
        .groupBy("kind", "token").agg(F.sum("n").alias("n"))
    )
    words = counted.where("kind = 0")
    total = one(words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")))
    table = _context_counts(counted.where("kind = 1")).toArrow()
    leaves = np.zeros((ORDERS << SLOT_BITS, 256), np.float32)
    leaves.reshape(-1)[table["at"].to_numpy()] = table["n"].to_numpy()
    odds = [_tree(of_order) for of_order in np.split(leaves, ORDERS)]
    del leaves

    # The count from which words are frequent: the lowest that keeps them few enough.
    least, kept = 1 << 62, 0
    for row in words.groupBy(F.log2("n").cast("int").alias("power")).count().orderBy(F.desc("power")).collect():
        kept += row["count"]
        if kept > HEAD_WORDS:
            break
        least = 1 << row["power"]
    frequent = (F.col("n") >= least) | (F.col("token") == int(_END))
    head = words.where(frequent).select("token", "n").toArrow()
    tokens = head["token"].to_numpy().astype(np.uint64)
    order = np.argsort(tokens)
    model = docs.sparkSession.sparkContext.broadcast(
        MixingModel(tokens[order], head["n"].to_numpy()[order], odds, total["tokens"])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("id"), *model.value.score(part)], ["id", "n_tokens", "score", "logs", "n_known"])

    texts = light.select("id", "text")
    if len(tokens) < total["words"]:
        texts = _with_rare_words(texts, words.where(~frequent).select("token", "n"), model)
    else:
        none = F.lit(None).cast("array<long>")
        texts = texts.select("id", "text", none.alias("rare"), none.alias("rare_counts"))
    kind = docs.schema[id].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_tokens long, score double, logs double, n_known long").select(
        F.col("id").alias(id), "n_tokens", "n_known", F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total["tokens"] + total["words"] + 1))).alias("base_score"),
        "score",
    )
