"""Search for benchmark passages in a corpus by q-gram counting and banded alignment.

Passages are compared by their letters and digits only, without case. If a passage of m
characters stands in a text with at most k edits, then at least m - q + 1 - kq of its q-grams
do too, and on nearby diagonals (place in the text minus place in the passage). So each text's
q-grams are looked up in an index of the benchmark, counted in overlapping bands of diagonals,
and only bands that reach the bound are aligned. Nothing but the matches leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.llm.frames import col, one
from caudal.llm.textscan import Texts, slices

Q = 8
EDIT_RATE = 0.1
EXACT_LETTERS = 24
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22

_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _folded(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in lower case, as far as A to Z and the accented letters of Latin-1 go."""
    upper = (data >= 0x41) & (data <= 0x5A)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + upper.astype(np.uint8) * np.uint8(32)


def _grams(letters: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    if len(letters) < Q:
        return np.empty(0, np.uint64)
    two = letters[:-1].astype(np.uint16) | letters[1:].astype(np.uint16) << 8
    four = two[:-2].astype(np.uint32) | two[2:].astype(np.uint32) << 16
    return four[:-4].astype(np.uint64) | four[4:].astype(np.uint64) << np.uint64(32)


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of a block of passages, each with its passage and its place there."""

    ids: list
    letters: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @staticmethod
    def build(ids: list, column: pa.Array, edit_rate: float) -> PassageIndex:
        texts = Texts(column)
        kept = _LETTER[texts.data]
        offsets = np.concatenate([[0], np.cumsum(kept)])[texts.offsets]
        letters = _folded(texts.data[kept])
        size = np.diff(offsets)
        edits = np.minimum((size * edit_rate).astype(np.int64), np.maximum(size - Q, 0) // Q)
        edits[size < EXACT_LETTERS] = 0
        grams = _grams(letters)
        item = np.searchsorted(offsets, np.arange(len(grams)), side="right") - 1
        whole = np.flatnonzero(np.arange(len(grams)) + Q <= offsets[item + 1])
        order = whole[np.argsort(grams[whole], kind="stable")]
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[_slot(grams[order])] = True
        return PassageIndex(ids, letters, offsets, edits, grams[order], item[order], order - offsets[item[order]], seen)


def _align(items: list[np.ndarray], regions: list[np.ndarray], widths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each item into a stretch of its region, within a band of
    diagonals, and the end of that stretch."""
    rows, width = max(map(len, items)), max(widths) + 1
    item = np.zeros((len(items), rows), np.int16)
    text = np.full((len(items), rows + width), -1, np.int16)
    for i, (a, b) in enumerate(zip(items, regions)):
        item[i, : len(a)], text[i, : len(b)] = a, b[: rows + width]
    step = np.arange(width, dtype=np.int32)
    cost = np.zeros((len(items), width), np.int32)
    size = np.array([len(a) for a in items])
    for i in range(rows):
        new = cost + (text[:, i: i + width] != item[:, i: i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        new = np.minimum.accumulate(new - step, axis=1) + step
        cost = np.where((i < size)[:, None], new, cost)
    best = cost.argmin(axis=1)
    return cost[np.arange(len(items)), best], size + best


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys``, and how often each of them occurs in all."""
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return keys, n[at]


def _matches(index: PassageIndex, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """(text, passage, first byte, end byte, edits) of every passage found."""
    texts = Texts(column)
    at = np.flatnonzero(_LETTER[texts.data])
    letters = _folded(texts.data[at])
    grams = _grams(letters)
    hits = np.flatnonzero(index.seen[_slot(grams)])
    low, high = np.searchsorted(index.grams, grams[hits]), np.searchsorted(index.grams, grams[hits], side="right")
    times = high - low
    hits, low = np.repeat(hits, times), np.repeat(low, times)
    entry = low + np.arange(len(low)) - np.repeat(np.cumsum(times) - times, times)
    if not len(hits):
        return []
    item, owner = index.item[entry], np.searchsorted(texts.offsets, at[hits], side="right") - 1
    need = np.maximum(np.diff(index.offsets) - Q + 1 - index.edits * Q, 1)
    # A text with too few q-grams of a passage altogether has too few in every band.
    pair, shared = _counted(owner * len(index.ids) + item)
    keep = np.flatnonzero(shared >= need[item])
    half = index.edits[item[keep]] + 1
    band = (hits[keep] - index.place[entry[keep]] + len(index.letters)) // half
    bands = len(letters) + len(index.letters) + 2
    key, shared = np.unique(np.concatenate([pair[keep] * bands + band + 1, pair[keep] * bands + band]), return_counts=True)
    pair, band = np.divmod(key, bands)
    owner, item = np.divmod(pair, len(index.ids))
    band -= 1
    size = np.diff(index.offsets)[item]
    keep = np.flatnonzero(shared >= need[item])
    if not len(keep):
        return []
    bounds = np.searchsorted(at, texts.offsets)
    found = []
    for part in np.array_split(keep, -(-len(keep) // 256)):
        items, regions, widths, starts = [], [], [], []
        for c in part:
            half = int(index.edits[item[c]]) + 1
            first = int(band[c]) * half - len(index.letters)
            own, end = int(bounds[owner[c]]), int(bounds[owner[c] + 1])
            region = letters[max(first, own): min(first + 2 * half + int(size[c]), end)].astype(np.int16)
            items.append(index.letters[index.offsets[item[c]]: index.offsets[item[c] + 1]])
            regions.append(np.concatenate([np.full(max(own - first, 0), -1, np.int16), region]))
            widths.append(2 * half)
            starts.append(first)
        edits, ends = _align(items, regions, widths)
        good = np.flatnonzero(edits <= index.edits[item[part]])
        if not len(good):
            continue
        back = [regions[i][: ends[i]][::-1] for i in good]
        _, lengths = _align([items[i][::-1] for i in good], back, [widths[i] for i in good])
        for i, length in zip(good.tolist(), lengths.tolist()):
            end = starts[i] + int(ends[i])
            first = max(end - length, int(bounds[owner[part[i]]]))
            found.append((int(owner[part[i]]), int(item[part[i]]), int(at[first]), int(at[end - 1]) + 1, int(edits[i])))
    best, last = [], (-1, -1, -1)
    for match in sorted(found, key=lambda m: (m[0], m[1], m[2], m[4])):
        if match[:2] != last[:2] or match[2] >= last[2]:
            best.append(match)
            last = (*match[:2], match[3])
        elif match[4] < best[-1][4]:
            best[-1] = match
    return [(a, b, c - int(texts.offsets[a]), d - int(texts.offsets[a]), e) for a, b, c, d, e in best]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_rate: float = EDIT_RATE,
) -> DataFrame:
    """One row for each place of ``docs`` where a benchmark passage stands with at most
    ``edit_rate`` edits a character: both ids, the place as UTF-8 bytes ``first_byte`` to
    ``end_byte`` (exclusive), ``edits`` and the ``passage`` as the document has it.

    Passages with fewer than 24 letters and digits must match without edits. Those with fewer
    than 8 are single words or numbers, which prove nothing, and match nothing.
    NULL and empty texts match nothing. Repeated rows are all reported. The benchmark is
    searched in blocks of 8 MB, whatever its size; each block is one broadcast and one scan
    of the documents.
    """
    items = benchmark.select(col(item_id).alias("item"), col(item_text).alias("text")).where("text IS NOT NULL")
    size = one(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")))["n"]
    blocks = size // BLOCK_BYTES + 1
    schema = T.StructType([
        T.StructField("doc_key", docs.schema[id].dataType), T.StructField("item_key", benchmark.schema[item_id].dataType),
        *T.StructType.fromDDL("first_byte long, end_byte long, edits int, passage string").fields,
    ])
    spark, result = docs.sparkSession, None
    light = docs.select(col(id).alias("id"), col(text).alias("text"))
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            PassageIndex.build(table["item"].to_pylist(), table["text"].combine_chunks(), edit_rate)
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                found = _matches(shared.value, part.column("text"))
                if found:
                    rows = [m[0] for m in found]
                    passages = [part.column("text")[m[0]].as_py().encode()[m[2]: m[3]].decode(errors="ignore") for m in found]
                    yield pa.RecordBatch.from_arrays([
                        part.column("id").take(pa.array(rows)),
                        pa.array([shared.value.ids[m[1]] for m in found], table.schema.field("item").type),
                        pa.array([m[2] for m in found], pa.int64()), pa.array([m[3] for m in found], pa.int64()),
                        pa.array([m[4] for m in found], pa.int32()), pa.array(passages, pa.string()),
                    ], schema.names)

        part = light.mapInArrow(search, schema)
        result = part if result is None else result.union(part)
    return result.withColumnsRenamed({"doc_key": id, "item_key": item_id})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", edit_rate: float = EDIT_RATE
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, unchanged; see
    ``find_passages`` for what counts. Filters in place: the texts are not shuffled."""
    items = benchmark.select(col(item_text).alias("text")).where("text IS NOT NULL")
    size = one(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")))["n"]
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = PassageIndex.build([None] * table.num_rows, table["text"].combine_chunks(), edit_rate)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text):
                keep = np.ones(part.num_rows, bool)
                keep[[m[0] for m in _matches(shared.value, part.column(text))]] = False
                yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
