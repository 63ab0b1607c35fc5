"""Exact removal of long byte strings that a corpus holds more than once.

The corpus is parsed at triggers: places where the rolling hash of the next ``GRAM`` bytes is
the least of a whole window's hashes. A trigger depends on the bytes around it alone, so equal
strings of ``length`` bytes are parsed at equal places, wherever they stand, and each of them
holds a trigger. That leaves three steps in place of sorting every suffix of the corpus:

1. The dictionary of trigger strings is counted. A string around a trigger that occurs once
   cannot repeat, which settles nearly all of an ordinary corpus.
2. Around each repeated trigger, the phrase that all strings through it can reach is taken.
   Equal phrases repeat as a whole. The others are brought into order at each distance from
   the trigger, by the hash of the ``length`` bytes from there, and equal neighbours found.
3. The covered stretches return to their texts and are cut out.

Texts that are equal as a whole are parsed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import col, scan_rows, scan_texts, settled, small, without
from caudal.llm.textscan import Texts, mix, slices

GRAM = 64
GROUP_PHRASES = 16384
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values."""
    best, n = (np.minimum if least else np.maximum), len(values)
    padded = np.full(-(-n // width) * width, values[-1], values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = best.accumulate(blocks, axis=1).ravel()
    backward = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(backward[: n - width + 1], forward[width - 1: n])


def _triggers(column: pa.Array, length: int) -> list[pa.Array]:
    """Hash and place of every trigger of each text."""
    texts = Texts(column)
    n, reach = len(texts.data), length - GRAM + 1
    places, hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
    if n >= length:
        starts = np.arange(n - GRAM + 1)
        grams = texts.hashes(starts, starts + GRAM)
        least = _sliding(grams, reach, True)
        inside = np.zeros(len(least), bool)
        for a, b in zip(texts.offsets[:-1], texts.offsets[1:]):
            inside[a: max(b - length + 1, a)] = True
        # A trigger is the least of some window inside one text.
        edge = np.zeros(reach - 1, np.uint64)
        highest = _sliding(np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), reach, False)
        places = np.flatnonzero(grams == highest)
        hashes = grams[places]
    bounds = np.searchsorted(places, texts.offsets)
    offsets = pa.array(bounds, pa.int32())
    places = places - np.repeat(texts.offsets[:-1], np.diff(bounds))
    return [
        pa.ListArray.from_arrays(offsets, pa.array(hashes.astype(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(places, pa.int64())),
    ]


def _phrases(part: pa.RecordBatch, text: str, length: int) -> pa.RecordBatch:
    """The phrase around each repeated trigger of each text, equal ones of a slice together."""
    found: dict[tuple[int, int, bytes], list[tuple[int, int]]] = {}
    for value, key, marks in zip(*(part.column(c).to_pylist() for c in (text, "text_key", "marks"))):
        data = value.encode()
        for mark in marks:
            place = mark["place"]
            left = min(place, length - GRAM)
            phrase = data[place - left: place + length]
            found.setdefault((mark["gram"], left, phrase), []).append((key, place))
    kind = pa.list_(pa.struct([("text_key", pa.int64()), ("place", pa.int64())]))
    members = [[{"text_key": k, "place": p} for k, p in m] for m in found.values()]
    return pa.RecordBatch.from_arrays([
        pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.int32()),
        pa.array([k[2] for k in found], pa.binary()), pa.array(members, kind),
    ], ["gram", "left", "phrase", "members"])


def _covered(group: pa.Table, length: int) -> pa.Table:
    """The stretch around each trigger that strings of ``length`` bytes found elsewhere cover."""
    group = group.combine_chunks()
    left, grams = group["left"].to_numpy().astype(np.int64), group["gram"].to_numpy().astype(np.uint64)
    phrases = group["phrase"].to_pylist()
    before, width = length - GRAM, 2 * length - GRAM
    size = np.array([len(p) for p in phrases])
    data = np.zeros((len(phrases), width), np.uint8)
    for i, (phrase, a) in enumerate(zip(phrases, left)):
        data[i, before - a: before - a + len(phrase)] = np.frombuffer(phrase, np.uint8)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(width - 1, _BASE)]), dtype=np.uint64)
    inverse = pow(int(_BASE), -1, 1 << 64)
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(width - 1, np.uint64(inverse))]), dtype=np.uint64)
    sums = np.zeros((len(phrases), width + 1), np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * power, axis=1, out=sums[:, 1:])

    members = group["members"].to_pylist()
    whole = mix(sums[:, -1] ^ mix(grams + np.uint64(1))) + mix((left << 20 | size).astype(np.uint64))
    known, first, kind = np.unique(whole, return_index=True, return_inverse=True)
    times = np.bincount(kind, [len(m) for m in members])
    farthest, nearest = np.full(len(known), -1), np.full(len(known), length)
    for distance in range(before + 1):
        start = before - distance
        fits = np.flatnonzero((left[first] >= distance) & (size[first] - left[first] >= length - distance))
        rows = first[fits]
        string = mix((sums[rows, start + length] - sums[rows, start]) * back[start] + mix(grams[rows]))
        _, at, n = np.unique(string, return_inverse=True, return_counts=True)
        again = fits[(n[at] > 1) | (times[fits] > 1)]
        farthest[again] = np.maximum(farthest[again], distance)
        nearest[again] = np.minimum(nearest[again], distance)
    rows = [
        (m["text_key"], m["place"] - farthest[k], m["place"] + length - nearest[k])
        for k, ms in zip(kind.tolist(), members) if farthest[k] >= 0 for m in ms
    ]
    keys, starts, ends = zip(*rows) if rows else ((), (), ())
    return pa.table({"text_key": pa.array(keys, pa.int64()), "first": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())})


def _cut(part: pa.RecordBatch, text: str, length: int) -> list[pa.Array]:
    """The texts without the covered stretches."""
    out = []
    for value, copies, spans in zip(*(part.column(c).to_pylist() for c in (text, "copies", "spans"))):
        data = np.frombuffer((value or "").encode(), np.uint8)
        gone = np.full(len(data) + 1, (copies or 1) > 1 and len(data) >= length)
        gone[-1] = False
        for span in spans or ():
            gone[span["first"]: span["end"]] = True
        runs = int((gone[1:] < gone[:-1]).sum())
        kept = data[~gone[:-1]].tobytes()
        out.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    columns = list(zip(*out))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return [pa.array(c, k) for c, k in zip(columns, kinds)]


def cut_repeats(docs: DataFrame, length: int = 200, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans``, the ``kept_sha256``
    of the bytes that are left, and these as ``kept_bytes``.

    A byte is removed when a string of ``length`` bytes that covers it also starts somewhere
    else in the corpus, the same text included. Strings lie within one text, may overlap, and
    are judged on the input. NULL and short texts lose nothing; a NULL counts as empty.
    ``kept_bytes`` may end inside a character. ``length`` is at least 80. Columns with the
    names of the added ones are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"]
    docs = without(docs, [*added, "text_key", "copies", "marks", "spans"])
    text_key = F.xxhash64(col(text))
    copied, n_copied = settled(
        docs.where(F.octet_length(col(text)) >= length).groupBy(text_key.alias("copied_key"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(col(id)).alias("least_id")).where("copies > 1")
    )
    # One text of several equal ones keeps their key. The others, which go as a whole, get keys
    # of their own and so spread over the tasks.
    first = F.col("copied_key").isNull() | col(id).eqNullSafe(F.col("least_id"))
    keyed = docs.join(small(copied, n_copied), text_key == F.col("copied_key"), "left").select(
        *[col(c) for c in docs.columns], "copies",
        F.when(first, text_key).otherwise(F.xxhash64("copied_key", col(id))).alias("text_key"), first.alias("first"),
    )
    single = keyed.where("first").where(F.octet_length(col(text)) >= length).select(col(text).alias("text"), "text_key")
    parsed, _ = settled(
        scan_texts(single, "text", "grams array<long>, places array<long>", lambda c: _triggers(c, length)).drop("text")
    )
    triggers = parsed.select("text_key", F.explode(F.arrays_zip("grams", "places")).alias("t"))
    triggers = triggers.select("text_key", F.col("t.grams").alias("gram"), F.col("t.places").alias("place"))
    repeated, n_repeated = settled(triggers.groupBy("gram").count().where("count > 1").select("gram"))
    marked = triggers.join(small(repeated, n_repeated), "gram").groupBy(F.col("text_key").alias("marked_key"))
    marked, _ = settled(marked.agg(F.collect_set(F.struct("gram", "place")).alias("marks"), F.count(F.lit(1)).alias("n")))
    groups = marked.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"] // GROUP_PHRASES + 1

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield _phrases(part, text, length)

    # Both joins take all columns of ``dealt``, so that Spark shuffles the texts once for both.
    dealt = keyed.drop("first").repartition("text_key")
    stretches = (
        dealt.join(marked.drop("n"), F.col("text_key") == F.col("marked_key"))
        .mapInArrow(phrases, "gram long, left int, phrase binary, members array<struct<text_key:long,place:long>>")
        .groupBy(F.pmod(F.xxhash64("gram"), F.lit(groups)).alias("group"))
        .applyInArrow(lambda group: _covered(group, length), "text_key long, first long, end long")
    )
    spans = stretches.groupBy(F.col("text_key").alias("cut_key")).agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    joined = dealt.join(spans, F.col("text_key") == F.col("cut_key"), "left")
    return scan_rows(
        joined, text, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary",
        lambda part: _cut(part, text, length),
    ).drop("copies", "text_key", "cut_key", "spans")
