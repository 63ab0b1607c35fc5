"""Exact Jaccard self-join of documents on their word n-grams.

The join is a sparse matrix product: documents by n-grams, times its transpose, gives the
size of every overlap. Most of it is never computed:

1. Documents with equal n-gram sets form one class, and classes are joined.
2. Of each set, the n-grams in a fixed range of hash values are posted to an inverted index.
   A class stays only if enough of them occur in other classes, and it meets other classes
   only at its rarest posted n-grams, where any partner must show up.
3. Classes that met, directly or through others, form a family. A family is cut into blocks
   of bounded size, and each pair of blocks is multiplied in one task, which leaves out pairs
   whose sizes alone rule out the similarity and returns the linked groups, not the pairs.

A partner could be missed in step 2 only if the hash put far more of the differing n-grams
into the posted range than chance does: six standard deviations for a pair at the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.components import connected_components
from caudal.llm.frames import col, scan_texts, settled, small, without
from caudal.llm.textscan import Texts, mix, windows

POSTED = 32
BLOCK_NGRAMS = 1 << 20
_POSTINGS = "array<struct<spare:int,total:int,keys:array<long>>>"


def ngram_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct word n-grams of each text as hashes, words compared without ASCII
    case. A text of fewer than ``n`` words has all of them as its one n-gram."""
    texts = Texts(column, fold_case=True)
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends)
    grams, at = windows(words, owner, n)
    bounds = np.searchsorted(owner[at], np.arange(len(texts) + 1))
    word_bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for i in range(len(texts)):
        a, b = word_bounds[i], word_bounds[i + 1]
        if 0 < b - a < n:
            out.append(windows(words[a:b], owner[a:b], b - a)[0])
        else:
            out.append(np.unique(grams[bounds[i]: bounds[i + 1]]))
    return out


def _key(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].astype(np.int64))


def _postings(grams: np.ndarray, percent: int) -> list[dict]:
    """The posted n-grams of a set, once for each octave of set sizes a partner can lie in
    below or at its own; ``spare`` of the ``total`` may be missing in a partner."""
    size, out = len(grams), []
    if not size:
        return out
    own = size.bit_length()
    for octave in range((-(-size * percent // 100)).bit_length(), own + 1):
        share = min(1.0, POSTED / (1 << (octave - 1)))
        keys = grams if share == 1 else grams[: np.searchsorted(grams, np.uint64(int(share * (1 << 64))))]
        lost = 1 - percent / 100
        spare = int(lost * len(keys) + (6 * np.sqrt(lost * (1 - lost) * len(keys)) if share < 1 else 0) + 1e-9)
        out.append({"spare": spare, "total": len(keys), "keys": mix(keys + np.uint64(octave)).astype(np.int64)})
    return out


def _summaries(column: pa.Array, n: int, percent: int) -> list[pa.Array]:
    sets = ngram_sets(column, n)
    kind = pa.list_(pa.struct([("spare", pa.int32()), ("total", pa.int32()), ("keys", pa.list_(pa.int64()))]))
    return [
        pa.array([len(s) for s in sets], pa.int64()),
        pa.array([_key(s) for s in sets], pa.int64()),
        pa.array([_postings(s, percent) for s in sets], kind),
    ]


def _overlaps(rows: np.ndarray, columns: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Overlap sizes of the sets ``rows`` with the sets ``columns``, the sets given as sorted
    numbers of n-grams. N-grams that many columns hold are multiplied as dense blocks, the
    others added up through their lists."""
    out = np.zeros((len(rows), len(columns)), np.float32)
    gram = np.concatenate([sets[j] for j in columns])
    place = np.repeat(np.arange(len(columns)), [len(sets[j]) for j in columns])
    order = np.argsort(gram, kind="stable")
    gram, place = gram[order], place[order]
    wanted = np.concatenate([sets[i] for i in rows])
    row = np.repeat(np.arange(len(rows)), [len(sets[i]) for i in rows])
    low, high = np.searchsorted(gram, wanted), np.searchsorted(gram, wanted, side="right")
    dense = high - low > max(16, len(columns) // 16)
    common = np.unique(wanted[dense])
    for start in range(0, len(common), 1024):
        block = common[start: start + 1024]
        left, right = (np.zeros((k, len(block)), np.float32) for k in (len(rows), len(columns)))
        for matrix, grams, owner in ((left, wanted, row), (right, gram, place)):
            at = np.minimum(np.searchsorted(block, grams), len(block) - 1)
            hit = block[at] == grams
            matrix[owner[hit], at[hit]] = 1
        out += left @ right.T
    low, times, row = low[~dense], (high - low)[~dense], row[~dense]
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    cells = np.repeat(row, times) * len(columns) + place[entry]
    return out + np.bincount(cells, minlength=out.size).reshape(out.shape)


def _link_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Link the classes of one pair of blocks: for each class, the first class of its linked
    group, and how many documents it has links to."""
    keys, first = np.unique(group["key"].to_numpy(), return_index=True)
    group = group.take(pa.array(first))
    grams = np.concatenate([np.asarray(x, np.int64) for x in group["grams"].to_numpy()])
    size = group["n_shingles"].to_numpy()
    numbers = np.split(np.unique(grams, return_inverse=True)[1], np.cumsum(size)[:-1])
    copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    order = np.argsort(size, kind="stable")
    rows, columns = order[block[order] == low], order[block[order] == high]
    label, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    for start in range(0, len(rows), 256):
        part = rows[start: start + 256]
        fits = columns[
            np.searchsorted(size[columns], -(-size[part[0]] * percent // 100)):
            np.searchsorted(size[columns], size[part[-1]] * 100 // percent, side="right")
        ]
        if not len(fits):
            continue
        shared = _overlaps(part, fits, numbers)
        linked = 100 * shared >= percent * (size[part][:, None] + size[fits][None, :] - shared)
        linked &= part[:, None] != fits[None, :]
        links[part] += linked @ copies[fits]
        if low != high:
            links[fits] += copies[part] @ linked
        for i, line in zip(part, linked):
            met = np.unique(np.append(label[fits[line]], label[i]))
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    return pa.table({"key": keys, "first": keys[label], "links": links})


def join_similar(
    docs: DataFrame, n: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text", group: str | None = None
) -> DataFrame:
    """Every row of ``docs`` with ``n_shingles``, the size of its set of word ``n``-grams;
    ``component_id``, the smallest id it reaches over links, its own included; and
    ``n_links``, the number of rows it is linked to.

    Two rows are linked when their sets' intersection has at least ``percent`` hundredths of
    their union's size. Rows with equal sets are always linked. NULL, empty and blank texts
    have an empty set and no links. With ``group``, a column of that name tells linked rows'
    groups apart, also where ids are NULL or repeat; it is NULL for rows without links.
    Columns with the names of the added ones are replaced.
    """
    docs = without(docs, ["n_shingles", "component_id", "n_links", "set_key", *([group] if group else [])])
    # Rows without an id are told apart by their text.
    unnamed = F.when(col(id).isNull(), F.xxhash64(col(text)))
    light = docs.select(col(id).alias("id"), unnamed.alias("unnamed"), col(text).alias("text"))
    found = scan_texts(
        light, "text", f"n_shingles long, set_key long, postings {_POSTINGS}", lambda c: _summaries(c, n, percent)
    ).drop("text")
    classes, _ = settled(found.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"),
        F.when(F.min("id").isNull(), F.min("unnamed")).alias("least_unnamed"),
        F.first("n_shingles").alias("n_shingles"), F.first("postings").alias("postings"),
    ))
    posts = (
        classes.select("set_key", F.posexplode("postings").alias("octave", "posting"))
        .select("set_key", "octave", "posting.spare", "posting.total", F.explode("posting.keys").alias("gram"))
    )
    known = posts.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    rarest = F.slice(
        F.sort_array(F.collect_list(F.struct("held", "gram"))), 1,
        F.greatest(F.lit(0), F.first("spare") + 1 - (F.first("total") - F.count(F.lit(1)))).cast("int"),
    )
    meetings = (
        posts.join(known, "gram").groupBy("set_key", "octave")
        .agg(rarest.alias("rarest"), F.count(F.lit(1)).alias("n"), F.first("spare").alias("spare"), F.first("total").alias("total"))
        .where("n >= total - spare")
        .select("set_key", F.explode("rarest.gram").alias("gram"))
    )
    meetings, _ = settled(meetings)
    hubs = meetings.groupBy("gram").agg(F.min("set_key").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = connected_components(meetings.join(hubs, "gram").select(F.col("set_key").alias("a"), F.col("hub").alias("b")))

    classes = classes.drop("postings")
    members = families.join(classes, F.col("node") == F.col("set_key"))
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("grams"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members, n_members = settled(
        members.join(sizes.drop("n"), "component")
        .withColumn("blocks", F.ceil(F.col("grams") / BLOCK_NGRAMS).cast("int"))
        .select("component", F.col("set_key").alias("key"), "least_id", "least_unnamed", "copies", "blocks",
                F.pmod(F.xxhash64("set_key"), "blocks").cast("int").alias("block"))
    )
    shipped = scan_texts(
        light.join(small(members, n_members), F.col("id").eqNullSafe(F.col("least_id"))
                   & F.col("unnamed").eqNullSafe(F.col("least_unnamed"))),
        "text", "n_shingles long, found_key long, grams array<long>",
        lambda c: [pa.array([f(s) for s in ngram_sets(c, n)], kind) for f, kind in (
            (len, pa.int64()), (_key, pa.int64()), (lambda s: s.astype(np.int64), pa.list_(pa.int64())))],
    ).where("found_key = key")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = shipped.select("component", "key", "copies", "n_shingles", "grams", "block", other).select(
        "component", "key", "copies", "n_shingles", "grams", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    linked, _ = settled(
        tasks.groupBy("component", "low", "high")
        .applyInArrow(lambda group: _link_blocks(group, percent), "key long, first long, links long")
    )
    joined = connected_components(linked.select(F.col("key").alias("a"), F.col("first").alias("b")))
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    groups = classes.join(joined, F.col("set_key") == F.col("node"), "left").join(links, F.col("set_key") == F.col("key"), "left")
    groups = groups.where("copies > 1 OR links > 0").select(
        "set_key", "least_id", F.coalesce("component", "set_key").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups, n_groups = settled(groups.join(least, "component").select(F.col("set_key").alias("group_key"), "component", "component_id", "links"))
    keyed = scan_texts(docs, text, "n_shingles long, set_key long", lambda c: _summaries_only(c, n))
    return keyed.join(small(groups, n_groups), F.col("set_key") == F.col("group_key"), "left").select(
        *[col(c) for c in docs.columns], "n_shingles",
        F.coalesce("component_id", col(id)).alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        *([F.col("component").alias(group)] if group else []),
    )


def _summaries_only(column: pa.Array, n: int) -> list[pa.Array]:
    sets = ngram_sets(column, n)
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) for s in sets], pa.int64())]
