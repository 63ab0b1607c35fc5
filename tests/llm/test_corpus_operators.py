"""Corpus operators against plain versions on small made-up rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caudal.llm import (
    components, decontamination, language_model, line_quality, mixing, ngram_join, repeated_spans,
    sharding, site_lines, subword_classifier, toxicity,
)

SCHEMA = "doc_id long, text string, source string, shard string, Score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _rows(n=120, seed=3):
    """Made-up documents: random words, copies, near copies, a hot source, NULLs and blanks."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéiñ", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 40, 120]))) for _ in range(n)]
    for i in range(0, n, 4):
        words = texts[1].split() if i % 8 else texts[i - 1].split()
        if i % 3:
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    texts[5:10] = [None, "", " \t\n", "one", "A a A a A a " * 60]
    sources = [None if i % 17 == 0 else "hot" if i % 3 else f"s{i % 5}" for i in range(n)]
    rows = [(i, t, s, "mine", "mine") for i, (t, s) in enumerate(zip(texts, sources))]
    return rows + [(n, "x" * 30_000 + " end", "hot", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def test_shards_hold_every_row_once_in_gapless_slots(docs):
    rows = sharding.shard(docs, 7, bucket_bytes=4000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(121))
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard(docs, 7, bucket_bytes=4000).select("doc_id", "shard", "slot").collect()
    assert {(r.doc_id, r["shard"], r["slot"]) for r in rows} == {tuple(r) for r in again}
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(order, range(121))[0, 1]) < 0.4


def test_site_lines_above_the_ratio_are_dropped(spark):
    pages = [(i, "a", f"menu\nown {i}\nmenu" if i < 6 else f"own {i}") for i in range(10)]
    pages += [(20, "b", "menu\nx"), (21, None, None), (22, None, "\n")]
    df = spark.createDataFrame(pages, "doc_id long, source string, text string")
    got = {r.doc_id: (r.clean_text, r.n_lines, r.n_dropped) for r in site_lines.drop_site_lines(df, max_ratio=0.5).collect()}
    assert got[0] == ("own 0", 3, 2) and got[9] == ("own 9", 1, 0)
    assert got[20] == ("menu\nx", 2, 0) and got[21] == (None, 1, 0) and got[22] == ("\n", 2, 0)


def test_short_lines_need_more_pages_and_blank_lines_stay(spark):
    """Made-up pages with carriage returns: the greeting is on 4 % of them, the menu on all."""
    pages = [(i, "a", f"own {i}\r\n\r\nMenu\r" + "\nHello!\r" * (i % 25 == 0)) for i in range(200)]
    df = spark.createDataFrame(pages, "doc_id long, source string, text string")
    got = {r.doc_id: r.clean_text for r in site_lines.drop_site_lines(df).collect()}
    assert got == {i: f"own {i}\r\n\r" + "\nHello!\r" * (i % 25 == 0) for i in range(200)}


def test_rotating_site_lines_are_dropped(spark):
    """A made-up advert on 12 of 1,000 pages goes, a short line on four of them stays."""
    pages = [(i, "a", f"own {i}" + "\nbuy one and get two" * (i < 12) + "\nThanks." * (i % 250 == 0)) for i in range(1000)]
    df = spark.createDataFrame(pages, "doc_id long, source string, text string")
    got = {r.doc_id: r.clean_text for r in site_lines.drop_site_lines(df).collect()}
    assert got == {i: f"own {i}" + "\nThanks." * (i % 250 == 0) for i in range(1000)}


def test_mix_meets_targets_and_limits(docs):
    rows = mixing.mix_sources(docs, (5, 2, 1), 3).collect()
    assert len(rows) == 121
    by_source = {}
    for r in rows:
        assert r["size"] == len(WORDS.findall(r.text or "")) and 0 <= r["copies"] <= 3
        by_source.setdefault(r.source, []).append(r)
    assert sum(g[0]["target"] for g in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    for group in by_source.values():
        largest = max(r["size"] for r in group)
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= largest
    again = {(r.doc_id, r["copies"]) for r in mixing.mix_sources(docs.coalesce(1)).collect()}
    assert again == {(r.doc_id, r["copies"]) for r in rows}
    assert mixing.repeat_rows(mixing.mix_sources(docs)).count() == sum(r["copies"] for r in rows)


def test_targets_share_again_what_a_small_source_cannot_give():
    assert mixing.targets([100, 1, 99], (5, 2, 1), 3) == pytest.approx([197 * 5 / 6, 3, 197 / 6])
    assert mixing.targets([0, 0], (5, 2), 3) == [0, 0] and mixing.targets([], (5,), 3) == []


def _plain_join(rows, n, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        size = min(n, len(words))
        sets[i] = {tuple(words[k: k + size]) for k in range(len(words) - size + 1)} if words else set()
    parent, links = {i: i for i in sets}, Counter()

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
                links.update([i, j])
    return {i: (len(sets[i]), root(i), links[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_equal_all_pairs(docs, n, percent):
    got = ngram_join.join_similar(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == _plain_join(_rows(), n, percent)


def test_one_row_of_each_group_of_similar_documents_stays(spark):
    """Made-up rows: a double load, copies without ids, an id that two texts share, blanks."""
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(30)) for k in "abcd")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d), (4, ""), (4, ""), (5, None), (6, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = Counter(map(tuple, corpus_pipeline.keep_one_of_similar(spark, df, "").collect()))
    assert kept == Counter([(1, a), (None, b), (3, c), (3, d), (4, ""), (5, None), (6, None)])


def test_blocks_of_a_family_give_the_same_links(docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 300)
    got = ngram_join.join_similar(docs, 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == _plain_join(_rows(), 3, 90)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100}


def test_repeated_strings_equal_a_search_of_every_start(docs):
    texts = {i: (t or "").encode() for i, t, *_ in _rows()}
    starts = Counter(t[k: k + 100] for t in texts.values() for k in range(len(t) - 99))
    for row in repeated_spans.cut_repeats(docs, 100).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 99):
            if starts[text[k: k + 100]] > 1:
                gone[k: k + 100] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), gone.sum()), row.doc_id
        assert (row.kept_sha256, bytes(row.kept_bytes)) == (hashlib.sha256(kept).hexdigest(), kept)
        assert row.n_spans == sum(g and not b for g, b in zip(gone, [False, *gone]))


def test_word_counts_of_the_language_model(docs):
    tokens = {i: ["".join(c.lower() if c.isascii() else c for c in w) for w in WORDS.findall(t or "")] + [""] for i, t, *_ in _rows()}
    counts = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    total = sum(counts.values())
    rows = language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == 121
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r["score"] < 0


def test_benchmark_passages_with_edits_are_found(spark):
    rng = random.Random(8)
    passage = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30))
    changed = passage[:40] + "Z" + passage[41:90] + passage[92:]
    filler = " ".join("".join(rng.choices("klmnopqrst", k=5)) for _ in range(200))
    docs = spark.createDataFrame(
        [(1, filler + " " + passage.upper() + "! " + filler), (2, changed), (3, filler), (4, None), (5, ""), (6, passage[:60])],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, passage), (8, "short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7].edits == 0 and 0 < got[2, 7].edits <= 4
    assert got[1, 7].passage == passage.upper()
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_line_rules_and_counts(spark):
    prose = "\n".join(" ".join(f"w{i * 9 + k}" for k in range(9)) + "." for i in range(9))
    menu = "\n".join(f"Home {i} | Shop {i} | Help {i}" for i in range(30))
    rows = [(1, prose), (2, menu), (3, None), (4, "same words here " * 40), (5, prose + "\nAll rights reserved.")]
    got = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, True]
    assert got[2].n_symbols == 60 and got[4].n_repeat_words == 120 and got[4].base_failed
    assert got[5].clean_text == prose and got[3].clean_text is None and got[3].n_words == 0


@pytest.mark.parametrize("module", [subword_classifier, toxicity])
def test_classifiers_on_held_out_texts(module):
    """The texts and the marked words are made up."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    labels = np.array([i % 3 == 0 for i in range(600)]).astype(np.int64)
    texts = pa.array([" ".join(rng.choices(plain, k=60) + ["zorkish", "vextry", "quanzle"] * 2 * k) for k in labels])
    model = module.train(texts[:400], labels[:400])
    assert np.mean((model.score(texts[400:]) > 0.5) == labels[400:]) > 0.95
    odd = model.score(pa.array([None, "", "unseen"]))
    assert np.all((odd >= 0) & (odd <= 1))
    one_class = module.train(texts[:10], np.ones(10, np.int64))
    assert np.all(one_class.score(texts[:3]) > 0.5)


def test_toxicity_learns_from_every_ordinary_text():
    """Made-up texts: ordinary ones on two subjects, a very long one first, and toxic ones on
    the second subject."""
    rng = random.Random(5)
    first, second = (["".join(rng.choices(letters, k=5)) for _ in range(150)] for letters in ("abcdef", "ghijkl"))
    ordinary = [" ".join(rng.choices(first, k=20_000))]
    ordinary += [" ".join(rng.choices(first if i < 150 else second, k=60)) for i in range(300)]
    marked = lambda: " ".join(rng.sample(rng.choices(second, k=60) + ["zorkish", "vextry"] * 2, 64))
    toxic = [marked() for _ in range(60)]
    model = toxicity.train(pa.array(ordinary + toxic), np.repeat([0, 1], [301, 60]))
    plain = pa.array([" ".join(rng.choices(second, k=60)) for _ in range(100)])
    known = np.isin(toxicity._tokens(plain)[0], model.words[model.word_chance[0, :-1] > model.word_chance[0, -1]])
    assert known.mean() > 0.95
    assert np.mean(model.score(plain) < 0.5) > 0.95
    assert np.mean(model.score(pa.array([marked() for _ in range(100)])) > 0.5) > 0.95


def test_empty_tables_give_no_rows(docs):
    none = docs.where("false")
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    results = [
        sharding.shard(none, 4), site_lines.drop_site_lines(none), mixing.mix_sources(none), ngram_join.join_similar(none),
        repeated_spans.cut_repeats(none), language_model.score_texts(none, F.lit(True)), line_quality.clean_lines(none),
        decontamination.find_passages(none, benchmark),
    ]
    assert [r.count() for r in results] == [0] * len(results)
