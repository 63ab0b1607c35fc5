"""Every stage of the corpus pipeline on made-up documents whose other columns have awkward names."""

from collections import Counter

import pytest

import corpus_pipeline

PASSAGE = "Which river flows through the city of Iquitos before it reaches the sea in Brazil"
PROSE = "The council met on Tuesday and agreed to mend the old bridge before the rains begin this year. "
NAMES = ["similar", "size", "score", "copies", "taken", "target", "component_id", "a.b", "odd `name`", "_own_3"]
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"`{n.replace('`', '``')}` string" for n in NAMES) + ", tags map<string,int>"


def rows(texts):
    return [(i, t, "a" if i % 3 else None, *[f"{n}{i}" for n in NAMES], {"n": i}) for i, t in texts]


@pytest.fixture
def tables(spark, scratch):
    labels = [(i, int(i % 2), 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, "capital of Peru? Lima"), (3, "Lima")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def kept(stage, spark, df, tables):
    """Ids that a stage keeps; every kept row must come back whole."""
    given = {(r.doc_id, r.text): tuple(r) for r in df.collect()}
    out = stage(spark, df, tables)
    got = out.collect()
    assert out.columns[: len(df.columns)] == df.columns
    assert all(tuple(r)[: len(df.columns)] == given[r.doc_id, r.text] for r in got)
    return Counter(r.doc_id for r in got)


def test_quality_stage_keeps_what_the_labels_call_good(spark, tables):
    texts = [(i, PROSE * 3 if i % 2 else "win $$$ now !!! click click " * 9) for i in range(60)] + [(60, None), (61, "")]
    got = kept(corpus_pipeline.keep_good_quality, spark, spark.createDataFrame(rows(texts + texts[:2]), SCHEMA), tables)
    assert {i for i in got if i < 60} == set(range(1, 60, 2)) and got[1] == 2


def test_similarity_stage_keeps_one_of_each_group(spark, tables):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    texts = [(0, own(0)), (1, own(1)), (2, own(0)), (3, own(1) + " more"), (4, own(4)), (4, own(4)), (5, None), (6, ""), (6, ""), (None, own(7)), (None, own(7))]
    df = spark.createDataFrame([(i, *r[1:]) for (i, _), r in zip(texts, rows([(i or 0, t) for i, t in texts]))], SCHEMA)
    assert kept(corpus_pipeline.keep_one_of_similar, spark, df, tables) == Counter([0, 1, 4, 5, 6, None])


def test_decontamination_stage_drops_leaks(spark, tables):
    texts = [(0, PROSE), (1, PROSE + PASSAGE), (2, "Ask: CAPITAL of Peru (Lima)."), (3, "The capital of Peru is Lima"), (4, None), (5, ""), (6, PASSAGE.replace("river", "rivr"))]
    got = kept(corpus_pipeline.drop_benchmark_leaks, spark, spark.createDataFrame(rows(texts + texts[:1]), SCHEMA), tables)
    assert got == Counter([0, 0, 3, 4, 5])


def test_mixing_stage_repeats_whole_rows(spark, tables):
    texts = [(i, PROSE * (1 + i % 4)) for i in range(80)] + [(80, None), (81, "")]
    got = kept(corpus_pipeline.mix_to_weights, spark, spark.createDataFrame(rows(texts), SCHEMA), tables)
    sizes = {i: len((t or "").split()) for i, t in texts}
    assert max(got.values()) <= 3 and abs(sum(n * sizes[i] for i, n in got.items()) - sum(sizes.values())) < 200


def test_sharding_stage_places_every_row(spark, tables):
    texts = [(i, PROSE) for i in range(50)] + [(50, None), (0, PROSE)]
    df = spark.createDataFrame(rows(texts), SCHEMA)
    assert kept(corpus_pipeline.deal_into_shards, spark, df, tables) == Counter(i for i, _ in texts)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_no_documents(spark, tables, name, stage):
    df = spark.createDataFrame([], SCHEMA)
    assert stage(spark, df, tables).count() == 0
