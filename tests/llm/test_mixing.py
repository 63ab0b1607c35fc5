"""The mix of sources on small rows with odd columns, repeats and missing values."""

from collections import Counter

from caudal.llm.mixing import mix_sources


def test_mix_keeps_every_row_and_column(spark):
    rows = [(i, "abc"[i % 3], "w " * (i % 40 + 1), i) for i in range(3000)]
    rows += [(None, None, None, -1)] * 300 + [(7, "a", "one two", -2)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tie long")
    mixed = mix_sources(docs).collect()
    assert Counter((r.doc_id, r.source, r.text, r.tie) for r in mixed) == Counter(rows)
    assert all(r.size == len((r.text or "").split()) and 0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in mixed)
    for source in "abc":
        part = [r for r in mixed if r.source == source]
        assert {r.source_size for r in part} == {sum(r.size for r in part)}
        assert abs(sum(r.taken for r in part) - part[0].target) <= 40
    assert len({r.copies for r in mixed if r.tie == -2}) == 1
    assert sorted(mixed, key=str) == sorted(mix_sources(docs.repartition(5)).collect(), key=str)


def test_mix_of_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
