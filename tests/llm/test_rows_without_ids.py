"""Similar texts whose rows have no id."""

from caudal.llm import ngram_join


def test_many_rows_without_ids_join_by_their_texts(spark):
    """Each text has one partner that differs in its last word."""
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) + end for i in range(5000) for end in (" one", " two")]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(1, texts[0]), (2, texts[3])], "doc_id long, text string")
    found = ngram_join.join_similar(docs, 3, 90, group="set").collect()
    assert len(found) == len(texts) + 2
    links = {(r.text, r.doc_id): r.n_links for r in found}
    groups = {r.text: r.set for r in found}
    assert all(links[t, None] == 1 + (i < 2) + (i in (2, 3)) for i, t in enumerate(texts))
    assert all(groups[a] == groups[b] for a, b in zip(texts[::2], texts[1::2])) and len(set(groups.values())) == 5000
    assert {r.component_id for r in found if r.text in texts[:2]} == {1}
