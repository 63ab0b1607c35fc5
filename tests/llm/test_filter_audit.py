"""Filter audit against a plain run of every order, on small made-up rows."""

import random
import re
from collections import Counter
from itertools import permutations

from caudal.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_intervals_hold_the_rank_of_every_removing_order():
    orders = list(permutations(range(4)))
    found = Counter()
    for mask, step, first, end in filter_audit.removal_intervals(4):
        found.update((mask, step, rank) for rank in range(first, end))
    wanted = Counter()
    for rank, order in enumerate(orders):
        for mask in range(1, 16):
            wanted[mask, next(i for i, f in enumerate(order, 1) if mask >> f & 1), rank] += 1
    assert found == wanted


def test_audit_equals_a_run_of_every_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "a", "b", None]), *[rng.random() < 0.4 for _ in range(3)], rng.choice([True, False, None])) for _ in range(200)]
    rows += [("c", False, None, False, True)] * 2
    df = spark.createDataFrame(rows, "part string, X boolean, Y boolean, Z boolean, mask boolean")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(df, ["X", "Y", "Z"], "part", ["mask"]).collect()}
    assert len(got) == 4 * 6 * 3
    for part in ("a", "b", "c", None):
        mine = [({f for f, fails in zip("XYZ", r[1:4]) if fails}, r[4]) for r in rows if r[0] == part]
        removed = Counter()
        for order in map("".join, permutations("XYZ")):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                removed[f] += len(gone)
                row, failing = got[part, order, step], [r for r in mine if f in r[0]]
                assert (row.kept, row.removed, row.redundant) == (len(left), len(gone), len(failing) - len(gone))
                assert row.unique_fails == sum(len(r[0]) == 1 for r in failing) and row.mask_lost == sum(bool(r[1]) for r in gone)
        assert all(r.shapley == removed[r.filter_order[r.step - 1]] for r in got.values() if r.part == part)


def test_text_failures_follow_their_definitions(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \t", prose, prose, "a " * 60, " ".join("ab" * 60), "CAPITALS " * 60, prose + " 5 %", "é" * 30_000, prose.upper()]
    rows = [(i, t, f"p{i}") for i, t in enumerate(texts)] + [(None, prose, "none"), (3, prose, "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, _digest string").repartition(3)
    got = Counter((r.doc_id, "".join(f for f in "ABCDE" if r[f])) for r in filter_audit.text_failures(df).collect())
    wanted = Counter()
    for i, text, _ in rows:
        text = text or ""
        words, capitals = WORDS.findall(text), sum("A" <= c <= "Z" for c in text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words)) + "C" * (100 * capitals > 5 * len(text))
        fails += "D" * bool(re.search("[#$%&*|]", text))
        wanted[i, fails + "E" * (i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows))] += 1
    assert got == wanted


def test_empty_tables_give_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string, part string")
    assert filter_audit.audit_filters(filter_audit.text_failures(df, keep=["part"]), list("ABCDE"), "part").count() == 0
