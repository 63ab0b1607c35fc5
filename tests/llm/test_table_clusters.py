"""Vector clusters against a plain version in Python integers."""

import hashlib
import math
import random
from collections import Counter

from caudal.llm import table_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, label int"


def plain_clusters(rows, k, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c)) for _, v in points]
    for _ in range(rounds):
        nearest = assign()
        for c in range(len(centroids)):
            if mine := [v for (_, v), at in zip(points, nearest) if at == c]:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    nearest = assign()
    distances = [apart(v, centroids[c]) for (_, v), c in zip(points, nearest)]
    of_cluster = Counter()
    for c, d in zip(nearest, distances):
        of_cluster[c] += d
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return Counter((i, c, d, of_cluster[c], sum(distances), digest(c)) for (i, _), c, d in zip(points, nearest, distances))


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(4)], "mine", i) for i in range(300)]
    rows += [(i, [0.25, -0.25, 0.0, 1.0], "mine", 0) for i in range(300, 340)] + [rows[0]] * 3
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [0.0, -math.inf, 0.0, 0.0]]
    df = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = table_clusters.cluster_vectors(df, size=4, k=5)
    assert got.columns == ["vec_id", "embedding", "label", *table_clusters.ADDED]
    stored = [(r.vec_id, r.embedding) for r in df.where("vec_id < 1000").collect()]
    assert Counter(tuple(r) for r in got.drop("embedding", "label").collect()) == plain_clusters(stored, 5, 3)


def test_few_missing_and_huge_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], None, None), (None, [3e38, 0.0], None, None)], SCHEMA)
    got = {r.vec_id: (r.cluster, r.distance, r.inertia) for r in table_clusters.cluster_vectors(df, size=2).collect()}
    assert got == {1: (0, 0, 0), None: (1, 0, 0)}
    empty = table_clusters.cluster_vectors(df, size=3)
    assert empty.count() == 0 and empty.schema == table_clusters.cluster_vectors(df, size=2).schema
