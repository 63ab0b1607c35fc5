"""A key holding a third of the rows, all tied on the ordering value (so the join keys
cannot spread them): adaptive execution splits that partition of the latest-per-key
join instead of leaving it to one task, and the result stays exact."""

from pyspark.sql import functions as F

from caudal.operators.latest import rows_at_latest


def test_hot_key_join_is_split(spark):
    n = 60_000
    # made-up rows: key 0 holds a third of them
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 1000 + 1).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 97).alias("v"),
        F.col("id").alias("payload"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = rows_at_latest(df, ["k"], "v")
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().treeString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    expected = {}
    for i in range(n):
        k, v = (0, 5) if i % 3 == 0 else (i % 1000 + 1, i % 97)
        expected[k] = max(expected.get(k, -1), v)
    assert all(r.v == expected[r.k] for r in rows)
    assert {r.k for r in rows} == set(expected)
    assert sum(r.k == 0 for r in rows) == n // 3
    assert "skewed" in plan
