"""Reading database tables and queries over JDBC, split across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def oracle_url(host: str, port: int, sid: str | None = None, service: str | None = None) -> str:
    """Thin-driver URL for a SID (``host:port:SID``) or a service name (``//host:port/svc``)."""
    if (sid is None) == (service is None):
        raise ValueError("give exactly one of sid or service")
    if sid is not None:
        return f"jdbc:oracle:thin:@{host}:{port}:{sid}"
    return f"jdbc:oracle:thin:@//{host}:{port}/{service}"


def _reader(spark: SparkSession, properties: Mapping[str, str] | None, fetch_size: int):
    r = spark.read.format("jdbc").option("fetchsize", fetch_size)
    r = r.option("preferTimestampNTZ", True)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """All rows of ``table`` (or of an aliased subquery ``(select ...) q``).

    The read is split by ``partition_column`` ranges, or by one task per entry of
    ``predicates``; without either it is a single task.
    """
    if predicates:
        props = dict(properties or {})
        props.setdefault("fetchsize", str(fetch_size))
        props.setdefault("preferTimestampNTZ", "true")
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    r = _reader(spark, properties, fetch_size).option("url", url).option("dbtable", table)
    if partition_column:
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return r.load()


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of a SQL query. The query is wrapped as an aliased subquery so that it can be
    split by ``partition_column`` like a table."""
    return read_table(
        spark,
        url,
        f"({query}) q",
        properties,
        partition_column,
        lower_bound,
        upper_bound,
        num_partitions,
        fetch_size=fetch_size,
    )
