"""Column profiles computed in one aggregate per table.

Each profile is a single ``agg`` over all columns of a table (one scan), unpivoted with
``inline`` into one row per column. Nothing reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FLOATING = (FloatType, DoubleType)
_TIMESTAMP = (TimestampType, TimestampNTZType)


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def source_type_name(dt: DataType) -> str:
    return dt.simpleString().upper()


def _has_time(c: Column) -> Column:
    return F.date_trunc("DAY", c) != c


def _column_stats(name: str, dt: DataType, i: int) -> list[Column]:
    c = _q(name)
    out = [F.count(c).alias(f"n{i}")]
    if isinstance(dt, StringType):
        out += [
            F.max(F.char_length(c)).alias(f"chars{i}"),
            F.max(F.octet_length(c)).alias(f"bytes{i}"),
        ]
    if isinstance(dt, _TIMESTAMP):
        out.append(F.max(_has_time(c).cast("int")).alias(f"time{i}"))
    return out


def _varchar(chars: Column) -> Column:
    return F.concat(F.lit("VARCHAR("), F.greatest(F.coalesce(chars, F.lit(0)), F.lit(1)).cast("string"), F.lit(")"))


def _type_rule(dt: DataType, i: int, nullable_rule: bool) -> Column:
    """SQL type of column ``i`` from its stats (``rows`` is the table's row count)."""
    n = F.col(f"n{i}")
    rows = F.col("rows")
    has_values = n > 0
    source = F.lit(source_type_name(dt))
    if isinstance(dt, StringType):
        typed = _varchar(F.col(f"chars{i}"))
        if nullable_rule:
            return F.when(rows == 0, source).otherwise(typed)
        return typed
    if isinstance(dt, _INTEGRAL):
        typed = F.lit("BIGINT")
    elif isinstance(dt, _FLOATING):
        typed = F.lit("DOUBLE")
    elif isinstance(dt, _TIMESTAMP):
        if nullable_rule:
            typed = F.lit("TIMESTAMP_NTZ")
        else:
            typed = F.when(F.col(f"time{i}") == 1, "TIMESTAMP_NTZ").otherwise("DATE")
    elif isinstance(dt, DateType):
        typed = F.lit("DATE")
    elif isinstance(dt, BooleanType):
        typed = F.lit("BOOLEAN")
    else:
        typed = source
    if nullable_rule:
        return F.when(rows == 0, source).when(~has_values, F.lit("VARCHAR(1)")).otherwise(typed)
    return F.when(has_values, typed).otherwise(source)


def profile_types(df: DataFrame, table_name: str, nullable_rule: bool = False) -> DataFrame:
    """One row per column of ``df``: TABLE_NAME, COLUMN_NAME, POSITION, SQL_TYPE, MAX_CHARS,
    MAX_BYTES, NULLS, ALL_NULL.

    SQL types: integral BIGINT, floating DOUBLE, dates DATE, booleans BOOLEAN, text
    VARCHAR(n) with n the longest non-null value in characters (at least 1). Timestamps are
    DATE when no value has a time of day, else TIMESTAMP_NTZ; with ``nullable_rule`` they
    are always TIMESTAMP_NTZ and a column whose values are all NULL becomes VARCHAR(1).
    Columns without values keep their source type name (text excepted without
    ``nullable_rule``). Text is never parsed.
    """
    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[s for i, f in enumerate(fields) for s in _column_stats(f.name, f.dataType, i)],
    )
    entries = []
    for i, f in enumerate(fields):
        is_text = isinstance(f.dataType, StringType)
        entries.append(
            F.struct(
                F.lit(table_name).alias("TABLE_NAME"),
                F.lit(f.name).alias("COLUMN_NAME"),
                F.lit(i + 1).alias("POSITION"),
                _type_rule(f.dataType, i, nullable_rule).alias("SQL_TYPE"),
                (F.col(f"chars{i}") if is_text else F.lit(None)).cast("int").alias("MAX_CHARS"),
                (F.col(f"bytes{i}") if is_text else F.lit(None)).cast("int").alias("MAX_BYTES"),
                (F.col("rows") - F.col(f"n{i}")).cast("bigint").alias("NULLS"),
                ((F.col("rows") > 0) & (F.col(f"n{i}") == 0)).alias("ALL_NULL"),
            )
        )
    return stats.select(F.inline(F.array(*entries)))


def profiled_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(name, SQL type) of every column of ``df`` in order, typed by ``profile_types``. The
    profile (one row per column) is the only thing collected."""
    rows = profile_types(df, "").select("COLUMN_NAME", "SQL_TYPE").collect()
    types = {r.COLUMN_NAME: r.SQL_TYPE for r in rows}
    return [(c, types[c]) for c in df.columns]


def create_table_statement(table: str, columns: list[tuple[str, str]]) -> str:
    """Standard ``CREATE TABLE`` text: every column once, in order, quoted with double
    quotes, with its type."""
    cols = ", ".join('"' + c.replace('"', '""') + '" ' + t for c, t in columns)
    return f"CREATE TABLE {table} ({cols})"


def text_defects(df: DataFrame, table_name: str) -> DataFrame:
    """Per text column: non-null cells and cells with LF, CR, '|', edge spaces or non-ASCII
    characters, and the longest value in characters and UTF-8 bytes."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for i, name in enumerate(texts):
        c = _q(name)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(F.instr(c, "\n") > 0).alias(f"lf{i}"),
            F.count_if(F.instr(c, "\r") > 0).alias(f"cr{i}"),
            F.count_if(F.instr(c, "|") > 0).alias(f"pipe{i}"),
            F.count_if(F.startswith(c, F.lit(" ")) | F.endswith(c, F.lit(" "))).alias(f"pad{i}"),
            F.count_if(F.char_length(c) != F.octet_length(c)).alias(f"na{i}"),
            F.max(F.char_length(c)).alias(f"chars{i}"),
            F.max(F.octet_length(c)).alias(f"bytes{i}"),
        ]
    if not texts:
        return df.sparkSession.createDataFrame(
            [], "TABLE_NAME string, COLUMN_NAME string, NON_NULL bigint, WITH_LF bigint, "
            "WITH_CR bigint, WITH_PIPE bigint, PADDED bigint, NON_ASCII bigint, "
            "MAX_CHARS int, MAX_BYTES int",
        )
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(table_name).alias("TABLE_NAME"),
            F.lit(name).alias("COLUMN_NAME"),
            F.col(f"n{i}").alias("NON_NULL"),
            F.col(f"lf{i}").alias("WITH_LF"),
            F.col(f"cr{i}").alias("WITH_CR"),
            F.col(f"pipe{i}").alias("WITH_PIPE"),
            F.col(f"pad{i}").alias("PADDED"),
            F.col(f"na{i}").alias("NON_ASCII"),
            F.col(f"chars{i}").cast("int").alias("MAX_CHARS"),
            F.col(f"bytes{i}").cast("int").alias("MAX_BYTES"),
        )
        for i, name in enumerate(texts)
    ]
    return stats.select(F.inline(F.array(*entries)))


def column_statistics(df: DataFrame) -> DataFrame:
    """Exact statistics per column: ROWS, NULLS, DISTINCT_VALUES (non-null, exact), and
    MIN_VALUE / MAX_VALUE in the column's own ordering, rendered as text.

    Counts, minima and maxima come from one aggregate. Distinct values are counted on the
    non-null (column, value) pairs: each row is unpivoted into narrow pairs that are
    combined map side, shuffled once and counted per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = _q(f.name)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(f.name).alias("COLUMN_NAME"),
            F.col("rows").alias("ROWS"),
            (F.col("rows") - F.col(f"n{i}")).alias("NULLS"),
            F.col(f"lo{i}").alias("MIN_VALUE"),
            F.col(f"hi{i}").alias("MAX_VALUE"),
        )
        for i, f in enumerate(fields)
    ]
    per_column = stats.select(F.inline(F.array(*entries)))
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), _distinct_key(_q(f.name), f.dataType).alias("v"))
                    for i, f in enumerate(fields)
                ]
            )
        )
    ).where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("i").agg(F.count("*").alias("DISTINCT_VALUES"))
    return (
        per_column.join(distinct, "i", "left")
        .select(
            "COLUMN_NAME",
            "ROWS",
            "NULLS",
            F.coalesce("DISTINCT_VALUES", F.lit(0)).alias("DISTINCT_VALUES"),
            "MIN_VALUE",
            "MAX_VALUE",
        )
    )


def _distinct_key(c: Column, dt: DataType) -> Column:
    """Text that is equal exactly when two values are equal (floats: -0.0 equals 0.0)."""
    if isinstance(dt, _FLOATING):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """ROWS, DISTINCT_ROWS and REPEATED_ROWS of ``df`` (all columns compared, NULLs equal).
    Repeats are combined map side, so only distinct rows are shuffled."""
    per_row = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.sum("__n").cast("bigint").alias("ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS")
    ).select(
        F.lit(table_name).alias("TABLE_NAME"),
        F.coalesce("ROWS", F.lit(0)).cast("bigint").alias("ROWS"),
        "DISTINCT_ROWS",
        (F.coalesce("ROWS", F.lit(0)) - F.col("DISTINCT_ROWS")).cast("bigint").alias("REPEATED_ROWS"),
    )


def width_check(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per text column: the target's width (longest value, at least 1), the batch's longest
    value (0 when none) and whether the batch fits. Both sides go through one aggregate."""
    texts = [f.name for f in target.schema.fields if isinstance(f.dataType, StringType)]
    lengths = [F.char_length(_q(c)).alias(f"l{i}") for i, c in enumerate(texts)]
    both = target.select(F.lit(True).alias("__t"), *lengths).unionByName(
        batch.select(F.lit(False).alias("__t"), *lengths)
    )
    stats = both.agg(
        *[F.max(F.when(F.col("__t"), F.col(f"l{i}"))).alias(f"t{i}") for i in range(len(texts))],
        *[F.max(F.when(~F.col("__t"), F.col(f"l{i}"))).alias(f"b{i}") for i in range(len(texts))],
    )
    entries = [
        F.struct(
            F.lit(c).alias("COLUMN_NAME"),
            F.greatest(F.coalesce(F.col(f"t{i}"), F.lit(0)), F.lit(1)).cast("int").alias("TARGET_WIDTH"),
            F.coalesce(F.col(f"b{i}"), F.lit(0)).cast("int").alias("BATCH_WIDTH"),
        )
        for i, c in enumerate(texts)
    ]
    return stats.select(F.inline(F.array(*entries))).withColumn(
        "FITS", F.col("BATCH_WIDTH") <= F.col("TARGET_WIDTH")
    )
