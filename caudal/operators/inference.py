"""Column types of delimited files, derived from all of their values.

The types are ordered: missing, whole number, decimal number, text. A column has the largest
type among its values, so each task reduces its records to one row a file and column, and
those partial results merge in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = ("string", "bigint", "double", "string")  # by level; a column without values is text
MISSING, WHOLE, DECIMAL, TEXT = range(4)
FILE = ["PATH", "MODIFIED_AT"]


def type_level(value: Column) -> Column:
    """Level of one field: ``MISSING`` when NULL or empty, ``WHOLE`` for whole numbers that fit
    64 bits, ``DECIMAL`` for other numbers with optional sign and exponent, else ``TEXT``.
    Spaces around a number don't count."""
    trimmed = F.btrim(value, F.lit(" "))
    return (
        F.when(value.isNull() | (value == ""), MISSING)
        .when(trimmed.rlike(r"^[+-]?[0-9]+$") & trimmed.try_cast("bigint").isNotNull(), WHOLE)
        .when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), DECIMAL)
        .otherwise(TEXT)
    )


def infer_columns(records: DataFrame) -> DataFrame:
    """One row per file and header column of ``records`` (see ``parse_delimited``, with each
    file's header as record 0): PATH, MODIFIED_AT, POSITION, COLUMN_NAME, DATA_TYPE, RECORDS
    and MISSING. A record shorter than its header lacks the last fields; fields beyond the
    header are ignored."""
    field = F.try_element_at("FIELDS", F.col("i") + 1)
    is_record = F.col("RECORD_NO") > 0
    cells = records.select(*FILE, "RECORD_NO", "FIELDS", F.posexplode("HEADER").alias("i", "COLUMN_NAME"))
    cells = cells.select(*FILE, "i", "COLUMN_NAME", is_record.alias("is_record"), F.when(is_record, type_level(field)).alias("level"))
    names = F.array(*map(F.lit, TYPES))
    return cells.groupBy(*FILE, (F.col("i") + 1).alias("POSITION")).agg(
        F.max("COLUMN_NAME").alias("COLUMN_NAME"),
        F.element_at(names, F.coalesce(F.max("level"), F.lit(MISSING)) + 1).alias("DATA_TYPE"),
        F.count_if("is_record").alias("RECORDS"),
        F.count_if(F.col("level") == MISSING).alias("MISSING"),
    )


def _column_names(names: list[str], taken: list[str]) -> list[str]:
    """Header names made usable as columns: blank ones numbered, repeated ones extended."""
    used, out = {t.lower() for t in taken}, []
    for position, name in enumerate(names, 1):
        base = unique = name.strip() or f"COLUMN_{position}"
        while unique.lower() in used:
            unique = f"{base}_{position}"
            base += "_"
        used.add(unique.lower())
        out.append(unique)
    return out


def write_typed_records(records: DataFrame, columns: DataFrame, folder: str) -> None:
    """Write the records with the types that ``columns`` gives, to ``folder/tables/<layout>``:
    files with the same names and types share a folder. The records are first dealt into
    layouts (``folder/staged``), so each layout's load reads only its own.

    Layouts are loaded one after another; their number, that of distinct headers and types, is
    expected to stay small however many files there are.
    """
    spark = records.sparkSession
    layouts = columns.groupBy(*FILE).agg(
        F.array_sort(F.collect_list(F.struct("POSITION", "COLUMN_NAME", "DATA_TYPE"))).alias("layout")
    ).withColumn("LAYOUT_ID", F.substring(F.sha2(F.to_json("layout"), 256), 1, 16))
    records.join(layouts.drop("layout"), FILE).drop("HEADER").write.partitionBy("LAYOUT_ID").parquet(f"{folder}/staged")
    staged = spark.read.schema("PATH string, MODIFIED_AT timestamp_ntz, RECORD_NO bigint, FIELDS array<string>, LAYOUT_ID string")
    kept = [*FILE, "RECORD_NO"]
    for layout_id, layout in layouts.select("LAYOUT_ID", "layout").distinct().collect():
        fields = []
        for name, column in zip(_column_names([c.COLUMN_NAME for c in layout], kept), layout):
            value = F.try_element_at("FIELDS", F.lit(column.POSITION))
            if column.DATA_TYPE != "string":
                value = F.btrim(value, F.lit(" ")).try_cast(column.DATA_TYPE)
            fields.append(value.alias(name))
        mine = staged.parquet(f"{folder}/staged").where(F.col("LAYOUT_ID") == layout_id)
        mine.select(*kept, *fields).write.parquet(f"{folder}/tables/{layout_id}")
