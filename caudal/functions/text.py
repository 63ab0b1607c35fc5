"""Text cleaning expressions applied to every text column of a table."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def sanitize_delimiters(c: Column) -> Column:
    """Replace each line feed, carriage return and pipe with '+', one for one."""
    return F.translate(c, "\n\r|", "+++")


def strip_newlines_trim(c: Column) -> Column:
    """Delete every line feed and carriage return, then trim leading and trailing spaces."""
    return F.btrim(F.translate(c, "\r\n", ""), F.lit(" "))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def map_text_columns(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every text column in one projection, keeping column order and names."""
    texts = set(text_columns(df))
    return df.select(
        *[fn(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns]
    )


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; two names that collide after upper-casing are an error."""
    upper = [c.upper() for c in df.columns]
    if len(set(upper)) != len(upper):
        raise ValueError(f"column names collide when upper-cased: {df.columns}")
    return df.toDF(*upper)


_SPACES = re.compile(r"\s+")


def normalize_name(value: str | None) -> str | None:
    """Canonical form of a unit name: accents removed, upper case, single inner spaces."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", bare.upper()).strip()


@F.pandas_udf(StringType())
def normalized_name(values: pd.Series) -> pd.Series:
    """Vectorised ``normalize_name`` (Arrow batches)."""
    return values.map(normalize_name, na_action="ignore")
