"""Conform a DataFrame to a fixed output schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pad_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each absent schema column as a typed null (never of null type)."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def select_contract(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns, in its order and types, dropping the rest."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return select_contract(pad_missing_columns(df, schema), schema)
