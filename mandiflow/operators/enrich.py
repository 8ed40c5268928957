"""Attach soil and crop attributes to quotes and fill the imputed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mandiflow import schemas
from mandiflow.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast

# After the lookup joins only these three columns are filled; a missing soil
# row keeps null soil attributes on purpose (features then read as unknown).
IMPUTE_FILLS = {
    "rainfall": 0.0,
    "Typical_Costs_Rs_per_Ha": 0,
    "Average_Yield_Tons_per_Ha": 0.0,
}


def join_soil(df: DataFrame, soil: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left equi-join on exact ``District``; unmatched quotes keep null soil columns.

    Duplicate soil keys multiply quotes; they are not resolved here (see
    ``quality.check_lookup_keys``).
    """
    soil = soil.select("District", *schemas.SOIL_ATTRIBUTES)
    return df.join(bounded_broadcast(soil, max_broadcast_rows), "District", "left")


def join_crop(df: DataFrame, crop: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left equi-join on exact ``Commodity``."""
    crop = crop.select("Commodity", *schemas.CROP_ATTRIBUTES)
    return df.join(bounded_broadcast(crop, max_broadcast_rows), "Commodity", "left")


def impute_constants(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Fill null (and NaN) rainfall, typical cost and yield with zero; nothing else."""
    return df.fillna(dict(fills or IMPUTE_FILLS))


def enrich_with_lookups(df: DataFrame, soil: DataFrame, crop: DataFrame) -> DataFrame:
    """Soil join, crop join, then the three fills, keeping the input's columns first."""
    cols = [c for c in df.columns]
    out = impute_constants(join_crop(join_soil(df, soil), crop))
    return out.select(*cols, *schemas.SOIL_ATTRIBUTES, *schemas.CROP_ATTRIBUTES)
