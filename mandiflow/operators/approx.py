"""Summaries and sketches over quotes: profitability, distinct keys, quantiles, heavy districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The distinct-key sketch has 2 to this power registers.
SKETCH_BITS = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Share of all quotes from which a district counts as busy.
BUSY_SHARE = 0.05


def profitability_summary(features: DataFrame) -> DataFrame:
    """Per (District, Commodity): rows, rows with a ratio, mean and max ratio."""
    r = F.col("Price_to_Cost_Ratio")
    return features.groupBy("District", "Commodity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(r).alias("n_ratio"),
        F.avg(r).alias("mean_price_to_cost"),
        F.max(r).alias("max_price_to_cost"),
    )


def approx_distinct_keys_per_batch(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct keys per batch, estimated by one sketch per batch in one pass.

    The sketch keeps a few kilobytes per batch and merges map-side, so large
    batches never shuffle their keys.  It lists few keys one by one, so small
    batches come out exact; large ones are within about 1 %.
    """
    keys = keys or ["Date", "District", "Commodity"]
    sketch = F.hll_sketch_agg(F.xxhash64(*keys), F.lit(SKETCH_BITS))
    return df.groupBy("batch_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_keys"))


def approx_modal_price_quantiles(df: DataFrame) -> DataFrame:
    """Per commodity: count of modal prices, and p50 and p90 from a quantile sketch."""
    price = F.col("Modal_Price_Rs_Qtl")
    q = F.percentile_approx(price, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        df.where(price.isNotNull())
        .groupBy("Commodity")
        .agg(F.count(price).alias("n_prices"), q.alias("__q"))
        .select(
            "Commodity",
            "n_prices",
            F.col("__q")[0].cast("double").alias("p50"),
            F.col("__q")[1].cast("double").alias("p90"),
        )
    )


def busy_districts(df: DataFrame, share: float = BUSY_SHARE) -> DataFrame:
    """Districts with at least ``share`` of all quotes.

    Counts per district are exact (a map-side combined count per district
    is as cheap as any sketch here); the total is summed over that small
    result.
    """
    counts = df.groupBy("District").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    total = F.sum("approx_rows").over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("approx_rows") / total)
        .where(F.col("share") >= F.lit(share))
        .select("District", "approx_rows", "share")
    )
