"""A model of modal prices: each commodity's price level and its course over the year.

Prices differ by factors, not by sums, so the model is linear in the logarithm of the
price.  Its terms are the commodity, the commodity times the season of the year (a sine
and a cosine of the day), and the district.  Everything the model knows (labels, codes,
weights) is fitted on the training rows and saved with it; a label it has not seen gets
the average.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DEFAULT_SPLIT_DATE = "2025-07-01"

# Day of the year as an angle.
_SEASON = """
SELECT *, cos(angle) AS season_cos, sin(angle) AS season_sin
FROM (SELECT *, 2 * pi() * dayofyear(CAST(Date AS DATE)) / 365.25 AS angle FROM __THIS__)
"""


def fit_price_model(train: DataFrame) -> PipelineModel:
    """Fit the model on feature rows; rows without a price above 0 say nothing about prices."""
    labels = ["Commodity", "District"]
    stages = [
        SQLTransformer(statement=_SEASON),
        StringIndexer(inputCols=labels, outputCols=[f"{c}_index" for c in labels], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in labels], outputCols=[f"{c}_vector" for c in labels], dropLast=False),
        VectorAssembler(inputCols=["season_cos", "season_sin"], outputCol="time_of_year"),
        Interaction(inputCols=["Commodity_vector", "time_of_year"], outputCol="Commodity_season"),
        VectorAssembler(inputCols=["Commodity_vector", "Commodity_season", "District_vector"], outputCol="features"),
        LinearRegression(labelCol="log_price", predictionCol="log_prediction", regParam=1e-4),
    ]
    rows = train.where(F.col("Modal_Price_Rs_Qtl") > 0).select("Date", *labels, F.log("Modal_Price_Rs_Qtl").alias("log_price"))
    if rows.isEmpty():
        raise ValueError("a price model needs at least one row with a price before the split date")
    return Pipeline(stages=stages).fit(rows)


def predict_prices(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Each row's actual and predicted price."""
    return model.transform(rows).select(
        "Date",
        "District",
        "APMC_Name",
        "Commodity",
        F.col("Modal_Price_Rs_Qtl").alias("actual_price"),
        F.exp("log_prediction").alias("predicted_price"),
    )


def compare_with_median(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """One row: the mean relative error of the model, and of the median training price per commodity."""
    price = F.col("Modal_Price_Rs_Qtl")
    per_commodity = train.groupBy("Commodity").agg(F.percentile(price, 0.5).alias("median_price"))
    overall = train.agg(F.percentile(price, 0.5)).first()[0]
    joined = predictions.where("actual_price > 0").join(per_commodity, "Commodity", "left")

    def error(guess):
        return F.avg(F.abs(guess / F.col("actual_price") - 1))

    return joined.agg(
        F.count("*").alias("n_rows"),
        error(F.col("predicted_price")).alias("model_error"),
        error(F.coalesce("median_price", F.lit(overall))).alias("median_error"),
    )


def train_price_model(spark: SparkSession, features: DataFrame, path: str, split_date: str = DEFAULT_SPLIT_DATE) -> DataFrame:
    """Train on rows before ``split_date``, save the model, and predict the rows from then on.

    The model is saved as ``path/model``, its error beside the median's as ``path/errors``.
    """
    train = features.where(F.col("Date") < F.lit(split_date))
    fit_price_model(train).write().overwrite().save(f"{path}/model")
    later = features.where(F.col("Date") >= F.lit(split_date))
    predictions = predict_prices(later, PipelineModel.load(f"{path}/model"))
    compare_with_median(predictions, train).write.mode("overwrite").parquet(f"{path}/errors")
    errors = spark.read.parquet(f"{path}/errors").first()
    log.info("mean relative error on %d rows: model %s, median price %s", *errors)
    return predictions
