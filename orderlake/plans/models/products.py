"""Category demand forecasting and product category classification."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import day_of, is_before
from orderlake.schemas import PRODUCT_MEASURES
from orderlake.sources.workspace import materialize
from orderlake.warehouse.staged import Staged

# Half-life of the exponential decay applied to weekly weights.
_HALF_LIFE_WEEKS = 13
# A week is an outlier if its relative deviation from the centered nine-week median exceeds this.
_UNUSUAL = 0.15
# Weight floor, so outliers and very old weeks matter only when there is no other training data.
_MIN_WEIGHT = 1e-9


def category_demand_forecast(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Forecast daily units per category for the last ``days`` days, training on earlier sales.

    Daily sales per category are too noisy to fit directly, so the forecast extrapolates the
    overall weekly trend and allocates it by weekday and category share. Outlier weeks, such as
    promotions or bulk orders, get negligible weight in the trend and in both shares.
    """
    staged = Staged(spark, data_dir)
    sales = materialize(
        staged.with_product(staged.sold_items())
        .groupBy("category", day_of("purchase_ts").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    train_end = F.lit(sales.agg(F.date_sub(F.max("day"), days)).first()[0]).cast("date")
    weeks_ago = F.floor(F.datediff(train_end, "day") / 7)
    history = sales.withColumn("week", weeks_ago).where("week >= 0")
    weekly_sales = _get_weighted_weekly_sales(history)
    weighted = history.join(weekly_sales, "week").withColumn(
        "units", F.col("n") * F.col("weight")
    )

    weekday_aggs = [
        F.sum(F.when(F.weekday("day") == d, F.col("units"))) for d in range(7)
    ]
    weekday_units = [units or 0.0 for units in weighted.agg(*weekday_aggs).first()]
    weekday_share = safe_divide(
        F.lit(weekday_units)[F.weekday("day")], F.lit(sum(weekday_units))
    )
    predicted = (
        _fit_trend(weekly_sales, weeks_ago) * weekday_share * F.col("category_share")
    )
    return (
        weighted.groupBy("category")
        .agg(
            safe_divide(F.sum("units"), F.lit(sum(weekday_units))).alias(
                "category_share"
            )
        )
        .withColumn("day", F.explode(F.sequence(train_end + 1, train_end + days)))
        .join(sales, ["category", "day"], "left")
        .select(
            "category",
            F.col("day").alias("forecast_date"),
            F.coalesce("n", F.lit(0)).alias("actual_items"),
            predicted.alias("predicted_items"),
        )
    )


def missing_category_prediction(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the category of uncategorised and newly loaded products from numeric attributes.

    Uses Gaussian naive Bayes on log-transformed features, with mean imputation for missing values.
    """
    staged_category = F.when(
        is_non_empty("product_category_name"), F.col("product_category_name")
    )
    products = materialize(
        Staged(spark, data_dir)
        .latest_products()
        .withColumn("staged_category", staged_category)
    )
    is_train = (
        is_before("load_date", train_before) & F.col("staged_category").isNotNull()
    )
    log_cols = [
        F.log1p(F.when(F.col(name) > 0, F.col(name))) for name in PRODUCT_MEASURES
    ]
    n_train, *means = (
        products.where(is_train).agg(F.count("*"), *map(F.avg, log_cols)).first()
    )
    imputed = [
        F.coalesce(c, F.lit(mean or 0.0))
        for c, mean in zip(log_cols, means, strict=True)
    ]
    products = products.withColumn("features", array_to_vector(F.array(*imputed)))

    train_df = products.where(is_train)
    inference_df = products.where(~is_train)
    if n_train:
        indexer = StringIndexer(inputCol="staged_category", outputCol="label").fit(
            train_df
        )
        model = NaiveBayes(modelType="gaussian").fit(indexer.transform(train_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        inference_df = label_decoder.transform(model.transform(inference_df))
    else:
        inference_df = inference_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    return inference_df.select("product_id", "staged_category", "predicted_category")


def _get_weighted_weekly_sales(history: DataFrame) -> DataFrame:
    """Return the units ``sold`` and the training ``weight`` for each ``week`` with sales."""
    week, sold = F.col("week"), F.col("sold")
    median = F.percentile(sold, 0.5).over(Window.orderBy(week).rangeBetween(-4, 4))
    decay = F.when(
        F.abs(sold / median - 1) <= _UNUSUAL, F.pow(0.5, week / _HALF_LIFE_WEEKS)
    )
    weekly_sales = history.groupBy(week).agg(F.sum("n").alias("sold"))
    return weekly_sales.withColumn("weight", F.greatest(decay, F.lit(_MIN_WEIGHT)))


def _fit_trend(weekly_sales: DataFrame, target_week: Column) -> Column:
    """Fit a weighted least-squares line to weekly sales and evaluate it at ``target_week``.

    Regularization shrinks the slope toward zero when there are few weeks.
    """

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("weight")) / F.sum("weight")

    week, sold = F.col("week"), F.col("sold")
    variance = mean(week * week) - mean(week) ** 2
    slope = (mean(week * sold) - mean(week) * mean(sold)) / (variance + 1)
    intercept, fitted_slope = weekly_sales.agg(
        mean(sold) - slope * mean(week), slope
    ).first()
    return F.greatest(F.lit(intercept) + F.lit(fitted_slope) * target_week, F.lit(0.0))
