"""Models for purchase-time delivery predictions and freight costs."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import is_finite
from orderlake.functions.text import or_unknown
from orderlake.functions.times import day_of, days_between, is_before, is_late
from orderlake.operators.joins import lookup, lookup_as_of
from orderlake.sources.workspace import materialize
from orderlake.warehouse.staged import Staged

TRAIN_BEFORE = date(2024, 11, 1)

_FEATURES = ["log_promise", "has_promise", "state_pace", "seller_pace"]
# Smoothing prior: each state or seller gets this many pseudo-observations at the global mean.
_PRIOR_ORDERS = 5


def late_delivery_classifier(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each holdout order's probability of late delivery using logistic regression."""
    history, holdout = _build_purchase_features(Staged(spark, data_dir), train_before)
    training = history.withColumn("label", F.col("is_late").cast("double")).where(
        "label IS NOT NULL"
    )
    late_rate = training.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if 0 < late_rate < 1:
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(training)
        holdout = model.transform(holdout)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(late_rate)
    return holdout.select("order_id", "is_late", probability.alias("late_probability"))


def delivery_days_regression(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each holdout order's delivery time in days.

    Linear regression on log-transformed days targets the typical delivery and limits the effect
    of slow outliers. Without training data, the prediction falls back to the promised days.
    """
    history, holdout = _build_purchase_features(Staged(spark, data_dir), train_before)
    training = history.where("log_days IS NOT NULL")
    min_log_days, max_log_days = training.agg(
        F.min("log_days"), F.max("log_days")
    ).first()
    if min_log_days is None:
        log_days = F.col("log_promise")
    elif min_log_days == max_log_days:
        log_days = F.lit(min_log_days)
    else:
        estimator = LinearRegression(
            labelCol="log_days", regParam=1e-4, solver="normal"
        )
        holdout = estimator.fit(training).transform(holdout)
        log_days = F.least(
            F.greatest("prediction", F.lit(min_log_days)), F.lit(max_log_days)
        )
    return holdout.select(
        "order_id", "delivery_days", F.expm1(log_days).alias("predicted_days")
    )


def freight_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base charge and per-kilogram rate for each destination state by least squares."""
    staged = Staged(spark, data_dir)
    freight = F.col("freight_value")
    weight_kg = F.col("product_weight_g") / 1000

    def has_variance(value: Column) -> Column:
        return F.min(value) < F.max(value)

    can_fit = has_variance(weight_kg)
    return (
        staged.described_items()
        .where(is_finite(freight) & (weight_kg > 0))
        .groupBy("state")
        .agg(
            F.count("*").alias("n_items"),
            F.when(can_fit, F.regr_intercept(freight, weight_kg)).alias("base_charge"),
            F.when(can_fit, F.regr_slope(freight, weight_kg)).alias("rate_per_kg"),
            F.when(
                can_fit & has_variance(freight), F.regr_r2(freight, weight_kg)
            ).alias("r_squared"),
        )
    )


def _build_purchase_features(
    staged: Staged, train_before: date
) -> tuple[DataFrame, DataFrame]:
    """Return historical and holdout orders with labels and purchase-time ``features``.

    The features are the promised delivery time and smoothed target encodings of delivery time for
    the customer's state (as of the purchase date) and the seller of the order's first line.
    """
    addresses = staged.daily_customers().select(
        "customer_id", "load_date", "customer_state"
    )
    first_seller = F.min_by("seller_id", "order_item_id").alias("seller_id")
    sellers = staged.first_items().groupBy("order_id").agg(first_seller)
    orders = staged.first_orders().join(sellers, "order_id", "left")
    orders = orders.withColumn("day", day_of("purchase_ts"))
    delivery_days = days_between("purchase_ts", "delivered_ts")
    promised_days = days_between("purchase_ts", "estimated_ts")
    orders = materialize(
        lookup_as_of(orders, addresses, "customer_id", "day", "load_date").select(
            "order_id",
            is_before("day", train_before).alias("is_past"),
            or_unknown("customer_state").alias("state"),
            or_unknown("seller_id").alias("seller"),
            F.log1p(F.greatest(promised_days, F.lit(0))).alias("log_promise"),
            promised_days.isNotNull().alias("has_promise"),
            is_late().alias("is_late"),
            delivery_days.alias("delivery_days"),
            F.when(delivery_days >= 0, F.log1p(delivery_days)).alias("log_days"),
        )
    )

    delivered = orders.where("is_past AND log_days IS NOT NULL")
    global_mean = delivered.agg(F.coalesce(F.avg("log_days"), F.lit(0.0))).first()[0]
    encoding = F.sum(F.col("log_days") - global_mean) / (F.count("*") + _PRIOR_ORDERS)
    for key in ("state", "seller"):
        orders = lookup(
            orders, delivered.groupBy(key).agg(encoding.alias(f"{key}_pace")), key
        )
    orders = materialize(orders.fillna(0.0, ["state_pace", "seller_pace"]))
    orders = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        orders
    )
    return orders.where("is_past"), orders.where("NOT is_past")
