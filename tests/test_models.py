"""Tests for model accuracy on held-out data and behaviour on sparse or edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from orderlake import plans
from tests.comparing import run_duckdb_query, assert_same_rows
from tests.made_up import EdgeCaseGenerator, write_tables

PURCHASES_SQL = """SELECT customer_id, product_id, min(coalesce(nullif(seller_id, ''), 'unknown'))
               FROM sold_items WHERE customer_id <> '' AND product_id <> ''
               AND purchase_date {} DATE '2024-11-01' GROUP BY ALL"""


def test_late_delivery_classifier_meets_auc_threshold(result_of):
    scored = result_of(plans.late_delivery_classifier, "sf0.1").pick(
        "is_late", "late_probability"
    )
    is_late, probability = map(
        np.array, zip(*[row for row in scored if row[0] is not None])
    )
    ranks = pd.Series(probability).rank().to_numpy()
    roc_auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert roc_auc >= 0.70


def test_delivery_days_regression_beats_median_baseline(result_of, data_dirs):
    sql = """SELECT median(delivery_days) FROM first_orders
                   WHERE delivery_days >= 0 AND purchase_date < DATE '2024-11-01'"""
    [(median,)] = run_duckdb_query(data_dirs["sf0.1"], sql)
    scored = result_of(plans.delivery_days_regression, "sf0.1")
    valid_rows = [row[1:] for row in scored.rows if row[1] is not None and row[1] >= 0]
    actual, predicted = np.array(valid_rows).T
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - median).mean()


@pytest.mark.parametrize("train_before", [date.min, date(2024, 11, 1)])
@pytest.mark.parametrize(
    ("query", "highest"),
    [(plans.late_delivery_classifier, 1), (plans.delivery_days_regression, 99)],
)
def test_every_order_is_scored_even_without_training_data(
    spark, data_dirs, query, highest, train_before
):
    scores = [row[2] for row in query(spark, data_dirs["odd"], train_before).collect()]
    assert scores and all(0 <= score <= highest for score in scores)


@pytest.mark.parametrize(
    "query", [plans.late_delivery_classifier, plans.delivery_days_regression]
)
def test_post_purchase_data_does_not_leak_into_scores(
    spark, data_dirs, tmp_path, query
):
    tables = EdgeCaseGenerator().tables()
    for order in tables["stg_orders"]:
        if order["purchase_ts"] >= datetime(2024, 11, 1):
            future_ts = order["purchase_ts"] + timedelta(days=90)
            order["order_status"] = "lost"
            order.update(
                approved_ts=future_ts, carrier_ts=future_ts, delivered_ts=future_ts
            )
    before, after = (
        [(row[0], row[2]) for row in query(spark, data_dir).collect()]
        for data_dir in (data_dirs["odd"], write_tables(tmp_path, **tables))
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_customer_clusters_are_compact_and_converged(result_of, tables):
    result = result_of(plans.customer_segments, tables)
    log_rfm = np.log1p(
        np.array(result.pick("recency_days", "frequency", "monetary"), float).clip(0)
    )
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = np.array(result.column("segment"))
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize(
    ("query", "bar"),
    [(plans.product_recommendations, 0.5), (plans.category_recommendations, 1.2)],
)
def test_recommendations_predict_held_out_purchases(result_of, data_dirs, query, bar):
    history = defaultdict(set)
    for customer, product, _ in run_duckdb_query(
        data_dirs["sf0.1"], PURCHASES_SQL.format("<")
    ):
        history[customer].add(product)
    held_out = {
        row[:2]
        for row in run_duckdb_query(data_dirs["sf0.1"], PURCHASES_SQL.format(">="))
    }
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in [p for p in popular[: len(purchased) + 5] if p not in purchased][
            :5
        ]
    }
    result = result_of(query, "sf0.1")
    recommendations = set(result.pick("customer_id", "product_id"))

    def count_customers_with_hit(pairs: set) -> int:
        return len({customer for customer, _ in pairs & held_out})

    assert Counter(customer for customer, _ in recommendations) == dict.fromkeys(
        history, 5
    )
    assert len({product for _, product in recommendations}) >= 20
    assert count_customers_with_hit(recommendations) >= bar * count_customers_with_hit(
        baseline
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_category_recommendations_exclude_purchases_and_rank_top_category_first(
    result_of, data_dirs, tables
):
    sql = """SELECT product_id, arg_max_null(nullif(product_category_name, ''), load_seq)
               FROM stg_products WHERE load_date < DATE '2024-11-01' GROUP BY ALL"""
    category_by_product = dict(run_duckdb_query(data_dirs[tables], sql))
    history = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, _ in run_duckdb_query(
        data_dirs[tables], PURCHASES_SQL.format("<")
    ):
        history[customer].add(product)
    for row in sorted(result_of(plans.category_recommendations, tables).rows):
        recommendations[row.customer_id].append(row)

    products = set().union(*history.values())
    for customer, purchased in history.items():
        rows, candidates = recommendations[customer], products - purchased
        assert [row.rank_no for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert all(
            row.category == category_by_product.get(row.product_id) for row in rows
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        counts = Counter(filter(None, map(category_by_product.get, purchased)))
        top_categories = {
            name for name, n in counts.items() if n == max(counts.values())
        }
        if top_categories & set(map(category_by_product.get, candidates)):
            assert rows[0].category in top_categories


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_recommendations_match_brute_force_scoring(result_of, data_dirs, tables):
    purchases = run_duckdb_query(data_dirs[tables], PURCHASES_SQL.format("<"))
    buyer_counts = Counter(product for _, product, _ in purchases)
    sales = Counter((product, seller) for _, product, seller in purchases)
    seller_by_product = dict(
        sorted(sales, key=lambda sale: (sales[sale], sale[1].encode()))
    )
    sales_by_seller = Counter(seller_by_product[product] for _, product, _ in purchases)
    history = defaultdict(set)
    for customer, product, _ in purchases:
        history[customer].add(product)

    def has_same_seller(pair: tuple) -> bool:
        return seller_by_product[pair[0]] == seller_by_product[pair[1]]

    baskets = [purchased for purchased in history.values() if len(purchased) > 1]
    observed_rate = np.mean(
        [
            np.mean([*map(has_same_seller, permutations(basket, 2))])
            for basket in baskets
        ]
    )
    chance_pairs = sum(
        buyer_counts[a] * buyer_counts[b]
        for a, b in filter(has_same_seller, permutations(buyer_counts, 2))
    )
    loyalty = np.clip(observed_rate - chance_pairs / len(purchases) ** 2, 0.01, 0.99)

    recommendations = defaultdict(list)
    for row in sorted(result_of(plans.product_recommendations, tables).rows):
        recommendations[row.customer_id].append(row)
    for customer, purchased in history.items():
        seller_counts = Counter(seller_by_product[product] for product in purchased)
        scores = {
            product: loyalty
            * seller_counts[seller_by_product[product]]
            * n
            / sales_by_seller[seller_by_product[product]]
            + (1 - loyalty) * n / len(purchases)
            for product, n in buyer_counts.items()
            if product not in purchased
        }
        top_scores, actual = (
            sorted(scores.values(), reverse=True)[:5],
            recommendations[customer],
        )
        assert [rec.rank_no for rec in actual] == list(range(1, len(top_scores) + 1))
        assert [rec.score for rec in actual] == pytest.approx(top_scores)
        assert [scores[rec.product_id] for rec in actual] == pytest.approx(top_scores)


def test_forecast_beats_seasonal_naive_baseline(result_of, data_dirs):
    sql = "SELECT category, purchase_date, count(*) FROM sold_items GROUP BY ALL"
    sales = Counter(
        {
            (category, day): n
            for category, day, n in run_duckdb_query(data_dirs["sf0.1"], sql)
        }
    )
    forecast = result_of(plans.category_demand_forecast, "sf0.1").rows
    start = min(row.forecast_date for row in forecast)
    error = naive_error = 0
    for category, day, actual, predicted in forecast:
        same_weekday = start + timedelta(days=(day - start).days % 7 - 7)
        error += (actual - predicted) ** 2
        naive_error += (actual - sales[category, same_weekday]) ** 2
    assert error < naive_error


def test_forecast_follows_trend_and_ignores_outlier(spark, tmp_path):
    orders, items = [], []
    for day_index in range(30 * 7):
        timestamp = datetime(2024, 1, 1) + timedelta(days=day_index)
        units = (20 + day_index // 7) * (1 if timestamp.weekday() >= 5 else 2) + 500 * (
            day_index == 150
        )
        order = {"order_id": str(day_index), "ingested_at": timestamp}
        orders.append(order | {"purchase_ts": timestamp})
        items += [order | {"order_item_id": line} for line in range(units)]
    data_dir = write_tables(tmp_path, stg_orders=orders, stg_items=items)
    forecast = plans.category_demand_forecast(spark, data_dir).collect()
    assert len(forecast) == 28
    for row in forecast:
        assert row.predicted_items == pytest.approx(row.actual_items, rel=0.01)


def test_forecast_is_finite_for_sparse_sales(result_of):
    predictions = result_of(plans.category_demand_forecast, "odd").column(
        "predicted_items"
    )
    assert predictions and all(0 <= value < math.inf for value in predictions)


def test_category_prediction_beats_majority_class_baseline(result_of, data_dirs):
    sql = """SELECT product_category_name FROM latest_products
                   WHERE product_category_name <> '' AND load_date < DATE '2024-07-01'"""
    train_counts = Counter(
        category for (category,) in run_duckdb_query(data_dirs["sf0.1"], sql)
    )
    [(majority_class, _)] = train_counts.most_common(1)
    rows = result_of(plans.missing_category_prediction, "sf0.1").rows
    assert {row.predicted_category for row in rows} <= set(train_counts)
    n_correct = sum(row.staged_category == row.predicted_category for row in rows)
    assert n_correct >= 2 * sum(row.staged_category == majority_class for row in rows)


def test_no_category_is_predicted_without_training_data(spark, data_dirs):
    rows = plans.missing_category_prediction(
        spark, data_dirs["odd"], date.min
    ).collect()
    assert {row.predicted_category for row in rows} == {None}
