"""Compare queries with their reference SQL and check invariants on columns it does not specify."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from orderlake import plans
from orderlake.events.kinds import KINDS
from orderlake.plans.plain_sql import build_standalone_sql
from orderlake.schemas import ENVELOPE_HEADER, PAYMENT_TERMS, TABLES
from tests.comparing import run_duckdb_query, assert_matches_sql, assert_same_rows

QUERIES = [getattr(plans, name) for name in plans.__all__]
parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.01", "odd"])


@pytest.fixture(scope="module", autouse=True)
def head_start(request, start_query):
    """Start the selected queries concurrently, as one query on small tables leaves cores idle."""
    for test in request.session.items:
        if test.originalname == test_query_matches_its_sql.__name__:
            start_query(test.callspec.params["query"], test.callspec.params["tables"])


@parametrize_datasets
@pytest.mark.parametrize(
    "query", [query for query in QUERIES if build_standalone_sql(query)]
)
def test_query_matches_its_sql(result_of, data_dirs, query, tables):
    assert_matches_sql(result_of(query, tables), query, data_dirs[tables])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_rows_and_uses_only_equi_joins(result_of, query):
    result = result_of(query, "sf0.01")
    assert result.rows
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in result.plan


def test_query_session_rejects_implicit_cross_joins(result_of):
    """Implicit cross joins are rejected session-wide, which also covers intermediate loads."""
    session = result_of(plans.warehouse_refresh, "sf0.01").frame.sparkSession
    with pytest.raises(AnalysisException, match="cartesian product"):
        session.range(2).join(session.range(2)).collect()


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "key", "load"),
    [
        (plans.load_dim_customer, "customer_key", "effective_date"),
        (plans.load_dim_product, "product_key", "effective_date"),
        (plans.dim_product_upsert, "product_key", "effective_date"),
        (plans.dim_payments, "payment_key", "load_no"),
        (plans.load_fact_transactions, "transaction_key", "loaded_on"),
        (plans.dim_customer_history, "customer_key", "customer_key"),
    ],
)
def test_keys_are_unique_positive_and_increase_across_loads(
    result_of, query, key, load, tables
):
    keys = [key for _, key in sorted(result_of(query, tables).pick(load, key))]
    assert all(lower < higher for lower, higher in pairwise([0, *keys]))


@parametrize_datasets
@pytest.mark.parametrize("entity", ["customer", "product"])
def test_star_schema_surrogate_keys_map_one_to_one_to_natural_keys(
    result_of, entity, tables
):
    pairs = set(
        result_of(plans.bus_to_star_schema, tables).pick(
            f"{entity}_key", f"{entity}_id"
        )
    )
    keys, ids = zip(*pairs)
    assert len(pairs) == len(set(keys)) == len(set(ids))


@parametrize_datasets
@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.table)
def test_published_payloads_match_source_feed(result_of, data_dirs, kind, tables):
    payload_rows = []
    for event in result_of(plans.publish_feed_events, tables).rows:
        if event.event_type == kind.event_type:
            payload = json.loads(event.payload)
            data = payload.pop("data")
            assert payload == {
                n: event[n] for n in ENVELOPE_HEADER.names if event[n] is not None
            }
            assert list(data) == TABLES[kind.feed].names
            payload_rows.append(list(data.values()))
    feed_rows = run_duckdb_query(
        data_dirs[tables], f"SELECT coalesce(COLUMNS(*), '') FROM {kind.feed}"
    )
    assert_same_rows(payload_rows, feed_rows)


@parametrize_datasets
def test_sample_larger_than_feeds_contains_all_events(result_of, data_dirs, tables):
    sample = result_of(plans.sample_feed_events, tables)
    events_sql = " UNION ALL ".join(
        f"SELECT '{kind.event_type}', coalesce(order_id, ''), "
        f"coalesce({', '.join([*kind.key[1:], repr('')])}) FROM {kind.feed}"
        for kind in KINDS
    )
    sampled_rows = sample.pick("event_type", "order_id", "line_no")
    assert_same_rows(sampled_rows, run_duckdb_query(data_dirs[tables], events_sql))
    assert sorted(sample.column("send_order")) == list(range(1, len(sample.rows) + 1))


def test_sample_preserves_event_type_distribution(result_of, data_dirs):
    sample = sorted(
        result_of(plans.sample_feed_events, "sf0.1").pick("send_order", "event_type")
    )
    assert [position for position, _ in sample] == list(range(1, 50_001))
    feed_counts = {
        k: run_duckdb_query(data_dirs["sf0.1"], f"SELECT count(*) FROM {k.feed}")[0][0]
        for k in KINDS
    }
    for subset in (sample, sample[:25_000]):
        sample_counts = Counter(event_type for _, event_type in subset)
        for kind, feed_count in feed_counts.items():
            fraction = feed_count / sum(feed_counts.values())
            assert sample_counts[kind.event_type] / len(subset) == pytest.approx(
                fraction, abs=0.02
            )


@parametrize_datasets
def test_replayed_amount_matches_a_source_event(result_of, data_dirs, tables):
    statement = """SELECT event_type, order_id, line_no,
                          CASE event_type WHEN 'ITEM_ADDED' THEN price
                                          WHEN 'PAYMENT_RECEIVED' THEN payment_value END
                   FROM valid_events"""
    replayed = result_of(plans.replay_raw_archive, tables)
    deduped_rows = replayed.pick("event_type", "order_id", "line_no", "amount")
    assert set(map(repr, deduped_rows)) <= set(
        map(repr, run_duckdb_query(data_dirs[tables], statement))
    )


@parametrize_datasets
def test_stream_dedup_emits_each_key_at_most_once_per_hour(
    result_of, data_dirs, tables
):
    statement = """SELECT event_type, order_id, line_no,
                          least(count(*), 1 + date_sub('hour', min(arrival_ts), max(arrival_ts)))
                   FROM valid_events GROUP BY ALL"""
    max_emitted = {
        row[:3]: row[3] for row in run_duckdb_query(data_dirs[tables], statement)
    }
    emitted = result_of(plans.stream_dedup_bounded, tables).rows
    assert all(1 <= row.n_emitted <= max_emitted[row[:3]] for row in emitted)


@parametrize_datasets
def test_payment_keys_map_one_to_one_to_payment_terms(result_of, tables):
    rows = result_of(plans.full_star_refresh, tables).pick(
        "payment_key", *PAYMENT_TERMS
    )
    keyed = {row for row in rows if row[0] is not None}
    assert (
        len(keyed)
        == len({row[0] for row in keyed})
        == len({row[1:] for row in keyed})
        > 1
    )


def test_published_events_are_contiguous_by_partition_key(result_of):
    files = result_of(plans.publish_feed_events, "odd").frame.inputFiles()
    keys_per_file = [pq.read_table(path)["partition_key"].to_pylist() for path in files]
    key_runs = [key for file_keys in keys_per_file for key, _ in groupby(file_keys)]
    assert len(files) > 1 and len(key_runs) == len(set(key_runs))


@parametrize_datasets
def test_only_closed_date_partitions_are_compacted(result_of, data_dirs, tables):
    statement = """SELECT purchase_date, count(DISTINCT date_trunc('month', ingested_at))
                   FROM measured_orders GROUP BY ALL"""
    ingest_month_counts = dict(run_duckdb_query(data_dirs[tables], statement))
    for partition in result_of(plans.compact_order_partitions, tables).rows:
        assert partition.files_before >= ingest_month_counts[partition.purchase_date]
        assert partition.files_after == (
            1 if partition.is_closed else partition.files_before
        )


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_buyer_estimates_are_within_five_percent(result_of, data_dirs, tables):
    exact_rows = run_duckdb_query(
        data_dirs[tables],
        """SELECT DISTINCT purchase_date,
                  count(DISTINCT customer_id) OVER (PARTITION BY purchase_date),
                  count(DISTINCT customer_id) OVER (
                      ORDER BY purchase_date RANGE INTERVAL 29 DAY PRECEDING)
           FROM measured_orders WHERE customer_id <> ''""",
    )
    estimates = result_of(plans.approx_distinct_buyers, tables).rows
    for (day, *estimated), (exact_day, *exact) in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        assert day == exact_day
        assert estimated == pytest.approx(exact, rel=0.05)


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_price_quantiles_are_within_one_percent_in_rank(result_of, data_dirs, tables):
    statement = """SELECT category, list(price ORDER BY price)
                   FROM first_items WHERE isfinite(price) GROUP BY category"""
    prices_by_category = dict(run_duckdb_query(data_dirs[tables], statement))
    for row in result_of(plans.approx_price_quantiles, tables).rows:
        prices = prices_by_category[row.category]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in prices
            assert bisect_right(prices, estimate) / len(prices) >= quantile - 0.01
            assert bisect_left(prices, estimate) / len(prices) <= quantile + 0.01


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_reports_all_hot_keys_and_no_infrequent_keys(result_of, data_dirs, tables):
    fields = ("partition_key", "product_id", "seller_id")
    records = run_duckdb_query(
        data_dirs[tables], f"SELECT {', '.join(fields)} FROM typed_events"
    )
    counts = Counter(
        pair for record in records for pair in zip(fields, record) if pair[1]
    )
    reported = {
        tuple(row[:2]): row[2] for row in result_of(plans.approx_hot_keys, tables).rows
    }
    assert {key for key, n in counts.items() if n >= len(records) * 0.01} <= set(
        reported
    )
    for key, estimate in reported.items():
        assert counts[key] >= len(records) * 0.005
        assert abs(estimate - counts[key]) <= len(records) * 0.005


@pytest.mark.parametrize(
    "query",
    [
        plans.staging_column_profile,
        plans.warehouse_constraint_audit,
        plans.order_event_lateness,
    ],
)
def test_audits_of_empty_tables_report_zero_for_every_check(result_of, query):
    empty_result = result_of(query, "empty")
    assert len(empty_result.rows) == len(result_of(query, "odd").rows)
    assert {row[-1] for row in empty_result.rows} == {0}
