"""Predefined queries.

Each query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` contains the tables
in ``schemas.TABLES`` as ``<name>.parquet``. Queries that write data read it back for their result.
They write to the lake at ``lake_dir`` if given, or to a new lake in the shared directory.
"""

from orderlake.plans.ingest.bus import (
    parse_envelopes,
    quarantine_bad_events,
    replay_raw_archive,
    stream_consumer,
    stream_items,
    stream_orders,
    stream_payments,
    stream_raw_archive,
)
from orderlake.plans.ingest.end_to_end import (
    bus_to_star_schema,
    continuous_warehouse_sync,
)
from orderlake.plans.ingest.feeds import (
    feeds_to_lake,
    publish_feed_events,
    sample_feed_events,
)
from orderlake.plans.ingest.files import (
    rejected_file_lines,
    stage_customer_files,
    stage_processed_files,
    stage_product_files,
)
from orderlake.plans.ingest.partitions import (
    catalog_partitions,
    compact_order_partitions,
    live_catalog_sync,
    orders_date_range,
)
from orderlake.plans.live.tables import (
    stream_category_sales,
    stream_dedup_bounded,
    stream_event_counts,
    stream_key_sessions,
    stream_latest_order_status,
    stream_order_balance,
    stream_order_milestones,
    stream_order_payment_join,
    stream_sliding_payments,
    stream_status_transitions,
)
from orderlake.plans.models.customers import (
    category_recommendations,
    customer_segments,
    product_recommendations,
)
from orderlake.plans.models.delivery import (
    delivery_days_regression,
    freight_cost_fit,
    late_delivery_classifier,
)
from orderlake.plans.models.products import (
    category_demand_forecast,
    missing_category_prediction,
)
from orderlake.plans.quality.bus import (
    approx_hot_keys,
    bus_duplicate_report,
    bus_shard_load,
    order_event_lateness,
    payload_schema_drift,
)
from orderlake.plans.quality.layers import (
    fact_fanout_audit,
    ingestion_lag,
    layer_reconciliation,
)
from orderlake.plans.quality.orders import (
    double_submitted_orders,
    item_number_gaps,
    order_payment_reconciliation,
    order_timeline_violations,
    payment_pairing_loss,
)
from orderlake.plans.quality.staging import (
    staging_column_profile,
    staging_dedup,
    untracked_dimension_changes,
    warehouse_constraint_audit,
)
from orderlake.plans.reports.customers import (
    approx_distinct_buyers,
    customer_cohort_retention,
    customer_identity_groups,
    customer_rfm,
)
from orderlake.plans.reports.delivery import (
    delivery_stage_percentiles,
    freight_by_weight_band,
    late_rate_by_state,
    open_order_backlog,
    order_funnel,
    seller_scorecard,
)
from orderlake.plans.reports.payments import installment_cash_schedule, payment_mix
from orderlake.plans.reports.products import (
    approx_price_quantiles,
    frequent_category_sets,
    price_outliers,
    product_abc_classes,
    product_copurchase_rank,
    product_pair_affinity,
    top_products_per_category,
)
from orderlake.plans.reports.sales import (
    daily_sales,
    monthly_category_growth,
    rolling_seller_revenue,
    sales_cube,
    top_categories,
)
from orderlake.plans.star.corrections import (
    fact_inferred_members,
    fact_restate_from_replay,
)
from orderlake.plans.star.dimensions import (
    dim_customer_history,
    dim_date,
    dim_payments,
    dim_product_upsert,
    load_dim_customer,
    load_dim_product,
)
from orderlake.plans.star.erasure import erase_lapsed_customers
from orderlake.plans.star.facts import (
    assign_surrogate_keys,
    fact_asof_dimensions,
    fact_merge_late_payments,
    fact_orders,
    fact_pending_items,
    full_star_refresh,
    load_fact_transactions,
    star_quarterly_sales,
    warehouse_refresh,
)

__all__ = [
    "approx_distinct_buyers",
    "approx_hot_keys",
    "approx_price_quantiles",
    "assign_surrogate_keys",
    "bus_duplicate_report",
    "bus_shard_load",
    "bus_to_star_schema",
    "catalog_partitions",
    "category_demand_forecast",
    "category_recommendations",
    "compact_order_partitions",
    "continuous_warehouse_sync",
    "customer_cohort_retention",
    "customer_identity_groups",
    "customer_rfm",
    "customer_segments",
    "daily_sales",
    "delivery_days_regression",
    "delivery_stage_percentiles",
    "dim_customer_history",
    "dim_date",
    "dim_payments",
    "dim_product_upsert",
    "double_submitted_orders",
    "erase_lapsed_customers",
    "fact_asof_dimensions",
    "fact_fanout_audit",
    "fact_inferred_members",
    "fact_merge_late_payments",
    "fact_orders",
    "fact_pending_items",
    "fact_restate_from_replay",
    "feeds_to_lake",
    "freight_by_weight_band",
    "freight_cost_fit",
    "frequent_category_sets",
    "full_star_refresh",
    "ingestion_lag",
    "installment_cash_schedule",
    "item_number_gaps",
    "late_delivery_classifier",
    "late_rate_by_state",
    "layer_reconciliation",
    "live_catalog_sync",
    "load_dim_customer",
    "load_dim_product",
    "load_fact_transactions",
    "missing_category_prediction",
    "monthly_category_growth",
    "open_order_backlog",
    "order_event_lateness",
    "order_funnel",
    "order_payment_reconciliation",
    "order_timeline_violations",
    "orders_date_range",
    "parse_envelopes",
    "payload_schema_drift",
    "payment_mix",
    "payment_pairing_loss",
    "price_outliers",
    "product_abc_classes",
    "product_copurchase_rank",
    "product_pair_affinity",
    "product_recommendations",
    "publish_feed_events",
    "quarantine_bad_events",
    "rejected_file_lines",
    "replay_raw_archive",
    "rolling_seller_revenue",
    "sales_cube",
    "sample_feed_events",
    "seller_scorecard",
    "stage_customer_files",
    "stage_processed_files",
    "stage_product_files",
    "staging_column_profile",
    "staging_dedup",
    "star_quarterly_sales",
    "stream_category_sales",
    "stream_consumer",
    "stream_dedup_bounded",
    "stream_event_counts",
    "stream_items",
    "stream_key_sessions",
    "stream_latest_order_status",
    "stream_order_balance",
    "stream_order_milestones",
    "stream_order_payment_join",
    "stream_orders",
    "stream_payments",
    "stream_raw_archive",
    "stream_sliding_payments",
    "stream_status_transitions",
    "top_categories",
    "top_products_per_category",
    "untracked_dimension_changes",
    "warehouse_constraint_audit",
    "warehouse_refresh",
]
