"""End-to-end CLI test of the deployment lifecycle, using synthetic CSV files."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame

from orderlake import schemas
from orderlake.cli import main
from orderlake.events.kinds import ORDER
from orderlake.warehouse.refresh import join_fact_to_dimensions
from tests.comparing import assert_same_rows
from tests.conftest import configured


def write_csv(path: Path, schema, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(schema.names), *lines, ""]))
    return str(path)


def test_feeds_populate_star_schema_and_reports(spark, lake, tmp_path, capsys):
    def run_cli(*args: str) -> None:
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            main([*args, "--lake", lake.root])

    def run_query(*args: str) -> DataFrame:
        output_path = str(tmp_path / uuid4().hex)
        run_cli(*args, "--out", output_path)
        return spark.read.parquet(output_path)

    def publish_order(order_id: str, price: str) -> None:
        feeds = {
            "orders": f"{order_id},c1, Shipped ,2025-03-01 10:00:00,,,,",
            "items": f"{order_id},1,p1,s1,,{price},1.00",
            "payments": f"{order_id},1,VOUCHER,1,{price}",
        }
        paths = {
            name: write_csv(
                tmp_path / f"{name}.csv", schemas.TABLES[f"feed_{name}"], line
            )
            for name, line in feeds.items()
        }
        run_cli("publish", *[f"--{name}={path}" for name, path in paths.items()])

    write_csv(
        Path(lake.landing("customers"), "1.csv"),
        schemas.CUSTOMER_FILE,
        "c1,u1,1,here,QA",
    )
    write_csv(
        Path(lake.landing("products"), "1.csv"), schemas.PRODUCT_FILE, "p1,tools,,,,,,,"
    )
    publish_order("o1", "10.50")
    run_cli("sync", "--once", "--database", "synced")
    assert spark.sql("SHOW PARTITIONS synced.orders").collect() == [
        ("purchase_date=2025-03-01",)
    ]
    payments_sql = """SELECT calendar_date, payment_type, paid_total FROM fact_orders
              JOIN dim_payments USING (payment_key) JOIN dim_date ON date_key = purchase_date_key"""
    assert_same_rows(
        run_query("sql", payments_sql),
        [(date(2025, 3, 1), "voucher", Decimal("10.50"))],
    )

    write_csv(
        Path(lake.landing("customers"), "2.csv"),
        schemas.CUSTOMER_FILE,
        "c1,u1,1,there,QB",
    )
    publish_order("o1", "99.00")
    publish_order("o2", "4.00")
    publish_order("o2", "99.00")
    run_cli("consume", "--once")
    run_cli("stage", "--once")
    run_cli("refresh")
    assert_same_rows(
        join_fact_to_dimensions(lake.warehouse.snapshot()).select(
            "order_id", "order_status", "customer_state", "payment_type", "item_price"
        ),
        [
            ("o1", "shipped", "QA", "voucher", Decimal("10.50")),
            ("o2", "shipped", "QB", "voucher", Decimal("4.00")),
        ],
    )

    report_path = str(tmp_path / "report")
    main(["query", "daily_sales", "--data-dir", lake.staging, "--out", report_path])
    assert_same_rows(
        spark.read.parquet(report_path),
        [(date(2025, 3, 1), 2, 1, 2, Decimal("14.50"), Decimal("2.00"))],
    )

    sales_by_state_sql = """SELECT customer_state, is_weekend, sum(item_price)
                  FROM fact_order_transactions JOIN dim_customer USING (customer_key)
                  JOIN dim_date ON date_key = purchase_date_key GROUP BY ALL"""
    assert_same_rows(
        run_query("sql", sales_by_state_sql), [("QA", True, 10.5), ("QB", True, 4)]
    )
    assert run_query("reconcile", "--keys").isEmpty()
    run_cli("retired", "warehouse", "--keep-versions", "1")
    retired = [Path(line).parent.name for line in capsys.readouterr().out.split()]
    assert retired == ["dim_date", "fact_order_transactions_waiting"]

    run_cli("live", "category_sales", "event_counts", "--once")
    sales_df = run_query(
        "sql", "SELECT category, sum(revenue) FROM category_sales GROUP BY ALL"
    )
    assert_same_rows(sales_df, [("tools", Decimal("14.50"))])
    assert_same_rows(
        run_query("sql", "SELECT sum(n_events) FROM event_counts"), [(12,)]
    )
    run_cli("replay")
    assert_same_rows(run_query("sql", "SELECT count(*) FROM replayed_orders"), [(2,)])
    run_cli("compact", "--before", "2025-04-01", "--database", "synced")
    assert (
        lake.read_processed(ORDER).selectExpr("input_file_name()").distinct().count()
        == 1
    )
    run_cli("register", "--database", "from_cli")
    assert spark.table("from_cli.orders").count() == 2
