"""Tests for atomic multi-table commits and the shared scratch folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderlake.schemas import BIGINT, STRING, schema
from orderlake.sources.folder import Folder
from orderlake.sources.lake import open_lake
from orderlake.sources.store import COMPACTION_THRESHOLD, Table
from orderlake.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.comparing import assert_same_rows

LEFT = Table("left", schema(id=BIGINT))
RIGHT = Table("right", schema(id=BIGINT))
SUMS = Table(
    "sums",
    schema(id=BIGINT, n=BIGINT),
    lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
)


@pytest.fixture
def store(lake):
    return lake.store("tables")


def test_writes_are_visible_only_after_commit(spark, store):
    old_snapshot = store.snapshot()
    with store.change() as txn:
        txn.append(LEFT, spark.range(2))
        txn.replace(RIGHT, txn.read(LEFT))
        assert store.read(LEFT).isEmpty()
    assert (store.read(LEFT).count(), store.read(RIGHT).count()) == (2, 2)
    assert old_snapshot.read(LEFT).isEmpty()


def test_failed_transaction_commits_nothing(spark, store):
    store.replace(LEFT, spark.range(1))
    with pytest.raises(RuntimeError), store.change(position=5) as txn:
        txn.replace(LEFT, spark.range(7))
        raise RuntimeError("stopped midway")
    assert_same_rows(store.read(LEFT), [(0,)])
    assert not store.snapshot().covers(5)


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.replace(LEFT, spark.range(7))
        store.replace(LEFT, spark.range(1))
    assert_same_rows(store.read(LEFT), [(0,)])


def test_create_if_missing_rejects_schema_mismatch(spark, store):
    store.replace(LEFT, spark.range(1))
    with pytest.raises(ValueError, match="another schema"), store.change() as txn:
        txn.create_if_missing(Table("left", schema(id=STRING)))


def test_finds_latest_manifest_after_many_commits(store):
    for position in range(40):
        assert store.version() == position
        assert not store.snapshot().covers(position)
        with store.change(position):
            pass
        assert store.snapshot().covers(position)


def test_compaction_merges_small_upserts_and_skips_large_folder(spark, store):
    def append_rows(num_rows: int) -> list[str]:
        with store.change() as txn:
            txn.append(SUMS, spark.range(0, num_rows, 1, 1).selectExpr("id", "1L AS n"))
        return store.snapshot().folders(SUMS)

    [large_folder] = append_rows(200_000)
    *_, folders = (append_rows(num_rows) for num_rows in range(1, 21))
    assert large_folder in folders and len(folders) == 1 + 1 + 20 - COMPACTION_THRESHOLD
    assert_same_rows(
        store.read(SUMS).where("n > 1"), [(key, 21 - key) for key in range(20)]
    )
    assert_same_rows(
        store.snapshot().read(SUMS, lambda df: df.where("id = 1")), [(1, 20)]
    )


def test_rewrite_affects_only_folders_with_matching_rows(spark, store):
    with store.change() as txn:
        for start in (0, 10):
            txn.append(LEFT, spark.range(start, start + 2))
        unaffected_folder = txn.folders(LEFT)[0]
        txn.rewrite(LEFT, F.col("id") == 11, lambda df: df.selectExpr("-id AS id"))
    assert store.snapshot().folders(LEFT)[0] == unaffected_folder
    assert_same_rows(store.read(LEFT), [(0,), (1,), (-10,), (-11,)])


def test_retired_folders_exclude_retained_versions_and_open_transactions(spark, store):
    assert store.retired_folders() == []
    store.replace(RIGHT, spark.range(1))
    version_folders = []
    for num_rows in range(3):
        store.replace(LEFT, spark.range(num_rows))
        version_folders += store.snapshot().folders(LEFT)
    with store.change() as txn:
        txn.replace(LEFT, spark.range(9))
        assert store.retired_folders(keep_versions=1) == sorted(version_folders[:2])
        assert store.retired_folders(keep_versions=2) == version_folders[:1]
        assert store.retired_folders(keep_versions=99) == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    before_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(before_df)
        assert exists(scoped_df)
    after_df = materialize(before_df)
    assert [exists(df) for df in (before_df, scoped_df, after_df)] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_open_lake_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with open_lake(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf
