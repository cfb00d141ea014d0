from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from ciranda.operators.concurrency import run_concurrently
from ciranda.plans.maintenance import compact_store
from ciranda.sources.store import Store, get_quarantine_name
from ciranda.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.support.comparing import to_multiset, values


def test_writes_are_isolated_until_published_and_old_versions_stay_readable(
    spark, output
):
    store = Store(spark, output)
    store.replace("numbers", spark.range(2))
    assert "numbers" not in Store(spark, output)
    store.publish()
    store.append("numbers", spark.range(2, 3))
    assert (store["numbers"].count(), Store(spark, output)["numbers"].count()) == (3, 2)
    store.publish()
    assert [
        Store(spark, output, version)["numbers"].count() for version in (1, 2, None)
    ] == [2, 3, 3]


def test_resolves_latest_version_for_any_history_length(spark, output):
    store = Store(spark, output)
    for version in range(10):
        assert Store(spark, output).version == version
        store.publish()


def test_publish_fails_on_concurrent_write_conflict(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.marks["writer"], second_writer.marks["writer"] = "first", "second"
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert Store(spark, output).marks == {"writer": "first"}


def test_append_rejects_schema_mismatch(spark, output):
    store = Store(spark, output)
    store.append("numbers", spark.range(1))
    store.publish()
    with pytest.raises(ValueError, match="cannot take"):
        store.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_replace_partitions_preserves_other_partitions(spark, output):
    df = spark.createDataFrame(
        [("2025-01", 1), ("2025-02", 2), ("2025-03", 3)], "month string, size int"
    )
    store = Store(spark, output)
    store.replace("sizes", df, "month")
    store.publish()
    january_folder = store.folders("sizes")[0]
    february_df = df.filter("size = 2").withColumn("size", lit(20))
    store.replace_partitions("sizes", february_df, "month", ["2025-02", "2025-03"])
    assert to_multiset(store["sizes"]) == to_multiset([("2025-01", 1), ("2025-02", 20)])
    assert january_folder in store.folders("sizes")


@pytest.mark.parametrize("partition_by", [None, "kind"])
@pytest.mark.parametrize("first_refused", [0, 2, 4])
def test_every_row_is_appended_or_quarantined(
    spark, output, partition_by, first_refused
):
    df = spark.range(4).selectExpr(
        "id", "concat('k', id % 2) AS kind", "'too big' AS reason"
    )
    store = Store(spark, output)
    store.append_or_quarantine(
        "t",
        df,
        col("id") >= first_refused,
        ["id", "kind"],
        ["id", "reason"],
        partition_by,
    )
    assert to_multiset(store["t"]) == to_multiset(
        (row_id, f"k{row_id % 2}") for row_id in range(first_refused)
    )
    assert to_multiset(store[get_quarantine_name("t")]) == to_multiset(
        (row_id, "too big") for row_id in range(first_refused, 4)
    )


def test_scratch_scope_cleans_up_only_data_materialized_in_scope(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not scratch_file.exists()
    assert values(unscoped_df, "id") == [0]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))


def test_compaction_merges_appends_and_lists_expired_folders(spark, output):
    store = Store(spark, output)
    store.append("steady", spark.range(1))
    for row_id in range(3):
        store.append("growing", spark.range(row_id, row_id + 1))
        store.publish()
    assert compact_store(spark, output, max_pieces=2).collect() == []

    compacted = Store(spark, output)
    assert (
        sorted(values(compacted["growing"], "id")) == [0, 1, 2]
        and len(compacted.folders("growing")) == 1
    )
    compacted.append("unpublished", spark.range(1))
    expired_folders = values(
        compact_store(spark, output, max_pieces=2, keep_versions=1), "pasta"
    )
    assert sorted(expired_folders) == sorted(
        f"{output}/{run}" for run in store.runs("growing")
    )
