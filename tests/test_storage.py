from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ringworthy.runtime import scratch
from ringworthy.runtime.files import Folder
from ringworthy.runtime.session import run_concurrently
from ringworthy.sources.warehouse import MissingTableError
from ringworthy.stores.batch_log import IDS_PER_RANGE, BatchLog
from ringworthy.stores.keyed_table import KeyedTable
from tests.helpers import get_parquet_mtimes, collect_rows


def make_failing_df(spark):
    fail_on_last_row = F.when(F.col("id") > 7, F.raise_error("lost")).otherwise(1)
    return spark.range(9).withColumn("id", fail_on_last_row)


def test_write_overwrites_table_and_incomplete_write_is_unreadable(spark, warehouse):
    warehouse.write("numbers", spark.range(5))
    assert collect_rows(warehouse.write("numbers", spark.range(1))) == [(0,)]
    with pytest.raises(PySparkException):
        warehouse.write("numbers", make_failing_df(spark))
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    warehouse.write(
        "parts", spark.range(6).withColumn("part", F.col("id") % 3), ["part"]
    )
    original_mtimes = get_parquet_mtimes(warehouse.path("parts/part=0"))
    replacement_df = spark.range(10, 11).withColumn("part", F.col("id") % 3)
    warehouse.replace_partitions("parts", replacement_df, "part", [1, 2])
    assert sorted(collect_rows(warehouse.read("parts"))) == [(0, 0), (3, 0), (10, 1)]
    assert get_parquet_mtimes(warehouse.path("parts/part=0")) == original_mtimes


def test_batch_append_is_idempotent_and_atomic(spark, warehouse):
    log = BatchLog(warehouse, "log", "id bigint")
    log.append(1, spark.range(2))
    log.append(1, spark.range(7))
    with pytest.raises(PySparkException):
        log.append(2, make_failing_df(spark))
    reopened_log = BatchLog(warehouse, "log", "id bigint")
    assert reopened_log.batches() == [1]
    reopened_log.append(2, spark.range(5, 6))
    assert sorted(collect_rows(reopened_log.read())) == [(0,), (1,), (5,)]


def test_keyed_table_matches_reference_dict_across_deletes_and_compaction(
    spark, warehouse
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            warehouse, "table", "k string, v bigint", ["k"], compact_every=3
        )

    rng, snapshots = random.Random(3), [{}]
    for version in range(8):
        changes = {key: rng.randrange(-2, 5) for key in rng.sample([None, *"abcde"], 3)}
        changes_df = spark.createDataFrame(
            pa.table({"k": list(changes), "v": list(changes.values())})
        )
        open_table().upsert(version, changes_df, keep=F.col("v") >= 0)
        snapshots.append({k: v for k, v in (snapshots[-1] | changes).items() if v >= 0})
        assert sorted(collect_rows(open_table().read()), key=str) == sorted(
            snapshots[-1].items(), key=str
        )
    assert dict(collect_rows(open_table().read(before=5))) == snapshots[5]
    assert len({Path(file).parent for file in open_table().read().inputFiles()}) <= 3


def test_key_lookup_prunes_id_range_partitions(spark, warehouse):
    table = KeyedTable(warehouse, "table", "row_id bigint", ["row_id"])
    for version in range(2):
        table.upsert(
            version, spark.range(version, 20 * IDS_PER_RANGE, 2**18).toDF("row_id")
        )
    expected_ids = [1, 17 * IDS_PER_RANGE]
    matched_df = table.matching(
        spark.createDataFrame(pa.table({"row_id": [*expected_ids, 2, -(2**63)]}))
    )
    assert sorted(row.row_id for row in matched_df.collect()) == expected_ids
    scanned_partitions = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert scanned_partitions == {"row_id_range=0", "row_id_range=17"}


def test_replace_writes_only_changed_rows(spark, warehouse):
    table = KeyedTable(warehouse, "table", "id bigint, v bigint", ["id"])
    table.upsert(0, spark.range(100).withColumn("v", F.lit(0)))
    replacement_df = spark.range(1, 101).withColumn(
        "v", (F.col("id") == 50).cast("long")
    )
    table.replace(1, table.read(), replacement_df)
    assert sorted(collect_rows(table.read())) == sorted(collect_rows(replacement_df))
    changes_df = spark.read.parquet(warehouse.path("table/0000000001"))
    assert {row.id for row in changes_df.collect()} == {0, 50, 100}


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path):
    mock_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert Path(scratch.create_folder(mock_session)).parent == tmp_path


def test_scratch_scope_cleans_up_only_its_own_files(spark, tmp_path):
    def create_scratch_file() -> Folder:
        return Folder(spark, scratch.materialize(spark.range(3)).inputFiles()[0])

    unscoped_file = create_scratch_file()
    with scratch.released_afterwards():
        outer_file = create_scratch_file()
        with pytest.raises(ConnectionError), scratch.released_afterwards():
            inner_files = [
                create_scratch_file(),
                *run_concurrently(spark, create_scratch_file),
            ]
            raise ConnectionError
        assert outer_file.exists() and not any(file.exists() for file in inner_files)
    assert (
        unscoped_file.exists()
        and create_scratch_file().exists()
        and not outer_file.exists()
    )

    Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_folder(SimpleNamespace(conf={}, sparkContext=mock_context))
