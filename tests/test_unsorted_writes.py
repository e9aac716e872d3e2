"""Tests that partitioned writes use concurrent file writers instead of sorting rows first."""

import pytest
from pyspark.sql import functions as F

from fleetflow.session import (
    MAX_FILE_WRITERS_PER_TASK,
    MAX_FILE_WRITERS_KEY,
    unsorted_writes,
)
from fleetflow.sources.tables import TableSpec
from tests.support import (
    SimulatedCrash,
    collect_sorted_rows,
    sorts_partitioned_writes,
    spy_on_partitioned_writes,
)


@pytest.mark.parametrize("folders", [3, MAX_FILE_WRITERS_PER_TASK + 5])
def test_interleaved_rows_are_written_to_correct_partitions(
    spark, warehouse, monkeypatch, folders
):
    sort_flags = spy_on_partitioned_writes(monkeypatch)
    table = warehouse.table(TableSpec("numbers", "id bigint, part bigint", key="part"))
    table.overwrite(
        spark.range(500, numPartitions=1).withColumn("part", F.col("id") % folders)
    )
    assert list(sort_flags.values()) == [False]
    assert collect_sorted_rows(table.read()) == [
        (row_id, row_id % folders) for row_id in range(500)
    ]


def test_config_is_restored_only_after_last_overlapping_context_exits(spark):
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with pytest.raises(SimulatedCrash), unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert not sorts_partitioned_writes(spark)
        raise SimulatedCrash
    assert sorts_partitioned_writes(spark)


def test_preserves_session_max_file_writers_setting(spark):
    session = spark.newSession()
    session.conf.set(MAX_FILE_WRITERS_KEY, "5")
    with unsorted_writes(session):
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "5"
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "5"
