"""Helpers for building test inputs and comparing results."""

import math
import os
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetflow.session import build_session
from fleetflow.sources import schemas
from fleetflow.sources.tables import StoredTable

ZONED_TRIPS_SCHEMA = schemas.TRIPS.replace("string", "bigint")
ORDERS_SCHEMA = "period bigint, zone bigint, from_zone bigint, qty bigint"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a local session in a DST time zone; results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_deliveries(raw_df: DataFrame, output_dir: Path) -> str:
    raw_df.write.parquet(
        str(output_dir), mode="append", partitionBy=["pu_year", "pu_month"]
    )
    return str(output_dir)


def deliver(
    source_dir: Path, month: int, *trips: tuple, name: str = "a", without=()
) -> Path:
    """Write a Parquet file of trips to the partition for the given month of 2019."""
    file = source_dir / f"pu_year=2019/pu_month={month}/{name}.parquet"
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schemas.TRIPS, list(trips)).drop_columns(without), file
    )
    return file


def get_table_files(table: StoredTable) -> set[Path]:
    return {Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()}


def sorts_partitioned_writes(spark: SparkSession) -> bool:
    """Return whether Spark plans a sort before a partitioned write under the current config."""
    table = "default.write_probe"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (n int, k int) USING parquet PARTITIONED BY (k)"
    )
    (plan,) = spark.sql(
        f"EXPLAIN INSERT INTO {table} SELECT id, id % 3 FROM range(9)"
    ).first()
    assert "WriteFiles" in plan
    return "Sort [" in plan


def spy_on_partitioned_writes(monkeypatch) -> dict[str, bool]:
    """Return a dict that records, by path, whether each subsequent partitioned write is sorted."""
    is_sorted_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if options.get("partitionBy"):
            is_sorted_by_path[path] = sorts_partitioned_writes(writer._spark)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return is_sorted_by_path


def corrupt_file_preserving_metadata(file: Path) -> None:
    """Overwrite a file with invalid bytes so reads fail, preserving its size and timestamps."""
    file_stat = file.stat()
    file.write_bytes(b"x" * file_stat.st_size)
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    pickup: str, pu_zone, do_zone, minutes: float = 10, distance: float | None = 1.0
) -> tuple:
    return (
        parse_ts(pickup),
        parse_ts(pickup) + timedelta(minutes=minutes),
        distance,
        pu_zone,
        do_zone,
    )


def make_raw_trip(row: tuple, year: int = 2019, month: int = 6) -> tuple:
    """Convert a trip to a raw row in the given year and month partition."""
    return *row, 1, 9.5, None, year, month


def make_route(
    pu_zone: int, do_zone: int, distance: float | None, minutes: int | None = 10
) -> tuple:
    return key(pu_zone, do_zone), pu_zone, do_zone, distance, minutes


def key(pu_zone: int, do_zone: int) -> int:
    return 1_000_000 + 1_000 * pu_zone + do_zone


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [_value_sort_key(value) for value in row])


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-8,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields_floats_last = sorted(
        fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _value_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
