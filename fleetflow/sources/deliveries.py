"""Read monthly deliveries of raw trips, partitioned as ``pu_year=<year>/pu_month=<month>``."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from fleetflow.operators.trips import TRIP_COLUMNS
from fleetflow.sources import files
from fleetflow.sources.schemas import RAW_TRIPS

DELIVERY_GLOB = "pu_year=*/pu_month=*"

# Sentinel SQL literal for each data type, chosen so that it never occurs in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent column 6f1c29d4b7e8'",
    "array<string>": "array('absent column 6f1c29d4b7e8')",
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "float": "-3.1415927E37F",
    "double": "-3.141592653589793E307D",
    "timestamp": "TIMESTAMP '1601-02-03 04:05:06.070809Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-02-03 04:05:06.070809'",
}


class Delivery(NamedTuple):
    """A delivery month. Late-arriving rows have pickup times in earlier months."""

    year: int
    month: int

    def __str__(self) -> str:
        return str(self.year * 100 + self.month)


# A source without year and month partitions is treated as a single delivery.
UNPARTITIONED_DELIVERY = Delivery(0, 0)


def list_deliveries(spark: SparkSession, source: str) -> list[Delivery]:
    """List the deliveries under ``source``, oldest first, using only the partition paths."""
    return sorted(set(_list_delivery_folders(spark, source).values()))


def delivery_fingerprints(spark: SparkSession, source: str) -> dict[Delivery, str]:
    """Hash each delivery's file names, sizes and modification times without opening the files."""
    reader = spark.read.format("binaryFile")
    if folders := _list_delivery_folders(spark, source):
        reader = reader.option("basePath", source)
    files_df = reader.load(list(folders) or source)
    if "pu_month" not in files_df.columns:
        files_df = files_df.withColumns({"pu_year": F.lit(0), "pu_month": F.lit(0)})
    file_name = F.substring_index("path", "/", -1)
    digests_df = files_df.groupBy("pu_year", "pu_month").agg(
        F.count("*"),
        F.hex(F.bit_xor(F.xxhash64(file_name, "length", "modificationTime"))),
    )
    return {
        Delivery(year, month): f"{count} files, {digest}"
        for year, month, count, digest in digests_df.collect()
    }


def read_deliveries(
    spark: SparkSession, source: str, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read ``deliveries``, listing only their files, and add a ``delivery`` column (yyyyMM)."""
    if UNPARTITIONED_DELIVERY in deliveries:
        return read_raw_trips(spark, source).withColumn("delivery", F.lit(0))
    folders = [
        path
        for path, delivery in _list_delivery_folders(spark, source).items()
        if delivery in deliveries
    ]
    reader = spark.read.option("basePath", source) if folders else spark.read
    raw_df = read_with_required_columns(
        reader, folders, StructType.fromDDL(RAW_TRIPS), TRIP_COLUMNS
    )
    return raw_df.withColumn("delivery", F.col("pu_year") * 100 + F.col("pu_month"))


def read_raw_trips(spark: SparkSession, source: str) -> DataFrame:
    """Read all deliveries, including the partition columns.

    An unpartitioned source is read as a flat table that stores those columns in its files. The
    read fails if a file is missing any of the five trip columns.
    """
    folders = list(_list_delivery_folders(spark, source))
    reader = spark.read.option("basePath", source) if folders else spark.read
    schema = StructType.fromDDL(RAW_TRIPS)
    return read_with_required_columns(
        reader, folders or [source], schema, TRIP_COLUMNS, every_row=False
    )


def read_with_required_columns(
    reader: DataFrameReader | DataStreamReader,
    paths: Sequence[str],
    schema: StructType,
    required_columns: Collection[str],
    every_row: bool = True,
) -> DataFrame:
    """Read Parquet, failing the job on any row from a file that is missing a required column.

    Spark fills missing columns with nulls, so cleaning would silently drop the whole file. Instead,
    required columns default to a sentinel value that is checked in the same scan. The error
    reports the file and the column. With ``every_row=False``, downstream filters can be pushed
    down to the scan, and the rows they skip are not validated.
    """
    fields = []
    missing_column = F.lit(None).cast("string")
    for field in schema:
        metadata = {}
        if field.name in required_columns:
            dtype = field.dataType.simpleString()
            if dtype not in _MISSING_COLUMN_SENTINELS:
                raise ValueError(
                    f"The column {field.name} has the unsupported type {dtype}"
                )
            metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]}
            is_missing = F.col(f"`{field.name}`") == F.expr(
                _MISSING_COLUMN_SENTINELS[dtype]
            )
            missing_column = F.when(is_missing, field.name).otherwise(missing_column)
        fields.append(StructField(field.name, field.dataType, metadata=metadata))
    # Spark treats ``input_file_name`` as non-deterministic, which blocks predicate pushdown.
    file_path = F.input_file_name() if every_row else F.col("_metadata.file_path")
    error_message = F.concat(file_path, F.lit(" lacks the column "), missing_column)
    return (
        reader.schema(StructType(fields))
        .parquet(*paths)
        .filter(F.assert_true(missing_column.isNull(), error_message).isNull())
        .select(*(F.col(f"`{name}`").alias(name, metadata={}) for name in schema.names))
    )


def _list_delivery_folders(spark: SparkSession, source: str) -> dict[str, Delivery]:
    return {
        folder: Delivery(
            *(int(part.partition("=")[2]) for part in folder.split("/")[-2:])
        )
        for folder in files.glob_paths(spark, f"{source}/{DELIVERY_GLOB}")
    }
