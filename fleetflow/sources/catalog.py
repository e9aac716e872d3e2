"""Register external tables and views in the Spark SQL catalog."""

import hashlib
from collections.abc import Mapping
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.sources import files

# Table property that stores a hash of the registered partition locations.
_FOLDERS_PROPERTY = "fleetflow.folders"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )


def register_folder(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: str | None = None,
    replace: bool = False,
    nested: bool = False,
) -> None:
    """Register a Parquet folder as an external table, inferring the schema if none is given.

    An existing table is kept unless ``replace`` is set. Replacing or dropping the table does not
    delete its files. ``nested`` enables recursive file lookup, which also picks up subfolders
    added later.
    """
    if replace:
        unregister(spark, name)
    columns = f"({schema})" if schema else ""
    options = "OPTIONS (recursiveFileLookup true)" if nested else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} {columns} USING parquet {options} "
        f"LOCATION {_quote_literal(files.qualify_path(spark, folder))}"
    )
    inferred_columns = (
        [] if schema else spark.catalog.listColumns(_quote_identifier(name))
    )
    if any(column.isPartition for column in inferred_columns):
        spark.catalog.recoverPartitions(_quote_identifier(name))


def register_partitions(
    spark: SparkSession,
    name: str,
    root: str,
    schema: str,
    key: str,
    folders: Mapping[str, str],
) -> None:
    """Create or replace an external table partitioned by ``key``, with one folder per partition.

    A replacement is built as a staging table and then renamed, so readers never see it empty.
    """
    staging_name, properties = name, ""
    if spark.catalog.tableExists(_quote_identifier(name)):
        if _has_exact_folders(spark, name, folders):
            spark.catalog.refreshTable(_quote_identifier(name))
            return
        staging_name = f"{name}__draft"
        properties = _tblproperties_clause(folders)
        unregister(spark, staging_name)
    spark.sql(
        f"CREATE TABLE {_quote_identifier(staging_name)} ({schema}) USING parquet "
        f"PARTITIONED BY ({key}) LOCATION {_quote_literal(root)} {properties}"
    )
    _add_partitions(spark, staging_name, key, folders)
    if staging_name != name:
        unregister(spark, name)
        spark.sql(
            f"ALTER TABLE {_quote_identifier(staging_name)} RENAME TO {_quote_identifier(name)}"
        )


def append_partitions(
    spark: SparkSession,
    name: str,
    key: str,
    existing: Mapping[str, str],
    new: Mapping[str, str],
) -> bool:
    """Add ``new`` partitions if the table's folder hash matches ``existing``; else return False."""
    if not (
        spark.catalog.tableExists(_quote_identifier(name))
        and _has_exact_folders(spark, name, existing)
    ):
        return False
    _add_partitions(spark, name, key, new)
    spark.sql(
        f"ALTER TABLE {_quote_identifier(name)} SET {_tblproperties_clause({**existing, **new})}"
    )
    return True


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raise for other table types to avoid deleting data."""
    if not spark.catalog.tableExists(_quote_identifier(name)):
        return
    if spark.catalog.getTable(_quote_identifier(name)).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table and will not be dropped")
    spark.sql(f"DROP TABLE {_quote_identifier(name)}")


def publish_permanent_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create or replace a permanent view, substituting ``database`` for ``$db`` in ``query``."""
    view_sql = Template(query).substitute(db=_quote_identifier(database))
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {view_sql}"
    )


def compute_control_totals(
    spark: SparkSession, name: str, sum_column: str | None = None
) -> DataFrame:
    """Return ``(name, row_count, total)`` for a table or view, queried through the catalog.

    ``total`` is the sum of ``sum_column`` (0 for an empty table), or null if no column is given.
    """
    total_expr = (
        f"coalesce(sum({_quote_identifier(sum_column)}), 0)"
        if sum_column
        else "CAST(NULL AS bigint)"
    )
    totals_df = spark.sql(
        f"SELECT count(*) AS row_count, {total_expr} AS total FROM {_quote_identifier(name)}"
    )
    return totals_df.select(F.lit(name.rpartition(".")[2]).alias("name"), "*")


def _add_partitions(
    spark: SparkSession, name: str, key: str, folders: Mapping[str, str]
) -> None:
    if folders:
        partition_clauses = " ".join(
            f"PARTITION ({key} = {_quote_literal(value)}) LOCATION {_quote_literal(folder)}"
            for value, folder in folders.items()
        )
        spark.sql(f"ALTER TABLE {_quote_identifier(name)} ADD {partition_clauses}")


def _has_exact_folders(
    spark: SparkSession, name: str, folders: Mapping[str, str]
) -> bool:
    """Return whether the table's stored folder hash matches ``folders``.

    Empty ``folders`` never match, as the entry's location and schema may belong to another table.
    """
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(name)}").collect()
    )
    return bool(folders) and properties.get(_FOLDERS_PROPERTY) == _hash_folders(folders)


def _tblproperties_clause(folders: Mapping[str, str]) -> str:
    return f"TBLPROPERTIES ('{_FOLDERS_PROPERTY}' = '{_hash_folders(folders)}')"


def _hash_folders(folders: Mapping[str, str]) -> str:
    return hashlib.sha256("\n".join(sorted(folders.values())).encode()).hexdigest()


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
