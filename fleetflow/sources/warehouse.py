"""The root storage location and catalog database for tables, models and reports."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetflow.session import scratch_folder
from fleetflow.sources import catalog, files, layout
from fleetflow.sources.tables import StoredTable, TableSpec
from fleetflow.sources.versions import VersionedFolder


class Warehouse:
    """Stores each table in a subfolder of ``location`` and registers it as ``database.<table>``.

    All state is persisted in the folders, so a new session can resume with an empty catalog.
    """

    def __init__(self, spark: SparkSession, location: str, database: str = "fleet"):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = database
        catalog.create_database(spark, database, self.location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared folder for a one-off run."""
        return cls(spark, scratch_folder(spark), f"fleet_{uuid.uuid4().hex[:12]}")

    def name_of(self, table_name: str) -> str:
        return f"{self.database}.{table_name}"

    def path_of(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(
            self.spark, spec, self.name_of(spec.name), self.path_of(spec.name)
        )

    def versioned(self, folder: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path_of(folder))

    def register_tables(self) -> None:
        """Re-register all stored tables, for sessions without a persistent catalog."""
        for table in map(self.table, layout.ALL_TABLES):
            if table.exists():
                table.register()

    def unused_folders(self) -> list[str]:
        """List the superseded and partially written folders of all tables.

        Versions referenced by a downstream table are excluded because its next update reads them.
        """
        tables = list(map(self.table, layout.ALL_TABLES))
        downstream_tables = [table for table in tables if table.marks()]
        return [
            path
            for table in tables
            for path in table.unused_folders(
                set(map(table.version_in, downstream_tables))
            )
        ]

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back through the catalog."""
        table = self.table(spec)
        table.overwrite(df)
        return self.spark.table(table.name).select(
            *StructType.fromDDL(spec.schema).names
        )

    def append_only(self, table_name: str, schema: str, nested: bool = False) -> str:
        """Register an unversioned, append-only folder as a table and return its path."""
        folder = self.path_of(table_name)
        files.make_folder(self.spark, folder)
        full_name = self.name_of(table_name)
        catalog.register_folder(
            self.spark, full_name, folder, schema, replace=True, nested=nested
        )
        return folder

    def read(self, table_name: str) -> DataFrame:
        """Read a registered table, refreshing it first to pick up newly added files."""
        self.spark.catalog.refreshTable(self.name_of(table_name))
        return self.spark.table(self.name_of(table_name))

    def find(self, table_name: str) -> DataFrame:
        """Like :meth:`read`, but also find stored tables not yet registered in this session."""
        for spec in layout.ALL_TABLES:
            if spec.name == table_name and self.table(spec).exists():
                self.table(spec).register()
        if not self.spark.catalog.tableExists(self.name_of(table_name)):
            raise LookupError(f"{self.name_of(table_name)} has not been loaded")
        return self.read(table_name)
