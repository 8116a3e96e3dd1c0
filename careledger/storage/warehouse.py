"""Warehouse access to raw tables, staging views and marts by logical name."""

from collections.abc import Mapping
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from careledger.checkpoints import create_work_folder
from careledger.functions import sql
from careledger.storage import catalog
from careledger.storage.files import Folder
from careledger.storage.tables import StoredTable

PRODUCTION = "prod"

LAYER_BY_PREFIX = {"raw": "raw", "stg": "staging", "fct": "core", "dim": "core"}


def get_table_layer(table: str) -> str:
    """Return the warehouse layer of a table based on its name prefix."""
    prefix = table.partition("_")[0]
    if prefix not in LAYER_BY_PREFIX:
        raise ValueError(f"{table!r} starts with none of {', '.join(LAYER_BY_PREFIX)}")
    return LAYER_BY_PREFIX[prefix]


class Warehouse:
    """Manages the tables under a root directory for a given target environment.

    The 'prod' target has one namespace per layer. Any other target keeps all its models in a single
    dedicated namespace, which isolates development builds from production. All targets share the same
    raw layer. Tables and views are registered in the Spark catalog as `<namespace>.<name>`, for example
    `careledger_staging.stg_invoices`, so SQL clients of a shared metastore can query them too.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = PRODUCTION,
        name: str = "careledger",
    ):
        if target in LAYER_BY_PREFIX.values():
            raise ValueError(
                f"{target!r} is a layer of production and cannot be a target"
            )
        self.spark = spark
        self.root = Folder(spark, root).full_path()
        self.target = catalog.require_identifier(target)
        self.name = catalog.require_identifier(name)

    @classmethod
    def temporary(cls, spark: SparkSession, target: str = PRODUCTION) -> Self:
        """Create an empty warehouse in the shared work directory. Its files last until the application exits.

        Namespace names are unique. Use a session-local catalog, since a metastore would persist the namespaces.
        """
        return cls(
            spark,
            create_work_folder(spark, "warehouse"),
            target,
            catalog.generate_namespace_prefix(),
        )

    def namespace(self, table: str) -> str:
        """Return the catalog namespace of a table or view."""
        return f"{self.name}_{self._area(table)}"

    def sql_name(self, table: str) -> str:
        """Return the qualified name of a table or view for use in `spark.sql`."""
        return f"{self.namespace(table)}.{table}"

    def stored(self, table: str) -> StoredTable:
        """Return the `StoredTable` backing a raw table or mart."""
        return StoredTable(self.spark, f"{self.root}/{self._area(table)}/{table}")

    def scan_table(self, table: str) -> DataFrame:
        """Read a raw table, staging view or mart."""
        if get_table_layer(table) == "staging":
            return self.spark.table(self.sql_name(table))
        return self.stored(table).read()

    def create_view(self, view: str, table: str, columns: Mapping[str, str]) -> None:
        """Create or alter a view over a stored table. `columns` maps column names to SQL expressions.

        The view references the table by name, so it picks up each new snapshot. As with any Spark table,
        other sessions that have already read it must run REFRESH TABLE.
        """
        self.register(table)
        self._create_namespace(view)
        query = (
            f"SELECT {', '.join(sql.select_list(columns))} FROM {self.sql_name(table)}"
        )
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(self.sql_name(view)) else "CREATE"
        )
        self.spark.sql(f"{ddl_command} VIEW {self.sql_name(view)} AS {query}")

    def replace_snapshot(
        self, table: str, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite a table. Readers see the previous snapshot until the new one is fully written.

        If this process wrote the previous snapshot, it is then vacuumed, and any query still reading it fails.
        """
        stored_table = self.stored(table)
        stored_table.replace(df, metadata)
        self.register(table)
        stored_table.vacuum()

    def register(self, table: str) -> None:
        """Point the table's catalog entry at its current snapshot."""
        self._create_namespace(table)
        catalog.register(self.stored(table), self.sql_name(table))

    def _create_namespace(self, table: str) -> None:
        catalog.create_namespace(
            self.spark, self.namespace(table), f"{self.root}/{self._area(table)}"
        )

    def _area(self, table: str) -> str:
        layer = get_table_layer(table)
        return layer if layer == "raw" or self.target == PRODUCTION else self.target
