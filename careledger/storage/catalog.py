"""Register stable Spark catalog names for stored tables, whose locations change with every write."""

import re
import uuid

from pyspark.sql import SparkSession

from careledger.functions import sql
from careledger.storage.tables import StoredTable


def require_identifier(name: str) -> str:
    """Validate that `name` is a lower-case SQL identifier that needs no quoting, and return it."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a lower-case SQL identifier")
    return name


def generate_namespace_prefix() -> str:
    """Generate a unique prefix for temporary, application-scoped namespaces."""
    return f"careledger_{uuid.uuid4().hex[:12]}"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql.literal(location)}"
    )


def register(table: StoredTable, name: str) -> None:
    """Create or update an external table pointing to the current version. The catalog does not own the files.

    The table stays readable throughout, even when columns are appended. Dropping, reordering or retyping a
    column makes it briefly unavailable while it is recreated, as Spark cannot alter a Parquet table that way.
    """
    spark, schema = table.spark, table.schema()
    (location,) = map(sql.literal, table.locations())
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"The catalog already has a {name} that is not a table of this warehouse"
            )
        existing_columns = [
            (row.col_name, row.data_type)
            for row in spark.sql(f"DESCRIBE {name}").collect()
        ]
        if existing_columns == [
            (field.name, field.dataType.simpleString())
            for field in schema[: len(existing_columns)]
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            if len(schema) > len(existing_columns):
                spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({schema[len(existing_columns) :].toDDL()})"
                )
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE EXTERNAL TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
    )
