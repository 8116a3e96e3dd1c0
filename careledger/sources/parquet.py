"""Read a Parquet copy of the practice database, with one `<table>.parquet` file or folder per table."""

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careledger.operators.conform import conform_schema, require_columns
from careledger.sources.base import SourceUnavailableError, declared_schema
from careledger.sources.schemas import SCHEMAS, SNAPSHOT_SCHEMAS
from careledger.storage.files import Folder


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Raise `MissingColumnsError` rather than null-fill missing columns."""
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")
    if input_files := df._jdf.inputFiles():
        require_columns(
            _read_footer_schema(spark, input_files[0]), SCHEMAS[table].names
        )
    return df


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, folder, table) for table in tables]


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all five database tables, keyed by table name."""
    return {table: read_table(spark, folder, table) for table in SNAPSHOT_SCHEMAS}


def _read_footer_schema(spark: SparkSession, file_uri: str) -> StructType:
    """Read the schema from a Parquet footer. Spark's schema inference does the same but launches a job."""
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    parquet = apache.parquet.hadoop
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(file_uri))
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
    )
    try:
        parquet_schema = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    converter = getattr(
        spark._jvm,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )
    return StructType.fromJson(
        json.loads(
            converter(spark._jsparkSession.sessionState().conf())
            .convert(parquet_schema)
            .json()
        )
    )


class ParquetSource:
    """An ingestion source that reads a Parquet copy and validates it against the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def check(self, table: str) -> None:
        """Raise `SourceUnavailableError` if the table does not exist."""
        if not self._folder.has(f"{table}.parquet"):
            raise SourceUnavailableError(f"{self._folder.path} has no table {table}")

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read all rows of the table and conform them to the declared schema."""
        try:
            df = self._spark.read.parquet(f"{self._folder.path}/{table}.parquet")
        except AnalysisException as error:
            raise SourceUnavailableError(
                f"Cannot read {table} in {self._folder.path}"
            ) from error
        return conform_schema(df, declared_schema(table, columns))
