"""Provision the seven stored tables: create the missing ones empty, never touch existing ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from custodia.schemas import STORED
from custodia.sources.tables import table_path


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(root, name)).schema
        return True
    except AnalysisException:
        return False


def provision(spark: SparkSession, root: str) -> list[str]:
    """Create each missing stored table under ``root`` empty, with its declared schema."""
    created = []
    for name, schema in STORED.items():
        if not table_exists(spark, root, name):
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path(root, name))
            created.append(name)
    return created


def stored_table_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored table and column, in declared order, as read back from ``root``."""
    rows = []
    for name in STORED:
        read = spark.read.parquet(table_path(root, name)).schema
        for i, field in enumerate(read.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString().upper()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def provision_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Provision ``root`` and list the declared columns of the seven tables."""
    provision(spark, root)
    return stored_table_columns(spark, root)


# Equivalent SQL (DuckDB, used by the tests): the declared columns of the seven stored tables.
STORED_TABLE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {i} AS ordinal, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString().upper()}' AS data_type"
    for name, schema in STORED.items()
    for i, f in enumerate(schema.fields, start=1)
)
