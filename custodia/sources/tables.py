"""Schema-fixed scans of the capture archive and the stored tables.

A table ``name`` under a root folder is ``<root>/<name>.parquet`` (a file or a
folder of part files). Every scan applies the declared schema, so column types
never depend on what a writer inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custodia.schemas import FETCHES, STORED, TABLE_SCHEMAS

CAPTURE_COLUMNS = ("fetch_id", "source", "requested_id", "http_status", "fetched_at", "archived_at")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored or capture table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Scan the capture archive at ``path`` with its fixed schema, copies included."""
    return spark.read.schema(FETCHES).parquet(path)


def read_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven stored tables under ``root``."""
    return {name: read_table(spark, root, name) for name in STORED}


def distinct_captures(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id. Rows sharing a fetch_id are identical copies, so any is kept."""
    return fetches.dropDuplicates(["fetch_id"])


def repeated_deliveries(fetches: DataFrame) -> DataFrame:
    """Where the archive holds a fetch_id again: file and row of every copy but the first, found without page text."""
    rows = fetches.select("fetch_id", F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    first = rows.groupBy("fetch_id").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = rows.alias("r").join(first.alias("f"), F.col("r.fetch_id").eqNullSafe(F.col("f.fetch_id")))
    return again.where("place != first").select("place.*")


def capture_columns(fetches: DataFrame) -> DataFrame:
    """The archive without page text, so scans never read ``html``."""
    return fetches.select(*CAPTURE_COLUMNS)


def read_if_present(spark: SparkSession, schema: StructType | str, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
