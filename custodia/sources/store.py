"""The history store: given tables plus appended, replaceable load batches.

Layout under the store folder::

    rows/batch=<id>/table_name=<table>/part-*.parquet   appended rows
    completed/batch=<id>/part-*.parquet                  completion markers

Every table's rows sit in a struct column named after the table, so one write
job appends all tables of one or more batches at once. Writes use dynamic
partition overwrite: writing a batch again replaces exactly that batch, so a
rerun after a failure never doubles rows. A batch becomes visible only when its
marker exists, and the marker is written after its rows; a batch that failed
midway is therefore invisible until it is rerun.

Many loads leave many small files. :meth:`Store.merge_batches` writes the rows of
all batches but the newest as one batch into a new folder, its generation, and
then switches to it by writing one line under ``generations``. Files of earlier
generations are left alone, since readers may still use them. One process loads
or merges at a time; others open the store again to see the result.

Batch ids are strings whose order is the load order. The given tables (for
example an existing store exported as Parquet) act as the state before the
first batch and are never rewritten.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.schemas import LOAD_TABLES, REJECTS, STORED, TYPED_CAPTURES
from custodia.sources.tables import read_if_present, read_table

LOADED = T.StructType([T.StructField("fetch_id", T.LongType())])
LATE = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("inmate_id", T.StringType())]
)
# Bookings whose rows a repair batch rebuilt; their rows in earlier batches are hidden.
REPAIRED = T.StructType([T.StructField("inmate_id", T.StringType())])
# Tables a store keeps: the seven stored tables, rejects, the typed captures
# (observations with their capture columns), loaded fetch_ids, captures set
# aside as late and bookings rebuilt by a repair.
STORE_TABLES = {
    **STORED,
    "rejects": REJECTS,
    "captures": TYPED_CAPTURES,
    "loaded": LOADED,
    "late": LATE,
    "repaired": REPAIRED,
}
# Tables whose rows belong to one booking, so a repair can supersede them.
BOOKING_TABLES = tuple(STORED)
ROWS_SCHEMA = T.StructType(
    [T.StructField(name, schema) for name, schema in STORE_TABLES.items()]
    + [T.StructField("batch", T.StringType()), T.StructField("table_name", T.StringType())]
)
# A marker names a completed batch and its kind: "load", or "repair" for a batch
# that rebuilt some bookings (so readers must hide those bookings' older rows).
MARKER_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), T.StructField("batch", T.StringType())])
GENERATIONS = "generation int, folder string"


class Store:
    """Given tables under ``base`` (or none) plus the batches appended under ``path``."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.home = path.rstrip("/")
        self.base = base
        latest = self._generations()
        #: The folder of the current generation; the first one is the store's own folder.
        self.path = latest[-1][1] if latest else self.home

    def _generations(self) -> list[tuple[int, str]]:
        known = read_if_present(self.spark, GENERATIONS, f"{self.home}/generations")
        return [] if known is None else sorted((r["generation"], r["folder"]) for r in known.collect())

    # -- reading ---------------------------------------------------------
    def _markers(self) -> list[tuple[str, str]]:
        markers = read_if_present(self.spark, MARKER_SCHEMA, f"{self.path}/completed")
        return sorted({(r["batch"], r["kind"]) for r in markers.collect()}) if markers is not None else []

    def completed(self) -> list[str]:
        """Ids of completed batches, in load order (a short list: one per batch)."""
        return [b for b, _ in self._markers()]

    def repairs(self) -> list[str]:
        """Ids of completed repair batches."""
        return [b for b, kind in self._markers() if kind == "repair"]

    def _rows(self) -> DataFrame | None:
        return read_if_present(self.spark, ROWS_SCHEMA, f"{self.path}/rows")

    def appended(
        self,
        table: str,
        before: str | None = None,
        batches: list[str] | None = None,
        rows: DataFrame | None = None,
        repairs: list[str] | None = None,
    ) -> DataFrame:
        """Rows of completed batches (optionally only those before ``before``) of one table.

        Rows of a booking that a later completed repair batch rebuilt are hidden.
        """
        done = self.completed() if batches is None else batches
        if before is not None:
            done = [b for b in done if b < before]
        schema = STORE_TABLES[table]
        if not done:
            return self.spark.createDataFrame([], schema)
        rows = self._rows() if rows is None else rows
        if rows is None:
            return self.spark.createDataFrame([], schema)
        picked = rows.where((F.col("table_name") == table) & F.col("batch").isin(done))
        repair_ids = [b for b in (self.repairs() if repairs is None else repairs) if b in done]
        if table in BOOKING_TABLES and repair_ids:
            rebuilt = rows.where((F.col("table_name") == "repaired") & F.col("batch").isin(repair_ids)).select(
                F.col("repaired.inmate_id").alias("_rid"), F.col("batch").alias("_rbatch")
            )
            last_repair = rebuilt.groupBy("_rid").agg(F.max("_rbatch").alias("_rbatch"))
            picked = picked.join(last_repair, picked[f"{table}.inmate_id"] == F.col("_rid"), "left")
            picked = picked.where(F.col("_rbatch").isNull() | (F.col("batch") >= F.col("_rbatch")))
        return picked.select(f"{table}.*")

    def batch_rows(self, batch: str) -> DataFrame:
        """Every row of one batch, complete or not, read from its own folder; a batch that added nothing has none."""
        folder = f"{self.path}/rows"
        rows = read_if_present(self.spark, ROWS_SCHEMA, f"{folder}/batch={batch}", basePath=folder)
        return self.spark.createDataFrame([], ROWS_SCHEMA) if rows is None else rows

    def with_batches(self, table: str) -> DataFrame:
        """Every appended row of one table with its batch (``_batch``)."""
        rows = self._rows().where(F.col("table_name") == table)
        return rows.select(f"{table}.*", F.col("batch").alias("_batch"))

    def given(self, table: str) -> DataFrame:
        if self.base is None or table not in STORED:
            return self.spark.createDataFrame([], STORE_TABLES[table])
        return read_table(self.spark, self.base, table)

    def table(
        self,
        table: str,
        before: str | None = None,
        batches: list[str] | None = None,
        rows: DataFrame | None = None,
        repairs: list[str] | None = None,
    ) -> DataFrame:
        """The given rows plus the completed appended rows of one table."""
        return self.given(table).unionByName(self.appended(table, before, batches, rows, repairs))

    def state(self, before: str | None = None) -> dict[str, DataFrame]:
        """Every table as left by the completed batches before ``before`` (one store listing)."""
        markers = self._markers()
        done = [b for b, _ in markers]
        repairs = [b for b, kind in markers if kind == "repair"]
        rows = self._rows() if done else None
        return {name: self.table(name, before, done, rows, repairs) for name in STORE_TABLES}

    # -- writing ---------------------------------------------------------
    def write(self, rows: dict[str, DataFrame], batch: F.Column | str, ids: list[str] | None = None) -> list[str]:
        """Append (or replace) batches of rows of several tables in one job.

        ``batch`` is a batch id, or a column giving each row's batch together
        with ``ids``, the batches it takes. Every written batch is replaced as a
        whole; the markers of ``ids`` are written last. Returns the ids.
        """
        batch_col = F.lit(batch) if isinstance(batch, str) else batch
        parts = []
        for name, df in rows.items():
            schema = STORE_TABLES[name]
            body = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            others = [F.lit(None).cast(STORE_TABLES[o]).alias(o) for o in STORE_TABLES if o != name]
            parts.append(
                df.select(body.alias(name), *others, batch_col.alias("batch"), F.lit(name).alias("table_name")).select(
                    *ROWS_SCHEMA.fieldNames()
                )
            )
        self._write_rows(reduce(DataFrame.unionByName, parts), self.path)
        if ids is None:
            ids = [batch] if isinstance(batch, str) else []
        self.mark_complete(list(ids), "repair" if "repaired" in rows else "load")
        return sorted(ids)

    @staticmethod
    def _write_rows(rows: DataFrame, folder: str) -> None:
        # Gather each batch's rows of a table into few files; large ones are split again.
        (
            rows.hint("rebalance", F.col("batch"), F.col("table_name"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "table_name")
            .parquet(f"{folder}/rows")
        )

    def merge_batches(self) -> bool:
        """Merge all completed batches but the newest, which can still be replaced; whether there was anything to merge.

        The merged batch has the id of its last one. Rows that a repair hid are
        dropped. Until the switch, the last step, the store reads as before.
        """
        *older, newest = self._markers() or [("", "")]
        if len(older) < 2:
            return False
        merged = Store(self.spark, f"{self.home}/merged-{uuid.uuid4().hex[:12]}")
        ids = [b for b, _ in older]
        merged.write({t: self.appended(t, batches=ids) for t in STORE_TABLES if t != "repaired"}, ids[-1])
        self._write_rows(self.batch_rows(newest[0]), merged.path)
        merged.mark_complete([newest[0]], newest[1])
        self._switch(merged.path)
        return True

    def _switch(self, folder: str) -> None:
        known = self._generations()
        line = self.spark.createDataFrame([(known[-1][0] + 1 if known else 1, folder)], GENERATIONS)
        line.coalesce(1).write.mode("append").parquet(f"{self.home}/generations")
        self.path = folder

    def data_files(self) -> dict[str, int]:
        """How many files hold rows of each stored table, those of the given tables included."""
        files = {t: 0 if self.base is None else len(self.given(t).inputFiles()) for t in STORED}
        rows = self._rows()
        if rows is not None:
            held = rows.where(F.col("batch").isin(self.completed())).select("table_name", "_metadata.file_path").distinct()
            for name, n in held.groupBy("table_name").count().collect():
                files[name] = files.get(name, 0) + n
        return {t: files[t] for t in STORED}

    def mark_complete(self, ids: list[str], kind: str = "load") -> None:
        if not ids:
            return
        markers = self.spark.createDataFrame([(kind, b) for b in ids], MARKER_SCHEMA)
        (
            markers.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{self.path}/completed")
        )

    def visible_counts(self, tables=LOAD_TABLES) -> DataFrame:
        """Visible appended rows per table over all completed batches (repairs applied)."""
        markers = self._markers()
        done = [b for b, _ in markers]
        repairs = [b for b, kind in markers if kind == "repair"]
        rows = self._rows() if done else None
        parts = [
            self.appended(t, batches=done, rows=rows, repairs=repairs).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in tables
        ]
        return reduce(DataFrame.unionByName, parts)

    def counts(self, batches: list[str] | None = None, tables=LOAD_TABLES) -> DataFrame:
        """Rows per table and batch in the completed (or the given) batches."""
        done = self.completed() if batches is None else batches
        rows = self._rows()
        if rows is None or not done:
            return self.spark.createDataFrame([], "batch string, table_name string, row_count bigint")
        return (
            rows.where(F.col("batch").isin(done) & F.col("table_name").isin(*tables))
            .groupBy("batch", "table_name")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
