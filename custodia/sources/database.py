"""Export load batches to an existing relational database over JDBC.

Other tools query the history in a relational database. After each load, the
rows a batch appended are written to the database's tables of the same names
with ``mode("append")``, one table at a time, and the batch id is then
recorded in a ledger table. A batch already in the ledger is skipped, so a
rerun after a complete export writes nothing. JDBC appends are not
transactional across tables; a batch whose export failed midway must have its
partial rows removed in the database before it is exported again, which the
ledger makes easy to find (the batch is absent from it).
"""

from __future__ import annotations

from pyspark.sql import functions as F

from custodia.schemas import STORED
from custodia.sources.store import Store

LEDGER = "custodia_exported_batches"


def exported_batches(store: Store, url: str, properties: dict) -> set[str]:
    """Batch ids already recorded in the database's ledger (a short list); none where it has no ledger yet.

    The database's own catalogue says whether the ledger exists, so a failed
    read is raised and never taken for an empty ledger.
    """
    listed = f"(SELECT table_name FROM information_schema.tables WHERE lower(table_name) = '{LEDGER}') listed"
    if store.spark.read.jdbc(url, listed, properties=properties).isEmpty():
        return set()
    ledger = store.spark.read.jdbc(url, LEDGER, properties=properties)
    return {r["batch"] for r in ledger.select("batch").distinct().collect()}


def export_to_database(store: Store, url: str, properties: dict, partitions: int = 8) -> list[str]:
    """Append every completed, not yet exported batch to the database; returns the ids exported.

    ``partitions`` bounds the number of concurrent JDBC connections per table.
    """
    done = exported_batches(store, url, properties)
    exported = []
    for batch in store.completed():
        if batch in done:
            continue
        for name in STORED:
            rows = store.appended(name, batches=[batch])
            rows.coalesce(partitions).write.jdbc(url, name, mode="append", properties=properties)
        marker = store.spark.range(1).select(F.lit(batch).alias("batch"), F.current_timestamp().alias("exported_at"))
        marker.write.jdbc(url, LEDGER, mode="append", properties=properties)
        exported.append(batch)
    return exported
