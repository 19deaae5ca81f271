"""Derived tables shared by the jobs of one run over a capture archive and a store.

A :class:`Captures` object names a folder holding ``fetches`` and the seven
stored tables and derives, once per run, the tables every job builds on:
distinct captures without page text, the parsed captures (materialized once,
so the Python parse stage runs a single time per run), observations, rejects,
visits and the appended history rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import histories as hist
from custodia.operators import parse
from custodia.operators.visits import register_bookings, visit_log
from custodia.schemas import HISTORIES, STORED
from custodia.session import materialized, work_dir
from custodia.sources.store import Store
from custodia.sources.tables import capture_columns, distinct_captures, read_fetches, read_table, table_path


class Captures:
    """Lazily derived tables over ``root/fetches`` and the stored tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.materialize = materialize

    # -- scans -----------------------------------------------------------
    @cached_property
    def fetches(self) -> DataFrame:
        return read_fetches(self.spark, table_path(self.root, "fetches"))

    def stored(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def store(self) -> dict[str, DataFrame]:
        return {name: self.stored(name) for name in STORED}

    def appended(self, rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Append ``rows`` to their tables as the first batch of a new store over the given tables, and read them back."""
        store = Store(self.spark, work_dir(self.spark, "store"), base=self.root)
        batches = store.write(rows, "000001")
        return {name: store.appended(name, batches=batches) for name in rows}

    # -- captures --------------------------------------------------------
    @cached_property
    def captures(self) -> DataFrame:
        """One row per fetch_id, without page text."""
        return distinct_captures(capture_columns(self.fetches))

    @cached_property
    def parsed(self) -> DataFrame:
        """One parsed row per fetch_id, computed once per run."""
        df = parse.distinct_parsed(parse.parse_captures(self.fetches))
        return materialized(df, "parsed") if self.materialize else df

    @cached_property
    def observations(self) -> DataFrame:
        return parse.observations(self.parsed)

    @cached_property
    def rejects(self) -> DataFrame:
        return parse.rejects(self.parsed)

    @cached_property
    def intake(self) -> DataFrame:
        """Parsed intake captures, the only pages that visits and registrations depend on; not parsed again where all pages are."""
        if self.materialize and "parsed" in self.__dict__:
            return self.parsed.where(F.col("source") == "intake")
        df = parse.distinct_parsed(parse.parse_captures(self.fetches.where(F.col("source") == "intake")))
        return materialized(df, "intake") if self.materialize else df

    @cached_property
    def visit_log(self) -> DataFrame:
        nothing = F.lit(None).cast("string")
        polls = self.captures.where(F.col("source") == "poll").withColumns({"inmate_id": nothing, "reason": nothing})
        return visit_log(self.intake).unionByName(visit_log(polls))

    @cached_property
    def visits(self) -> DataFrame:
        """Stored visits plus the visits the captures add."""
        return self.stored("poll").unionByName(self.visit_log)

    @cached_property
    def new_bookings(self) -> DataFrame:
        return register_bookings(parse.observations(self.intake), self.stored("inmate"))

    @cached_property
    def registered(self) -> DataFrame:
        return self.stored("inmate").unionByName(self.new_bookings)

    @cached_property
    def new_history_rows(self) -> dict[str, DataFrame]:
        """Rows the captures append to each history, seeded by the stored rows."""
        return hist.build_histories(self.observations, {name: self.stored(name) for name in HISTORIES})

    def history(self, name: str) -> DataFrame:
        """Distinct stored rows plus appended rows of one history, which is built alone."""
        new = hist.HISTORY_BUILDERS[name](self.observations, self.stored(name))
        return self.stored(name).distinct().unionByName(new)

    def histories(self, names=HISTORIES) -> dict[str, DataFrame]:
        """Distinct stored rows plus appended rows of several histories, built in one pass."""
        return {name: self.stored(name).distinct().unionByName(self.new_history_rows[name]) for name in names}
