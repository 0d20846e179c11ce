"""Incrementally update a route table as batches of flights arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from airlag.operators.preparation import completed_flights, with_label, with_route
from airlag.operators.totals import TOTALS_SCHEMA, delay_totals, with_rates
from airlag.operators.traffic import flag_busy_routes
from airlag.session import create_small_df
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_or_empty

_LEDGER_SCHEMA = "version int, delivery string"
_ROUTES_SCHEMA = f"""
    route string, {TOTALS_SCHEMA}, avg_arrival_delay double, delayed_rate double, is_busy_route string"""


@dataclass(frozen=True)
class RouteTable:
    """Delay metrics and busy flags per route, stored with the totals needed for incremental updates.

    Each batch writes a new numbered version, then commits it by appending to the ledger (the commit log).
    The latest committed version is current, so an interrupted merge has no visible effect. Batches must
    be applied one at a time. Old versions are not cleaned up automatically.
    """

    folder: OutputFolder

    def apply(self, batch_id: str, flights: DataFrame) -> bool:
        """Merge a batch of flights idempotently. Returns False if ``batch_id`` was already merged."""
        version, already_merged = self._ledger_state(batch_id)
        if already_merged:
            return False
        labeled_flights = with_label(with_route(completed_flights(flights))).filter(
            "route IS NOT NULL"
        )
        batch_totals = delay_totals(labeled_flights, "route")
        merged_totals = delay_totals(
            self._version(version).select(*batch_totals.columns).union(batch_totals),
            "route",
        )
        self.folder.write_table(
            f"routes/{version + 1}", flag_busy_routes(with_rates(merged_totals))
        )
        ledger_entry = create_small_df(
            self.folder.spark, [(version + 1, batch_id)], _LEDGER_SCHEMA
        )
        ledger_entry.write.parquet(self.folder.path("ledger"), mode="append")
        return True

    def current(self) -> DataFrame:
        """Return the current version: one row per route with completed flights in any merged batch."""
        version, _ = self._ledger_state()
        columns = (
            "route",
            "flights",
            "avg_arrival_delay",
            "delayed_rate",
            "is_busy_route",
        )
        return self._version(version).select(*columns)

    def _ledger_state(self, batch_id: str | None = None) -> tuple[int, bool]:
        """Return the latest committed version (0 if none) and whether ``batch_id`` is in the ledger."""
        ledger = read_or_empty(
            self.folder.spark, self.folder.path("ledger"), _LEDGER_SCHEMA
        )
        version, match_count = ledger.agg(
            F.max("version"), count_if(col("delivery") == batch_id)
        ).first()
        return version or 0, match_count > 0

    def _version(self, version: int) -> DataFrame:
        if version == 0:
            return create_small_df(self.folder.spark, [], _ROUTES_SCHEMA)
        return self.folder.spark.read.schema(_ROUTES_SCHEMA).parquet(
            self.folder.path(f"routes/{version}")
        )
