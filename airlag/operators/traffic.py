"""Compute route traffic and flag busy routes."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile, when

from airlag.conventions import BUSY_ROUTE_QUANTILE, NO, YES
from airlag.operators.lookup import Lookup, left_join
from airlag.operators.preparation import completed_flights, modeling_rows, with_route
from airlag.scratch import materialize


def route_traffic(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per route, excluding those with a missing origin or destination."""
    flights_with_route = with_route(flights).filter("route IS NOT NULL")
    return flights_with_route.groupBy("route").agg(count("*").alias("flights"))


def flag_busy_routes(
    routes: DataFrame, quantile: float = BUSY_ROUTE_QUANTILE
) -> DataFrame:
    """Given one row per route, add the exact ``flights`` quantile as ``cutoff`` and flag routes at or above it."""
    routes = materialize(routes)
    # The exact percentile buffers one entry per distinct count, and n flights yield at most sqrt(2n) of those.
    (cutoff,) = routes.agg(percentile("flights", quantile)).first()
    cutoff = lit(cutoff or 0.0)
    is_busy = when(col("flights") >= cutoff, YES).otherwise(NO)
    return routes.withColumns({"cutoff": cutoff, "is_busy_route": is_busy})


@dataclass(frozen=True)
class BusyRoutes:
    """A lookup of busy routes, computed from one set of flights and reusable for flagging any flights."""

    routes: Lookup

    @classmethod
    def among(cls, flights: DataFrame, quantile: float = BUSY_ROUTE_QUANTILE) -> Self:
        """Find the busy routes, counting all given flights whether or not they were completed."""
        flagged_routes = flag_busy_routes(route_traffic(flights), quantile)
        return cls.listed_in(flagged_routes.filter(col("is_busy_route") == YES))

    @classmethod
    def listed_in(cls, df: DataFrame) -> Self:
        """Build the lookup from a stored table, treating every ``route`` in it as busy."""
        return cls(
            Lookup.measured(
                df.select("route", lit(YES).alias("is_busy_route")), "route"
            )
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``is_busy_route`` to a DataFrame with a ``route`` column."""
        return left_join(df.drop("is_busy_route"), self.routes).fillna(
            {"is_busy_route": NO}
        )


@dataclass(frozen=True)
class ModelingTable:
    """Modeling rows with all features, and the busy routes that a model needs to flag new flights."""

    rows: DataFrame
    busy_routes: BusyRoutes

    @classmethod
    def of(cls, flights: DataFrame) -> Self:
        """Build the table. Route traffic counts all completed flights, even those dropped for null features."""
        busy_routes = BusyRoutes.among(completed_flights(flights))
        return cls(busy_routes.flag(modeling_rows(flights)), busy_routes)
