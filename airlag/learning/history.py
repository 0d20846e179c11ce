"""Historical delay features per carrier, airport and route, computed without target leakage."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when

from airlag.conventions import LABEL
from airlag.learning.split import TRAIN, Split
from airlag.operators.lookup import Lookup, left_join, parts_fitting_broadcast
from airlag.scratch import materialize
from airlag.sources.outputs import OutputFolder

# Maps each grouping to the join key used to look up a flight's history.
GROUPINGS = {
    "airline": "airline",
    "origin": "origin_airport",
    "destination": "destination_airport",
    "route": "route",
}
_STAT_NAMES = ("flights", "delayed_rate", "avg_delay")
HISTORY_COLUMNS = [
    f"{grouping}_{stat}" for grouping in GROUPINGS for stat in _STAT_NAMES
]

_CUTOFF_DAY_COLUMNS = ("_before_month", "_before_day")


@dataclass(frozen=True)
class DelayHistory:
    """Point-in-time training statistics per ``grouping``, ``value`` and observed day, covering earlier days only.

    A null cutoff day marks the end of the training period and covers the full training set.
    """

    records: DataFrame

    @classmethod
    def of(cls, train_df: DataFrame) -> Self:
        """Build the history for all groupings in one pass over the modeling rows, ordered by month and day."""
        stack_args = ", ".join(
            f"'{grouping}', {key_col}" for grouping, key_col in GROUPINGS.items()
        )
        stack_sql = f"stack({len(GROUPINGS)}, {stack_args}) AS (grouping, value)"
        daily_df = (
            train_df.selectExpr(
                stack_sql,
                f"month AS {_CUTOFF_DAY_COLUMNS[0]}",
                f"day AS {_CUTOFF_DAY_COLUMNS[1]}",
                LABEL,
                "arrival_delay",
            )
            .groupBy("grouping", "value", *_CUTOFF_DAY_COLUMNS)
            .agg(
                count("*").alias("rows"),
                F.sum(LABEL).alias("late"),
                F.sum("arrival_delay").alias("minutes"),
            )
        )
        daily_df = materialize(daily_df)
        cutoffs_df = daily_df.unionByName(
            daily_df.select("grouping", "value").distinct(), allowMissingColumns=True
        )
        # Each window partition has one row per day, regardless of flight volume.
        date_window = Window.partitionBy("grouping", "value").orderBy(
            *map(asc_nulls_last, _CUTOFF_DAY_COLUMNS)
        )
        prior_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
        num_flights, num_delayed, total_delay = (
            F.sum(name).over(prior_window) for name in ("rows", "late", "minutes")
        )
        stats = zip(
            (
                coalesce(num_flights, lit(0)),
                num_delayed / num_flights,
                total_delay / num_flights,
            ),
            _STAT_NAMES,
        )
        return cls(
            materialize(
                cutoffs_df.select(
                    "grouping",
                    "value",
                    *_CUTOFF_DAY_COLUMNS,
                    *[c.alias(name) for c, name in stats],
                )
            )
        )

    def add_to_split(self, split: Split) -> DataFrame:
        """Add history features from strictly earlier days to training rows, and from all training data to test rows."""
        is_training = col("split") == TRAIN
        return self._add(
            split.rows, [when(is_training, col(part)) for part in ("month", "day")]
        )

    def add_to_new(self, flights_df: DataFrame) -> DataFrame:
        """Add history features from the full training set to new flights. Requires a ``route`` column."""
        return self._add(flights_df, [lit(None).cast("bigint")] * 2)

    def save(self, folder: OutputFolder) -> None:
        """Save only the full training set statistics, which :meth:`add_to_new` requires."""
        folder.write_table(
            "records",
            self.records.filter(col(_CUTOFF_DAY_COLUMNS[0]).isNull()).drop(
                *_CUTOFF_DAY_COLUMNS
            ),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load the statistics written by :meth:`save`."""
        return cls(
            folder.read_table("records").withColumns(
                dict.fromkeys(_CUTOFF_DAY_COLUMNS, lit(None).cast("bigint"))
            )
        )

    def _add(self, df: DataFrame, cutoff_exprs: list[Column]) -> DataFrame:
        broadcastable = parts_fitting_broadcast(self.records, "grouping")

        def build_lookup(grouping: str, key_col: str) -> Lookup:
            history_df = self.records.filter(col("grouping") == grouping)
            stat_exprs = [f"{stat} AS {grouping}_{stat}" for stat in _STAT_NAMES]
            return Lookup(
                history_df.selectExpr(
                    f"value AS {key_col}", *_CUTOFF_DAY_COLUMNS, *stat_exprs
                ),
                [key_col, *_CUTOFF_DAY_COLUMNS],
                grouping in broadcastable,
            )

        joined_df = left_join(
            df.withColumns(dict(zip(_CUTOFF_DAY_COLUMNS, cutoff_exprs))),
            *map(build_lookup, GROUPINGS, GROUPINGS.values()),
        )
        return joined_df.fillna(
            {f"{grouping}_flights": 0 for grouping in GROUPINGS}
        ).drop(*_CUTOFF_DAY_COLUMNS)
