"""Class balance statistics and reproducible, exact-size stratified train/test splits."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from airlag.conventions import LABEL, ROW_ID, SEED, TEST_FRACTION
from airlag.functions.general import any_of
from airlag.operators.selection import Counts, find_cutoff_keys

TRAIN = "train"
CALIBRATION = "calibration"
TEST = "test"


def class_balance(df: DataFrame) -> DataFrame:
    """Return the row count, proportion and balanced class weight of each class present."""
    counts_df = df.selectExpr(
        f"count_if({LABEL} = 0) AS on_time", f"count_if({LABEL} = 1) AS late"
    )
    classes_df = counts_df.selectExpr(
        f"stack(2, 0, on_time, 1, late) AS ({LABEL}, flights)",
        "on_time + late AS total",
        "sign(on_time) + sign(late) AS classes",
    )
    return classes_df.filter("flights > 0").selectExpr(
        LABEL,
        "flights",
        "flights / total AS share",
        "total / (flights * classes) AS class_weight",
    )


def class_sizes(df: DataFrame) -> Counts:
    """Count the on-time (0) and late (1) rows."""
    return {0: 0, 1: 0} | dict(df.groupBy(LABEL).count().collect())


def held_out_sizes(class_counts: Counts, test_share: float = TEST_FRACTION) -> Counts:
    """Return the test row count per class. The total is rounded up and allocated in proportion to class size."""
    total = sum(class_counts.values())
    test_count = math.ceil(total * Fraction(str(test_share)))
    late_count = math.floor(
        Fraction(test_count * class_counts.get(1, 0), total or 1) + Fraction(1, 2)
    )
    return {0: test_count - late_count, 1: late_count}


@dataclass(frozen=True)
class Split:
    """A dataset whose ``split`` column assigns each row to ``train``, ``test`` or, optionally, ``calibration``."""

    rows: DataFrame

    @classmethod
    def holding_out(cls, df: DataFrame, is_test_row: Column) -> Self:
        """Assign rows matching ``is_test_row`` to the test set and the rest to the training set."""
        return cls(df.withColumn("split", when(is_test_row, TEST).otherwise(TRAIN)))

    def with_calibration_rows(
        self, share: float = TEST_FRACTION, seed: int = SEED
    ) -> Self:
        """Reserve a share of the training rows for calibration, sampled as in :func:`stratified_split`."""
        is_sampled = (col("split") == TRAIN) & build_holdout_condition(
            self.train, share, seed
        )
        return type(self)(
            self.rows.withColumn(
                "split", when(is_sampled, CALIBRATION).otherwise(col("split"))
            )
        )

    def part(self, name: str) -> DataFrame:
        """Return the rows in the named split, without the ``split`` column."""
        return self.rows.filter(col("split") == name).drop("split")

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.part(TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test set, held out for evaluation."""
        return self.part(TEST)


def stratified_split(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Hold out a random sample of exactly :func:`held_out_sizes` rows from each class."""
    return Split.holding_out(df, build_holdout_condition(df, test_share, seed))


def build_holdout_condition(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Build the predicate on row id and label that selects the test rows for :func:`stratified_split`.

    The rows with the smallest seeded id hashes are held out. The hash is collision-free for bigints,
    so each row only needs comparing with its class's cutoff. This avoids sorting or shuffling the rows
    and makes the sample independent of partitioning and row order.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, but is {test_share}."
        )
    id_hash = xxhash64(lit(seed), col(ROW_ID).cast("bigint"))
    cutoffs = find_cutoff_keys(
        df, col(LABEL), id_hash, lambda counts: held_out_sizes(counts, test_share)
    )
    return any_of(
        (col(LABEL) == label) & (id_hash <= cutoff) for label, cutoff in cutoffs.items()
    )
