"""Encode features as model input: standardized numeric features followed by one-hot encoded categories.

Encoded rows stay narrow, with a ``z_<feature>`` z-score per numeric feature and a ``slot_<feature>``
index per categorical feature (null for unseen categories). Only MLlib needs the full feature
vectors from :meth:`FeatureEncoder.with_vectors`.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from airlag.conventions import CATEGORICAL_FEATURES, NUMERIC_FEATURES, ROW_ID
from airlag.functions.general import get_existing_columns
from airlag.learning.counts import value_counts
from airlag.learning.imputation import Imputer, compute_medians, compute_modes
from airlag.learning.scaling import Scaler
from airlag.operators.lookup import Lookup, left_join, parts_fitting_broadcast
from airlag.operators.preparation import require_no_leakage
from airlag.operators.running import running_totals
from airlag.scratch import materialize
from airlag.session import run_concurrently
from airlag.sources.outputs import OutputFolder

# Categories with fewer flights are grouped into a single "infrequent" slot.
MIN_CATEGORY_FLIGHTS = 20


def assign_category_indices(
    counts_df: DataFrame, min_flights: int = MIN_CATEGORY_FLIGHTS
) -> DataFrame:
    """Index each feature's frequent categories from 0 in binary sort order; rare ones share the next index."""
    flagged_df = counts_df.withColumn(
        "frequent", (col("flights") >= min_flights).cast("int")
    )
    return running_totals(flagged_df, "value", ["frequent"], by=["feature"]).selectExpr(
        "feature",
        "value AS category",
        "flights",
        "INT(if(frequent = 1, frequent_before, frequent_total)) AS slot",
        "concat('cat__', feature, '_', if(frequent = 1, value, 'infrequent')) AS slot_name",
        "frequent = 0 AS is_rare",
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted imputation, scaling and one-hot encoding.

    Dirty data can have unbounded cardinality, so ``categories`` is kept as a DataFrame and joined.
    ``widths`` maps each categorical feature to its slot count, and ``broadcastable`` lists the
    features whose lookups are small enough to broadcast. ``number_counts`` holds the value counts of the
    numeric features in the training data and is not saved.
    """

    imputer: Imputer
    scaler: Scaler
    categories: DataFrame
    widths: dict[str, int]
    broadcastable: set[str]
    number_counts: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        min_flights: int = MIN_CATEGORY_FLIGHTS,
    ) -> Self:
        """Fit the encoder on the non-null values of the requested features present in ``df``."""
        require_no_leakage([*numeric, *categorical])
        spark = df.sparkSession
        numeric, categorical = get_existing_columns(df, *numeric), get_existing_columns(
            df, *categorical
        )
        numeric_counts_df, scaler, categories_df = run_concurrently(
            spark,
            lambda: materialize(value_counts(df, numeric, "double")),
            lambda: Scaler.fit(df, numeric),
            lambda: materialize(
                assign_category_indices(
                    value_counts(df, categorical, "string"), min_flights
                )
            ),
        )
        medians, modes, widths, broadcastable = run_concurrently(
            spark,
            lambda: compute_medians(numeric_counts_df, numeric),
            lambda: compute_modes(
                categories_df.withColumnRenamed("category", "value"), categorical
            ),
            lambda: dict(
                categories_df.groupBy("feature").agg(F.max("slot") + 1).collect()
            ),
            lambda: parts_fitting_broadcast(categories_df, "feature"),
        )
        widths = {name: widths[name] for name in categorical if name in widths}
        return cls(
            Imputer(medians, modes),
            scaler,
            categories_df,
            widths,
            broadcastable,
            numeric_counts_df,
        )

    @property
    def slot_count(self) -> int:
        """The length of a feature vector."""
        return len(self.scaler.means) + sum(self.widths.values())

    @property
    def blocks(self) -> dict[str, slice]:
        """The index range of each categorical feature in the feature vector."""
        offsets = accumulate(self.widths.values(), initial=len(self.scaler.means))
        return {
            name: slice(*bounds) for name, bounds in zip(self.widths, pairwise(offsets))
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add z-scores and category indices. Supports streaming DataFrames."""

        def build_slot_lookup(name: str) -> Lookup:
            categories_df = self.categories.filter(col("feature") == name)
            slots_df = categories_df.selectExpr(
                f"category AS {name}", f"slot AS slot_{name}"
            )
            return Lookup(slots_df, [name], name in self.broadcastable)

        return self.scaler.transform(
            left_join(self.imputer.transform(df), *map(build_slot_lookup, self.widths))
        )

    def with_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the encoded columns into a sparse ``features`` vector column."""
        # Map unseen categories to an extra last index, which OneHotEncoder drops.
        # Setting num_vals in the metadata saves the encoder a pass over the data.
        index_exprs = [
            coalesce(f"slot_{name}", lit(width)).alias(
                f"_number_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
            )
            for name, width in self.widths.items()
        ]
        index_cols = [f"_number_{name}" for name in self.widths]
        one_hot_cols = [f"_indicators_{name}" for name in self.widths]
        indexed_df = encoded_df.select("*", *index_exprs)
        one_hot_df = (
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembler = VectorAssembler(
            inputCols=[*self.scaler.scaled_columns, *one_hot_cols], outputCol="features"
        )
        # Clear the slot metadata, which MLlib would serialize with each tree node (a third of the training time).
        return (
            assembler.transform(one_hot_df)
            .drop(*index_cols, *one_hot_cols)
            .withMetadata("features", {})
        )

    def slots(self) -> DataFrame:
        """Return each slot's ``slot_index`` and ``slot_name``, plus training ``flights`` for one-hot slots."""
        numeric_names = lit([f"num__{name}" for name in self.scaler.means]).cast(
            "array<string>"
        )
        numeric_df = self.categories.sparkSession.range(1, numPartitions=1).select(
            posexplode(numeric_names).alias("slot_index", "slot_name")
        )
        offsets = [
            when(col("feature") == name, block.start)
            for name, block in self.blocks.items()
        ]
        slot_index = (coalesce(*offsets, lit(0)) + col("slot")).alias("slot_index")
        categorical_df = self.categories.groupBy(slot_index, "slot_name").agg(
            F.sum("flights").alias("flights")
        )
        return numeric_df.unionByName(categorical_df, allowMissingColumns=True)

    def slot_values(self, encoded_df: DataFrame) -> DataFrame:
        """Unpivot each encoded row to one row per numeric slot and active one-hot slot."""
        stack_args = [
            f"{index}, {name}" for index, name in enumerate(self.scaler.scaled_columns)
        ]
        stack_args += [
            f"{block.start} + slot_{name}, 1D" for name, block in self.blocks.items()
        ]
        stack_sql = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot_index, value)"
        )
        values_df = encoded_df.selectExpr(ROW_ID, stack_sql).filter(
            "slot_index IS NOT NULL"
        )
        name_lookup = Lookup.measured(
            materialize(self.slots().drop("flights")), "slot_index"
        )
        return left_join(values_df, name_lookup).select(
            ROW_ID, "slot_index", "slot_name", "value"
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the fitted parameters and category table for :meth:`load`."""
        parameters = {
            "imputer": asdict(self.imputer),
            "scaler": asdict(self.scaler),
            "widths": self.widths,
        }
        folder.write_document("parameters", parameters)
        folder.write_table("categories", self.categories)

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a saved encoder."""
        parameters = folder.read_document("parameters")
        categories_df = folder.read_table("categories")
        imputer = Imputer(**parameters["imputer"])
        scaler = Scaler(**parameters["scaler"])
        broadcastable = parts_fitting_broadcast(categories_df, "feature")
        return cls(imputer, scaler, categories_df, parameters["widths"], broadcastable)
