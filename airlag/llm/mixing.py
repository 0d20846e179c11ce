"""Mix sources to target weights using pivotal sampling (dependent rounding).

Each document is sampled at its source's rate, ``target / source_size``. The integer part gives the guaranteed
copies and the fractional part is the probability of one extra copy. Probabilities are rounded in pairs: mass
moves between two documents, preserving their expected word counts, until one reaches 0 or 1 and the other is
paired again. Each task reduces a bounded leaf of documents to at most one undecided document. These are then
combined in a tree reduction, leaving at most one per source regardless of its size.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airlag.llm import arrays
from airlag.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_with_doc_key,
    temp_column_name,
    with_result_columns,
)
from airlag.llm.tasks import Columns, map_groups
from airlag.llm.words import WORD_PATTERN
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join
from airlag.operators.running import running_totals

Weights = DataFrame | Sequence[float]

_CONTENT_COLUMNS = ("text", "source")
_SAMPLING_SCHEMA = "source string, node long, nodes long, id long, variant int, words long, chance double"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
    fan_in: int = 1000,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a table of ``source, weight``, where unlisted sources get weight 0, or a sequence
    assigned cyclically to the sources in code point order. Null is treated as its own source and sorts last.
    A total of ``budget`` times the corpus word count is allocated by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to sources with spare capacity.

    Returns the rows of ``docs`` with ``size`` in words, ``source_size``, the source's ``target``, ``copies``
    and ``taken`` (``copies * size``). A source deviates from its target by at most half of one document.
    The result depends on the rows and the seed, not on partitioning. Documents without words, including null
    texts, have size 0 and are never sampled. Rows with the same id, text and source all count, and are rounded
    together as one document. For null ids and other columns see :mod:`airlag.llm.documents`.

    ``fan_in`` is the number of documents combined in one task at each level of the tree reduction.
    """
    return with_result_columns(
        docs,
        _compute_copy_counts(docs, weights, budget, max_repeats, seed, fan_in),
        *_CONTENT_COLUMNS,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
    fan_in: int = 1000,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy assigned by :func:`plan_mix`."""
    copy_counts = _compute_copy_counts(docs, weights, budget, max_repeats, seed, fan_in)
    joined, result_col = join_results(
        docs,
        copy_counts.filter("copies > 0").select(*DOC_KEY_COLUMNS, "copies"),
        *_CONTENT_COLUMNS,
    )
    copy_col = temp_column_name()
    return joined.withColumn(
        copy_col, explode(array_repeat(lit(0), col(result_col)["copies"]))
    ).drop(result_col, copy_col)


def _compute_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "A mix needs a fan-in of 2 or more, a budget of 0 or more and at least one repeat."
        )
    with Workspace(docs.sparkSession, "mixing") as workspace:
        size = (
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size")
        )
        doc_stats = select_with_doc_key(docs, *_CONTENT_COLUMNS).select(
            *DOC_KEY_COLUMNS, "source", size
        )
        doc_stats = workspace.store(
            doc_stats.groupBy(*DOC_KEY_COLUMNS, "source", "size").agg(
                F.sum("size").alias("words")
            )
        )
        num_leaves = ceil(count("*") / fan_in).alias("nodes")
        sources = doc_stats.groupBy("source").agg(
            F.sum("words").alias("source_size"), num_leaves
        )
        sources = workspace.store(_with_source_weights(sources, weights, workspace))
        sources = sources.withColumn(
            "target", _compute_target_words(sources, budget, max_repeats)
        )

        rate = expr(f"if(size > 0, least(target / source_size, {max_repeats}), 0)")
        doc_stats = left_join(doc_stats, Lookup.measured(sources, "source")).withColumn(
            "rate", rate
        )
        leaf_id = pmod(xxhash64(*DOC_KEY_COLUMNS, lit(seed)), "nodes")
        candidates = doc_stats.withColumns({"chance": col("rate") % 1, "node": leaf_id})
        extra_copies = _sample_extra_copies(
            candidates.filter("chance > 0"), seed, fan_in, workspace
        ).withColumn("extra", lit(1))

        copies = (floor("rate") + coalesce("extra", lit(0))).cast("int")
        result_columns = [copies.alias("copies"), (copies * col("size")).alias("taken")]
        return checkpoint_eagerly(
            doc_stats.join(extra_copies, DOC_KEY_COLUMNS, "left").select(
                *DOC_KEY_COLUMNS, "size", "source_size", "target", *result_columns
            )
        )


def _with_source_weights(
    sources: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        return left_join(
            sources, Lookup.measured(workspace.store(source_weights), "source")
        ).fillna({"weight": 0})
    sort_key = struct(col("source").isNull(), "source")
    numbered = running_totals(sources.withColumn("one", lit(1)), sort_key, ["one"])
    weight_array = array(*[lit(float(weight)) for weight in weights])
    weight_index = (col("one_before") % len(weights)).cast("int")
    return numbered.select(
        *sources.columns, get(weight_array, weight_index).alias("weight")
    )


def _compute_target_words(
    sources: DataFrame, budget: float, max_repeats: int
) -> Column:
    """Allocate by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= capacity)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-14):
            return least(capacity, weight * level)
        level = next_level


def _sample_extra_copies(
    candidates: DataFrame, seed: int, fan_in: int, workspace: Workspace
) -> DataFrame:
    """Return the keys of documents sampled for an extra copy. Each iteration reduces one level of the tree."""
    selected_by_level = []
    while True:
        candidates = candidates.select(
            "source", "node", "nodes", *DOC_KEY_COLUMNS, "words", "chance"
        )
        rounded = workspace.store(
            map_groups(
                candidates,
                ["source", "node"],
                partial(_round_node_probabilities, seed, len(selected_by_level)),
                _SAMPLING_SCHEMA,
            )
        )
        # The last undecided document cannot be paired, so round it in the direction closest to the target.
        selected_by_level.append(
            rounded.filter("chance = 1 OR nodes = 1 AND chance >= 0.5").select(
                *DOC_KEY_COLUMNS
            )
        )
        parent_columns = {
            "node": floor(col("node") / fan_in),
            "nodes": ceil(col("nodes") / fan_in),
        }
        candidates = rounded.filter("chance < 1 AND nodes > 1").withColumns(
            parent_columns
        )
        if candidates.isEmpty():
            return reduce(DataFrame.union, selected_by_level)


def _round_node_probabilities(seed: int, level: int, node: pa.Table) -> Columns:
    """Round all but at most one of a node's probabilities, and return the rows with nonzero probability."""
    node = node.sort_by([(name, "ascending") for name in ("words", *DOC_KEY_COLUMNS)])
    ids, variants, word_counts, probs = arrays.numbers(
        node, *DOC_KEY_COLUMNS, "words", "chance"
    )
    rng = np.random.default_rng(
        [seed % 2**64, level, int(arrays.splitmix64(ids ^ variants).sum())]
    )
    probs = pivotal_rounding(probs, word_counts, rng)
    return (
        node.drop_columns("chance")
        .append_column("chance", pa.array(probs))
        .filter(probs > 0)
    )


def pivotal_rounding(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving expectations and the size-weighted sum.

    Adjacent elements are paired, so when sorted by size, long and short documents each keep their share.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left, right = undecided[: len(undecided) // 2 * 2].reshape(-1, 2).T
        left_mass = probs[left] * sizes[left]
        total_mass = left_mass + probs[right] * sizes[right]
        max_left_mass = np.minimum(total_mass, sizes[left])
        min_left_mass = np.maximum(total_mass - sizes[right], 0)
        increase_left = (
            rng.random(len(left)) * (max_left_mass - min_left_mass)
            < left_mass - min_left_mass
        )
        increased = np.where(increase_left, left, right)
        decreased = np.where(increase_left, right, left)
        probs[increased] = np.minimum(total_mass / sizes[increased], 1)
        probs[decreased] = ((total_mass - sizes[increased]) / sizes[decreased]).clip(
            0, 1
        )
    return probs
