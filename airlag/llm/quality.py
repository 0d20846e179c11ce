"""Score and filter documents by their perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log2, percentile, pmod, xxhash64

from airlag.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    broadcast_if_small,
    select_with_doc_key,
    with_result_columns,
)
from airlag.llm.kneser_ney import TrigramModels
from airlag.llm.words import WORD_PATTERN
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join

_CONTENT_COLUMNS = ("text", "lang")


def get_trusted_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality and not labelled as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    quantile: float = 0.9,
    slack: float = 16.0,
    **train_options: int
) -> DataFrame:
    """Add ``perplexity``, the per-language ``max_perplexity`` and a ``keep`` flag to ``docs``.

    ``trusted`` lists the ``doc_id`` of high-quality documents. Texts are hashed into two folds, a trigram
    model is trained on the trusted texts of each language and fold, and every document is scored by the other
    fold's model. No model scores its own training data, so trusted documents provide a held-out baseline.
    The cutoff is ``slack`` times the exact ``quantile`` of their perplexities in each language; ``slack``
    retains the tail of good documents that the quantile alone would reject. ``train_options`` is passed to
    :meth:`TrigramModels.train`, which uses all trusted text regardless of its size.

    A text that is null or has no words gets no perplexity and is rejected. A null language is treated as a
    separate language. If a language lacks trusted text in either fold, it has no cutoff and its documents are
    kept. See :mod:`airlag.llm.documents` for the handling of null ids, duplicate rows and other columns.
    """
    return with_result_columns(
        docs,
        _compute_quality_scores(docs, trusted, quantile, slack, train_options),
        *_CONTENT_COLUMNS
    )


def filter_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    quantile: float = 0.9,
    slack: float = 16.0,
    **train_options: int
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``keep``, with only their original columns."""
    rejected = (
        _compute_quality_scores(docs, trusted, quantile, slack, train_options)
        .filter("NOT keep")
        .select(*DOC_KEY_COLUMNS)
    )
    joined, result_column = join_results(docs, rejected, *_CONTENT_COLUMNS)
    return joined.filter(col(result_column).isNull()).drop(result_column)


def _compute_quality_scores(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float,
    slack: float,
    train_options: dict,
) -> DataFrame:
    with Workspace(docs.sparkSession, "quality") as workspace:
        trusted_ids = trusted.select(
            col("doc_id").cast("long"), lit(True).alias("trusted")
        ).distinct()
        trusted_ids = broadcast_if_small(workspace.store(trusted_ids))
        keyed_docs = select_with_doc_key(docs, *_CONTENT_COLUMNS)
        fold = pmod(xxhash64("text"), lit(2))
        with Workspace(docs.sparkSession, "trusted-text") as train_workspace:
            train_df = keyed_docs.join(trusted_ids, "doc_id").select(
                xxhash64("lang", fold).alias("model"), "text"
            )
            models = TrigramModels.train(
                train_workspace.store(train_df), **train_options
            )
        # The folds use different models. Score them in turn so only one fold's n-grams are on executor disks at a time.
        scoring_df = keyed_docs.withColumn("model", xxhash64("lang", 1 - fold))
        first_scores, second_scores = (
            models.perplexities(scoring_df.filter(fold == fold_id))
            for fold_id in range(2)
        )
        perplexities = first_scores.union(second_scores)

        has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False)).alias(
            "worded"
        )
        metadata = keyed_docs.select(
            *DOC_KEY_COLUMNS, "doc_id", "lang", has_words
        ).dropDuplicates(DOC_KEY_COLUMNS)
        scored = workspace.store(
            metadata.join(perplexities, DOC_KEY_COLUMNS, "left").join(
                trusted_ids, "doc_id", "left"
            )
        )
        # Rounding log2 perplexity to three decimals keeps the cardinality low enough for an exact percentile.
        log2_quantile = percentile(F.round(log2("perplexity"), 3), quantile)
        cutoffs = (
            scored.filter("trusted")
            .groupBy("lang")
            .agg((slack * F.pow(2, log2_quantile)).alias("max_perplexity"))
        )
        with_cutoffs = left_join(
            scored, Lookup.measured(workspace.store(cutoffs), "lang")
        )
        keep = coalesce(col("perplexity") <= col("max_perplexity"), "worded")
        return checkpoint_eagerly(
            with_cutoffs.select(
                *DOC_KEY_COLUMNS, "perplexity", "max_perplexity", keep.alias("keep")
            )
        )
