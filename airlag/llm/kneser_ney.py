"""Train word trigram models as sharded count tables, and score documents by joining them to the shards.

Every trigram in the training texts is counted. The counts are split into partitions of bounded size, whose number
grows with the corpus (:class:`airlag.llm.trigrams.ShardLayout`). N-grams are shuffled as compressed blocks rather
than as rows. The vocabulary and the unigram counts are sharded too (:mod:`airlag.llm.vocabulary`), and only one
number per shard is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, ceil, col, explode, pmod, sequence

from airlag.llm import arrays, trigrams
from airlag.llm.documents import DOC_KEY_COLUMNS
from airlag.llm.packing import packed_row, unpack
from airlag.llm.tasks import (
    Columns,
    explode_range,
    fold_groups,
    map_group_pairs,
    map_partitions,
)
from airlag.llm.trigrams import ShardLayout
from airlag.llm.vocabulary import Vocabulary, shards_of
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join
from airlag.session import create_small_df

_SHARD = ["model", "shard"]
_PART = ["model", "part"]
_ORDERS = {"trigram": 3, "bigram": 2, "unigram": 1}
_TRIGRAM_BLOCK_SCHEMA = "model long, shard int, part int, grams binary, counts binary"
_UNIGRAM_BLOCK_SCHEMA = "model long, shard int, grams binary, counts binary"
_SCORE_REQUEST_SCHEMA = (
    "model long, part int, size long, ids binary, variants binary, lengths binary, "
    "first binary, middle binary, last binary, unigram_counts binary"
)
_SCORE_RESULT_SCHEMA = "id long, variant int, cost long, tokens long"
# An UNKNOWN or REPEAT token represents any of this many words, so its class probability is divided among them.
OPEN_VOCABULARY_SIZE = 10**7
# Costs (negative log2 probabilities) are summed as fixed-point integers, so summation order does not matter.
_COST_UNITS_PER_BIT = 2**20
_TOKEN_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class TrigramModels:
    """One interpolated modified Kneser-Ney model for each value of a long column ``model``."""

    vocabulary: Vocabulary
    unigrams: DataFrame
    layout: ShardLayout
    parts: DataFrame

    @classmethod
    def train(
        cls, texts: DataFrame, *, part_tokens: int = 2**21, min_shards: int = 8
    ) -> Self:
        """Train on all rows of ``model, text``. The input is read twice and should be materialized.

        The models share a vocabulary of all words that occur more than once, and map every other word to one unknown
        token. Each partition holds the trigrams of about ``part_tokens`` tokens, and there are at least ``min_shards``
        partitions; both parameters affect only performance.
        """
        texts = texts.select("model", "text")
        vocabulary = Vocabulary.of(texts, part_tokens, min_shards)
        with Workspace(texts.sparkSession, "trigram-training") as workspace:
            with Workspace(texts.sparkSession, "numbered-text") as text_workspace:
                encoded_df = vocabulary.numbered(texts, text_workspace, part_tokens)
                layout = _plan_shard_layout(encoded_df, part_tokens, min_shards)
                trigram_blocks = map_partitions(
                    encoded_df, partial(_count_trigrams, layout), _TRIGRAM_BLOCK_SCHEMA
                )
                trigram_df = workspace.store(
                    _aggregate_ngram_counts(
                        trigram_blocks, [*_SHARD, "part"], "trigram"
                    )
                )
            bigram_df = workspace.store(
                _aggregate_ngram_counts(trigram_df, _SHARD, "bigram")
            )
            shard_unigrams = partial(_shard_unigrams, vocabulary.shards)
            unigram_blocks = map_partitions(
                bigram_df.select("model", "grams", "counts"),
                shard_unigrams,
                _UNIGRAM_BLOCK_SCHEMA,
            )
            unigram_df = checkpoint_eagerly(
                _aggregate_ngram_counts(unigram_blocks, _SHARD, "unigram").drop(
                    "grams", "counts"
                )
            )
            return cls(
                vocabulary,
                unigram_df.drop("unigram_tally"),
                layout,
                checkpoint_eagerly(
                    _assemble_model_partitions(
                        trigram_df, bigram_df, unigram_df, layout
                    )
                ),
            )

    def perplexities(self, texts: DataFrame, *, split_tokens: int = 2**23) -> DataFrame:
        """Score ``id, variant, model, text`` rows, returning ``id, variant, perplexity`` (per token, including end-of-text).

        Texts without words or without a trained model are omitted. A partition is replicated once for every
        ``split_tokens`` tokens routed to it, so skew from frequent words or passages cannot make a task grow with
        the corpus. Partitions that no text needs are not shuffled.
        """
        with Workspace(texts.sparkSession, "trigram-scoring") as workspace:
            encoded_df = self.vocabulary.numbered(
                texts.select(*DOC_KEY_COLUMNS, "model", "text"),
                workspace,
                split_tokens,
                self.unigrams,
            )
            token_counts = _count_tokens_per_partition(encoded_df, self.layout)
            splits = token_counts.select(
                *_PART, ceil(col("tokens") / split_tokens).cast("int").alias("splits")
            )
            splits_lookup = Lookup.measured(checkpoint_eagerly(splits), *_PART)

            requests = map_partitions(
                encoded_df,
                partial(_build_score_requests, self.layout),
                _SCORE_REQUEST_SCHEMA,
            )
            # Salt deterministically, so a retried task routes each request to the same replica regardless of row order.
            requests = left_join(requests, splits_lookup).withColumn(
                "split", pmod(F.hash("ids", "variants"), "splits")
            )
            counts = left_join(self.parts, splits_lookup).withColumn(
                "split", explode_range(col("splits"))
            )
            score_requests = partial(
                _score_requests, self.layout, self.vocabulary.size + trigrams.FIRST_WORD
            )
            costs = map_group_pairs(
                counts,
                requests,
                [*_PART, "split"],
                score_requests,
                _SCORE_RESULT_SCHEMA,
            )
            return checkpoint_eagerly(
                costs.groupBy(*DOC_KEY_COLUMNS).agg(
                    F.pow(
                        2, F.sum("cost") / F.sum("tokens") / _COST_UNITS_PER_BIT
                    ).alias("perplexity")
                )
            )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _iter_unpacked_rows(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Yield each row's model id, followed by the given columns unpacked into integer arrays."""
    for block in _rows(batches):
        yield block["model"][0].as_py(), *(unpack(block[name]) for name in columns)


def _count_tokens_per_partition(
    encoded_df: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Count the ``tokens`` routed to each partition of each model."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for model, words, tokens in _iter_unpacked_rows(batches, "words", "tokens"):
            token_counts = np.bincount(
                layout.parts_of(trigrams.extract_trigrams(words[tokens]))
            )
            nonempty_parts = np.flatnonzero(token_counts)
            yield {
                "model": np.full(len(nonempty_parts), model),
                "part": nonempty_parts,
                "tokens": token_counts[nonempty_parts],
            }

    counts = map_partitions(
        encoded_df.select("model", "words", "tokens"),
        count_tokens,
        "model long, part int, tokens long",
    )
    return counts.groupBy(*_PART).agg(F.sum("tokens").alias("tokens"))


def _plan_shard_layout(
    encoded_df: DataFrame, part_tokens: int, min_shards: int
) -> ShardLayout:
    """Allocate enough shards for the largest model, each with a partition per ``part_tokens`` of its peak per-model load."""
    (max_tokens,) = (
        encoded_df.groupBy("model")
        .agg(F.sum("size").alias("tokens"))
        .agg(F.max("tokens"))
        .first()
    )
    num_shards = max(math.ceil((max_tokens or 1) / part_tokens), min_shards)
    token_counts = _count_tokens_per_partition(
        encoded_df, ShardLayout(np.ones(num_shards, np.int64))
    )
    part_counts = np.ones(num_shards, np.int64)
    for shard, num_tokens in (
        token_counts.groupBy("part").agg(F.max("tokens")).collect()
    ):
        part_counts[shard] = math.ceil(num_tokens / part_tokens)
    return ShardLayout(part_counts)


def _count_trigrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for model, words, tokens in _iter_unpacked_rows(batches, "words", "tokens"):
        ngrams, counts = trigrams.count_ngrams(trigrams.extract_trigrams(words[tokens]))
        for part, indices in trigrams.group_indices_by_partition(
            layout.parts_of(ngrams)
        ):
            partition_key = {
                "model": [model],
                "shard": layout.shards_of(ngrams[indices[:1]]),
                "part": [part],
            }
            yield partition_key | trigrams.pack_ngram_counts(
                ngrams[indices], counts[indices]
            )


def _shard_unigrams(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _rows(batches):
        ngrams = trigrams.unpack_ngrams(block["grams"], 1)
        counts = unpack(block["counts"])
        for shard, indices in trigrams.group_indices_by_partition(
            shards_of(ngrams.ravel(), shards)
        ):
            yield {
                "model": block["model"],
                "shard": [shard],
            } | trigrams.pack_ngram_counts(ngrams[indices], counts[indices])


def _aggregate_ngram_counts(
    blocks: DataFrame, keys: list[str], order: str
) -> DataFrame:
    """Merge each group's ``grams, counts`` blocks into a count table and histogram, in columns prefixed with ``order``.

    The next lower order uses continuation counts: the number of distinct words preceding an n-gram. The output
    ``grams, counts`` form a block for that order, in which each n-gram counts once with its first word dropped.
    """
    width = _ORDERS[order]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Columns:
        ngrams = np.empty((0, width), np.int64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            ngrams = np.concatenate(
                [ngrams, trigrams.unpack_ngrams(batch["grams"], width)]
            )
            ngrams, counts = trigrams.count_ngrams(
                ngrams, np.append(counts, unpack(batch["counts"]))
            )
        count_table = trigrams.pack_ngram_counts(
            ngrams, counts, (f"{order}s", f"{order}_counts")
        )
        continuation_counts = trigrams.pack_ngram_counts(
            *trigrams.count_ngrams(ngrams[:, 1:])
        )
        return (
            count_table
            | continuation_counts
            | {f"{order}_tally": [trigrams.build_count_histogram(counts)]}
        )

    result_schema = f"{order}s binary, {order}_counts binary, {order}_tally array<long>, grams binary, counts binary"
    return fold_groups(
        blocks.select(*keys, "grams", "counts"), keys, merge_counts, result_schema
    )


def _assemble_model_partitions(
    trigram_df: DataFrame,
    bigram_df: DataFrame,
    unigram_df: DataFrame,
    layout: ShardLayout,
) -> DataFrame:
    """Build one row per model partition with its trigrams, its shard's bigrams, and the model's count histograms."""
    models = _aggregate_count_histograms(unigram_df, "unigram_tally")
    models = models.join(
        _aggregate_count_histograms(trigram_df, "trigram_tally"), "model"
    ).join(_aggregate_count_histograms(bigram_df, "bigram_tally"), "model")
    part_ranges = broadcast(
        create_small_df(
            trigram_df.sparkSession, layout.spans(), "shard int, first int, last int"
        )
    )
    shards = models.withColumn("shard", explode_range(layout.shards)).join(
        part_ranges, "shard"
    )
    shards = shards.join(
        bigram_df.select(*_SHARD, "bigrams", "bigram_counts").hint("merge"),
        _SHARD,
        "left",
    )
    parts = shards.withColumn("part", explode(sequence("first", "last"))).drop(
        "first", "last"
    )
    return parts.join(
        trigram_df.select(*_PART, "trigrams", "trigram_counts").hint("merge"),
        _PART,
        "left",
    )


def _aggregate_count_histograms(tables: DataFrame, histogram_col: str) -> DataFrame:
    sums = [
        F.sum(col(histogram_col)[index])
        for index in range(trigrams.COUNT_HISTOGRAM_LENGTH)
    ]
    return tables.groupBy("model").agg(array(*sums).alias(histogram_col))


def _build_score_requests(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each block's trigrams by partition, with the unigram counts of their distinct last words in word id order."""
    blocks = _iter_unpacked_rows(
        batches, *DOC_KEY_COLUMNS, "lengths", "tokens", "words", "unigram_counts"
    )
    for model, ids, variants, lengths, tokens, words, unigram_counts in blocks:
        ngrams = trigrams.extract_trigrams(words[tokens])
        doc_indices = arrays.lengths_to_row_indices(lengths)
        for part, indices in trigrams.group_indices_by_partition(
            layout.parts_of(ngrams)
        ):
            doc_starts = arrays.run_starts(doc_indices[indices])
            last_tokens = np.sort(tokens[indices])
            request_docs = doc_indices[indices[doc_starts]]
            yield {
                "model": [model],
                "part": [part],
                "size": [len(indices)],
            } | packed_row(
                ids=ids[request_docs],
                variants=variants[request_docs],
                lengths=arrays.run_lengths(doc_starts),
                unigram_counts=unigram_counts[
                    last_tokens[arrays.run_starts(last_tokens)]
                ],
                **layout.abridged(ngrams[indices]),
            )


def _score_requests(
    layout: ShardLayout, words: int, counts: pa.Table, questions: pa.Table
) -> Columns:
    """Compute the fixed-point negative log-likelihood of each document's trigrams in this partition."""
    *histograms, unigram_histogram = (
        counts[f"{order}_tally"][0].values.to_numpy() for order in _ORDERS
    )
    tables = (
        (
            trigrams.unpack_ngrams(counts[f"{order}s"], _ORDERS[order]),
            unpack(counts[f"{order}_counts"]),
        )
        for order in ("trigram", "bigram")
    )
    model_partition = trigrams.ModelPartition.of(*tables, *histograms)
    sizes, costs = questions["size"].to_numpy(), []
    for chunk in arrays.iter_weighted_slices(sizes, _TOKEN_BATCH_SIZE):
        columns = ("first", "middle", "last", "lengths", "unigram_counts")
        first, middle, last, lengths, unigram_counts = (
            unpack(questions[name][chunk]) for name in columns
        )
        _, unigram_indices = np.unique(
            arrays.lengths_to_row_indices(sizes[chunk]) * (last.max() + 1) + last,
            return_inverse=True,
        )
        unigram_probs = trigrams.unigram_probabilities(
            unigram_counts, unigram_histogram, words
        )[unigram_indices]
        ngrams = layout.restored(first, middle, last, counts["shard"][0].as_py())
        is_placeholder = np.isin(last, [trigrams.UNKNOWN, trigrams.REPEAT])
        bits = is_placeholder * np.log2(OPEN_VOCABULARY_SIZE) - np.log2(
            model_partition.probabilities(ngrams, unigram_probs)
        )
        costs.append(
            arrays.reduce_rows(
                np.rint(bits * _COST_UNITS_PER_BIT).astype(np.int64), lengths
            )
        )
    ids, variants, lengths = (
        unpack(questions[name]) for name in ("ids", "variants", "lengths")
    )
    return {
        "id": ids,
        "variant": variants,
        "cost": np.concatenate(costs),
        "tokens": lengths,
    }
