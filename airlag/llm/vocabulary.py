"""Assign IDs to words that occur more than once, and encode texts as those IDs with a join.

Words are keyed by their 64-bit hashes and hash-partitioned into shards of bounded size. Each block of texts looks up
each of its distinct words once, so no task holds the whole vocabulary.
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
from pyspark.sql.functions import (
    ceil,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
)

from airlag.llm import arrays
from airlag.llm.packing import pack, packed_row, unpack
from airlag.llm.tasks import (
    Columns,
    explode_range,
    fold_groups,
    map_batches,
    map_group_pairs,
    map_partitions,
)
from airlag.llm.trigrams import (
    FIRST_WORD,
    UNKNOWN,
    tokens_of,
    unpack_ngrams,
    tokenize_words,
)
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join

_SHARD_KEYS = ["model", "shard"]
_REQUEST_SCHEMA = "requests array<struct<shard: int, size: long, hashes: binary>>"
_WORD_SCHEMA = "words binary, unigram_counts binary"


@dataclass(frozen=True)
class Vocabulary:
    """The ``size`` words that occur more than once. Excluding singletons lets the model learn the unknown-word rate."""

    size: int
    shards: int
    table: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, words_per_shard: int, min_shards: int) -> Self:
        """Build from a ``text`` column, in at least ``min_shards`` shards of up to about ``words_per_shard`` words."""
        counts = map_batches(texts.select("text"), _count_words, "word long, uses long")
        with Workspace(texts.sparkSession, "vocabulary") as workspace:
            repeated = workspace.store(
                counts.groupBy("word")
                .agg(F.sum("uses").alias("uses"))
                .filter("uses > 1")
            )
            size = repeated.count()
            shards = max(math.ceil(size / words_per_shard), min_shards, 1)
            sharded = repeated.withColumn(
                "shard", pmod("word", lit(shards)).cast("int")
            )
            return cls(
                size,
                shards,
                checkpoint_eagerly(
                    fold_groups(
                        sharded, ["shard"], _rank, "hashes binary, ranks binary"
                    )
                ),
            )

    def numbered(
        self,
        texts: DataFrame,
        workspace: Workspace,
        words_per_split: int,
        unigrams: DataFrame | None = None,
    ) -> DataFrame:
        """Encode rows of ``model, text`` and integer columns as packed single-model blocks, stored in ``workspace``.

        A block holds each text's integer columns and ``lengths``, plus ``size`` ``tokens`` that index into its sorted
        word IDs, ``words``. Each word's ``unigram_counts`` entry comes from ``unigrams``, which must be sharded by
        :func:`shards_of`. A shard is replicated once per ``words_per_split`` words that a model looks up in it.
        """
        carried = [name for name in texts.columns if name not in ("model", "text")]
        fields = ", ".join(
            [
                "model long, size long",
                *(f"{name} binary" for name in (*carried, "lengths", "tokens")),
            ]
        )
        with Workspace(texts.sparkSession, "numbering") as temp_workspace:
            blocks = map_partitions(
                texts,
                partial(_build_request_blocks, self.shards, carried),
                f"{fields}, {_REQUEST_SCHEMA}",
            )
            blocks = temp_workspace.store(
                blocks.withColumn("block", monotonically_increasing_id())
            )
            requests = blocks.select("model", "block", inline("requests"))
            splits = requests.groupBy(*_SHARD_KEYS).agg(
                ceil((F.sum("size") + 1) / words_per_split).alias("splits")
            )
            lookup = Lookup.measured(checkpoint_eagerly(splits), *_SHARD_KEYS)
            requests = left_join(requests, lookup).withColumn(
                "split", pmod(F.hash("block"), "splits").cast("int")
            )

            tables = lookup.table.join(self.table.hint("merge"), "shard", "left")
            if unigrams is not None:
                tables = tables.join(unigrams.hint("merge"), _SHARD_KEYS, "left")
            tables = tables.withColumn("split", explode_range(col("splits")))
            lookup_fn = partial(_look_up_words, self.shards)
            replies = map_group_pairs(
                tables,
                requests,
                [*_SHARD_KEYS, "split"],
                lookup_fn,
                f"block long, shard int, {_WORD_SCHEMA}",
            )
            replies = temp_workspace.store(replies)
            encoded = map_group_pairs(
                blocks.drop("requests"),
                replies,
                ["block"],
                _resolve_block_tokens,
                f"{fields}, {_WORD_SCHEMA}",
            )
            return workspace.store(encoded)


def shards_of(word_ids: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard that assigned each word ID. Special tokens (below ``FIRST_WORD``) belong to shard 0."""
    return (word_ids - FIRST_WORD).clip(min=0) % shards


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = tokenize_words(batch["text"])
    return {
        "word": words.hashes(),
        "uses": np.bincount(words.codes, minlength=len(words.spellings)),
    }


def _rank(batches: Iterator[pa.RecordBatch]) -> Columns:
    """Return a shard's sorted hashes and their frequency ranks, so common words get small IDs that pack well."""
    hashes, counts = arrays.numbers(
        pa.Table.from_batches(batches).sort_by("word"), "word", "uses"
    )
    return packed_row(
        hashes=hashes, ranks=np.argsort(np.argsort(-counts, kind="stable"))
    )


def _split_batches_by_model(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        models = batch["model"].to_numpy()
        for model in np.unique(models):
            yield model, batch.filter(models == model)


def _build_request_blocks(
    shards: int, carried: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield blocks with one lookup request per shard. Tokens index into the replies, concatenated in shard order."""
    for model, batch in _split_batches_by_model(batches):
        words = tokenize_words(batch["text"])
        if not len(words.codes):
            continue
        hashes = words.hashes().view(np.int64)
        shard_ids = hashes % shards
        order = np.lexsort((hashes, shard_ids))
        shard_hashes = np.split(
            hashes[order], np.searchsorted(shard_ids[order], np.arange(1, shards))
        )
        requests = [
            {"shard": shard, "size": len(keys), "hashes": pack(keys)}
            for shard, keys in enumerate(shard_hashes)
        ]
        tokens, lengths = tokens_of(words, FIRST_WORD + np.argsort(order))
        packed = packed_row(
            **dict(zip(carried, arrays.numbers(batch, *carried))),
            lengths=lengths,
            tokens=tokens,
        )
        yield {"model": [model], "size": [len(tokens)], "requests": [requests]} | packed


def _look_up_words(shards: int, table: pa.Table, requests: pa.Table) -> Columns:
    """Return each requested word's ID and its unigram count in the requesting model."""
    shard = table["shard"][0].as_py()
    hashes = unpack(table["hashes"])
    vocab_ids = FIRST_WORD + unpack(table["ranks"]) * shards + shard
    unigrams = counts = np.empty(0, np.int64)
    if "unigrams" in table.column_names:
        unigrams = unpack_ngrams(table["unigrams"], 1).ravel()
        counts = unpack(table["unigram_counts"])
    special_ids = np.arange(FIRST_WORD if shard == 0 else 0)
    replies = {
        "block": requests["block"],
        "shard": requests["shard"],
        "words": [],
        "unigram_counts": [],
    }
    for row in range(requests.num_rows):
        word_ids = np.append(
            special_ids,
            _lookup_or_default(
                hashes, vocab_ids, unpack(requests["hashes"][row : row + 1]), UNKNOWN
            ),
        )
        replies["words"].append(pack(word_ids))
        replies["unigram_counts"].append(
            pack(_lookup_or_default(unigrams, counts, word_ids, 0))
        )
    return replies


def _lookup_or_default(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(query_keys), default)
    index, found = arrays.find(sorted_keys, query_keys)
    return np.where(found, values[index], default)


def _resolve_block_tokens(block: pa.Table, replies: pa.Table) -> Columns:
    replies = replies.sort_by("shard")
    word_ids, index, inverse = np.unique(
        unpack(replies["words"]), return_index=True, return_inverse=True
    )
    return {name: block[name] for name in block.column_names} | packed_row(
        tokens=inverse[unpack(block["tokens"])],
        words=word_ids,
        unigram_counts=unpack(replies["unigram_counts"])[index],
    )
