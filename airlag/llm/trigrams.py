"""Task-local trigram hashing and interpolated modified Kneser-Ney smoothing.

N-grams are rows of word IDs, such as ``u v w``, keyed by 64-bit hashes. All counts that P(w | u v) needs above the
unigram level share the middle word ``v``, and the highest-order counts also share ``u``. A partition that owns ``u v``
can therefore compute the probability locally, given the bigrams ``v w`` and the unigram count of ``w``. The formulas
follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlag.llm import arrays
from airlag.llm.packing import pack, unpack
from airlag.llm.words import Words

# Distinct n-grams and their counts.
Counts = Sequence[np.ndarray]

START, END, UNKNOWN, REPEAT, FIRST_WORD = range(5)
COUNT_HISTOGRAM_LENGTH = 6

# Fallback discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = np.array([0, 0.5, 1, 1.5])


def tokenize_words(texts: pa.StringArray) -> Words:
    """Split texts into words, preserving case and stripping at most one trailing punctuation mark per word."""
    words = Words.of(texts)
    has_punct = pc.is_in(
        pc.utf8_slice_codeunits(words.spellings, -1), pa.array(list(".,;:!?"))
    )
    cleaned = pc.if_else(
        has_punct, pc.utf8_slice_codeunits(words.spellings, 0, -1), words.spellings
    ).dictionary_encode()
    return Words(
        cleaned.dictionary, cleaned.indices.to_numpy()[words.codes], words.counts
    )


def tokens_of(words: Words, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word tokens, with ``END`` appended to each text that has words, and the token count per text.

    ``word_ids`` maps each distinct word to its token. A word equal to the previous word is encoded as ``REPEAT``.
    """
    tokens = word_ids[words.codes]
    has_words = words.counts > 0
    ends = np.cumsum(words.counts)
    is_run_start = arrays.run_starts(words.codes)
    is_run_start[(ends - words.counts)[has_words]] = True
    tokens[~is_run_start] = REPEAT
    return np.insert(tokens, ends[has_words], END), words.counts + has_words


def extract_trigrams(tokens: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each token. ``tokens`` must contain complete texts."""
    middle = np.roll(tokens, 1)
    is_text_start = middle == END
    middle[is_text_start] = START
    first = np.roll(middle, 1)
    first[is_text_start] = START
    return np.column_stack([first, middle, tokens])


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for word_ids in ngrams.T:
        hashes = _extend_hashes(hashes, word_ids)
    return hashes


def _extend_hashes(hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(hashes + word_ids.astype(np.uint64))


def count_ngrams(ngrams: np.ndarray, counts: np.ndarray | None = None) -> Counts:
    """Return the distinct n-grams and their summed counts. If ``counts`` is omitted, each row counts once."""
    hashes = hash_ngrams(ngrams)
    order = np.argsort(hashes)
    starts = arrays.run_starts(hashes[order])
    run_lengths = arrays.run_lengths(starts)
    return ngrams[order[starts]], (
        run_lengths
        if counts is None
        else arrays.reduce_rows(counts[order], run_lengths)
    )


def pack_ngram_counts(
    ngrams: np.ndarray,
    counts: np.ndarray,
    column_names: Sequence[str] = ("grams", "counts"),
) -> dict[str, list[bytes]]:
    """Pack n-grams and their counts into one row, sorted by the last two words so those delta-encode compactly."""
    radix = ngrams.max(initial=0) + 1
    sort_keys = np.zeros(len(ngrams), np.int64)
    for word_ids in ngrams.T[-2:]:
        sort_keys = sort_keys * radix + word_ids
    order = np.argsort(sort_keys)
    columns = ngrams.take(order, axis=0).T.copy()
    columns[-2:] = np.diff(columns[-2:], prepend=0) % radix
    return dict(
        zip(column_names, ([pack(np.append(radix, columns))], [pack(counts[order])]))
    )


def unpack_ngrams(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack and concatenate n-grams of ``width`` words from :func:`pack_ngram_counts` rows, skipping nulls."""
    column = column.drop_null()
    blocks = [np.empty((0, width), np.int64)]
    for row in range(len(column)):
        values = unpack(column[row : row + 1])
        radix = values[0]
        columns = values[1:].reshape(width, -1)
        columns[-2:] = columns[-2:].cumsum(axis=1) % radix
        blocks.append(columns.T)
    return np.concatenate(blocks)


def group_indices_by_partition(
    partition_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct shard or partition ID with the indices where it occurs, in ascending order."""
    sizes = np.bincount(partition_ids)
    distinct_ids = np.flatnonzero(sizes)
    # Downcast because NumPy sorts narrow integers in linear time.
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    return zip(
        distinct_ids.tolist(), np.split(order, np.cumsum(sizes[distinct_ids])[:-1])
    )


@dataclass(frozen=True)
class ShardLayout:
    """Trigram partitioning scheme: shard by the middle word, then partition each shard by the first word."""

    part_counts: np.ndarray

    @property
    def shards(self) -> int:
        """The number of shards."""
        return len(self.part_counts)

    def spans(self) -> list[tuple[int, int, int]]:
        """Return ``(shard, first_partition, last_partition)`` for each shard."""
        offsets = arrays.lengths_to_offsets(self.part_counts).tolist()
        return [
            (shard, offsets[shard], offsets[shard + 1] - 1)
            for shard in range(self.shards)
        ]

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard ID of each trigram."""
        return trigrams[:, 1] % self.shards

    def parts_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the partition ID of each trigram."""
        shard = self.shards_of(trigrams)
        return (
            arrays.lengths_to_offsets(self.part_counts)[shard]
            + trigrams[:, 0] % self.part_counts[shard]
        )

    def abridged(self, trigrams: np.ndarray) -> dict[str, np.ndarray]:
        """Split trigrams into columns, factoring the shard ID out of the middle word so it packs into fewer bytes."""
        return {
            "first": trigrams[:, 0],
            "middle": trigrams[:, 1] // self.shards,
            "last": trigrams[:, 2],
        }

    def restored(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray, shard: int
    ) -> np.ndarray:
        """Reconstruct one shard's trigrams from the output of :meth:`abridged`."""
        return np.column_stack([first, middle * self.shards + shard, last])


def build_count_histogram(counts: np.ndarray) -> np.ndarray:
    """Return the frequencies of counts 1, 2, 3, 4 and 5+, followed by the sum of all counts."""
    return np.append(np.bincount(counts.clip(max=5), minlength=6)[1:], counts.sum())


def discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from one n-gram order's :func:`build_count_histogram`."""
    histogram = histogram[:4]
    if not histogram.all():
        return _DEFAULT_DISCOUNTS
    count = np.arange(1, 4)
    base_discount = histogram[0] / (histogram[0] + 2 * histogram[1])
    estimated = count - (count + 1) * base_discount * histogram[1:] / histogram[:-1]
    return np.append(0, estimated) if (estimated > 0).all() else _DEFAULT_DISCOUNTS


def unigram_probabilities(
    counts: np.ndarray, histogram: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return unigram continuation probabilities, interpolated with a uniform distribution.

    ``counts`` holds continuation counts: the number of distinct words that precede each word. ``histogram`` and
    ``vocab_size`` must cover the whole model.
    """
    discount_by_count = discounts(histogram)
    backoff_mass = discount_by_count[[1, 2, 3, 3, 3]] @ histogram[:-1]
    return (
        counts - discount_by_count[counts.clip(max=3)] + backoff_mass / vocab_size
    ) / histogram[-1]


def _find_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up unsorted keys with :func:`airlag.llm.arrays.find`, deduplicating and sorting them first for speed."""
    unique_keys, inverse = np.unique(query_keys, return_inverse=True)
    index, found = arrays.find(sorted_keys, unique_keys)
    return index[inverse], found[inverse]


@dataclass(frozen=True)
class _NgramOrderStats:
    """Discounted counts for one n-gram order, plus the total count and backoff mass of each history."""

    grams: np.ndarray
    kept: np.ndarray
    histories: np.ndarray
    totals: np.ndarray
    freed: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, discount_by_count: np.ndarray
    ) -> Self:
        discount = discount_by_count[counts.clip(max=3)]
        histories = hash_ngrams(ngrams[:, :-1])
        unique, inverse = np.unique(histories, return_inverse=True)
        keys = _extend_hashes(histories, ngrams[:, -1])
        order = np.argsort(keys)
        discounted = counts - discount
        return cls(
            keys[order],
            discounted[order],
            unique,
            np.bincount(inverse, counts),
            np.bincount(inverse, discount),
        )

    def interpolate(self, ngrams: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        if not len(self.grams):
            return lower_probs
        histories = hash_ngrams(ngrams[:, :-1])
        ngram_idx, ngram_seen = _find_keys(
            self.grams, _extend_hashes(histories, ngrams[:, -1])
        )
        history_idx, history_seen = _find_keys(self.histories, histories)
        probs = (
            self.kept[ngram_idx] * ngram_seen + self.freed[history_idx] * lower_probs
        ) / self.totals[history_idx]
        return np.where(history_seen, probs, lower_probs)


@dataclass(frozen=True)
class ModelPartition:
    """A partition of the model that predicts the next word for a subset of two-word histories."""

    third: _NgramOrderStats
    second: _NgramOrderStats

    @classmethod
    def of(
        cls,
        trigrams: Counts,
        bigrams: Counts,
        trigram_hist: np.ndarray,
        bigram_hist: np.ndarray,
    ) -> Self:
        """Build a partition from its trigram and bigram counts and the whole model's count histograms."""
        return cls(
            _NgramOrderStats.of(*trigrams, discounts(trigram_hist)),
            _NgramOrderStats.of(*bigrams, discounts(bigram_hist)),
        )

    def probabilities(
        self, trigrams: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(w | u v) for each trigram ``u v w``, given the :func:`unigram_probabilities` of ``w``."""
        return self.third.interpolate(
            trigrams, self.second.interpolate(trigrams[:, 1:], unigram_probs)
        )
