"""Compute shingle sets, pigeonhole segments and exact overlaps for a batch of texts. Runs on executors."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from airlag.llm import arrays
from airlag.llm.similarity import JaccardThreshold
from airlag.llm.words import Words

_BAND_GROWTH = 1.5
# Use more segments than the pigeonhole principle requires, so a set can skip its most frequent subsets.
_SEGMENT_SURPLUS = 1.15
# Shingles shared by more sets than this are counted with a matrix product; the rest are counted pairwise.
_SMALL_SET_COUNT = 24
_MATRIX_CELLS = 2**22


def hash_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the hash count per text."""
    words = Words.lowered(texts)
    padded_codes, starts, counts = _shingle_windows(words, width)
    word_hashes = np.append(words.hashes(), np.uint64(0))[padded_codes]
    shingles = np.zeros(len(padded_codes), np.uint64)
    for step in range(min(width, len(padded_codes))):
        shingles *= np.uint64(0xD6E8FEB86659FD93)
        shingles[: len(padded_codes) - step] += word_hashes[step:]
    shingles = arrays.splitmix64(shingles[starts])
    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_mask = arrays.run_starts(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], arrays.reduce_rows(distinct_mask, counts)


def compute_overlap_matrix(texts: pa.StringArray, width: int) -> np.ndarray:
    """Count shared shingles for each pair of texts, comparing words, not hashes. The diagonal holds set sizes."""
    words, n_texts = Words.lowered(texts), len(texts)
    padded_codes, starts, counts = _shingle_windows(words, width)
    shingles = padded_codes[starts]
    for step in range(1, width):
        ngrams = pa.array(shingles << 32 | padded_codes[starts + step])
        shingles = ngrams.dictionary_encode().indices.to_numpy().astype(np.int64)
    postings = np.sort(shingles << 32 | arrays.lengths_to_row_indices(counts))
    postings = postings[arrays.run_starts(postings)]
    shingles = postings >> 32
    rows = postings & 0xFFFFFFFF
    doc_freqs = arrays.run_lengths(arrays.run_starts(shingles))
    is_common = np.repeat(doc_freqs > _SMALL_SET_COUNT, doc_freqs)

    overlaps = np.zeros((n_texts, n_texts), np.int32)
    rare_shingles = shingles[~is_common]
    rare_rows = rows[~is_common]
    for lag in range(1, min(_SMALL_SET_COUNT, n_texts)):
        is_match = rare_shingles[lag:] == rare_shingles[:-lag]
        np.add.at(
            overlaps.reshape(-1),
            rare_rows[lag:][is_match] * n_texts + rare_rows[:-lag][is_match],
            np.int32(1),
        )
    overlaps += overlaps.T

    doc_freqs = doc_freqs[doc_freqs > _SMALL_SET_COUNT]
    common_rows = rows[is_common]
    offsets = arrays.lengths_to_offsets(doc_freqs)
    for chunk in arrays.iter_weighted_slices(
        np.full(len(doc_freqs), n_texts), _MATRIX_CELLS
    ):
        incidence = np.zeros((chunk.stop - chunk.start, n_texts), np.float32)
        incidence[
            arrays.lengths_to_row_indices(doc_freqs[chunk]),
            common_rows[offsets[chunk.start] : offsets[chunk.stop]],
        ] = 1
        overlaps += (incidence.T @ incidence).astype(np.int32)
    np.fill_diagonal(overlaps, np.bincount(rows, minlength=n_texts))
    return overlaps


@dataclass(frozen=True)
class SizeBands:
    """Set size ranges, each with its own partitioning of the shingle universe into segments.

    A pair of sets is compared in the smaller set's band. Each set therefore belongs to its own band, and also
    to the band below if it could match a smaller set there.
    """

    rule: JaccardThreshold
    tops: np.ndarray  # Maximum set size in each band.
    segments: np.ndarray  # Number of segments in each band.

    @classmethod
    def of(cls, threshold: JaccardThreshold) -> Self:
        """Build bands wide enough that matching sets fall in the same or adjacent bands."""
        growth = max(_BAND_GROWTH, threshold.whole / threshold.part)
        max_sizes = [1]
        while max_sizes[-1] < 2**31:
            max_sizes.append(math.ceil(max_sizes[-1] * growth) + 1)
        max_sizes = np.array(max_sizes)
        return cls(
            threshold,
            max_sizes,
            np.ceil(
                (threshold.largest_difference(max_sizes) + 1) * _SEGMENT_SURPLUS
            ).astype(np.int64),
        )

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band ids and the band count per set. Empty sets belong to no band."""
        min_band_ids = np.searchsorted(self.tops, self.rule.smallest_partner(sizes))
        band_counts = np.where(
            sizes > 0, np.searchsorted(self.tops, sizes) - min_band_ids + 1, 0
        )
        return arrays.concat_ranges(min_band_ids, band_counts), band_counts

    def proofs_needed(self, sizes: np.ndarray, band_ids: np.ndarray) -> np.ndarray:
        """Return the number of shingle mismatches needed to rule out a match for each set in its given band."""
        return self.rule.largest_difference(np.minimum(sizes, self.tops[band_ids])) + 1


@dataclass(frozen=True)
class Subsets:
    """Sets partitioned by a band's segments. Keys are additive hashes, so deleting a shingle subtracts its term."""

    rows: np.ndarray  # Index of the input (set, band) row for each subset.
    segments: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    terms: (
        np.ndarray
    )  # Each shingle's contribution to its subset's key, ordered by subset.

    @classmethod
    def cut(
        cls,
        shingles: np.ndarray,
        sizes: np.ndarray,
        band_ids: np.ndarray,
        bands: SizeBands,
    ) -> Self:
        """Partition each sorted set by the segments of its given band. A segment is a range of hash values."""
        segment_counts = bands.segments[band_ids]
        rows = arrays.lengths_to_row_indices(segment_counts)
        segments = arrays.concat_ranges(0, segment_counts)
        segment_of_shingle = (shingles >> 33).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        subset_of_shingle = (
            np.repeat(arrays.lengths_to_offsets(segment_counts)[:-1], sizes)
            + segment_of_shingle
        )
        subset_sizes = np.bincount(subset_of_shingle, minlength=len(rows))
        terms = arrays.splitmix64(shingles)
        empty_keys = arrays.splitmix64(band_ids[rows].astype(np.int64) << 48 | segments)
        return cls(
            rows,
            segments,
            subset_sizes,
            empty_keys + arrays.reduce_rows(terms, subset_sizes),
            terms,
        )


def _shingle_windows(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word codes (short texts padded to one shingle), shingle start offsets and shingle counts per text."""
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    pad_positions = np.repeat(np.cumsum(words.counts), lengths - words.counts)
    padded_codes = np.insert(
        words.codes.astype(np.int64), pad_positions, len(words.spellings)
    )
    counts = (lengths - width + 1).clip(min=0)
    return (
        padded_codes,
        arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts),
        counts,
    )
