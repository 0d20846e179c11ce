"""Executor-side word sets, prefixes and candidate pair filters for line deduplication.

Lines are keyed and ordered by document ``id`` and ``place``, which packs the document variant into the upper
32 bits and the line number into the lower 32. Each word in a set toggles one bit of its parity bitmap, so
the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from airlag.llm import arrays
from airlag.llm.documents import DOC_KEY_COLUMNS
from airlag.llm.similarity import JaccardThreshold, Values
from airlag.llm.tasks import Columns
from airlag.llm.words import Words, flat_bytes, approximate_word_hashes

# Length, in 64-bit integers, of the wide bitmaps computed only for the few unresolved lines and their candidates.
WIDE_BITMAP = 16

# A word's frequency level is ceil(LEVELS_PER_DOUBLING * log2(count)).
LEVELS_PER_DOUBLING = 3

# Columns included in every posting for a line.
LINE_SKETCH_COLUMNS = ("id", "place", "size", "low_bits", "high_bits")

_ENTRY_DTYPE = np.dtype(
    [(name, "<i8") for name in ("list", "id", "place", "low_bits", "high_bits")]
    + [(name, "<i4") for name in ("size", "position", "salts")]
)
# Buffer more batches per flush as the bucket count grows, because small blocks compress poorly.
_BATCHES_PER_FLUSH = (2, 16)
_BUCKETS_PER_BATCH = 400
_FILTER_COLUMNS = ("size", "position", "low_bits", "high_bits")
_PAIR_BATCH_SIZE = 2**16
_NEIGHBOURS = 32
# Bitmaps of unrelated long lines differ in about 64 bits, so distances that large say nothing about similarity.
_DISCRIMINATIVE_BITS = 32
_NO_PARTNER = np.iinfo(np.int64).max


def count_words(cells: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the words that hash to each cell of a fixed-size table."""
    counts = np.zeros(cells, np.int64)
    for batch in batches:
        np.add.at(counts, _hash_words_to_cells(pc.ascii_lower(batch["text"]), cells), 1)
    nonzero_cells = np.flatnonzero(counts)
    yield {"cell": nonzero_cells, "words": counts[nonzero_cells]}


def sketch_lines(
    rule: JaccardThreshold, levels: Broadcast, list_rows: int, batch: pa.RecordBatch
) -> Columns:
    """Compute a 128-bit set digest, a 128-bit parity bitmap and a rarest-first prefix for each line with words.

    The first ``rare`` words of the prefix occur at most ``list_rows`` times in the corpus. ``next_word`` is the
    word after the prefix, or 0 if there is none, which happens when one shared word can be enough to match.
    """
    lines = pc.split_pattern(batch["text"], "\n")
    words = Words.lowered(lines.flatten())
    hashes = words.hashes()
    level = np.zeros(len(hashes), np.int8)
    is_word = np.diff(flat_bytes(words.spellings)[1]) > 0
    level[is_word] = levels.value[
        _hash_words_to_cells(words.spellings, len(levels.value))
    ]
    rarest_first = np.argsort(hashes)
    rarest_first = rarest_first[np.argsort(level[rarest_first], kind="stable")]
    rank = np.empty_like(rarest_first)
    rank[rarest_first] = np.arange(len(rank))
    members, sizes = _sorted_sets(rank[words.codes], words.counts)
    hashes = hashes[rarest_first]
    is_rare = level[rarest_first] <= LEVELS_PER_DOUBLING * np.log2(list_rows)

    lines_per_text = arrays.list_lengths(lines)
    has_words = sizes > 0
    ids, variants = (
        np.repeat(key, lines_per_text)[has_words]
        for key in arrays.numbers(batch, *DOC_KEY_COLUMNS)
    )
    sizes = sizes[has_words]
    prefix_sizes = sizes - rule.smallest_partner(sizes) + 1
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    prefixes = members[arrays.concat_ranges(starts, prefix_sizes)]
    bit = np.uint64(1) << (hashes >> 58)
    is_high = (hashes >> 57) & 1
    return {
        "digest": arrays.reduce_rows(hashes[members], sizes),
        "second_digest": arrays.reduce_rows(arrays.splitmix64(hashes)[members], sizes),
        "id": ids,
        "place": variants.astype(np.int64) << 32
        | arrays.concat_ranges(0, lines_per_text)[has_words],
        "size": sizes,
        "low_bits": arrays.reduce_rows(
            (bit * (1 - is_high))[members], sizes, np.bitwise_xor
        ),
        "high_bits": arrays.reduce_rows(
            (bit * is_high)[members], sizes, np.bitwise_xor
        ),
        "prefix": arrays.list_array(hashes[prefixes].view(np.int64), prefix_sizes),
        "next_word": hashes[members.take(starts + prefix_sizes, mode="clip")]
        * (prefix_sizes < sizes),
        "rare": arrays.reduce_rows(is_rare[prefixes], prefix_sizes),
    }


def may_match(
    rule: JaccardThreshold,
    left: Mapping[str, Values],
    right: Mapping[str, Values],
    hamming_distance: Values,
) -> Values:
    """Check whether two postings from the same list pass the positional and bitmap filters.

    In the posting list of the first word two lines share, their overlap is bounded by each line's suffix from
    that position. A suffix is never longer than its set, so this also applies the length filter.
    """
    size_sum = left["size"] + right["size"]
    return (
        rule.met_by(left["size"] - left["position"], size_sum)
        & rule.met_by(right["size"] - right["position"], size_sum)
        & rule.allows(hamming_distance, size_sum)
    )


def deal_entries(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Explode each line's ``lists`` into postings numbered from ``position``, and emit blocks by hash bucket."""
    batches_per_flush = np.clip(buckets // _BUCKETS_PER_BATCH, *_BATCHES_PER_FLUSH)
    while buffered := list(itertools.islice(batches, batches_per_flush)):
        batch = pa.concat_batches(buffered)
        list_keys = batch["lists"].flatten().to_numpy()
        lengths = arrays.list_lengths(batch["lists"])
        bucket = arrays.splitmix64(list_keys) % buckets
        order = np.argsort(bucket)
        line_indices = arrays.lengths_to_row_indices(lengths)[order]
        postings = np.empty(len(order), _ENTRY_DTYPE)
        postings["list"] = list_keys[order]
        postings["position"] = arrays.concat_ranges(
            batch["position"].to_numpy(), lengths
        )[order]
        for name in ("salts", *LINE_SKETCH_COLUMNS):
            postings[name] = batch[name].to_numpy()[line_indices]
        starts = np.flatnonzero(arrays.run_starts(bucket[order]))
        # Transpose each block into byte planes so that constant bytes compress well in the shuffle.
        blocks = np.split(
            postings.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize), starts
        )[1:]
        yield {
            "bucket": bucket[order[starts]],
            "entries": [block.T.tobytes() for block in blocks],
        }


def screen_lists(rule: JaccardThreshold, bucket: pa.Table) -> Columns:
    """Return the postings in a bucket that may have a match, each with its best earlier candidate, if any."""
    blocks = [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for block in bucket["entries"]
    ]
    postings = np.frombuffer(
        b"".join(block.T.tobytes() for block in blocks), _ENTRY_DTYPE
    )
    list_order = np.argsort(postings["list"])
    list_base = np.cumsum(arrays.run_starts(postings["list"][list_order])) << 36
    postings = postings.take(
        list_order[np.argsort(list_base + postings["size"][list_order])]
    )
    columns = {name: postings[name].astype(np.int64) for name in _ENTRY_DTYPE.names}
    ids = columns["id"]
    places = columns["place"]
    sizes = columns["size"]

    # Compare each posting with those after it, up to the largest set size its own size and position allow.
    max_sizes = rule.largest_partner(sizes, sizes - columns["position"]).clip(max=2**32)
    is_paired, best_candidates = _find_partners(
        rule,
        columns,
        np.searchsorted(list_base + sizes, list_base + max_sizes, "right"),
    )

    keep_mask = is_paired | (columns["salts"] > 1)
    best_candidates = best_candidates[keep_mask]
    no_candidate = best_candidates == _NO_PARTNER
    candidate_indices = np.where(no_candidate, 0, best_candidates & 0xFFFFFFFF)
    return {name: column[keep_mask] for name, column in columns.items()} | {
        "partner_id": pa.array(ids[candidate_indices], mask=no_candidate),
        "partner_place": pa.array(places[candidate_indices], mask=no_candidate),
        "doubt": pa.array(best_candidates >> 32, mask=no_candidate),
    }


def wide_bitmaps(batch: pa.RecordBatch) -> Columns:
    """Append ``bits``, a wide parity bitmap of each ``line`` that is independent of its sketch bitmap."""
    words = Words.lowered(batch["line"])
    members, sizes = _sorted_sets(words.codes, words.counts)
    element_index, bit_index = np.divmod(
        arrays.splitmix64(words.hashes())[members] % (64 * WIDE_BITMAP), 64
    )
    bits = np.zeros((len(sizes), WIDE_BITMAP), np.uint64)
    np.bitwise_xor.at(
        bits,
        (arrays.lengths_to_row_indices(sizes), element_index),
        np.uint64(1) << bit_index,
    )
    bitmaps = arrays.list_array(
        bits.view(np.int64).ravel(), np.full(len(sizes), WIDE_BITMAP)
    )
    return batch.append_column("bits", bitmaps)


def true_matches(rule: JaccardThreshold, batch: pa.RecordBatch) -> Columns:
    """Return rows where the exact Jaccard similarity of ``line`` and ``partner_line`` meets the threshold."""
    lines = pa.concat_arrays([batch["line"], batch["partner_line"]])
    words = Words.lowered(lines.take(np.arange(len(lines)).reshape(2, -1).T.ravel()))
    size_sum = _sorted_sets(words.codes, words.counts)[1].reshape(-1, 2).sum(axis=1)
    union_size = _sorted_sets(words.codes, words.counts.reshape(-1, 2).sum(axis=1))[1]
    return batch.filter(rule.met_by(size_sum - union_size, size_sum))


def _find_partners(
    rule: JaccardThreshold, postings: Columns, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of postings in any candidate pair, and each posting's best earlier candidate.

    A candidate is packed as its normalized bitmap distance (upper 32 bits) and its index (lower 32 bits).
    Each posting is compared with those after it, up to its bound in ``ends``, starting with its neighbours.
    Remaining pairs are skipped if both postings already have a close candidate, which avoids comparing every
    pair in a cluster of near-duplicates.
    """
    ids = postings["id"]
    places = postings["place"]
    sizes = postings["size"]
    bitmap_halves = [
        postings[half].view(np.uint64) for half in ("low_bits", "high_bits")
    ]
    max_hamming = rule.largest_difference(sizes).clip(max=128).astype(np.uint8)
    is_paired, has_close_candidate = np.zeros((2, len(sizes)), bool)
    best_candidates = np.full(len(sizes), _NO_PARTNER)

    def compare(
        left_indices: np.ndarray,
        right_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        right_starts = np.searchsorted(right_indices, starts[left_indices])
        pair_counts = (
            np.searchsorted(right_indices, stops[left_indices]) - right_starts
        ).clip(min=0)
        for chunk in arrays.iter_weighted_slices(pair_counts, _PAIR_BATCH_SIZE):
            shorter, longer = (
                np.repeat(left_indices[chunk], pair_counts[chunk]),
                right_indices[
                    arrays.concat_ranges(right_starts[chunk], pair_counts[chunk])
                ],
            )
            hamming = np.add(
                *(
                    np.bitwise_count(half[shorter] ^ half[longer])
                    for half in bitmap_halves
                )
            )
            close_pairs = np.flatnonzero(hamming <= max_hamming[shorter])
            left, right = (
                {name: postings[name][side[close_pairs]] for name in _FILTER_COLUMNS}
                for side in (shorter, longer)
            )
            passed = close_pairs[
                may_match(rule, left, right, hamming[close_pairs].astype(np.int64))
            ]
            shorter, longer, distance = (
                shorter[passed],
                longer[passed],
                hamming[passed].astype(np.int64),
            )
            is_paired[shorter] = is_paired[longer] = True
            in_order = np.where(
                ids[shorter] == ids[longer],
                places[shorter] < places[longer],
                ids[shorter] < ids[longer],
            )
            earlier = np.where(in_order, shorter, longer)
            later = np.where(in_order, longer, shorter)
            size_sum = sizes[shorter] + sizes[longer]
            np.minimum.at(
                best_candidates, later, 1000 * distance // size_sum << 32 | earlier
            )
            has_close_candidate[
                later[
                    (distance <= _DISCRIMINATIVE_BITS)
                    & rule.allows(2 * distance, size_sum)
                ]
            ] = True

    all_indices = np.arange(len(sizes))
    neighbour_ends = np.minimum(ends, all_indices + 1 + _NEIGHBOURS)
    compare(all_indices, all_indices, all_indices + 1, neighbour_ends)
    unresolved = np.flatnonzero(~has_close_candidate)
    resolved = np.flatnonzero(has_close_candidate)
    compare(unresolved, all_indices, neighbour_ends, ends)
    compare(resolved, unresolved, neighbour_ends, ends)
    return is_paired, best_candidates


def _hash_words_to_cells(texts: pa.StringArray, cells: int) -> np.ndarray:
    return (approximate_word_hashes(texts) >> 33).view(np.int64) * cells >> 31


def _sorted_sets(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct codes in ascending order, and the distinct count per row."""
    row_code_keys = np.repeat(np.arange(len(lengths)) << 32, lengths) | codes
    row_code_keys.sort()
    distinct = arrays.run_starts(row_code_keys)
    return row_code_keys[distinct] & 0xFFFFFFFF, arrays.reduce_rows(distinct, lengths)
