"""NumPy helpers for ragged arrays, represented within tasks as a flat array of values plus row lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    values: np.ndarray, lengths: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with ``operation``, returning 0 for empty rows. Unsigned sums wrap on overflow."""
    is_nonempty = lengths > 0
    reduced = operation.reduceat(values, lengths_to_offsets(lengths)[:-1][is_nonempty])
    result = np.zeros(len(lengths), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Compute run lengths from a boolean mask of run starts."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def find(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the non-empty ``sorted_keys``, returning an in-bounds index and a found flag per query key."""
    index = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return index, sorted_keys[index] == query_keys


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values with the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, with 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def numbers(table: pa.RecordBatch | pa.Table, *columns: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in columns]
