"""Vectorized BPE merging within a task, with words split at forced token boundaries."""

from dataclasses import dataclass
from typing import Any, Self

import numpy as np

from airlag.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class UnsupportedTokenizerError(ValueError):
    """Raised for tokenizer settings under which splitting at forced boundaries would change the token ids."""


def byte_symbols() -> list[str]:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, others to code points from U+0100."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Merges:
    """An array-backed byte-level BPE model. A symbol is a byte value, offset by 256 at the end of a word."""

    symbol_ids: np.ndarray
    joinable: np.ndarray  # Whether each pair of symbols is adjacent in any token.
    pairs: (
        np.ndarray
    )  # Merge pairs packed as ``left id << 32 | right id``, in ascending order.
    ranks: np.ndarray  # Merge rank of each entry in ``pairs``.
    results: np.ndarray  # Merged token id, indexed by rank.

    @classmethod
    def of(cls, model: dict[str, Any]) -> Self:
        """Build the merge tables from the ``model`` section of a tokenizer file."""
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise UnsupportedTokenizerError(
                f"Only byte-level BPE without {', '.join(_UNSUPPORTED_OPTIONS)} can be encoded."
            )
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        base_tokens = [
            symbol + ending for ending in ("", suffix) for symbol in byte_symbols()
        ]
        if not vocabulary.keys() >= set(base_tokens):
            raise UnsupportedTokenizerError(
                "The vocabulary lacks a token for some byte."
            )

        # Two symbols are adjacent within a token if and only if some merge joins a token ending with the first
        # to a token starting with the second.
        boundary_ids = {
            token: (vocabulary[token], vocabulary[token]) for token in base_tokens
        }
        adjacent_pairs, pairs, merged_ids = set(), [], []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in boundary_ids
                or right not in boundary_ids
                or left + right in boundary_ids
            ):
                raise UnsupportedTokenizerError(
                    f"The merge {merge!r} must make a new token from earlier ones."
                )
            adjacent_pairs.add(boundary_ids[left][1] << 32 | boundary_ids[right][0])
            boundary_ids[left + right] = boundary_ids[left][0], boundary_ids[right][1]
            pairs.append(vocabulary[left] << 32 | vocabulary[right])
            merged_ids.append(vocabulary[left + right])

        symbol_ids = np.array([vocabulary[token] for token in base_tokens])
        joinable = np.isin(symbol_ids[:, None] << 32 | symbol_ids, list(adjacent_pairs))
        pairs = np.array([*pairs, -1])
        ranks = np.argsort(pairs)
        return cls(
            symbol_ids, joinable, pairs[ranks], ranks, np.array(merged_ids, np.int64)
        )

    def encode(
        self, word_bytes: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the concatenated bytes of non-empty words, returning token ids and per-word token counts."""
        symbols = word_bytes.astype(np.int64)
        word_ends = np.cumsum(word_lengths) - 1
        symbols[word_ends] += 256
        is_boundary = self.forced_cuts(symbols)
        ids, token_counts = self._merge(
            self.symbol_ids[symbols], arrays.run_lengths(is_boundary)
        )
        return ids, arrays.reduce_rows(
            token_counts, arrays.reduce_rows(is_boundary, word_lengths)
        )

    def forced_cuts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that start a new token in every possible encoding."""
        is_boundary = np.ones(len(symbols), bool)
        is_boundary[1:] = (symbols[:-1] >= 256) | ~self.joinable[
            symbols[:-1], symbols[1:]
        ]
        return is_boundary

    def _merge(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each fragment independently by repeatedly merging all occurrences of its lowest-rank pair."""
        positions = np.arange(len(ids))
        active_lengths = lengths
        ranks = np.append(self._rank(ids[:-1], ids[1:]), _NO_MERGE)[: len(ids)]
        keep_mask = np.ones(len(ids), bool)
        while len(positions):
            ranks[np.cumsum(active_lengths) - 1] = _NO_MERGE
            min_ranks = arrays.reduce_rows(ranks, active_lengths, np.minimum)
            is_active = np.repeat(min_ranks < _NO_MERGE, active_lengths)
            matches = np.flatnonzero(
                is_active & (ranks == np.repeat(min_ranks, active_lengths))
            )
            # Matches overlap in a run such as "aaaa", so keep every other match, starting from the left.
            matches = matches[
                arrays.concat_ranges(
                    0,
                    arrays.run_lengths(
                        arrays.run_starts(matches - np.arange(len(matches)))
                    ),
                )
                % 2
                == 0
            ]
            merged_positions = positions[matches]
            ids[merged_positions] = self.results[ranks[matches]]
            keep_mask[positions[matches + 1]] = is_active[matches + 1] = False

            active_lengths = arrays.reduce_rows(is_active, active_lengths)[
                min_ranks < _NO_MERGE
            ]
            positions = positions[is_active]
            ranks = ranks[is_active]
            matches = np.searchsorted(positions, merged_positions)
            changed = np.concatenate(
                [matches[matches > 0] - 1, matches[matches < len(positions) - 1]]
            )
            ranks[changed] = self._rank(
                ids[positions[changed]], ids[positions[changed + 1]]
            )
        return ids[keep_mask], arrays.reduce_rows(keep_mask, lengths)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        index, found = arrays.find(self.pairs, left << 32 | right)
        return np.where(found, self.ranks[index], _NO_MERGE)
