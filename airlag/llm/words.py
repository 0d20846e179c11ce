"""Task-local word tokenization for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airlag.llm.arrays import list_lengths, reduce_rows, splitmix64

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def flat_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets, treating nulls as empty."""
    _, offsets, data = pa.concat_arrays([texts.fill_null("")]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def approximate_word_hashes(texts: pa.StringArray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes, without materializing the words."""
    data, _ = flat_bytes(pc.binary_join_element_wise(texts, "", " " * 8))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    byte_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    lengths = (ends - starts).view(np.uint64)
    prefix = byte_windows[starts] << 8 * (8 - lengths.clip(max=8))
    suffix = byte_windows[np.maximum(ends - 8, starts)] * (lengths > 8)
    return splitmix64(splitmix64(prefix + lengths) + suffix)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded so that per-word operations run once per distinct word."""

    spellings: pa.StringArray
    codes: (
        np.ndarray
    )  # Each word's index into ``spellings``, concatenated in text order.
    counts: np.ndarray  # The number of words in each text.

    @classmethod
    def of(cls, texts: pa.StringArray) -> Self:
        """Split complete texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = list_lengths(token_lists).astype(np.int64)
        empty_code = pc.index(encoded.dictionary, "").as_py()
        if empty_code >= 0:
            is_word = codes != empty_code
            codes = codes[is_word]
            counts = reduce_rows(is_word, counts)
        return cls(encoded.dictionary, codes, counts)

    @classmethod
    def lowered(cls, texts: pa.StringArray) -> Self:
        """Split texts after lowercasing ASCII letters."""
        return cls.of(pc.ascii_lower(texts))

    def spelled_bytes(self) -> np.ndarray:
        """Return each distinct word as UTF-8 bytes."""
        return self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled_bytes()), np.uint64
        )
