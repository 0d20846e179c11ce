"""Split texts at word boundaries and cache the token ids of each piece. Runs on executors."""

import json
import re
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airlag.llm.words import flat_bytes

# Tokenizer steps whose output is unchanged if the text is first split before each word.
_WORD_LOCAL_STEPS = {
    "Sequence",
    "NFC",
    "NFD",
    "Lowercase",
    "Replace",
    "Split",
    "ByteLevel",
    "Digits",
}
# Synthetic input that checks whether the patterns of those steps match across a split point.
_PROBE_PIECES = [
    "It's",
    " a ",
    " cut,",
    " 12",
    " 3\n",
    " 'll",
    " ...",
    " \u0301x\t",
    " Y",
]
# Leading bytes of UTF-8 whitespace characters, plus other control bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHE_BYTES = 2**25
_ENCODE_BATCH_SIZE = 2**14


def extract_front_end(config: dict[str, Any]) -> str:
    """Serialize a tokenizer config without its vocabulary, so tasks can build the normalizer and pre-tokenizer."""
    steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
    return json.dumps(steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}})


def build_word_splitter(front_end: str) -> Callable[[str], list[str]]:
    """Return a function that normalizes a text and splits it into words in the byte-level alphabet."""
    tokenizer = Tokenizer.from_str(front_end)
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def get_unsafe_split_reason(config: dict[str, Any]) -> str | None:
    """Return why :func:`split_before_words` could change this tokenizer's output, or None if it is safe."""
    step_types = set(
        re.findall(
            r'"type": "(\w+)"',
            json.dumps([config["normalizer"], config["pre_tokenizer"]]),
        )
    )
    if "ByteLevel" not in step_types or step_types - _WORD_LOCAL_STEPS:
        return f"Steps must include ByteLevel and be among {sorted(_WORD_LOCAL_STEPS)}."
    split = build_word_splitter(extract_front_end(config))
    if split("".join(_PROBE_PIECES)) != [
        word for piece in _PROBE_PIECES for word in split(piece)
    ]:
        return "The tokenizer's words must not reach across the space before a word."
    for token in config["added_tokens"]:
        is_normalized = token["normalized"] and config["normalizer"]
        is_context_dependent = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        if " " in token["content"] or is_normalized or is_context_dependent:
            return f"{token['content']!r} must match literally and hold no space."
    return None


def split_before_words(
    texts: pa.StringArray, special_tokens: Iterable[str]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split before every space that starts a word. Return the pieces and the piece count per text.

    A space at the end of a text, or before a possible match for one of ``special_tokens``, does not start a word
    and stays with the preceding whitespace.
    """
    data, offsets = flat_bytes(texts)
    starts_word = ~np.isin(
        np.arange(256),
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & starts_word[data[1:]]
    boundaries[offsets - 1] = False
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.diff(np.searchsorted(boundaries, offsets))


class PieceCache:
    """Size-bounded cache that encodes each distinct piece once and reuses the result across batches."""

    def __init__(
        self, encode: Callable[[pa.StringArray], pa.ListArray], token_type: pa.DataType
    ) -> None:
        self._encode = encode
        self._layout = pa.list_(token_type)
        self._forget()

    def tokens_of(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token list for each piece."""
        pieces = pieces.dictionary_encode()
        return self._look_up(pieces.dictionary).take(pieces.indices)

    def _forget(self) -> None:
        self._pieces, self._tokens = pa.array([], pa.string()), pa.array(
            [], self._layout
        )

    def _look_up(self, pieces: pa.StringArray) -> pa.ListArray:
        if self._pieces.nbytes + self._tokens.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        indices = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        misses = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._pieces) + np.arange(len(misses))
        batch_starts = range(0, len(misses), _ENCODE_BATCH_SIZE)
        encoded = [
            self._encode(misses.slice(start, _ENCODE_BATCH_SIZE))
            for start in batch_starts
        ]
        self._pieces, self._tokens = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._tokens, *encoded])
        return self._tokens.take(indices)
