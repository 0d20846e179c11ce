"""Executor-side batch tokenization with token offsets.

Ids and offsets match those of the ``tokenizers`` library. When tokens reproduce the text byte for byte, offsets
can be derived from token lengths, and :mod:`airlag.llm.bpe` is used because it is faster than the library.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airlag.llm import arrays
from airlag.llm.bpe import BatchEncoder, BytePairCodec
from airlag.llm.bpe_merges import UnsupportedTokenizerError
from airlag.llm.words import flat_bytes


class Tokens(NamedTuple):
    """Concatenated tokens for a batch of texts. Offsets count code points from the start of the first text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # The number of tokens in each text.


@dataclass(frozen=True)
class OffsetTokenizer:
    """Wrapper for any tokenizer model and its special token strings."""

    model: BytePairCodec | Tokenizer
    specials: list[str]

    @classmethod
    def from_file(cls, path: str, special_tokens: Sequence[str] = ()) -> Self:
        """Load a ``tokenizers`` JSON file, disable truncation, padding and post-processing, and add special tokens."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = Tokenizer.from_str(
            json.dumps(
                config | dict.fromkeys(["truncation", "padding", "post_processor"])
            )
        )
        model.add_special_tokens(list(special_tokens))
        config = json.loads(model.to_str())
        if _preserves_all_bytes(config):
            with suppress(UnsupportedTokenizerError):
                model = BytePairCodec.of(config)
        return cls(
            model,
            [token["content"] for token in config["added_tokens"] if token["special"]],
        )

    def encoder(self) -> Callable[[pa.StringArray], Tokens]:
        """Return a batch encoding function for use within one task. Texts must not be null."""
        if isinstance(self.model, Tokenizer):
            return partial(_encode_with_tokenizer_offsets, self.model)
        return partial(
            _encode_with_computed_offsets,
            BatchEncoder(self.model),
            self.model.token_bytes(),
        )


def code_point_starts(texts: pa.StringArray) -> np.ndarray:
    """Return the starting code point offset of each text in the concatenated batch."""
    return arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1].astype(
        np.int32
    )


def _preserves_all_bytes(config: dict[str, Any]) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    preserves_input = (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        preserves_input
        and config["decoder"] is not None
        and not config["model"].get("end_of_word_suffix")
    )


def _encode_with_computed_offsets(
    encoder: BatchEncoder, token_bytes: np.ndarray, texts: pa.StringArray
) -> Tokens:
    """Encode texts and derive offsets from token byte lengths, widening spans to whole code points."""
    encoded = encoder.encode(texts)
    ids, (data, _) = encoded.flatten().to_numpy(), flat_bytes(texts)
    byte_to_code_point = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32) - 1
    byte_offsets = arrays.lengths_to_offsets(token_bytes[ids])
    starts = byte_to_code_point[byte_offsets[:-1]]
    ends = byte_to_code_point[byte_offsets[1:] - 1] + 1
    return Tokens(ids, starts, ends, arrays.list_lengths(encoded))


def _encode_with_tokenizer_offsets(
    tokenizer: Tokenizer, texts: pa.StringArray
) -> Tokens:
    ids, spans = [], []
    for text, text_start in zip(texts.to_pylist(), code_point_starts(texts)):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids.append(np.array(encoding.ids, np.int32))
        spans.append(np.array(encoding.offsets, np.int32).reshape(-1, 2) + text_start)
    return Tokens(
        np.concatenate(ids),
        *np.concatenate(spans).T,
        np.fromiter(map(len, ids), np.int64)
    )
