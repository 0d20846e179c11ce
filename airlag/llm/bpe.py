"""Encode and decode text with a byte-level BPE vocabulary, without a shuffle.

If two bytes are never adjacent within a token, every encoding has a boundary between them, so the fragments
between these forced boundaries can be encoded independently and their ids concatenated. Each task splits its
texts before every word and looks the pieces up in a cache. Cache misses are normalized and pre-tokenized as
configured in the tokenizer file, split at the remaining forced boundaries, and merged in a vectorized batch
(:mod:`airlag.llm.bpe_merges`). The ids match those of the ``tokenizers`` library.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airlag.llm import arrays
from airlag.llm.bpe_merges import Merges, UnsupportedTokenizerError, byte_symbols
from airlag.llm.documents import temp_column_name
from airlag.llm.pieces import (
    PieceCache,
    split_before_words,
    extract_front_end,
    get_unsafe_split_reason,
    build_word_splitter,
)
from airlag.llm.tasks import map_column, broadcast_value

_BYTE_OF_SYMBOL = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer that encodes and decodes DataFrame columns."""

    merges: Merges
    front_end: str
    special_ids: dict[str, int]
    spellings: pa.BinaryArray  # Decoded bytes, indexed by token id.
    separator: bytes

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``tokenizers`` JSON file, ignoring its truncation, padding and post-processor settings.

        Tokenizers for which splitting before a word could change the ids are rejected.
        """
        return cls.of(json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def of(cls, file: dict[str, Any]) -> Self:
        """Build a codec from a parsed tokenizer file. See :meth:`from_file`."""
        if unsafe_reason := get_unsafe_split_reason(file):
            raise UnsupportedTokenizerError(unsafe_reason)
        if file["decoder"] and file["decoder"]["type"] != "ByteLevel":
            raise UnsupportedTokenizerError(
                "The tokenizer must have a byte-level decoder or none."
            )
        special_ids = {token["content"]: token["id"] for token in file["added_tokens"]}
        id_to_token = {
            token_id: token
            for token, token_id in (file["model"]["vocab"] | special_ids).items()
        }
        to_bytes = _token_to_bytes if file["decoder"] else str.encode
        id_to_bytes = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ]
        )
        separator = b"" if file["decoder"] else b" "
        return cls(
            Merges.of(file["model"]),
            extract_front_end(file),
            special_ids,
            id_to_bytes,
            separator,
        )

    def token_bytes(self) -> np.ndarray:
        """Return the decoded byte length of each token id. Special tokens use the length of their literal text."""
        lengths = pc.binary_length(self.spellings).fill_null(0).to_numpy().copy()
        lengths[list(self.special_ids.values())] = [
            len(token.encode()) for token in self.special_ids
        ]
        return lengths

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "token_ids"
    ) -> DataFrame:
        """Add a column with the token ids of each full text, without adding special tokens.

        Special tokens that appear in the text map to their ids. Null text encodes to an empty array. Rows are
        encoded independently, and existing columns are preserved unless ``output_col`` overwrites one.
        """
        codec = broadcast_value(df.sparkSession, self)

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(BatchEncoder(codec.value).encode, batches)

        return df.withColumn(
            output_col,
            map_column(
                df.sparkSession, df[text_col].cast("string"), encode, "array<int>"
            ),
        )

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add a column with the decoded text of each token id array, including special tokens.

        If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, a null
        array decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
        """
        id_to_bytes = broadcast_value(df.sparkSession, self.spellings)
        separator = self.separator

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _decode(id_lists, id_to_bytes.value, separator) for id_lists in batches
            )

        return df.withColumn(
            output_col, map_column(df.sparkSession, ids_col, decode, "string")
        )

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and then decode, adding ``token_ids`` and ``decoded`` in one Python worker rather than two."""
        codec = broadcast_value(df.sparkSession, self)
        result_col = temp_column_name()

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(BatchEncoder(codec.value).encode, batches):
                decoded = _decode(ids, codec.value.spellings, codec.value.separator)
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded"]
                )

        schema = "struct<token_ids: array<int>, decoded: string>"
        results = map_column(
            df.sparkSession, df[text_col].cast("string"), encode_and_decode, schema
        )
        fields = {name: col(result_col)[name] for name in ("token_ids", "decoded")}
        return df.withColumn(result_col, results).withColumns(fields).drop(result_col)


class BatchEncoder:
    """Per-task encoder that reuses a bounded cache of encoded pieces across batches."""

    def __init__(self, codec: BytePairCodec) -> None:
        self.codec = codec
        self.split = build_word_splitter(codec.front_end)
        longest_first = sorted(codec.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.memory = PieceCache(self._encode_new, pa.int32())

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        pieces, piece_counts = split_before_words(texts, self.codec.special_ids)
        encoded = self.memory.tokens_of(pieces)
        return arrays.list_array(
            encoded.flatten(),
            arrays.reduce_rows(arrays.list_lengths(encoded), piece_counts),
        )

    def _encode_new(self, pieces: pa.StringArray) -> pa.ListArray:
        words = []
        piece_ends = []
        special_ids_by_index = {}
        for piece in pieces.to_numpy(zero_copy_only=False):
            for index, part in enumerate(self.special.split(piece)):
                if index % 2:
                    # Use a one-character word as a placeholder for the special token.
                    special_ids_by_index[len(words)] = self.codec.special_ids[part]
                    words.append("x")
                else:
                    words += self.split(part)
            piece_ends.append(len(words))
        word_bytes = np.frombuffer(_token_to_bytes("".join(words)), np.uint8)
        ids, token_counts = self.codec.merges.encode(
            word_bytes, np.fromiter(map(len, words), np.int64)
        )
        offsets = arrays.lengths_to_offsets(token_counts)
        ids[offsets[list(special_ids_by_index)]] = list(special_ids_by_index.values())
        return arrays.list_array(
            ids.astype(np.int32), np.diff(offsets[[0, *piece_ends]])
        )


def _token_to_bytes(token: str) -> bytes:
    """Convert byte-level symbols to raw bytes. Any other string, such as a special token, is encoded as UTF-8."""
    if set(map(ord, set(token))) <= _BYTE_OF_SYMBOL.keys():
        return token.translate(_BYTE_OF_SYMBOL).encode("latin-1")
    return token.encode()


def _decode(
    id_lists: pa.ListArray, id_to_bytes: pa.BinaryArray, separator: bytes
) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_counts = arrays.list_lengths(id_lists)
    tokens = id_to_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_bytes))))
    if tokens.null_count:
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        tokens = tokens.drop_null()
        token_counts = arrays.reduce_rows(is_known, token_counts)
    joined = pc.binary_join(arrays.list_array(tokens, token_counts), separator)
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
