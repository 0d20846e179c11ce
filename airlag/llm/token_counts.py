"""Count greedy subword tokens in linear time, without materializing the tokens.

Each word is matched against a vocabulary trie. When the next byte has no edge, the node's failure link gives
the node where matching resumes after popping the longest pieces matched so far. Each node also stores the number
of pieces popped. No byte is read twice (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airlag.llm.arrays import reduce_rows
from airlag.llm.documents import temp_column_name
from airlag.llm.tasks import map_column, broadcast_value
from airlag.llm.words import Words

_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown_words"]
# The trie has separate roots for word-initial pieces and continuation pieces.
_START, _CONTINUE, _STUCK = 0, 1, -1


@dataclass(frozen=True)
class PieceAutomaton:
    """A trie over the UTF-8 bytes of word pieces, with failure links and popped-piece counts."""

    edges: dict[int, int]  # Maps ``node << 8 | byte`` to the next node.
    failure: list[int]
    pops: list[int]

    @classmethod
    def of(
        cls, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> Self:
        """Build the automaton from word-initial and continuation pieces."""
        trie: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_START, initial_pieces),
            (_CONTINUE, continuation_pieces),
        ):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    node = trie[node].setdefault(byte, len(trie))
                    if node == len(trie):
                        trie.append({})
                terminal_nodes.add(node)

        failure = [_STUCK] * len(trie)
        pops = [0] * len(trie)
        if _START in terminal_nodes:
            failure[_START], pops[_START] = _CONTINUE, 1
        # Traverse breadth-first, continuation root first, so each failure link's target is resolved before use.
        queue = deque([_CONTINUE, _START])
        while queue:
            parent = queue.popleft()
            for byte, node in trie[parent].items():
                queue.append(node)
                fallback, n_popped = failure[parent], pops[parent]
                while fallback != _STUCK and byte not in trie[fallback]:
                    fallback, n_popped = failure[fallback], n_popped + pops[fallback]
                if node in terminal_nodes:
                    failure[node], pops[node] = _CONTINUE, 1
                elif fallback != _STUCK:
                    failure[node], pops[node] = trie[fallback][byte], n_popped
        edges = {
            parent << 8 | byte: node
            for parent, children in enumerate(trie)
            for byte, node in children.items()
        }
        return cls(edges, failure, pops)

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the non-reserved pieces of a SentencePiece model. A leading U+2581 marks the start of a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            model.id_to_piece(i)
            for i in range(model.get_piece_size())
            if not any(check(i) for check in reserved_checks)
        ]
        return cls.of(
            [p[1:] for p in pieces if p[0] == "\u2581"],
            [p for p in pieces if p[0] != "\u2581"],
        )

    @classmethod
    def from_word_list(cls, path: str) -> Self:
        """Load a WordPiece vocabulary with one piece per line. A leading ``##`` marks a continuation."""
        pieces = [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
        return cls.of(
            [p for p in pieces if not p.startswith("##")],
            [p[2:] for p in pieces if p.startswith("##")],
        )

    def count(self, word: bytes) -> int:
        """Return a word's piece count under longest-match-first tokenization, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, n_pieces = _START, 0
        for byte in word:
            while (next_node := edges.get(node << 8 | byte)) is None:
                node, n_pieces = failure[node], n_pieces + pops[node]
                if node == _STUCK:
                    return 0
            node = next_node
        while node != _CONTINUE:
            node, n_pieces = failure[node], n_pieces + pops[node]
            if node == _STUCK:
                return 0
        return n_pieces


def count_tokens(
    docs: DataFrame, automaton: PieceAutomaton, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words`` for the full text of each row, without a shuffle.

    Words are separated by ASCII whitespace and have no length limit. A word that cannot be tokenized counts as
    one unknown token. All three counts are zero for null or empty text. Rows are counted independently, and
    other columns pass through unless they share a name with a count column.
    """
    automaton_bc = broadcast_value(docs.sparkSession, automaton)

    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words = Words.of(texts)
            piece_counts = np.fromiter(
                map(automaton_bc.value.count, words.spelled_bytes()), np.int64
            )[words.codes]
            unknown_counts = reduce_rows(piece_counts == 0, words.counts)
            token_counts = reduce_rows(piece_counts, words.counts) + unknown_counts
            yield pa.StructArray.from_arrays(
                [words.counts, token_counts, unknown_counts], _COUNT_COLUMNS
            )

    temp_column = temp_column_name()
    schema = f"struct<{', '.join(f'{name}: long' for name in _COUNT_COLUMNS)}>"
    with_counts = docs.withColumn(
        temp_column,
        map_column(
            docs.sparkSession, docs[text_column].cast("string"), compute_counts, schema
        ),
    )
    return with_counts.withColumns(
        {name: col(temp_column)[name] for name in _COUNT_COLUMNS}
    ).drop(temp_column)
