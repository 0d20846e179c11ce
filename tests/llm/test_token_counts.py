"""Test the token-counting automaton against a naive greedy longest-match-first implementation."""

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from airlag.llm.queries import PIECE_FILE, document_token_counts
from airlag.llm.token_counts import PieceAutomaton, count_tokens
from airlag.llm.tokenizer_files import tokenizer_file
from airlag.sources.tables import read_table
from tests.llm.support import (
    conflicting_columns_preserved,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, collect_tuples


def count_greedy_wordpieces(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    piece_count = 0
    while word:
        vocabulary = continuation_pieces if piece_count else initial_pieces
        length = next(
            (
                length
                for length in range(len(word), -1, -1)
                if word[:length] in vocabulary
            ),
            None,
        )
        if length is None:
            return 0
        word, piece_count = word[length:], piece_count + 1
    return piece_count


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.text("abé", max_size=5), max_size=12),
    st.sets(st.text("abé", min_size=1, max_size=5), max_size=20),
    st.lists(st.text("abé", min_size=1, max_size=14), min_size=5),
)
def test_counts_equal_greedy_matching_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton.of(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.count(word.encode()) == count_greedy_wordpieces(
            word, initial_pieces, continuation_pieces
        )


def test_query_counts_tokens_for_all_documents_without_shuffle(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_FILE))
    pieces = {
        model.id_to_piece(piece_id)
        for piece_id in range(3, len(model))
        if not model.is_byte(piece_id)
    }
    initial_pieces = {piece[1:] for piece in pieces if piece.startswith("▁")}
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        counts = [
            count_greedy_wordpieces(word, initial_pieces, pieces)
            for word in split_words(row.text)
        ]
        expected.append(
            (row.doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    result_df = document_token_counts(spark, small_dir)
    assert sorted(collect_tuples(result_df)) == sorted(expected)
    assert "Exchange" not in physical_plan(result_df)


def test_count_tokens_handles_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\na\n##aff\n##able\n##a\n")
    automaton = PieceAutomaton.from_word_list(str(tmp_path / "vocab.txt"))
    docs = [
        (None, "unaffable\tunaffabl a"),
        (1, None),
        (2, ""),
        (3, " a "),
        (3, " a "),
        (4, "a" * 500_000),
    ]
    rows = (
        count_tokens(with_conflicting_columns(table(spark, docs)), automaton)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[-3:] for row in rows] == [
        (3, 5, 1),
        (0, 0, 0),
        (0, 0, 0),
        (1, 1, 0),
        (1, 1, 0),
        (1, 500_000, 0),
    ]
    assert conflicting_columns_preserved(rows)
    assert count_tokens(table(spark, []), automaton).collect() == []
