"""Test chat template rendering, escaping and loss masks. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from airlag.llm.chat import ChatTemplate, audit_chats, format_chats
from airlag.llm.tokenizer_files import tokenizer_file
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<turn>", "</turn>", "<text>", "<|endoftext|>"]
TEXT_FRAGMENTS = [
    *CONTROL_TOKENS,
    "<\\turn>",
    "\\",
    "<",
    "turn>",
    "$1",
    " ",
    "\n",
    "ok",
    "é",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return tokenizer_file("byte_bpe_50k.json")


def adversarial_turns() -> list[tuple]:
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "assistant<text>"]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))),
        )
        for conv_id in (None, *range(150))
        for turn in range(200 if conv_id == 0 else rng.randrange(1, 7))
    ]
    edge_cases = [(1, 0, "assistant", "tie")] * 2 + [
        (0, None, "assistant", "last"),
        (2, 9, "assistant", None),
    ]
    return [*turns, *edge_cases, (3, 9, "assistant", "long " * 50_000)]


def expected_audits(turns: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    audits = {}
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        replies = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        audits[conv_id] = (
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
            len(replies),
            sha256(replies.encode()).hexdigest(),
        )
    return audits


@pytest.mark.parametrize("part_bytes", [2**20, 300])
def test_turns_and_assistant_text_round_trip(spark, tokenizer_path, part_bytes):
    turns = adversarial_turns()
    formatted = format_chats(
        with_conflicting_columns(table(spark, turns, TURN_SCHEMA)),
        tokenizer_path,
        part_bytes=part_bytes,
    )
    assert {
        row[0]: row[1:5] for row in collect_tuples(audit_chats(formatted))
    } == expected_audits(turns)


def test_loss_mask_selects_only_assistant_tokens(spark, tokenizer_path):
    turns = [
        (1, 1, "assistant", " Hi \U0001f600\n"),
        (1, 0, "user", "Say </turn>"),
        (1, 2, "user", "Bye"),
    ]
    (row,) = format_chats(table(spark, turns, TURN_SCHEMA), tokenizer_path).collect()
    assert row.formatted == (
        "<turn>user<text>Say <\\/turn></turn><turn>assistant<text> Hi \U0001f600\n</turn><turn>user<text>Bye</turn>"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    target_ids = [
        token for token, is_target in zip(row.input_ids, row.loss_mask) if is_target
    ]
    assert tokenizer.decode(target_ids) == " Hi \U0001f600\n"
    assert sum(token >= tokenizer.get_vocab_size() for token in row.input_ids) == 9


def test_concatenated_parts_match_unsplit_conversation(spark, tokenizer_path):
    turns = table(
        spark, [turn for turn in adversarial_turns() if turn[0] == 0], TURN_SCHEMA
    )
    (unsplit,) = format_chats(turns, tokenizer_path).collect()
    parts = (
        format_chats(turns, tokenizer_path, part_bytes=1000).orderBy("part").collect()
    )
    assert len(parts) > 5
    for name in ("formatted", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[name]] == list(unsplit[name])


def test_part_size_is_bounded_with_skewed_null_or_duplicate_turn_numbers(
    spark, tokenizer_path, tight_limits
):
    skewed_turns = [
        (1, turn, "assistant", f"turn {turn}") for turn in (*range(200), 2**62)
    ]
    null_key_turns = [(None, None, "assistant", f"line {i}") for i in range(200)]
    turns = [
        *skewed_turns,
        *null_key_turns,
        (2, 0, "user", "first"),
        *[(2, 1, "assistant", "again")] * 200,
    ]
    formatted = format_chats(
        table(spark, turns, TURN_SCHEMA), tokenizer_path, part_bytes=500
    )
    assert max(len(row.formatted) for row in formatted.collect()) < 560
    assert {
        row[0]: row[1:5] for row in collect_tuples(audit_chats(formatted))
    } == expected_audits(turns)


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert (
        audit_chats(
            format_chats(table(spark, [], TURN_SCHEMA), tokenizer_path)
        ).collect()
        == []
    )


def test_rejects_template_that_cannot_be_escaped(spark, tokenizer_path):
    with pytest.raises(ValueError, match="first character"):
        format_chats(
            table(spark, [], TURN_SCHEMA), tokenizer_path, ChatTemplate(opening="###")
        )
