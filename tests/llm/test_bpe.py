"""Test BPE encoding with forced token boundaries against the tokenizers library. Edge-case texts are synthetic."""

import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airlag.llm.bpe import BatchEncoder, BytePairCodec
from airlag.llm.bpe_merges import UnsupportedTokenizerError, byte_symbols
from airlag.llm.queries import BPE_FILE, bpe_round_trip
from airlag.llm.tokenizer_files import tokenizer_file
from airlag.sources.tables import read_table
from tests.llm.support import (
    conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_tuples

BYTE_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aaeinst ,.'!0179<|>\\\n\t\r\0\x1c\x7f",
    *[
        "  ",
        " the",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "é",
        "e\u0301",
        "\u0301",
    ],
    *["İ", "ΟΔΟΣ", "ß", "漢字", "\U0001f600", "—"],
    *["\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u3000", "\u200b", "\ufeff"],
]


def edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    long_texts = [
        "a" * 50_001,
        "".join(rng.choices("etaoin", k=20_000)),
        "word " * 200_000,
    ]
    return [None, "", " ", "same", "same", *long_texts, *random_texts]


@pytest.mark.parametrize("name", [BPE_FILE, BYTE_BPE_FILE])
def test_encode_and_decode_match_reference_tokenizer(spark, settings, name):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    codec = BytePairCodec.from_file(tokenizer_file(name))
    reference = Tokenizer.from_file(tokenizer_file(name))
    rows = codec.decode(
        codec.encode(
            with_conflicting_columns(table(spark, enumerate(edge_case_texts())))
        )
    ).collect()
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert name != BYTE_BPE_FILE or row.decoded == (row.text or "")
    assert conflicting_columns_preserved(rows)


def test_round_trip_query_hashes_all_documents_without_shuffle(spark, medium_dir):
    reference = Tokenizer.from_file(tokenizer_file(BPE_FILE))
    expected = []
    for row in read_table(spark, medium_dir, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *[sha256(text.encode()).hexdigest() for text in texts],
            )
        )
    digests = bpe_round_trip(spark, medium_dir)
    assert sorted(collect_tuples(digests)) == sorted(expected)
    assert "Exchange" not in physical_plan(digests)


def test_forces_boundaries_only_between_unmergeable_bytes():
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_BPE_FILE))
    regular_tokens = codec.spellings.to_pylist()[: min(codec.special_ids.values())]
    byte_pairs = {pair for token in regular_tokens for pair in zip(token, token[1:])}
    assert (
        set(map(tuple, np.argwhere(codec.merges.joinable[:256, :256]).tolist()))
        == byte_pairs
    )
    assert codec.merges.forced_cuts(np.array(list(b"th\0e"))).tolist() == [
        True,
        False,
        True,
        True,
    ]


def test_merges_spaces_before_special_token_and_at_end_of_text():
    config = json.loads(Path(tokenizer_file(BYTE_BPE_FILE)).read_text(encoding="utf-8"))
    space = byte_symbols()[ord(" ")]
    model = config["model"]
    model["vocab"] |= {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    model["vocab"][space * 2] = len(model["vocab"])
    model["merges"].append(
        f"{space} {space}" if isinstance(model["merges"][0], str) else [space, space]
    )
    texts = ["a  <|endoftext|>", "a  ", "b"]
    reference = Tokenizer.from_str(json.dumps(config))
    encoded = BatchEncoder(BytePairCodec.of(config)).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoded.value_lengths().to_pylist() == [3, 2, 1]


def test_decode_skips_invalid_ids_and_replaces_malformed_utf8(spark):
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_BPE_FILE))
    letter_id, lead_byte_id = (
        codec.spellings.to_pylist().index(token) for token in (b"a", b"\xc3")
    )
    encoded = table(
        spark,
        enumerate([None, [], [letter_id, None, -1, 10**6], [lead_byte_id]]),
        "n int, token_ids array<int>",
    )
    assert [row.decoded for row in codec.decode(encoded).orderBy("n").collect()] == [
        "",
        "",
        "a",
        "�",
    ]


@pytest.mark.parametrize("texts", [[], [None], [""], [" \n"]])
def test_round_trip_handles_empty_null_and_blank_input(spark, texts):
    codec = BytePairCodec.from_file(tokenizer_file(BPE_FILE))
    assert [
        row.decoded
        for row in codec.round_trip(table(spark, enumerate(texts))).collect()
    ] == [""] * len(texts)


@pytest.mark.parametrize(
    "normalizer",
    [
        {"type": "Strip", "strip_left": True, "strip_right": True},
        {"type": "Replace", "pattern": {"String": " "}, "content": ""},
    ],
)
def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path, normalizer):
    config = json.loads(Path(tokenizer_file(BYTE_BPE_FILE)).read_text(encoding="utf-8"))
    (tmp_path / "changed.json").write_text(
        json.dumps(config | {"normalizer": normalizer})
    )
    with pytest.raises(UnsupportedTokenizerError):
        BytePairCodec.from_file(str(tmp_path / "changed.json"))
