"""Test token offsets against the tokenizers library. All texts are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airlag.llm.bpe import BytePairCodec
from airlag.llm.offsets import OffsetTokenizer
from airlag.llm.tokenizer_files import tokenizer_file

MARKERS = ["<turn>", "«end»"]
TEXT_FRAGMENTS = [
    *MARKERS,
    *"at ,'1<\n\0",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "é",
    "漢字",
    "\U0001f600",
    "\xa0",
]
PREFIX_SPACE_CONFIG = {
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
    }
}


@pytest.mark.parametrize(
    ("name", "changes", "keeps_bytes"),
    [
        ("byte_bpe_50k.json", {}, True),
        ("byte_bpe_50k.json", PREFIX_SPACE_CONFIG, False),
        ("word_bpe_49k.json", {}, False),
    ],
)
def test_ids_and_offsets_match_reference_tokenizer(
    tmp_path, name, changes, keeps_bytes
):
    config = json.loads(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    path = tmp_path / name
    path.write_text(
        json.dumps(
            config
            | dict.fromkeys(["truncation", "padding", "post_processor"])
            | changes
        )
    )
    tokenizer = OffsetTokenizer.from_file(str(path), MARKERS)
    reference = Tokenizer.from_file(str(path))
    reference.add_special_tokens(MARKERS)
    assert isinstance(tokenizer.model, BytePairCodec) == keeps_bytes

    rng = random.Random(1)
    encode = tokenizer.encoder()
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1000)
    ]
    for texts in ([""], random_texts[:500], ["long " * 50_000, *random_texts[500:]]):
        expected, counts, offset = [], [], 0
        for text in texts:
            encoding = reference.encode(text, add_special_tokens=False)
            expected += [
                (token, offset + a, offset + b)
                for token, (a, b) in zip(encoding.ids, encoding.offsets)
            ]
            counts.append(len(encoding))
            offset += len(text)
        tokens = encode(pa.array(texts))
        assert list(zip(tokens.ids, tokens.starts, tokens.ends)) == expected
        assert tokens.counts.tolist() == counts
