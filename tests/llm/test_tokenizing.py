"""Tests that encoding a text in segments yields the same token ids as encoding it whole."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, prose, get_tokenizer_path
from tillhouse.llm.tokenizing import Vocabulary

FRAGMENTS = [
    *"aZ1 .,!'\n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301İΣßé中😀",
    "  ",
    " the",
    "'s",
    "'LL",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


@pytest.mark.parametrize(
    "name, changes",
    [
        ("byte_bpe_50k", {}),
        ("word_bpe_49k", {}),
        ("byte_bpe_50k", {"normalizer": {"type": "Prepend", "prepend": "_"}}),
    ],
)
def test_token_ids_match_tokenizers_library(name, changes):
    tokenizer_json = json.dumps(
        json.loads(Path(get_tokenizer_path(name)).read_text("utf-8")) | changes
    )
    vocabulary = Vocabulary(SimpleNamespace(value=tokenizer_json), 7)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def assert_ids_match(texts):
        ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match(
        [*EDGE_CASE_TEXTS, prose(1, 120_000), "x" * 5000, " " + "Ä" * 3000]
    )
    settings(max_examples=300, deadline=None, database=None)(
        given(TEXTS_STRATEGY)(assert_ids_match)
    )()
