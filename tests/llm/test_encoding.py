from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cardwarden.llm.encoding import CachingEncoder, resolve_tokenizer_path
from cardwarden.llm.queries import BYTE_VOCABULARY
from cardwarden.llm.stages import PACKING_VOCABULARY

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" " * 20,
    *"\n" * 5,
    *"ab.,.,'sé́ΣİZ17@[`{€…",
    "'ll",
    " the",
    "<|endoftext|>",
    "\U0001f600",
]


def build_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def pair_for(name):
    """Return a reference tokenizer and an encoder whose cache is small enough to force frequent evictions."""
    return build_reference_tokenizer(name), CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(), end_id=7, memo_bytes=400
    )


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, PACKING_VOCABULARY])
@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*pair_for(name), texts)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = build_reference_tokenizer(BYTE_VOCABULARY)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        tokenizer,
        CachingEncoder(tokenizer.to_str(), end_id=7),
        ["one, two.\nthree", "", "one, two.\nthree"],
    )
