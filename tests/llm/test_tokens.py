from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shelftrace.llm.tokens import Encoder, get_tokenizer_path

EDGE_CASE_STRINGS = [
    *"a Z é 7 . , ' ! 中 я Σ İ 😀".split(),
    *[" ", " ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", " ", " ", "　", "́"],
    *["word", " the", "'s", "'ll", "<|endoftext|>", "﷐"],
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", "prefixed"]
)
def pair(request):
    if request.param == "prefixed":
        tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        return tokenizer, Encoder(tokenizer.to_str(), 1)
    path = get_tokenizer_path(request.param)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text(), 1)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_tokenizers_library(pair, texts):
    tokenizer, encoder = pair
    ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    actual = [segment.tolist() for segment in np.split(ids, offsets[1:])[:-1]]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
