import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelworks.llm import tokens
from reelworks.llm.tokens import Vocabulary
from tests.llm.corpus import build_edge_case_rows, expected_token_ids

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,1aséà中😀\0",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()
)


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(Vocabulary.load(), texts) == list(
        map(expected_token_ids, texts)
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    for _, text, _, _ in build_edge_case_rows() * 2:
        assert encode_texts(Vocabulary.load(), [text]) == [expected_token_ids(text)]


def test_other_tokenizer_type_encodes_full_texts_and_large_end_id_widens_dtype():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    vocabulary = Vocabulary.load(path, end_id=70_000)
    tokenizer = Tokenizer.from_file(path)
    texts = ["Hello,  World.", "", "it's É"]
    assert vocabulary.id_type == np.dtype("<u4")
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert encode_texts(vocabulary, texts) == expected
