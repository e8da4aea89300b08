"""Test token counts against the tokenizers library."""

import json
import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm.tokens import TokenCounter, count_tokens
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "!",
    "7",
    "Σ",
    "İ",
    "é",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counters(request):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )

    def get_expected_counts(texts):
        return [
            len(encoding)
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]

    return TokenCounter.load(request.param), get_expected_counts


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_for_arbitrary_text(counters, texts):
    counter, get_expected_counts = counters
    assert counter.count(pa.array(texts)).tolist() == get_expected_counts(texts)


def test_counts_match_reference_across_unicode_code_points(counters):
    counter, get_expected_counts = counters
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 251),
    ]
    texts = [f"a{chr(code_point)}. {chr(code_point)}́" for code_point in code_points]
    assert counter.count(pa.array(texts)).tolist() == get_expected_counts(texts)


def test_counts_bytes_and_tokens_for_every_row(spark, counters):
    counter, get_expected_counts = counters
    rows = with_edge_case_rows(
        [
            "It's <|startoftext|>x<|ENDOFTEXT|>",
            generate_text(1, 30_000),
            generate_text(2, 2_000).replace(" ", ""),
        ]
    )
    texts = [text or "" for _, text in rows]
    expected = [
        (row[0], len(text.encode()), num_tokens)
        for row, text, num_tokens in zip(rows, texts, get_expected_counts(texts))
    ]
    assert_same_rows(count_tokens(documents(spark, rows), counter), expected)


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKD"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    (tmp_path / "other.json").write_text(json.dumps(config | change))
    with pytest.raises(ValueError, match="supported"):
        TokenCounter.load("other.json", str(tmp_path))
