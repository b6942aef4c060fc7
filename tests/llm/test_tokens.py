import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from stationcast.llm import queries
from stationcast.llm.pretokens import PreTokenizer
from stationcast.llm.tokens import TokenCounter, count_tokens
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns

TOKENIZER = Tokenizer.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
)
TOKEN_COUNTER = TokenCounter(TOKENIZER)
PRE_TOKENIZER = PreTokenizer(TOKENIZER.pre_tokenizer.pre_tokenize_str)
EDGE_CASE_FRAGMENTS = [
    *"'''stmdrevl  \n\t\x1c\x85\xa0　\x00A1²!é中😀́",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|endof",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=9),
    max_size=8,
)


def get_encoded_length(tokenizer: Tokenizer, content: str | None) -> int:
    return len(tokenizer.encode(content or "", add_special_tokens=False))


def make_byte_level_tokenizer(
    vocabulary: list[str], merges: list[tuple[str, str]]
) -> Tokenizer:
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@settings(deadline=None, max_examples=600)
@given(TEXTS_STRATEGY)
def test_pretokens_and_counts_match_reference_tokenizer(texts):
    pretokens, offsets = PRE_TOKENIZER.split(pa.array(["left out", *texts])[1:])
    for i, content in enumerate(texts):
        expected = [
            content[start:stop]
            for _, (start, stop) in TOKENIZER.pre_tokenizer.pre_tokenize_str(content)
        ]
        assert (
            pretokens[offsets[i] : offsets[i + 1]].cast(pa.string()).to_pylist()
            == expected
        )
    assert TOKEN_COUNTER.count(pa.array(texts, pa.string())).to_pylist() == [
        get_encoded_length(TOKENIZER, t) for t in texts
    ]


def test_unicode_character_classes_match_reference_tokenizer():
    code_points = [
        cp
        for cp in range(0, 0x110000, 7)
        if not 0xD800 <= cp < 0xE000 and cp % 0x40000 < 0x32000
    ]
    content = "".join(f"a{chr(cp)}1{chr(cp)} " for cp in code_points[:30_000])
    assert TOKEN_COUNTER.count(pa.array([content])).to_pylist() == [
        get_encoded_length(TOKENIZER, content)
    ]


def test_whole_tokens_excludes_vocabulary_entries_unreachable_by_merges():
    tokenizer = make_byte_level_tokenizer(
        ["a", "b", "c", "ab", "bc", "abc"], [("b", "c"), ("a", "b"), ("ab", "c")]
    )
    counter = TokenCounter(tokenizer)
    assert counter.whole_tokens.to_pylist() == [b"a", b"ab", b"b", b"bc", b"c"]
    assert counter.count(pa.array(["abc", "ab"])).to_pylist() == [2, 1]


def test_bpe_skips_whole_tokens_and_caches_other_pretokens():
    counter = TokenCounter(TOKENIZER)
    for _ in range(2):
        counter.count(pa.array(["the cat sat on the zqxjkv, the zqxjkv"]))
    assert counter._tools[1].cache_info().misses == 1


def test_rejects_unsupported_tokenizers():
    with_normalizer = make_byte_level_tokenizer(["a"], [])
    with_overlapping_tokens = make_byte_level_tokenizer(["a"], [])
    with_normalizer.normalizer = normalizers.Lowercase()
    with_overlapping_tokens.add_special_tokens(["<a><", "<b>"])
    without_pre_tokenizer = Tokenizer.from_str(
        json.dumps(
            json.loads(with_overlapping_tokens.to_str()) | {"pre_tokenizer": None}
        )
    )
    for tokenizer, reason in (
        (with_normalizer, "normalizer"),
        (with_overlapping_tokens, "overlap"),
        (without_pre_tokenizer, "pre-tokenizer"),
    ):
        with pytest.raises(ValueError, match=reason):
            TokenCounter(tokenizer)


def test_handles_edge_case_rows_and_empty_tables(spark):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "é<|endoftext|>'s",
        "x" * 200_000,
        text(generate_words(0, 200_000)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'own' AS n_tokens"
    )
    actual = count_tokens(docs_df, TOKEN_COUNTER).collect()
    assert len(actual) == len(rows) and {row.id for row in actual} == {"own"}
    for row in actual:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            get_encoded_length(TOKENIZER, row.text),
        )
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_utf8_row = (
        count_tokens(spark.sql("SELECT CAST(x'61FF' AS STRING) AS text"), TOKEN_COUNTER)
        .drop("text")
        .first()
    )
    assert invalid_utf8_row == (2, get_encoded_length(TOKENIZER, "a�"))
    assert count_tokens(documents(spark, []), TOKEN_COUNTER).count() == 0


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = {
        doc_id: get_encoded_length(TOKENIZER, content)
        for doc_id, content in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in sorted(counts.items())
    ]
    assert sorted(queries.token_counts(spark, data_dir).collect()) == expected
