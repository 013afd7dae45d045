from __future__ import annotations

import hashlib
import os
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from dropmill.llm import bpe, queries
from dropmill.workspace import create_local_df
from tests.llm import corpus

EDGE_CASE_TEXTS = [
    "a\u0558's here",
    "it's they'LL we're 'tis",
    "a  b   \n\n c\t\td   e\x1c\x85f ",
    "<|endoftext|> x<|endoftext|><|endoftext|> <|endoftext",
    "aaaaaaaaaaaaaaaaaaaaaaa ........... ============ 1234567890123 ½²",
    "日本語のテキスト 한국어 مرحبا \U0001f468‍\U0001f469 � ﻿",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TrieEncoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aeinrstlhé", min_size=1, max_size=14), max_size=30))
def test_shared_prefixes_do_not_affect_encoding(encoder, library, words):
    assert encoder.encode([word.encode() for word in words]) == [
        library.encode(word).ids for word in words
    ]


def test_tokens_unreachable_by_merges_are_not_emitted():
    token_bytes = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"abc"]
    a, b, c = b"abc"
    encoder = bpe.TrieEncoder(
        bpe.Vocabulary(token_bytes, [(b, c, 256), (a, b, 257), (257, c, 258)], {})
    )
    assert encoder.encode([b"abc", b"ab", b""]) == [[a, 256], [257], []]


def test_edge_case_texts_match_reference_and_round_trip(
    spark, odd, empty, vocabulary, library
):
    corpus.assert_preserves_input(bpe.encode(odd, vocabulary), odd, ["token_ids"])
    documents_df = corpus.make_edge_case_documents(spark).union(
        corpus.make_documents(spark, EDGE_CASE_TEXTS)
    )
    for row in bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary).collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert bpe.round_trip(empty, vocabulary).count() == 0


def test_decode_handles_arbitrary_token_ids(spark, vocabulary, library):
    id_lists = [[162, 245], [50256, 64], [99_999, 64], []]
    df = create_local_df(
        spark,
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_query_digests_match_reference(spark, generated, generated_table, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    actual = {
        row.doc_id: tuple(row)[1:]
        for row in queries.bpe_round_trip(spark, generated).collect()
    }
    for document in generated_table("documents"):
        ids = library.encode(document["text"], add_special_tokens=False).ids
        assert actual[document["doc_id"]] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(document["text"]),
        )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_pre_tokenizer_matches_reference_for_every_code_point():
    pre_tokenizer = bpe.PreTokenizer()
    reference = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for start in (*range(0, 0xD800, 0x800), *range(0xE000, sys.maxunicode, 0x800)):
        text = "".join(
            f"a{chr(code_point)}1" for code_point in range(start, start + 0x800)
        )
        assert pre_tokenizer.cut(text) == [
            text[slice(*span)] for _, span in reference.pre_tokenize_str(text)
        ]
