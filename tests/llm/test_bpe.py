import codecs
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.checks import assert_same_rows, get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from turnout.llm import bpe, plans
from turnout.llm.transducer import BpeTransducer, Utf8StreamDecoder, parse_ranks
from turnout.session import create_literal_df

FRAGMENTS = [*"aeinst'!.09 \n\t\x1c\x85\xa0 　᠎éжा中—😀\0", "'ll", "  ", "the", "ing"]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return parse_ranks(
        Path(plans.get_ranks_path().removeprefix("file://")).read_bytes()
    )


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return bpe._Tokenizer(ranks)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_token_ids_match_tiktoken(tokenizer, library, texts):
    ids, decoded = tokenizer.round_trip(pa.array(texts))
    assert ids.to_pylist() == [
        pack_token_ids(library.encode_ordinary(text)) for text in texts
    ]
    assert decoded.to_pylist() == texts


def test_lookahead_and_memory_are_bounded_for_long_words(ranks, library):
    transducer = BpeTransducer(ranks)
    capped = BpeTransducer(ranks, max_arcs=50)
    for word in (
        "a" * 20_001,
        "ab" * 5_000,
        "." * 999,
        random_text(2_000, 0).replace(" ", ""),
    ):
        expected = pack_token_ids(library.encode_ordinary(word))
        assert (
            transducer.encode(word.encode()) == capped.encode(word.encode()) == expected
        )
    assert transducer.longest_lookahead <= 2 * max(map(len, ranks))
    assert len(capped) <= 50


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xc2\xe0\xe4\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decoder_emits_complete_characters_immediately():
    decoder = Utf8StreamDecoder()
    reference = codecs.getincrementaldecoder("utf-8")()
    for byte in "aé中😀".encode():
        assert decoder.feed(bytes([byte])) == reference.decode(bytes([byte]))


def test_edge_case_rows_round_trip_without_shuffle(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "<|endoftext|>"),
        (3, "one"),
        (9, "😀" * 999),
    ]
    encoded = bpe.encode(documents(spark, rows), plans.get_ranks_path())
    actual = encoded.select(
        "doc_id", "n_tokens", bpe.unpack_token_ids(F.col("token_ids"))
    )
    expected_ids = [
        (doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        actual, [(doc_id, len(tokens), tokens) for doc_id, tokens in expected_ids]
    )
    decoded = bpe.decode(encoded, plans.get_ranks_path()).select(
        "doc_id", "text", "score"
    )
    assert_same_rows(decoded, [(doc_id, text or "", "clash") for doc_id, text in rows])
    assert "hashpartitioning" not in get_query_plan(decoded)


def test_invalid_token_ids_decode_to_replacement_characters(spark, ranks):
    # Deliberately corrupt input: an unknown id, an incomplete UTF-8 sequence and a truncated id.
    rows = [
        (None,),
        (pack_token_ids([2**32 - 1]),),
        (pack_token_ids([ranks[b"\xe4"]]),),
        (b"\0\0",),
    ]
    decoded = bpe.decode(
        create_literal_df(spark, rows, "token_ids binary"), plans.get_ranks_path()
    )
    assert [row.text for row in decoded.collect()] == ["", "�", "�", ""]


def test_empty_input(spark):
    assert bpe.round_trip(documents(spark, []), plans.get_ranks_path()).collect() == []


def test_recorded_documents_round_trip(spark, corpus_dir, library):
    expected = [
        (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (pack_token_ids(ids), text)),
        )
        for row in plans.read_table(spark, corpus_dir, "documents").collect()
        for ids, text in [(library.encode_ordinary(row.text), row.text.encode())]
    ]
    assert_same_rows(plans.token_round_trip(spark, corpus_dir), expected)
