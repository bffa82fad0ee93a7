import base64
import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ordermill.llm import queries
from ordermill.llm.tokens.byte_bpe import ByteBpe
from ordermill.llm.tokens.packed import ID
from ordermill.llm.tokens.prefix_table import SPLIT_PATTERN, PrefixEncoder
from tests.llm.support import documents
from tests.support import create_df, rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000'.!é漢😀\0"]
FRAGMENTS += ["  ", "'s", "'l", "l", "the", "ing", "aa", "12"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@cache
def encoders(name=queries.RANK_FILE):
    content = Path(queries.get_tokenizer_path(name)).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return PrefixEncoder(content), reference_encoding.encode_ordinary


def expected_ids(text):
    return encoders()[1](text or "")


def unpacked(df):
    return [
        (doc_id, np.frombuffer(ids, ID).tolist())
        for doc_id, ids in rows(df, "doc_id", "ids")
    ]


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, queries.get_tokenizer_path(queries.RANK_FILE))


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@HYPOTHESIS_SETTINGS
@given(text=TEXTS | st.text(st.characters(max_codepoint=0x52F)))
def test_prefix_encoder_matches_tiktoken(name, text):
    encoder, reference_encode = encoders(name)
    assert encoder.ids(encoder.table(text)) == reference_encode(text)


@HYPOTHESIS_SETTINGS
@given(head=TEXTS, old=TEXTS, new=TEXTS, tail=TEXTS)
def test_incremental_prefix_table_edit_matches_full_rebuild(head, old, new, tail):
    encoder, _ = encoders()
    text = head + old + tail
    patched = encoder.edit(text, encoder.table(text), len(head), len(head + old), new)
    assert patched == encoder.table(head + new + tail)


def test_edge_case_rows_round_trip(spark, bpe):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a \u3000b  \xa0 c \n d",
        "a" * 50_000,
        "so é " * 400_000,
    ]
    texts += [" ".join(FRAGMENTS), "  ".join(FRAGMENTS)]
    input_rows = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    encoded = bpe.encode(documents(spark, input_rows))
    assert unpacked(encoded) == [
        (doc_id, expected_ids(text)) for doc_id, text in input_rows
    ]
    assert rows(bpe.decode(encoded)) == [
        (doc_id, (text or "").encode()) for doc_id, text in input_rows
    ]
    assert rows(
        bpe.decode(create_df(spark, "doc_id long, ids binary", [(1, None)]))
    ) == [(1, b"")]
    assert rows(bpe.encode_verified(documents(spark, []))) == []


def test_append_and_edit_match_full_reencoding(spark, bpe):
    editable = bpe.encode_editable(documents(spark, [(1, "the quick bro"), (2, None)]))
    appended = bpe.append(editable, lit("wn föx"))
    edited = bpe.edit(appended, lit(4), lit(9), lit("slow"))
    expected_texts = [(1, "the slow brown föx"), (2, "wn fslow")]
    assert rows(edited, "doc_id", "text") == expected_texts
    assert unpacked(edited) == [
        (doc_id, expected_ids(text)) for doc_id, text in expected_texts
    ]


def test_round_trip_report_hashes_token_ids_and_decoded_bytes(spark, data_dir):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    encoded = [(doc_id, text, expected_ids(text)) for doc_id, text in texts]
    assert rows(queries.byte_bpe_round_trip(spark, data_dir)) == [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in encoded
    ]
