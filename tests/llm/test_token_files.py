import itertools
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.llm.tokens.huffman import HuffmanCode, code_lengths
from ordermill.llm.tokens.library_encoding import tokenize
from ordermill.llm.tokens.packed import ID
from ordermill.llm.tokens.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from tests.llm.support import documents
from tests.support import create_df, rows

RANGE_SCHEMA = "range_id long, start long, end long, stretch string, name string"


def pack_token_ids(ids):
    return np.array(ids, ID).tobytes()


def make_encoded_df(spark, docs):
    return create_df(
        spark, "doc_id long, ids binary, start string", [(*row, "x") for row in docs]
    )


@pytest.mark.parametrize("limit", [3, 4, 6])
@pytest.mark.parametrize("counts", [[1, 1, 2, 4, 8, 900], [5, 5, 5, 5, 5], [3, 1]])
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    candidates = itertools.product(range(1, limit + 1), repeat=len(counts))
    min_cost = min(
        np.dot(c, counts) for c in candidates if sum(2.0**-length for length in c) <= 1
    )
    unused, *lengths = code_lengths(np.array([0, *counts]), limit).tolist()
    assert unused == 0 and max(lengths) <= limit
    assert (
        np.dot(lengths, counts) == min_cost
        and sum(2.0**-length for length in lengths) == 1
    )


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8))
    data, _, positions = code.encode(np.array([0, 1, 2, 3]), np.array([0, 4]))
    assert data.tolist() == [0b10_0_110_11, 0b1_0000000]
    assert code.decode(data.tobytes(), positions[[2]], np.array([2])).tolist() == [2, 3]
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, int), 2)


def test_edge_case_documents_round_trip_in_id_order(spark, folder):
    rng = np.random.default_rng(0)
    sizes = {
        -5: 7,
        0: 0,
        3: 8,
        4: 9,
        2**40: 1_200_000,
        **dict.fromkeys(range(10, 60), 33),
    }
    stored = sorted(
        (n, pack_token_ids(rng.zipf(1.3, size) % 3000)) for n, size in sizes.items()
    )
    stored = sorted([*stored, stored[2], (1, b"")])
    input_rows = [(n, ids or None) for n, ids in reversed(stored)] + [
        (None, pack_token_ids([1]))
    ]
    write_token_files(
        make_encoded_df(spark, input_rows), folder, 12, block_ids=8, file_bytes=1 << 18
    )

    starts = itertools.accumulate((len(ids) // 4 for _, ids in stored), initial=0)
    expected = [(n, start, ids) for (n, ids), start in zip(stored, starts)]
    assert rows(read_token_files(folder)) == expected
    assert rows(read_token_files(folder, (3, 11))) == [
        r for r in expected if 3 <= r[0] <= 11
    ]
    files = sorted(Path(folder.path).glob("*.tok"))
    num_tokens = sum(sizes.values())
    checkpoint_bytes = 8 * sum(sizes.values()) // 8
    assert (
        len(files) > 1
        and sum(file.stat().st_size for file in files) - checkpoint_bytes < num_tokens
    )

    with pytest.raises(FileExistsError):
        write_token_files(make_encoded_df(spark, input_rows), folder)
    # Truncate a file to simulate corruption.
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(Exception, match="does not have the size"):
        rows(read_token_files(folder))


def test_token_ranges_match_corpus_slices(spark, folder):
    rng = np.random.default_rng(1)
    token_arrays = [
        rng.zipf(1.3, size) % 500 for size in (5, 0, 16, 90, 0, 600_000, 3, 40)
    ]
    docs = [(n, pack_token_ids(ids)) for n, ids in enumerate(token_arrays)]
    write_token_files(
        make_encoded_df(spark, docs), folder, block_ids=8, file_bytes=1 << 18
    )
    corpus = np.concatenate(token_arrays)
    bounds = [
        (None, None),
        (-4, 3),
        (8, 8),
        (524_280, 524_300),
        (600_100, 2**62),
        (2**62, None),
    ]
    bounds += rng.integers(0, 200, (60, 2)).tolist()
    ranges_df = create_df(
        spark, RANGE_SCHEMA, [(n, *span, "x", "y") for n, span in enumerate(bounds)]
    )
    parts = rows(read_token_ranges(folder, ranges_df))
    assert all(
        ids == pack_token_ids(corpus[start : start + len(ids) // 4])
        for _, start, ids in parts
    )
    for i, (start, end) in enumerate(bounds):
        actual = b"".join(ids for range_id, _, ids in parts if range_id == i)
        assert actual == pack_token_ids(corpus[max(start or 0, 0) : end])


@pytest.mark.parametrize("table", [[], [(1, b"")], [(1, pack_token_ids([7, 7, 7]))]])
def test_corpora_with_at_most_one_distinct_id(spark, folder, table):
    write_token_files(make_encoded_df(spark, table), folder)
    assert rows(read_token_files(folder), "doc_id", "ids") == table
    full_range_df = read_token_ranges(
        folder, create_df(spark, RANGE_SCHEMA, [(0, None, None)])
    )
    assert rows(full_range_df, "ids") == [(ids,) for _, ids in table if ids]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_tokenize_matches_reference_tokenizer_on_edge_cases(spark, name):
    texts = [None, "", " \n", "It's I'LL a.'s b,, J\u030c e\u0301 \u0301x İ ΟΔΟΣ"]
    texts += ["x\x1cy a\xa0b 12ab!?", "a<|endoftext|>b <|ENDOFTEXT|> 漢字😀 x</w> \0"]
    texts += ["Long text, again. " * 20_000]
    docs = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
    assert rows(
        tokenize(documents(spark, docs), queries.get_tokenizer_path(name), end_id=1)
    ) == [
        (
            n,
            pack_token_ids(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            ),
        )
        for n, text in docs
    ]


def test_token_file_index_has_offset_and_checksum_per_document(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    expected, start = [], 0
    for doc_id, text in rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert rows(queries.token_file_index(spark, data_dir)) == expected
