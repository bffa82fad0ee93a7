"""Tests for upload validation and parsing. All files, including malformed ones, are synthetic."""

import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_size, col

from ordermill.datasets import INTEGER, MONEY, PRODUCTS, TIME
from ordermill.functions.values import parse_as
from ordermill.ingest.diagnostics import find_bad_values
from ordermill.ingest.headers import (
    LOAD_ERROR_MESSAGE,
    validate_headers,
    build_validation_results,
)
from ordermill.ingest.records import records, extract_rejected_lines, parse_dataset_rows
from ordermill.ingest.summary import ValidationResult, summarize
from ordermill.sources.pieces import files_to_chunks
from ordermill.sources.record_ends import read_header
from ordermill.sources.staging import StagingFolder
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace
from tests.golden import PRODUCT_HEADER, write_files, uploads
from tests.support import create_df, rows

HEADER = PRODUCT_HEADER.strip()


def validate_test_files(spark, files):
    return validate_headers(files_to_chunks(uploads(spark, files)))


def generate_random_csv(seed, count):
    """Return random CSV text with embedded quotes, commas and line breaks, plus its records."""
    rng, buffer = random.Random(seed), io.StringIO()
    tokens = ["a", "é", '"', ",", "\n", "\r\n", "\n\n", " ", "\\", "😀"]
    csv_records = [PRODUCTS.columns] + [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 10))
        ]
        for _ in range(count)
    ]
    for record in csv_records:
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerow(
            record
        )
    return buffer.getvalue(), csv_records


def test_header_validation_determines_file_status(spark):
    cases = {
        "exact": (HEADER, "validated", None, None),
        "reordered": (",".join(reversed(PRODUCTS.columns)), "validated", None, None),
        "quoted": (
            '\ufeff\r\n"' + HEADER.replace(",", '","') + '"\r\n',
            "validated",
            None,
            None,
        ),
        "broken below": (f'{HEADER}\n1,"never closed', "validated", None, None),
        "short": (HEADER.replace(",brand", ""), "rejected", ["brand"], []),
        "long": (f"{HEADER},color", "rejected", [], ["color"]),
        "upper": (HEADER.replace("id", "ID"), "rejected", ["id"], ["ID"]),
        "padded": (HEADER.replace("sku", " sku"), "rejected", ["sku"], [" sku"]),
        "repeated": (
            f"{HEADER},id,x,id,x",
            "rejected",
            [],
            ["id.1", "id.2", "x", "x.1"],
        ),
        "inch": (f'{HEADER},12"', "rejected", [], ['12"']),
        "empty": ("", "error", None, None),
        "blank": ("\ufeff\n\r\n", "error", None, None),
        "cut": ('id,"sku\n1,2', "error", None, None),
    }
    files = {f"staging/products/{name}.csv": case[0] for name, case in cases.items()}
    columns = ("path", "status", "missing_columns", "extra_columns")
    actual = rows(build_validation_results(validate_test_files(spark, files)), *columns)
    assert actual == sorted(
        (f"staging/products/{n}.csv", *case[1:]) for n, case in cases.items()
    )


def test_only_csv_files_in_dataset_folders_are_validated(spark):
    ignored_paths = [
        "staging/products/a.CSV",
        "staging/products_old/a.csv",
        "raw/products/a.csv",
    ]
    files = dict.fromkeys(["staging/products/staging/a b.csv", *ignored_paths], HEADER)
    assert rows(validate_test_files(spark, files), "target") == [
        ("raw/products/staging/a b.csv",)
    ]


def test_records_round_trip_through_the_standard_csv_writer(spark):
    text, expected = generate_random_csv(seed=1, count=2500)
    actual = rows(
        records(validate_test_files(spark, {"staging/products/a.csv": text})),
        "record_no",
        "fields",
    )
    assert actual == list(enumerate(expected))


def test_long_fields_and_headers_are_not_truncated(spark):
    name = 'a "b",\n' * 100_000
    files = {
        "staging/products/long.csv": f'{HEADER}\n1,,,,"'
        + name.replace('"', '""')
        + '"',
        "staging/products/wide.csv": ",".join(str(n % 50_000) for n in range(100_000)),
    }
    assert rows(
        parse_dataset_rows(validate_test_files(spark, files), PRODUCTS), "name"
    ) == [(name,)]
    assert rows(
        build_validation_results(validate_test_files(spark, files)),
        array_size("extra_columns"),
    )[1] == (100_000,)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            INTEGER,
            {
                "-07": -7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "1.0": None,
                "٣": None,
            },
        ),
        (
            MONEY,
            {
                "5": 5,
                "-0.5": Decimal("-0.5"),
                "12,50": None,
                "$1": None,
                "1" * 17: None,
            },
        ),
        (
            TIME,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2025-01-01T00:30:00.25+02:00": datetime(
                    2024, 12, 31, 22, 30, 0, 250_000
                ),
                "2025-01-01T00:30:00Z": datetime(2025, 1, 1, 0, 30),
                "2025-02-30T00:00:00": None,
                "2025-01-01T00:00:00+99:00": None,
                "0000-00-00 00:00:00": None,
            },
        ),
    ],
)
def test_invalid_values_parse_as_null(spark, kind, expected):
    fields_df = create_df(spark, "field string", [(field,) for field in expected])
    assert (
        dict(fields_df.select("field", parse_as(col("field"), kind)).collect())
        == expected
    )


def test_validation_succeeds_even_if_all_files_are_rejected(spark, folder, tmp_path):
    summary = summarize(
        build_validation_results(
            validate_test_files(spark, {"staging/orders/a.csv": "id"})
        )
    )
    ValidationResult.of(summary).write(folder)
    marker = json.loads((tmp_path / "result.json").read_text())
    assert marker == {"validated": True, "has_valid_files": False}


def test_lists_and_reads_hidden_files_and_paths_with_special_characters(
    spark, tmp_path
):
    names = [
        "a b+c%20(1)",
        "day=1/é[1]",
        "_late/deep/er/b",
        ".hidden",
        "2025-07-01T10:00",
        "{*}",
    ]
    files = {
        f"staging/products/{name}.csv": f"{HEADER}\n{n}" for n, name in enumerate(names)
    }
    files |= {"staging/products/empty.csv": "", "staging/notes.txt": "x"}
    write_files(tmp_path / "my lake", files)
    staging = StagingFolder(Folder(spark, str(tmp_path / "my lake")))
    assert dict(rows(staging.listing(), "path", "size_bytes")) == {
        path: len(text) for path, text in files.items()
    }
    assert rows(validate_headers(staging.headers()), "status") == [
        ("error",),
        *[("validated",)] * 6,
    ]
    assert rows(
        parse_dataset_rows(validate_headers(staging.read_all()), PRODUCTS), "id"
    ) == [(n,) for n in range(6)]


@pytest.mark.parametrize("piece_bytes", [7, 300])
def test_chunked_reads_match_whole_file_reads(spark, folder, tmp_path, piece_bytes):
    text, expected_records = generate_random_csv(seed=2, count=100)
    rng = random.Random(3)
    multiline_csv = "".join(f'{n},,,,"a\nb\nc",,1\n' for n in range(60))
    contents = {
        "valid": "\ufeff" + "\n" * 400 + text,
        "stray": f'{HEADER}\n0,12" ruler\n{multiline_csv}',
        "long field": f'{HEADER}\n1,"' + "line\n" * 400 + '"\n2,x',
        "never closed": f'{HEADER}\n1,"open\n' + '2,"",a""b\n' * 80,
    }
    for n in range(8):
        contents[f"junk {n}"] = f"{HEADER}\n" + "".join(
            rng.choices('"",\n\n\ré\ufeff', k=400)
        )
    files = {
        f"staging/products/{name}.csv": content for name, content in contents.items()
    }
    files["staging/orders/rejected.csv"] = '\ufeff"a\nb",' + text
    write_files(tmp_path, files)

    def parse_chunks(chunks_df):
        rejected_lines = rows(extract_rejected_lines(chunks_df), "line_no", "line_text")
        return rows(records(chunks_df), "path", "record_no", "fields"), rejected_lines

    with ScratchSpace(spark) as scratch:
        chunks_df = scratch.keep(
            validate_headers(StagingFolder(folder, piece_bytes).read_all())
        )
        actual, _ = chunked_result = parse_chunks(chunks_df)
        chunk_rows = rows(chunks_df, "path", "bytes_before", "content")
    assert chunked_result == parse_chunks(validate_test_files(spark, files))
    assert [fields for path, _, fields in actual if "valid" in path] == expected_records
    assert [sum(name in row[0] for row in actual) for name in list(contents)[1:4]] == [
        62,
        3,
        82,
    ]
    for path, content in files.items():
        file_chunks = [
            chunk for chunk_path, _, chunk in chunk_rows if chunk_path == path
        ]
        assert len(file_chunks) > 1 and b"".join(file_chunks) == content.encode()


@pytest.mark.parametrize(
    ("skipped", "header", "unread"),
    [
        (b"\xef\xbb\xbf\r\n\n", b"a,b\n", b"1,2\n"),
        (b"", b'"a\n\nb","c\nd"\r\n', b'"1\n'),
        (b"\n", b'a,12" b\n', b'x"\n'),
    ],
)
def test_read_header_does_not_consume_data_rows(skipped, header, unread):
    file = io.BytesIO(skipped + header + unread)
    assert (read_header(file), file.read()) == (header, unread)


def test_invalid_utf8_byte_affects_only_its_field(folder, tmp_path):
    write_files(
        tmp_path, {"staging/products/a.csv": HEADER.encode() + b"\n1,caf\xe9,2.00,,,,,"}
    )
    chunks_df = validate_headers(StagingFolder(folder).read_all())
    assert rows(parse_dataset_rows(chunks_df, PRODUCTS), "id", "sku", "cost") == [
        (1, "caf\ufffd", 2)
    ]
    assert rows(find_bad_values(chunks_df), "column_name", "problem") == [
        ("sku", "not_utf8")
    ]


def test_reads_only_requested_files(spark, folder, tmp_path):
    write_files(
        tmp_path,
        {f"staging/orders/{name}.csv": "id" for name in ("old", "older", "new")},
    )
    staging = StagingFolder(folder)
    with ScratchSpace(spark) as scratch:
        new_files_df = scratch.keep(
            staging.listing().where(col("path").contains("new"))
        )
        assert rows(staging.read(new_files_df, scratch), "path") == [
            ("staging/orders/new.csv",)
        ]


def test_file_modified_after_listing_reports_load_error_and_fails_scan(
    spark, folder, tmp_path
):
    write_files(tmp_path, {f"staging/products/{name}.csv": HEADER for name in "ab"})
    staging = StagingFolder(folder).only(StagingFolder(folder).arrivals())
    write_files(
        tmp_path, {"staging/products/b.csv": f"{HEADER}\nchanged after the listing"}
    )
    assert rows(validate_headers(staging.headers()), "error") == [
        (None,),
        (LOAD_ERROR_MESSAGE,),
    ]
    with pytest.raises(Exception, match="has changed since it was listed"):
        rows(staging.read_all())
