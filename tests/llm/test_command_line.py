import re

from ordermill.llm.__main__ import main
from ordermill.llm.queries import read_table
from tests.support import rows

PII_PATTERN = re.compile(
    r"[\w.]+@[\w.]+|\d+\.\d+\.\d+\.\d+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\w{40}(?=\")"
)


def report(spark, name, data_dir, tmp_path, *columns):
    """Run a report via the CLI and return its rows, each prefixed with the original document text."""
    main([name, data_dir, str(tmp_path / "out")])
    originals = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text AS original"
    )
    report_df = spark.read.parquet(str(tmp_path / "out"))
    return rows(originals.join(report_df, "doc_id", "full"), "original", *columns)


def test_replaces_all_pii_and_leaves_other_documents_unchanged(
    spark, data_dir, tmp_path
):
    texts = report(spark, "pii_surrogates", data_dir, tmp_path, "text")
    for original, masked in texts:
        pii_values = PII_PATTERN.findall(original)
        assert (masked != original) == bool(pii_values) and not any(
            value in masked for value in pii_values
        )
    assert sum(masked != original for original, masked in texts) > 20


def test_flags_all_documents_containing_benchmark_items(spark, data_dir, tmp_path):
    benchmark_items = [
        text for (text,) in rows(read_table(spark, data_dir, "benchmark"), "text")
    ]
    results = report(spark, "benchmark_overlaps", data_dir, tmp_path, "contaminated")
    overlap_flags = [
        flagged
        for text, flagged in results
        if any(item in text for item in benchmark_items)
    ]
    assert (
        overlap_flags
        and all(overlap_flags)
        and sum(flagged for _, flagged in results) < len(results) / 20
    )
