import pytest
from pyspark.sql.functions import col

from ordermill.llm import joins
from tests.support import create_df, rows

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**63 - 1]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
@pytest.mark.parametrize("listed", [BOUNDARY_VALUES[::2], BOUNDARY_VALUES[1::2], []])
def test_semi_and_anti_joins_distinguish_adjacent_ids(
    spark, monkeypatch, broadcast_bytes, listed
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = create_df(
        spark,
        "id long, slot string, bits string",
        [(n, "", "") for n in [None, *BOUNDARY_VALUES]],
    )
    ids_df = create_df(spark, "bit long", [(n,) for n in [None, *listed, *listed]])
    matched_df, unmatched_df = (
        join(df, col("id"), ids_df) for join in (joins.among, joins.not_among)
    )
    assert [n for n, *_ in rows(matched_df)] == listed
    assert [n for n, *_ in rows(unmatched_df)] == [
        None,
        *(n for n in BOUNDARY_VALUES if n not in listed),
    ]
    assert matched_df.columns == unmatched_df.columns == df.columns


def test_anti_join_broadcasts_millions_of_ids(spark):
    df = spark.range(9_000_000)
    unmatched_df = joins.not_among(df, col("id"), spark.range(0, 9_000_000, 3))
    assert (
        "strategy=broadcast"
        in unmatched_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert unmatched_df.count() == 6_000_000
