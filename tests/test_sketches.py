"""Check that approximate query results are within their error bounds of the exact results."""

import math

import pytest

from ordermill.kpis.sql import JOINED_CTE
from ordermill.sketches import queries
from ordermill.sketches.items import estimate_best_sellers
from ordermill.sketches.known_orders import OrderBloomFilter
from tests.support import rows, run_sql, settings


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact(sql, tables):
    return [tuple(row.values()) for row in run_sql(sql, tables).to_pylist()]


def test_unique_customers_are_within_five_percent(spark, tables):
    exact_counts = exact(
        f"""WITH {JOINED_CTE}
        SELECT grain, start, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                     unnest([order_date, date_trunc('month', order_date)::DATE, NULL]) AS start
              FROM joined WHERE order_date IS NOT NULL AND user_id IS NOT NULL)
        GROUP BY ALL ORDER BY ALL""",
        tables,
    )
    estimates = rows(queries.approx_unique_customers(spark, tables))
    for estimated, expected in zip(estimates, exact_counts, strict=True):
        assert estimated[:3] == expected[:3]
        assert estimated[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, tables):
    groups = exact(
        f"""WITH {JOINED_CTE}
        SELECT date_trunc('month', order_date)::DATE, category, list(sale_price) FROM joined
        WHERE sale_price IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
        tables,
    )
    prices_by_group = {(month, category): prices for month, category, prices in groups}
    estimates = rows(queries.approx_price_quantiles(spark, tables))
    assert len(estimates) == 3 * len(groups)
    for month, category, percentile, count, price in estimates:
        prices = prices_by_group[month, category]
        assert count == len(prices) and price in prices
        assert sum(p <= price for p in prices) >= (percentile - 1) * count // 100
        assert sum(p < price for p in prices) <= math.ceil(
            (percentile + 1) * count / 100
        )


def test_best_seller_estimates_are_within_error_bounds(spark, tables):
    counts_sql = "SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY ALL"
    counts = dict(exact(counts_sql, tables))
    total = sum(counts.values())
    reported = rows(queries.approx_best_sellers(spark, tables))
    assert {p for p, n in counts.items() if n >= total * 0.002} <= {
        row[0] for row in reported
    }
    for product_id, estimate, total_rows in reported:
        assert total_rows == total and counts[product_id] >= total * 0.001
        assert abs(estimate - counts[product_id]) <= math.ceil(total * 0.0005)


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = (
        "CASE WHEN id < 2000 THEN -1 WHEN id < 2999 THEN -2 ELSE id END AS product_id"
    )
    items_df = spark.range(1_000_000).selectExpr(product_id_expr)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ((product_id, estimate, total),) = rows(estimate_best_sellers(items_df))
    assert (product_id, total) == (-1, 1_000_000) and abs(estimate - 2000) <= 500


def test_orphan_screen_reports_only_true_orphans_and_misses_few(spark, tables):
    orphans = exact(
        """SELECT order_id, count(*) FROM order_items ANTI JOIN shop_orders USING (order_id)
        WHERE order_id IS NOT NULL GROUP BY ALL""",
        tables,
    )
    reported = rows(queries.approx_orphan_screen(spark, tables))
    assert set(reported) <= set(orphans)
    assert len(orphans) - len(reported) <= max(3, 0.02 * len(orphans))


def test_persisted_bloom_filter_supports_incremental_updates(spark, folder):
    def create_order_ids(start, end):
        return spark.range(start, end).toDF("order_id")

    OrderBloomFilter.create(folder, capacity=100_000).add(create_order_ids(0, 60_000))
    OrderBloomFilter(folder).add(create_order_ids(50_000, 100_000))
    unmatched_df = OrderBloomFilter(folder).screen(create_order_ids(0, 200_000))
    assert unmatched_df.where("order_id < 100000").isEmpty()
    assert unmatched_df.count() > 99_900
