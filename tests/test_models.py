"""Tests for model accuracy on held-out shop data and model invariants on edge-case rows."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, year

from ordermill.models import queries, recommendations
from ordermill.models.categories import predict_categories
from ordermill.models.forecast import forecast_revenue
from ordermill.models.recommendations import recommend
from ordermill.models.returns import predict_returns
from ordermill.models.segments import segment_customers
from ordermill.sources.tables import read_shop
from tests.support import (
    create_df,
    make_shop,
    rows,
    run_sql,
    settings,
    collect_shuffle_metrics,
)

DAILY_REVENUE_SCHEMA = "category string, order_date date, daily_revenue decimal(28,2)"
START_DATE = date(2025, 3, 4)


def table(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "guarantee"),
    [
        (queries.item_return_model, "probability BETWEEN 0 AND 1"),
        (queries.category_revenue_forecast, "forecast_revenue BETWEEN 0 AND 1e30"),
        (queries.missing_category_model, "predicted_category IS NOT NULL"),
        (queries.customer_segments, "segment BETWEEN 0 AND 4"),
        (queries.product_recommendations, "score > 0 AND score <= 1"),
    ],
)
def test_predictions_are_valid_for_edge_cases(spark, request, query, guarantee, tables):
    check_results = rows(query(spark, request.getfixturevalue(tables)), expr(guarantee))
    assert set(check_results) == ({(True,)} if tables == "awkward_dir" else set())


def test_return_model_auc_and_calibration_on_holdout(spark, data_dir):
    scored = table(queries.item_return_model(spark, data_dir))
    holdout_sql = "SELECT id FROM order_items WHERE created_at >= '2025-01-01'"
    assert len(scored) == len(run_sql(holdout_sql, data_dir))
    num_positive = scored.returned.sum()
    num_negative = (~scored.returned).sum()
    rank_sum = scored.probability.rank()[scored.returned].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.65
    assert scored.probability.mean() == pytest.approx(scored.returned.mean(), abs=0.04)


def test_return_model_handles_training_data_without_positive_labels(spark):
    shop = make_shop(spark, order_items=[{"id": 1, "status": "shipped"}, {"id": 2}])
    predictions_df = predict_returns(shop.order_items, shop.order_items, shop.products)
    assert rows(predictions_df, "probability") == [(0.25,), (0.25,)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    forecast = table(queries.category_revenue_forecast(spark, data_dir))
    actual = forecast.actual_revenue.astype(float)
    baseline = forecast.baseline_revenue.astype(float)
    assert set(forecast.groupby("category").size()) == {28}
    assert (forecast.forecast_revenue - actual).abs().sum() <= 0.95 * (
        baseline - actual
    ).abs().sum()


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    history = [
        ("Toys", START_DATE + timedelta(n), 300 if n % 7 == 0 else 100)
        for n in range(-140, 0)
    ]
    holdout = [("Toys", START_DATE, 9999), ("New", START_DATE, 5)]
    forecast = rows(
        forecast_revenue(
            create_df(spark, DAILY_REVENUE_SCHEMA, history + holdout),
            START_DATE,
            days=2,
        )
    )
    assert [row[:4] for row in forecast] == [
        ("Toys", START_DATE, 9999, 300),
        ("Toys", START_DATE + timedelta(1), 0, 100),
    ]
    assert [row[4] for row in forecast] == pytest.approx([300, 100], rel=0.05)
    history_only_forecast = rows(
        forecast_revenue(
            create_df(spark, DAILY_REVENUE_SCHEMA, history), START_DATE, days=2
        )
    )
    assert [row[4] for row in history_only_forecast] == pytest.approx(
        [row[4] for row in forecast]
    )


def test_forecast_uses_oldest_observations(spark):
    def run_forecast(early_revenue):
        day_offsets = range(-400, 0)
        history = [
            ("Toys", START_DATE + timedelta(n), 300 + n if n > -200 else early_revenue)
            for n in day_offsets
        ]
        return rows(
            forecast_revenue(
                create_df(spark, DAILY_REVENUE_SCHEMA, history), START_DATE, days=1
            ),
            "forecast_revenue",
        )

    assert run_forecast(10) < run_forecast(300)


def test_forecast_is_robust_to_single_outlier(spark):
    history = [
        ("Toys", START_DATE + timedelta(n), 10**6 if n == -3 else 100)
        for n in range(-140, 0)
    ]
    forecast = rows(
        forecast_revenue(create_df(spark, DAILY_REVENUE_SCHEMA, history), START_DATE),
        "forecast_revenue",
    )
    assert [value for (value,) in forecast] == pytest.approx([100] * 28, rel=0.1)


def test_category_model_accuracy_on_holdout(spark, data_dir):
    labelled = table(queries.missing_category_model(spark, data_dir)).dropna(
        subset="category"
    )
    assert len(labelled) >= 100
    assert (labelled.predicted_category == labelled.category).mean() >= 0.7


def test_single_class_model_predicts_category_for_product_with_null_features(spark):
    products_df = make_shop(spark, products=[{"category": "Toys"}, {}]).products
    assert (
        rows(predict_categories(products_df, products_df), "predicted_category")
        == [("Toys",)] * 2
    )


def test_segments_form_compact_converged_clusters(spark, data_dir):
    customers = table(queries.customer_segments(spark, data_dir).orderBy("user_id"))
    expected_rfm = run_sql(
        """SELECT user_id, (max(max(created_at::DATE)) OVER () - max(created_at::DATE)) AS recency,
                  count(DISTINCT order_id) AS orders, coalesce(sum(sale_price), 0) AS spend
        FROM order_items WHERE user_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY user_id ORDER BY user_id""",
        data_dir,
    )
    assert (
        customers.iloc[:, :4].to_numpy() == expected_rfm.to_pandas().to_numpy()
    ).all()

    features = np.log1p(customers.iloc[:, 1:4].astype(float).clip(lower=0).to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_identical_customers_share_a_segment(spark):
    items = [
        {"user_id": n, "created_at": "2025-01-01", "sale_price": -5} for n in range(3)
    ]
    segments_df = segment_customers(make_shop(spark, order_items=items).order_items)
    assert rows(segments_df, "segment") == [(0,)] * 3


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    brute_force_sql = """
    WITH catalogue AS (
        SELECT id AS product_id, coalesce(max(category), '') AS shelf
        FROM (FROM products QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY id))
        GROUP BY id
    ),
    bought AS (
        SELECT DISTINCT user_id, product_id, shelf
        FROM order_items JOIN catalogue USING (product_id) WHERE user_id IS NOT NULL
    ),
    shares AS (
        SELECT product_id, shelf, count(*) / sum(count(*)) OVER (PARTITION BY shelf) AS of_shelf,
               count(*) / sum(count(*)) OVER () AS of_shop
        FROM bought GROUP BY product_id, shelf
    )
    SELECT user_id,
           ((SELECT count(*) FROM bought b WHERE b.user_id = u.user_id AND b.shelf = s.shelf)
            * of_shelf + 2 * of_shop)
           / (SELECT count(*) + 2 FROM bought b WHERE b.user_id = u.user_id) AS score
    FROM (SELECT DISTINCT user_id FROM order_items WHERE user_id IS NOT NULL) u, shares s
    WHERE (user_id, product_id) NOT IN (SELECT user_id, product_id FROM bought)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC) <= 3 ORDER BY ALL"""
    shop = read_shop(spark, awkward_dir)
    actual = rows(
        recommend(shop.order_items, shop.products, 3, crowd_weight=2),
        "user_id",
        "score",
    )
    np.testing.assert_allclose(
        actual, run_sql(brute_force_sql, awkward_dir).to_pandas()
    )


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    shop = read_shop(spark, data_dir)
    is_training = year("created_at") < 2025

    def count_hits(**options):
        recommended_df = recommend(
            shop.order_items.where(is_training), shop.products, **options
        )
        holdout_df = shop.order_items.where(~is_training)
        return recommended_df.join(
            holdout_df, ["user_id", "product_id"], "left_semi"
        ).count()

    assert count_hits() > 1.05 * count_hits(crowd_weight=1e9)


def make_shop_from_purchases(spark, purchase_counts):
    """Build ShopTables where customer n has bought ``purchase_counts[n]`` of 300 products.

    Ten of the product IDs are missing from the products table.
    """
    products = [
        {"id": n, "category": f"c{n % 7}" if n % 9 else None} for n in range(290)
    ]
    items = [
        {"user_id": user_id, "product_id": (user_id * user_id + 11 * n) % 300}
        for user_id, count in enumerate(purchase_counts)
        for n in range(count)
    ]
    return make_shop(spark, products=products, order_items=items)


def test_recommendations_shuffle_purchases_but_not_candidates(spark):
    shop = make_shop_from_purchases(spark, [5] * 200)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recommended_df = recommend(shop.order_items, shop.products)
        assert (
            0
            < sum(
                shuffled_rows
                for shuffled_rows, _ in collect_shuffle_metrics(recommended_df)
            )
            < recommended_df.count()
            == 2000
        )


def test_recommendations_are_independent_of_large_account_threshold(spark, monkeypatch):
    shop = make_shop_from_purchases(spark, [300, 295, 101, 100, 99, *range(1, 40)])
    expected = rows(recommend(shop.order_items, shop.products))
    monkeypatch.setattr(recommendations, "_PURCHASES_PER_ROW", 0)
    assert expected and expected == rows(recommend(shop.order_items, shop.products))
