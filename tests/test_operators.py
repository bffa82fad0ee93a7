"""Tests comparing the generic operators with brute-force reference results."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermill.operators.components import connected_components
from ordermill.operators.cooccurrence import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from ordermill.operators.ranking import exact_percentiles, add_running_totals
from ordermill.storage.scratch import ScratchSpace
from tests.support import create_df, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch:
        yield scratch


@pytest.fixture(scope="module")
def baskets():
    """Return small and medium baskets, one very large basket and two identical large ones."""
    rng = random.Random(3)
    sizes = [rng.randrange(1, 5) for _ in range(60)] + [
        rng.randrange(6, 14) for _ in range(12)
    ]
    random_baskets = [sorted(rng.sample(range(25), size)) for size in sizes]
    return [*random_baskets, range(45), range(15, 40), range(15, 40)]


def make_basket_items_df(spark, baskets):
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket long, item long", basket_items)


@pytest.mark.parametrize("small", [1, 5, 100])
def test_top_cooccurring_items_are_exact_for_any_size_threshold(
    spark, scratch, baskets, small
):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(45):
        ranked = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n >= 2
        )[:3]
        expected += [(item, rank, b, -n) for rank, (n, b) in enumerate(ranked, start=1)]
    actual_df = find_top_cooccurring_items(
        make_basket_items_df(spark, baskets), 3, 2, scratch, small
    )
    assert rows(actual_df, "item", "rank", "partner", "baskets") == expected


@pytest.mark.parametrize("small", [5, 100])
def test_frequent_itemsets_are_exact_for_any_size_threshold(
    spark, scratch, baskets, small
):
    support_counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    actual_df = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), 4, 4, scratch, small
    )
    assert rows(actual_df) == sorted(
        (list(items), n) for items, n in support_counts.items() if n >= 4
    )


def test_identical_large_baskets_avoid_pair_explosion(spark, scratch):
    basket_items_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    partner_counts_df = (
        find_top_cooccurring_items(basket_items_df, 2, 2, scratch)
        .groupBy("partner")
        .count()
    )
    assert rows(partner_counts_df) == [(0, 99_999), (1, 99_999), (2, 2)]


def test_cooccurrence_of_overlapping_large_baskets_matches_matrix_product(
    spark, scratch
):
    incidence = np.random.default_rng(0).integers(0, 2, (30, 1000))
    cooccurrence = incidence.T @ incidence * (1 - np.eye(1000, dtype=int))
    basket_items_df = make_basket_items_df(
        spark, [np.flatnonzero(basket).tolist() for basket in incidence]
    )
    assert rows(
        find_top_cooccurring_items(basket_items_df, 5, 2, scratch),
        "item",
        "rank",
        "partner",
        "baskets",
    ) == [
        (item, rank, partner, cooccurrence[item, partner])
        for item in range(1000)
        for rank, partner in enumerate(
            np.argsort(-cooccurrence[item], kind="stable")[:5], start=1
        )
    ]


def test_connected_components_of_long_chain_star_and_pair(spark, scratch):
    chain = random.Random(1).sample(range(-150, 150), 300)
    star = [(1000, leaf) for leaf in range(1001, 1500)]
    edges_df = create_df(
        spark, "node long, neighbour long", [*pairwise(chain), *star, (5001, 5000)]
    )
    by_component = connected_components(edges_df, scratch).groupBy("component")
    actual_df = by_component.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert rows(actual_df) == [(-150, 149, 300), (1000, 1499, 500), (5000, 5001, 2)]


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    amounts = {
        group: [rng.randrange(-5, 20) for _ in range(300)] for group in (None, "a")
    }
    data = [
        (group, n, amount)
        for group in amounts
        for n, amount in enumerate(amounts[group])
    ]
    with settings(spark, NO_COALESCE_CONF):
        source_df = create_df(spark, "group string, n int, amount long", data)
        actual = rows(add_running_totals(source_df, ["group"], ["n"], ["amount"]))
    assert [row[3:] for row in actual] == [
        (running, sum(values))
        for values in amounts.values()
        for running in accumulate(values)
    ]


def test_percentiles_use_nearest_rank_method(spark):
    rng = random.Random(4)
    groups = {
        size: sorted(rng.randrange(-9, 60) for _ in range(size))
        for size in (1, 2, 10, 701)
    }
    data = [(size, value) for size, values in groups.items() for value in values]
    with settings(spark, NO_COALESCE_CONF):
        source_df = create_df(spark, "group int, value long", data)
        actual = rows(
            exact_percentiles(source_df, ["group"], "value", {"p50": 50, "p90": 90})
        )
    assert actual == [
        (n, n, sum(values) / n, *(values[math.ceil(p * n / 100) - 1] for p in (50, 90)))
        for n, values in groups.items()
    ]
