import math
import random

import pytest

from ordermill.llm import queries
from ordermill.llm.vector_search import (
    NEGATIVE_INNER_PRODUCT,
    SQUARED_EUCLIDEAN,
    ApproximationFile,
)
from tests.support import create_df, rows

DISTANCE_TERMS = {
    NEGATIVE_INNER_PRODUCT: lambda a, b: -a * b,
    SQUARED_EUCLIDEAN: lambda a, b: (a - b) ** 2,
}


def brute_force_knn(query_vectors, vectors, k, metric):
    neighbors = []
    for query_id, query in query_vectors:
        distances = [
            (sum(map(DISTANCE_TERMS[metric], query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        neighbors += [
            (query_id, r, n, d)
            for r, (d, n) in enumerate(sorted(distances)[:k], start=1)
        ]
    return sorted(neighbors)


def table(spark, id_column, vectors):
    schema = f"{id_column} long, vector array<double>, rank string, lower string"
    return create_df(spark, schema, [(*row, "x", "y") for row in vectors])


@pytest.mark.parametrize(
    "metric, cells", [(NEGATIVE_INNER_PRODUCT, 3), (SQUARED_EUCLIDEAN, 256)]
)
def test_search_is_exact_with_ties_duplicates_and_many_blocks(spark, metric, cells):
    rng = random.Random(cells)
    vectors = [
        (n, [4.0] * 6 if n % 3 == 0 else [float(rng.randint(-4, 4)) for _ in range(6)])
        for n in range(240)
    ]
    query_vectors = vectors[::4]
    index = ApproximationFile(
        table(spark, "vec_id", vectors), 4, cells, shard_bytes=150
    )
    neighbors_df = index.search(
        table(spark, "query_id", query_vectors), 4, metric, skip_own_id=True
    )
    assert rows(neighbors_df) == brute_force_knn(query_vectors, vectors, 4, metric)


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [math.inf]),
        (None, [9.0]),
    ]
    valid = [(5, [2.0]), (5, [2.0]), (6, []), (7, [1.0, 3.0]), (7, [8.0, 8.0])]
    index = ApproximationFile(table(spark, "vec_id", invalid + valid), 5)
    neighbors_df = index.search(
        table(spark, "query_id", [*invalid, (5, [1.0, 1.0, 7.0])]), 5
    )
    assert rows(neighbors_df) == [(5, 1, 7, -4.0), (5, 2, 5, -2.0), (5, 3, 6, 0.0)]
    assert rows(index.search(table(spark, "query_id", []), 1)) == []


def test_empty_index_returns_no_results(spark):
    index = ApproximationFile(table(spark, "vec_id", []), 1)
    assert rows(index.search(table(spark, "query_id", [(1, [1.0])]), 1)) == []


def test_top_inner_products_scores_quantized_embeddings(spark, data_dir):
    embeddings = rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = [(n, [math.floor(256 * x) for x in vector]) for n, vector in embeddings]
    expected = brute_force_knn(vectors[::50], vectors, 5, NEGATIVE_INNER_PRODUCT)
    actual = rows(queries.top_inner_products(spark, data_dir))
    assert actual == [
        (query_id, rank, vec_id, -distance)
        for query_id, rank, vec_id, distance in expected
    ]
