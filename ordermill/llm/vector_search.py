"""Exact k-nearest-neighbour search with a vector-approximation file (Weber, Schek and Blott, 1998).

Each component is quantised to a one-byte grid cell index. Scanning these codes gives lower and
upper bounds on every distance, which prunes nearly all vectors. Exact distances are computed for
the remaining candidates, in lower-bound order, until none of the rest can be in the top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from ordermill.llm.batches import (
    ddl_to_arrow_schema,
    build_record_batch,
    to_binary_array,
    map_slices,
    unpack,
)
from ordermill.llm.joins import among
from ordermill.operators.frames import prevent_inlining
from ordermill.operators.ranking import top_per_group
from ordermill.storage.scratch import ScratchSpace

_QUERIES_PER_MATMUL = 32
_ROUND_GROWTH_FACTOR = 8
# Relative tolerance used to widen the bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
# Larger components could overflow a sum of products, so they are treated as infinite.
_MAX_MAGNITUDE = 1e150
_CANDIDATE_SCHEMA = "query_id long, vec_id long, lower double, upper double"


@dataclass(frozen=True)
class Metric:
    """A distance defined as the sum of ``term`` over components, with its bounds per grid cell.

    ``bounds`` takes queries, cell centres and the half width of a cell in each dimension.
    """

    term: Callable[[Column, Column], Column]
    bounds: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]


def _inner_product_bounds(
    queries: np.ndarray, centres: np.ndarray, half_width: np.ndarray
):
    midpoint = -queries @ centres.T
    margin = np.abs(queries) @ (
        half_width + _BOUND_TOLERANCE * (np.abs(centres).max(axis=0) + half_width)
    )
    return midpoint - margin[:, None], midpoint + margin[:, None]


def _euclidean_bounds(queries: np.ndarray, centres: np.ndarray, half_width: np.ndarray):
    norms = (queries**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    sq_dist = norms - 2 * queries @ centres.T
    radius = np.linalg.norm(half_width) * (1 + _BOUND_TOLERANCE)
    min_dist, max_dist = (
        np.sqrt(np.maximum(sq_dist + sign * _BOUND_TOLERANCE * norms, 0))
        for sign in (-1, 1)
    )
    return np.maximum(min_dist - radius, 0) ** 2, (max_dist + radius) ** 2


NEGATIVE_INNER_PRODUCT = Metric(lambda a, b: -a * b, _inner_product_bounds)
SQUARED_EUCLIDEAN = Metric(lambda a, b: (a - b) * (a - b), _euclidean_bounds)


class ApproximationFile:
    """An index over ``vec_id`` and ``vector`` supporting searches for up to ``max_k`` neighbours.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Duplicate ids keep the lexicographically smallest vector. The same rules apply
    to queries. Other columns are ignored, and an empty input on either side returns no rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        max_k: int,
        num_cells: int = 256,
        shard_bytes: int = 1 << 20,
    ):
        if max_k < 1 or not 1 <= num_cells <= 256:
            raise ValueError(
                "max_k must be positive, and a dimension has 1 to 256 cells"
            )
        self._max_k = max_k
        self._shard_bytes = shard_bytes
        self._scratch = ScratchSpace(vectors.sparkSession)
        # Ties go to smaller ids, so duplicates of a vector beyond max_k + 1 are never returned.
        valid_df = _get_valid_vectors(vectors, "vec_id")
        capped_df = top_per_group(valid_df, ["vector"], ["vec_id"], max_k + 1, "copy")
        self._exact = self._scratch.keep(capped_df.drop("copy"))
        self._grid = _Grid.around(self._exact, num_cells)
        self._cells = self._scratch.keep(self._grid.approximate(self._exact))

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: Metric = NEGATIVE_INNER_PRODUCT,
        skip_own_id: bool = False,
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours for each ``query_id`` and ``vector``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``distance``. Ties go to the
        smaller ``vec_id``. A query with fewer than ``k`` candidates returns all of them.
        Distances are doubles, so they are exact up to 2 ** 53 for integer vectors.
        """
        if not 1 <= k <= self._max_k:
            raise ValueError(f"k must be between 1 and {self._max_k}")
        materialize = self._scratch.keep
        queries = materialize(_get_valid_vectors(queries, "query_id"))
        candidates = self._filter(queries, _Search(self._grid, k, metric, skip_own_id))
        bound_window = Window.partitionBy("query_id").orderBy("lower", "vec_id")
        pending = materialize(
            candidates.withColumn("turn", row_number().over(bound_window))
        )

        top_k, limit = None, 2 * k
        while top_k is None or not pending.isEmpty():
            scored = self._measure(pending.where(col("turn") <= limit), queries, metric)
            scored = scored if top_k is None else scored.union(top_k.drop("rank"))
            top_k = materialize(
                top_per_group(scored, ["query_id"], ["distance", "vec_id"], k, "rank")
            )
            pending = materialize(
                _prune_candidates(pending.where(col("turn") > limit), top_k, k)
            )
            limit *= 8
        return top_k.select("query_id", "rank", "vec_id", "distance")

    def _filter(self, queries: DataFrame, search: _Search) -> DataFrame:
        """Return the (query, vector) pairs that the distance bounds cannot prune.

        Every query block is cogrouped with every index shard, both of bounded size. Shards are
        scanned in geometrically growing rounds, each pruned by the thresholds from earlier rounds,
        so the candidate count per query grows only logarithmically with the index size.
        """
        materialize, k = self._scratch.keep, search.k
        rows_per_bucket = max(self._shard_bytes // (len(self._grid.low) + 8), 1)
        num_shards, num_blocks = (
            df.count() // rows_per_bucket + 1 for df in (self._cells, queries)
        )
        cells = self._cells.withColumn("shard", _hash_bucket("vec_id", num_shards))
        queries = queries.withColumn("block", _hash_bucket("query_id", num_blocks))
        schema = ddl_to_arrow_schema(_CANDIDATE_SCHEMA)

        def scan_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            chunks = search.scan(block, shard) if len(shard) else []
            return pa.Table.from_batches(
                [build_record_batch(chunk, schema) for chunk in chunks], schema
            )

        bounded_queries = queries.withColumn("ceiling", lit(np.inf))
        candidates = None
        shard_ids = range(min(_ROUND_GROWTH_FACTOR, num_shards))
        while shard_ids:
            round_cells = cells.where(col("shard").between(shard_ids[0], shard_ids[-1]))
            by_tile = _replicate_to_tiles(bounded_queries, "shard", shard_ids).cogroup(
                _replicate_to_tiles(round_cells, "block", range(num_blocks))
            )
            pairs = by_tile.applyInArrow(scan_tile, _CANDIDATE_SCHEMA)
            pairs = materialize(
                pairs if candidates is None else pairs.union(candidates)
            )
            ranked = top_per_group(pairs, ["query_id"], ["upper", "vec_id"], k, "rank")
            candidates = _prune_candidates(
                pairs, ranked.withColumnRenamed("upper", "distance"), k
            )
            thresholds = ranked.where(col("rank") == k).selectExpr(
                "query_id", "upper AS ceiling"
            )
            bounded_queries = queries.join(thresholds, "query_id", "left").fillna(
                {"ceiling": np.inf}
            )
            shard_ids = range(
                shard_ids.stop, min(shard_ids.stop * _ROUND_GROWTH_FACTOR, num_shards)
            )
        return candidates

    def _measure(
        self, pairs: DataFrame, queries: DataFrame, metric: Metric
    ) -> DataFrame:
        def compute_term(left: Column, right: Column) -> Column:
            return metric.term(coalesce(left, lit(0.0)), coalesce(right, lit(0.0)))

        candidate_vectors = among(self._exact, col("vec_id"), pairs.select("vec_id"))
        distance = aggregate(
            zip_with("asked", "vector", compute_term), lit(0.0), lambda acc, x: acc + x
        )
        return (
            pairs.join(candidate_vectors, "vec_id")
            .join(queries.toDF("query_id", "asked"), "query_id")
            .select("query_id", "vec_id", distance.alias("distance"))
        )


@dataclass(frozen=True)
class _Grid:
    low: np.ndarray
    width: np.ndarray
    cells: int

    @staticmethod
    def around(vectors: DataFrame, num_cells: int) -> _Grid:
        components = vectors.select(posexplode("vector"))
        extents = sorted(
            components.groupBy("pos").agg(F.min("col"), F.max("col")).collect()
        )
        low = np.array([min(min_value, 0.0) for _, min_value, _ in extents])
        high = np.array([max(max_value, 0.0) for _, _, max_value in extents])
        return _Grid(low, (high - low) / num_cells, num_cells)

    def approximate(self, vectors: DataFrame) -> DataFrame:
        def encode_batch(batch: pa.RecordBatch) -> list:
            scaled = (self.matrix(batch["vector"]) - self.low) / np.where(
                self.width, self.width, 1
            )
            codes = np.minimum(scaled, self.cells - 1).astype(np.uint8).ravel()
            return [
                batch["vec_id"],
                to_binary_array(codes, np.arange(len(batch) + 1) * len(self.low)),
            ]

        return map_slices(vectors, encode_batch, "vec_id long, cells binary")

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the vectors as a matrix, zero-padded to at least the grid's dimensionality."""
        lengths = vectors.value_lengths().to_numpy()
        value_mask = np.arange(lengths.max(initial=len(self.low))) < lengths[:, None]
        matrix = np.zeros(value_mask.shape)
        matrix[value_mask] = vectors.flatten().to_numpy()
        return matrix


@dataclass(frozen=True)
class _Search:
    grid: _Grid
    k: int
    metric: Metric
    skip_own_id: bool

    def scan(self, block: pa.Table, shard: pa.Table) -> Iterator[list[np.ndarray]]:
        """Yield pairs whose lower bound is at most the query's threshold and k-th upper bound."""
        grid = self.grid
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = block["query_id"].to_numpy()
        thresholds = block["ceiling"].to_numpy()
        queries = grid.matrix(block["vector"].combine_chunks())
        codes = unpack(shard["cells"].combine_chunks())[0].reshape(
            len(shard), len(grid.low)
        )
        padding = (0, queries.shape[1] - len(grid.low))
        centres = np.pad(grid.low + (codes + 0.5) * grid.width, [(0, 0), padding])
        half_width = np.pad(grid.width / 2, padding)
        kth_index = min(self.k, len(vec_ids)) - 1
        for start in range(0, len(queries), _QUERIES_PER_MATMUL):
            chunk = slice(start, start + _QUERIES_PER_MATMUL)
            lower, upper = self.metric.bounds(queries[chunk], centres, half_width)
            eligible = (query_ids[chunk, None] != vec_ids) | (not self.skip_own_id)
            kth_upper = np.partition(np.where(eligible, upper, np.inf), kth_index)[
                :, kth_index
            ]
            pairs = np.nonzero(
                eligible & (lower <= np.minimum(kth_upper, thresholds[chunk])[:, None])
            )
            yield [
                query_ids[chunk][pairs[0]],
                vec_ids[pairs[1]],
                lower[pairs],
                upper[pairs],
            ]


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _replicate_to_tiles(
    df: DataFrame, bucket_col: str, bucket_ids: range
) -> GroupedData:
    bucket_id = explode(sequence(lit(bucket_ids[0]), lit(bucket_ids[-1])))
    return df.withColumn(bucket_col, bucket_id).groupBy("block", "shard")


def _prune_candidates(candidates: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Keep the candidates that could still rank at or above their query's k-th ``ranked`` row."""
    kth_df = ranked.where(col("rank") == k).select(
        "query_id", struct(col("distance").alias("lower"), "vec_id").alias("kth")
    )
    can_reach_top_k = col("kth").isNull() | (struct("lower", "vec_id") <= col("kth"))
    return (
        candidates.join(kth_df, "query_id", "left").where(can_reach_top_k).drop("kth")
    )


def _get_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    vector = prevent_inlining(col("vector").cast("array<double>")).alias("vector")
    is_finite = forall("vector", lambda component: F.abs(component) <= _MAX_MAGNITUDE)
    valid_df = df.select(col(key).cast("long"), vector).where(
        col(key).isNotNull() & is_finite
    )
    return top_per_group(valid_df, [key], ["vector"], 1, "version").drop("version")
