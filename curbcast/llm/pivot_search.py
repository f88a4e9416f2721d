"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., "iDistance"). Vectors
adjacent in key order form an annulus around a pivot, and each shard holds many annuli. By the triangle inequality,
no vector is closer to a query than its annulus is, which gives an upper bound on all scores in the annulus.

Adjacent shards form a section, and a fixed-size directory records the annuli each section spans. A query first
searches its home shard, in the section containing its own key. The k-th score there becomes a pruning threshold
(`floor`), and only sections whose upper bound meets it are probed. Within a shard, annuli are scanned in descending
bound order until none can reach the k-th score. Query blocks are cogrouped with shards, so neither side is
collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbcast.llm.batches import RaggedArray, lengths_to_offsets
from curbcast.sources.scratch import materialize_lookup, materialize, short_lived_tables

_ANNULUS_VECTORS = 256
_QUERY_BATCH_SIZE = 512
_MAX_BOUNDS_PER_BATCH = 2_000_000
_KMEANS_STEPS = 5

# Squared-norm limits below which every inner product is exact in doubles and in longs, respectively.
_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 9.2e18
# Bounds are widened by this fraction of the squared norms to absorb rounding error in the distances.
_BOUND_TOLERANCE = 1e-6
_NO_SCORE = -(2**63) + 1

_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("query", "query_id", "vec_id", "score"), pa.int64())
)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to floor(scale * x) as a long. Non-finite or out-of-range components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _EXACT_IN_LONGS, floor(scaled))

    return transform(vector, quantize_component)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dim`. Truncated components would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Select the id and vector of each valid row, adding the squared norm as `square`."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.select(
        col(id_column).cast("long"), col("vector").cast("array<long>")
    ).withColumn("square", squared_norm)
    return df.where(col(id_column).isNotNull() & (col("square") < _EXACT_IN_LONGS))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            - 2 * (vectors @ pivots.T)
            + _squared_norms(pivots),
            0,
        )
    )


class Annuli(NamedTuple):
    """Distance ranges around pivots, each with an `inner` and `outer` radius and a maximum squared norm (`square`)."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray

    def gaps(self, distances: np.ndarray) -> np.ndarray:
        """Return the distance from each query to each annulus, given the query-to-pivot distances."""
        center_distances = distances[:, self.pivot]
        return np.maximum(
            np.maximum(center_distances - self.outer, self.inner - center_distances), 0
        )

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each annulus.

        Takes the tighter of the bounds from 2 q.x = |q|^2 + |x|^2 - |q - x|^2 and q.x <= q.pivot + |q| * radius.
        """
        squared_norms = _squared_norms(queries)[:, None]
        distance_bound = (
            squared_norms
            + self.square
            - np.square(self.gaps(_pivot_distances(queries, pivots)))
        ) / 2
        radius_bound = (queries @ pivots.T)[:, self.pivot] + np.sqrt(
            squared_norms
        ) * self.outer
        return np.minimum(distance_bound, radius_bound) + _BOUND_TOLERANCE * (
            squared_norms + self.square + _squared_norms(pivots)[self.pivot]
        )


def _top_k_per_row(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k scores per row and their ids. `ids` must be ascending so that ties go to the smaller id."""
    rows = np.arange(len(scores))
    top_scores = []
    top_ids = []
    for _ in range(min(k, len(ids))):
        best_columns = scores.argmax(axis=1)
        top_scores.append(scores[rows, best_columns])
        top_ids.append(ids[best_columns])
        scores[rows, best_columns] = _NO_SCORE
    return np.column_stack(top_scores), np.column_stack(top_ids)


class Shard:
    """The vectors of one shard, partitioned into annuli."""

    def __init__(self, table: pa.Table, pivots: np.ndarray):
        table = table.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        pivot_ids, distances, squared_norms = (
            table[name].to_numpy() for name in ("pivot", "distance", "square")
        )
        starts = np.flatnonzero(
            (np.arange(len(pivot_ids)) - np.searchsorted(pivot_ids, pivot_ids))
            % _ANNULUS_VECTORS
            == 0
        )
        outer_radii = np.maximum.reduceat(distances, starts)
        max_squared_norms = np.maximum.reduceat(squared_norms, starts)
        self._annuli = Annuli(
            pivot_ids[starts], distances[starts], outer_radii, max_squared_norms
        )
        self._pivots = pivots
        self._ids = table["vec_id"].to_numpy()
        self._vectors = _to_padded_matrix(table["vector"], pivots.shape[1])
        self._members = [
            indices[np.argsort(self._ids[indices])]
            for indices in np.split(np.arange(len(pivot_ids)), starts[1:])
        ]
        self.n_scored = 0

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query row index, vector id and score of each query's top k matches that meet its minimum score."""
        bounds = self._annuli.bounds(queries, self._pivots)
        scan_order = np.argsort(-bounds.mean(axis=0))
        remaining_bounds = np.maximum.accumulate(bounds[:, scan_order[::-1]], axis=1)[
            :, ::-1
        ]
        exact_dtype = (
            np.float64
            if max(_squared_norms(queries).max(), self._annuli.square.max())
            < _EXACT_IN_DOUBLES
            else np.int64
        )
        queries = queries.astype(exact_dtype)
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        for step, annulus in enumerate(scan_order):
            thresholds = np.maximum(min_scores, scores[:, -1])
            if (remaining_bounds[:, step] < thresholds).all():
                break
            active = np.flatnonzero(bounds[:, annulus] >= thresholds)
            members = self._members[annulus]
            candidate_scores = (
                queries[active] @ self._vectors[members].astype(exact_dtype).T
            ).astype(np.int64)
            candidate_scores[query_ids[active, None] == self._ids[members]] = _NO_SCORE
            self.n_scored += candidate_scores.size
            new_scores, new_ids = _top_k_per_row(
                candidate_scores, self._ids[members], k
            )
            all_scores = np.hstack([scores[active], new_scores])
            all_ids = np.hstack([ids[active], new_ids])
            top = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[active], ids[active] = np.take_along_axis(
                all_scores, top, 1
            ), np.take_along_axis(all_ids, top, 1)
        is_match = (scores > _NO_SCORE) & (scores >= min_scores[:, None])
        return np.nonzero(is_match)[0], ids[is_match], scores[is_match]


@dataclass(frozen=True)
class PivotIndex:
    """The materialized `rows`, the `pivots`, and a directory mapping `sections` to their per-pivot `annuli`."""

    rows: DataFrame
    pivots: np.ndarray
    shards_per_section: int
    sections: np.ndarray
    annuli: Annuli

    def shards_of(self, section: Column) -> Column:
        """Return the shard ids in a section. The last section may include ids beyond the last shard."""
        first_shard = section * self.shards_per_section
        return sequence(first_shard, first_shard + (self.shards_per_section - 1))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = (
        np.unique(sample[:n_pivots], axis=0).astype(np.float64)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_KMEANS_STEPS):
        assignments = _pivot_distances(sample, pivots).argmin(axis=1)
        for pivot_id in np.unique(assignments):
            pivots[pivot_id] = sample[assignments == pivot_id].mean(axis=0)
    return pivots


def build_index(
    vectors: DataFrame,
    n_pivots: int = 64,
    sample_size: int = 8192,
    shard_values: int = 2_000_000,
    max_sections: int = 2048,
) -> PivotIndex:
    """Index `vectors` (`vec_id`, integer `vector`) into shards of about `shard_values` components each.

    The pivots are k-means centroids of at most `sample_size` vectors and affect only performance. Shards are
    range-partitioned by (pivot, distance, id), so skewed pivots and heavily duplicated vectors are split like any
    other key range. The directory is sent to every task and has fewer than `max_sections + n_pivots` entries
    regardless of the shard count. Its size also affects only performance.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows a long.
    Shorter vectors are zero-padded, duplicate rows are indexed separately, and other columns are ignored.
    """
    spark = vectors.sparkSession
    with short_lived_tables(spark, "vectors") as store:
        valid_vectors = store(_select_valid_vectors(vectors, "vec_id"))
        n_rows, dim = valid_vectors.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        sampled_vectors = valid_vectors.where(
            pmod(xxhash64("vec_id"), lit(max(n_rows, 1))) < sample_size
        ).limit(sample_size)
        sample = pa.array(
            [row.vector for row in sampled_vectors.collect()], pa.list_(pa.int64())
        )
        pivots = _fit_pivots(_to_padded_matrix(sample, dim), n_pivots)

        @arrow_udf("pivot int, distance double")
        def pivot_key(batch: pa.Array) -> pa.Array:
            distances = _pivot_distances(_to_padded_matrix(batch, dim), pivots)
            key = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
            return pa.StructArray.from_arrays(key, ["pivot", "distance"])

        keyed = valid_vectors.withColumn("key", pivot_key("vector")).select(
            "key.*", *valid_vectors.columns
        )
        n_shards = max(
            ceil(n_rows * dim / shard_values), spark.sparkContext.defaultParallelism
        )
        partitioned = keyed.repartitionByRange(n_shards, "pivot", "distance", "vec_id")
        index_rows = materialize(
            partitioned.withColumn("shard", spark_partition_id()), "pivot-index"
        )
    shards_per_section = ceil(n_shards / max_sections)
    by_section = index_rows.groupBy(floor(col("shard") / shards_per_section), "pivot")
    section_stats = by_section.agg(
        F.min("distance"), F.max("distance"), F.max("square")
    )
    section_ids, pivot_ids, *annulus_stats = (
        np.array(sorted(section_stats.collect())).reshape(-1, 5).T
    )
    annuli = Annuli(pivot_ids.astype(np.intp), *annulus_stats)
    return PivotIndex(
        index_rows, pivots, shards_per_section, section_ids.astype(np.int32), annuli
    )


def _route_to_sections(
    index: PivotIndex, select_annuli: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Column:
    """Return the sections to probe per query. `select_annuli` maps vectors and minimum scores to a directory mask."""
    dim, (section_ids, section_starts) = index.pivots.shape[1], np.unique(
        index.sections, return_index=True
    )
    batch_size = max(_MAX_BOUNDS_PER_BATCH // len(index.sections), 1)

    @arrow_udf("array<int>")
    def route_queries(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        section_lists = []
        for start in range(0, len(vectors), batch_size):
            annulus_mask = select_annuli(
                _to_padded_matrix(vectors.slice(start, batch_size), dim),
                min_scores.slice(start, batch_size).to_numpy(),
            )
            section_mask = np.logical_or.reduceat(annulus_mask, section_starts, axis=1)
            section_lists.append(
                RaggedArray(
                    section_ids[np.nonzero(section_mask)[1]],
                    lengths_to_offsets(section_mask.sum(axis=1)),
                ).to_lists()
            )
        return pa.concat_arrays(section_lists)

    return route_queries("vector", "floor")


def _home_shard(index: PivotIndex) -> Column:
    """Return the first shard of the section that would contain each query's key."""
    pivots, annuli = index.pivots, index.annuli

    def select_home_annulus(vectors: np.ndarray, _: np.ndarray) -> np.ndarray:
        distances = _pivot_distances(vectors, pivots)
        center_distances = distances[:, annuli.pivot]
        gaps = np.where(
            center_distances == center_distances.min(axis=1, keepdims=True),
            annuli.gaps(distances),
            np.inf,
        )
        return np.arange(gaps.shape[1]) == gaps.argmin(axis=1, keepdims=True)

    return _route_to_sections(index, select_home_annulus)[0] * index.shards_per_section


def _candidate_sections(index: PivotIndex) -> Column:
    """Return the sections whose upper bound meets each query's minimum score."""
    pivots, annuli = index.pivots, index.annuli
    return _route_to_sections(
        index,
        lambda vectors, min_scores: annuli.bounds(vectors, pivots)
        >= min_scores[:, None],
    )


def _search_shards(
    index: PivotIndex, probes: DataFrame, k: int, block_values: int
) -> DataFrame:
    """Return each query's top k matches in every `shard` it probes. A shard is replicated once per query block."""
    pivots = index.pivots
    block_counts = probes.groupBy("shard").agg(
        F.ceil(count("*") * pivots.shape[1] / block_values).alias("blocks")
    )
    block_counts = materialize_lookup(block_counts, "query-blocks")

    def search_block(queries: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not len(shard_rows):
            return _RESULT_SCHEMA.empty_table()
        shard = Shard(shard_rows, pivots)
        vectors = _to_padded_matrix(queries["vector"], pivots.shape[1])
        results = [_RESULT_SCHEMA.empty_table()]
        query_ids = queries["query_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        # Batch queries by nearest pivot, since they have a similar optimal scan order over the annuli.
        query_order = np.argsort(_pivot_distances(vectors, pivots).argmin(axis=1))
        for batch in (
            query_order[i : i + _QUERY_BATCH_SIZE]
            for i in range(0, len(query_order), _QUERY_BATCH_SIZE)
        ):
            row_indices, ids, scores = shard.search(
                vectors[batch], query_ids[batch], min_scores[batch], k
            )
            query_columns = {
                name: queries[name].take(batch[row_indices])
                for name in ("query", "query_id")
            }
            results.append(pa.table({**query_columns, "vec_id": ids, "score": scores}))
        return pa.concat_tables(results)

    salted_queries = probes.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("query"), "blocks")
    )
    replicated_shards = index.rows.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    cogrouped = (
        salted_queries.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(replicated_shards.drop("blocks").groupBy("shard", "block"))
    )
    return cogrouped.applyInArrow(search_block, from_arrow_schema(_RESULT_SCHEMA))


def top_k(
    index: PivotIndex, queries: DataFrame, k: int, block_values: int = 2_000_000
) -> DataFrame:
    """Find the top k indexed vectors by inner product for each row of `queries` (`query_id`, integer `vector`).

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, with fewer than k rows per query if there are too few
    vectors. Ties go to the smaller id, and vectors with the query's own id are excluded. Queries are filtered and
    padded as in `build_index`, and duplicates are answered separately. Each task holds one shard and about
    `block_values` query components.
    """
    spark = queries.sparkSession
    if k < 1:
        raise ValueError("k must be at least 1")
    if not len(index.sections):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    no_min_score = lit(_NO_SCORE)
    with short_lived_tables(spark, "search") as store:
        queries = (
            _select_valid_vectors(queries, "query_id")
            .drop("square")
            .withColumn("query", monotonically_increasing_id())
        )
        queries = store(
            queries.withColumn("floor", no_min_score).withColumn(
                "shard", _home_shard(index)
            )
        )
        home_matches = store(_search_shards(index, queries, k, block_values))
        min_scores = home_matches.groupBy("query").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded_queries = (
            queries.drop("floor")
            .join(min_scores, "query", "left")
            .withColumn("floor", coalesce("floor", no_min_score))
        )
        routed = store(
            bounded_queries.withColumn("sections", _candidate_sections(index))
        )
        other_shards = array_remove(index.shards_of(col("section")), col("shard"))
        probes = routed.withColumn("section", explode("sections")).withColumn(
            "shard", explode(other_shards)
        )
        other_matches = _search_shards(
            index, probes.drop("sections", "section"), k, block_values
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        ranked = home_matches.union(other_matches).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return materialize(ranked.where(col("rank") <= k), "top-k")
