"""Partition vectors into k-means cells so a search only needs to probe a subset of them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, size, xxhash64

from payeelink.cluster import checkpoint_with_metrics, checkpoint_with_count
from payeelink.columns import FEATURES
from payeelink.search.scorers import (
    CosineScorer,
    Pairs,
    top_k_pairs,
    concat_pairs,
    raise_floors_in_place,
    compute_top_k_floors,
    to_unit_matrix,
)
from payeelink.search.tiles import BLOCKS

# Centroids are serialized with every task, so requesting more values than this raises an error.
MAX_CENTER_VALUES = 2**24

_COARSE_ITERATIONS = 2
_SEED = 7
_DISTANCE_BATCH_SIZE = 2**20
_PAIR_BATCH_SIZE = 512


@dataclass(frozen=True)
class Cells:
    """Centroids of unit vectors. A cell's id is its row index in ``centers``."""

    centers: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, num_cells: int, steps: int) -> Cells:
        """Fit up to ``num_cells`` cells to valid ``features`` with k-means.

        Duplicate vectors are collapsed into one weighted point, so they can't seed several cells.
        """
        if num_cells < 2:
            raise ValueError(
                f"it takes at least two cells to divide vectors, not {num_cells}"
            )
        points, distinct_count = checkpoint_with_count(
            _with_unit_vectors(vectors).groupBy("unit").count()
        )
        if distinct_count < 2:
            return cls(np.array([point.unit.toArray() for point in points.collect()]))
        _check_size(num_cells, len(points.first().unit))
        kmeans = KMeans(
            featuresCol="unit",
            weightCol="count",
            k=num_cells,
            maxIter=steps,
            seed=_SEED,
        )
        return cls(np.array(kmeans.fit(points).clusterCenters()))

    @classmethod
    def rough(cls, vectors: DataFrame, num_cells: int) -> Cells:
        """Fit up to ``num_cells`` cells with a few k-means iterations on all distinct ``features``.

        A coarse fit is sufficient when the cells are only used to guide a search.
        """
        points, metrics = checkpoint_with_metrics(
            vectors.select(FEATURES).distinct(),
            dimensions=F.max(size(FEATURES)),
            rows=count("*"),
        )
        _check_size(num_cells, metrics["dimensions"] or 0)
        # Every partition sends its lowest hashes to one task, so filter out unlikely seeds first.
        feature_hash = xxhash64(FEATURES)
        seed_candidates = points.filter(
            feature_hash / 2.0**64 + 0.5
            <= (2 * num_cells + 100) / max(metrics["rows"], 1)
        )
        seeds = (
            seed_candidates.orderBy(feature_hash).limit(num_cells).toArrow()[FEATURES]
        )
        if not len(seeds):
            return cls(np.zeros((0, 0)))
        cells = cls(to_unit_matrix(seeds.combine_chunks()))
        for _ in range(_COARSE_ITERATIONS):
            centroids = cls.around(
                points.withColumn("cell", cells.nearest(FEATURES, 1)[0])
            ).centers
            cells = cls(centroids[centroids.any(axis=1)])
        return cells

    @classmethod
    def around(cls, assignments: DataFrame) -> Cells:
        """Compute centroids as the mean of the L2-normalized ``features`` in each ``cell``."""
        mean = Summarizer.mean(col("unit"))
        return cls.from_frame(
            _with_unit_vectors(assignments).groupBy("cell").agg(mean.alias("center"))
        )

    @classmethod
    def from_frame(cls, centers: DataFrame) -> Cells:
        """Build cells from a DataFrame with ``cell`` and ``center`` columns."""
        centers_by_cell = dict(centers.select("cell", "center").collect())
        matrix = np.zeros(
            (
                max(centers_by_cell, default=-1) + 1,
                max(map(len, centers_by_cell.values()), default=0),
            )
        )
        for cell, center in centers_by_cell.items():
            matrix[cell] = list(center)
        return cls(matrix)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with ``cell`` and ``center`` columns."""
        cell_ids = pa.array(range(len(self.centers)), pa.int32())
        centers = pa.array(list(self.centers), pa.list_(pa.float64()))
        return spark.createDataFrame(
            pa.table({"cell": cell_ids, "center": centers})
        ).coalesce(1)

    def _chosen(
        self,
        vectors: pa.Array,
        build_mask: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.Array:
        """Return the cells selected for each vector by ``build_mask(row_indices, distances)``."""
        valid_rows = np.flatnonzero(vectors.is_valid())
        squared_norm_sums = 1 + (self.centers**2).sum(axis=-1)
        counts = np.zeros(len(vectors), np.int64)
        cell_ids = [np.empty(0, np.int32)]
        batch_size = math.ceil(_DISTANCE_BATCH_SIZE / max(len(self.centers), 1))
        for start in range(0, len(valid_rows) if len(self.centers) else 0, batch_size):
            rows = valid_rows[start : start + batch_size]
            squared_distances = (
                squared_norm_sums
                - 2 * to_unit_matrix(vectors.take(rows)) @ self.centers.T
            )
            mask = build_mask(rows, np.sqrt(squared_distances.clip(0)))
            counts[rows] = mask.sum(axis=1)
            cell_ids.append(np.nonzero(mask)[1].astype(np.int32))
        return pa.ListArray.from_arrays(
            np.append(0, counts.cumsum()), np.concatenate(cell_ids)
        )

    def nearest_in_batch(self, vectors: pa.Array, num_cells: int) -> pa.Array:
        """Compute ``nearest`` for an Arrow array of vectors within a task."""
        num_cells = min(num_cells, len(self.centers))

        def build_nearest_mask(_: np.ndarray, distances: np.ndarray) -> np.ndarray:
            mask = np.zeros(distances.shape, bool)
            np.put_along_axis(
                mask, np.argpartition(distances, num_cells - 1)[:, :num_cells], True, 1
            )
            return mask

        return self._chosen(vectors, build_nearest_mask)

    def nearest(self, vector: Column | str, num_cells: int) -> Column:
        """Return a vector's ``num_cells`` nearest cells, unordered; empty for a null vector."""

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            return self.nearest_in_batch(vectors, num_cells)

        return find_nearest_cells(vector)

    def distance(self, vector: Column | str, cell: Column | str) -> Column:
        """L2-normalize a valid vector and return its Euclidean distance to a cell's centroid."""

        @arrow_udf("double")
        def compute_distances(vectors: pa.Array, cell_ids: pa.Array) -> pa.Array:
            residuals = to_unit_matrix(vectors) - self.centers[cell_ids.to_numpy()]
            return pa.array(np.linalg.norm(residuals, axis=1))

        return compute_distances(vector, cell)


class CellAssignedVectors:
    """Task-local unit vectors, with ``rows`` mapping each cell to its vectors' row indices."""

    def __init__(self, vectors: pa.Array, cell_lists: pa.Array):
        self.units = to_unit_matrix(vectors) if len(vectors) else np.empty((0, 0))
        self.rough = self.units.astype(np.float32)
        self.rows = _rows_by_cell(cell_lists)


class CellRanker:
    """Task-local ranker that compares each query only with the entries in its nearest cells.

    Candidates are selected by float32 cosine similarity, then rescored at full precision.
    """

    def __init__(self, entries: pa.RecordBatch):
        self.entries = CellAssignedVectors(entries[FEATURES], entries[BLOCKS])

    def best(
        self, queries: CellAssignedVectors, thresholds: np.ndarray, k: int
    ) -> Pairs:
        """Return each query's top ``k`` pairs that meet its threshold, sorted by query and rank."""
        thresholds = thresholds.copy()
        decimals = CosineScorer.decimals
        results = []
        unranked_count = 0
        for query_idx, entry_idx in self._hopeful(queries, thresholds, k):
            paired_vectors = queries.units[query_idx], self.entries.units[entry_idx]
            cosine = np.einsum("ij,ij->i", *paired_vectors).clip(-1, 1)
            meets_threshold = cosine >= thresholds[query_idx]
            results.append(
                (
                    query_idx[meets_threshold],
                    entry_idx[meets_threshold],
                    cosine[meets_threshold],
                )
            )
            unranked_count += len(query_idx)
            if unranked_count > len(thresholds) * k:
                top_pairs = top_k_pairs(concat_pairs(results), k, decimals)
                raise_floors_in_place(
                    thresholds, top_pairs[0], top_pairs[2], k, decimals
                )
                results, unranked_count = [top_pairs], 0
        return top_k_pairs(concat_pairs(results), k, decimals)

    def _hopeful(
        self, queries: CellAssignedVectors, thresholds: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and entry indices of each cell's top-k candidates at current thresholds."""
        for cell in queries.rows.keys() & self.entries.rows.keys():
            query_rows, entry_rows = queries.rows[cell], self.entries.rows[cell]
            batch_size = math.ceil(_DISTANCE_BATCH_SIZE / len(entry_rows))
            for rows in (
                query_rows[start : start + batch_size]
                for start in range(0, len(query_rows), batch_size)
            ):
                cosines = queries.rough[rows] @ self.entries.rough[entry_rows].T
                candidates = np.flatnonzero(
                    cosines >= compute_top_k_floors(thresholds[rows], cosines, None)
                )
                if len(candidates) > len(rows) * k:
                    candidates = np.flatnonzero(
                        cosines >= compute_top_k_floors(thresholds[rows], cosines, k)
                    )
                for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
                    query_idx, entry_idx = np.divmod(
                        candidates[start : start + _PAIR_BATCH_SIZE], len(entry_rows)
                    )
                    yield rows[query_idx], entry_rows[entry_idx]


def _check_size(num_cells: int, dimensions: int) -> None:
    if num_cells * dimensions > MAX_CENTER_VALUES:
        raise ValueError(
            f"{num_cells} centers of {dimensions} values are too many for every task"
        )


def _rows_by_cell(cell_lists: pa.Array) -> dict[int, np.ndarray]:
    """Map each cell id to the row indices of the lists that contain it."""
    assignments = pa.table(
        {"cell": cell_lists.flatten(), "row": pc.list_parent_indices(cell_lists)}
    )
    groups = assignments.group_by("cell", use_threads=False).aggregate(
        [("row", "list")]
    )
    return dict(zip(groups["cell"].to_pylist(), groups["row_list"].to_numpy()))


def _with_unit_vectors(vectors: DataFrame) -> DataFrame:
    dense = vectors.withColumn(
        "dense", array_to_vector(col(FEATURES).cast("array<double>"))
    )
    return Normalizer(inputCol="dense", outputCol="unit").transform(dense)
