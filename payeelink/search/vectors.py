"""Exact and approximate nearest-neighbor search over embeddings by cosine similarity."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payeelink.cluster import checkpoint_with_count, spread
from payeelink.columns import EMBEDDING, FEATURES
from payeelink.functions.similarity import valid_vector_or_null
from payeelink.search.cells import CellRanker, Cells, CellAssignedVectors
from payeelink.search.index import Index, RankerFactory
from payeelink.search.scorers import CosineScorer
from payeelink.search.tiles import BLOCKS

# Number of cells each entry is assigned to in an approximate index.
_CELLS_PER_ENTRY = 4


def with_vector_features(df: DataFrame, dimensions: int) -> DataFrame:
    """Replace the ``embedding`` column with ``features``, which is null for invalid vectors."""
    return df.withColumn(
        FEATURES, valid_vector_or_null(col(EMBEDDING), dimensions)
    ).drop(EMBEDDING)


def search_embeddings(
    index: Index,
    queries_df: DataFrame,
    key: str,
    dimensions: int,
    min_score: float | None = None,
) -> DataFrame:
    """Replace each query's ``embedding`` with its search ``hits``. Invalid vectors get no hits."""
    features = valid_vector_or_null(col(FEATURES), dimensions)
    return index.search(
        queries_df.withColumnRenamed(EMBEDDING, FEATURES), key, features, min_score
    )


class VectorIndex(Index):
    """Exact (brute-force) cosine similarity index.

    Every query is compared with every entry, because in high dimensions per-cell bounds can't prune
    low-scoring hits. Runtime is O(queries * entries) and disk usage is O(queries + entries).
    """

    scorer = CosineScorer


class CellIndex(Index):
    """Approximate (IVF) index that compares a query only with entries in its nearest cells.

    Cosine scores are exact. The fraction of cells probed per query shrinks as the index grows.
    """

    scorer = CosineScorer

    def __init__(
        self,
        assigned_df: DataFrame,
        cells: Cells,
        k: int,
        min_score: float | None = None,
    ):
        super().__init__(assigned_df, k, min_score)
        self.cells = cells
        self.opened = math.ceil(len(cells.centers) ** 0.4)

    @staticmethod
    def learn(entries_df: DataFrame) -> Cells:
        """Fit cells to the entries, scaling the cell count with the square root of the row count."""
        valid_df, row_count = checkpoint_with_count(
            entries_df.select(FEATURES).dropna()
        )
        return Cells.rough(valid_df, 2 * math.isqrt(row_count))

    @staticmethod
    def file(entries_df: DataFrame, cells: Cells) -> DataFrame:
        """Assign each entry to its nearest cells, stored in the ``blocks`` column."""
        nearest_cells = cells.nearest(FEATURES, _CELLS_PER_ENTRY)
        return spread(entries_df, entries_df.columns[0]).withColumn(
            BLOCKS, nearest_cells
        )

    def _ranker(self) -> RankerFactory:
        return CellRanker

    def _prober(self) -> Callable[[pa.Array], CellAssignedVectors]:
        cells, num_probes = self.cells, self.opened
        return lambda vectors: CellAssignedVectors(
            vectors, cells.nearest_in_batch(vectors, num_probes)
        )
