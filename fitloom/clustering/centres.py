"""Assign rows to their nearest cluster centre."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, when

from fitloom.functions.arrays import (
    chunks,
    apply_matrix_udf,
    squared_distances,
    assemble_vector,
)
from fitloom.functions.cells import is_finite
from fitloom.functions.expressions import all_of, quote, sum_of
from fitloom.operators.joins import lookup_join
from fitloom.operators.validation import require_numeric
from fitloom.sources.tables import small_table
from fitloom.stages import Fitted

MAX_NATIVE_TERMS = 60
DISTANCES_PER_CHUNK = 2**20


def find_nearest_centres(
    x: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it."""
    row_chunks = chunks(len(x), DISTANCES_PER_CHUNK // len(centres))
    labels = np.concatenate(
        [squared_distances(x[chunk], centres).argmin(axis=1) for chunk in row_chunks]
    )
    offsets = x - centres[labels]
    return labels, np.einsum("ij,ij->i", offsets, offsets)


@dataclass(eq=False)
class NearestCentreModel(Fitted):
    """Adds ``cluster_id``, the index of the nearest centre. Ties are broken by the lowest index."""

    columns: list[str]
    centres: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        return small_table(
            spark,
            enumerate(self.centres.tolist()),
            "cluster_id INT, centre ARRAY<DOUBLE>",
        )

    def with_centre(self, clustered_df: DataFrame) -> DataFrame:
        """Add the coordinates of each row's cluster centre."""
        centres_df = self.table(clustered_df.sparkSession)
        return lookup_join(
            clustered_df,
            centres_df,
            ["cluster_id"],
            len(self.centres),
            self.centres.nbytes,
        )

    def _labels(self, x: np.ndarray) -> np.ndarray:
        return find_nearest_centres(x, self.centres)[0].astype(np.int32)

    def _native_labels(self) -> Column:
        features = [col(quote(name)).cast("double") for name in self.columns]
        sq_dists = (
            sum_of(F.pow(x - c, 2) for x, c in zip(features, centre))
            for centre in self.centres.tolist()
        )
        distances = array(*sq_dists)
        nearest_index = (array_position(distances, array_min(distances)) - 1).cast(
            "int"
        )
        return when(all_of(map(is_finite, features)), nearest_index)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, self.columns)
        if self.centres.size <= MAX_NATIVE_TERMS:
            return dataset.withColumn("cluster_id", self._native_labels())
        return dataset.withColumn(
            "cluster_id",
            apply_matrix_udf(
                self._labels, assemble_vector(dataset, self.columns), "int"
            ),
        )
