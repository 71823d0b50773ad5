"""PCA whitening of embeddings without materializing their covariance matrix.

The eigensolver needs only products ``X'(XB)/n`` of the centred vectors ``X`` with thin blocks
``B``. Each takes one scan with no row shuffle, and no task holds more than one batch and one block.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.llm.davidson import compute_top_eigenpairs
from lakeveil.llm.matrices import RowMatrix, as_matrix
from lakeveil.llm.words import as_lists
from lakeveil.storage import Storage


@dataclass(frozen=True)
class Whitening:
    """A PCA model fitted to ``count`` vectors: ``components`` as columns, and their ``variances``.

    The mean is stored as one input vector, ``origin``, and the sum of all ``offsets`` from it. This
    avoids losing precision when centring vectors that lie far from zero.
    """

    count: int
    origin: np.ndarray
    offsets: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column, keeping only rows with a valid vector of the fitted dimension.

        Other columns pass through unchanged; an existing ``whitened`` column is replaced.
        """
        centre = np.stack([self.origin, self.offsets / max(self.count, 1)])
        projection = self.components / np.sqrt(self.variances)
        broadcast = df.sparkSession.sparkContext.broadcast((centre, projection))

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            centre, projection = broadcast.value
            coordinates = _centre_block(as_matrix(vectors), centre) @ projection
            return as_lists(
                coordinates.ravel(), np.arange(len(vectors) + 1) * projection.shape[1]
            )

        vector = column(vector_col)
        valid_df = df.filter(
            is_valid_vector(vector) & (F.size(vector) == len(self.origin))
        )
        # Nondeterministic so that predicate pushdown can't run the UDF before the filter above.
        whitened = project.asNondeterministic()(vector.cast("array<double>"))
        return valid_df.withColumn("whitened", whitened)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model at full precision to a new NumPy ``npz`` file."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        Storage(spark, path).write_bytes(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model to project new vectors, such as queries, into the same space."""
        with np.load(io.BytesIO(Storage(spark, path).read_bytes(path))) as archive:
            return cls(
                **{
                    name: array if array.ndim else array.item()
                    for name, array in archive.items()
                }
            )


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, infinite or NaN elements."""
    has_no_null = F.size(F.array_compact(vector)) == F.size(vector)
    # Spark sorts NaN above infinity.
    is_finite = (F.array_min(vector) > -np.inf) & (F.array_max(vector) < np.inf)
    return F.coalesce(is_finite & has_no_null, F.lit(False))


def fit_whitening(
    df: DataFrame, n_components: int, vector_col: str = "embedding"
) -> Whitening:
    """Compute the top principal components of all valid vectors in a materialized table.

    Duplicate vectors are all counted. Only vectors of the most common dimension are used, with ties
    going to the largest. Zero-variance directions can't be whitened, so rank-deficient data yields
    fewer than ``n_components``, and an empty table or identical vectors yield none. Components with
    equal variance form an arbitrary orthonormal basis of their eigenspace. Signs are chosen so that
    each component's largest-magnitude element is positive.
    """
    if n_components < 1:
        raise ValueError("Ask for at least one component.")
    vectors_df = df.filter(is_valid_vector(column(vector_col))).select(
        column(vector_col).cast("array<double>").alias("vector")
    )
    dim_counts_df = vectors_df.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("vectors")
    )
    most_common = dim_counts_df.orderBy(F.desc("vectors"), F.desc("size")).first()
    if most_common is None:
        return Whitening(
            0, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), 0.0
        )

    train_df = vectors_df.filter(F.size("vector") == most_common.size)
    count = most_common.vectors
    origin = np.array(train_df.first().vector)
    matrix = RowMatrix(train_df)
    offsets = matrix.sum(lambda block, origin: (block - origin).sum(axis=0), origin)
    centre = np.stack([origin, offsets / count])
    sum_squares = matrix.sum(
        lambda block, centre: (_centre_block(block, centre) ** 2).sum(axis=0), centre
    )

    def multiply_by_covariance(directions: np.ndarray) -> np.ndarray:
        return (
            matrix.sum(_centred_gram_product, np.vstack([centre, directions.T])) / count
        )

    eigenpairs = compute_top_eigenpairs(
        multiply_by_covariance, most_common.size, n_components
    )
    has_variance = eigenpairs.values > eigenpairs.tolerance
    directions = eigenpairs.vectors[:, has_variance]
    signs = np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(has_variance.sum())]
    )
    return Whitening(
        count,
        origin,
        offsets,
        directions * signs,
        eigenpairs.values[has_variance],
        sum_squares.sum() / count,
    )


def identity_error(df: DataFrame) -> float:
    """Return the max absolute deviation of the ``whitened`` covariance from identity; 0 if empty."""
    moments = RowMatrix(df.select("whitened")).sum(_compute_moments, np.empty(0))
    if moments is None:
        return 0.0
    means = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(len(means))).max(initial=0.0))


def _centre_block(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return block - centre[0] - centre[1]


def _centred_gram_product(
    block: np.ndarray, centre_and_directions: np.ndarray
) -> np.ndarray:
    centred = _centre_block(block, centre_and_directions)
    return centred.T @ (centred @ centre_and_directions[2:].T)


def _compute_moments(block: np.ndarray, _: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(block)), block])
    return augmented.T @ augmented
