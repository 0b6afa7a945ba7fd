"""Truncated SVD of a sparse matrix that is large in both dimensions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from tallywick.operators.matrix.cells import transpose
from tallywick.operators.matrix.linear_map import LinearMap
from tallywick.operators.matrix.solvers import NotConvergedError
from tallywick.operators.matrix.tall import map_rows, random_block, triangular_factor
from tallywick.sources.scratch import snapshot

# Extra search directions beyond the requested rank speed up convergence when singular values are clustered.
OVERSAMPLING = 9

# Directions with a magnitude below this fraction of the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-12


class _RitzEstimate:
    """The Rayleigh-Ritz step: the small, dense part of one iteration.

    The distributed state has three groups of columns: the Ritz vectors for ``ritz_values``, the latest search
    directions, and the images of those directions under the Gram matrix. The first two groups form the *basis*.
    Given the state's R factor, this class computes the linear combinations of columns for the next iteration.
    """

    def __init__(self, r_factor: np.ndarray, ritz_values: np.ndarray, n_basis: int):
        self._n_known = len(ritz_values)
        self._basis = r_factor[:n_basis, :n_basis]
        self._outside = r_factor[n_basis:, n_basis:]
        self._inside = np.linalg.solve(self._basis, r_factor[:n_basis, n_basis:])
        projected_gram = np.diag(
            np.r_[ritz_values, np.zeros(n_basis - len(ritz_values))]
        )
        if n_basis:
            projected_gram[:, len(ritz_values) :] = self._inside
        values, vectors = np.linalg.eigh(projected_gram, UPLO="U")
        self.eigenvalues = values[values > 0][::-1]
        self._vectors = vectors[:, values > 0][:, ::-1]

    def is_accurate(self, k: int, tolerance: float) -> bool:
        """Return whether the top ``k`` Ritz pairs all have a relative residual within ``tolerance``."""
        if not len(self.eigenvalues):
            return False
        residuals = np.linalg.norm(
            self._outside @ self._vectors[self._n_known :, :k], axis=0
        )
        return bool(np.all(residuals <= tolerance * self.eigenvalues[:k]))

    def best(self, k: int) -> np.ndarray:
        """Return the coefficients of the top ``k`` Ritz vectors, re-orthonormalized to correct rounding error."""
        coefficients = np.linalg.solve(
            self._basis, np.linalg.qr(self._basis @ self._vectors[:, :k]).Q
        )
        return np.vstack(
            [coefficients, np.zeros((len(self._outside), coefficients.shape[1]))]
        )

    def new_directions(self) -> np.ndarray:
        """Return the coefficients of orthonormal directions spanning the images' component orthogonal to the basis."""
        _, singular_values, directions = np.linalg.svd(self._outside)
        is_significant = singular_values > _NOISE_THRESHOLD * self.eigenvalues.max(
            initial=singular_values[0]
        )
        coefficients = directions[is_significant].T / singular_values[is_significant]
        return np.vstack([-self._inside @ coefficients, coefficients])


def _combine_columns(block: DataFrame, coefficients: np.ndarray) -> DataFrame:
    return map_rows(block, lambda rows: rows @ coefficients)


def _build_components(
    singular_vectors: DataFrame, eigenvalues: np.ndarray
) -> DataFrame:
    loadings = singular_vectors.select(
        col("i").alias("j"), posexplode("x").alias("place", "loading")
    )
    sigma = get(lit(np.sqrt(eigenvalues).tolist()).cast("array<double>"), "place")
    return loadings.select(
        expr("place + 1 AS component"), "j", "loading", sigma.alias("sigma")
    )


def truncated_svd(
    cells: DataFrame,
    rank: int = 3,
    tolerance: float = 0.01,
    max_iterations: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return ``(component, j, loading, sigma)`` for the top ``rank`` components, or all of them if there are fewer.

    Uses the block Lanczos method with thick restarts (Wu and Simon, 2000) on the Gram matrix, which is never
    materialized. All vectors stay distributed; only an R factor of a few dozen columns is collected to the driver.
    Stops once each component's residual is at most ``tolerance`` times its ``sigma`` squared.
    """
    width = rank + OVERSAMPLING
    with snapshot(cells) as stored, LinearMap(stored.rows) as matrix, LinearMap(
        transpose(stored.rows)
    ) as matrix_t:
        # Start with an empty basis, using random linear combinations of the matrix rows as the images.
        state = snapshot(
            matrix_t.times_block(random_block(stored.rows, width, seed), width)
        )
        eigvals, n_basis, n_images = np.zeros(0), 0, width
        for _ in range(max_iterations):
            ritz = _RitzEstimate(
                triangular_factor(state.rows, state.n_rows, n_basis + n_images),
                eigvals,
                n_basis,
            )
            coeffs = ritz.new_directions()
            if not coeffs.size or ritz.is_accurate(rank, tolerance):
                return _build_components(
                    _combine_columns(state.rows, ritz.best(rank)),
                    ritz.eigenvalues[:rank],
                )

            eigvals, n_images = ritz.eigenvalues[:width], coeffs.shape[1]
            n_basis = len(eigvals) + n_images
            basis = _combine_columns(state.rows, np.hstack([ritz.best(width), coeffs]))
            images = matrix_t.times_block(
                matrix.times_block(_combine_columns(state.rows, coeffs), n_images),
                n_images,
            )
            state = state.advance(
                basis.join(images.toDF("i", "image"), "i").selectExpr(
                    "i", "concat(x, image) AS x"
                )
            )
    raise NotConvergedError(
        f"the singular values have not settled after {max_iterations} iterations"
    )
