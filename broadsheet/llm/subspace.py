"""Matrix-free solver for the largest eigenvalues, where each matrix product costs one pass over a table.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky 2006). A block with more vectors than
requested is multiplied by a polynomial of the matrix that is small on the unwanted part of the spectrum and grows
quickly above it. QR reorthonormalizes the block, and Rayleigh-Ritz extracts the best approximate eigenvectors in its span.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

TOLERANCE = 1e-13

_BLOCK_SIZE_FACTOR = 3
_MAX_DEGREE = 10
# Maximum amplification of one direction relative to another by the filter. Beyond this, QR cannot separate them.
_MAX_GROWTH = 1e12
_CYCLES_PER_WIDTH = 10
_LANCZOS_STEPS = 24


def leading_eigenpairs(
    multiply: MatrixProduct,
    dimensions: int,
    k: int,
    min_eigenvalue: float = 0,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues above ``min_eigenvalue``, descending, and their unit eigenvectors as columns.

    ``multiply`` applies a symmetric positive semidefinite matrix to a block of columns. An eigenpair has converged once
    its residual is at most ``tolerance`` times the geometric mean of its eigenvalue and the largest one, which is the scale
    of the rounding error in a product. It is then locked (projected out of all later products) so that it cannot dominate
    smaller eigenpairs.

    An eigenvalue cluster wider than the block slows convergence, so the block size is doubled if convergence takes too
    long. Raises ``ArithmeticError`` if even a block that spans the whole space does not meet the tolerance.
    """
    rng = np.random.default_rng(seed)
    matrix = _DeflatedMatrix(multiply, rng.normal(size=(dimensions, 1)))
    eigenvalues, block = np.empty(0), rng.normal(
        size=(dimensions, _BLOCK_SIZE_FACTOR * k)
    )
    for cycle in count(1):
        ritz, block, product = _rayleigh_ritz(
            basis := _orthonormalize(block, matrix.locked), matrix(basis)
        )
        if ritz[0] <= min_eigenvalue:
            break
        max_residuals = (
            tolerance
            * math.sqrt(eigenvalues.max(initial=ritz[0]))
            * np.sqrt(np.maximum(ritz, ritz[0] * 1e-30))
        )
        residual_ratios = np.linalg.norm(product - block * ritz, axis=0) / max_residuals
        n_converged = np.cumprod((residual_ratios <= 1) & (ritz > min_eigenvalue)).sum()
        eigenvalues = np.append(eigenvalues, ritz[:n_converged])
        matrix.lock(block[:, :n_converged])
        if len(eigenvalues) >= min(k, dimensions):
            break
        ritz, residual_ratios, block, product = (
            array[..., n_converged:]
            for array in (ritz, residual_ratios, block, product)
        )
        block = _apply_chebyshev_filter(
            matrix,
            block,
            matrix.without_locked(product),
            ritz,
            residual_ratios[: k - len(eigenvalues)],
        )
        if cycle % _CYCLES_PER_WIDTH == 0:
            if len(eigenvalues) + block.shape[1] == dimensions and not n_converged:
                raise ArithmeticError(
                    f"rounding keeps the residuals above the tolerance of {tolerance}"
                )
            block = np.hstack([block, rng.normal(size=block.shape)])
    order = np.argsort(-eigenvalues, kind="stable")[:k]
    return eigenvalues[order], matrix.locked[:, order]


class _DeflatedMatrix:
    """The matrix with its locked eigenvectors projected out.

    The filter also needs a lower bound on the spectrum. To estimate it without additional passes over the data, the
    first products include one extra column on which they run the Lanczos process.
    """

    def __init__(self, multiply: MatrixProduct, start: np.ndarray):
        self.locked = start[:, :0]
        self._multiply = multiply
        self._next = start
        self._krylov = self._images = start[:, :0]

    def __call__(self, block: np.ndarray) -> np.ndarray:
        block = self.without_locked(block)
        if self._krylov.shape[1] == min(len(block), _LANCZOS_STEPS):
            return self.without_locked(self._multiply(block))
        lanczos_vector = _orthonormalize(self._next, self._krylov)
        product, self._next = np.hsplit(
            self._multiply(np.hstack([block, lanczos_vector])), [-1]
        )
        self._krylov, self._images = np.hstack(
            [self._krylov, lanczos_vector]
        ), np.hstack([self._images, self._next])
        return self.without_locked(product)

    def lock(self, vectors: np.ndarray) -> None:
        self.locked = np.hstack([self.locked, vectors])

    def without_locked(self, block: np.ndarray) -> np.ndarray:
        return block - self.locked @ (self.locked.T @ block)

    def lowest(self) -> float:
        """Estimate a lower bound on the smallest eigenvalue. The estimate only affects convergence speed."""
        ritz, vectors, products = _rayleigh_ritz(self._krylov, self._images)
        return max(
            ritz[-1] - np.linalg.norm(products[:, -1] - ritz[-1] * vectors[:, -1]), 0
        )


def _apply_chebyshev_filter(
    matrix: _DeflatedMatrix,
    block: np.ndarray,
    product: np.ndarray,
    ritz: np.ndarray,
    residual_ratios: np.ndarray,
) -> np.ndarray:
    """Apply the Chebyshev polynomial that is bounded by 1 between the spectrum's lower bound and the smallest Ritz value.

    The degree is chosen to reduce the ``residual_ratios`` (residual / allowed residual) of the requested eigenpairs to 1,
    subject to the growth and degree limits. ``product`` is the first matrix product of the recurrence, and each additional
    degree costs one more.
    """
    upper = max(ritz[-1], ritz[0] / _MAX_GROWTH)
    lower = lowest if (lowest := matrix.lowest()) < upper else 0
    center = (upper + lower) / 2
    radius = (upper - lower) / 2
    growth_rates = np.arccosh(
        np.maximum(
            abs(np.append(ritz[: len(residual_ratios)], 0) - center) / radius, 1 + 1e-9
        )
    )
    required_degree = np.ceil(
        np.log(2 * np.maximum(residual_ratios, 1)) / growth_rates[:-1]
    ).max()
    degree = int(
        min(required_degree, math.log(_MAX_GROWTH) / growth_rates.max(), _MAX_DEGREE)
    )

    previous = block
    current = (product - center * block) / radius
    for _ in range(1, degree):
        previous, current = (
            current,
            2 * (matrix(current) - center * current) / radius - previous,
        )
    return current


def _orthonormalize(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize the columns of ``block`` against each other and the orthonormal columns of ``basis``."""
    return np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]


def _rayleigh_ritz(
    basis: np.ndarray, product: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values of an orthonormal basis in descending order, the Ritz vectors and their matrix products."""
    projected = basis.T @ product
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], product @ rotation[:, ::-1]
