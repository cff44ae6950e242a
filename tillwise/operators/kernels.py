"""Dense NumPy kernels that run on Arrow batches inside Spark tasks.

The module is pickled by value, so executors need NumPy but not this package. Distances are computed from
differences rather than the faster dot-product identity, so identical rows get exactly the same results.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distance matrices are computed in blocks of about this many elements, so each block fits in the CPU cache.
_BLOCK_CELLS = 2**16


def as_matrix(vectors: pa.Array, n_features: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)


def find_nearest_centre(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and its squared distance. Ties go to the lowest index."""
    nearest = np.empty(len(points), dtype=np.int64)
    min_distances = np.empty(len(points))
    for block in _block_slices(len(points), centres.size):
        differences = points[block, None, :] - centres
        distances = np.einsum("pcd,pcd->pc", differences, differences)
        nearest[block], min_distances[block] = distances.argmin(axis=1), distances.min(
            axis=1
        )
    return nearest, min_distances


def sum_distances_by_cluster(
    points: np.ndarray, reference_points: np.ndarray, membership: np.ndarray
) -> np.ndarray:
    """Sum each point's Euclidean distances to ``reference_points`` by cluster, given their one-hot ``membership``."""
    reference_columns = np.ascontiguousarray(reference_points.T)
    sums = np.empty((len(points), membership.shape[1]))
    for block in _block_slices(len(points), len(reference_points)):
        squared_distances = np.zeros((len(points[block]), len(reference_points)))
        for point_column, reference_column in zip(points[block].T, reference_columns):
            difference = point_column[:, None] - reference_column
            squared_distances += np.square(difference, out=difference)
        sums[block] = np.sqrt(squared_distances, out=squared_distances) @ membership
    return sums


def compute_mixture_posterior(
    points: np.ndarray,
    log_coefficients: np.ndarray,
    means: np.ndarray,
    whiteners: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's posterior probability per Gaussian component and its log density under the mixture."""
    log_joint = np.empty((len(points), len(log_coefficients)))
    for component, (log_coefficient, mean, whitener) in enumerate(
        zip(log_coefficients, means, whiteners)
    ):
        whitened = np.einsum("pd,ed->pe", points - mean, whitener)
        log_joint[:, component] = log_coefficient - 0.5 * np.einsum(
            "pe,pe->p", whitened, whitened
        )
    max_log_joint = log_joint.max(axis=1, keepdims=True)
    scaled_joint = np.exp(log_joint - max_log_joint)
    normalizer = scaled_joint.sum(axis=1, keepdims=True)
    return scaled_joint / normalizer, (max_log_joint + np.log(normalizer)).ravel()


def sum_weighted_outer_products(
    points: np.ndarray, weights: np.ndarray, origin: np.ndarray
) -> np.ndarray:
    """Sum the weighted outer products of (1, point - origin), giving total weight and first and second moments."""
    centred = np.column_stack([np.ones(len(points)), points - origin])
    return (centred.T * weights) @ centred


def _block_slices(n_rows: int, cells_per_row: int) -> list[slice]:
    block_size = max(_BLOCK_CELLS // max(cells_per_row, 1), 1)
    return [slice(start, start + block_size) for start in range(0, n_rows, block_size)]
