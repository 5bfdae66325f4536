"""Array helpers for encoding and ranking rows within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values (ascending, nulls first) and each row's index into them."""
    values = pc.unique(column).sort(null_placement="at_start")
    return values, pc.index_in(column, values).to_numpy()


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal ``keys`` begins. They must not be negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's top ``k`` scores. Ties go to the earlier row."""
    order = np.lexsort((-scores, groups))
    starts = find_run_starts(groups[order])
    ranks = np.arange(1, len(order) + 1) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)
