"""Small-matrix utilities, including summing per-task matrices without collecting them all."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import to_vector_array, from_vector_array

MATRIX_SCHEMA = "row long, cells array<double>"


def matrix_to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    """Convert one task's matrix to a record batch with ``MATRIX_SCHEMA``."""
    cells = to_vector_array(matrix.astype(np.float64))
    return pa.record_batch({"row": np.arange(len(matrix)), "cells": cells})


def sum_matrices(partial_rows: DataFrame) -> np.ndarray:
    """Sum one or more matrices. Each matrix row is summed batch by batch within one task."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + from_vector_array(batch["cells"]).sum(axis=0, keepdims=True)
        yield pa.record_batch(
            {"row": batch["row"][:1], "cells": to_vector_array(total)}
        )

    rows = (
        partial_rows.groupBy("row").applyInArrow(sum_batches, MATRIX_SCHEMA).toArrow()
    )
    return from_vector_array(rows.sort_by("row")["cells"].combine_chunks())


def positive_definite_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination; no pivoting is needed.

    ``numpy.linalg.inv`` can deadlock in OpenBLAS after a fork, which happens when Spark starts.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for pivot in range(len(matrix)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, len(matrix) :]
