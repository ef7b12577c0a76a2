"""Vector compression by product quantization of residuals (Jégou, Douze and Schmid, 2011).

A code is the vector's cell ID followed by one byte per subvector of its residual from the cell
centroid. Residuals have smaller norms than vectors, so the same code size gives a lower quantization error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ringfence.functions.vectors import matrix_to_list_array, to_matrix
from ringfence.operators.ann import train_cell_centres
from ringfence.operators.kmeans import (
    fit_kmeans,
    join_parts,
    nearest_centre,
    split_parts,
)
from ringfence.session import materialize

_CODEBOOK_SIZE = 256
_TRAINING_PASSES = 2
_CELL_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class ProductQuantizer:
    """A trained quantizer: cell ``centres`` and ``codebooks`` of shape (subvectors, codewords, subvector dimension)."""

    centres: np.ndarray
    codebooks: np.ndarray

    def encode(self, embeddings: pa.Array) -> pa.StructArray:
        """Return the ``cell`` and the binary ``code`` of each vector."""
        matrix = to_matrix(embeddings)
        codes = np.empty(len(matrix), self._layout)
        codes["cell"] = cells = nearest_centre(matrix, self.centres)
        for subspace, residuals in enumerate(
            split_parts(matrix - self.centres[cells], len(self.codebooks))
        ):
            codes["words"][:, subspace] = nearest_centre(
                residuals, self.codebooks[subspace]
            )
        packed = pa.Array.from_buffers(
            pa.binary(codes.itemsize), len(codes), [None, pa.py_buffer(codes.tobytes())]
        )
        return pa.StructArray.from_arrays(
            [cells, packed.cast(pa.binary())], ["cell", "code"]
        )

    def decode(self, packed: pa.ChunkedArray) -> np.ndarray:
        """Reconstruct approximate vectors from their packed codes."""
        codes = np.frombuffer(b"".join(packed.to_numpy()), self._layout)
        residuals = join_parts(
            self.codebooks[np.arange(len(self.codebooks))[:, None], codes["words"].T]
        )
        return self.centres[codes["cell"]] + residuals[:, : self.centres.shape[1]]

    @property
    def _layout(self) -> np.dtype:
        return np.dtype(
            [("cell", _CELL_TYPE), ("words", np.uint8, (len(self.codebooks),))]
        )


def train_quantizer(vectors: DataFrame, code_bytes: int) -> ProductQuantizer:
    """Train a quantizer for codes of ``code_bytes`` bytes. ``embedding`` must be valid and cheap to rescan."""
    centres = train_cell_centres(vectors)
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def compute_residuals(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings)
        return matrix_to_list_array(
            matrix - centres_bc.value[nearest_centre(matrix, centres_bc.value)]
        )

    residuals = materialize(
        vectors.select(
            arrow_udf(compute_residuals, "array<double>")("embedding").alias(
                "embedding"
            )
        )
    )
    n_subvectors = code_bytes - _CELL_TYPE.itemsize
    return ProductQuantizer(
        centres,
        fit_kmeans(
            residuals, _CODEBOOK_SIZE, parts=n_subvectors, passes=_TRAINING_PASSES
        ).means,
    )
