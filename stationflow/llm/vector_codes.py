"""Integer product quantisation that compresses embeddings to one byte per subvector.

Arithmetic is exact after the initial conversion to integers, so codebooks and codes are independent of partitioning
and hardware. Vectors are never shuffled: in each training iteration, every task emits one set of partial sums whose
size is bounded by the codebooks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, forall, size, struct, when

from stationflow.llm.hadamard import nearest_entries
from stationflow.llm.runtime import pack_columns, apply_batch_udf, unpack_columns
from stationflow.operators.joins import look_up

# The largest double that fits in a long.
_MAX_INT64_FLOAT = float(2**63 - 1024)
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. ``entries[subspace, index]`` is a centroid in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def encode(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error).

        Rows are dropped if the vector is null or contains a null or non-finite value. All other rows and columns are
        preserved, and duplicate rows get the same result. Vectors shorter than the codebook dimension, including empty
        ones, are zero-padded; longer ones raise an error. ``error`` is null if it overflows a long.
        """
        packed = pack_columns(vectors.filter(_is_finite_vector(column)))
        packed = packed.withColumn(
            "coded",
            apply_batch_udf(
                self._encode, "code binary, error long", col("row")[column]
            ),
        )
        return unpack_columns(packed, code=col("coded.code"), error=col("coded.error"))

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code. Return null for a null code."""
        return apply_batch_udf(self._decode, "array<double>", code)

    def sha256(self) -> str:
        """Return the codebook fingerprint: the SHA-256 digest of all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Return the codebooks after one k-means iteration.

        Each centroid becomes the floored mean of its assigned subvectors. Centroids of empty clusters are unchanged.
        """
        partial_sums = vectors.mapInArrow(
            self._tally, f"cell int, n long, total {_WIDE_DECIMAL_TYPE}"
        ).groupBy("cell")
        centroids = self.entries.copy()
        for flat_index, count, total in partial_sums.agg(
            F.sum("n"), F.sum("total")
        ).collect():
            centroids.flat[flat_index] = int(total) // count
        return replace(self, entries=centroids)

    def _assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, nearest centroid indices and squared distances for each subspace."""
        n_parts, _, sub_dim = self.entries.shape
        for subvectors, centroids in zip(
            _split_subvectors(vectors, n_parts, sub_dim, self.scale),
            self.entries,
            strict=True,
        ):
            yield subvectors, *nearest_entries(subvectors, centroids)

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(self.entries.shape, object)
        counts = np.zeros(self.entries.shape, np.int64)
        for batch in filter(len, batches):
            for subspace, (subvectors, assignments, distances) in enumerate(
                self._assign(batch[0])
            ):
                # If the distances fit in 64 bits, so do the per-batch sums.
                batch_sums = np.zeros(self.entries.shape[1:], distances.dtype)
                np.add.at(batch_sums, assignments, subvectors.astype(distances.dtype))
                totals[subspace] += batch_sums.astype(object)
                counts[subspace] += np.bincount(assignments, minlength=len(batch_sums))[
                    :, None
                ]
        flat_indices = np.flatnonzero(counts)
        totals = pa.array(totals.flat[flat_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "cell": flat_indices.astype(np.int32),
                "n": counts.flat[flat_indices],
                "total": totals,
            }
        )

    def _encode(self, vectors: pa.Array) -> pa.Array:
        _, assignments, distances = zip(*self._assign(vectors), strict=True)
        codes = pa.array(
            [code.tobytes() for code in np.column_stack(assignments).astype(np.uint8)],
            pa.binary(),
        )
        errors = pa.array(
            [error if error < 2**63 else None for error in sum(distances).tolist()],
            pa.int64(),
        )
        return pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    def _decode(self, codes: pa.Array) -> pa.Array:
        subspaces = np.arange(len(self.entries))
        vectors = (
            code and self.entries[subspaces, list(code)].ravel() / self.scale
            for code in codes.to_pylist()
        )
        return pa.array(list(vectors), pa.list_(pa.float64()))


@dataclass(frozen=True)
class ProductQuantizer:
    """Learns a codebook of ``n_entries`` centroids for each of ``n_parts`` contiguous, equal-length subvectors.

    Each component ``x`` is quantised to ``floor(scale * x)`` and clipped to the range of a long.
    """

    n_parts: int = 16
    n_entries: int = 64
    iterations: int = 2
    scale: int = 256

    def __post_init__(self):
        if self.n_parts < 1 or not 1 <= self.n_entries <= 256:
            raise ValueError(
                "a code needs at least one part, and an index must fit in a byte"
            )

    def fit(
        self, vectors: DataFrame, column: str = "embedding", key: str = "vec_id"
    ) -> Codebooks:
        """Run ``iterations`` rounds of k-means over all vectors, seeded from those with the smallest ``key``.

        Rows that ``Codebooks.encode`` would drop are ignored, and the input is not deduplicated. Null keys sort last,
        and ties are broken by vector. The codebook dimension is the maximum vector length, rounded up to a multiple of
        ``n_parts``. With fewer than ``n_entries`` vectors, codebooks have one centroid per vector (none for empty input).
        """
        valid = vectors.filter(_is_finite_vector(column)).select(
            col(key).alias("key"), col(column).alias("vector")
        )
        sub_dim = ceil(
            (valid.agg(F.max(size("vector"))).first()[0] or 1) / self.n_parts
        )
        seeds = (
            valid.orderBy(asc_nulls_last("key"), "vector")
            .limit(self.n_entries)
            .toArrow()["vector"]
        )
        codebooks = Codebooks(
            _split_subvectors(
                seeds.combine_chunks(), self.n_parts, sub_dim, self.scale
            ),
            self.scale,
        )
        for _ in range(self.iterations):
            codebooks = codebooks.refined(valid.select("vector"))
        return codebooks


def with_group_error(codes: DataFrame, by: str = "label") -> DataFrame:
    """Add or replace ``<by>_error``, the sum of ``error`` per ``by`` group. Null keys form a single group.

    The sum is null if any error in the group is null or if it overflows a long. ``codes`` is scanned twice.
    """
    packed = pack_columns(codes).withColumn(
        "group", struct(col("row")[by].alias("value"))
    )
    error = col("row.error")
    total_error = when(
        F.count(error) == F.count("*"),
        F.sum(error.cast(_WIDE_DECIMAL_TYPE)).try_cast("long"),
    )
    packed = look_up(
        packed, packed.groupBy("group").agg(total_error.alias("total")), "group"
    )
    return unpack_columns(packed, **{f"{by}_error": col("total")})


def _is_finite_vector(column: str) -> Column:
    return forall(column, lambda component: F.abs(component) < float("inf"))


def _split_subvectors(
    vectors: pa.Array, n_parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Zero-pad, quantise and split ``vectors`` into integer subvectors indexed by ``[subspace, row]``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > n_parts * sub_dim:
        raise ValueError(
            f"a vector has {lengths.max()} components, and the codebooks only {n_parts * sub_dim}"
        )
    components = (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .clip(-_MAX_INT64_FLOAT, _MAX_INT64_FLOAT)
    )
    padded = np.zeros((len(vectors), n_parts * sub_dim), np.int64)
    padded[np.arange(n_parts * sub_dim) < lengths[:, None]] = np.floor(
        components * scale
    ).clip(-_MAX_INT64_FLOAT, _MAX_INT64_FLOAT)
    return np.ascontiguousarray(
        padded.reshape(len(vectors), n_parts, sub_dim).swapaxes(0, 1)
    )
