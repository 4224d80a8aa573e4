"""Cosine nearest-neighbour search using randomly rotated one-bit quantization (RaBitQ; Gao and Long, 2024).

Each unit vector is encoded as the sign bits of its randomly rotated residual from the centroid, plus three scalars
that convert a dot product with those signs into an unbiased cosine estimate and an error bound.
A search estimates all similarities from the codes, then rescores only the vectors whose upper bound reaches
the k-th best exact score. Queries and index are cogrouped into bounded-size tiles, so neither is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wingtally.llm.frames import settle

_CODES_SCHEMA = "vec_id long, vector array<double>, code binary, base double, gain double, deviation double"
_MATCHES_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_QUERIES_PER_BATCH = 256
# Estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    typed_df = vectors.select(col("vec_id").cast("long"), vector.alias("vector"))
    return typed_df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, pa.Table | pa.RecordBatch]:
    dims = pc.list_value_length(rows["vector"])
    return {
        dim: rows.filter(pc.equal(dims, dim)) for dim in pc.unique(dims).to_pylist()
    }


def _scaled_matrix_and_norms(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-dimension vectors and their norms, scaled by powers of two so squares don't overflow or underflow."""
    matrix = np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    matrix, norms = _scaled_matrix_and_norms(rows)
    return matrix / norms[:, None]


def _compute_centroids(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Return the mean of the normalized vectors, keyed by vector dimension."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _group_by_dimension(batch).values():
                yield pa.record_batch(
                    {"n": [len(rows)], "total": [_to_unit_vectors(rows).sum(axis=0)]}
                )

    partial_sums = vectors.mapInArrow(sum_batches, "n long, total array<double>")
    components = partial_sums.select(
        size("total").alias("dimension"), "n", posexplode("total")
    )
    centroids: dict[int, np.ndarray] = {}
    for dimension, position, mean in (
        components.groupBy("dimension", "pos").agg(F.sum("col") / F.sum("n")).collect()
    ):
        centroids.setdefault(dimension, np.zeros(dimension))[position] = mean
    return centroids


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors as one-bit codes and estimates cosine similarities from those codes."""

    centroids: dict[int, np.ndarray]
    min_bits: int
    seed: int
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False
    )

    def _rotation(self, dimension: int) -> np.ndarray:
        """Return a matrix with orthonormal rows that randomly rotates a vector zero-padded to whole 64-bit words."""
        if dimension not in self._rotations:
            n_bits = math.ceil(max(dimension, self.min_bits) / 64) * 64
            gaussian = np.random.default_rng(self.seed).standard_normal(
                (n_bits, dimension)
            )
            self._rotations[dimension] = np.linalg.qr(gaussian)[0].T
        return self._rotations[dimension]

    def _turned_offsets(self, unit_vectors: np.ndarray) -> np.ndarray:
        dimension = unit_vectors.shape[1]
        return (unit_vectors - self.centroids[dimension]) @ self._rotation(dimension)

    def encode(self, unit_vectors: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return each vector's packed sign bits, residual-centroid dot product, scale factor and standard error."""
        centroid = self.centroids[unit_vectors.shape[1]]
        rotated = self._turned_offsets(unit_vectors)
        n_bits = rotated.shape[1]
        squared_norms = (rotated * rotated).sum(axis=1)
        gain = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        return {
            "code": pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
            "base": (unit_vectors - centroid) @ centroid,
            "gain": gain,
            "deviation": np.sqrt(
                np.maximum(n_bits * gain * gain - squared_norms, 0) / (n_bits - 1)
            ),
        }

    def estimates(
        self, unit_vectors: np.ndarray, codes: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each unit vector's estimated cosine similarity to every encoded vector, with standard errors."""
        packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(
            len(codes), -1
        )
        base, gain, deviation = (
            codes[name].to_numpy().astype(np.float32)
            for name in ("base", "gain", "deviation")
        )
        scaled_signs = np.where(
            np.unpackbits(packed, axis=1), gain[:, None], -gain[:, None]
        )
        for start in range(0, len(unit_vectors), _QUERIES_PER_BATCH):
            batch = unit_vectors[start : start + _QUERIES_PER_BATCH]
            rotated = self._turned_offsets(batch).astype(np.float32)
            centroid_dots = (batch @ self.centroids[unit_vectors.shape[1]]).astype(
                np.float32
            )
            estimates = rotated @ scaled_signs.T + base + centroid_dots[:, None]
            for estimate, residual_norm in zip(
                estimates, np.linalg.norm(rotated, axis=1), strict=True
            ):
                yield estimate, residual_norm * deviation


def _search_tile(
    queries: pa.Table, codes: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` indexed vectors for each query. All vectors must have the same dimension."""
    ids = codes["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    (vectors, norms), (query_vectors, query_norms) = _scaled_matrix_and_norms(
        codes
    ), _scaled_matrix_and_norms(queries)

    def compute_cosines(query_idx: int, indices: np.ndarray) -> np.ndarray:
        return (vectors[indices] * query_vectors[query_idx]).sum(axis=1) / (
            norms[indices] * query_norms[query_idx]
        )

    for i, (estimate, error) in enumerate(
        quantizer.estimates(query_vectors / query_norms[:, None], codes)
    ):
        candidates = np.flatnonzero(ids != query_ids[i])
        if len(candidates) > 2 * k:
            shortlist = candidates[
                np.argpartition(estimate[candidates], -2 * k)[-2 * k :]
            ]
            threshold = np.sort(compute_cosines(i, shortlist))[-k]
            candidates = np.union1d(
                shortlist,
                candidates[
                    (estimate + confidence * error + _ROUNDING_TOLERANCE)[candidates]
                    >= threshold
                ],
            )
        scores = compute_cosines(i, candidates)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        yield pa.record_batch(
            [np.full(len(top_k), query_ids[i]), ids[candidates[top_k]], scores[top_k]],
            _MATCHES_SCHEMA,
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class OneBitIndex:
    """A materialized index holding the code, correction scalars and original values of every valid vector.

    Only the ``vec_id`` and ``embedding`` input columns are read. Rows are dropped if the id is null, or if the
    vector is null, empty, all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Only vectors of the same dimension are compared.
    """

    codes: DataFrame
    quantizer: Quantizer

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> "OneBitIndex":
        """Build an index with one bit per component and at least ``min_bits``. Error scales as 1/sqrt(bits)."""
        quantizer = Quantizer(
            _compute_centroids(_filter_valid_vectors(vectors)), min_bits, seed
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in _group_by_dimension(batch).values():
                    input_columns = {"vec_id": rows["vec_id"], "vector": rows["vector"]}
                    yield pa.record_batch(
                        input_columns | quantizer.encode(_to_unit_vectors(rows))
                    )

        return cls(
            settle(
                _deduplicate_vectors(vectors).mapInArrow(encode_batches, _CODES_SCHEMA)
            ),
            quantizer,
        )

    def search(
        self, queries: DataFrame, k: int, confidence: float = 3.0, tile_rows: int = 8192
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact cosine ``score``.
        A query never matches its own id. Ties are broken by smallest id, and a query with fewer than ``k``
        candidates returns fewer rows. A true neighbour is missed only if its score is underestimated by more than
        ``confidence`` standard errors. Each task holds about ``tile_rows`` queries and ``tile_rows`` indexed
        vectors at a time.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        quantizer = self.quantizer
        unique_queries = settle(_deduplicate_vectors(queries))
        n_rows, n_cols = (
            max(math.ceil(df.count() / tile_rows), 1)
            for df in (unique_queries, self.codes)
        )

        def hash_to_bucket(n_buckets: int) -> Column:
            return pmod(F.hash("vec_id"), lit(n_buckets))

        def explode_buckets(n_buckets: int) -> Column:
            return explode(sequence(lit(0), lit(n_buckets - 1)))

        def search_cogroup(tile_queries: pa.Table, tile_codes: pa.Table) -> pa.Table:
            left = _group_by_dimension(tile_queries)
            right = _group_by_dimension(tile_codes)
            results = (
                _search_tile(left[dim], right[dim], quantizer, k, confidence)
                for dim in left
                if dim in right
            )
            return pa.Table.from_batches(
                [batch for batches in results for batch in batches], _MATCHES_SCHEMA
            ).combine_chunks()

        def group_by_tile(df: DataFrame, grid_row: Column, grid_col: Column):
            tile_id = col("row").cast("long") * n_cols + col("column")
            tiled_df = (
                df.withColumn("row", grid_row)
                .withColumn("column", grid_col)
                .withColumn("tile", tile_id)
            )
            return tiled_df.drop("row", "column").groupBy("tile")

        tiles = group_by_tile(
            unique_queries, hash_to_bucket(n_rows), explode_buckets(n_cols)
        ).cogroup(
            group_by_tile(self.codes, explode_buckets(n_rows), hash_to_bucket(n_cols))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        matches = tiles.applyInArrow(search_cogroup, from_arrow_schema(_MATCHES_SCHEMA))
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )
