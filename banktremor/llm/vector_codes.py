"""Vector code compression: product quantisation (Jegou, Douze and Schmid 2011) in exact integer arithmetic.

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the nearest centroid
in its codebook (see ``slicing`` for the search). Codebooks are trained on all rows. In each pass a task pre-aggregates
its rows to one sum per codebook component, so the data shuffled or collected does not grow with the table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.llm.frames import join_lookup, column, cast_id_to_long, expand_struct
from banktremor.llm.packed import concat_ranges
from banktremor.llm.slicing import CodebookIndex

_CELLS_PER_BATCH = 1 << 22
_LONG_LIMIT = 1 << 63


@dataclass(frozen=True)
class ProductQuantizer:
    """Centroids indexed as ``codebooks[part, entry, position]``. Has no entries if fitted on empty input."""

    codebooks: np.ndarray

    def decode(self, codes: Column) -> Column:
        """Reconstruct a vector from an array of codes. Null input returns null."""
        lookup = F.from_json(
            F.lit(str(self.codebooks.tolist())), "array<array<array<long>>>"
        )
        return F.flatten(F.transform(codes, lambda code, part: lookup[part][code]))


def fit_product_quantizer(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    passes: int = 6,
    *,
    id_col: str = "vec_id",
    vector: str = "vector",
) -> ProductQuantizer:
    """Train the codebooks on all integer vectors. The input is scanned once per pass, so it should be persisted.

    Centroids are initialised from the ``entries`` vectors with the lowest ids, or all vectors if there are fewer.
    Each pass updates a centroid to the floored mean of its assigned subvectors; one with no assignments is unchanged.
    Vectors that are null or contain a null are ignored, null ids sort last, and duplicate rows count each time. The
    encoded dimension is the most common length (the larger on a tie), rounded up to a multiple of ``parts``.
    """
    valid_df = vectors.select(
        cast_id_to_long(id_col).alias("id"),
        _valid_vector_or_null(vector).alias("vector"),
    ).dropna(subset="vector")
    mode_row = (
        valid_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), F.desc("length"))
        .first()
    )
    if mode_row is None:
        return ProductQuantizer(np.zeros((parts, 0, 1), np.int64))
    subvector_dim = max(math.ceil(mode_row.length / parts), 1)
    seeds_df = (
        valid_df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .select(F.slice("vector", 1, parts * subvector_dim))
    )
    codebooks, _ = _cut(
        seeds_df.toArrow()[0].combine_chunks(),
        np.zeros((parts, 0, subvector_dim), np.int64),
    )
    codebooks = codebooks.astype(np.int64, order="C")

    for _ in range(passes):
        sums_df = valid_df.select("vector").mapInArrow(
            partial(_centroid_partial_sums, codebooks),
            "cell long, total decimal(38), members long",
        )
        for cell, total, count in (
            sums_df.groupBy("cell").agg(F.sum("total"), F.sum("members")).collect()
        ):
            codebooks.flat[cell] = int(total) // count
    return ProductQuantizer(codebooks)


def encode_vectors(
    vectors: DataFrame, quantizer: ProductQuantizer, *, vector: str = "vector"
) -> DataFrame:
    """Add ``codes``, the nearest centroid of each subvector, and ``error``, the squared reconstruction error.

    Ties go to the lower index. Vectors of a different length are compared with zero padding, so components beyond
    the encoded dimension count fully towards the error. Both columns are null if the vector is null or contains a
    null, or if the codebooks are empty; ``error`` is also null if it overflows 64 bits. Existing columns with these
    names are overwritten. Empty input returns an empty DataFrame.
    """
    encodable_vector = F.when(
        F.lit(quantizer.codebooks.size > 0), _valid_vector_or_null(vector)
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_encode(quantizer.codebooks, batch) for batch in batches)

    return expand_struct(
        vectors, F.arrow_udf(encode, "codes array<int>, error long")(encodable_vector)
    )


def with_group_error(
    encoded_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add the total ``error`` per ``group_col``, or null if any error in the group is null or the sum overflows.

    Null keys form one group. Totals are pre-aggregated before the shuffle and joined back, so a skewed group never
    ends up in a single task.
    """
    total = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    totals_df = encoded_df.groupBy(column(group_col).alias("group")).agg(
        total.alias(output_col)
    )
    return join_lookup(
        encoded_df, column(group_col), totals_df, F.col("group"), output_col
    )


def _valid_vector_or_null(vector: str) -> Column:
    values = column(vector).cast("array<long>")
    return F.when(~F.exists(values, F.isnull), values)


def _cut(vectors: pa.Array, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``subvectors[part, row, position]`` and each row's sum of squares beyond the encoded dimension.

    Both arrays use Python integers if a distance to these codebooks could overflow int64.
    """
    parts, _, subvector_dim = codebooks.shape
    lengths, values = (
        pc.list_value_length(vectors).to_numpy(),
        pc.list_flatten(vectors).to_numpy(),
    )
    max_abs = max(
        np.abs(array.astype(float)).max(initial=0) for array in (values, codebooks)
    )
    if (2 * max_abs) ** 2 * lengths.max(
        initial=parts * subvector_dim
    ) >= _LONG_LIMIT / 2:
        values = values.astype(object)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    in_range = positions < parts * subvector_dim
    matrix = np.zeros((len(vectors), parts * subvector_dim), values.dtype)
    truncation_errors = np.zeros(len(vectors), values.dtype)
    matrix[row_indices[in_range], positions[in_range]] = values[in_range]
    np.add.at(truncation_errors, row_indices[~in_range], values[~in_range] ** 2)
    return (
        matrix.reshape(-1, parts, subvector_dim).transpose(1, 0, 2),
        truncation_errors,
    )


def _assign_codes(
    codebooks: np.ndarray, vectors: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the subvectors, ``codes[part, row]`` and errors in chunks, to bound memory use."""
    chunk_size = max(_CELLS_PER_BATCH // max(codebooks.size, 1), 64)
    for start in range(0, len(vectors), chunk_size):
        subvectors, truncation_errors = _cut(
            vectors[start : start + chunk_size], codebooks
        )
        matches = [
            CodebookIndex(codebook.astype(subvectors.dtype)).nearest(part)
            for codebook, part in zip(codebooks, subvectors)
        ]
        codes, distances = zip(*matches)
        yield subvectors, np.array(codes, np.int32), sum(distances) + truncation_errors


def _centroid_partial_sums(
    codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's sum and count of assigned subvectors for each component of the centroids in use."""
    totals = np.zeros(codebooks.shape, object)
    counts = np.zeros(codebooks.shape, np.int64)
    for batch in batches:
        for subvectors, codes, _ in _assign_codes(codebooks, batch["vector"]):
            assignments = (np.arange(len(codes))[:, None], codes)
            sums = np.zeros(codebooks.shape, subvectors.dtype)
            np.add.at(sums, assignments, subvectors)
            np.add.at(counts, assignments, 1)
            totals += sums.astype(object)
    cells = np.flatnonzero(counts)
    decimal_totals = pa.array(totals.ravel()[cells].tolist(), pa.decimal128(38))
    yield pa.record_batch(
        {"cell": cells, "total": decimal_totals, "members": counts.ravel()[cells]}
    )


def _encode(codebooks: np.ndarray, vectors: pa.Array) -> pa.Array:
    result_type = pa.struct({"codes": pa.list_(pa.int32()), "error": pa.int64()})
    results = [pa.array([], result_type)]
    for _, codes, errors in _assign_codes(codebooks, vectors.drop_null()):
        is_overflow = errors >= _LONG_LIMIT
        code_lists = pa.FixedSizeListArray.from_arrays(
            codes.T.ravel(), len(codes)
        ).cast(result_type["codes"].type)
        errors = pa.array(
            np.where(is_overflow, 0, errors).astype(np.int64), mask=is_overflow
        )
        results.append(
            pa.StructArray.from_arrays([code_lists, errors], fields=list(result_type))
        )
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    return pa.concat_arrays(results).take(
        pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    )
