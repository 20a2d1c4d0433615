"""Use an alignment to compute group spans and map token ids and per-token values between tokenizers.

The functions take the serialised ``groups`` and the ``pairs`` from ``align_tokenizers``, so nothing is retokenised.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from banktremor.llm.tokenizer_files import TokenizerFile

_SPAN_TYPE = pa.struct(
    {
        f"{unit}_{edge}": pa.int64()
        for unit in ("byte", "a", "b")
        for edge in ("start", "end")
    }
)


def group_spans(groups: Column, tokenizer_a: TokenizerFile) -> Column:
    """Return each group's half-open ranges over the text's UTF-8 bytes, the A tokens and the B tokens.

    Byte offsets exclude the prepended space. Empty groups return an empty array, and null input returns null.
    """
    token_lengths = np.array(list(map(len, tokenizer_a.tokens)))

    def compute_spans(serialized: str) -> pa.Array:
        (a_ids, a_groups), (_, b_groups) = _parse_group_ids(serialized)
        byte_ends = (
            np.cumsum(np.bincount(a_groups, token_lengths[a_ids])).astype(np.int64) - 1
        )
        ends_by_unit = (
            byte_ends,
            np.cumsum(np.bincount(a_groups)),
            np.cumsum(np.bincount(b_groups)),
        )
        span_columns = [
            offsets
            for ends in ends_by_unit
            for offsets in (np.append(0, ends)[:-1], ends)
        ]
        return pa.StructArray.from_arrays(span_columns, fields=list(_SPAN_TYPE))

    def apply(batch: pa.Array) -> pa.Array:
        return _to_list_array(
            [
                compute_spans(serialized.as_py()) if serialized.is_valid else None
                for serialized in batch
            ],
            _SPAN_TYPE,
        )

    return F.arrow_udf(apply, from_arrow_type(pa.list_(_SPAN_TYPE)))(groups)


def transfer_values(
    groups: Column, values: Column, tokenizer_b: TokenizerFile
) -> Column:
    """Convert one additive value per A token, such as a teacher model's log-probability, into one per B token.

    A group's sum is distributed over its B tokens in proportion to byte length, preserving group and text totals.
    A null or NaN value makes all values in its group null. The result is null if either input is null or if the
    number of values differs from the number of A tokens.
    """
    token_lengths = np.array(list(map(len, tokenizer_b.tokens)))

    def transfer_row(serialized: pa.Scalar, a_values: pa.ListScalar) -> pa.Array | None:
        if not (serialized.is_valid and a_values.is_valid):
            return None
        (a_ids, a_groups), (b_ids, b_groups) = _parse_group_ids(serialized.as_py())
        if len(a_values) != len(a_ids):
            return None
        group_sums = np.bincount(
            a_groups, a_values.values.to_numpy(zero_copy_only=False)
        )
        per_byte = group_sums / np.bincount(b_groups, token_lengths[b_ids])
        return pa.array(
            per_byte[b_groups] * token_lengths[b_ids], pa.float64(), from_pandas=True
        )

    def apply(groups_batch: pa.Array, values_batch: pa.Array) -> pa.Array:
        return _to_list_array(
            list(map(transfer_row, groups_batch, values_batch)), pa.float64()
        )

    return F.arrow_udf(apply, "array<double>")(groups, values.cast("array<double>"))


def vocabulary_map(pairs: DataFrame) -> DataFrame:
    """Map each linked B id to its most frequent A id, with that pair's ``share`` of links. Ties go to the lower id."""
    best_a_id = F.min(F.struct((-F.col("count")).alias("rarity"), "a_id"))[
        "a_id"
    ].alias("a_id")
    n_links = F.sum("count")
    return pairs.groupBy("b_id").agg(
        best_a_id, n_links.alias("n_links"), (F.max("count") / n_links).alias("share")
    )


def _parse_group_ids(serialized: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ordered token ids and each token's group index, for A and for B."""
    ids = np.array(re.findall("[0-9]+", serialized), np.int64)
    characters = np.frombuffer(serialized.encode(), np.uint8)
    delimiters = characters[np.isin(characters, list(b",|;"))]
    group_indices, sides = np.divmod(
        np.append(0, np.cumsum(delimiters != ord(",")))[: len(ids)], 2
    )
    return [(ids[sides == side], group_indices[sides == side]) for side in (0, 1)]


def _to_list_array(rows: list[pa.Array | None], element_type: pa.DataType) -> pa.Array:
    offsets = np.cumsum(
        [0, *(0 if row is None else len(row) for row in rows)], dtype=np.int32
    )
    values = pa.concat_arrays(
        [pa.array([], element_type), *(row for row in rows if row is not None)]
    )
    return pa.ListArray.from_arrays(
        offsets, values, mask=pa.array([row is None for row in rows], pa.bool_())
    )
