"""Store vectors as product quantization codes of a few bytes per row, along with the codebooks to decode them.

Each directory contains two Parquet tables: ``codes`` has the encoded rows, and ``codebooks`` has one row per
subspace (``part``) and centroid (``entry``).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.llm.vector_codes import ProductQuantizer, encode_vectors

_CODEBOOK_SCHEMA = pa.schema(
    {"part": pa.int32(), "entry": pa.int32(), "components": pa.list_(pa.int64())}
)


def pack_codes(codes: Column, quantizer: ProductQuantizer) -> Column:
    """Pack an array of codes into bytes, using the fewest hex digits per code for the codebooks. Null stays null."""
    hex_digits = F.transform(
        codes, lambda code: F.lpad(F.hex(code), _hex_digits_per_code(quantizer), "0")
    )
    return F.unhex(F.array_join(hex_digits, ""))


def unpack_codes(packed: Column, quantizer: ProductQuantizer) -> Column:
    """Unpack the output of ``pack_codes`` into an array of codes."""
    width = _hex_digits_per_code(quantizer)
    hex_digits = F.right(F.hex(packed), F.lit(width * len(quantizer.codebooks)))
    codes = F.regexp_extract_all(hex_digits, F.lit("." * width), 0)
    return F.transform(codes, lambda code: F.conv(code, 16, 10).cast("int"))


def write_encoded_vectors(
    df: DataFrame, quantizer: ProductQuantizer, path: str, *, vector: str = "vector"
) -> None:
    """Write the codebooks and encoded rows to a new directory. See ``append_encoded_vectors`` for the row format."""
    entries = [
        {"part": subspace, "entry": code, "components": centroid}
        for subspace, codebook in enumerate(quantizer.codebooks.tolist())
        for code, centroid in enumerate(codebook)
    ]
    codebooks_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(entries, _CODEBOOK_SCHEMA)
    )
    codebooks_df.coalesce(1).write.parquet(f"{path}/codebooks")
    _encode_and_pack(df, quantizer, vector).write.parquet(f"{path}/codes")


def append_encoded_vectors(df: DataFrame, path: str, *, vector: str = "vector") -> None:
    """Append rows to a directory, encoding them with its stored codebooks so old and new codes stay compatible.

    All rows are written, including duplicates. Packed ``codes`` and their ``error`` replace the vector column and any
    existing columns with those names. Both are null where ``encode_vectors`` returns null. Empty input adds no rows.
    """
    _encode_and_pack(df, read_quantizer(df.sparkSession, path), vector).write.parquet(
        f"{path}/codes", "append"
    )


def read_quantizer(spark: SparkSession, path: str) -> ProductQuantizer:
    """Load the quantizer from the stored codebooks, whose size is independent of the row count."""
    entries = spark.read.parquet(f"{path}/codebooks").toArrow()
    entries = entries.sort_by([("part", "ascending"), ("entry", "ascending")])
    if not entries.num_rows:
        return ProductQuantizer(np.zeros((1, 0, 1), np.int64))
    centroids = np.array(entries["components"].to_pylist(), np.int64)
    return ProductQuantizer(
        centroids.reshape(len(entries["part"].unique()), -1, centroids.shape[1])
    )


def read_encoded_vectors(
    spark: SparkSession, path: str, *, vector: str = "vector"
) -> DataFrame:
    """Read the stored rows, unpack their ``codes`` and add the decoded vectors."""
    quantizer = read_quantizer(spark, path)
    codes = F.col("codes")
    df = spark.read.parquet(f"{path}/codes").withColumn(
        "codes", unpack_codes(codes, quantizer)
    )
    return df.withColumn(vector, quantizer.decode(codes))


def _hex_digits_per_code(quantizer: ProductQuantizer) -> int:
    return math.ceil(max(quantizer.codebooks.shape[1] - 1, 1).bit_length() / 4)


def _encode_and_pack(
    df: DataFrame, quantizer: ProductQuantizer, vector: str
) -> DataFrame:
    encoded_df = encode_vectors(df, quantizer, vector=vector).drop(
        *{vector} - {"codes", "error"}
    )
    return encoded_df.withColumn("codes", pack_codes(F.col("codes"), quantizer))
