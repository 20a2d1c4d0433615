"""Size-bounded sampling of labelled texts for training the small classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banktremor.llm.frames import column, cast_id_to_long
from banktremor.llm.texts import utf8_bytes
from banktremor.workspace import stage_as_parquet


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    id_col: str,
    text: str,
) -> list[tuple[bytes, int]]:
    """Collect a sample of full texts with their 0/1 labels, capped at ``max_rows`` rows and ``max_bytes`` in total.

    Rows are sampled by a hash of their id, so the sample is uniform and independent of partitioning. Ids are
    sampled before any text is read. Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id,
    keeping the lowest label and the first text in byte order. Texts larger than a quarter of ``max_bytes`` are
    excluded.
    """
    labels_df = labels.select(
        cast_id_to_long(id_col).alias("id"), column(label).cast("int").alias("label")
    )
    labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    texts = docs.select(
        cast_id_to_long(id_col).alias("id"), utf8_bytes(text).alias("text")
    )
    matched_labels = labels_df.join(texts.select("id").distinct(), "id")
    hashed_ids = stage_as_parquet(
        matched_labels.withColumn("lot", F.xxhash64("id") / 2.0**64 + 0.5)
    )

    fraction = (1.1 * max_rows + 100) / max(hashed_ids.count(), 1)
    sampled_ids = (
        hashed_ids.filter(F.col("lot") <= fraction).orderBy("lot", "id").limit(max_rows)
    )
    n_bytes = F.length("text")
    eligible_texts = texts.join(F.broadcast(sampled_ids), "id").filter(
        n_bytes <= max_bytes // 4
    )
    sample = eligible_texts.groupBy("id", "lot", "label").agg(
        F.min("text").alias("text")
    )
    cumulative_bytes = F.sum(n_bytes).over(Window.orderBy("lot", "id"))
    rows = (
        sample.select("text", "label", cumulative_bytes.alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
        .toArrow()
    )
    return list(zip(rows["text"].to_pylist(), rows["label"].to_pylist()))
