"""DataFrame helpers shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.operators.cleaning import quoted
from banktremor.workspace import stage_as_parquet

_COPIES_PER_BATCH = 10_000
_SHARES_PER_PARTITION = 4
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return F.col(quoted(name))


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any input column with the same name."""
    name = temp_column_name()
    rows = rows.withColumn(name, struct_col)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    rows: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    lookup_key: Column,
    *columns: str,
) -> DataFrame:
    """Left join ``columns`` from a lookup table with one row per key, avoiding ambiguous column names.

    Both sides get a dedicated shuffle for this join so that Spark can split skewed partitions.
    """
    key_alias = temp_column_name()
    values_alias = temp_column_name()
    keyed_df = lookup_df.select(
        F.struct(lookup_key.alias("key")).alias(key_alias),
        F.struct(*columns).alias(values_alias),
    )
    joined_df = rows.join(
        keyed_df, F.struct(join_key.alias("key")) == F.col(key_alias), "left"
    )
    return expand_struct(joined_df, F.col(values_alias)).drop(key_alias, values_alias)


def join_lookup_salted(
    rows: DataFrame,
    join_key: Column,
    salt_by: Column,
    lookup_df: DataFrame,
    lookup_key: str,
    *columns: str,
) -> DataFrame:
    """Run a salted ``join_lookup`` against a materialised table whose ``copies`` column is the row count per key.

    Keys with more rows than the target bucket size are spread across tasks by hashing ``salt_by``. There cannot be
    more hot keys than buckets, which bounds the size of the hot key broadcast.
    """
    n_buckets = _SHARES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = max((lookup_df.agg(F.sum("copies")).first()[0] or 0) / n_buckets, 1.0)
    lookup_df = lookup_df.withColumn("salts", F.ceil(F.col("copies") / bucket_size))
    hot_key_alias = temp_column_name()
    salts_alias = temp_column_name()
    hot_keys_df = lookup_df.filter("salts > 1").select(
        F.col(lookup_key).alias(hot_key_alias), F.col("salts").alias(salts_alias)
    )
    flagged_df = rows.join(
        F.broadcast(hot_keys_df), join_key == F.col(hot_key_alias), "left"
    )
    salted_key = F.struct(
        join_key.alias(lookup_key),
        F.coalesce(F.pmod(F.xxhash64(salt_by), salts_alias), F.lit(0)).alias("salt"),
    )
    salted_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return join_lookup(
        flagged_df, salted_key, salted_lookup_df, F.struct(lookup_key, "salt"), *columns
    ).drop(hot_key_alias, salts_alias)


def cast_id_to_long(name: str) -> Column:
    """Cast an integer id column to a 64-bit long."""
    return column(name).cast("long")


def settle(rows: DataFrame) -> DataFrame:
    """Stage an intermediate result as Parquet in the shared directory and let Spark clean up its shuffle files.

    A multi-phase job then only needs enough disk space for its largest phase. Spark exposes shuffle cleanup only as
    a session setting, which is enabled during the write. Concurrent queries in the same session also lose their
    shuffle files when they finish, so run those in a separate session.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stage_as_parquet(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and a ``variant`` hash that distinguishes rows with the same ``id``.

    Duplicate ids are detected from the id column alone. Only their rows are grouped, with map-side partial
    aggregation; all other rows pass through with variant 0. Null ids are treated as equal.
    """
    duplicate_ids_df = settle(
        rows.groupBy(F.col("id").alias("repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    defaults = {"copies": F.lit(1).cast("long"), "variant": F.lit(0).cast("long")}
    if duplicate_ids_df.isEmpty():
        return rows.withColumns(defaults)
    same_id = F.col("id").eqNullSafe(F.col("repeated"))
    deduplicated_df = (
        rows.join(duplicate_ids_df, same_id, "semi")
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
    )
    deduplicated_df = settle(
        deduplicated_df.withColumn("variant", F.xxhash64(*rows.columns))
    )
    return (
        rows.join(duplicate_ids_df, same_id, "anti")
        .withColumns(defaults)
        .unionByName(deduplicated_df)
    )


def restore_duplicates(rows: DataFrame) -> DataFrame:
    """Reverse ``deduplicate_with_counts``. Copies are generated in batches spread across tasks to avoid skew."""
    batch_offsets = F.sequence(
        F.lit(0).cast("long"),
        F.col("copies") - 1,
        F.lit(_COPIES_PER_BATCH).cast("long"),
    )
    batches_df = rows.withColumn("step", F.explode(batch_offsets)).repartition(
        "id", "variant", "step"
    )
    batch_size = F.least(
        F.col("copies") - F.col("step"), F.lit(_COPIES_PER_BATCH)
    ).cast("int")
    exploded_df = batches_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), batch_size))
    )
    return exploded_df.drop("copies", "variant", "step", "copy")
