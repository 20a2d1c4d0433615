"""Publish the labelled panel and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from banktremor.operators.cleaning import quoted
from banktremor.operators.fundamentals import KEY
from banktremor.operators.panel import label_panel
from banktremor.plans.fundamentals.panel import fundamentals_clean, labeled_panel
from banktremor.sources.keyed_table import KeyedTable
from banktremor.sources.outputs import Outputs, publish_panel, read_panel
from banktremor.workspace import materialize, new_scratch_path


def panel_publish_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel twice to exercise overwriting, then reload it and aggregate by file format and year."""
    outputs = Outputs.scratch(spark, "publish")
    panel = materialize(labeled_panel(spark, data_dir))
    publish_panel(panel, outputs)
    publish_panel(panel, outputs)
    parquet_df = read_panel(outputs).withColumn("file_format", F.lit("parquet"))
    csv_df = read_panel(outputs, csv_schema=panel.schema).withColumn(
        "file_format", F.lit("csv")
    )
    return (
        parquet_df.unionByName(csv_df)
        .groupBy("file_format", "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("bad_year").alias("n_bad"),
            F.count("droa").alias("n_droa"),
            F.sum("asset").alias("total_asset"),
            F.min("droa").alias("min_droa"),
            F.coalesce(F.sum(F.length("remark")), F.lit(0)).alias("remark_chars"),
        )
    )


def panel_table(spark: SparkSession, path: str, schema: StructType) -> KeyedTable:
    """Return a labelled panel table that supports upserts and is partitioned by year."""
    return KeyedTable(spark, path, schema, KEY, F.col("year"))


def upsert_financials(table: KeyedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert cleaned fundamentals into a stored panel and return the inserted or updated rows.

    Only areas present in ``updates_df`` are recomputed. A new ROA change shifts its area's threshold, so existing
    rows can change too. ``change_kind`` is 'inserted' for new rows, 'relabeled' if the label differs from
    ``old_bad_year``, or 'revised' if a restatement changed other values. The operation is idempotent.
    """
    existing_df = materialize(
        table.read().join(updates_df.select("stname"), "stname", "left_semi")
    )
    retained_df = existing_df.select(*map(quoted, updates_df.columns)).join(
        updates_df.select(*KEY), list(KEY), "left_anti"
    )
    row_struct = F.struct(*map(quoted, existing_df.columns))
    previous_df = existing_df.select(*KEY, row_struct.alias("_before"))
    change_kind = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before.bad_year") != F.col("bad_year"), "relabeled")
        .when(F.col("_before") != row_struct, "revised")
    )
    changes_df = materialize(
        label_panel(retained_df.unionByName(updates_df))
        .join(previous_df, list(KEY), "left")
        .withColumns(
            {"change_kind": change_kind, "old_bad_year": F.col("_before.bad_year")}
        )
        .filter(F.isnotnull("change_kind"))
        .drop("_before")
    )
    table.upsert(changes_df.drop("change_kind", "old_bad_year"))
    return changes_df


def panel_new_year_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest year into a panel built from prior years, and report the inserted and relabelled rows."""
    fundamentals = materialize(fundamentals_clean(spark, data_dir).drop("row_id"))
    is_latest = F.col("year") == fundamentals.select(F.max("year")).first()[0]
    prior_panel = label_panel(fundamentals.filter(~is_latest))
    table = panel_table(spark, new_scratch_path(spark, "panel"), prior_panel.schema)
    table.upsert(prior_panel)
    changes_df = upsert_financials(table, fundamentals.filter(is_latest))
    return changes_df.select(
        *KEY, "change_kind", "old_bad_year", "bad_year", "droa", "severity"
    )
