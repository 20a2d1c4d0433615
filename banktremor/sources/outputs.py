"""The output directory where jobs write their results and downstream jobs read them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from banktremor import filesystem
from banktremor.errors import InputError, MissingDataError, OutputExistsError
from banktremor.operators.cleaning import available_columns, quoted
from banktremor.operators.fundamentals import KEY
from banktremor.sources.csv_files import CSV_DIALECT
from banktremor.workspace import materialize, new_scratch_path

PANEL = "area_year_panel"

# Spark creates this marker file when a write completes, if the option below is enabled.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# An empty field is always read as null. Using a Unicode noncharacter as nullValue preserves "" as an empty string.
_UNUSED_NULL_MARKER = chr(0xFFFE)


@dataclass(frozen=True)
class Outputs:
    """Reads and writes named outputs, each in a ``<name>.parquet`` or ``<name>.csv`` subdirectory of ``folder``.

    Writing to an existing output raises an error unless ``overwrite`` is set. Other contents of the
    directory are never modified.
    """

    spark: SparkSession
    folder: str
    overwrite: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Outputs":
        """Return an instance backed by a new, unique directory in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, prefix), overwrite=True)

    def path(self, name: str, file_format: str) -> str:
        """Return the path of an output."""
        return f"{self.folder.rstrip('/')}/{name}.{file_format}"

    def write_parquet(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, partitioned by ``partition_by``, and return a DataFrame that reads it back.

        Partitioned data is rebalanced first, so a large partition gets many files and a small one gets one.
        """
        df = self._computed_before_replacing(df, name, "parquet")
        balanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        self._save(balanced_df.write.partitionBy(*partition_by), name, "parquet")
        return self.read_parquet(name, df.schema).select(*map(quoted, df.columns))

    def write_csv(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as CSV with a header. If it is sorted, the part file names follow the sort order."""
        self._save(
            self._computed_before_replacing(df, name, "csv").write.options(
                **_CSV_OPTIONS
            ),
            name,
            "csv",
        )

    def require_writable(self, name: str, file_format: str = "parquet") -> None:
        """Raise if the output exists and ``overwrite`` is off. Long-running jobs call this first to fail fast."""
        if not self.overwrite and filesystem.exists(
            self.spark, self.path(name, file_format)
        ):
            raise OutputExistsError(
                f"{self.path(name, file_format)} exists already; ask to overwrite it"
            )

    def has_parquet(self, name: str) -> bool:
        """Return whether the Parquet output exists and has a success marker."""
        return filesystem.exists(
            self.spark, f"{self.path(name, 'parquet')}/{SUCCESS_FILE}"
        )

    def read_parquet(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet output. An empty partitioned output has no data files, so no columns can be inferred."""
        path = self._finished(name, "parquet")
        if schema is None and filesystem.list_directory(self.spark, path) == [
            SUCCESS_FILE
        ]:
            return self.spark.range(0).select()
        return (
            self.spark.read if schema is None else self.spark.read.schema(schema)
        ).parquet(path)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read an output written by ``write_csv``. Values round-trip exactly."""
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "enforceSchema": False,
            "nullValue": _UNUSED_NULL_MARKER,
        }
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .csv(self._finished(name, "csv"))
        )

    def _computed_before_replacing(
        self, df: DataFrame, name: str, file_format: str
    ) -> DataFrame:
        """Materialize ``df`` before an overwrite, so a failed computation leaves the existing output readable."""
        will_overwrite = self.overwrite and filesystem.exists(
            self.spark, self.path(name, file_format)
        )
        return materialize(df) if will_overwrite else df

    def _save(self, writer: DataFrameWriter, name: str, file_format: str) -> None:
        self.require_writable(name, file_format)
        mode = "overwrite" if self.overwrite else "errorifexists"
        writer.options(**SUCCESS_MARKER_OPTIONS).save(
            self.path(name, file_format), file_format, mode
        )

    def _finished(self, name: str, file_format: str) -> str:
        path = self.path(name, file_format)
        if not filesystem.exists(self.spark, f"{path}/{SUCCESS_FILE}"):
            raise MissingDataError(
                f"There is no complete '{name}' at {path}; run the job that writes it first"
            )
        return path


def store_panel_by_year(panel: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the panel partitioned by year to allow partition pruning, and return the stored copy."""
    return outputs.write_parquet(panel, PANEL, ["year"])


def export_panel(stored_panel: DataFrame, outputs: Outputs) -> None:
    """Export the stored panel as CSV, globally sorted by area and year."""
    outputs.write_csv(
        stored_panel.orderBy(*available_columns(stored_panel, KEY)), PANEL
    )


def publish_panel(panel: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the panel as Parquet, export that copy as CSV, and return the Parquet-backed DataFrame."""
    stored_panel = outputs.write_parquet(panel, PANEL)
    export_panel(stored_panel, outputs)
    return stored_panel


def read_panel(outputs: Outputs, csv_schema: StructType | None = None) -> DataFrame:
    """Read the panel, from CSV if ``csv_schema`` is given. Raise if it is missing or has no valid year."""
    panel = (
        outputs.read_parquet(PANEL)
        if csv_schema is None
        else outputs.read_csv(PANEL, csv_schema)
    )
    if "year" not in panel.columns or panel.select("year").dropna().isEmpty():
        raise InputError(f"The panel in {outputs.folder} has no valid year")
    return panel.select(
        *available_columns(panel, KEY),
        *[quoted(name) for name in panel.columns if name not in KEY],
    )
