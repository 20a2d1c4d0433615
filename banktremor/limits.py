"""Driver memory checks for fitted models whose size depends on the data."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from banktremor.operators.joins import size_in_bytes

DRIVER_MEMORY_KEY = "spark.driver.memory"


def require_driver_memory(spark: SparkSession, n_bytes: int, label: str) -> None:
    """Raise a ``MemoryError`` naming the setting to increase if ``n_bytes`` exceeds the configured driver memory."""
    memory_limit = spark.sparkContext.getConf().get(DRIVER_MEMORY_KEY, "1g")
    if (
        n_bytes
        > spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb(
            memory_limit
        )
        << 20
    ):
        raise MemoryError(
            f"Raise {DRIVER_MEMORY_KEY} from {memory_limit}: {label} would take {n_bytes / 2**20:,.0f} MiB"
        )


def collect_with_size_check(df: DataFrame, label: str) -> pa.Table:
    """Collect a model's DataFrame as an Arrow table after checking that it fits in driver memory. Scans it twice."""
    require_driver_memory(
        df.sparkSession, df.select(size_in_bytes("*")).first()[0], label
    )
    return df.toArrow()
