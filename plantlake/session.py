"""SparkSession builder with default configuration tuned for plantlake jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings never affect results. Payloads compress about 10x and are expensive to parse, so
# small inputs are split into more partitions than by default; large inputs are not affected.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Jobs run many short steps that share generated code. Cache the compiled code, and disable
    # the per-session class loader, which turns every class lookup into a remote call.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Limit the rows per batch, since each may contain a large payload or document.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("plantlake").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
