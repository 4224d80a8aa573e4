"""SparkSession setup for the CLI. Library functions accept any session."""

from pyspark.sql import SparkSession

# Default configuration for these jobs. None of these settings affect results.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use Kryo because tree training shuffles one histogram object per node.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Unlike legacy INT96, this encoding has row-group statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, which codegen produces for expressions over dozens of columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` master is used."""
    builder = SparkSession.builder.appName("wingtally").config(
        map=_DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
