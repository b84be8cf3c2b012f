"""SparkSession configuration tuned for these jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A monthly run generates several hundred classes; the default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Parsing costs far more than reading, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The streaming queries never evict keys, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("offblock").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
