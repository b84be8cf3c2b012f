"""Job directories: scratch space shared by all executors, and the root for persistent output."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.offblock.outputDir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="offblock-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for this run's intermediate data."""
    return f"{get_shared_dir(spark)}/offblock/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """The caller's output folder, or else the job's own under ``spark.offblock.outputDir``.

    With neither, the job is a trial run whose results go to scratch space.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    return output_dir or (
        f"{root.rstrip('/')}/{job_name}" if root else new_scratch_dir(spark, job_name)
    )


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame by checkpointing it to the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
