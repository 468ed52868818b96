"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave the setting out. It gets a temporary
    folder, which lasts until the process ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyrisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for the outputs of a single run."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to avoid recomputing it on each read."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialise a wide DataFrame as Parquet, for compression and column pruning."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
