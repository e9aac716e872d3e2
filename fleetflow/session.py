"""SparkSession setup, checkpointing and execution tuning helpers."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 16 * 1024**2
SMALL_WRITE_BYTES = 128 * 1024**2
MAX_CONCURRENT_JOBS = 4
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS_PER_TASK = 64

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_unsorted_writers: Counter[SparkSession] = Counter()
_unsorted_writers_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("fleetflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``) shared by all executors.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/fleetflow-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def computed_once(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` for the duration of the block so that downstream queries reuse it."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes in the block skip the sort.

    By default, each task sorts its rows by partition column, using many times the output size in
    memory. Here it sorts only the rows remaining once ``MAX_FILE_WRITERS_PER_TASK`` files are open.

    Unsetting the config can fail a running write, so only the last block to exit unsets it. An
    existing session value is preserved; set one if other threads write outside such a block.
    """
    with _unsorted_writers_lock:
        owns_conf = (
            spark in _unsorted_writers
            or spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
        )
        if owns_conf:
            spark.conf.set(MAX_FILE_WRITERS_KEY, MAX_FILE_WRITERS_PER_TASK)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        with _unsorted_writers_lock:
            if owns_conf:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(MAX_FILE_WRITERS_KEY)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is within ``BROADCAST_LIMIT_BYTES``.

    Larger DataFrames are left to the planner, which shuffles them and handles skew at runtime.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from query plan statistics, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin, before a step that is expensive for its input size.

    The partition count is explicit because AQE would otherwise coalesce partitions by size.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if _is_local_mode(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(num_partitions, *keys)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool. Use when one job would leave most cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
