"""Spark session set-up and the shared work folder.

Every result in this library is a function of the data, not of the session's
time zone: time arithmetic works on epoch microseconds. The session builder
still pins UTC so that timestamps print the way the reports describe them.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


_PARTITION_BYTES = 128 << 20


def partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for about 128 MiB each, and at least two per core.

    Adaptive execution coalesces partitions that turn out small, so erring high
    costs little, while too few partitions spill at scale.
    """
    return max(2 * cores, -(-input_bytes // _PARTITION_BYTES))


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution coalesces small shuffle partitions towards 128 MiB and
    splits skewed ones at run time; scans read files in 128 MiB splits. Pass
    ``shuffle_partitions`` (see :func:`partitions_for`) to size the initial
    shuffle for the data. The UI stays off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(_PARTITION_BYTES),
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Keyed state asks the executor for each key's state; local sockets answer faster than TCP.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_batches(spark: SparkSession) -> None:
    """From now on, let this session hand rows to Python in batches of at most 4 MiB.

    An executor holds each batch several times, once more in every Python worker. Spark's own
    limit is 10,000 rows or 64 MiB, which for whole documents takes hundreds of megabytes.
    Results do not depend on it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext (``setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting. Jobs that write intermediate tables or
    streaming checkpoints put them below this folder, so they survive the loss
    of an executor. A session that runs in this process alone gets a temporary
    folder if none is set; on a cluster a missing folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared file system "
            "path) or call SparkContext.setCheckpointDir before running this job")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tidemark-{purpose}-{uuid.uuid4().hex[:12]}"
