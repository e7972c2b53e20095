"""Where jobs keep intermediate and durable state.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage so that a lost executor or a restarted job can find the files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs durable scratch space but none is configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session's cluster."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a shared folder before running this job"
        )
    return root.rstrip("/")


_made_here: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/agora-{purpose}-{uuid.uuid4().hex}"
    _made_here.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` named in this process and that nothing reads any more."""
    if path not in _made_here:
        raise ValueError(f"not a scratch folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made_here.discard(path)


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Session settings these jobs are planned for; the caller applies them.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (a question with a tenth of all likes) and turns a join into a
    broadcast only once the runtime size of one side is known to be small.
    Size ``shuffle_partitions`` so one partition holds a few hundred MB at the
    largest input: at 100 TB that is on the order of tens of thousands.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }
