"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A local session for tests and benchmarks.

    Adaptive execution stays on so joins and partition counts adapt at run
    time; the UI is off because nothing here serves pages.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS,
    object storage). The setting is read from the session; callers that run
    without one (tests) set it themselves.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder."""
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once as a reliable checkpoint in the shared folder and cut its lineage.

    Used for intermediate tables read by several later steps (a labelled
    customer table joined back to its lines), so they are computed once and
    survive the loss of the executors that computed them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_conf(input_bytes: int, executor_cores_total: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings sized for a table of ``input_bytes`` on ``executor_cores_total`` cores.

    Input splits of 256 MB keep the task count of a 100 TB scan in the
    hundreds of thousands; the shuffle starts with enough partitions for
    ~128 MB each (at least two waves of tasks) and adaptive execution
    coalesces small ones and splits skewed ones at run time.
    """
    shuffle = max(2 * executor_cores_total, input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(int(shuffle)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
