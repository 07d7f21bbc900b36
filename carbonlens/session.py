"""Session set-up and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


# Settings for a large cluster reading tens of terabytes: many initial
# shuffle partitions that AQE coalesces to ~256 MB each, skewed partitions
# split, 512 MB scan splits, and a broadcast limit that keeps the project
# dimension shuffled once it is large.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
}


def build_session(master: str | None = None, app_name: str = "carbonlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  profile: str = "local") -> SparkSession:
    """A session with UTC time, AQE (skew join, partition coalescing) and no web UI.

    ``profile='cluster'`` adds ``CLUSTER_CONF``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if profile == "cluster":
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their side outputs and stream progress beneath it.  It must
    be a folder every executor can reach (HDFS, object store, shared mount).
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("spark.checkpoint.dir is not set; set it to a shared folder "
                         "or pass an explicit output folder")
    return d.rstrip("/")
