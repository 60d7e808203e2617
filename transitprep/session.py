"""Session settings and shared output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Arrow batches are capped by rows and by bytes
# because one row of a schedule archive table carries a whole zip file.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution keep small shuffles spread over the cores instead of one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "transitprep",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, also used for ``DataFrame.checkpoint``.

    Written tables that cut lineage, quarantine tables and default outputs go
    below it.  On a cluster it has to be set.  A local session runs on one
    machine, so it may go without and then uses its warehouse folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not context.master.startswith("local"):
                raise ValueError("spark.checkpoint.dir is not set; name a folder that the driver and all executors share")
            path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_transitprep_checkpoints"
        context.setCheckpointDir(path)
    return context.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Fresh folder for the results of one run of a named job, so a later run leaves earlier results readable."""
    base = spark.conf.get("spark.transitprep.output.dir", None) or f"{shared_dir(spark)}/transitprep-output"
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Fresh folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/transitprep-scratch/{name}-{uuid.uuid4().hex[:12]}"
