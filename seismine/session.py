"""Spark session helpers: building a session, the shared work folder and lineage cuts.

Every job that must cut lineage or write intermediate output does so under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so a
checkpointed table survives the loss of any executor. Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "seismine",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE is on so that shuffle partitions are coalesced and skewed joins are split at run time;
    times are UTC; the web UI is off for batch runs. Jobs started side by side share the cores fairly.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.scheduler.mode": "FAIR",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which also roots every job's written output.

    The folder comes from ``spark.checkpoint.dir``. Only when that is unset and the session runs
    in local mode is a fresh temporary folder created for it; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seismine-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root of all job outputs and kept state: rule files, run logs, event tables, stream checkpoints.

    It is named by ``spark.seismine.outputDir``, and otherwise lies in the folder that
    ``spark.checkpoint.dir`` names. Both are the same in every application, so a later one finds what
    an earlier one left. A local session with neither setting uses its temporary folder.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.seismine.outputDir", None) or conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return root.rstrip("/") + "/outputs"


def job_output(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of job ``name`` for the input ``data_dir``; no other input writes there."""
    return f"{output_root(spark)}/{source_key(data_dir)}/{name}"


def source_key(data_dir: str) -> str:
    """A short stable name for an input folder, so that tables and stream checkpoints kept for
    one input are never merged with those of another."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used after the one full scan of a job has been reduced to a small table, and after each
    level of a level-wise miner: later stages read the checkpoint files, so plans stay short and a
    lost executor never forces a rescan of the raw input. An eager checkpoint computes and writes
    the rows in a single job.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
