"""Session settings the library relies on, and the shared folder jobs write to."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that results rely on, whatever the session's own defaults.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
# Further settings for sessions that run inside this process.
LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session for command-line runs and tests.

    Without ``master`` the session runs where it was submitted, with the submitted settings;
    only those that results rely on are set.
    """
    settings = dict(REQUIRED_CONF)
    if master:
        settings |= LOCAL_CONF | {"spark.master": master}
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings |= {k: str(v) for k, v in conf.items()}
    return SparkSession.builder.appName("kubecast").config(map=settings).getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is required.  Only a local-mode
    session without the setting gets a fresh folder of its own, which is then registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="kubecast-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint folder for one job's outputs.

    With ``fresh`` a new, unique sub-folder is returned, so a run never touches an older one.
    """
    base = f"{checkpoint_dir(spark)}/kubecast/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base

