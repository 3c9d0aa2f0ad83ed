"""Session settings and the shared output folder.

Jobs that write tables put them under the folder that the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a
table written there survives the loss of any one of them.
"""

from __future__ import annotations

import hashlib
import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time (a small side becomes a broadcast only after
# its real size is known) and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cataloglab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). In local mode, where one machine
    runs every executor, a fresh local folder is set when neither is;
    on a cluster this raises instead, since a machine-local folder would
    not survive an executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        # One machine holds every executor, so a local folder is shared.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cataloglab-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder that all "
        "executors share before running jobs that write tables")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared folder."""
    return os.path.join(shared_dir(spark), "cataloglab", *parts)


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A job's default output folder for one data folder, so that runs on
    different data never replace each other's results."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return job_dir(spark, *parts, tag)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set.

    Only a single machine may fall back; on a cluster the folder comes from
    the cluster's own settings, and this raises when it is not set.
    """
    local = spark.sparkContext.master.split("[")[0] == "local"
    if local and not (spark.conf.get("spark.checkpoint.dir", None)
                      or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def ship_package(spark: SparkSession) -> str:
    """Make this package importable in executor Python workers.

    Zips the installed package on the driver and hands it to
    ``SparkContext.addPyFile``, which copies it to every executor, as
    ``--py-files`` would. Needed by the jobs that run Python per partition
    (training and scoring). Returns the path of the zip.
    """
    import tempfile
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="cataloglab-"), "cataloglab.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(target)
    return target


_SHIPPED: set[str] = set()


def ensure_shipped(spark: SparkSession) -> None:
    """Ship the package to the executors once per application."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        ship_package(spark)
        _SHIPPED.add(app)


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in a new folder under the shared folder and
    continue from the stored rows. This cuts the lineage, survives executor
    loss, and is much cheaper than an RDD checkpoint of the same rows."""
    import uuid

    spark = df.sparkSession
    target = job_dir(spark, "stage", uuid.uuid4().hex)
    df.write.parquet(target)
    return spark.read.parquet(target)


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """A session setting that holds for the jobs run in here."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def run_concurrently(jobs: list, max_workers: int | None = None) -> list:
    """Run independent Spark actions from threads, so their jobs share the
    cluster instead of queueing one after another; returns their results in
    order and raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=max_workers or len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
