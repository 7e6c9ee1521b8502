"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# splits skewed partitions at run time, and the session clock is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tunelink",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be on shared storage, and the jobs write
    their intermediate tables, stream progress and outputs below it. A
    local-mode session without the setting gets a fresh folder of its own;
    any other session without it is refused, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="tunelink-")
    sc.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        # Some sessions refuse run-time changes of core settings; the context's folder is what counts.
        pass
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors need the package there. It is zipped into
    the shared checkpoint folder, on whatever storage that is, and added with
    ``addPyFile``, which is how a cluster gets it without a separate install.
    """
    sc = spark.sparkContext
    key = "spark.tunelink.shippedPackage"
    if spark.conf.get(key, None) == sc.applicationId:
        return
    package = Path(__file__).resolve().parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(p for p in package.rglob("*") if p.suffix in (".py", ".sql")):
            archive.write(path, path.relative_to(package.parent))
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, '_code')}/{package.name}.zip")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(packed.getvalue())
    finally:
        out.close()
    sc.addPyFile(target.toString())
    spark.conf.set(key, sc.applicationId)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the stored copy.

    Used where a reduced intermediate table feeds several consumers: without it
    each consumer would recompute everything upstream (parsing the feed again).
    A reliable checkpoint also survives the loss of the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
