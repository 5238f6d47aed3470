"""Session settings and the shared work folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# broadcast of small sides, partition coalescing and skew splitting).
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.orc.compression.codec": "snappy",
    # Checkpointed intermediates (shared merged reports) are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "stillwater") -> SparkSession:
    """A session for local runs and tests; on a cluster use the launcher's session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the settings the jobs depend on (UTC times) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, which is then registered as the
    session's checkpoint directory; a cluster session without it is an error,
    because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="stillwater-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the work root."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (state functions run there).

    When the package is installed on every node this is harmless; otherwise
    the package is zipped once per session into the work root and added with
    ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    if root.startswith("file:") or root.startswith("/"):
        target = new_work_dir(spark, "pyfiles").replace("file:", "")
        os.makedirs(target, exist_ok=True)
    else:
        # addPyFile serves the archive to executors from the driver, so a
        # driver-side folder is enough when the work root is remote storage.
        target = tempfile.mkdtemp(prefix="stillwater-pyfiles-")
    archive = os.path.join(target, "stillwater.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
