"""Session helpers: building a session and locating the shared work folders.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that write
files (reports, cleaned tables, streaming state) write below one work folder.
Both live in the folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.revmine.outputDir"


def build_session(master: str = "local[*]", app_name: str = "revmine", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    A local session with neither gets a new temporary folder; a cluster
    session must be configured, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="revmine-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, reports and stream state.

    ``spark.revmine.outputDir`` wins; otherwise a folder in ``spark.checkpoint.dir``
    that stays the same from session to session, so that jobs find their state again.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        return f"{shared.rstrip('/')}/revmine-output"
    root = checkpoint_root(spark).rstrip("/")
    return root + "-output"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path below the output root, e.g. ``job_path(spark, "state_ranking", "csv")``."""
    return "/".join([output_root(spark)] + [p.strip("/") for p in parts])


def state_path(spark: SparkSession, name: str, source: str) -> str:
    """Where job ``name`` keeps its state about the table at ``source``.

    Each source has a state of its own. A table that is a single file gets a new
    one when the file is replaced; a folder keeps its state as files are added.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    version = str(status.getModificationTime()) if status.isFile() else "folder"
    return job_path(spark, name, hashlib.sha256(f"{status.getPath()} {version}".encode()).hexdigest()[:24])


def run_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new folder for one run of a job: ``<base or output root/name>/run-<time>-<id>``.

    Jobs never overwrite or delete earlier output: each run writes below a
    folder of its own, so a rerun leaves the tables of earlier runs as they were.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    parent = base.rstrip("/") if base else job_path(spark, name)
    return f"{parent}/run-{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run its pandas steps.

    Zips the installed package once per Spark application and adds it with
    ``addPyFile``, so grouped pandas functions work on executors whatever
    their working folder, as when submitting with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="revmine-pyfiles-"), "revmine.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
