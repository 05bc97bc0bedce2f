"""Session construction and the shared working folder for written artifacts.

Jobs that persist intermediate tables, models or stream checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``, so every
executor sees them and a lost executor can be replaced without losing work.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.riskflow.workspace"


def _code_digest() -> str:
    """Digest of this library's source, so artifacts built by other code are never reused."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha256()
    for folder, _dirs, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                digest.update(os.path.relpath(path, root).encode())
                with open(path, "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()


CODE_DIGEST = _code_digest()


def build_session(master: str | None = None, app_name: str = "riskflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without Spark's per-context suffix.

    ``spark.checkpoint.dir`` wins; otherwise the folder given to
    ``setCheckpointDir``.  On a local master with neither, one stable folder
    under the system temporary folder is used and registered.  On a cluster
    an unset folder is an error: a machine-local path would not be visible to
    the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-context folder; artifacts are shared across contexts.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs")
    # One stable folder per machine in local mode, so artifacts keyed by their
    # inputs (fitted models, stream checkpoints) are reused by later sessions.
    configured = os.path.join(tempfile.gettempdir(), "riskflow-checkpoints")
    sc.setCheckpointDir(configured)
    return configured


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder for tables, models and checkpoints.

    ``spark.riskflow.workspace`` wins when set; otherwise the folder sits
    beside the session's checkpoint folder.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/riskflow"
        spark.conf.set(WORKSPACE_CONF, root)
    return "/".join([root.rstrip("/"), *parts])


def source_workspace(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A path under the shared working folder for what a job makes of one source path: the same on every run."""
    return workspace(spark, kind, f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def file_list(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file at or below ``path`` with its length and time of writing; nothing where ``path`` does not exist.

    Files and folders that readers skip, such as the ``_SUCCESS`` mark that every write renews, are left out.
    """
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return {}
    found, files, top = {}, fs.listFiles(jpath, True), len(fs.getFileStatus(jpath).getPath().toString())
    while files.hasNext():
        status = files.next()
        name = status.getPath().toString()
        if not any(part.startswith((".", "_")) and "=" not in part for part in name[top:].split("/")):
            found[name] = f"{status.getLen()}|{status.getModificationTime()}"
    return found


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short key for a set of input tables, from their file listing.

    Lets a job reuse an artifact (a fitted model) built from exactly the same
    files by the same library code, and rebuild it when any input file or any
    source file of the library changes.
    """
    digest = hashlib.sha256(CODE_DIGEST.encode())
    for path in paths:
        digest.update(path.encode())
        for name, state in sorted(file_list(spark, path).items()):
            digest.update(f"{name}|{state}".encode())
    return digest.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))

