"""Session-level helpers: where jobs may write, and listing written folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for snapshots, checkpoints and result tables.

    Reads ``spark.checkpoint.dir`` from the session.  On a cluster this must
    name a folder every executor can reach, so an unset value is an error
    there.  In local mode an unset value is replaced by a fresh temporary
    folder, which is then also set as the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (for example "
            "on HDFS or object storage) so jobs can write snapshots and checkpoints"
        )
    path = tempfile.mkdtemp(prefix="metricloom-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def file_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files at ``path``.

    It changes when the table stored there does, and is read without opening a file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, seen = fs.listFiles(hpath, True), []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:32]


def publish(spark: SparkSession, path: str, name: str) -> str:
    """Give the finished folder ``path`` its final ``name`` and return where it is now.

    If another run was faster, its folder keeps the name and ``path`` stays.
    """
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(name)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return name if not fs.exists(target) and fs.rename(source, target) else path
