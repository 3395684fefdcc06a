"""Where jobs write, and small durable markers on the cluster file system.

Tables and progress markers live under a folder the caller names, or else
under the shared ``spark.checkpoint.dir`` of the session.  Every run writes
into a folder of its own, so nothing is ever deleted to make room.  Markers
go through Hadoop's FileSystem API, so they work on any store Spark can
write to.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

from dropsight.session import CHECKPOINT_CONF, checkpoint_root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because task output must land on
    shared storage.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="dropsight-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A folder path no earlier run used: ``<base>/<name>/<time>-<id>``."""
    root = base or f"{ensure_checkpoint_dir(spark).rstrip('/')}/dropsight"
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or replace a small file atomically: write a hidden file, then rename it."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # A plain rename onto an existing file fails on HDFS.
    how = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(tmp), fs.makeQualified(p), options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Partition folders ``depth`` levels below ``folder``, as paths relative to it."""
    fs, p = _fs(spark, f"{folder}/{'/'.join(['*=*'] * depth)}")
    found = fs.globStatus(p) or []
    return sorted("/".join(str(s.getPath()).split("/")[-depth:]) for s in found)
