"""Path helpers on the cluster file system (HDFS, object stores, local).

Paths are resolved through the Hadoop file system of the session, so the same
code works for ``hdfs://``, ``s3a://`` and ``file:`` paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme, authority, absolute path)."""
    return _hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def contains(outer: str, inner: str) -> bool:
    """True when qualified path ``inner`` equals ``outer`` or lies below it."""
    outer = outer.rstrip("/")
    return inner == outer or inner.startswith(outer + "/")


def check_output_path(spark: SparkSession, output: str, inputs: list[str]) -> str:
    """Refuse an output path that equals, contains or lies inside one of the inputs.

    Replacing such a path would take the input away before it is read, or
    leave an output that the next run reads as input.  Returns the qualified
    output path.
    """
    out = qualify(spark, output)
    for path in inputs:
        src = qualify(spark, path)
        if contains(out, src):
            raise ValueError(f"output path {output!r} equals or contains input path {path!r}")
        if contains(src, out):
            raise ValueError(f"output path {output!r} lies inside input path {path!r}")
    return out


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Give a folder another name on the same file system."""
    fs, source = _hadoop_path(spark, old)
    if not fs.rename(source, _hadoop_path(spark, new)[1]):
        raise OSError(f"could not rename {old!r} to {new!r}")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine that names none uses a folder under its warehouse
    directory.  On a cluster that folder could be local to each machine, so
    the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_seqstats_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared scratch root."""
    return f"{scratch_root(spark)}/seqstats-{name}-{uuid.uuid4().hex}"
