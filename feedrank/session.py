"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach, so it
    is read from the session and never invented.  Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) before running feedrank jobs on a cluster"
        )
    path = tempfile.mkdtemp(prefix="feedrank-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


# folders handed out by new_work_dir in this process; only these may be removed
_CREATED: set[str] = set()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder.

    Jobs that store tables but were given no location write here; a fresh
    folder per call means a run never touches another run's output.
    """
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/feedrank-{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.add(path)
    return path


def release(df: DataFrame) -> None:
    """Remove the folder behind a DataFrame returned by :func:`cut_lineage`,
    once nothing will read it again.

    Only folders created by :func:`new_work_dir` in this process are removed;
    anything else is left alone.
    """
    path = getattr(df, "_feedrank_path", None)
    if path is None or path not in _CREATED:
        return
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
    _CREATED.discard(path)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used between iterations and wherever a result feeds several branches or
    must not be recomputed differently.  The plan runs once; the copy is
    columnar and compressed, so later reads prune columns and adaptive
    execution sees its real size.  Shared storage survives the loss of
    executors, unlike a local checkpoint.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._feedrank_path = path
    return out


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-file helpers can use the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p)]


__all__ = ["shared_dir", "new_work_dir", "cut_lineage", "local_path", "path_exists", "list_dir"]


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Pandas UDF kernels are pickled by reference to their modules, so executors
    must be able to import ``feedrank``.  The package is zipped on the driver
    and distributed with ``addPyFile``, which works for local and cluster
    deployments alike.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="feedrank-lib-"), "feedrank.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)
