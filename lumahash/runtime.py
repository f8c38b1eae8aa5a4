"""Session-level helpers: shipping this package to Python workers and
choosing shared scratch folders.

Jobs that cut lineage or stage files need a folder every executor can reach.
That folder comes from the session's ``spark.checkpoint.dir``; on a cluster it
must be set by whoever configures the cluster.  Only a local-mode session
without one gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()
_local_scratch: dict[str, str] = {}
_scope = threading.local()     # .made: folders named in the open temporary_tables block

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make ``lumahash`` importable by Python workers, once per application.

    Workers may start in another directory than the driver, so the package is
    zipped and added with ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        if not os.path.isdir(PACKAGE_DIR):
            # Imported from an archive that was shipped with the application.
            _shipped.add(app)
            return
        folder = tempfile.mkdtemp(prefix="lumahash-pkg-")
        target = os.path.join(folder, "lumahash.zip")
        root = os.path.dirname(PACKAGE_DIR)
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, dirs, files in os.walk(PACKAGE_DIR):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(target)
        _shipped.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  When neither is set and Spark runs in local mode, a private
    folder is created and registered; on a cluster this is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if conf:
        sc.setCheckpointDir(conf)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    with _lock:
        folder = _local_scratch.get(sc.applicationId)
        if folder is None:
            folder = tempfile.mkdtemp(prefix="lumahash-ckpt-")
            _local_scratch[sc.applicationId] = folder
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    path = "%s/lumahash-%s-%s" % (checkpoint_root(spark).rstrip("/"), name, uuid.uuid4().hex[:12])
    if getattr(_scope, "made", None) is not None:
        _scope.made.append(path)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made earlier in the same run."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, the folders that :func:`scratch_path` and
    :func:`materialize` made in it.  Results must be written elsewhere by then."""
    outer, _scope.made = getattr(_scope, "made", None), []
    try:
        yield
    finally:
        made, _scope.made = _scope.made, outer
        for path in made:
            delete_folder(spark, path)


def prepare(spark: SparkSession) -> SparkSession:
    """Ship the package; every public job calls this before planning."""
    ship_package(spark)
    return spark


def materialize(df, name: str):
    """Write ``df`` once to a new Parquet table under the checkpoint root and
    return it read back.  Used where a result is reused several times (the
    hash stage is costly) or to cut the lineage of an iterative job, so a lost
    executor recomputes from this table rather than from the start."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
