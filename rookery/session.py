"""Session helpers: a tuned local session for tests and scripts, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "rookery", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    AQE stays on so joins against small aggregates become broadcasts only after
    Spark has measured them, and shuffle partitions are coalesced at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.python.worker.reuse", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at shared storage and is only read.
    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    folder is created and registered so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="rookery-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


#: Folders that this process named, which nobody else writes to.
_MADE: set[str] = set()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job's outputs."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``work_folder`` that is no longer needed; any other path is refused."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this run")
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
    _MADE.remove(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's FileSystem so any store works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders directly under ``root`` (empty when it does not exist)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def finished(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables directly under ``root`` that were written to the end, in name order."""
    return sorted(name for name in list_dirs(spark, root) if path_exists(spark, f"{root}/{name}/_SUCCESS"))


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path by which Python opens a file of the shared storage; None if only Spark reads that store."""
    fs, hpath = _fs(spark, path)
    uri = fs.makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def tasks_at_once(spark: SparkSession) -> int:
    """How many tasks are sure to run at the same time; 0 if Spark may take executors away."""
    conf = spark.sparkContext.getConf()
    if conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return 0
    cores = spark.sparkContext.defaultParallelism
    if conf.contains("spark.default.parallelism"):  # then that number says nothing about cores
        executors = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().size() - 1
        cores = executors * int(conf.get("spark.executor.cores", "1"))
    return cores // int(conf.get("spark.task.cpus", "1"))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a folder through Hadoop's FileSystem (atomic on HDFS and local disks)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def publish(df: DataFrame, out: str, name: str) -> None:
    """Write ``df`` to the folder ``out/name`` unless that exists, through a staging folder and a rename."""
    spark = df.sparkSession
    final = f"{out}/{name}"
    if path_exists(spark, final):
        return
    staging = f"{out}/_staging/{name.replace('/', '_')}-{uuid.uuid4().hex[:10]}"
    df.write.mode("errorifexists").parquet(staging)
    if not rename(spark, staging, final) and not path_exists(spark, final):
        raise RuntimeError(f"could not publish {final}")


def path_stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Modification time, total length and number of files of a table, to tell whether it has changed."""
    fs, hpath = _fs(spark, path)
    content = fs.getContentSummary(hpath)
    return fs.getFileStatus(hpath).getModificationTime(), content.getLength(), content.getFileCount()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs that run library code in Python workers (the boosted-tree passes,
    scoring and explanation) call this once per Spark context.  A zip of the
    package is built on the driver and added with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="rookery-pyfiles-")
    archive = os.path.join(out_dir, "rookery.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.join("rookery", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
