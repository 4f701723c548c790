"""Session-level plumbing shared by the jobs: table loading, output folders,
checkpoint folders, shipping the package to Python workers and size-checked
broadcasts."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()
_lock = threading.Lock()

# Broadcast a side only when its measured size stays under this many bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def ship_package(spark: SparkSession) -> None:
    """Make `whisker` importable on every Python worker of a local session.

    Arrow kernels are pickled by reference, so Python workers must import the
    package. In local mode the package is zipped once per context and added
    with addPyFile. On a cluster the application ships it (--py-files or an
    installed wheel), and nothing is written here; `whisker.ship=false`
    turns this off in local mode too.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if not sc.master.startswith("local"):
        return
    if (_conf(spark, "whisker.ship") or "true").lower() == "false":
        return
    with _lock:
        if key in _shipped:
            return
        folder = tempfile.mkdtemp(prefix="whisker-ship-")
        archive = os.path.join(folder, "whisker.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(_PACKAGE_DIR):
                if "__pycache__" in root:
                    continue
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(_PACKAGE_DIR))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _shipped.add(key)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in spark.checkpoint.dir.

    When the session names none, a `_checkpoints` folder under the output
    root (the warehouse) is used. The context's checkpoint directory is set
    from it when unset, so that DataFrame.checkpoint() works.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if root is None and current.isDefined():
        root = current.get()
    if root is None:
        root = f"{output_root(spark)}/_checkpoints"
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    `whisker.output.dir` when set, else the session's warehouse folder.
    """
    root = _conf(spark, "whisker.output.dir") or _conf(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError("set whisker.output.dir or spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_name() -> str:
    """A name that no other run uses."""
    return uuid.uuid4().hex[:12]


def stream_path(tables_dir: str, name: str) -> str:
    """Where a stream reads an input table. Streams take folders or patterns;
    this pattern fits the table's name alone, be it a file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the output root."""
    return f"{output_root(spark)}/whisker/{job}/{new_name()}"


def checkpoint_folder(spark: SparkSession, job: str) -> str:
    """A fresh streaming-checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/whisker/{job}/{new_name()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Survives executor loss, unlike a local checkpoint. The rows are cached
    while the checkpoint is written, so the plan (often an Arrow map) runs
    once rather than once for the job and again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def measured_bytes(df: DataFrame, column_bytes) -> int:
    """Exact byte size of a DataFrame, summed on the executors.

    `column_bytes` is a Column giving the bytes of one row; only a single
    number reaches the driver.
    """
    row = df.agg(F.coalesce(F.sum(column_bytes), F.lit(0)).alias("b")).first()
    return int(row["b"])


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes a side may measure and still be broadcast: `whisker.broadcast.limit`
    when set, else BROADCAST_LIMIT_BYTES."""
    value = _conf(spark, "whisker.broadcast.limit")
    return int(value) if value else BROADCAST_LIMIT_BYTES


def fits_broadcast(df: DataFrame, column_bytes, limit: int | None = None) -> bool:
    """True when the measured size of `df` stays under the broadcast limit."""
    if limit is None:
        limit = broadcast_limit(df.sparkSession)
    return measured_bytes(df, column_bytes) <= limit


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy Python maps at least one partition per core.

    A file table stored as a few large row groups scans as a few tasks; the
    rows are then redistributed round-robin. Inputs that already have enough
    partitions (any large table) are left as they are, without a shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark has written the whole folder."""
    files, marker = _file_system(spark, f"{path}/_SUCCESS")
    return bool(files.exists(marker))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`, none if it doesn't exist."""
    files, root = _file_system(spark, path)
    if not files.exists(root):
        return []
    return [s.getPath().getName() for s in files.listStatus(root) if s.isDirectory()]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    files, folder = _file_system(spark, path)
    return int(files.getContentSummary(folder).getLength())


def write_text_folders(df: DataFrame, name: str, root: str) -> None:
    """Write the text column of `df` into one folder for each value of column `name`, called as the value.

    One distributed write makes all folders; the column's name is then taken
    off theirs.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(name).text(root)
    files, _ = _file_system(spark, root)
    for folder in child_folders(spark, root):
        if folder.startswith(f"{name}="):
            source, target = (_file_system(spark, f"{root}/{f}")[1] for f in (folder, unquote(folder[len(name) + 1:])))
            files.rename(source, target)
