"""Session settings and the shared work folder.

Jobs that must write intermediate tables (round trips, exactly-once logs,
state between micro-batches) write them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.  The folder is read from the
session; callers may pass an explicit folder instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fusewatch",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not (spark.sparkContext.getCheckpointDir()
                               or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured on the session, if any.

    A session on a local master (one machine, no cluster) that has none gets a
    fresh temporary folder; a cluster session must name shared storage itself.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fusewatch-checkpoints-"))
        return sc.getCheckpointDir()
    return None


def work_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the checkpoint folder."""
    root = base or checkpoint_folder(spark)
    if not root:
        raise ValueError(
            "no work folder: pass one explicitly or set spark.checkpoint.dir "
            "to a folder shared by the cluster")
    return f"{root.rstrip('/')}/fusewatch/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return the stored copy.

    Used after the one heavy shuffle of an ordered scan, whose output feeds
    several branches: the stored copy keeps its partitioning, so every branch
    reads it instead of re-reading, re-decoding and re-shuffling the input, and
    a lost executor costs a re-read rather than a recompute.  Without a
    configured checkpoint folder the frame is persisted instead (memory, then
    the executors' own spill disks), which Spark recomputes if a block is lost.
    """
    if not checkpoint_folder(df.sparkSession):
        from pyspark import StorageLevel
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """Write ``df`` as Parquet in a new folder of ``job`` in the shared work folder and read it back.

    Unlike ``cut_lineage`` this keeps columns apart, so that each later branch reads only its own.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers (once per application).

    Jobs that run Python on executors (model inference) pickle functions of this
    package by reference; the package is zipped and added with ``addPyFile``,
    as ``--py-files`` would do at submit time.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="fusewatch-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system the cluster uses for it."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system the cluster uses for it."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty if it does not exist)."""
    fs, p = _filesystem(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]
