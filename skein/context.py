"""Session-level helpers: shared work folders and lineage cuts.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
That folder is shared by every executor, so a lost executor never loses a
materialised table.  Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) before running skein jobs"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/skein/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a DataFrame reading it back.

    Used to cut lineage in iterative jobs and to make a job's output durable;
    the returned frame no longer depends on the plan that produced it.
    """
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def ship_package(spark: SparkSession) -> None:
    """Make ``skein`` importable by Python workers, once per SparkContext.

    Operators that run Python on executors (Pandas UDFs, grouped maps) call
    this.  When the package is installed on the cluster nodes it is a no-op
    in effect; otherwise a zip of the package is written to the shared
    checkpoint folder and registered with ``addPyFile``.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_skein_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/skein/package/skein-{digest}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    sc._skein_shipped = True


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give a Python-heavy stage at least one partition per core.

    Adaptive execution merges small shuffle outputs into few partitions, which
    suits JVM operators but leaves per-group Python work on one core.  An
    explicit ``repartition(n, keys)`` is kept as is, so grouped maps on
    ``keys`` run on ``defaultParallelism`` tasks without another shuffle.
    Without keys, rows are spread round-robin only when the input has fewer
    partitions than cores.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if keys:
        return df.repartition(n, *keys)
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df
