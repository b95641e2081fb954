"""Where jobs keep the tables they write, and small file-system checks.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir``; it is read from the session, never from a local path.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """The shared folder for what later sessions use again.

    It is the folder that ``spark.checkpoint.dir`` names; Spark gives each session a subfolder of its own for checkpoints.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/lifeline/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def files_signature(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file is added, removed or rewritten under any of the paths.

    Spark lists the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return "-".join(map(str, found))


def lasting_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """A folder for what a job keeps: the same in every session, until a file under the inputs changes.

    name: the kind of work; change it when the stored form changes.
    """
    key = hashlib.sha256(files_signature(spark, *inputs).encode()).hexdigest()[:32]
    return f"{store_root(spark)}/lifeline/{name}/{key}"


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def require_absent(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def stored(df, name: str = "stage"):
    """Write ``df`` once under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan only once; a lost
    executor later recomputes nothing before this point.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
