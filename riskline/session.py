"""Session helpers: where jobs keep the tables and models they write.

Jobs that must materialise results (feature tables, model bundles, stream
checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session, never
invented: on a cluster it points at shared storage that survives the loss
of any executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_shipped_to: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write tables or models"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for the outputs of one job over one set of input tables.

    Outputs of different input folders never collide. Jobs over the same
    inputs share the folder, from any session and working directory.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(store.makeQualified(path).toString().encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "riskline", tag, *parts])


def write_table(df: DataFrame, name: str) -> str:
    """Write a table to a new folder of shared storage and return its path."""
    path = "/".join([shared_dir(df.sparkSession), "riskline", "tables", f"{name}-{uuid.uuid4().hex}"])
    df.write.parquet(path)
    return path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of shared storage and read it back.

    This cuts the lineage: later stages survive the loss of any executor
    without recomputing what led here, and every reader sees the same rows.
    Each call has its own folder, so no earlier result is overwritten.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, name))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the cluster.

    Functions that run inside tasks are pickled by reference, so workers
    need the package itself. It is sent once per application.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped_to:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="riskline-"), "riskline_package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _shipped_to.add(application)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
