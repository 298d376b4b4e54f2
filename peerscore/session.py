"""Session helpers: where jobs write their tables, and cutting lineage.

Jobs that write (snapshots, quarantines, merged tables, stream checkpoints)
write under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, as configured on the cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job outputs "
            "(for example with SparkSession.builder.config('spark.checkpoint.dir', path))"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/peerscore/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a DataFrame as a Parquet table under the shared root and return the table read back.

    Later stages start from the files, so a lost executor never forces the
    upstream plan to be recomputed, and the columnar files are cheaper to
    write and rescan than serialized RDD checkpoints.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'stages')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors by shipping it as a zip (once per session).

    Executors need the package for the few Python steps (YAML parsing and
    vectorized helpers). Deployments that install the package on every node can
    skip this.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_peerscore_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="peerscore-pkg-"), "peerscore.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("peerscore", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    sc._peerscore_shipped = True
