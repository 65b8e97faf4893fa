"""Where jobs put the files they make: the cluster's shared checkpoint folder.

The folder comes from the session's ``spark.checkpoint.dir`` so that every
executor can reach it.  Only a local-mode session without that setting gets
a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local sessions only)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="marquee-")
        try:
            spark.conf.set("spark.checkpoint.dir", folder)
        except Exception:
            # Some deployments refuse to change core settings at runtime; the
            # context's checkpoint folder below is then the only record.
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/marquee-runs/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later actions read the checkpoint files instead of recomputing the plan,
    and survive the loss of executors.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
