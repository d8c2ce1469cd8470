"""Session helpers: recommended settings and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join splitting protects the
# participant join from hot keys; ANSI mode makes bad casts fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "viewfunnel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            current = tempfile.mkdtemp(prefix="viewfunnel-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back from there.

    Used where one result feeds several branches of a plan, or where a
    table is about to be rewritten from its own rows: the work behind
    ``df`` runs once, its lineage is cut, and the copy lives where the loss
    of an executor cannot take it.  (An eager ``checkpoint()`` of an
    uncached frame would compute it twice.)
    """
    spark = df.sparkSession
    path = work_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python functions that run in tasks import it from there, so a cluster
    need not have it installed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shared_with:
        return
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="viewfunnel-package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    sc.addPyFile(archive)
    _shared_with.add(sc.applicationId)
