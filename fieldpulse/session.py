"""Session helpers: the shared work folder, run folders and fixed UTC times."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Run outputs and lineage cuts go there, so executors on every host can reach them.
    A local session without the setting gets a fresh folder of its own; a cluster
    session without it is an error, because a host-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="fieldpulse-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, never reused folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, independent of the session time zone."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def ensure_on_executors(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run pandas functions.

    On a cluster the package is normally installed on every node or passed with
    ``--py-files``; when it is not importable there, workers fail to load the functions.
    This zips the package once per Spark context and adds it with ``addPyFile``, which
    distributes it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_fieldpulse_shipped", False):
        return
    import fieldpulse

    package_dir = os.path.dirname(os.path.abspath(fieldpulse.__file__))
    shared = shared_dir(spark)
    local_shared = shared[len("file:"):] if shared.startswith("file:") else shared
    base = local_shared if "://" not in shared else tempfile.mkdtemp(prefix="fieldpulse-lib-")
    os.makedirs(base, exist_ok=True)
    archive = os.path.join(base, f"fieldpulse-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._fieldpulse_shipped = True
