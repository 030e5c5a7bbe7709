"""Where jobs keep files that must outlive one task: checkpoints and written tables.

On a cluster that is the shared folder the session names in
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
folder of its own, since there every executor shares the machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="dugout-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/dugout/{purpose}/run-{uuid.uuid4().hex[:12]}"


def curated_root(spark: SparkSession, data_dir: str) -> str:
    """The curated store that belongs to one raw data folder.

    It lies under ``spark.dugout.curated.dir``, or else under the folder that
    ``spark.checkpoint.dir`` names, so other applications with the same setting
    find it again.  A local session with neither keeps it for itself.
    """
    home = (spark.conf.get("spark.dugout.curated.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark))
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{home.rstrip('/')}/dugout/curated/{digest}"


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs whose per-batch code runs in Python (pandas UDFs) need the package
    on every executor.  When it is not installed
    there, it is zipped on the driver and handed to ``addPyFile``, which
    distributes it with the application.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(sc.applicationId)


def _ship(sc) -> None:
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="dugout-py-"), "dugout.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
