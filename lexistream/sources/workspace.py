"""Where jobs keep their logs, stores and streaming checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so an executor lost mid-job never takes state with
it.  Only a local-mode session without that setting gets a private temporary
folder, set once on the session; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir() or _LOCAL_ROOTS.get(sc.applicationId)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on {sc.master}")
    # A local session without the setting: a private folder, registered as the context's
    # checkpoint folder (the configuration entry itself cannot change at run time).
    root = tempfile.mkdtemp(prefix="lexistream-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lexistream/{job}/{uuid.uuid4().hex}"
