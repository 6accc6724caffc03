"""Where jobs put the folders they write when the caller names none.

On a cluster every executor must see the same folder, so the location comes
from the session: Spark's checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared storage.  Only a local-mode session without
one gets a fresh private temporary folder, registered as its checkpoint
directory so later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at storage every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="linewise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the shared folder."""
    return f"{shared_folder(spark)}/linewise/{name}-{uuid.uuid4().hex}"
