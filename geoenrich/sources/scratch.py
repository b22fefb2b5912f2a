"""Where jobs keep intermediate tables and checkpoints.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, so
an executor lost mid-job never takes a materialised table with it.  Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises on a cluster where it is unset: a machine-local folder would not
    survive the loss of the machine and is invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="geoenrich-")
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the checkpoint root for one run's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the session's shared checkpoint folder if not yet set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small intermediate tables that several later jobs read: the
    inputs are scanned once, lineage is cut, and a lost executor does not
    force the inputs to be read again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
