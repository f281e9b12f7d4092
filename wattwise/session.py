"""Session settings every job relies on, and the shared work folder.

All time arithmetic in the package assumes the session time zone is UTC:
export wall-clock hours are stored as written, and flow times are UTC
instants.  Stored layers (cleaned tables, the fact, marts, histories) live
under the folder the cluster names in ``spark.checkpoint.dir``; a folder is
created only for a local session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

HOME_SETTING = "spark.wattwise.home"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stored layers and checkpoints.

    Reads the session's checkpoint folder (``spark.checkpoint.dir`` or one
    set through ``SparkContext.setCheckpointDir``).  Only a local session
    without one gets a fresh folder of its own; a cluster session without a
    shared folder is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="wattwise-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path in the home of stored layers, histories and runs; nothing is created.

    The home is the folder in HOME_SETTING, or else a folder in the one that
    ``spark.checkpoint.dir`` names.  It is the same for every session.
    """
    home = spark.conf.get(HOME_SETTING, None)
    if not home:
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
        home = f"{shared.rstrip('/')}/wattwise"
    return "/".join([home.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
