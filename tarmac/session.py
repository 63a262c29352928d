"""Session settings and shared work locations.

Every job keeps Spark's session time zone at UTC: instants are compared and
deduplicated as UTC, and local wall-clock values are derived explicitly from
each site's IANA zone.  Jobs that write tables put them under a work root
taken from the session: ``spark.checkpoint.dir`` when the cluster names one,
else a folder inside ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.tarmac.workRoot"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def is_machine_local(path: str) -> bool:
    """Whether a folder lies in a machine's own file system rather than in a shared store."""
    return path.startswith(("file:", "/"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a warehouse sub-folder is set only when none is configured.

    On a cluster, a warehouse on the driver's own disk is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if is_machine_local(warehouse) and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share; the warehouse folder "
                               f"{warehouse} may exist on this machine only")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Root folder under which jobs create their tables when no path is given."""
    explicit = spark.conf.get(WORK_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tarmac"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
