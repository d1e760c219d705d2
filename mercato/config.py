"""Defaults shared by the jobs, and helpers for session-level settings.

Everything here can be overridden by the caller; the jobs take these values as
keyword arguments rather than reading globals.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Order years kept in the lake and the warehouse (both ends included).
FIRST_YEAR = 2017
LAST_YEAR = 2025

# Calendar dimension range (both ends included).
CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2025, 12, 31)

# Default load date written to every dimension's and the fact's end_date.
DEFAULT_LOAD_DATE = _dt.date(2026, 1, 31)

# Values that replace NULLs during cleaning.
CUSTOMER_NAME_DEFAULT = "John Doe"
EMAIL_DEFAULT = "unknown@example.com"
PHONE_DEFAULT = "0000000000"
CITY_DEFAULT = "VietNam"
BRAND_DEFAULT = "No Brand"
PAYMENT_DEFAULT = "Cash"
METHOD_DEFAULT = "Buy in store"

# Layout of every timestamp held as text in the landed collections.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


# Session settings these jobs are written for.  Adaptive execution sizes
# shuffles from the data and splits skewed join partitions; letting it also
# coalesce persisted intermediates keeps their partition count proportional
# to their size.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting.  On a cluster this must be shared
    storage (HDFS, S3, ...), so the call raises if neither is configured.
    Only a session that runs in one process gets a local folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # local folder is the one every task can reach.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mercato-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared location"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/mercato-{name}-{uuid.uuid4().hex[:12]}"
