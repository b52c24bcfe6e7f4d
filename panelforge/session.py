"""Session helpers: building a session and finding the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "panelforge",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` to the launcher and size ``shuffle_partitions`` to the data
    (for a panel of N bytes, roughly N / 128 MB partitions).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # A symbol's full history (25 years is about 6,000 bars) stays in memory per window.
        .config("spark.sql.windowExec.buffer.in.memory.threshold", "65536")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Written tables, snapshots and stream state live below it. When the setting is absent and
    Spark runs in local mode (tests, a laptop), a fresh folder is made for this application and
    registered as the checkpoint folder. On a cluster the setting is required.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    app_id = sc.applicationId
    if app_id in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[app_id]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="panelforge-")
    sc.setCheckpointDir(folder + "/checkpoints")
    _LOCAL_FALLBACK[app_id] = folder
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/panelforge/{job}/{uuid.uuid4().hex}"


def published_file(spark: SparkSession, name: str) -> str:
    """The fixed place of a file that each run replaces, for tools that read it by name."""
    return f"{shared_dir(spark)}/panelforge/{name}"
