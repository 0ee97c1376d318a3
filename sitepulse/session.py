"""Session settings and the shared storage root jobs write to."""

from __future__ import annotations

import io
import uuid
import zipfile
from datetime import datetime, timezone
from pathlib import Path

from pyspark import SparkConf
from pyspark.sql import SparkSession

from sitepulse.sinks.tables import write_bytes


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sitepulse", shared_dir: str | None = None
):
    """A session tuned for these jobs: UTC, adaptive execution with skew handling.

    ``shared_dir`` is the folder all executors reach, used if the launcher has
    not set ``spark.checkpoint.dir``, which a running session cannot change.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shared_dir and not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", shared_dir)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Arrow-batched functions are pickled by reference to their module, so the
    workers must be able to import ``sitepulse``. The package's sources are
    zipped in memory once per application, written below the shared root and
    handed to ``addPyFile``, which serves them to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*")):
            if source.suffix in (".py", ".sql"):
                archive.write(source, str(source.relative_to(package.parent)))
    target = f"{new_workspace(spark, 'pyfiles')}/sitepulse.zip"
    write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def pin_utc(spark: SparkSession) -> None:
    """Calendar parts are defined in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what a job writes, so tables, state and
    checkpoints go below this folder, never to a machine-local temporary path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared root."""
    return f"{shared_root(spark)}/sitepulse/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def from_collected(ts: datetime | None) -> datetime | None:
    """A timestamp collected from Spark (naive, in the process's local zone) as aware UTC."""
    if ts is None:
        return None
    return ts.astimezone(timezone.utc)


def utc(ts: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from an ISO string or a datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)
