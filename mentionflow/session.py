"""Spark session settings the engine relies on.

All timestamps are UTC, so the session time zone is pinned. Adaptive query
execution re-plans joins and shuffle partition counts at run time, which keeps
the small per-asset aggregates broadcast and splits skewed join partitions
(one asset may hold a large share of all mentions).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mentionflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine settings applied."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**ENGINE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from the
    session and never replaced. Only a local session without it (as in tests)
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    registered = sc._jsc.sc().getCheckpointDir()
    if registered.isDefined():
        return registered.get().rstrip("/")
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        current = tempfile.mkdtemp(prefix="mentionflow-ckpt-")
    sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
