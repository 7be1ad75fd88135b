"""Session helpers: a configured local session for tools and tests, and lineage cutting.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a private folder,
so tests and laptops work without configuration while a cluster never writes to a machine-local
temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tickline") -> SparkSession:
    """A local session with the settings the pipeline assumes (UTC, AQE, no UI)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tickline-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where a result is both validated and written, so the upstream work runs once and a lost
    executor never forces a recomputation from the raw inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
