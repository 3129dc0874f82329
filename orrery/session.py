"""Session helpers: a tuned session builder and the shared folders jobs write to.

Jobs never pick a machine-local folder on a cluster.  They write under the
folder named by ``orrery.output.dir`` or, when that is unset, under the
cluster's ``spark.checkpoint.dir``.  Only a local-mode session without either
setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "orrery.output.dir"


def build_session(master: str = "local[*]", app: str = "orrery",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "12g") -> SparkSession:
    """A session with AQE on, UTC time and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a cluster
    session without it is an error, since lineage must be cut on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orrery-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``orrery.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/orrery-output"


def new_folder(parent: str) -> str:
    """Path of a folder under ``parent`` that no earlier run has used."""
    return f"{parent}/run-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return new_folder(f"{output_root(spark)}/{job}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run NumPy or pandas inside tasks pickle functions by module
    reference, so executors must import ``orrery``.  When it is not installed
    there, a zip of the package is distributed with ``addPyFile``.  Set
    ``orrery.ship.package=false`` when executors already have it installed.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or spark.conf.get("orrery.ship.package", "true") == "false":
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="orrery-pkg-"), "orrery.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def spread(df, *keys):
    """Hash-partition ``df`` on ``keys`` into enough partitions to use every core.

    Used before Python tasks whose output dwarfs their input (tiles, grids,
    images): AQE sizes stages by input bytes and would otherwise pack all of
    that work into one task.  An explicit partition count is left as it is.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 2)
    return df.repartition(n, *keys) if keys else df.repartition(n)
