"""Session helpers: a local session for tests and laptops, and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or reports put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared storage
(HDFS, S3, ...) so that any executor and a restarted driver can read it back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def local_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "termrank", **conf
) -> SparkSession:
    """A session tuned for small local runs: few shuffle partitions, AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return _LOCAL_ROOTS.get(id(spark.sparkContext))


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and reports written by jobs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets
    a fresh folder of its own; on a cluster the setting is required, because a folder on
    the driver's local disk is not visible to executors and does not survive the driver.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs write tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="termrank-")
    _LOCAL_ROOTS[id(spark.sparkContext)] = root
    spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the work root; ``unique=True`` appends a fresh run id."""
    pieces = [work_root(spark), "termrank", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def materialize(df, name: str):
    """Write ``df`` once under the work folder and return it read back.

    Cuts the lineage of a small result that later steps read several times (or check the
    size of), so its plan runs once and a lost executor never forces a recomputation of
    what produced it. The folder is shared storage on a cluster.
    """
    path = work_path(df.sparkSession, "materialized", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
