"""Where jobs write their outputs, and how they read landed tables.

Outputs go under one shared root so every executor can reach them:

1. the session setting ``spark.tracklift.outputDir`` when set;
2. else ``<spark.checkpoint.dir>/tracklift``, the shared folder the cluster names for
   checkpoints;
3. else, in local mode only, a fresh folder in the system temporary directory, which
   is also registered as the checkpoint folder. On a cluster with neither setting a
   job refuses to run rather than write to one machine's disk.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.tracklift.outputDir"
_LOCAL_ROOTS: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or spark.tracklift.outputDir) "
                           "to a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tracklift-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    base = _conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/") + "/tracklift"
    checkpoint_dir(spark)
    return _LOCAL_ROOTS.get(spark.sparkContext.applicationId) or (
        spark.sparkContext.getCheckpointDir().rstrip("/") + "/../tracklift")


def output_path(spark: SparkSession, root: str, job: str, name: str, *parameters: object) -> str:
    """The folder of one output of a job, overwritten by reruns on the same input.

    It is keyed by the landed folder ``root`` and the job's ``parameters``, so results for
    other inputs or parameters stay readable.
    """
    key = hashlib.sha1(repr((root.rstrip("/"), *parameters)).encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{key}/{name}"


# Inputs with this many splits or more are large enough to stay where they are.
FEW_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it arrived in fewer splits than there are cores.

    A landed table written as one small file scans as a single task, which would parse
    every document on one core. A table with fewer splits than the cluster has cores
    is moved once by a round-robin shuffle, which pays off because parsing and
    rendering cost far more per byte than moving. A table with ``FEW_SPLITS`` splits or
    more is never moved, however many cores there are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(cores, FEW_SPLITS):
        return df
    return df.repartition(cores * 2)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwriting) and return the table read back.

    Reading the written table back cuts the lineage, so later outputs of the same job
    start from stored rows instead of recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
