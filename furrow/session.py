"""Session helpers: scratch locations and a local session for tools and tests."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest generated method, in bytes of bytecode, that the JVM's JIT compiles; whole-stage code above it runs
# interpreted, so stages whose code is larger are better left to Spark's per-operator code.
JIT_METHOD_LIMIT = 8000
HUGE_METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Jobs that cut lineage or keep intermediate tables write below this
    folder, which every executor can reach.  It is read from the session,
    never invented here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has one filesystem, so a fresh temporary folder is shared by all tasks.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="furrow-scratch-"))
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs that keep state"
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared scratch root."""
    return f"{shared_scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared scratch root and read it back: later steps don't repeat the plan behind it."""
    path = new_scratch_path(df.sparkSession, name)
    with compiled_stage_limit(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` where none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


@contextmanager
def compiled_stage_limit(spark: SparkSession, limit: int = JIT_METHOD_LIMIT):
    """Within the block, stages whose generated code exceeds ``limit`` skip whole-stage code generation.

    A lower limit the session already has is kept; the previous value is restored afterwards.
    """
    before = spark.conf.get(HUGE_METHOD_CONF, None)
    lowered = before is None or int(before) > limit
    if lowered:
        spark.conf.set(HUGE_METHOD_CONF, str(limit))
    try:
        yield
    finally:
        if lowered:
            if before is None:
                spark.conf.unset(HUGE_METHOD_CONF)
            else:
                spark.conf.set(HUGE_METHOD_CONF, before)


def local_session(app: str = "furrow", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A single-machine session with the settings the operators are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(HUGE_METHOD_CONF, str(JIT_METHOD_LIMIT))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
