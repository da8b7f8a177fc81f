"""Session settings and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every entry point relies on: UTC wall clock for all timestamp
# parsing, adaptive execution for runtime re-planning, coalescing and skew
# splitting of shuffle partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Target size of one shuffle partition; adaptive execution coalesces smaller
# ones and splits skewed ones around this size.
PARTITION_BYTES = 128 * 1024 * 1024
# Upper bound on shuffle partitions: past it the driver's bookkeeping of map
# outputs grows faster than the gain, and skew splitting covers big partitions.
MAX_SHUFFLE_PARTITIONS = 100_000


def shuffle_partitions_for(input_bytes: int, total_cores: int) -> int:
    """Shuffle partitions for a job reading ``input_bytes``: one per ~128 MiB, at least 2 per core,
    at most ``MAX_SHUFFLE_PARTITIONS`` unless the cores alone ask for more.

    Adaptive execution merges partitions that turn out small, so erring high
    costs little, while too few partitions spill at 100 TB scale.
    """
    wanted = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return min(wanted, max(MAX_SHUFFLE_PARTITIONS, 2 * total_cores))


def build_session(app_name: str = "specimenry", master: str | None = None,
                  input_bytes: int | None = None, total_cores: int | None = None,
                  **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above; ``conf`` overrides them.

    With ``input_bytes`` (and ``total_cores``, the executors' cores in all),
    the shuffle partition count is sized to the input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(PARTITION_BYTES)
    if input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(
            shuffle_partitions_for(input_bytes, total_cores or 8))
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC, so timestamp text parses the same everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files write below it. It must be a
    folder every executor can read, so there is no fallback to a local path.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/specimenry-{purpose}-{uuid.uuid4().hex[:12]}"
