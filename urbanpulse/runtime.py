"""Session-level helpers shared by the jobs: table loading, shared folders
for outputs, and null-safe key joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs that later stages or restarts must see (written tables,
    streaming checkpoints, published frames) go below it, never to a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the driver and all executors")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/urbanpulse/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet and read it from there.

    What Spark shuffled for it is deleted at once.  By default those files stay until the
    driver happens to collect garbage, so a job of many steps would hold those of all.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    return spark.read.parquet(folder)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str],
                 how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal, keeping one copy of the keys.

    The join stays an equi-join (Spark rewrites ``<=>`` into hashable keys),
    so adaptive execution can still broadcast a small side or split a
    skewed key.
    """
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, rk in renamed.items():
        r = r.withColumnRenamed(k, rk)
    cond = None
    for k, rk in renamed.items():
        c = left[k].eqNullSafe(r[rk])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*renamed.values())
