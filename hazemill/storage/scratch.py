"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hazemill.storage.files import TempFolder, Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hazemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    folder = TempFolder(Location(spark, get_shared_folder(spark)), prefix)
    folder.remove_at_exit()
    return folder.uri


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(
    df: DataFrame, sum_column: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and, in the same pass, count its rows or sum ``sum_column`` if given."""
    observation = Observation()
    total = count(lit(1)) if sum_column is None else F.sum(sum_column)
    checkpointed = checkpoint(df.observe(observation, total.alias("total")))
    return checkpointed, observation.get["total"] or 0


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but stored as Parquet for compression and column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
