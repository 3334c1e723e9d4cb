"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession

from accesswatch.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="accesswatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    folder = Location(spark, _get_checkpoint_root(spark)).new_child(
        f"accesswatch-{label}-"
    )
    folder.make_folder()
    folder.remove_on_exit()
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. This truncates its lineage and gives it a known size."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new path under ``spark.checkpoint.dir``. Unlike scratch folders, it is kept on exit."""
    if out_dir:
        return str(out_dir)
    folder = Location(spark, _get_checkpoint_root(spark)).new_child(
        "accesswatch-output-"
    )
    _log.info("writing to %s", folder.path)
    return folder.path
