"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from settlebook.storage.filesystem import Folder
from settlebook.validation import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="settlebook-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    # SparkContext reads this setting only at startup, so later changes must be applied explicitly.
    if current_dir is None or urlsplit(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application so that old runs are easy to expire."""
    checkpoint_dir = get_checkpoint_dir(spark)
    rel_path = (
        f"settlebook-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )
    if scope := _active_scope.get():
        scope.enter_context(Folder(spark, checkpoint_dir).temporary(rel_path))
    return f"{checkpoint_dir}/{rel_path}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created within this context when it exits.

    Results must be published or printed before the context exits. Scratch tables created outside a scope
    are retained, since a DataFrame returned to the caller may still read them.
    """
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, giving downstream plans accurate size statistics and column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
