"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir, work_dir

# Arrow batches between Spark and Python hold at most this many bytes, so a
# run of very long texts cannot fill a Python worker.
ARROW_BATCH_BYTES = 16 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, stored once in the session's shared checkpoint folder.

    Later steps read the stored rows: a lost executor costs no recomputation
    of what came before, and Python stages run once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """The rows, written to a new folder of the session's shared storage and read back.

    For loops: Spark carries what it knows about the columns of a checkpoint
    over to the next plan, which grows beyond all bounds after some ten rounds.
    """
    path = work_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Bound the bytes of an Arrow batch, besides its number of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def broadcast_if_small(keys: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """The rows, marked to be sent to the other side of a join if there are at most ``most_rows``.

    For stored tables of one or two numbers a row, which then take a few
    dozen megabytes. Larger ones are joined by a shuffle, with the same result.
    """
    return F.broadcast(keys) if keys.count() <= most_rows else keys


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used several times, or inside a per-element function, would
    otherwise be computed again at each use.
    """
    return F.transform(F.array(value), body)[0]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
