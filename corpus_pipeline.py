"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of the
exported tables, and returns what goes on. ``run`` writes the result of every
stage as Parquet under the session's shared checkpoint folder and reads it
back, so each stage runs once and a failure loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontaminate, mixing, quality_rules, simhash, token_files
from quire.llm.common import read_table
from quire.session import work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share too many words with benchmark items."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.mix(docs, pass_col=None, position_col=None)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in mixed order and list each document's place in them.

    The row number sets the repeats of a document apart.
    """
    path = work_dir(spark, "corpus-tokens")
    place = F.xxhash64("doc_id", "text", F.monotonically_increasing_id(), F.lit(mixing.SEED))
    token_files.write_token_files(docs, path, order=place)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    base = work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
