"""Token totals kept current from changes.

Totals by source, language and tokenizer version are sums, so a change adds a
signed amount: an inserted text adds its tokens, a deleted one takes them away,
and a revised count adds the difference. A batch of changes is summed once
and committed under its own id; a batch that is already in is left alone, so a
job can be repeated after any failure.

The rollup keeps one row for each batch and group. A commit writes a new
snapshot with the rows of the batch added, and readers see it whole or not at
all. One job at a time commits to a rollup.

Defined results: NULL sources and languages are groups of their own; a NULL
text has no tokens; repeated change rows each count; an empty batch is
committed and changes nothing. Only the named columns are read, so other
columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, tokenizer_path
from quire.llm.subwords import word_encoder
from quire.llm.token_files import VOCABULARY
from quire.sources.store import TableStore

GROUP = ("source", "lang", "tokenizer")
TABLE = "token_rollup"


def count_tokens(docs: DataFrame, columns: list[str], text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``columns`` of every row of ``docs`` and the number of subword ids of its text, n_tokens."""
    vocabulary = vocabulary or tokenizer_path(VOCABULARY)
    bounded_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            counts = pa.array([len(encoder.encode(t.as_py())) for t in batch.column(0)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], counts], [*columns, "n_tokens"])

    chosen = docs.select(F.col(text_col).cast("binary").alias("_text"), *columns)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[1:])
    return chosen.mapInArrow(count, f"{kinds}, n_tokens long")


def signed(changes: DataFrame) -> DataFrame:
    """Changes as amounts to add.

    ``changes`` has the group columns, ``change`` (insert, delete or revise),
    ``n_tokens`` and, for a revised count, the earlier ``old_tokens``.
    """
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    tokens = F.when(F.col("change") == "revise", F.col("n_tokens") - F.col("old_tokens")).otherwise(sign * F.col("n_tokens"))
    return changes.select(*GROUP, sign.cast("long").alias("docs"), tokens.alias("tokens"))


def commit(store: TableStore, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the rollup; False if it was in already."""
    current = store.read(TABLE) if store.exists(TABLE) else None
    if current is not None and not current.where(F.col("batch") == batch).isEmpty():
        return False
    amounts = signed(changes).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    mark = amounts.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP], *[F.lit(0).cast("long").alias(c) for c in ("docs", "tokens")])
    # The mark records the batch even if it holds no change.
    added = amounts.unionByName(mark).withColumn("batch", F.lit(batch))
    store.write(TABLE, added if current is None else current.unionByName(added))
    return True


def totals(store: TableStore) -> DataFrame:
    """Documents and tokens of every group that has any."""
    summed = store.read(TABLE).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return summed.where("docs != 0 or tokens != 0")
