"""Token ids of a corpus in files with random access.

Documents are ordered by id, or by a given expression, encoded, and written in blocks of whole
documents. A block is one row of a Parquet table: the ids of its documents,
their lengths, and the token ids as directly addressable codes. Spark writes
and commits the table, so it can lie in any storage Spark reaches, and a lost
or repeated task leaves nothing behind.

Defined results: a NULL or empty text holds just the end id; rows without an id
come first, and rows with equal ids are ordered by a hash of their text;
repeated rows are written again; an empty table gives a table without blocks.
Only the id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, read_table, tokenizer_path
from quire.llm.direct_codes import DirectCodes, encode
from quire.llm.subwords import word_encoder
from quire.session import work_dir

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# A block is closed by the document with which it reaches this many ids.
BLOCK_IDS = 1_000_000


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str | None = None,
    id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, block_ids: int = BLOCK_IDS,
    order: Column | None = None,
) -> None:
    """Encode every text and write the ids to a new folder, ordered by ``order`` if given and then by the document ids."""
    vocabulary = vocabulary or tokenizer_path(VOCABULARY)
    bounded_batches(docs.sparkSession)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    end = np.array([end_id], np.uint32)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        names, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "before": before, "docs": names, "lengths": [len(x) for x in ids], "codes": encode(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("docs", pa.list_(batch.schema.field(0).type)),
                ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()),
            ])
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                names.append(name.as_py())
                ids.append(np.concatenate((encoder.encode(text.as_py()), end)))
                held += len(ids[-1])
                if held >= block_ids:
                    yield block()
                    before += held
                    names, ids, held = [], [], 0
        if names:
            yield block()

    first = {} if order is None else {"place": order}
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), *[c.alias(n) for n, c in first.items()])
    ordered = ordered.withColumn("tie", F.xxhash64("text"))
    keys = [*first, "id", "tie"]
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text")
    written = ordered.mapInArrow(blocks, f"part int, before long, docs array<{id_type}>, lengths array<long>, codes binary")
    written.write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document, from the files: start (ids of all documents before it), n_tokens, ids_crc32."""
    table = spark.read.parquet(path)
    # One total for each task that wrote: a short list whatever the corpus holds.
    totals = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts, at = {}, 0
    for row in sorted(totals.collect()):
        starts[row["part"]] = at
        at += row["n"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, _, lengths, data = (batch.column(c)[i] for c in range(5))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                codes = DirectCodes(data.as_py())
                ids = codes.slice(0, len(codes)).astype("<u4")
                sums = [zlib.crc32(ids[b - n : b]) for n, b in zip(lengths.tolist(), ends.tolist(), strict=True)]
                first = starts[part.as_py()] + before.as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2)[i].values, pa.array(first + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    [id_col, "start", "n_tokens", "ids_crc32"],
                )

    id_type = table.schema["docs"].dataType.elementType.simpleString()
    columns = table.select("part", "before", "docs", "lengths", "codes")
    return columns.mapInArrow(documents, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long")


def store_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    return read_token_files(spark, path)
