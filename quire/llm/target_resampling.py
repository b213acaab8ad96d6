"""Choose documents that resemble a target set, by importance resampling.

Every run of one to ``max_gram`` words is a feature, put into one of
``BUCKETS`` buckets by its CRC. A bucket's gain tells how much more frequent
it is in the target than in the documents; a document's weight is the mean
gain of its features. Seeded Gumbel noise is added to the weights, so that
taking the highest scores draws documents without replacement with chances
that follow their weights.

The texts stay in Arrow arrays: kernels lower-case and split them, flatten the
word lists and encode the words as numbers in a dictionary. Numbers shifted
against each other form the runs, each distinct run is put into its bucket
once, and the gains are looked up and summed over the segment of each document.

Only sums of fixed size (one number for each bucket) reach the driver. The
ranking is a distributed sort.

Defined results: a NULL or empty text has no features and weight 0; a NULL id
counts as an empty id and comes first among equal scores; documents with
fewer than ``min_words`` words are never drawn; an empty table gives an empty
result, and an empty target favours what is rare in the documents. Only the id
and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, checkpointed, read_table
from quire.operators.ordering import consecutive_numbers

BUCKETS = 10_000
MAX_GRAM = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Words are runs of digits, lower-case letters and non-ASCII characters.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=NO_WORD)
    flat, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(flat, "")
    owner = pc.filter(owner, real).to_numpy(zero_copy_only=False)
    return pc.filter(flat, real), np.bincount(owner, minlength=len(texts))


def features(texts: pa.Array, max_gram: int = MAX_GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets, counts, lengths): each feature's bucket, text by text; how many each text has; its words."""
    flat, lengths = words(texts)
    coded = pc.dictionary_encode(flat)
    names = [w.encode() for w in coded.dictionary.to_pylist()]
    codes = coded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    known, runs = np.arange(len(names)), codes
    found = [(np.array([crc32(n) % BUCKETS for n in names], np.int64)[codes] if names else codes, owner)]
    for n in range(2, max_gram + 1):
        # A run of n words is a run of n - 1 and the word after it.
        at = np.flatnonzero(np.arange(len(codes)) + n <= ends)
        pairs, place = np.unique(runs[at] * len(coded.dictionary) + codes[at + n - 1], return_inverse=True)
        before, last = np.divmod(pairs, max(1, len(coded.dictionary)))
        names = [names[b] + b" " + coded.dictionary[int(w)].as_py().encode() for b, w in zip(before.tolist(), last.tolist(), strict=True)]
        known = np.array([crc32(name) % BUCKETS for name in names], np.int64)
        runs = np.full(len(codes), -1)
        runs[at] = place
        found.append((known[place] if len(at) else at, owner[at]))
    buckets, owners = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(owners, kind="stable") if max_gram > 1 else slice(None)
    return buckets[order], np.bincount(owners, minlength=len(lengths)), lengths


def bucket_counts(texts: DataFrame, max_gram: int = MAX_GRAM) -> np.ndarray:
    """How many features of all texts lie in each bucket; ``texts`` has one column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(features(batch.column(0), max_gram)[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def gains(of_documents: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more frequent it is in the target, smoothed by one."""
    s_all, t_all = int(of_documents.sum()) + BUCKETS, int(of_target.sum()) + BUCKETS
    pairs = zip(of_documents.tolist(), of_target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def noise(row_id: object, seed: int) -> int:
    """A thousand times a Gumbel number that depends on the id alone."""
    h = int(sha256(f"{seed}:{'' if row_id is None else row_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weighted(docs: DataFrame, gain: np.ndarray, max_gram: int, seed: int) -> DataFrame:
    """(id, n_words, n_features, weight, score) of each row of ``docs``, which has id and text."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    names = ["id", "n_words", "n_features", "weight", "score"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts, lengths = features(batch.column(1), max_gram)
            ends = np.cumsum(counts)
            sums = np.concatenate([[0], np.cumsum(np.take(shared.value, buckets))])
            weight = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
            score = weight + np.array([noise(i, seed) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (lengths, counts, weight, score))], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long, score long")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    max_gram: int = MAX_GRAM, min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``; the rank is NULL where a row isn't drawn."""
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gain = gains(bucket_counts(rows.select("text"), max_gram), bucket_counts(target.select(target_text_col), max_gram))
    scored = checkpointed(weighted(rows, gain, max_gram, seed))
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    ranked = consecutive_numbers(eligible, [("score", False), ("id", True)], "rank")
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", rank)


def draw_documents(spark: SparkSession, root: str) -> DataFrame:
    """The weight and score of every document, and the rank of those drawn to resemble the benchmark."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
