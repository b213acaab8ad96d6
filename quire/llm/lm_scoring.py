"""Language-model scores of whole documents.

Two scores are given for each text: the log10 probability under a causal
self-attention model on subword ids, and a plain baseline, the sum of smoothed
log10 word frequencies. Both learn from the documents of the training folds
only, and from all of these. The attention weights start from a short fit on
``START_TEXTS`` texts; from there every task learns from all its texts, and the
mean of what the tasks have learned is the model. Each id's own weights count by
how often a task met the id, so an id that only one task knows is not watered down.

Word counts grow with the corpus and are never gathered in one place. The
``FREQUENT`` words used most, a table of fixed size, travel to the documents;
the other words of each document travel to the counts. So no common word ever
meets in one task.

Defined results: a NULL or empty text is only its end mark; repeated rows are
scored, and counted, each on their own; an empty table gives an empty result.
Only the id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.attention_model import (
    NEIGHBOURS, WIDTH, AttentionModel, Learner, add_neighbours, joined, neighbour_columns, train,
)
from quire.llm.common import bounded_batches, checkpointed, read_table, tokenizer_path
from quire.llm.subwords import word_encoder
from quire.llm.token_files import END_ID, VOCABULARY

START_TEXTS = 1_000
FREQUENT = 50_000
# The end of a text as a word: no real word is empty.
END_WORD = b""


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words of some texts; then, for each word of each text, which of these it is, and the number of its text."""
    # Bytes that are no valid UTF-8 stay as they are.
    texts = pc.cast(pc.fill_null(texts, b""), options=pc.CastOptions(pa.large_string(), allow_invalid_utf8=True))
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    coded = split.flatten().dictionary_encode()
    distinct, at = coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy()
    # White space around a text leaves empty words, which are not its end.
    real = (pc.binary_length(distinct).to_numpy(zero_copy_only=False) > 0)[at]
    ends = np.full(len(texts), len(distinct))
    distinct = pa.concat_arrays([distinct, pa.array([END_WORD], distinct.type)]).cast(pa.binary())
    return distinct, np.concatenate([at[real], ends]), np.concatenate([owners[real], np.arange(len(texts))])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, trained, used): occurrences in the training texts and in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at, owners = words_of(batch.column(0))
            held = batch.column(1).to_numpy(zero_copy_only=False)[owners]
            counts = [pa.array(np.bincount(some, minlength=len(words))) for some in (at[~held], at)]
            found = pa.RecordBatch.from_arrays([words, *counts], ["word", "trained", "used"])
            yield found.filter(pc.greater(found["used"], 0))

    counted = docs.select("text", "held_out").mapInArrow(count, "word binary, trained long, used long")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("used").alias("used"))


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(row, id, held_out, ids): the subword ids of each text as unsigned 32-bit integers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            ids = [encoder.encode(t.as_py()).astype(np.uint16).tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], ["row", "id", "held_out", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("row", "id", "held_out", "text").mapInArrow(encode, f"row long, id {kind}, held_out boolean, ids binary")


def _with_end(ids: bytes) -> np.ndarray:
    return np.append(np.frombuffer(ids, np.uint16), END_ID).astype(np.int64)


def _summed(texts: DataFrame, size: int, add: Callable[[list[np.ndarray], np.ndarray], None]) -> np.ndarray:
    """``size`` numbers summed over all texts; ``add`` adds those of some texts to a total."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            add([_with_end(ids.as_py()) for ids in batch.column(0)], total)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["at", "n"])

    rows = texts.select("ids").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def id_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often each subword id occurs: one number for each entry of the vocabulary."""
    def add(texts: list[np.ndarray], total: np.ndarray) -> None:
        total += np.bincount(np.concatenate([*texts, np.empty(0, np.int64)]), minlength=size)

    return _summed(texts, size, add)


def learn_from_all(texts: DataFrame, model: AttentionModel) -> AttentionModel:
    """The model after every task has learned from all its texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    values = [f"w{i}" for i in range(WIDTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, rng = Learner(shared.value), np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            learner.read([_with_end(ids.as_py()) for ids in batch.column(0)], rng)
        at = np.flatnonzero(learner.seen)
        weighted = learner.rows[at].astype(np.float64) * learner.seen[at, None]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(learner.seen[at]), *map(pa.array, weighted.T.copy())], ["at", "n", *values])

    learned = texts.select("ids").mapInArrow(learn, ", ".join(["at long", "n long", *[f"{v} double" for v in values]]))
    means = learned.groupBy("at").agg(*[(F.sum(v) / F.sum("n")).alias(v) for v in values]).toPandas()
    return joined(model, means["at"].to_numpy(np.int64), means[values].to_numpy(np.float32))


def fit(texts: DataFrame, size: int) -> AttentionModel:
    """The attention model of encoded texts; ``size`` is that of the vocabulary."""
    counts = id_counts(texts, size)
    columns = neighbour_columns(counts)
    neighbours = _summed(texts, size * NEIGHBOURS, lambda some, total: add_neighbours(some, columns, END_ID, total))
    # Each text has its end mark once. Tasks send only texts below a bound that about twice the wanted number pass.
    mixed = F.xxhash64("id", "ids")
    passing = 2 * START_TEXTS
    bound = 2**64 * passing // max(int(counts[END_ID]), passing) - 2**63
    first = texts.where(mixed <= bound - 1).orderBy(mixed).limit(START_TEXTS).select("ids").toPandas()
    start = train([_with_end(bytes(x)) for x in first["ids"]], counts, END_ID, neighbours=neighbours)
    return learn_from_all(texts, start)


def attention_scores(texts: DataFrame, vocabulary: str) -> DataFrame:
    """(row, score) of encoded texts, by a model fitted on those not held out."""
    model = fit(texts.where("not held_out"), word_encoder(vocabulary).tokenizer.get_vocab_size())
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.log10([_with_end(x.as_py()) for x in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["row", "score"])

    return texts.select("row", "ids").mapInArrow(score, "row long, score double")


def most_used(counts: DataFrame) -> DataFrame:
    """At most ``FREQUENT`` words, none used less than a word left out.

    The words are found by a bound on their use, so that tasks send only these
    to the driver, not their own most frequent ones each.
    """
    # Steps of a 32nd of an octave: a few hundred to a thousand, however large the corpus is.
    step = F.floor(F.log2("used") * 32)
    left, bound = FREQUENT, None
    for at, words in sorted(counts.groupBy(step).count().collect(), reverse=True):
        left -= words
        if left < 0:
            break
        bound = at
    return counts.where(F.lit(False) if bound is None else step >= bound)


def frequency_scores(docs: DataFrame) -> DataFrame:
    """(row, n_tokens, n_known, train_tokens, base_score) by add-one word frequencies."""
    counts = checkpointed(word_counts(docs))
    n, v = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    frequent = most_used(counts).select("word", "trained").toPandas()
    known = dict(zip(map(bytes, frequent["word"]), frequent["trained"].tolist(), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n, (words, at, owners) = batch.num_rows, words_of(batch.column(1))
            trained = np.fromiter(map(known.get, words.to_pylist(), repeat(-1)), np.int64, len(words))
            logs = np.log10(np.maximum(trained, 0) + 1.0)
            missing = trained[at] < 0
            # Each text's other words, in the order of the texts.
            pairs, times = np.unique(owners[missing] * len(words) + at[missing], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(n + 1) * len(words))
            rare = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), words.take(pa.array(pairs % len(words))), pa.array(times, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.bincount(owners, minlength=n)), pa.array(np.bincount(owners[trained[at] > 0], minlength=n)),
                    pa.array(np.bincount(owners, logs[at], n)), rare,
                ],
                ["row", "n_tokens", "n_known", "logs", "rare"],
            )

    parts = docs.select("row", "text").mapInArrow(
        split, "row long, n_tokens long, n_known long, logs double, rare map<binary,int>"
    )
    parts = checkpointed(parts)
    rare = parts.select("row", F.explode("rare").alias("word", "times")).join(counts.where("trained > 0"), "word")
    rare = rare.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("trained") + 1)).alias("more_logs"))
    joined = parts.drop("rare").join(rare, "row", "left")
    return joined.select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
    )


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Both scores of every row of ``docs``; rows where ``held_out`` holds are not learned from."""
    bounded_batches(docs.sparkSession)
    vocabulary = vocabulary or tokenizer_path(VOCABULARY)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text"),
    )
    texts = checkpointed(encoded(rows, vocabulary))
    scored = texts.select("row", "id", "held_out").join(frequency_scores(rows), "row").join(attention_scores(texts, vocabulary), "row")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one fold in seven is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, root, "documents"), held_out)
