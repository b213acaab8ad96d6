"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint: each bit is the majority of that bit in
the hashes of the text's word shingles. Texts whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked texts form a group.

The index finds all links without comparing all pairs:

* Upper nodes hold the fingerprints that share the bits under a mask. The
  open bits are cut into ``max_bits + 1`` parts, one mask for each, so two
  linked fingerprints, which differ in at most ``max_bits`` bits, agree on at
  least one part and meet under it. A node with more than ``NODE_SIZE``
  fingerprints gets child nodes in the same way over its open bits, so no
  task ever holds more than ``NODE_SIZE`` of them, however common a pattern is.
* Inside a node, the fingerprints are sorted by Gray rank, which puts codes
  with few differing bits next to each other. Runs of neighbours become lower
  nodes with their own shared bits; two runs whose shared bits differ too often
  are skipped whole, and the differences found so far carry over to the rest.

Each node reports a star of links for every group it sees, never all pairs,
and groups that span nodes are joined by contracting the links.

Defined results: a NULL, empty or blank text has fingerprint zero and is
linked like any other; repeated rows and equal texts share a fingerprint and
so a group; rows without an id belong to their group but never name it (a
group without any id has a NULL component_id); an empty table gives an empty
result. Only the id and text columns are read, so other columns may have any
name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, broadcast_if_small, checkpointed, read_table
from quire.llm.components import contract

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
NODE_SIZE = 4096
RUN = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text; words are lower-cased (A-Z) and split at ASCII space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)),
        dtype="<u8", count=len(last),
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column, as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t.encode() if t else b"", shingle_words) for t in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return of_texts(text)


# --- the index ------------------------------------------------------------------------

def _parts(open_bits: list[int], count: int) -> list[list[int]]:
    return [list(p) for p in np.array_split(open_bits, count)]


def _mask(bits: list[int]) -> int:
    """The bits as a mask, in the signed form of Spark's bigint."""
    return int(np.array([sum(1 << int(b) for b in bits)], dtype=np.uint64).view(np.int64)[0])


def _child_nodes(rows: DataFrame, parents: dict[int, list[int]], max_bits: int) -> tuple[DataFrame, dict[int, list[int]]]:
    """Put each row of (path, code) under the child nodes of its path: (path, pattern, code).

    ``parents`` gives the shared bits of each path; the children's are returned.
    """
    children: dict[int, list[int]] = {}
    choices = F.lit(None)
    for path, shared in parents.items():
        options = []
        for i, part in enumerate(_parts([b for b in range(64) if b not in shared], max_bits + 1)):
            child = path * (max_bits + 1) + i + 1
            children[child] = [*shared, *part]
            pattern = F.col("code").bitwiseAND(F.lit(_mask(children[child])))
            options.append(F.struct(F.lit(child).cast("long").alias("path"), pattern.alias("pattern")))
        choices = F.when(F.col("path") == path, F.array(*options)).otherwise(choices)
    return rows.select(F.explode(choices).alias("node"), "code").select("node.*", "code"), children


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the groups of each pair (x, y); ``label`` holds the first member of every code's group."""
    while True:
        a, b = label[x], label[y]
        open_pairs = a != b
        if not open_pairs.any():
            return
        x, y, a, b = x[open_pairs], y[open_pairs], a[open_pairs], b[open_pairs]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


def stars(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of linked codes to one of its codes: (codes, centres)."""
    codes = codes[np.argsort(gray_rank(codes))]
    firsts = np.arange(0, len(codes), RUN)
    differing = np.bitwise_or.reduceat(codes ^ np.repeat(codes[firsts], RUN)[: len(codes)], firsts)
    shared, heads = ~differing, codes[firsts]
    label = np.arange(len(codes))
    for i in range(len(firsts)):
        apart = np.bitwise_count((heads[i:] ^ heads[i]) & shared[i:] & shared[i])
        left, right = [], []
        for j in i + np.flatnonzero(apart <= max_bits):
            a, b = codes[firsts[i] : firsts[i] + RUN], codes[firsts[j] : firsts[j] + RUN]
            rest = np.bitwise_count((a[:, None] ^ b[None, :]) & ~(shared[i] & shared[j]))
            x, y = np.nonzero(rest <= max_bits - int(apart[j - i]))
            left.append(x + firsts[i])
            right.append(y + firsts[j])
        _merge(label, np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def links(codes: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (a, b) that connect every group of distinct ``code`` values within ``max_bits`` bits."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.uint64),) * 2]
            for members in batch.column(0):
                found.append(stars(members.values.to_numpy().view(np.uint64), max_bits))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    found, rows, shared = [], codes.select(F.lit(0).cast("long").alias("path"), "code"), {0: []}
    while True:
        rows, shared = _child_nodes(rows, shared, max_bits)
        sizes = rows.groupBy("path", "pattern").count()
        crowded = checkpointed(sizes.where(F.col("count") > node_size).select("path", "pattern"))
        full = not crowded.isEmpty()
        small = rows.join(crowded, ["path", "pattern"], "left_anti") if full else rows
        nodes = small.groupBy("path", "pattern").agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
        found.append(nodes.select("codes").mapInArrow(search, "a long, b long"))
        if not full:
            break
        rows = checkpointed(rows.join(crowded, ["path", "pattern"], "left_semi").select("path", "code"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.distinct()


def groups(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(code, root) for every distinct value of ``code``; linked codes share a root."""
    distinct = checkpointed(codes.select("code").distinct())
    roots = contract(links(distinct, max_bits))
    return distinct.join(roots, "code", "left").select("code", F.coalesce("root", "code").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``."""
    bounded_batches(docs.sparkSession)
    coded = docs.select(F.col(id_col).alias("id"), fingerprint_column(docs[text_col], shingle_words).alias("code"))
    coded = checkpointed(coded)
    rooted = coded.groupBy("code").agg(F.min("id").alias("first")).join(groups(coded, max_bits), "code")
    rooted = checkpointed(rooted)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_code = rooted.join(named, "root").select("code", "component_id")
    return coded.join(by_code, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, columns unchanged.

    The ids of the other rows are dropped, so no text is shuffled or read into
    Python twice. Only rows that share an id, or have none, need more than
    their id to be told apart.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    code = fingerprint_column(F.col("text"), shingle_words)
    coded = checkpointed(rows.select("id", code.alias("code")).groupBy("id", "code").count())
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "code")
    first = coded.groupBy("code").agg(F.min(order).alias("first")).join(groups(coded, max_bits), "code")
    kept = checkpointed(first.groupBy("root").agg(F.min("first").alias("kept")).select("kept.id", "kept.code"))

    unclear = F.col("id").isNull() | (F.col("rows") > 1)
    shared = coded.groupBy("id").agg(F.sum("count").alias("rows")).where(unclear).select("id")
    # Ids that stand once and are not kept go, and those that need a closer look.
    dropped = coded.select("id").join(kept.select("id"), "id", "left_anti")
    shared, out = checkpointed(shared), checkpointed(dropped.union(shared).distinct()).withColumnRenamed("id", "out")
    left = rows.join(broadcast_if_small(out), rows["id"].eqNullSafe(out["out"]), "left_anti").select("row")
    if not shared.isEmpty():
        shared = shared.withColumnRenamed("id", "shared")
        again = rows.join(shared, rows["id"].eqNullSafe(shared["shared"]), "left_semi").withColumn("code", code)
        chosen = kept.select(F.col("id").alias("kept_id"), F.col("code").alias("kept_code"))
        again = again.join(chosen, (F.col("code") == F.col("kept_code")) & F.col("id").eqNullSafe(F.col("kept_id")))
        left = left.unionByName(again.dropDuplicates(["id", "code"]).select("row"))
    return left.select("row.*")


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
