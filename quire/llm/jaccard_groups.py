"""Groups of documents whose word n-grams overlap, by PartEnum signatures.

A document is the set of its distinct ``gram_words``-word shingles. Two sets
link when their intersection is at least ``percent`` per cent of their union;
linked documents form a group. No link is lost:

* Sets are put into bands of nearly equal size. Within a band, linked sets
  differ in at most k shingles, where k follows from the sizes.
* The space of all shingles is cut into groups of ``PARTS`` parts, with so
  many groups that one of them holds at most one of the k differences. Every
  choice of all parts but one of a group is a signature, so linked sets share
  at least one. A signature without shingles says nothing and is left out. Some
  groups to spare make up for it; sets that lack more are cut again in another way.
* Sets under one signature are compared by counts of their shingles in
  ``BUCKETS`` buckets, which bound the number of differences from below. The
  pairs left are compared shingle by shingle.
* First, each set is compared only with the first one under each signature.
  What that leaves apart is then compared in full, in nodes of at most
  ``NODE_SIZE`` sets, so a large group of copies costs no pair for every two
  of its members, and no task holds it.

Defined results: a NULL, empty or blank text has an empty set and is linked
with nothing; a text with fewer words than a shingle is one shingle; equal sets
are one group; rows without an id belong to their group but never name it; an
empty table gives an empty result. Sets are told apart by a 64-bit hash. Only
the id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.common import bounded_batches, broadcast_if_small, checkpointed, read_table
from quire.llm.components import contract

GRAM_WORDS = 4
PERCENT = 85
PARTS = 2
# Ways to cut the shingles, tried one after another while a signature is empty.
CUTS = 8
BUCKETS = 64
NODE_SIZE = 4096


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, gram_words: int = GRAM_WORDS) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes; words are lower-cased (A-Z) and split at ASCII space."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(gram_words, len(words))
    grams = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        grams = _mixed(grams + hashes[i : i + len(grams)])
    return np.unique(grams)


def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each band, up to one that holds ``largest``, and the most differences of linked sets in it."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    starts = np.array(starts)
    return starts[:-1], (100 - percent) * 2 * (starts[1:] - 1) // (100 + percent)


def signatures(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """(owner, signature): every signature of each set, which ``owner`` numbers.

    A set has those of its own band and, if it can link with a set of the next, those of that band.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts, most = bands(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    own = np.searchsorted(starts, sizes, "right") - 1
    wide = (sizes > 0) & (sizes * 100 >= percent * starts[np.minimum(own + 1, len(starts) - 1)])
    owner = np.concatenate([np.flatnonzero(sizes), np.flatnonzero(wide)])
    band = np.concatenate([own[sizes > 0], own[wide] + 1])
    # Sets that may not differ at all are equal, which needs no signature.
    owner, band = owner[most[band] > 0], band[most[band] > 0]
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for cut in range(CUTS):
        if not len(owner):
            break
        groups = most[band] // 2 + 1
        # With so many groups to spare, linked sets agree on more than one.
        spare = (groups + 24) // 32
        groups += spare
        first = np.cumsum(groups) - groups
        length = sizes[owner]
        values = np.concatenate([sets[i] for i in owner])
        salt = (band * CUTS + cut + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        values = _mixed(values ^ np.repeat(salt, length))
        cells = np.repeat(first * PARTS, length) + (values % np.repeat(groups * PARTS, length).astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(groups.sum()) * PARTS, np.uint64)
        np.add.at(sums, cells, _mixed(values))
        sums = sums.reshape(-1, PARTS)
        at = np.repeat(np.arange(len(owner)), groups)
        place = (np.arange(len(at)) - first[at]).astype(np.uint64)
        blank = np.zeros(len(at), bool)
        for nth, chosen in enumerate(combinations(range(PARTS), PARTS - 1)):
            parts = sums[:, chosen]
            told = parts.any(axis=1) if cut < CUTS - 1 else np.ones(len(parts), bool)
            blank |= ~told
            code = salt[at] + place * np.uint64(PARTS) + np.uint64(nth)
            for part in parts.T:
                code = _mixed(code + part)
            found.append((owner[at[told]], code[told]))
        again = np.bincount(at, blank, len(owner)) > spare
        owner, band = owner[again], band[again]
    owners, codes = (np.concatenate(c) for c in zip(*found, strict=True))
    return owners, codes


def bucket_counts(shingles: np.ndarray) -> bytes:
    """How many shingles lie in each bucket, modulo 256."""
    return np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=BUCKETS).astype(np.uint8).tobytes()


def _sets(docs: DataFrame, gram_words: int, percent: int) -> DataFrame:
    """(id, n, key, counts, signatures) of each row; equal sets have one key, an empty set has none."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), gram_words) for t in batch.column(1)]
            owner, codes = signatures(sets, percent)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(sets) + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[order].view(np.int64)))
            keys = [np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(map(bucket_counts, sets), pa.binary()), lists],
                ["id", "n", "key", "counts", "signatures"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(read, f"id {kind}, n long, key long, counts binary, signatures array<long>")


def _pairs(nodes: DataFrame, percent: int, with_first: bool) -> DataFrame:
    """Pairs (a, b) of sets in a node that their bucket counts do not set apart.

    ``members`` of a node are structs of key, n, counts and label; sets with
    one label are linked already. With ``with_first`` each set meets only the
    first one of its node.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat = members.flatten()
            key, n, label = (flat.field(name).to_numpy() for name in ("key", "n", "label"))
            counts = np.frombuffer(b"".join(flat.field("counts").to_pylist()), np.uint8).reshape(-1, BUCKETS)
            length = members.value_lengths().to_numpy()
            end = np.repeat(np.cumsum(length), length)
            first = end - np.repeat(length, length)
            here, found = np.arange(len(key)), [(np.empty(0, np.int64),) * 2]
            # Every member meets the one that stands ``step`` places on.
            for step in range(1, 2 if with_first else int(length.max(initial=0))):
                if not with_first:
                    here = here[here + step < end[here]]
                x, y = here, first if with_first else here + step
                x, y = x[label[x] != label[y]], y[label[x] != label[y]]
                apart = counts[x] - counts[y]
                least = np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)
                close = (100 + percent) * least <= (100 - percent) * (n[x] + n[y])
                found.append((key[x[close]], key[y[close]]))
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return nodes.select("members").mapInArrow(search, "a long, b long").distinct()


def _full_sets(keys: DataFrame, sets: DataFrame, named: DataFrame, gram_words: int) -> DataFrame:
    """(key, shingles) of the given keys, read from the texts again: they are few, and stored sets would outgrow the texts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), gram_words).tobytes() for t in batch.column(0)]
            codes = [np.uint64(xxhash.xxh3_64_intdigest(s)).view(np.int64) for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(found, pa.binary())], ["key", "shingles"])

    # One row of each set will do; where the ids don't tell rows apart, the keys do.
    ids = sets.join(keys, "key", "left_semi").groupBy("key").agg(F.min(F.struct("id")).alias("one"))
    ids = broadcast_if_small(checkpointed(ids.select(F.col("one.id").alias("wanted")).distinct()))
    texts = named.join(ids, named["id"].eqNullSafe(ids["wanted"]), "left_semi")
    full = texts.select("text").mapInArrow(read, "key long, shingles binary").join(keys, "key", "left_semi")
    return checkpointed(full.groupBy("key").agg(F.any_value("shingles").alias("shingles")))


def _linked(pairs: DataFrame, sets: DataFrame, named: DataFrame, gram_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets link."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = checkpointed(pairs)
    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), sets, named, gram_words)
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("key").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    return checkpointed(pairs.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long"))


def _nodes(members: DataFrame, node_size: int) -> DataFrame:
    """The members under each signature as arrays of at most ``node_size``, such that every two meet in one."""
    sizes = members.groupBy("signature").agg(F.ceil(F.count("*") * 2 / node_size).alias("blocks")).where(F.col("blocks") > 2)
    sizes = checkpointed(sizes)
    rows = members.withColumn("node", F.lit(0).cast("long"))
    if not sizes.isEmpty():
        # Two blocks make a node; a set goes to every node of its block.
        block = F.pmod(F.xxhash64("key"), F.col("blocks"))
        others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("block"))
        pair = F.transform(others, lambda b: F.least("block", b) * F.col("blocks") + F.greatest("block", b))
        large = members.join(sizes, "signature").withColumn("block", block).withColumn("node", F.explode(pair))
        rows = rows.join(sizes, "signature", "left_anti").unionByName(large.select(rows.columns))
    packed = rows.groupBy("signature", "node").agg(F.collect_list(F.struct("key", "n", "counts", "label")).alias("members"))
    return packed.where(F.size("members") > 1)


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    gram_words: int = GRAM_WORDS, percent: int = PERCENT, node_size: int = NODE_SIZE,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``; a group is named by its smallest id."""
    bounded_batches(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sets = checkpointed(_sets(named, gram_words, percent))

    under = sets.where("key is not null").select("key", F.explode("signatures").alias("signature"))
    same = Window.partitionBy("signature")
    shared = under.withColumn("low", F.min("key").over(same)).withColumn("high", F.max("key").over(same))
    shared = shared.where("low < high").select("signature", "key").distinct()
    distinct = sets.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.any_value("n").alias("n"), F.any_value("counts").alias("counts")
    )
    members = checkpointed(shared.join(distinct.drop("first"), "key").withColumn("label", F.col("key")))

    near = checkpointed(_pairs(_nodes(members, node_size), percent, with_first=True))
    links = _linked(near, sets, named, gram_words, percent)
    roots = contract(links)
    apart = members.drop("label").join(roots.select(F.col("code").alias("key"), "root"), "key", "left")
    apart = apart.withColumn("label", F.coalesce("root", "key")).drop("root")
    rest = _pairs(_nodes(checkpointed(apart), node_size), percent, with_first=False)
    more = _linked(rest.join(near, ["a", "b"], "left_anti"), sets, named, gram_words, percent)
    if not more.isEmpty():
        roots = contract(links.unionByName(more))

    rooted = distinct.select("key", "first").join(roots.withColumnRenamed("code", "key"), "key", "left")
    rooted = checkpointed(rooted.withColumn("root", F.coalesce("root", "key")))
    names = rooted.groupBy("root").agg(F.min("first").alias("name"))
    by_key = rooted.join(names, "root").select(F.col("key").alias("of"), "name")
    joined = sets.select("id", "n", "key").join(by_key, F.col("key") == F.col("of"), "left")
    return joined.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("id")).alias("component_id")
    )


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The size and group of every document's set of shingles."""
    return similar_groups(read_table(spark, root, "documents"))
