"""Benchmark decontamination by winnowing.

A benchmark item is a set of windows of ``WINDOW`` consecutive words; an item
with fewer words is one window. Every window of every text is stood for by
one fingerprint: the smallest hash of the k-word grams inside it. Equal
windows have equal fingerprints, so joining the fingerprints of the documents
with those of the benchmark misses no shared window, and each hit is then
extended to its whole window, whose words must agree exactly.

Almost no window of a corpus occurs in a benchmark. A bitmap of fixed size
over the benchmark's fingerprints therefore travels to the scan of the
documents, and only windows it lets through are shuffled. A larger benchmark
lets more of them through; it changes no result.

Defined results: a NULL or empty text has no words and no hits; an item
without words has no windows; items without an id mark words as hit but are
not counted; repeated documents are each reported; repeated items with one id
count once; an empty benchmark contaminates nothing. Only the named columns
are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, checkpointed, read_table

WINDOW = 13
BITMAP_BITS = 24
# A document is contaminated when one word in SHARE or more is hit.
SHARE = 20

# Words are runs of digits, letters and non-ASCII characters: A-Z becomes
# a-z and every other ASCII byte becomes a space.
_FOLD = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that small hashes fall anywhere."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def window_prints(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash of a gram inside it."""
    gram = (length + 1) // 2
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    grams = np.zeros(len(hashes) - gram + 1, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x100000001B3) + hashes[i : i + len(grams)]
    grams = _mixed(grams + np.uint64(length))
    smallest = grams[: len(hashes) - length + 1]
    for i in range(1, length - gram + 1):
        smallest = np.minimum(smallest, grams[i : i + len(smallest)])
    # A minimum lies near zero; mixing it again spreads the bitmap's keys.
    return _mixed(smallest)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(item, length, print, window) for every window of every item."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [])
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                length = min(window, len(words))
                if not length:
                    continue
                for at, found in enumerate(window_prints(_hashes(words), length).view(np.int64).tolist()):
                    for column, value in zip(rows, (item, length, found, b" ".join(words[at : at + length])), strict=True):
                        column.append(value)
            types = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], ["item", "length", "print", "window"])

    named = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    return named.mapInArrow(cut, "item string, length int, print long, window binary")


def print_bitmap(windows: DataFrame) -> np.ndarray:
    """A bitmap of 2^BITMAP_BITS bits, set at the leading bits of every fingerprint."""
    top = F.shiftrightunsigned("print", 64 - BITMAP_BITS)
    byte = windows.select(top.cast("int").alias("at")).distinct()
    rows = byte.groupBy(F.shiftright("at", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, at % 8)")).alias("bits"))
    held = rows.toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[held["byte"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)
    return bitmap


def scan(docs: DataFrame, bitmap: np.ndarray, lengths: list[int], id_col: str, text_col: str) -> DataFrame:
    """Per document its number of words and the windows the bitmap lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    window_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("print", pa.int64()), ("window", pa.binary())]))

    def candidates(words: list[bytes]) -> list[dict]:
        found = []
        hashes = _hashes(words)
        for length in lengths:
            prints = window_prints(hashes, length)
            at = (prints >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
            for start in np.flatnonzero(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).tolist():
                found.append({"start": start, "length": length, "print": int(prints[start].view(np.int64)), "window": b" ".join(words[start : start + length])})
        return found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, windows = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                counts.append(len(words))
                windows.append(candidates(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(windows, window_type)], ["id", "n_words", "windows"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return columns.mapInArrow(
        read, f"id {kind}, n_words long, windows array<struct<start:int,length:int,print:long,window:binary>>"
    )


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Per row of ``docs``: n_words, n_hit, items (sorted ids of the items it shares a window with), contaminated."""
    bounded_batches(docs.sparkSession)
    tests = checkpointed(item_windows(items, item_id_col, item_text_col, window))
    lengths = sorted(r["length"] for r in tests.select("length").distinct().collect())
    scanned = scan(docs, print_bitmap(tests), lengths, id_col, text_col)
    scanned = checkpointed(scanned.withColumn("row", F.monotonically_increasing_id()))

    # Windows with the same items are one set, so a passage of a single item
    # brings each document one set instead of one row for every window.
    by_window = tests.groupBy("length", "print", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))
    by_window = checkpointed(by_window.withColumn("set", F.sha2(F.to_json("items"), 256)))
    sets = by_window.groupBy("set").agg(F.any_value("items").alias("items"))

    hits = scanned.where(F.size("windows") > 0).select("row", F.inline("windows"))
    hits = hits.join(by_window.drop("items"), ["length", "print", "window"])
    hits = checkpointed(hits.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"), F.collect_set("set").alias("sets")
    ))

    def reach(state, span):
        end = span["start"] + span["length"]
        return F.struct(
            F.greatest(state["end"], end).alias("end"),
            (state["hit"] + F.greatest(end - F.greatest(state["end"], span["start"]), F.lit(0))).alias("hit"),
        )

    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    n_hit = hits.select("row", F.aggregate("spans", zero, reach)["hit"].cast("long").alias("n_hit"))
    named = hits.select("row", F.explode("sets").alias("set")).join(sets, "set")
    named = named.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = n_hit.join(named, "row", "left")
    n_hit, n_words = F.coalesce("n_hit", F.lit(0).cast("long")), F.col("n_words")
    return scanned.select("row", "id", "n_words").join(found, "row", "left").select(
        F.col("id").alias(id_col), n_words, n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (SHARE * n_hit >= n_words)).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, columns unchanged.

    Rows are told apart by their text, on which alone the verdict depends.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    keyed = docs.select(digest.alias("digest"), F.col(text_col).alias("text"))
    bad = contamination(keyed, items, "digest", "text").where("contaminated").select("digest").distinct()
    bad = checkpointed(bad)
    return docs.join(bad, digest == bad["digest"], "left_anti")


def match_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items",
    )
