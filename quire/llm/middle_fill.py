"""Fill-in-the-middle texts by in-place block rotation.

A text is cut in two places into prefix, middle and suffix, and the middle is
moved to the end behind marks, so that a model learns to fill gaps. The text
lies in one bytearray all the while: the marks are inserted at the cuts, and
neighbouring segments change places by reversing each and then both together.
The same rotations, taken back, restore the text exactly.

A seeded hash of the id decides on the cuts and the form, so a rerun gives the
same result. Forms:

* ``psm``: prefix, suffix, middle, each after its mark;
* ``spm``: suffix, prefix, middle;
* ``plain``: the text as it is. Empty texts and texts that hold a mark stay
  plain, since they could not be restored, and so does a set share of all others.

Defined results: a NULL text is an empty one; a NULL id counts as an empty id;
repeated rows give the same result each; an empty table gives an empty result.
Cuts count code points, never bytes, so no character is torn. Only the id and
text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 1
# Of a hundred texts, how many are rearranged, and of those how many start with the suffix.
MOVED, SUFFIX_FIRST = 90, 20


def rotate(text: np.ndarray, start: int, cut: int, end: int) -> None:
    """Let the segments [start, cut) and [cut, end) change places, in place."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def byte_places(text: bytes, places: list[int]) -> list[int]:
    """The byte at which each code point starts; the one after the last is the end."""
    if text.isascii():
        return places
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [int(starts[p]) if p < len(starts) else len(text) for p in places]


def rearrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """The text with its middle, between two byte places, moved to the end."""
    held = bytearray(text)
    held[second:second] = SUFFIX
    held[first:first] = MIDDLE
    held[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    rotate(np.frombuffer(held, np.uint8), 0 if suffix_first else middle, suffix, len(held))
    return bytes(held)


def restore(text: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return text
    held = bytearray(text)
    start = 0 if form == "spm" else held.index(SUFFIX)
    # The suffix, which now stands first, goes back to the end.
    cut = held.index(PREFIX if form == "spm" else MIDDLE)
    rotate(np.frombuffer(held, np.uint8), start, cut, len(held))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        at = held.index(mark)
        del held[at : at + len(mark)]
    return bytes(held)


def _choices(row_id: object, seed: int) -> list[int]:
    digest = sha256(f"{seed}:{'' if row_id is None else row_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
    moved: int = MOVED, suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``."""
    bounded_batches(docs.sparkSession)
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = text or b""
                n = len(text.decode())
                h1, h2, h3, h4 = _choices(row_id, seed)
                if not text or h3 % 100 >= moved or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
                form = "spm" if h4 % 100 < suffix_first else "psm"
                output = rearrange(text, *byte_places(text, [first, second]), form == "spm")
                rows.append((n, form, first, second - first, output))
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made[:-1], made[-1].cast(pa.string())], names)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    made = rows.mapInArrow(change, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return made.select(F.col("id").alias(id_col), *names[1:])


def restored(made: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``restored``, the text rebuilt from output and form."""
    columns = made.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = (batch.column(columns.index(c)).to_pylist() for c in ("output", "form"))
            texts = [restore(o.encode(), f).decode() for o, f in zip(outputs, forms, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "restored"])

    return made.mapInArrow(rebuild, made.withColumn("restored", F.lit("")).schema)


def digest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged and restored text."""
    made = restored(fill_in_middle(read_table(spark, root, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
