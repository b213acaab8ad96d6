"""Toxicity by a subsequence string-kernel support vector machine.

Two strings are alike under the kernel when they share subsequences of three
characters, each weighted less the further it is spread out. An insult with
gaps or inserted characters (``id-iot``, ``i d i o t``) therefore stays close to
the plain one. The machine is trained on short labelled sentences: the words of
labelled texts, where a word is an insult if it occurs far more often in
toxic texts than in clean ones. Nystrom's method replaces the kernel by the
likeness to a few hundred landmark strings.

Because the kernel is a product of subsequence weights, landmarks and weights
fold into one table with a value for each subsequence. A string's margin is the
sum of its entries, so whole corpora are scored at the cost of table lookups. A
text is as toxic as its worst strings; a logistic curve turns their margins
into a probability.

Training reads at most ``MAX_TRAINING_TEXTS`` labelled texts, those with the
smallest hash of their id; scoring reads every text whole. Strings beyond
``PIECE`` characters are scored in overlapping pieces.

Defined results: a NULL or empty text has no strings and gets the score of
that case; repeated rows get equal scores; an empty table gives an empty
result; without labels of both kinds every score is 0. Only the named columns
are read, so other columns may have any name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, read_table

MAX_TRAINING_TEXTS = 6_000
LANDMARKS = 384
PIECE = 24
MAX_SPAN = 6
DECAY = 0.6
TOXIC_FROM = 0.3
SYMBOLS = 64

# (distance to the second character, to the third, weight) of each spread.
SPREADS = [(a, b, DECAY ** (b - 2)) for a in range(1, MAX_SPAN - 1) for b in range(a + 1, MAX_SPAN)]


def strings_of(text: str | None) -> list[str]:
    """The strings of a text: its words, with single spaced letters put together, in pieces."""
    out, letters = [], []
    for word in [*(text or "").lower().split(), ""]:
        if len(word) == 1:
            letters.append(word)
            continue
        if letters:
            out.append("".join(letters))
            letters = []
        out.append(word)
    out.pop()
    if any(len(w) > PIECE for w in out):
        step = PIECE // 2
        out = [w[i : i + PIECE] for w in out for i in range(0, max(1, len(w) - step), step)]
    return out


def _symbols(strings: list[str]) -> np.ndarray:
    """Characters as small numbers, one row for each string; 0 stands for no character."""
    points = np.array(strings, dtype=f"<U{PIECE}").view(np.uint32).reshape(len(strings), PIECE)
    letter = (points >= 97) & (points <= 122)
    other = points > 127
    return np.where(letter, points - 96, np.where(other, 27 + points % 36, 0)).astype(np.int32)


def _subsequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each spread, the table index at each start, where it is present, and the weight."""
    for a, b, weight in SPREADS:
        x, y, z = symbols[:, : PIECE - b], symbols[:, a : PIECE - b + a], symbols[:, b:]
        yield (x * SYMBOLS + y) * SYMBOLS + z, (x > 0) & (y > 0) & (z > 0), weight


def margins(strings: list[str], table: np.ndarray) -> np.ndarray:
    """The folded machine's value for each string, over the length of its feature vector."""
    out = np.zeros(len(strings), np.float32)
    for at in range(0, len(strings), 1 << 14):
        symbols = _symbols(strings[at : at + (1 << 14)])
        total, square = np.zeros(len(symbols), np.float32), np.full(len(symbols), 1e-9, np.float32)
        for index, present, weight in _subsequences(symbols):
            total += weight * (table[index] * present).sum(axis=1)
            square += weight**2 * present.sum(axis=1)
        out[at : at + (1 << 14)] = total / np.sqrt(square)
    return out


def _features(strings: list[str], columns: np.ndarray) -> np.ndarray:
    """Normalised feature vectors, one row for each string, over the subsequences in ``columns``."""
    place = np.full(SYMBOLS**3, len(columns))
    place[columns] = np.arange(len(columns))
    symbols = _symbols(strings)
    dense, square = np.zeros((len(strings), len(columns) + 1), np.float32), np.full(len(strings), 1e-9)
    for index, present, weight in _subsequences(symbols):
        row, col = np.nonzero(present)
        np.add.at(dense, (row, place[index[row, col]]), weight)
        square += weight**2 * present.sum(axis=1)
    return dense[:, :-1] / np.sqrt(square)[:, None]


@dataclass(frozen=True)
class Model:
    table: np.ndarray
    curve: np.ndarray

    def evidence(self, values: np.ndarray) -> np.ndarray:
        """What the curve sees of a text: its highest margin and the mean of its three highest."""
        top = np.sort(values)[-3:] if len(values) else np.array([-1.0])
        return np.array([1.0, top[-1], top.mean()])

    def score(self, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.evidence(values) @ self.curve, -30, 30))))


def _insults(texts: list[str | None], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """Strings that mark toxic texts, and the most frequent and some rare strings of clean ones."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        seen[int(label)].update({w.strip(".,;:!?") for w in strings_of(text)})
    odds = (len(toxic) - toxic.sum()) / max(toxic.sum(), 1)
    bad = [w for w, n in seen[1].items() if n >= 4 and len(w) > 3 and n * odds > 12 * (seen[0][w] + 0.5)]
    clean = [w for w, n in seen[0].most_common() if len(w) > 2 and n * 2 > seen[1][w] * odds]
    return sorted(bad, key=lambda w: (-seen[1][w], w)), clean


def train(texts: list[str | None], toxic: np.ndarray, rng_seed: int = 7) -> Model:
    """Fit the machine on labelled texts."""
    rng = np.random.default_rng(rng_seed)
    none = Model(np.zeros(SYMBOLS**3, np.float32), np.array([-30.0, 0, 0]))
    if not 0 < toxic.sum() < len(toxic):
        return none
    bad, clean = _insults(texts, toxic)
    if not bad or not clean:
        return none
    bad = bad[:1500]
    clean = clean[:2000] + [clean[i] for i in rng.integers(0, len(clean), 25_000)]
    marks = bad[: LANDMARKS // 2]
    marks = marks + [clean[i] for i in rng.choice(len(clean), LANDMARKS - len(marks), replace=len(clean) < LANDMARKS)]
    used = np.unique(np.concatenate([i[present] for i, present, _ in _subsequences(_symbols(marks))]))
    small = _features(marks, used)

    values, vectors = np.linalg.eigh(small @ small.T)
    solid = values > 1e-4
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    strings = bad + clean
    kernel = np.concatenate([_features(strings[i : i + 1000], used) @ small.T for i in range(0, len(strings), 1000)])
    x, y = kernel @ whiten, np.where(np.arange(len(strings)) < len(bad), 1.0, -1.0)
    cost = np.where(y > 0, len(clean) / len(bad), 1.0)
    # Squared hinge loss by Newton steps: each solves a least-squares problem on the strings inside the margin.
    x1 = np.column_stack([x, np.ones(len(x))])
    solution = np.zeros(x1.shape[1])
    for _ in range(12):
        inside = y * (x1 @ solution) < 1
        part = x1[inside] * cost[inside, None]
        solution = np.linalg.solve(part.T @ x1[inside] + 2.0 * np.eye(x1.shape[1]), part.T @ y[inside])
    table = np.zeros(SYMBOLS**3, np.float32)
    table[used] = small.T @ (whiten @ solution[:-1])

    model = Model(table, np.zeros(3))
    seen = np.array([model.evidence(margins(s, table) if (s := strings_of(t)) else np.empty(0)) for t in texts])
    curve, label = np.zeros(3), toxic.astype(float)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(seen @ curve, -30, 30)))
        slope = seen.T @ (seen * (p * (1 - p))[:, None]) + 1e-2 * np.eye(3)
        curve = curve + np.linalg.solve(slope, seen.T @ (label - p) - 1e-2 * curve)
    return Model(table, curve)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``."""
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            known: dict[str, float] = {}
            scores = []
            for text in batch.column(1):
                strings = strings_of(text.as_py())
                new = [w for w in set(strings) if w not in known]
                known.update(zip(new, margins(new, model.table).tolist(), strict=True))
                scores.append(model.score(np.array([known[w] for w in strings])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on the labelled rows of ``docs`` with the smallest id hashes."""
    marked = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    marked = marked.orderBy(F.xxhash64("id"), "toxic").limit(MAX_TRAINING_TEXTS)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marked), "id")
    # Labels may name repeated rows, so the bound is applied to the texts too.
    rows = sample.orderBy(F.xxhash64("id"), "toxic", "text").limit(MAX_TRAINING_TEXTS).toPandas()
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=int))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a machine that never saw the held-out labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit(docs, labels.where(~held_out()))
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
