"""A small causal self-attention language model in numpy.

One attention layer reads the previous subword ids and predicts the next in two
steps, first a group of classes and then the class in that group; the id within
its class follows the corpus counts. Classes gather ids that follow similar
neighbours, and groups gather similar classes. So an id takes two choices among
``GROUP`` values, and the probabilities of all ids still add up to one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CLASSES = 1024
# Classes in a group, and as many groups.
GROUP = 32
WIDTH = 16
WINDOW = 32
OVERLAP = 8
# Columns in which the ids before an id are counted.
NEIGHBOURS = 257
# Windows scored at once, few enough for their values to stay in the processor's cache.
CHUNK = 64
# How far a weight moves in its first step.
RATE = 0.2


def neighbour_columns(counts: np.ndarray) -> np.ndarray:
    """For every id its column in a table of neighbours: one for each of the most frequent ids, the last for all others."""
    common = np.argsort(-counts, kind="stable")[: NEIGHBOURS - 1]
    columns = np.full(len(counts), NEIGHBOURS - 1)
    columns[common] = np.arange(len(common))
    return columns


def add_neighbours(texts: list[np.ndarray], columns: np.ndarray, end_id: int, total: np.ndarray) -> None:
    """Count how often each id follows each column's ids; ``total`` has ``NEIGHBOURS`` numbers for each id in turn."""
    stream = np.concatenate([np.array([end_id]), *texts]).astype(np.int64)
    np.add.at(total, stream[1:] * NEIGHBOURS + columns[stream[:-1]], 1)


def in_groups(centres: np.ndarray) -> np.ndarray:
    """The order of classes in which every ``GROUP`` are similar: halves along the widest direction, halved again."""
    def halved(members: np.ndarray) -> np.ndarray:
        if len(members) <= GROUP:
            return members
        spread = centres[members] - centres[members].mean(axis=0)
        widest = np.linalg.svd(spread, full_matrices=False)[2][0]
        members = members[np.argsort(spread @ widest, kind="stable")]
        half = GROUP * -(-len(members) // (2 * GROUP))
        return np.concatenate([halved(members[:half]), halved(members[half:])])

    return halved(np.arange(len(centres)))


def id_classes(neighbours: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A class for every id, from the frequent ids that stand before it (k-means on their profile)."""
    counts = neighbours.sum(axis=1)
    known = np.flatnonzero(counts)
    if not len(known):
        return rng.integers(0, CLASSES, len(counts))
    profile = neighbours[known].astype(np.float32)
    profile /= counts[known, None].astype(np.float32)
    np.sqrt(profile, out=profile)
    # One centre for each of the most frequent ids to start from.
    centres = profile[np.argsort(-counts[known], kind="stable")[:CLASSES]]
    for _ in range(8):
        # Some ids at a time: their distances to all centres take more room than the profiles.
        lengths = 0.5 * (centres**2).sum(axis=1)
        near = np.concatenate([np.argmax(profile[i : i + 4096] @ centres.T - lengths, axis=1) for i in range(0, len(known), 4096)])
        for c in range(len(centres)):
            if (members := profile[near == c]).size:
                centres[c] = members.mean(axis=0)
    classes = rng.integers(0, len(centres), len(counts))
    classes[known] = near
    return np.argsort(in_groups(centres))[classes]


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    """Shares that add up to one along an axis; fastest along any but the last. ``x`` is overwritten."""
    # Without the maximum taken off, a large value would leave the range of exp.
    x -= x.max(axis=axis, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=axis, keepdims=True)
    return x


def _pairs(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """The products of all positions of a window: by earlier position, window and later position."""
    out = np.empty((WINDOW, len(later), WINDOW), np.float32)
    np.matmul(earlier, later.transpose(0, 2, 1), out=out.transpose(1, 0, 2))
    return out


def _by_name(rows: np.ndarray) -> dict[str, np.ndarray]:
    """The weights as parts of one table, whose rows all hold ``WIDTH`` values; those of the ids come first."""
    sizes = [WINDOW, WIDTH, WIDTH, WIDTH, GROUP + CLASSES, (GROUP + CLASSES) // WIDTH]
    ids, places, q, k, v, out, bias = np.split(rows, len(rows) - np.cumsum(sizes[::-1])[::-1])
    # The groups' own choice comes first, then the choice in each group.
    out, bias = out.reshape(-1, GROUP, WIDTH), bias.reshape(-1, GROUP, 1)
    return {"ids": ids, "places": places, "q": q, "k": k, "v": v, "out": out, "bias": bias}


def _as_rows(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.reshape(-1, WIDTH) for w in weights.values()])


def _by_class(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the classes, and the sorted classes."""
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    return order, classes[order]


# Added to the match values, so that no position (last axis) looks at a later one (first axis).
HIDDEN = np.tril(np.full((WINDOW, WINDOW), -1e9, np.float32), -1)[:, None]


@dataclass
class AttentionModel:
    weights: dict[str, np.ndarray]
    classes: np.ndarray
    # log10 probability of each id within its class.
    within: np.ndarray
    end_id: int
    # Sums of the squared slopes of all weights so far, laid out as by ``_as_rows``.
    squares: np.ndarray

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every step of the attention layer; the last is what it tells about the next id."""
        w = self.weights
        x = w["ids"].take(inputs, axis=0)
        x += w["places"]
        q, k, v = ((x.reshape(-1, WIDTH) @ w[name]).reshape(x.shape) for name in "qkv")
        matches = _pairs(q / np.float32(np.sqrt(WIDTH)), k)
        matches += HIDDEN
        attention = _softmax(matches, 0)
        return x, q, k, v, attention, x + attention.transpose(1, 2, 0) @ v

    def _choices(self, told: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice]]:
        """The values of both choices for rows of the layer's results, which are in the order of their classes.

        Also returns the results as columns that end in a one, the weights that
        turn them into values, and which columns belong to each group.
        """
        weights = np.concatenate([self.weights["out"], self.weights["bias"]], axis=2)
        columns = np.empty((WIDTH + 1, len(told)), np.float32)
        columns[:-1], columns[-1] = told.T, 1
        ends = np.searchsorted(classes, np.arange(0, CLASSES + 1, GROUP))
        groups = [slice(*at) for at in zip(ends[:-1], ends[1:], strict=True)]
        values = np.empty((2, GROUP, len(told)), np.float32)
        np.matmul(weights[0], columns, out=values[0])
        for group, at in enumerate(groups, 1):
            np.matmul(weights[group], columns[:, at], out=values[1, :, at])
        return values, columns, weights, groups

    def _log10_ids(self, told: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The log10 probability of each id, given a row of the layer's results for each."""
        order, classes = _by_class(self.classes[ids])
        values = self._choices(told.take(order, axis=0), classes)[0]
        # Without the maximum taken off, a large value would leave the range of exp.
        values -= values.max(axis=1, keepdims=True)
        at = np.arange(len(ids))
        chosen = values[0, classes // GROUP, at] + values[1, classes % GROUP, at]
        every = np.log(np.exp(values, out=values).sum(axis=1)).sum(axis=0)
        scores = np.empty(len(ids))
        scores[order] = (chosen - every) / np.log(10)
        return scores + self.within[ids]

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text's ids, every id scored once.

        Windows overlap, so an id after the first window always has at least
        ``OVERLAP`` ids before it in its own.
        """
        total, batch, held = np.zeros(len(texts)), [], 0
        step = WINDOW - OVERLAP

        def run() -> None:
            inputs, targets, counted, owner = (np.concatenate(c) for c in zip(*batch, strict=True))
            for at in range(0, len(inputs), CHUNK):
                part = slice(at, at + CHUNK)
                scored = counted[part]
                scores = self._log10_ids(self._attend(inputs[part])[-1][scored], targets[part][scored])
                np.add.at(total, np.repeat(owner[part], scored.sum(axis=1)), scores)

        for n, ids in enumerate(texts):
            count = 1 + max(0, -(-(len(ids) - WINDOW) // step))
            padded = np.full((count - 1) * step + WINDOW + 1, self.end_id, np.int64)
            padded[1 : len(ids) + 1] = ids
            rows = np.arange(count)[:, None] * step + np.arange(WINDOW)
            counted = (rows < len(ids)) & ((np.arange(WINDOW) >= OVERLAP) | (np.arange(count)[:, None] == 0))
            batch.append((padded[rows], padded[rows + 1], counted, np.full(count, n)))
            held += count
            if held >= 4096:
                run()
                batch, held = [], 0
        if batch:
            run()
        return total


class Learner:
    """Fits a model step by step. Each weight moves less the more it has moved (Adagrad), so rare ids still learn late."""

    def __init__(self, model: AttentionModel):
        self.rows, self.squares = _as_rows(model.weights), model.squares.copy()
        self.model = replace(model, weights=_by_name(self.rows), squares=self.squares)
        # How many ids each row of weights has learned from here.
        self.seen = np.zeros(len(self.rows), np.int64)

    def step(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Learn from windows of ids and the ids that follow each."""
        w = self.model.weights
        x, q, k, v, a, h = self.model._attend(inputs)
        order, classes = _by_class(self.model.classes[targets.reshape(-1)])
        p, told, weights, groups = self.model._choices(h.reshape(-1, WIDTH).take(order, axis=0), classes)
        p, every = _softmax(p, 1), np.arange(len(classes))
        p[0, classes // GROUP, every] -= 1
        p[1, classes % GROUP, every] -= 1
        p /= targets.size
        back, choices = np.empty((2, WIDTH + 1, len(classes)), np.float32), np.empty_like(weights)
        for group, at in enumerate([slice(None), *groups]):
            level = min(group, 1)
            np.matmul(weights[group].T, p[level, :, at], out=back[level, :, at])
            np.matmul(p[level, :, at], told[:, at].T, out=choices[group])
        dh = np.empty_like(h)
        dh.reshape(-1, WIDTH)[order] = (back[0, :-1] + back[1, :-1]).T
        ds = _pairs(dh, v)
        ds -= np.einsum("ijk,ijk->jk", ds, a)
        ds *= a
        ds /= np.float32(np.sqrt(WIDTH))
        d = [(m @ other).reshape(-1, WIDTH) for m, other in ((ds.transpose(1, 2, 0), k), (ds.transpose(1, 0, 2), q), (a.transpose(1, 0, 2), dh))]
        dx = dh.reshape(-1, WIDTH)
        for slope, name in zip(d, "qkv", strict=True):
            dx = dx + slope @ w[name].T
        flat = inputs.reshape(-1)
        order = np.argsort(flat.astype(np.min_scalar_type(len(w["ids"]))), kind="stable")
        ids = flat[order]
        first = np.flatnonzero(np.diff(ids, prepend=-1))
        ids, times = ids[first], np.diff(first, append=len(ids))
        slopes = np.concatenate([
            np.add.reduceat(dx.take(order, axis=0), first), dx.reshape(x.shape).sum(axis=0), *[x.reshape(-1, WIDTH).T @ slope for slope in d],
            choices[:, :, :-1].reshape(-1, WIDTH), choices[:, :, -1].reshape(-1, WIDTH),
        ])
        others = np.arange(len(w["ids"]), len(self.rows))
        at = np.concatenate([ids, others])
        squares = self.squares.take(at, axis=0) + slopes * slopes
        self.squares[at] = squares
        self.rows[at] -= RATE * slopes / (np.sqrt(squares) + 1e-8)
        self.seen[at] += np.concatenate([times, np.full(len(others), inputs.size)])

    def read(self, texts: list[np.ndarray], rng: np.random.Generator) -> None:
        """Learn from every id of the texts, in windows of mixed order."""
        if not texts:
            return
        stream = np.concatenate([np.array([self.model.end_id]), *texts]).astype(np.int64)
        if len(stream) <= WINDOW:
            stream = np.resize(stream, WINDOW + 1)
        # The last window ends with the last text.
        starts = rng.permutation(np.minimum(np.arange(0, len(stream) - 1, WINDOW), len(stream) - 1 - WINDOW))
        for i in range(0, len(starts), CHUNK):
            at = starts[i : i + CHUNK, None] + np.arange(WINDOW)
            self.step(stream[at], stream[at + 1])


def train(
    texts: list[np.ndarray], counts: np.ndarray, end_id: int, steps: int = 1000, seed: int = 7, neighbours: np.ndarray | None = None,
) -> AttentionModel:
    """A model fitted on id sequences.

    ``counts`` and ``neighbours`` (see ``add_neighbours``) describe the whole
    corpus; without the latter, the neighbours in ``texts`` are used.
    """
    rng, vocabulary = np.random.default_rng(seed), len(counts)
    if neighbours is None:
        neighbours = np.zeros(vocabulary * NEIGHBOURS, np.int64)
        add_neighbours(texts, neighbour_columns(counts), end_id, neighbours)
    classes = id_classes(neighbours.reshape(vocabulary, NEIGHBOURS), rng)
    smooth = counts + 1.0
    within = np.log10(smooth / np.bincount(classes, smooth, CLASSES)[classes])
    choices = GROUP + CLASSES
    rows = (rng.standard_normal((vocabulary + WINDOW + 3 * WIDTH + choices + choices // WIDTH, WIDTH)) * 0.2).astype(np.float32)
    share = (np.bincount(classes, counts, CLASSES) + 1.0).reshape(-1, GROUP)
    _by_name(rows)["bias"][:, :, 0] = np.log(np.concatenate([[share.sum(axis=1)], share]) / share.sum())
    learner = Learner(AttentionModel(_by_name(rows), classes, within, end_id, np.zeros_like(rows)))
    stream = np.concatenate([np.array([end_id]), *texts]).astype(np.int64)
    if len(stream) > WINDOW + 1:
        for _ in range(steps):
            at = rng.integers(0, len(stream) - WINDOW, CHUNK)[:, None] + np.arange(WINDOW)
            learner.step(stream[at], stream[at + 1])
    return learner.model


def joined(model: AttentionModel, at: np.ndarray, rows: np.ndarray) -> AttentionModel:
    """The model with the given rows of its weights put in place."""
    new = _as_rows(model.weights)
    new[at] = rows
    return replace(model, weights=_by_name(new))
