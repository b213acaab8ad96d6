"""Fill-in-the-middle texts and target resampling, held against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from quire.llm import middle_fill, target_resampling

# Made up: marks inside texts, characters of one to four bytes, and control characters.
TEXTS = [
    None, "", "a", "plain words only", "holds <M> itself", "éß漢字🙂 mixed 🙂🙂", "<P", ">S>", "x\0y\nz", "Ünï " * 40,
    *(f"Word{i} and {'more ' * i}again, 漢{i}!" for i in range(300)), "same text", "same text",
]


def test_rearranged_texts_and_their_restoration(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in middle_fill.restored(middle_fill.fill_in_middle(docs)).collect()}
    forms = Counter()
    for i, text in enumerate(t or "" for t in TEXTS):
        digest, n = sha256(f"1:{i}".encode()).hexdigest(), len(text)
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        want = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        if not text or "<M>" in text or h[2] % 100 >= 90:
            want = text
        row = found[i]
        assert (row["n"], row["output"], row["restored"]) == (n, want, text)
        assert (row["prefix_chars"], row["middle_chars"]) == ((None, None) if row["form"] == "plain" else (a, b - a))
        forms[row["form"]] += 1
    assert min(forms[f] for f in ("plain", "spm", "psm")) > 10


def _features(text, max_gram):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i : i + n]) for n in range(1, max_gram + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("max_gram", [1, 3])
def test_drawn_documents(spark, max_gram):
    target = ["word1 and more again", "more and more of the same", None]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_resampling.resample(docs, aims, max_gram=max_gram, min_words=5, percent=30).collect()

    def bucket(feature):
        return crc32(feature.encode()) % 10_000

    own = Counter(bucket(f) for t in TEXTS for f in _features(t, max_gram)[1])
    aim = Counter(bucket(f) for t in target for f in _features(t, max_gram)[1])
    s_all, t_all, want, eligible = sum(own.values()) + 10_000, sum(aim.values()) + 10_000, {}, []
    for i, text in enumerate(TEXTS):
        words, features = _features(text, max_gram)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * s_all / ((own[b] + 1) * t_all))) for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [i, len(features), weight, score, None]
        if len(words) >= 5:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 30 * len(eligible) // 100], 1):
        want[i][4] = rank
    assert sorted(map(list, found)) == [want[i] for i in sorted(want)]
