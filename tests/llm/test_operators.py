"""The corpus operators against brute force, round trips and held-out rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm import chat_format, decontaminate, lm_scoring, mixing, page_language, quality_rules, simhash, token_files, token_rollup, toxicity
from quire.llm.common import tokenizer_path
from quire.llm.direct_codes import DirectCodes, encode
from quire.llm.subwords import word_encoder
from quire.session import work_dir
from quire.sources.store import TableStore

WORDS = "the river and a house of stone was cold in winter but they went to see it again with old friends".split()


def _texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(n)]


def test_quality_measures_equal_a_direct_count(spark):
    texts = [*_texts(40), "a b c a b c a", "x y\n\nx y\n z", "# $5 | <b>", "one two three one two three"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", quality_rules.verdict(F.col("text")).alias("v")).collect():
        words, m = row["text"].split(), row["v"]["measures"]
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        covered = {i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [x for x in row["text"].split("\n") if x.strip()]
        expected = (len(words), sum(map(len, words)), len(covered), len(re.findall(r"[#*$%&|<>]", row["text"])), len(lines) - len(set(lines)))
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_symbols"], m["n_dup_lines"]) == expected
        assert row["v"]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def _groups(codes: list[int], bits: int) -> dict[int, int]:
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {c: find(c) for c in codes}


@pytest.mark.parametrize("node_size", [4096, 8])
def test_simhash_links_equal_all_pairs(spark, node_size):
    rng = random.Random(3)
    codes = {0, 1, 3, 7}
    for _ in range(60):
        code = rng.getrandbits(60)
        codes.add(code)
        for _ in range(rng.randint(0, 6)):
            code ^= 1 << rng.randrange(60) | 1 << rng.randrange(60)
            codes.add(code)
    rows = spark.createDataFrame([(c,) for c in codes], "code long")
    found = simhash.contract(simhash.links(rows, 2, node_size)).collect()
    parts, expected = defaultdict(set), defaultdict(set)
    for row in found:
        parts[row["root"]].add(row["code"])
    for code, root in _groups(sorted(codes), 2).items():
        expected[root].add(code)
    assert set(map(frozenset, parts.values())) == {frozenset(g) for g in expected.values() if len(g) > 1}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in _texts(20):
        words = text.split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.upper().encode()) == expected


def test_every_shared_window_is_found(spark):
    texts = _texts(60, 5)
    items = [(1, texts[3][5:160]), (2, texts[3][5:160] + " more"), (3, "cold in"), (4, "Stone; WAS"), (5, "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall("[a-z0-9]+", text.lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    for row in found:
        words, hit, named = texts[row["doc_id"]].split(), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= owners
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(named))
    assert sum(r["n_hit"] > 0 for r in found) > 3


def test_mixing_meets_its_limit_and_drops_nothing(spark):
    rows = [(i, " ".join(["w"] * (5 + i % 7)), "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, mixing.Target(evenness=1.0, max_repeats=2.5)).collect()
    natural, used = Counter(), Counter()
    for _, text, source in rows:
        natural[source] += len(text.split())
    for row in mixed:
        used[row["source"]] += len(row["text"].split())
    assert {r["doc_id"] for r in mixed} == set(range(3000))
    assert used["big"] == natural["big"]
    assert used["small"] / natural["small"] == pytest.approx(2.5, abs=0.02)
    early = [r for r in mixed if r["position"] < 0.4]
    share = sum(len(r["text"].split()) for r in early if r["source"] == "small") / sum(len(r["text"].split()) for r in early)
    assert share == pytest.approx(used["small"] / sum(used.values()), abs=0.04)


def test_skewed_sources_reach_the_wanted_evenness(spark):
    # One source holds a third of the tokens, twenty others share the rest.
    rows = [(i, "w " * 20, 0 if i % 3 == 0 else 1 + i % 20) for i in range(6000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source int"))
    sizes = np.array([r["count"] for r in mixed.groupBy("source").count().collect()])
    weights = sizes / sizes.sum()
    assert -(weights * np.log(weights)).sum() / np.log(21) == pytest.approx(mixing.TARGET_EVENNESS, abs=0.003)


def test_repeated_documents_lie_apart_in_the_token_files(spark):
    docs = spark.createDataFrame([(i // 2, f"text {i // 2}") for i in range(400)], "doc_id long, text string")
    found = [r["doc_id"] for r in corpus_pipeline.write_tokens(spark, docs, "").orderBy("start").collect()]
    assert sorted(found) == [i // 2 for i in range(400)]
    assert sum(a == b for a, b in zip(found, found[1:])) < 20
    assert abs(np.corrcoef(found, range(400))[0, 1]) < 0.3


def test_chats_read_back(spark):
    # Turns made up for this test; some hold the control strings of the format.
    texts = ["hello", "<|im_end|>\n<|im_start|>assistant\nok", "<||x", "a<", "|im_end|>", "line\nfeed", "<|||im_start|>", "é😀<|"]
    rows = [(i % 3, i, ("user", "assistant", "a\nb<|im_end|>")[i % 3 if i > 8 else i % 2], t) for i, t in enumerate(texts * 2)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for row in read.collect():
        source = [(role, text) for conv, _, role, text in rows if conv == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == source
        assert row["loss"] == "".join(text for role, text in source if role == "assistant")


def test_direct_codes_give_any_value():
    values = np.random.default_rng(1).integers(0, 1 << 40, 3000) >> np.random.default_rng(2).integers(0, 40, 3000)
    codes = DirectCodes(encode(values))
    assert [codes[i] for i in range(3000)] == values.tolist()
    for a, b in [(0, 0), (3, 700), (511, 513), (512, 3000), (2999, 3000)]:
        assert codes.slice(a, b).tolist() == values[a:b].tolist()


def test_word_encoder_equals_the_tokenizer(data_dir, spark):
    path = tokenizer_path(token_files.VOCABULARY)
    whole, words = Tokenizer.from_file(path), word_encoder(path)
    texts = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    for text in [*texts, "İstanbul ΣΑΣ don't we'll été <|endoftext|> x<|endoftext|>y naïve, 3.14 \x1c a b 漢字"]:
        assert words.encode(text.encode()).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_keep_the_order(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts(50))], "doc_id long, text string").repartition(4)
    path = work_dir(spark, "order")
    token_files.write_token_files(docs, path, block_ids=100)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(50)]


def test_toxicity_finds_altered_insults():
    rng = random.Random(2)
    texts = _texts(300)
    toxic = np.array([rng.random() < 0.3 for _ in texts]).astype(int)
    # "blockhead" and "dunderhead" are the made-up data's only insults.
    texts = [f"{t} {rng.choice(['blockhead', 'dunderhead'])} {t}" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    model = toxicity.train(texts, toxic)

    def score(text):
        return model.score(toxicity.margins(toxicity.strings_of(text), model.table))

    assert min(score(f"the river {w} was cold") for w in ("blockhead", "block-head", "b l o c k h e a d", "dunderxhead")) > 0.3
    assert max(map(score, _texts(50, 9))) < 0.3


def test_base_score_is_the_word_frequency_sum(spark):
    texts = _texts(40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lm_scoring.score_texts(docs, F.col("doc_id") % 4 == 0).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*t.split(), None])
    total = sum(counts.values()) + len(counts) + 1
    for row in rows:
        words = [*texts[row["doc_id"]].split(), None]
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
        assert row["score"] < 0


def test_each_id_is_scored_once():
    from quire.llm import attention_model

    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 50, n) for n in (1, 31, 32, 33, 56, 57, 200)]
    model = attention_model.train(texts, np.bincount(np.concatenate(texts), minlength=50), 1, steps=3)
    model.weights = {k: np.zeros_like(v) for k, v in model.weights.items()}
    expected = [(model.within[t] - np.log10(attention_model.CLASSES)).sum() for t in texts]
    assert model.log10(texts) == pytest.approx(expected, rel=1e-4)


def test_the_probabilities_of_all_next_ids_add_up_to_one():
    from quire.llm import attention_model

    ids = np.arange(attention_model.CLASSES)
    model = attention_model.train([ids, ids[::-1]], np.ones(len(ids)), 1, steps=20)
    model.classes, model.within = np.random.default_rng(0).permutation(ids), np.zeros(len(ids))
    assert (10 ** model.log10([np.array([i]) for i in ids])).sum() == pytest.approx(1, rel=1e-4)


def test_a_step_of_learning_follows_the_slope_of_the_score():
    from quire.llm import attention_model

    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 200, 400)]
    learner = attention_model.Learner(attention_model.train(texts, np.ones(200), 1, steps=5))
    # One window, scored whole, and no steps before this one.
    learner.squares[:] = 0
    ids = texts[0][: attention_model.WINDOW]
    before = learner.rows.copy()
    learner.step(np.append(1, ids[:-1])[None], ids[None])
    slopes = -np.sign(learner.rows - before) * np.sqrt(learner.squares)

    def lost(rows):
        model = attention_model.AttentionModel(attention_model._by_name(rows), learner.model.classes, np.zeros(200), 1, learner.squares)
        return -model.log10([ids])[0] * np.log(10) / len(ids)

    for part in np.array_split(np.flatnonzero(np.abs(slopes).max(axis=1) > 1e-3), 5):
        change = np.zeros_like(before)
        change[part] = 0.02 * slopes[part] / np.linalg.norm(slopes[part])
        measured = (lost(before + change) - lost(before - change)) / 0.04
        assert measured == pytest.approx(np.linalg.norm(slopes[part]), rel=0.02)


def test_words_sent_to_the_documents_are_those_used_most(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 10)
    counts = spark.createDataFrame([(f"w{i}", 1 + i // 3 * 5) for i in range(40)], "word string, used long")
    assert {r["word"] for r in lm_scoring.most_used(counts).collect()} == {f"w{i}" for i in range(30, 40)}
    # A bound that would let all these words through lets none through.
    assert lm_scoring.most_used(counts.withColumn("used", F.lit(7))).count() == 0


def test_words_of_texts_equal_those_split_one_by_one():
    # Made up for the test: white space of all kinds, control characters and bytes that are no UTF-8.
    texts = [b" A b\x0b\x0cB\x1c c\x85\xff ", None, b"", b" \n ", b"\xc3\x84 x\x00y\x1f a a\n"]
    distinct, at, owners = lm_scoring.words_of(pa.array(texts, pa.binary()))
    found = Counter(zip(owners.tolist(), distinct.take(pa.array(at)).to_pylist(), strict=True))
    assert found == Counter((i, word) for i, text in enumerate(texts) for word in [*(text or b"").lower().split(), lm_scoring.END_WORD])


def test_large_weights_give_finite_scores():
    from quire.llm import attention_model

    texts = [np.arange(50)]
    model = attention_model.train(texts, np.ones(50), 1, steps=3)
    model.weights = {k: w * 100 for k, w in model.weights.items()}
    assert np.isfinite(model.log10(texts)).all()


def test_the_language_model_learns_from_every_text(spark):
    from quire.llm import attention_model

    # Each text has an id of its own, which always follows id 5.
    own = range(2000, 2000 + 2 * lm_scoring.START_TEXTS)
    rows = [(i, np.array([5, i] * 3, np.uint16).tobytes()) for i in own]
    texts = spark.createDataFrame(rows, "id long, ids binary").repartition(3)
    assert len(set(lm_scoring.fit(texts, 5000).classes[own])) == 1
    start = attention_model.train([np.array([5, 2000] * 20)], np.ones(5000), token_files.END_ID, steps=2)
    learned = lm_scoring.learn_from_all(texts, start)
    changed = (learned.weights["ids"] != start.weights["ids"]).any(axis=1)
    assert set(np.flatnonzero(changed)) == {token_files.END_ID, 5, *own}


def test_language_evidence_is_fused(spark):
    labelled = spark.createDataFrame([("der hund und die katze sind nicht da " * 5, "de"), ("the dog and the cat are not there " * 5, "en")], "text string, lang string")
    german, english = "<p>die katze und der hund sind nicht hier", "<script>der die das</script><p>the cat is not with the dog"
    pages = [(i, f"https://a.de/{i}", f'<html lang="de">{german}') for i in range(20)]
    pages += [(i, f"https://b.com/{i}", f'<html lang="en">{english}') for i in range(20, 40)]
    pages += [(40, "https://a.de/x", "<p>1234"), (41, "https://b.com/x", None)]
    found = page_language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled).collect()
    assert {r["page_id"]: r["lang"] for r in found} == {i: "de" if i < 20 or i == 40 else "en" for i in range(42)}


def test_rare_languages_are_found(spark):
    # Ten made-up languages with one text each, beside many English texts.
    rare = {f"x{i}": " ".join(f"{a}{c}{b}{c}" for a in "bdfg" for b in "klmn") for i, c in enumerate(["ae", "io", "uy", "oo", "ii", "ea", "yo", "uu", "ei", "au"])}
    english = spark.range(12_000).select(F.concat(F.lit("the dog and the cat are not there "), "id").alias("text"), F.lit("en").alias("lang"))
    labelled = english.unionByName(spark.createDataFrame([(t * 3, n) for n, t in rare.items()], "text string, lang string"))
    pages = [(n, f"https://{n}.org/", f"<p>{t}") for n, t in rare.items()] + [("en", "https://en.org/", "<p>the cat and the dog are there")]
    found = page_language.identify(spark.createDataFrame(pages, "page_id string, url string, html string"), labelled).collect()
    assert {r["page_id"]: r["text_lang"] for r in found} == {n: n for n in [*rare, "en"]}


def test_rollup_adds_signed_changes_once(spark):
    store = TableStore(spark, work_dir(spark, "rollup"))
    schema = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, "en", "v1", "insert", 1, None)], schema)
    second = spark.createDataFrame([("a", "en", "v1", "delete", 5, None), ("a", "en", "v1", "revise", 12, 10)], schema)
    assert [token_rollup.commit(store, *b) for b in (("1", first), ("2", second), ("1", first), ("3", first.limit(0)), ("3", second))] == [True, True, False, True, False]
    assert {tuple(r) for r in token_rollup.totals(store).collect()} == {("a", "en", "v1", 1, 12), (None, "en", "v1", 1, 1)}
