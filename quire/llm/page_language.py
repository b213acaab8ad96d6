"""Language of web pages by Bayesian fusion of evidence.

Four kinds of evidence are combined for each page:

* the likelihood of its visible text under byte-trigram models of each language;
* the language its markup declares (``<html lang=...>``);
* the suffix of its address: the last part of the host name and a language
  folder at the start of the path;
* how the other pages of its host are written, smoothed towards their site,
  and that towards the whole collection.

How far a declaration or suffix can be trusted is learned from the pages
themselves: grouped sums of the text's probabilities tell how often each value
stands on pages of each language. Groups are summed before they are shuffled,
so a host with a third of all pages costs no task more than others. A page's own
share is taken out of its host's and site's sums, so it is not heard twice.

Every language among the labelled texts can be found. The model of each reads
all its distinct texts or, of more than ``TEXTS_PER_LANGUAGE``, about that many,
chosen by their hashes; copies of a text count once.

Defined results: a NULL or empty page, or one without letters, is decided by the
other evidence; a NULL address counts as one host; repeated pages each count;
an empty table gives an empty result. Only the named columns are read, so
other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, checkpointed, read_table

TEXTS_PER_LANGUAGE = 4_000
BUCKETS = 1 << 16
# Neighbouring trigrams overlap, so together they tell less than their sum, and
# no text alone makes a page more certain than this many nats.
TEXT_WEIGHT, MOST_CERTAIN = 0.2, 12.0
SMOOTHING = 5.0


def _trigrams(text: bytes) -> np.ndarray:
    b = np.frombuffer(text.lower(), np.uint8).astype(np.int64)
    return (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) % BUCKETS if len(b) > 2 else np.empty(0, np.int64)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of (text, lang), and the log probability of every trigram bucket in each of them."""
    spark = labelled.sparkSession
    key = F.xxhash64("text")
    sizes = dict(labelled.where("lang is not null").groupBy("lang").agg(F.count_distinct(key)).collect())
    names = sorted(sizes)
    counts = np.full((len(names), BUCKETS), 0.5)
    if not names:
        return names, counts
    numbered = spark.createDataFrame([(n, i, TEXTS_PER_LANGUAGE / sizes[n]) for i, n in enumerate(names)], "lang string, number int, share double")
    place = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    chosen = labelled.join(F.broadcast(numbered), "lang").where(place < F.col("share")).select("number", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for number in np.unique(numbers):
                total = np.zeros(BUCKETS, np.int64)
                for i in np.flatnonzero(numbers == number):
                    total += np.bincount(_trigrams((batch.column(1)[int(i)].as_py() or "").encode()), minlength=BUCKETS)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), number)), pa.array(seen), pa.array(total[seen])], ["number", "bucket", "n"])

    found = chosen.mapInArrow(count, "number int, bucket long, n long").groupBy("number", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["number"].to_numpy(np.int64), found["bucket"].to_numpy(np.int64)] += found["n"].to_numpy(np.int64)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def visible_text(html: Column) -> Column:
    """A page without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>", " ")
    return F.regexp_replace(bare, r"&#?\w{1,10};", " ")


def _text_evidence(text: Column, table: np.ndarray, spark: SparkSession) -> Column:
    """How much likelier the text is in each language than in its best one, in nats."""
    shared = spark.sparkContext.broadcast(np.ascontiguousarray(table.T))

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            grams, total = _trigrams((value.as_py() or "").encode()), 0.0
            for at in range(0, len(grams), 1 << 18):
                total = total + shared.value[grams[at : at + (1 << 18)]].sum(axis=0, dtype=np.float64)
            total = np.zeros(table.shape[0]) + total
            out.append(np.maximum(TEXT_WEIGHT * (total - total.max()), -MOST_CERTAIN))
        return pa.array(out, pa.list_(pa.float64()))

    return score(text)


def _normalised(values: list[Column]) -> list[Column]:
    total = reduce(lambda a, b: a + b, values)
    return [v / total for v in values]


def identify(
    pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """(id, host, declared, text_lang, lang, probability) for every row of ``pages``."""
    spark = pages.sparkSession
    bounded_batches(spark)
    names, table = train(labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    if not names:
        return pages.select(id_col, *[F.lit(None).cast("string").alias(c) for c in ("host", "declared", "text_lang", "lang")], F.lit(None).cast("double").alias("probability"))

    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    folder = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^?#]*?//[^/?#]*/([A-Za-z]{2})(?:[/?#]|$)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(html_col, F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    seen = pages.select(
        F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"),
        F.concat_ws("/", F.substring_index(host, ".", -1), folder).alias("suffix"), F.substring_index(host, ".", -2).alias("site"),
        _text_evidence(visible_text(F.col(html_col)), table, spark).alias("nats"),
    )
    text = _normalised([F.exp(F.col("nats")[i]) for i in range(len(names))])
    seen = checkpointed(seen.select("id", "host", "site", "suffix", "declared", *[p.alias(f"p{i}") for i, p in enumerate(text)]))

    def sums(key: str) -> DataFrame:
        """How many pages of each language, by their texts, have each value of ``key``."""
        return seen.groupBy(key).agg(*[F.sum(f"p{i}").alias(f"{key}{i}") for i in range(len(names))])

    every = seen.agg(*[F.coalesce(F.sum(f"p{i}"), F.lit(0.0)) for i in range(len(names))]).first()
    share = [(n + 1) / (sum(every) + len(names)) for n in every]
    joined = seen
    for key in ("declared", "suffix", "site", "host"):
        joined = joined.join(sums(key), key)

    def prior(key: str, above: list[Column]) -> list[Column]:
        others = [F.greatest(F.col(f"{key}{i}") - F.col(f"p{i}"), F.lit(0.0)) for i in range(len(names))]
        n = reduce(lambda a, b: a + b, others)
        return [(o + SMOOTHING * a) / (n + SMOOTHING) for o, a in zip(others, above, strict=True)]

    def likelihood(key: str, i: int) -> Column:
        """How often pages of a language have this page's value."""
        return (F.greatest(F.col(f"{key}{i}") - F.col(f"p{i}"), F.lit(0.0)) + 0.1) / (every[i] + 1.0)

    prior_of_host = prior("host", prior("site", [F.lit(s) for s in share]))
    joint = [F.col(f"p{i}") * likelihood("declared", i) * likelihood("suffix", i) * prior_of_host[i] for i in range(len(names))]
    fused = joined.select("id", "host", "declared", *[f"p{i}" for i in range(len(names))], *[j.alias(f"j{i}") for i, j in enumerate(joint)])

    def best(prefix: str) -> Column:
        # Equal values are decided by the name that comes last.
        return F.greatest(*[F.struct(F.col(f"{prefix}{i}").alias("p"), F.lit(name).alias("lang")) for i, name in enumerate(names)]) if len(names) > 1 else F.struct(F.col(f"{prefix}0").alias("p"), F.lit(names[0]).alias("lang"))

    total = reduce(lambda a, b: a + b, [F.col(f"j{i}") for i in range(len(names))])
    return fused.select(
        F.col("id").alias(id_col), "host", "declared", best("p")["lang"].alias("text_lang"),
        best("j")["lang"].alias("lang"), (best("j")["p"] / total).alias("probability"),
    )


def identify_pages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, with text models learned from the documents."""
    return identify(read_table(spark, root, "pages"), read_table(spark, root, "documents"))
