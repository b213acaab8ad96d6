"""Temperature mixing of sources, realised as budgeted permutations.

A source with share s of all tokens gets a weight proportional to s^a. An
exponent of 1 keeps the natural shares, 0 gives every source the same weight.
The exponent is bisected until the weights have the wanted entropy or, if
that would repeat a small source too often, until they meet the limit on
repetition.

The token budget is the smallest at which no source has to leave anything
out, so every document is used at least once. A source is then read in passes,
each in an order of its own; the last pass ends where the source's budget
does. To find that place, each pass is cut into blocks of its order; block
totals show in which block the budget ends, and only that block is sorted.
The texts themselves are not shuffled unless there are more than
``SENT_SOURCES`` sources.

Defined results: a NULL source is a source of its own; rows with equal id and
text share their place in every pass, so they are taken or left together; a
text without words costs nothing and is used in the full passes and, by its
place, in the last one; an empty table gives an empty result. The
columns of the input are passed through; one that is named like an added
column is replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.common import broadcast_if_small, checkpointed, read_table

# Texts read up to four times teach a model nearly as much as new ones. A lower
# limit would keep skewed sources from the wanted evenness.
MAX_REPEATS = 4.0
TARGET_EVENNESS = 0.95
BLOCK_DOCS = 10_000
# Up to this many sources, their plan is sent to the documents; beyond it, the
# two are joined by source.
SENT_SOURCES = 100_000
SEED = 42
# Exponents compared in one pass over the sources, and passes: together they
# halve the interval from 0 to 1 more than twenty times.
EXPONENTS = 32
ROUNDS = 5


@dataclass(frozen=True)
class Target:
    """``evenness``: wanted entropy of the weights as a share of its maximum. ``max_repeats``: most passes over a source."""

    evenness: float = TARGET_EVENNESS
    max_repeats: float = MAX_REPEATS


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(key: Column, nth: Column | int, seed: int) -> Column:
    """Where a document stands in the nth pass over its source, from 0 to below 1."""
    nth = F.lit(nth) if isinstance(nth, int) else nth
    return F.shiftrightunsigned(F.xxhash64(key, nth.cast("long"), F.lit(seed)), 11) / F.lit(float(1 << 53))


def exponent(sources: DataFrame, target: Target) -> float:
    """The exponent for (source, tokens) that meets the target; 1 where there is nothing to even out."""
    shares = sources.where("tokens > 0").select(
        (F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0)))).alias("share")
    )
    shares = checkpointed(shares)

    def bisect(fits: Column, low: float = 0.0, high: float = 1.0) -> float:
        """The largest exponent at which ``fits`` holds, which it does up to some exponent."""
        for _ in range(ROUNDS):
            step = (high - low) / EXPONENTS
            tried = F.explode(F.array(*[F.lit(low + i * step) for i in range(EXPONENTS + 1)]))
            power = shares.select("share", tried.alias("a")).withColumn("power", F.pow("share", "a"))
            figures = power.groupBy("a").agg(
                F.sum("power").alias("total"), F.sum(F.col("power") * F.ln("power")).alias("logs"),
                F.count("*").alias("n"), (F.max(F.pow("share", F.col("a") - 1)) / F.min(F.pow("share", F.col("a") - 1))).alias("repeats"),
            ).withColumn("entropy", F.ln("total") - F.col("logs") / F.col("total"))
            best = figures.where(fits).agg(F.max("a")).first()[0]
            low = low if best is None else best
            high = min(high, low + step)
        return low

    if shares.isEmpty():
        return 1.0
    even = bisect(F.col("entropy") >= target.evenness * F.ln("n") - 1e-12)
    # Repetition falls as the exponent rises, so this is the last one with too much of it.
    repeating = bisect(F.col("repeats") > target.max_repeats)
    return max(even, repeating)


def source_plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, target: Target, seed: int) -> DataFrame:
    """Per source: tokens, weight, full passes, and the place at which its last pass ends."""
    measured = docs.select(
        F.col(source_col).alias("source"), word_count(docs[text_col]).alias("tokens"),
        F.xxhash64(id_col, text_col).alias("key"),
    )
    measured = checkpointed(measured)
    sources = measured.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    sources = checkpointed(sources)
    a = exponent(sources, target)
    everything = Window.partitionBy(F.lit(0))
    pull = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(a - 1)))
    passes = F.coalesce(pull / F.min(pull).over(everything), F.lit(1.0))
    power = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(a))).otherwise(0.0)
    plan = sources.withColumn("passes", F.round(passes, 9)).withColumn("weight", power / F.sum(power).over(everything))
    plan = plan.withColumn("full", F.floor("passes").cast("int"))
    plan = plan.withColumn("left", F.round((F.col("passes") - F.col("full")) * F.col("tokens")).cast("long"))
    plan = checkpointed(plan.withColumn("blocks", F.ceil(F.col("docs") / BLOCK_DOCS)))

    partial = plan.where("left > 0").select(F.col("source").alias("of"), "full", "left", "blocks")
    placed = measured.join(partial, measured["source"].eqNullSafe(partial["of"])).select(
        "source", "tokens", "left", _place(F.col("key"), F.col("full"), seed).alias("place"), "blocks"
    ).withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    totals = placed.groupBy("source", "block").agg(F.sum("tokens").alias("in_block"), F.max("left").alias("left"))
    earlier = F.coalesce(F.sum("in_block").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = totals.withColumn("before", earlier).where("before < left and before + in_block >= left")
    last = last.select(F.col("source").alias("of"), F.col("block").alias("last"), "before")
    inside = placed.join(last, placed["source"].eqNullSafe(last["of"]) & (placed["block"] == last["last"]))
    so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("place"))
    ends = inside.withColumn("so_far", so_far).where("so_far >= left").groupBy("source").agg(F.min("place").alias("end"))
    ends = ends.withColumnRenamed("source", "of")
    joined = plan.join(ends, plan["source"].eqNullSafe(ends["of"]), "left")
    return checkpointed(joined.select("source", "tokens", "weight", "passes", "full", F.coalesce("end", F.lit(-1.0)).alias("end")))


def mix(
    docs: DataFrame, target: Target = Target(), id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", seed: int = SEED, pass_col: str | None = "pass", position_col: str | None = "position",
) -> DataFrame:
    """Every row of ``docs`` once for each pass that uses it, with the pass and its position.

    Read by position (0 to below 1), any long stretch has the target weights.
    A column named None is left out.
    """
    plan = broadcast_if_small(source_plan(docs, id_col, text_col, source_col, target, seed), SENT_SOURCES)
    key = F.xxhash64(docs[id_col], docs[text_col])
    rows = docs.select(F.struct("*").alias("row"), docs[source_col].alias("from"), key.alias("key"))
    used = F.col("full") + (_place(F.col("key"), F.col("full"), seed) <= F.col("end")).cast("int")
    planned = rows.join(plan, F.col("from").eqNullSafe(F.col("source")))
    passes = planned.select("row", "key", "passes", F.explode(F.sequence(F.lit(0), used - 1)).alias("pass"))
    position = (F.col("pass") + _place(F.col("key"), F.col("pass"), seed)) / F.col("passes")
    added = {pass_col: F.col("pass"), position_col: position}
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
    return passes.select(*kept, *[value.alias(name) for name, value in added.items() if name])


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: which are used in which pass, and where."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mix(docs)
    return mixed.select("doc_id", "source", "pass", "position", word_count(F.col("text")).alias("n_tokens"))
