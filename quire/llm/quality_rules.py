"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in SQL expression over one text, so the whole
verdict is a projection: no shuffle, no user function, and each row stands
alone however large the corpus is. ``RULES`` names, for each measure, the
lowest and highest value a text of running prose has; a text outside any
bound is rejected, and ``failed_rules`` says which.

Defined results: a NULL or empty text has no words, all its counts are 0 and
it is rejected; repeated rows get equal verdicts; an empty table gives an
empty result. The measures are computed from the text column alone, so
further columns of any name do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import let, read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the and of to in is that it for was on are with as by be this from or at a an
der die und das ist nicht von zu den mit auf für im dem ein eine sich des
le la les de et en un une que est pour dans qui du sur par au
el los las y se con por una del es al no lo su para
""".split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie between ``low`` and ``high``, both allowed; None is no bound."""

    measure: str
    low: float | None = None
    high: float | None = None

    def broken(self, measures: Column) -> Column:
        value = measures[self.measure]
        low = value < self.low if self.low is not None else F.lit(False)
        high = value > self.high if self.high is not None else F.lit(False)
        return low | high


# Texts that break one of these have too little running text to judge further.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_ratio", high=0.5),
)

RULES = (
    Rule("mean_word_chars", low=2.5, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.06),
    Rule("lines_per_word", high=0.34),
    Rule("dup_line_ratio", high=0.5),
)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window becomes a string of its words and its start position (a word
    holds no line feed, so the two cannot be confused). Sorted, equal windows
    are neighbours, and the start positions of the repeated ones give the
    words they cover. The work grows as n log n with the length of the text.
    """
    n = F.size(words)
    grams = F.slice(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c")),
        1, F.greatest(n - 2, F.lit(1)),
    )
    windows = F.transform(
        grams, lambda g, i: F.concat(g["a"], F.lit(" "), g["b"], F.lit(" "), g["c"], F.lit("\n"), i.cast("string"))
    )

    def start(window: Column) -> Column:
        return F.substring_index(window, "\n", -1).cast("int")

    def repeated(ordered: Column) -> Column:
        neighbours = F.arrays_zip(ordered.alias("x"), F.slice(ordered, 2, n).alias("y"))
        equal = F.filter(
            neighbours, lambda p: F.substring_index(p["x"], "\n", 1) == F.substring_index(p["y"], "\n", 1)
        )
        starts = F.flatten(F.transform(equal, lambda p: F.array(start(p["x"]), start(p["y"]))))
        return let(F.sort_array(F.array_distinct(starts)), covered)

    def covered(starts: Column) -> Column:
        steps = F.arrays_zip(starts.alias("at"), F.slice(starts, 2, n).alias("next"))
        return F.aggregate(
            steps, F.lit(0), lambda total, s: total + F.least(F.coalesce(s["next"] - s["at"], F.lit(3)), F.lit(3))
        )

    return F.when(n < 4, 0).otherwise(let(F.sort_array(windows), repeated))


def measures(text: Column) -> Column:
    """All measures of a text, as one struct."""
    whole = F.coalesce(text, F.lit(""))
    stop_words = sorted({w for word in STOP_WORDS for w in (word, word.capitalize())})

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    words = let(F.array_remove(F.split(whole, SPACE), ""), of_words)
    lines = let(F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), of_lines)
    symbols = F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long")

    def with_ratios(m: Column) -> Column:
        words, lines = m["w"], m["l"]
        n = F.greatest(words["n_words"], F.lit(1))
        return F.struct(
            *[words[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
            m["n_symbols"].alias("n_symbols"),
            *[lines[c].alias(c) for c in ("n_lines", "n_dup_lines")],
            (words["n_repeat_words"] / n).alias("repeat_ratio"),
            (words["word_chars"] / n).alias("mean_word_chars"),
            (m["n_symbols"] / n).alias("symbol_ratio"),
            (words["n_stop_words"] / n).alias("stop_word_ratio"),
            (lines["n_lines"] / n).alias("lines_per_word"),
            (lines["n_dup_lines"] / F.greatest(lines["n_lines"], F.lit(1))).alias("dup_line_ratio"),
        )

    return let(F.struct(words.alias("w"), lines.alias("l"), symbols.alias("n_symbols")), with_ratios)


def any_broken(measured: Column, rules) -> Column:
    return reduce(lambda a, b: a | b, [rule.broken(measured) for rule in rules], F.lit(False))


def verdict(text: Column, base_rules=BASE_RULES, rules=RULES) -> Column:
    """Measures and verdict of a text: measures, base_failed, kept and failed_rules."""
    def judge(m: Column) -> Column:
        failed = F.array_compact(F.array(*[F.when(r.broken(m), F.lit(r.measure)) for r in (*base_rules, *rules)]))
        base_failed = any_broken(m, base_rules)
        return F.struct(
            m.alias("measures"),
            base_failed.alias("base_failed"),
            (~base_failed & ~any_broken(m, rules)).alias("kept"),
            failed.alias("failed_rules"),
        )

    return let(measures(text), judge)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged."""
    return docs.where(verdict(docs[text_col])["kept"])


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict of every document."""
    judged = read_table(spark, root, "documents").select("doc_id", verdict(F.col("text")).alias("v"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *[F.col(f"v.measures.{c}").alias(c) for c in counts], "v.base_failed", "v.kept", "v.failed_rules"
    )
