"""Set-based integrity checks over any table described by a ``TableSpec``.

Constraints become queries that return violations as rows of
``(table_name, rule, row_key, column_name, message)``, all text. Row rules
are filters; key rules are grouped counts; references are anti-joins of the
non-NULL child values against the parent keys. Nothing is collected, so the
checks scale with the tables and their results can feed a load, a quarantine
table or a summary.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import char_length, relaxed
from quire.session import ensure_checkpoint_dir
from quire.sources.tables import YEAR_RANGE, TableSpec

# The most keys without a parent that are sent to every task: some tens of megabytes.
SENT_KEYS = 1_000_000

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "column_name", "message"]


def row_key(spec: TableSpec) -> Column:
    """The row's key as decimal text: the first column, or the composite key
    of a bridge table joined with '|'."""
    cols = spec.key if len(spec.key) > 1 else spec.columns[:1]
    parts = [F.col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def _violations(df: DataFrame, spec: TableSpec, rule: str, column: str, message: str | Column, key: Column | None = None) -> DataFrame:
    msg = message if isinstance(message, Column) else F.lit(message)
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(rule).alias("rule"),
        (key if key is not None else row_key(spec)).alias("row_key"),
        F.lit(column).alias("column_name"),
        msg.alias("message"),
    )


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of one column, aggregated map-side before any shuffle."""
    return df.where(F.col(column).isNotNull()).select(column).distinct()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null(df: DataFrame, spec: TableSpec, columns: Iterable[str] | None = None) -> DataFrame:
    """One violation per row and required column that is NULL."""
    cols = list(columns if columns is not None else spec.required)
    return union_all(
        _violations(df.where(F.col(c).isNull()), spec, "not_null", c, f"{c} must not be NULL") for c in cols
    ).distinct()


def primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One violation per key value held by two or more rows; keys with a NULL part are skipped."""
    keys = list(spec.key)
    present = df.where(F.lit(True) if not keys else _all_not_null(keys))
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return repeated.select(
        F.lit(spec.name).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        key_text.alias("row_key"),
        F.lit("|".join(keys)).alias("column_name"),
        F.concat(F.lit("primary key held by "), F.col("_rows").cast("string"), F.lit(" rows")).alias("message"),
    )


def _all_not_null(cols: list[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def unique(df: DataFrame, spec: TableSpec, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows whose value equals (relaxed) a value held under another key.

    Values are compared ignoring case, accents and trailing spaces; NULLs
    never clash. Rows of one key count once.
    """
    frames = []
    for c in columns if columns is not None else spec.unique:
        keyed = df.where(F.col(c).isNotNull()).select(row_key(spec).alias("_key"), relaxed(c).alias("_v"))
        clashing = keyed.groupBy("_v").agg(F.count_distinct("_key").alias("_keys")).where(F.col("_keys") > 1)
        hits = keyed.join(clashing.select("_v"), "_v", "left_semi")
        frames.append(
            hits.select(
                F.lit(spec.name).alias("table_name"),
                F.lit("unique").alias("rule"),
                F.col("_key").alias("row_key"),
                F.lit(c).alias("column_name"),
                F.lit(f"{c} clashes with another row's value").alias("message"),
            )
        )
    return union_all(frames).distinct()


def foreign_keys(child: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference is held by no parent row.

    Only distinct keys are shuffled. The keys without a parent are stored and
    then sent to the scan of the child rows, so these stay where they are,
    unless there are more than ``SENT_KEYS`` such keys.
    """
    ensure_checkpoint_dir(child.sparkSession)
    frames = []
    for fk in spec.foreign_keys:
        parent_keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        orphan_keys = distinct_keys(child, fk.column).join(parent_keys, fk.column, "left_anti").checkpoint(eager=True)
        if orphan_keys.count() <= SENT_KEYS:
            orphan_keys = F.broadcast(orphan_keys)
        orphans = child.join(orphan_keys, fk.column, "left_semi")
        frames.append(
            _violations(orphans, spec, "foreign_key", fk.column, f"{fk.column} refers to no {fk.parent} row")
        )
    return union_all(frames).distinct()


def predicate(df: DataFrame, spec: TableSpec, rules: dict[str, Column], rule: str = "check") -> DataFrame:
    """Rows where a check is false; a NULL check passes, as in SQL CHECK constraints."""
    return union_all(
        _violations(df.where(~F.coalesce(cond, F.lit(True))), spec, rule, c, f"{c} fails its check")
        for c, cond in rules.items()
    ).distinct()


def enums(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values outside their fixed domain, compared exactly; NULL passes."""
    return union_all(
        _violations(
            df.where(F.col(c).isNotNull() & ~F.col(c).isin(list(values))),
            spec,
            "enum",
            c,
            f"{c} outside its domain",
        )
        for c, values in spec.enums.items()
    ).distinct()


def type_domain(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text longer than its declared length in characters, and years out of range."""
    frames = [
        _violations(
            df.where(char_length(c) > limit), spec, "domain", c, f"{c} longer than {limit} characters"
        )
        for c, limit in spec.max_lengths.items()
    ]
    if "PublishYear" in spec.columns:
        year = F.col("PublishYear")
        lo, hi = YEAR_RANGE
        frames.append(
            _violations(
                df.where(year.isNotNull() & (year != 0) & ~year.between(lo, hi)),
                spec,
                "domain",
                "PublishYear",
                f"PublishYear outside 0 or {lo}..{hi}",
            )
        )
    return union_all(frames).distinct()


# --- all row rules of a table in one pass -----------------------------------------

RowRule = tuple[str, str, Column, str]


def spec_row_rules(spec: TableSpec) -> list[RowRule]:
    """The rules of a spec that look at one row at a time, as (rule, column, failing, message).

    ``failing`` is true only for a broken rule, never NULL.
    """
    rules: list[RowRule] = [
        ("not_null", c, F.col(c).isNull(), f"{c} must not be NULL") for c in spec.required
    ]
    rules += [
        ("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(list(values)), f"{c} outside its domain")
        for c, values in spec.enums.items()
    ]
    rules += [
        ("domain", c, F.coalesce(char_length(c) > limit, F.lit(False)), f"{c} longer than {limit} characters")
        for c, limit in spec.max_lengths.items()
    ]
    if "PublishYear" in spec.columns:
        year = F.col("PublishYear")
        lo, hi = YEAR_RANGE
        rules.append(
            (
                "domain",
                "PublishYear",
                year.isNotNull() & (year != 0) & ~year.between(lo, hi),
                f"PublishYear outside 0 or {lo}..{hi}",
            )
        )
    return rules


def row_rule_violations(df: DataFrame, spec: TableSpec, rules: list[RowRule]) -> DataFrame:
    """Violations of many row rules from a single scan of the table.

    Each row yields an array with one entry per broken rule; only rows that
    break something are exploded into violation rows.
    """
    hits = F.array(
        *[
            F.when(failing, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.lit(msg).alias("message")))
            for rule, col, failing, msg in rules
        ]
    )
    broken = df.select(row_key(spec).alias("row_key"), F.filter(hits, lambda h: h.isNotNull()).alias("_hits"))
    return (
        broken.where(F.size("_hits") > 0)
        .select("row_key", F.explode("_hits").alias("_h"))
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col("_h.rule").alias("rule"),
            "row_key",
            F.col("_h.column_name").alias("column_name"),
            F.col("_h.message").alias("message"),
        )
        .distinct()
    )
