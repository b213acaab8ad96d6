"""Import tables from the publisher's operational database over JDBC.

Each table is read in parallel partitions: the numeric key's range is split
into strides, and every partition runs its own range query, so no single
connection streams a whole table. The key bounds come from one small
aggregate query; filters and column selections of later steps are pushed
into the database's queries by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.sources.tables import SPECS


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read one database table in ``partitions`` key ranges.

    ``bounds`` are the smallest and largest key; when not given they are
    read with one ``MIN``/``MAX`` query. Rows outside the bounds still land
    in the first or last partition, so nothing is lost if keys grow.
    """
    props = dict(properties or {})
    if bounds is None:
        query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, query, properties=props).first()
        lo, hi = (row["lo"], row["hi"]) if row and row["lo"] is not None else (0, 0)
    else:
        lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, partitions), properties=props,
    )


def import_publisher_tables(
    spark: SparkSession, url: str, partitions: int, properties: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read the publisher's tables, each split on its first key column and cast to its declared schema."""
    out = {}
    for name, spec in SPECS.items():
        raw = read_jdbc(spark, url, name, spec.key[0], partitions, properties)
        out[name] = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return out
