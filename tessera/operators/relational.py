"""Relational algebra: selection, projection, joins, set operations and counts.

Columns may be named or given by zero-based position.  Set operations follow SQL:
rows are compared on every column, NULLs compare equal, and results are distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def resolve_column(df: DataFrame, col) -> str:
    """The name of ``col`` (a name or zero-based position); unknown columns raise."""
    if isinstance(col, int):
        if not 0 <= col < len(df.columns):
            raise ValueError(f"column position {col} is outside 0..{len(df.columns) - 1}")
        return df.columns[col]
    if col not in df.columns:
        raise ValueError(f"unknown column {col!r}; columns are {df.columns}")
    return col


def select_equal(df: DataFrame, col, value: str) -> DataFrame:
    """Whole rows whose column equals ``value`` parsed as that column's type."""
    name = resolve_column(df, col)
    dtype = df.schema[name].dataType
    return df.filter(F.col(name) == F.lit(value).cast(dtype))


def project_distinct(df: DataFrame, col) -> DataFrame:
    """The distinct values of one column (NULL forms one value)."""
    return df.select(resolve_column(df, col)).distinct()


def project_except(df: DataFrame, col) -> DataFrame:
    """Every column but one, in order, duplicates kept."""
    return df.drop(resolve_column(df, col))


def natural_join(left: DataFrame, right: DataFrame, on, suffix: str = "_right") -> DataFrame:
    """Inner equi-join on one column with every pair of rows per key.

    Output columns: the left side's other columns, the key, then the right side's
    other columns, renamed with ``suffix`` when a name is taken.
    """
    key = resolve_column(left, on)
    resolve_column(right, key)
    left_rest = [c for c in left.columns if c != key]
    right_rest = [c for c in right.columns if c != key]
    taken = set(left.columns)
    renamed = {c: (c + suffix if c in taken else c) for c in right_rest}
    r = right.select(F.col(key).alias("__key"),
                     *[F.col(c).alias(renamed[c]) for c in right_rest])
    joined = left.join(r, left[key] == r["__key"], "inner")
    return joined.select(*left_rest, key, *[renamed[c] for c in right_rest])


def salted_join(left: DataFrame, right: DataFrame, left_keys, right_keys, how: str = "inner",
                condition: Column | None = None, hot_rows: int = 1_000_000,
                buckets: int = 64) -> DataFrame:
    """Equi-join (``inner`` or ``left``) that spreads keys holding more than
    ``hot_rows`` left rows over ``buckets`` tasks.

    The hot keys (at most rows / hot_rows of them) are found with a map-side combined
    count.  Left rows of a hot key are dealt over the salt values by a hash of the
    row, and the right rows of that key are copied once per salt, so every left row
    still meets every right row of its key.  Other keys join with salt 0 and are
    not copied.  ``condition`` is an extra join condition over both sides' columns.
    """
    lk = [left_keys] if isinstance(left_keys, str) else list(left_keys)
    rk = [right_keys] if isinstance(right_keys, str) else list(right_keys)
    hot_names = [f"__hot{i}" for i in range(len(lk))]
    hot = (left.groupBy(*[F.col(k).alias(h) for k, h in zip(lk, hot_names)])
           .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > hot_rows)
           .select(*hot_names, F.lit(True).alias("__is_hot")))

    def mark(df: DataFrame, keys) -> DataFrame:
        cond = None
        for k, h in zip(keys, hot_names):
            c = df[k] == hot[h]
            cond = c if cond is None else cond & c
        return df.join(hot, cond, "left").drop(*hot_names)

    row_hash = F.xxhash64(*left.columns)  # of values only, so a retried task deals alike
    lt = mark(left, lk).withColumn(
        "__salt", F.when(F.col("__is_hot"), F.pmod(row_hash, F.lit(buckets)))
        .otherwise(F.lit(0))).drop("__is_hot")
    rt = mark(right, rk).withColumn("__salt_r", F.explode(
        F.when(F.col("__is_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
        .otherwise(F.array(F.lit(0))))).drop("__is_hot")
    cond = lt["__salt"] == rt["__salt_r"]
    for a, b in zip(lk, rk):
        cond = cond & (lt[a] == rt[b])
    if condition is not None:
        cond = cond & condition
    return lt.join(rt, cond, how).drop("__salt", "__salt_r")


def look_up(facts: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``facts`` (``inner`` or ``left``) with a ``table`` of few rows for each key.

    The facts stream past a hash table of each partition's share of ``table`` and are not
    sorted, so a task's memory does not depend on how many facts share a key.
    """
    return facts.join(table.hint("shuffle_hash"), key, how)


def spread(df: DataFrame, rows: int, *keys: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """``df``, of about ``rows`` rows, hashed by ``keys`` to so many tasks that none has to hold
    many more than ``rows_per_task`` distinct rows, however large the table is."""
    wanted = -(-rows // rows_per_task)
    if wanted <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(wanted, *keys)


def two_hop(edges: DataFrame, src: str = "src", dst: str = "dst", out=("src", "dst"),
            hot_rows: int = 1_000_000, buckets: int = 64) -> DataFrame:
    """Paths a -> b -> c of two edges as (a, c); one row per pair of edges.

    The middle node b of a heavily referenced target is salted (``salted_join``), so
    its edges are paired by many tasks.
    """
    first = edges.select(F.col(src).alias("__a"), F.col(dst).alias("__b"))
    second = edges.select(F.col(src).alias("__b2"), F.col(dst).alias("__c"))
    paths = salted_join(first, second, "__b", "__b2", hot_rows=hot_rows, buckets=buckets)
    return paths.select(F.col("__a").alias(out[0]), F.col("__c").alias(out[1]))


def fact_counts(entities: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``key, n``: facts per key over every key in either input, 0 for none.

    Facts are counted (map-side combined) before the outer join, so a key with very
    many facts reaches the join as one row.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    ids = entities.select(key).distinct()
    joined = ids.join(counts, key, "full")
    return joined.select(key, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def low_activity(entities: DataFrame, facts: DataFrame, key: str, threshold: int = 25) -> DataFrame:
    """Keys with fewer than ``threshold`` facts, including those with none."""
    return fact_counts(entities, facts, key).filter(F.col("n") < threshold)


def activity_histogram(entities: DataFrame, facts: DataFrame, key: str,
                       count_name: str = "n", keys_name: str = "keys") -> DataFrame:
    """How many keys have each number of facts, keys with none included."""
    counts = fact_counts(entities, facts, key)
    return counts.groupBy(F.col("n").alias(count_name)).agg(
        F.count(F.lit(1)).alias(keys_name))


def dedup(*dfs: DataFrame) -> DataFrame:
    """Distinct rows across all inputs (set union)."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def count_by(df: DataFrame, col, name: str = "n") -> DataFrame:
    """Row count per value of one column (named or by position)."""
    c = resolve_column(df, col)
    return df.groupBy(c).agg(F.count(F.lit(1)).alias(name))


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return left.intersect(right)


def difference(left: DataFrame, *others: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` found in none of ``others``."""
    if not others:
        return left.distinct()
    return left.subtract(reduce(lambda a, b: a.unionByName(b), others))


def series_ratio(df: DataFrame, key: str, symbol: str, value: str,
                 numerator: str, denominator: str) -> DataFrame:
    """``key, ratio``: aligns two series by ``key`` and divides them.

    For each key with a row of either series, each side's value is the largest of
    its rows; a missing numerator counts as 0 and a missing denominator as 1.  A
    zero denominator gives NULL.  Both series are aligned in one aggregation.
    """
    rows = df.filter(F.col(symbol).isin(numerator, denominator) & F.col(value).isNotNull())
    sides = rows.groupBy(key).agg(
        F.max(F.when(F.col(symbol) == numerator, F.col(value))).alias("__num"),
        F.max(F.when(F.col(symbol) == denominator, F.col(value))).alias("__den"))
    num = F.coalesce(F.col("__num"), F.lit(0.0))
    den = F.coalesce(F.col("__den"), F.lit(1.0))
    return sides.select(key, F.when(den != 0, num / den).cast("double").alias("ratio"))


def relation_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``key, change, fields``: what became of every key between two lists.

    ``change`` is ``removed``, ``added``, ``same`` or ``changed``.  A key may have several
    rows; its distinct rows are compared as a set, nulls and NaN being equal to themselves.
    ``fields`` names the columns of a changed key whose sets of values differ.

    Rows and single values are compared by grouping, never gathered, so a key may have
    any number of rows.
    """
    fields = [c for c in older.columns if c != key]
    rows = older.withColumn("__new", F.lit(False)).unionByName(
        newer.select(*older.columns).withColumn("__new", F.lit(True)))
    types = {f.name: f.dataType for f in older.schema.fields}

    def part(number: int, kept: list[str]) -> Column:
        return F.struct(F.lit(number).alias("__part"), *[
            (F.col(c) if c in kept else F.lit(None).cast(types[c])).alias(c) for c in fields])
    parts = [part(0, fields), *[part(i, [c]) for i, c in enumerate(fields, 1)]]
    values = (rows.select(key, "__new", F.inline(F.array(*parts)))
              .groupBy(key, "__part", *fields)
              .agg(F.bool_or("__new").alias("__in_new"), F.bool_or(~F.col("__new")).alias("__in_old")))
    one_sided = F.col("__in_new") != F.col("__in_old")
    differs = [F.bool_or(one_sided & (F.col("__part") == i)).alias(f"__differs_{i}")
               for i in range(len(parts))]
    found = values.groupBy(key).agg(F.bool_or("__in_new").alias("__in_new"),
                                    F.bool_or("__in_old").alias("__in_old"), *differs)
    change = (F.when(~F.col("__in_new"), "removed").when(~F.col("__in_old"), "added")
              .when(F.col("__differs_0"), "changed").otherwise("same"))
    named = F.array_compact(F.array(*[F.when(F.col(f"__differs_{i}"), F.lit(c))
                                      for i, c in enumerate(fields, 1)]))
    return found.select(key, change.alias("change"), F.when(change == "changed", named)
                        .otherwise(F.array().cast("array<string>")).alias("fields"))
