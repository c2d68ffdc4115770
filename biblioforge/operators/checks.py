"""Declared data checks that return violations instead of raising.

Each check kind is a plain DataFrame query: not-null and range checks for
one model share a single aggregate pass; uniqueness groups by the column;
relationships are a left-anti join. ``quality_report`` runs a list of
declared checks and returns one row per check with its failure count, so a
check never stops a load and the report itself is a table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
RANGE = "accepted_range"
VALUES = "accepted_values"
RELATIONSHIP = "relationships"


@dataclass(frozen=True)
class Check:
    """One declared check on ``model.column``.

    ``low``/``high`` bound an inclusive range (either may be None), ``where``
    restricts a uniqueness check to matching rows, ``parent``/``parent_column``
    name the referenced model of a relationship.
    """
    model: str
    column: str
    kind: str
    low: float | None = None
    high: float | None = None
    where: str | None = None
    parent: str | None = None
    parent_column: str | None = None


def _outside(c: Column, low, high) -> Column:
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < low)
    if high is not None:
        cond = cond | (c > high)
    return c.isNotNull() & cond


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Rows per column that are null, in one pass: model, column_name, failures."""
    return _per_column_counts(df, model, [(c, F.col(c).isNull()) for c in columns])


def range_counts(df: DataFrame, model: str, bounds: list[tuple[str, float | None, float | None]]) -> DataFrame:
    """Non-null values outside inclusive bounds, in one pass: model, column_name, failures."""
    return _per_column_counts(df, model, [(c, _outside(F.col(c), lo, hi)) for c, lo, hi in bounds])


def _per_column_counts(df: DataFrame, model: str, conds: list[tuple[str, Column]]) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(conds)])
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").alias("failures"))
        for i, (name, _) in enumerate(conds)
    ])
    return agg.select(F.lit(model).alias("model"), F.inline(entries))


def repeated_values(df: DataFrame, model: str, column: str, where: Column | None = None) -> DataFrame:
    """Non-null values of ``column`` that occur more than once: model, column_name, value, count."""
    rows = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    if where is not None:
        rows = rows.filter(where)
    return (
        rows.groupBy("v").agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                F.col("v").cast("string").alias("value"), "count")
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child keys absent from the parent, with their row counts: publication_id, failures."""
    keys = child.select(F.col(column).alias("k")).filter(F.col("k").isNotNull())
    parent_keys = parent.select(F.col(parent_column).alias("k"))
    return (
        keys.join(parent_keys, "k", "left_anti")
        .groupBy("k").agg(F.count(F.lit(1)).alias("failures"))
        .withColumnRenamed("k", column)
    )


def values_outside(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Distinct values of ``column`` outside ``low..high`` with the number of rows holding each."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ((c < low) | (c > high)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("failures")))


def freshness(works: DataFrame, as_of: dt.datetime, warn_hours: float = 24, fail_hours: float = 48) -> DataFrame:
    """One row: latest ``loaded_at``, its age in hours at ``as_of`` and pass / warn / fail.

    An empty table or one without load times fails with null times.
    """
    latest = works.agg(F.max("loaded_at").alias("max_loaded_at"))
    age = (F.lit(as_of).cast("timestamp").cast("double") - F.col("max_loaded_at").cast("double")) / 3600.0
    return latest.select(
        "max_loaded_at", age.alias("age_hours"),
    ).select(
        "max_loaded_at", "age_hours",
        F.when(F.col("age_hours").isNull(), "fail").when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= fail_hours, "warn").otherwise("fail").alias("status"),
    )


REPORT_COLUMNS = ("model", "column_name", "check", "failures", "check_error")


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run declared checks over named models; one row per check: model, column_name, check, failures, check_error.

    Not-null and range checks of one model are answered by one aggregate;
    a uniqueness check counts repeated values; an accepted-range check on a
    year column counts rows outside it; a relationship counts orphan rows.
    A check naming a column or model that does not exist reports null
    failures and ``check_error`` true instead of failing the report.
    """
    spark = next(iter(models.values())).sparkSession
    parts: list[DataFrame] = []
    errors: list[tuple] = []
    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        df = models.get(chk.model)
        if df is None or chk.column not in df.columns or (
                chk.kind == RELATIONSHIP and (chk.parent not in models
                                              or chk.parent_column not in models[chk.parent].columns)):
            errors.append((chk.model, chk.column, chk.kind, None, True))
            continue
        by_model.setdefault(chk.model, []).append(chk)
    for model, cks in by_model.items():
        df = models[model]
        conds = []
        for chk in cks:
            c = F.col(chk.column)
            if chk.kind == NOT_NULL:
                conds.append((chk, c.isNull()))
            elif chk.kind in (RANGE, VALUES):
                conds.append((chk, _outside(c, chk.low, chk.high)))
        if conds:
            agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(conds)])
            entries = F.array(*[
                F.struct(F.lit(chk.column).alias("column_name"), F.lit(chk.kind).alias("check"),
                         F.col(f"c{i}").alias("failures"))
                for i, (chk, _) in enumerate(conds)
            ])
            parts.append(agg.select(F.lit(model).alias("model"), F.inline(entries),
                                    F.lit(False).alias("check_error")))
        for chk in cks:
            if chk.kind == UNIQUE:
                where = F.expr(chk.where) if chk.where else None
                rep = repeated_values(df, model, chk.column, where)
                parts.append(rep.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(model).alias("model"), F.lit(chk.column).alias("column_name"),
                    F.lit(UNIQUE).alias("check"), "failures", F.lit(False).alias("check_error")))
            elif chk.kind == RELATIONSHIP:
                orph = orphans(df, chk.column, models[chk.parent], chk.parent_column)
                parts.append(orph.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"))
                             .select(F.lit(model).alias("model"), F.lit(chk.column).alias("column_name"),
                                     F.lit(RELATIONSHIP).alias("check"), "failures",
                                     F.lit(False).alias("check_error")))
    if errors:
        parts.append(spark.createDataFrame(
            errors, "model string, column_name string, check string, failures bigint, check_error boolean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)
