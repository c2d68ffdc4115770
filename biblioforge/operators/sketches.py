"""Approximate aggregates with bounded memory per group.

Distinct authors per journal use HyperLogLog++ (``approx_count_distinct``),
whose state is a fixed number of registers however many authors a journal
has. Citation quantiles use ``percentile_approx``, a mergeable quantile
summary whose rank error is at most n / accuracy. Heavy co-author pairs use
a mergeable Misra-Gries summary of at most ``capacity`` counters per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import space_trim
from biblioforge.operators.marts import CITES
from biblioforge.session import materialize

# Pair rows that a task counts at once.
ROUND_ROWS = 500_000


def approx_authors_per_journal(authors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per non-blank journal: estimated distinct authors (relative std. error ``rsd``) and exact authorships."""
    return (
        authors.filter(space_trim("journal") != "")
        .groupBy("journal").agg(
            F.approx_count_distinct("author_id", rsd=rsd).cast("bigint").alias("approx_distinct_authors"),
            F.count(F.lit(1)).alias("n_authorships"),
        )
    )


def approx_citation_quantiles(dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per publication year: exact count and approximate 50th, 90th and 99th citation percentiles.

    Each reported value is a citation count present in that year, with rank
    error at most n / ``accuracy``.
    """
    q = F.percentile_approx(CITES, [0.5, 0.9, 0.99], accuracy)
    return dim.groupBy("published_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "published_year", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    ).orderBy("published_year")


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary of pair counts: at most ``capacity`` counters survive each round.

    A round counts ``ROUND_ROWS`` rows, so that not every small batch pays for a merge. Emits the surviving counters, plus one
    row with null names carrying the total decrement of the task.
    """
    def summarize(batches):
        import numpy as np
        import pyarrow as pa

        names = ["author_1", "author_2"]
        schema = pa.schema([*((name, pa.string()) for name in names), ("count", pa.int64()), ("dropped", pa.int64())])
        summary, dropped = None, 0

        def merge(rows):
            counted = pa.Table.from_batches(rows).group_by(names, use_threads=False).aggregate([([], "count_all")])
            counted = counted.select([*names, "count_all"]).rename_columns([*names, "count"])
            if summary is not None:
                counted = pa.concat_tables([summary, counted]).group_by(names, use_threads=False).aggregate([("count", "sum")])
                counted = counted.select([*names, "count_sum"]).rename_columns([*names, "count"])
            if len(counted) <= capacity:
                return counted, 0
            counts = counted["count"].to_numpy()
            cut = int(np.partition(counts, -capacity - 1)[-capacity - 1])
            left = counted.set_column(2, "count", pa.array(counts - cut))
            return left.filter(pa.array(counts > cut)), cut

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= ROUND_ROWS:
                summary, cut = merge(waiting)
                waiting, size, dropped = [], 0, dropped + cut
        if size:
            summary, cut = merge(waiting)
            dropped += cut
        if summary is not None:
            yield from summary.append_column("dropped", pa.array(np.zeros(len(summary), "int64"))).cast(schema).to_batches()
        yield pa.RecordBatch.from_pydict({"author_1": [None], "author_2": [None], "count": [0], "dropped": [dropped]}, schema)
    return summarize


def top_coauthor_pairs(pairs: DataFrame, capacity: int = 10_000, top: int = 100) -> DataFrame:
    """The heaviest co-author pairs estimated from per-task Misra-Gries summaries.

    Every task keeps at most ``capacity`` pair counters, so memory is
    bounded however many pairs a task sees. A pair's summed counter is a
    lower bound of its true count; adding every task's total decrement
    gives an upper bound. The summaries (at most ``capacity`` rows per
    task) are materialized, merged by one grouped sum, and the ``top``
    pairs by estimate are reported; the limit is the report itself.
    """
    summaries = materialize(pairs.select("author_1", "author_2").mapInArrow(
        _misra_gries(capacity), "author_1 string, author_2 string, count long, dropped long"))
    slack = summaries.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0]
    merged = summaries.filter(F.col("author_1").isNotNull()).groupBy("author_1", "author_2").agg(
        F.sum("count").alias("estimated_count"))
    return (
        merged.select("author_1", "author_2", "estimated_count",
                      (F.col("estimated_count") + F.lit(slack)).cast("bigint").alias("upper_bound"))
        .orderBy(F.col("estimated_count").desc(), "author_1", "author_2")
        .limit(top)
    )
