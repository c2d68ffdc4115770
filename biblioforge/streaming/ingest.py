"""Streaming ingestion: newly seen DOIs into the works table, seen-DOI sets, quarantine, yearly citations."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioforge.functions.text import normalize_doi
from biblioforge.operators import clean, staging
from biblioforge.plans.ingest import PROCESSED_SCHEMA, load_job, preprocess
from biblioforge.sources import api_pages
from biblioforge.sources.works_store import WorksStore

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_SCHEMA = PROCESSED_SCHEMA + ", batch long"
INGESTED_COLUMNS = ("doi", "title", "journal", "publisher", "published_date", "is_referenced_by_count",
                    "reference_count", "run_ts")
INGESTED_SCHEMA = ("doi string, title string, journal string, publisher string, published_date string, "
                   "is_referenced_by_count int, reference_count int, run_ts timestamp")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so large key sets spill to local disk and checkpoint incrementally."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _has_data(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def _publish(rows: DataFrame, state_dir: str, target: str) -> None:
    """Write ``rows`` aside and rename the whole folder to ``target``, so that a crash leaves no half-written batch."""
    spark = rows.sparkSession
    aside = os.path.join(state_dir, "_staging", f"{os.path.basename(target)}-{uuid.uuid4().hex[:8]}")
    rows.write.parquet(aside)
    fs, path = _fs(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_fs(spark, aside)[1], path):
        raise RuntimeError(f"could not publish {target}")


def _batch_publisher(state_dir: str, out: str):
    """A writer that publishes each micro-batch once, as ``batch=<id>`` under ``out``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(out, f"batch={batch_id}")
        fs, path = _fs(batch.sparkSession, target)
        if not fs.exists(path):
            _publish(batch, state_dir, target)
    return write_batch


def _start(query_writer, spark: SparkSession):
    """Start a stream that keeps state, with at most two state stores for each core.

    A stream keeps the number of stores that it begins with, and each of them
    has to be opened and committed in every micro-batch, however few rows it gets.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    stores = min(int(configured), 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(stores))
    try:
        return query_writer.start()  # which copies the settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)


def _run(query_writer, checkpoint: str, stateful: SparkSession | None = None):
    """Run a stream over all that has arrived; ``stateful`` is the session of one that keeps state."""
    query_writer = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = _start(query_writer, stateful) if stateful else query_writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _load_accepted(spark: SparkSession, table: str, store: WorksStore) -> None:
    """Load the batches under ``table`` that came after the last loaded one into the works table."""
    if not _has_data(spark, table):
        return
    fs, path = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    batches = sorted((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), reverse=True)
    loaded = next((b for b in batches if store.has_load(f"stream-batch-{b}")), -1)
    if batches[0] > loaded:
        rows = spark.read.schema(BATCH_SCHEMA).parquet(table).filter(F.col("batch") > loaded)
        load_job(rows, store, clean.ORDER_KEYS, dt.datetime.now(dt.timezone.utc), f"stream-batch-{batches[0]}")


def incremental_ingest(records: DataFrame, state_dir: str, store: WorksStore) -> DataFrame:
    """Add each newly seen cleaned DOI to the works table once, keeping its first record.

    Every micro-batch keeps the first record per DOI by (run_ts, page_no,
    item_pos), drops DOIs accepted before with a left-anti join, cleans the
    rest and publishes it as ``batch=<id>``. When all that has arrived is
    read, or the stream stops on an error, the batches accepted since the last
    load go into the works table in one load, named after the last of them: a
    load costs much the same for one batch as for many. A run after a failure
    goes on where the last one stopped, with the batches that aren't published
    and then those that aren't loaded, so a stop at any point neither loses nor
    repeats a work. A replay of old data finds its DOIs accepted.
    Runs must arrive in run order (each run's files land after the previous
    run's), which is how harvests land.

    Returns the accepted records; ``store`` has those that it didn't have.
    """
    spark = records.sparkSession
    table = os.path.join(state_dir, "table")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(table, f"batch={batch_id}")
        fs, target_path = _fs(spark, target)
        if fs.exists(target_path):
            return
        accepted = spark.read.schema(BATCH_SCHEMA).parquet(table) if _has_data(spark, table) else None
        _publish(preprocess(batch, accepted), state_dir, target)

    try:
        _run(records.writeStream.foreachBatch(write_batch), os.path.join(state_dir, "checkpoint"))
    finally:
        _load_accepted(spark, table, store)
    if not _has_data(spark, table):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(table).select(*INGESTED_COLUMNS)


def stream_dedup(records: DataFrame, state_dir: str) -> DataFrame:
    """Each distinct cleaned DOI once, with the earliest run that has it, in whatever order runs arrive.

    The state store has one row per DOI, without a watermark, so no DOI comes
    back: its earliest run, and the time of the micro-batch that brought it.
    A batch publishes a DOI only if it brought that run, so a DOI appears when
    first seen, and again only if an earlier run turns up late. The checkpoint
    keeps each batch's time, so a replayed batch publishes the same rows.
    """
    spark = records.sparkSession
    use_rocksdb_state(spark)
    keyed = records.select(normalize_doi("doi").alias("doi"), "run_ts", F.current_timestamp().alias("batch_time"))
    firsts = (keyed.filter(F.col("doi") != "").groupBy("doi").agg(F.min(F.struct("run_ts", "batch_time")).alias("first"))
              .filter(F.col("first.batch_time") == F.current_timestamp())
              .select("doi", F.col("first.run_ts").alias("first_run_ts")))
    out = os.path.join(state_dir, "table")
    _run(firsts.writeStream.outputMode("update").foreachBatch(_batch_publisher(state_dir, out)),
         os.path.join(state_dir, "checkpoint"), spark)
    if not _has_data(spark, out):
        return spark.createDataFrame([], "doi string, first_run_ts timestamp")
    seen = spark.read.schema("doi string, first_run_ts timestamp, batch long").parquet(out)
    return seen.groupBy("doi").agg(F.min("first_run_ts").alias("first_run_ts"))


def stream_quarantine(pages: DataFrame, state_dir: str) -> DataFrame:
    """Rejects of landed pages as they stream in, each (file, item position, reason) written once.

    The rejects are keyed in the state store, so a page file landed again
    or data replayed after a restart does not repeat a reject.
    """
    spark = pages.sparkSession
    use_rocksdb_state(spark)
    rejects = api_pages.quarantine(pages).dropDuplicates(["file_name", "item_pos", "reason"])
    out = os.path.join(state_dir, "table")
    _run(rejects.writeStream.format("parquet").option("path", out).outputMode("append"),
         os.path.join(state_dir, "checkpoint"), spark)
    return spark.read.schema("file_name string, item_pos int, reason string").parquet(out)


def citation_histogram(works: DataFrame, last_year: int) -> DataFrame:
    """Staged works from 1990 to ``last_year`` counted per (year, citations)."""
    stg = staging.stg_publications(works)
    return (stg.filter(F.col("published_year").between(1990, last_year))
            .groupBy("published_year", "is_referenced_by_count").agg(F.count(F.lit(1)).alias("n")))


def yearly_from_histogram(hist: DataFrame) -> DataFrame:
    """Publications, citations and the interpolated median per year from (year, citations, n) rows.

    The median's 0-based position is (n - 1) / 2; with each citation value
    covering a run of positions, the values at floor and ceil of that
    position are found by their cumulative counts and interpolated.
    """
    w = Window.partitionBy("published_year").orderBy("is_referenced_by_count")
    tot = Window.partitionBy("published_year")
    c = F.col("is_referenced_by_count")
    h = (hist.withColumn("upto", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("total", F.sum("n").over(tot)))
    h = h.withColumn("before", F.col("upto") - F.col("n"))
    pos = (F.col("total") - 1) / 2.0
    lo, hi = F.floor(pos), F.ceil(pos)

    def covers(k):
        return (F.col("before") <= k) & (k < F.col("upto"))

    return h.groupBy("published_year").agg(
        F.sum("n").alias("total_publications"),
        F.sum(c.cast("bigint") * F.col("n")).alias("total_citations"),
        F.max(F.when(covers(lo), c)).alias("lo_value"),
        F.max(F.when(covers(hi), c)).alias("hi_value"),
        F.first(pos).alias("pos"),
    ).select(
        "published_year", "total_publications", "total_citations",
        (F.col("lo_value") + (F.col("hi_value") - F.col("lo_value")) * (F.col("pos") - F.floor("pos")))
        .cast("double").alias("median_citations"),
    )


def stream_citations_by_year(works: DataFrame, state_dir: str, last_year: int) -> DataFrame:
    """Keep yearly publications, citations and exact median current as works stream in.

    The streaming state is the histogram of citation counts per year, which
    is bounded by years times distinct counts however many works arrive.
    Each micro-batch's changed histogram cells are published as
    ``batch=<id>`` (skipped if already there), and the report takes each
    cell's latest count, so a restart neither loses nor double counts.
    """
    spark = works.sparkSession
    use_rocksdb_state(spark)
    out = os.path.join(state_dir, "histogram")

    _run(citation_histogram(works, last_year).writeStream.outputMode("update").foreachBatch(_batch_publisher(state_dir, out)),
         os.path.join(state_dir, "checkpoint"), spark)
    schema = "published_year int, is_referenced_by_count int, n long, batch long"
    if not _has_data(spark, out):
        return spark.createDataFrame([], "published_year int, total_publications bigint, "
                                         "total_citations bigint, median_citations double")
    cells = spark.read.schema(schema).parquet(out)
    latest = cells.groupBy("published_year", "is_referenced_by_count").agg(F.max_by("n", "batch").alias("n"))
    return yearly_from_histogram(latest).orderBy("published_year")
