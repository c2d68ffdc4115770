"""A whole harvest: what the paged source answers becomes landed files, and the files become works."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biblioforge.operators import clean
from biblioforge.plans.ingest import JobResult, load_job, parse_once
from biblioforge.session import written
from biblioforge.sources import api_pages, landing
from biblioforge.sources.works_store import WorksStore

ORDER = ("run_ts", "page_no", "file_name", "item_pos")
LOADED = ("doi", "title", "authors", "published_date", "journal", "publisher", "is_referenced_by_count", "reference_count")


def harvest_job(answers: DataFrame, store: WorksStore, raw_dir: str, out_root: str, loaded_at: dt.datetime) -> JobResult:
    """Land the pages that each run keeps, read all landed pages again, and load their new works.

    ``answers`` has the shape of ``api_pages``: one row per page request. The
    landed files under ``raw_dir`` are what later steps read, those of earlier
    harvests included, so works that an earlier load missed are still found,
    and running the job again on the same answers inserts nothing. What can't
    be used is written to ``out_root/rejects``, the batch to
    ``out_root/processed``. The output has one row per inserted work with the
    page file and item that it came from.
    """
    spark = answers.sparkSession
    fetched = parse_once(answers, os.path.join(out_root, "fetched"))
    rejects = os.path.join(out_root, "rejects")
    api_pages.quarantine_parsed(fetched).write.parquet(rejects)
    kept = api_pages.paged_scan_parsed(fetched).filter("kept").select("file_name")
    landing.land_pages(answers.join(kept, "file_name", "left_semi"), raw_dir, os.path.join(out_root, "manifest"))

    done = load_pages(landing.read_landed_pages(spark, raw_dir), store, out_root, loaded_at)
    return JobResult(done.output, done.counts, {"rejects": rejects, **done.paths})


def load_pages(pages: DataFrame, store: WorksStore, out_root: str, loaded_at: dt.datetime,
               load_id: str | None = None) -> JobResult:
    """Load the works on ``pages`` that the store doesn't have, each with its page file and item position."""
    spark = pages.sparkSession
    landed = parse_once(pages, os.path.join(out_root, "landed"))
    items = api_pages.object_items(landed)
    records = api_pages.items_to_records(items.withColumn("item_pos", F.col("item_pos").cast("int")), ORDER)
    flat = written(clean.flatten_records(records, ORDER), "harvested-records")
    processed = os.path.join(out_root, "processed")
    clean.deduplicate_flat(flat, ORDER).drop("author_count").write.parquet(processed)
    batch = spark.read.parquet(processed)

    loaded = load_job(batch, store, ORDER, loaded_at, load_id)
    output = loaded.output.join(batch.select("doi", "file_name", "item_pos"), "doi").select(*LOADED, "file_name", "item_pos")
    counts = {"fetched": flat.count(), "deduplicated": batch.count(), **loaded.counts}
    return JobResult(output, counts, {"batch": processed, **loaded.paths})


def continuous_harvest(pages: DataFrame, store: WorksStore, raw_dir: str, state_dir: str,
                       interval: str = "1 minute") -> StreamingQuery:
    """Start a stream that lands each new page of a growing source and loads its new works.

    ``pages`` comes from ``readStream`` on the paged source, which is asked for
    new pages once per ``interval``. A micro-batch that is repeated after a
    failure lands the same files again and skips a load that is already in the
    store, so no work is lost or stored twice.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"harvest-batch-{batch_id}"
        if store.has_load(load_id):
            return
        fetched = written(batch, "fetched-pages")
        out_root = os.path.join(state_dir, f"batch-{batch_id}-{uuid.uuid4().hex[:8]}")
        landing.land_pages(fetched, raw_dir, os.path.join(out_root, "manifest"))
        api_pages.quarantine(fetched).write.parquet(os.path.join(out_root, "rejects"))
        load_pages(fetched, store, out_root, dt.datetime.now(dt.timezone.utc), load_id)

    return (pages.writeStream.foreachBatch(load_batch).trigger(processingTime=interval)
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).start())
