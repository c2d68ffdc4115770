"""Land raw pages as one JSON document per file, and list landed files.

Spark's file writers name their own part files, so pages are written by a
Python function that opens one output file per page through Arrow's
file-system layer (local, HDFS or object-store URIs). They are written in a
hidden folder and only moved in sight when all are complete. Names are fixed
by run stamp and page number, so landing a page again replaces its file.
Listing uses the ``binaryFile`` source with only path and length selected,
so file contents are never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.session import written

LANDED_SCHEMA = "file_name string, run_ts timestamp, page_no int, bytes bigint"
# <run stamp yyyyMMdd_HHmmss>_page_<page number>_data.json
PAGE_FILE_PATTERN = r"^(\d{8}_\d{6})_page_(\d+)_data\.json$"


def utc_stamp(ts, session_tz: str):
    """``yyyyMMdd_HHmmss`` of a timestamp in UTC, whatever the session time zone."""
    wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyyMMdd_HHmmss")


def parse_utc_stamp(text):
    """The instant named by a ``yyyyMMdd_HHmmss`` UTC stamp."""
    return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyyMMdd_HHmmssX")


def page_file_name(run_ts, page_no, session_tz: str):
    return F.concat(utc_stamp(run_ts, session_tz), F.lit("_page_"), page_no.cast("string"), F.lit("_data.json"))


def _arrow_fs(uri: str):
    from pyarrow import fs as pafs
    if uri.startswith("file:"):
        path = "/" + uri[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(uri)


def compact_json(body: str) -> bytes:
    """One-line JSON in the original key order, or the body as received.

    The latter holds for a body that does not parse, and for one with an
    escaped half of a surrogate pair, which only exists as an escape.
    """
    try:
        return json.dumps(json.loads(body), separators=(",", ":"), ensure_ascii=False).encode("utf-8")
    except ValueError:
        return body.encode("utf-8")


def _writer(raw_dir: str, hidden: str):
    """A function that writes one page and tells where it is and how long.

    It is a plain Python function, since those get few rows at a time: bodies
    are long, and an Arrow batch of them would fill a worker's memory.
    """
    @F.udf("staged string, bytes bigint", useArrow=False)
    def write_page(name, content):
        filesystem, base = _arrow_fs(raw_dir)
        # Each attempt of a task has its own folder, so attempts never write to one file.
        folder = f"{hidden}/{TaskContext.get().taskAttemptId()}"
        filesystem.create_dir(f"{base}/{folder}", recursive=True)
        data = compact_json(content)
        with filesystem.open_output_stream(f"{base}/{folder}/{name}") as out:
            out.write(data)
        return f"{folder}/{name}", len(data)
    return write_page.asNondeterministic()


def _publisher(raw_dir: str):
    def move_pages(batches):
        from pyarrow import fs as pafs
        filesystem, base = _arrow_fs(raw_dir)
        for pdf in batches:
            for name, staged in zip(pdf["file_name"], pdf["staged"]):
                # A page that is gone was moved by an earlier attempt of this task.
                if filesystem.get_file_info(f"{base}/{staged}").type != pafs.FileType.NotFound:
                    filesystem.move(f"{base}/{staged}", f"{base}/{name}")
            yield pdf.drop(columns="staged")
    return move_pages


def land_pages(pages: DataFrame, raw_dir: str, manifest_dir: str) -> DataFrame:
    """Write every page with a body as ``<stamp>_page_<n>_data.json`` under ``raw_dir``.

    A body that parses is written as one-line JSON in its original key
    order; one that does not (for example a truncated download) is written
    as received. If any page can't be written, none appears. Once all are
    written, tasks move them in place, so readers only see whole pages.
    Returns what was landed - file name, run stamp, page and size in bytes -
    as a table stored under ``manifest_dir``.
    """
    session_tz = pages.sparkSession.conf.get("spark.sql.session.timeZone")
    prepared = pages.filter(F.col("body").isNotNull()).select(
        page_file_name(F.col("run_ts"), F.col("page_no"), session_tz).alias("file_name"), "run_ts", "page_no",
        F.col("body").alias("content"),
    )
    hidden = f"_landing-{uuid.uuid4().hex}"
    filesystem, base = _arrow_fs(raw_dir)
    filesystem.create_dir(f"{base}/{hidden}", recursive=True)
    try:
        page = _writer(raw_dir, hidden)("file_name", "content")
        staged = written(prepared.select("file_name", "run_ts", "page_no", page.alias("page"))
                         .select("file_name", "run_ts", "page_no", "page.bytes", "page.staged"), "staged-pages")
        staged.mapInPandas(_publisher(raw_dir), LANDED_SCHEMA).write.parquet(manifest_dir)
    finally:
        filesystem.delete_dir(f"{base}/{hidden}")
    return pages.sparkSession.read.parquet(manifest_dir)


def raw_manifest(spark, prefix: str) -> DataFrame:
    """Files under ``prefix`` (recursively) with run stamp and page parsed from the name, and size."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(prefix).select("path", "length"))
    name = F.element_at(F.split("path", "/"), -1)
    matched = name.rlike(PAGE_FILE_PATTERN)
    return files.select(
        name.alias("file_name"),
        F.when(matched, F.regexp_extract(name, PAGE_FILE_PATTERN, 1)).alias("run_stamp"),
        F.when(matched, F.regexp_extract(name, PAGE_FILE_PATTERN, 2).cast("int")).alias("page_no"),
        F.col("length").cast("bigint").alias("bytes"),
    )


def read_landed_pages(spark, raw_dir: str, page_size: int = 200) -> DataFrame:
    """Landed page files in the ``api_pages`` shape, one row per file, earlier runs included.

    Run stamp and page number come from the file name; a landed file held
    a response, so ``http_status`` is 200 and the request offset follows
    from the page number. Files whose name does not follow the pattern
    keep null run and page.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(raw_dir)
    name = F.element_at(F.split("path", "/"), -1)
    matched = name.rlike(PAGE_FILE_PATTERN)
    page_no = F.when(matched, F.regexp_extract(name, PAGE_FILE_PATTERN, 2).cast("int"))
    return files.select(
        name.alias("file_name"),
        parse_utc_stamp(F.when(matched, F.regexp_extract(name, PAGE_FILE_PATTERN, 1))).alias("run_ts"),
        page_no.alias("page_no"),
        ((page_no - 1) * page_size).cast("int").alias("request_offset"),
        F.lit(200).alias("http_status"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )
