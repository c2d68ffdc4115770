"""A Spark data source that fetches a paged works API, one input partition per range of pages.

The harvest asks for ``max_pages`` pages of ``page_size`` works at offsets
0, page_size, 2 * page_size, ... Pages are fetched in parallel by the
executors through a ``fetch(offset, rows) -> (http_status, body)`` function
given at registration; the result has the ``api_pages`` shape, so the same
stop rule (``api_pages.paged_scan``) keeps a run's pages up to its first
bad one. Pages after a bad page may be fetched and are then not kept.
Parallel requests are capped by ``max_parallel_requests`` input partitions.

Register with ``register_paged_api(spark, fetch)`` and read with
``spark.read.format("paged_api").option("max_pages", 5).load()``.

``spark.readStream.format("paged_api").load()`` follows a source that keeps
growing. Its place is the number of works received so far. A micro-batch ends
before the first bad page, or with a page that isn't full yet, and the next one
goes on from there, also after a restart. As a place is only known once its
page has been read, Spark's driver fetches these pages, at most
``pages_per_batch`` at a time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader

PAGES_SCHEMA = ("file_name string, run_ts timestamp, page_no int, request_offset int, http_status int, "
                "fetched_at timestamp, body string")


class _PageRange(InputPartition):
    def __init__(self, first_page: int, last_page: int):
        super().__init__((first_page, last_page))
        self.first_page = first_page
        self.last_page = last_page


def works_on_page(status: int, body: str | None) -> int:
    """How many items a page holds; none if the request failed or the body isn't a page of works."""
    if status != 200 or body is None:
        return 0
    try:
        items = json.loads(body)["message"]["items"]
    except (ValueError, KeyError, TypeError):
        return 0
    return len(items) if isinstance(items, list) else 0


def _page_row(run_ts: dt.datetime, page: int, offset: int, status: int, body: str | None) -> tuple:
    return (f"{run_ts:%Y%m%d_%H%M%S}_page_{page}_data.json", run_ts, page, offset, int(status),
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)


def _run_stamp(options) -> dt.datetime:
    stamp = options.get("run_ts")
    return (dt.datetime.fromisoformat(stamp) if stamp
            else dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None))


def make_paged_api_source(fetch):
    """A DataSource class bound to ``fetch(offset, rows) -> (http_status, body or None)``."""

    class PagedApiReader(DataSourceReader):
        def __init__(self, options):
            if "max_pages" not in options:
                raise ValueError("the option max_pages is required: it says where the harvest ends")
            self.max_pages = int(options["max_pages"])
            self.page_size = int(options.get("page_size", 200))
            self.parallel = max(1, int(options.get("max_parallel_requests", 4)))
            self.run_ts = _run_stamp(options)

        def partitions(self):
            per = -(-self.max_pages // self.parallel)
            return [_PageRange(p, min(p + per - 1, self.max_pages)) for p in range(1, self.max_pages + 1, per)]

        def read(self, partition):
            for page in range(partition.first_page, partition.last_page + 1):
                offset = (page - 1) * self.page_size
                status, body = fetch(offset, self.page_size)
                yield _page_row(self.run_ts, page, offset, status, body)

    class PagedApiStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.page_size = int(options.get("page_size", 200))
            self.pages_per_batch = max(1, int(options.get("pages_per_batch", 20)))
            self.run_ts = _run_stamp(options)

        def initialOffset(self):
            # The run's stamp is part of the place, so that pages keep their names after a restart.
            return {"run": self.run_ts.isoformat(), "page": 1, "works": 0}

        def read(self, start):
            run, page, works = dt.datetime.fromisoformat(start["run"]), start["page"], start["works"]
            rows = []
            while len(rows) < self.pages_per_batch:
                status, body = fetch(works, self.page_size)
                found = works_on_page(status, body)
                if not found:
                    break
                rows.append(_page_row(run, page, works, status, body))
                page, works = page + 1, works + found
                if found < self.page_size:
                    break
            return iter(rows), {"run": start["run"], "page": page, "works": works}

        def readBetweenOffsets(self, start, end):
            run, works = dt.datetime.fromisoformat(start["run"]), start["works"]
            for page in range(start["page"], end["page"]):
                asked = min(self.page_size, end["works"] - works)
                status, body = fetch(works, asked)
                if works_on_page(status, body) != asked:
                    raise OSError(f"page {page} at {works} can't be fetched again; restart once the source has it")
                yield _page_row(run, page, works, status, body)
                works += asked

    class PagedApiSource(DataSource):
        @classmethod
        def name(cls):
            return "paged_api"

        def schema(self):
            return PAGES_SCHEMA

        def reader(self, schema):
            return PagedApiReader(self.options)

        def simpleStreamReader(self, schema):
            return PagedApiStreamReader(self.options)

    return PagedApiSource


def register_paged_api(spark, fetch) -> None:
    """Register the ``paged_api`` format with the given fetch function."""
    spark.dataSource.register(make_paged_api_source(fetch))
