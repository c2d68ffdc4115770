"""Streams whose input arrives late or again."""

import datetime as dt
import tempfile

from biblioforge.streaming.ingest import stream_dedup

SCHEMA = "doi string, run_ts timestamp"


def test_earliest_run_of_a_doi_in_any_order(spark):
    root = "file://" + tempfile.mkdtemp(prefix="dedup-")
    day = {n: dt.datetime(2025, 6, n) for n in range(1, 6)}

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{root}/landed")
        found = stream_dedup(spark.readStream.schema(SCHEMA).parquet(f"{root}/landed"), f"{root}/state").collect()
        assert len(found) == len({r.doi for r in found})
        return {r.doi: r.first_run_ts.day for r in found}

    # Made-up identifiers; several runs in one batch, then a late earlier run, then a replay.
    assert arrive(("10.1/a", day[4]), ("doi:10.1/A", day[3]), ("10.1/b", day[5]), (None, day[1]), (" ", day[1])) == {"10.1/a": 3, "10.1/b": 5}
    assert arrive(("10.1/b", day[2]), ("10.1/a", day[5]), ("10.1/c", day[4])) == {"10.1/a": 3, "10.1/b": 2, "10.1/c": 4}
    published = spark.read.parquet(f"{root}/state/table").count()
    assert arrive(("10.1/a", day[3]), ("10.1/b", day[2])) == {"10.1/a": 3, "10.1/b": 2, "10.1/c": 4}
    assert published == 4 == spark.read.parquet(f"{root}/state/table").count()


def test_a_stream_has_few_state_stores_and_leaves_the_session_as_it_is(spark):
    root = "file://" + tempfile.mkdtemp(prefix="stores-")
    spark.createDataFrame([("10.1/a", dt.datetime(2025, 6, 1))], SCHEMA).write.parquet(f"{root}/landed")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * cores))
    try:
        stream_dedup(spark.readStream.schema(SCHEMA).parquet(f"{root}/landed"), f"{root}/state")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(4 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = spark.read.format("state-metadata").load(f"{root}/state/checkpoint").select("numPartitions").distinct().collect()
    assert [r.numPartitions for r in stores] == [2 * cores]
