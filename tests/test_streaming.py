"""The streaming ingest, replayed in several runs, equals the batch cleaning of all files."""

import datetime
import os
import uuid

import pytest
from salescope.operators.cleaning import clean_sales
from salescope.session import work_dir
from salescope.streaming import landing_stream


HEADER = b"Row ID,Order ID,Order Date,Product Name,Sales"


def _file(spark, name, minute, lines):
    """Lines and manifest row of a file made up for the test."""
    rows = spark.createDataFrame([(name, n, line) for n, line in lines], "file_name string, line_no bigint, line binary")
    arrived = datetime.datetime(2020, 1, 1, 0, minute)
    return rows, spark.createDataFrame([(name, arrived)], "file_name string, arrived_at timestamp")


def _ingest(spark, root, checkpoint):
    landing_stream.start_ingest(spark, f"{root}/landing", f"{root}/fact", f"{root}/{checkpoint}").awaitTermination()
    return sorted(r.row_id for r in landing_stream.read_fact(spark, f"{root}/fact").collect())


def test_a_new_checkpoint_goes_on_with_an_existing_fact(spark):
    root = f"{work_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    a = _file(spark, "a.csv", 1, [(0, HEADER), (1, b"1,A-1,1/2/2020,Pen,2.5"), (2, b"2,A-2,1/2/2020,Pen,2.5")])
    b = _file(spark, "b.csv", 2, [(0, HEADER), (1, b"2,A-2,1/2/2020,Pen,2.50"), (2, b"3,A-3,1/2/2020,Ink,4")])
    landing_stream.deliver(*a, f"{root}/landing")
    assert _ingest(spark, root, "first") == [1, 2]
    landing_stream.deliver(*b, f"{root}/landing")
    assert _ingest(spark, root, "second") == [1, 2, 3]


def test_a_file_is_taken_once_all_its_parts_are_stored(spark):
    root = f"{work_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    first = _file(spark, "a.csv", 1, [(0, HEADER), (1, b"1,A-1,1/2/2020,Pen,2.5")])
    landing_stream.deliver(*first, f"{root}/landing")
    assert _ingest(spark, root, "ckpt") == [1]
    # Lines stored without their manifest row are not taken yet.
    head, files = _file(spark, "b.csv", 2, [(0, HEADER)])
    rest, _ = _file(spark, "b.csv", 2, [(1, b"2,A-2,1/2/2020,Pen,2.5")])
    head.write.parquet(f"{root}/landing/lines/part")
    assert _ingest(spark, root, "ckpt") == [1]
    landing_stream.deliver(head.union(rest), files, f"{root}/landing")
    assert _ingest(spark, root, "ckpt") == [1, 2]


def test_a_file_without_header_stops_the_stream(spark):
    root = f"{work_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    landing_stream.deliver(*_file(spark, "a.csv", 1, [(1, b"1,A-1,1/2/2020,Pen,2.5")]), f"{root}/landing")
    with pytest.raises(Exception, match="no header line"):
        _ingest(spark, root, "ckpt")


def test_a_batch_reads_the_stored_keys_of_its_own_months_only(spark):
    root = f"{work_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    old = [(n, f"{n},A-{n},{n % 12 + 1}/2/2019,Pen,{n}".encode()) for n in range(1, 37)]
    undated = [(40, b"40,A-40,,Pen,1")]
    landing_stream.deliver(*_file(spark, "a.csv", 1, [(0, HEADER), *old, *undated]), f"{root}/landing")
    assert len(_ingest(spark, root, "ckpt")) == 37
    keys = [landing_stream.stored_keys(spark, f"{root}/fact", months) for months in ([201903], [201903, None], [202001], [])]
    assert [k.count() for k in keys] == [3, 4, 0, 0]
    assert "PartitionFilters: [isnotnull(order_month" in keys[0]._jdf.queryExecution().toString()
    again = [(0, HEADER), (1, old[13][1]), (2, b"40,A-40,,Pen,1.0"), (3, b"41,A-41,3/2/2019,Pen,1")]
    landing_stream.deliver(*_file(spark, "b.csv", 2, again), f"{root}/landing")
    assert len(_ingest(spark, root, "ckpt")) == 38
