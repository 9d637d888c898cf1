"""Sources read what was landed, in either landed format."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from feedmill import schemas
from feedmill.session import new_run_dir
from feedmill.sources.tables import read_submissions, table_path
from feedmill.sources.topic import FileTopic
from tests.compare import spark_rows
from tests.helpers import tables


def test_listings_landed_as_json_read_the_same(spark, tmp_path):
    parquet = read_submissions(spark, table_path(tables("odd"), "submissions"))
    out = str(tmp_path / "listings")
    parquet.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    again = read_submissions(spark, out, fmt="json")
    assert Counter(spark_rows(again)) == Counter(spark_rows(parquet))


def test_only_the_first_publish_reads_the_topic(spark, monkeypatch):
    topic = FileTopic(new_run_dir(spark, "test-heads"), partitions=2)
    records = spark.createDataFrame([(str(i), "t") + (None,) * 8 for i in range(20)], schemas.RECORD)
    places = lambda rows: {(r.partition, r.offset) for r in rows.collect()}
    first = places(topic.publish(records))
    monkeypatch.setattr(FileTopic, "read", None)
    second = places(topic.publish(records))
    # A publish that fails at its write leaves offsets unused; none is given twice.
    with monkeypatch.context() as patch:
        patch.setattr(FileTopic, "_append", None)
        with pytest.raises(TypeError):
            topic.publish(records)
    third = places(topic.publish(records))
    assert len(first | second | third) == 60
    for p in (0, 1):
        a, b, c = (sorted(o for q, o in found if q == p) for found in (first, second, third))
        assert a + b == list(range(2 * len(a))) and c == [o + 3 * len(a) for o in a]
    # Messages written with offsets of their own count as well.
    monkeypatch.undo()
    topic.write(spark.createDataFrame([(None, b"{}", "feed_posts", 1, 500, dt.datetime(2100, 1, 1), 0)], schemas.ENVELOPE))
    last = topic.publish(records)
    assert last.where("partition = 1").agg({"offset": "min"}).first()[0] == 501
    assert last.agg({"timestamp": "min"}).first()[0] > dt.datetime(2100, 1, 1)
