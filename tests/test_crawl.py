"""Loading crawled edge files again, in part, and in newer versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wedgeworks.plans import crawl

SCHEMA = "file string, line_no bigint, line string, modified_at timestamp"


def file_lines(spark, name, day, *lines):
    at = dt.datetime(2026, 10, day, 23, 30)
    return spark.createDataFrame([(name, i + 1, line, at) for i, line in enumerate(lines)], SCHEMA)


def rows(df):
    return sorted((r.src, r.dst, r.n_lines, r.n_files, r.first_seen.day, r.last_seen.day) for r in df.collect())


def test_a_load_that_broke_off_leaves_no_trace(spark, scratch, monkeypatch):
    lines = file_lines(spark, "a.csv", 1, "1,9")
    with monkeypatch.context() as broken:
        broken.setattr(crawl, "_follows", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            crawl.load_follow_lines(lines, scratch)
    assert crawl.follow_table(spark, scratch).count() == 0
    assert rows(crawl.load_follow_lines(lines, scratch)) == [(1, 9, 1, 1, 1, 1)]


def test_growth_does_not_depend_on_the_time_zone(spark, scratch):
    follows = crawl.load_follow_lines(file_lines(spark, "a.csv", 1, "1,9").unionByName(file_lines(spark, "b.csv", 3, "1,9", "2,9")), scratch)
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        found = crawl.follower_growth_by_day(follows).select("vertex", F.dayofmonth("day"), "n_new", "n_followers").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert sorted(map(tuple, found)) == [(9, 1, 1, 1), (9, 3, 1, 2)]
