"""Jobs that are started again, and inputs that must not bend their results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.functions.events import utc_hour
from linkrank.functions.hosts import normalized_host
from linkrank.jobs import link_events, record_jobs
from linkrank.plans.graph import graph_from_records
from linkrank.plans.ranking import rank_links
from linkrank.plans.walks import random_walk_rank
from linkrank.workspace import new_run_dir

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_merged_table_is_replaced_on_a_rerun(spark, sf001, tmp_path):
    first = sorted(map(tuple, link_events.merge_link_events(spark, sf001, str(tmp_path)).collect()))
    assert sorted(map(tuple, link_events.merge_link_events(spark, sf001, str(tmp_path)).collect())) == first
    assert sorted(map(tuple, link_events.current_edge_table(spark, f"{tmp_path}/edges").collect())) == first


def test_every_surfer_stops(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    path = new_run_dir(spark, "walk")
    random_walk_rank(spark, edges, path, surfers=3)
    steps = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/steps").select(F.input_file_name().alias("f"))
    numbers = [int(row[0]) for row in steps.select(F.regexp_extract("f", r"steps/(\d+)/", 1)).distinct().collect()]
    assert spark.read.parquet(f"{path}/steps/{max(numbers) + 1}").isEmpty()


def test_repeated_records_are_refused(spark):
    records = spark.createDataFrame([(1, 0.5, [2]), (1, 0.5, [3])], "id long, rank double, links array<long>")
    with pytest.raises(Exception, match="more than one record"):
        rank_links(spark, graph_from_records(records), 1, new_run_dir(spark, "repeated"))


def test_declared_vertex_count_is_used_as_given(spark, tmp_path):
    spark.createDataFrame([(1, 0.5, [2]), (2, 0.5, [1])], "id long, rank double, links array<long>").write.parquet(
        f"{tmp_path}/vertex_records.parquet")
    rank = 0.5
    for _ in range(10):
        rank = 0.15 / 10 + 0.85 * rank
    found = record_jobs.record_rank_declared_n(spark, str(tmp_path), vertex_count=10).collect()
    assert [row.rank for row in found] == pytest.approx([rank, rank])


def test_hosts_lose_only_numeric_ports(spark):
    urls = ["http://A.test:8080/x", "http://user:pw@a.test", "http://[2001:db8::1]/", "http://[2001:db8::1]:80"]
    hosts = spark.createDataFrame([(url,) for url in urls], "url string").select(normalized_host("url")).collect()
    assert [row[0] for row in hosts] == ["a.test", "user:pw@a.test", "[2001:db8::1]", "[2001:db8::1]"]


def test_hours_start_on_the_utc_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hour = spark.range(1).select(F.unix_seconds(utc_hour(F.timestamp_seconds(F.lit(7300))))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == 7200
