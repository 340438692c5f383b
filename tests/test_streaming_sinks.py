"""A micro-batch replayed after a failure replaces its own output."""

import os
import uuid

from tradelens.streaming.feed import _per_batch_folders, latest_rows, read_batches


def test_replayed_batch_is_written_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"batches-{uuid.uuid4().hex}")
    write = _per_batch_folders(path, lambda b: b)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    second = spark.createDataFrame([("c", 3)], "k string, v int")
    write(first, 0)
    write(second, 1)
    write(second, 1)
    rows = sorted(tuple(r) for r in read_batches(spark, path, ["k", "v"]).collect())
    assert rows == [("a", 1), ("b", 2), ("c", 3)]


def test_the_latest_batch_of_a_key_wins(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"result-{uuid.uuid4().hex}")
    write = _per_batch_folders(path, lambda b: b)
    write(spark.createDataFrame([("x", 1), ("z", 5)], "k string, n bigint"), 9)
    write(spark.createDataFrame([("x", 2), ("y", 1)], "k string, n bigint"), 10)
    assert sorted(tuple(r) for r in latest_rows(spark, path, ["k"]).collect()) == [("x", 2), ("y", 1), ("z", 5)]


def test_a_late_file_writes_only_its_own_keys(spark, scratch_dir):
    from tradelens.streaming import feed as S

    base = os.path.join(scratch_dir, f"late-{uuid.uuid4().hex}")
    # Made-up landed lines for the test.
    land = lambda name, year: spark.createDataFrame(
        [(name, 0, f"Chile;{year};010101;x;Export;5;1;kg;1;01_a")], "feed_file string, byte_offset bigint, line string"
    ).selectExpr("*", "timestamp'2018-01-01 00:00:00' as landed_at").coalesce(1).write.mode("append").parquet(f"{base}/landing")
    for name, year in (("a", 2015), ("b", 2016), ("late", 1990)):
        land(name, year)
        S.run_until_caught_up(S.transactions_per_year(S.read_landing(spark, f"{base}/landing"), f"{base}/result", f"{base}/progress"))
    rows = spark.read.parquet(f"{base}/result")
    last = rows.agg({"batch_id": "max"}).first()[0]
    assert [r.year for r in rows.where(rows.batch_id == last).collect()] in (["1990"], [])
    assert [r.year for r in rows.where(rows.year == "1990").collect()] == ["1990"]
    assert rows.count() == 3


def test_few_groups_take_few_state_partitions(spark, scratch_dir):
    from tradelens.streaming import feed as S

    base = os.path.join(scratch_dir, f"state-{uuid.uuid4().hex}")
    # Made-up landed lines for the test.
    lines = [(f"f{i}", 0, f"Chile;{1990 + i};010101;x;Export;{i};1;kg;1;01_a") for i in range(12)]
    landed = spark.createDataFrame(lines, "feed_file string, byte_offset bigint, line string")
    landed.selectExpr("*", "timestamp'2018-01-01 00:00:00' as landed_at").write.parquet(f"{base}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) > S.STATE_PARTITIONS
    S.run_until_caught_up(S.value_range_per_country_year(S.read_landing(spark, f"{base}/landing"), f"{base}/result", f"{base}/progress"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert len([d for d in os.listdir(f"{base}/progress/state/0") if d.isdigit()]) == S.STATE_PARTITIONS
    rows = S.latest_rows(spark, f"{base}/result", ["country", "year"]).collect()
    assert sorted((r.year, r.min_value, r.max_value) for r in rows) == [(str(1990 + i), i, i) for i in range(12)]


def test_one_landed_file_is_validated_by_several_tasks(spark, scratch_dir):
    from tradelens.streaming import feed as S

    base = os.path.join(scratch_dir, f"ingest-{uuid.uuid4().hex}")
    # Made-up landed lines for the test; every tenth has no value.
    lines = [("f", i, f"Chile;2015;010101;x;Export;{i if i % 10 else ''};1;kg;1;01_a") for i in range(200)]
    landed = spark.createDataFrame(lines, "feed_file string, byte_offset bigint, line string").coalesce(1)
    landed.selectExpr("*", "timestamp'2018-01-01 00:00:00' as landed_at").write.parquet(f"{base}/landing")
    S.run_until_caught_up(S.clean_ingest(S.read_landing(spark, f"{base}/landing"), f"{base}/typed", f"{base}/quarantine", f"{base}/progress"))
    typed = spark.read.parquet(f"{base}/typed")
    assert len(typed.inputFiles()) == S.INGEST_TASKS
    assert sorted(r.byte_offset for r in typed.collect()) == [i for i in range(200) if i % 10]
    assert sorted(r.byte_offset for r in spark.read.parquet(f"{base}/quarantine").collect()) == list(range(0, 200, 10))
