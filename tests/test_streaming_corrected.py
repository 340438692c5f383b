"""Corrected totals from two streams: neither order nor repeats change what a record stands for."""

import datetime
import random
import tempfile

import pandas as pd

from tradelens.streaming.corrected import REVISIONS_SCHEMA, corrected_totals, current_totals, read_revisions, standing, take_up
from tradelens.streaming.feed import FEED_SCHEMA, read_landing, run_until_caught_up

COLUMNS = ["text", "usd", "spelling", "revised_at", "revision_id"]


def state_after(batches):
    record = {"texts": [], "usd": 0, "corrections": {}}
    for rows in batches:
        take_up(record, pd.DataFrame(rows, columns=COLUMNS, dtype=object))
    return record


def test_any_order_and_any_batches():
    rng = random.Random(4)
    for _ in range(300):
        lines = [(f"line {i}", str(10**18 + i), None, None, None) for i in range(rng.randrange(5))]
        messages = [(None, rng.choice([None, "7", "8"]), rng.choice("ab"), str(rng.randrange(3)), str(i)) for i in range(rng.randrange(5))]
        rows = [r for r in lines + messages for _ in range(rng.randrange(1, 3))]
        rng.shuffle(rows)
        cuts = sorted(rng.choices(range(len(rows) + 1), k=3))
        latest = {s: max((int(m[3]), int(m[4]), m[1] or "") for m in messages if m[2] == s)[2] for s in {m[2] for m in messages}}
        values = [int(v) for v in latest.values() if v] if messages else [int(r[1]) for r in lines]
        assert standing(state_after([rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True)])) == (len(values), sum(values))


def test_the_job_follows_the_rule_of_single_records(spark):
    """Random lines and corrections in several runs; each line is stored once."""
    rng, base = random.Random(5), tempfile.mkdtemp(prefix="corrected-")
    codes = spark.createDataFrame([("999999", "all_commodities")], "comm_code string, category string")
    at = datetime.datetime(2020, 1, 1)
    records, last = {}, None
    for run in range(3):
        # Lines and corrections made up for the test.
        keys = [(rng.choice(["Chile", "Peru"]), rng.choice([2001, 2002]), rng.choice(["010101", "020202", "999999"])) for _ in range(40)]
        lines = [(f"f{run}", i, f"{c};{y};{code};x;Export;{rng.choice([5, 10**18])};1;kg;1;01_a", at) for i, (c, y, code) in enumerate(keys)]
        messages = [
            (100 * run + i, rng.choice([c, c.upper()]), y, code, "Export", rng.choice([None, 7, 8]), at + datetime.timedelta(rng.randrange(9)))
            for i, (c, y, code) in enumerate(keys[: 6 * run])
        ]
        spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/lines")
        spark.createDataFrame(messages, REVISIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/revisions")
        streams = read_landing(spark, f"{base}/lines"), read_revisions(spark, f"{base}/revisions")
        query = corrected_totals(*streams, codes, f"{base}/totals", f"{base}/checkpoint")
        run_until_caught_up(query)
        last = spark.read.parquet(f"{base}/totals/arrivals")
        for (c, y, code), (_, _, text, _) in zip(keys, lines, strict=True):
            record = records.setdefault((c.lower(), y, code), {"texts": [], "usd": 0, "corrections": {}})
            take_up(record, pd.DataFrame([(text, text.split(";")[5], None, None, None)], columns=COLUMNS, dtype=object))
        for number, c, y, code, _, usd, when in messages:
            row = (None, None if usd is None else str(usd), c, str(int(when.timestamp())), str(number))
            take_up(records[c.lower(), y, code], pd.DataFrame([row], columns=COLUMNS, dtype=object))
        want = {}
        for (_, y, code), record in records.items():
            if code != "999999":
                n, usd = standing(record)
                want[y] = (want.get(y, (0, 0))[0] + n, want.get(y, (0, 0))[1] + usd)
        got = {r.year: (r.n_records, int(r.total_usd)) for r in current_totals(spark, f"{base}/totals").collect()}
        assert got == {y: v for y, v in want.items() if v[0]}
    texts = last.where("text is not null")
    assert texts.count() == texts.select("text").distinct().count()
