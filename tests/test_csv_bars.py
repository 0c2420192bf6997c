"""CSV bar files: exact round trips, headers, and requests served through the store."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pricelens.plans.context import Tables
from pricelens.sources import csv_bars
from tests.conftest import data_root

COLS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]


def test_round_trip(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    bars = t.current.select(*COLS).filter(F.col("close").isNull() | ~F.isnan("close"))
    folder = tempfile.mkdtemp(prefix="csvbars-")
    csv_bars.write_bars_csv(bars, folder)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".csv"))
    assert names == sorted(f"daily_cache_{s.symbol}.csv" for s in bars.select("symbol").distinct().collect())
    back = csv_bars.read_bars_csv(spark, folder).select(*COLS)
    assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0


FEED = ("snapshot_id long, symbol string, bar_time string, open double, high double, low double, close double, adj_close double, volume long, "
        "has_adj_close boolean, has_volume boolean")


def delivery(snapshot_id, symbol, days, has_adj_close=True, has_volume=True):
    return [(snapshot_id, symbol, f"2024-01-{d:02d} 00:00:00-05:00", 1.1 * d, float("inf"), -0.1, 0.1 + d / 3, d / 7 if has_adj_close else None,
             d * 10 ** 12 if has_volume else None, has_adj_close, has_volume) for d in days]


def test_deliveries_come_back_exactly(spark):
    # Made-up symbols with characters that paths and URLs treat specially.
    symbols = ["^GSPC", "A/B", "a b*+%~", "Ünï-文", ".", "x=y", "1e5", "007", "C:\\D", "-", "%41", "~41"]
    rows = [r for i, s in enumerate(symbols) for r in delivery(i, s, [3, 1, 2, 2], i % 2 > 0, i % 3 > 0)]
    rows += [(50, "BAD", t, None, float("nan"), 2.0, 1e-300, None, None, True, True) for t in ("2024-02-30", "Total, of all", "2024-02-28", "")]
    folder = tempfile.mkdtemp(prefix="barfiles-") + "/files"
    csv_bars.write_bar_files(spark.createDataFrame(rows, FEED), folder)
    got = sorted((tuple(r) for r in csv_bars.read_bar_files(spark, folder).collect()), key=repr)
    want = [(r[0], r[1], dt.date.fromisoformat(r[2][:10]), *r[3:9]) for r in rows if r[0] != 50] + [(50, "BAD", dt.date(2024, 2, 28), None, None, 2.0, 1e-300, None, None)]
    assert got == sorted(want, key=repr)


def test_only_a_files_first_line_is_its_header(spark):
    folder = tempfile.mkdtemp(prefix="csvbars-")
    lines = ["Volume,Date,Close"] + [f"{i},2024-01-{i % 28 + 1:02d},{i}.5" if i % 5 else "Close,Volume,Date" for i in range(3000)]
    with open(f"{folder}/daily_cache_BIG.csv", "w") as f:
        f.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        bars = csv_bars.read_bars_csv(spark, folder)
        assert bars.rdd.getNumPartitions() > 1
        got = sorted((r.volume, r.close) for r in bars.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i, i + 0.5) for i in range(3000) if i % 5]


def test_requests_read_through_the_store(spark):
    folder = tempfile.mkdtemp(prefix="barfiles-") + "/files"
    csv_bars.write_bar_files(spark.createDataFrame(delivery(1, "HELD", [1, 2, 2]), FEED), folder)
    stored = {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".txt")}
    upstream = spark.createDataFrame(delivery(2, "HELD", [5]) + delivery(3, "NEW", [5, 6, 7]) + delivery(4, "QUIET", [5]), FEED)
    day = dt.datetime(2025, 1, 1)
    asked = [(i, day + dt.timedelta(hours=h), t, c) for i, h, t, c in [
        (1, 5, " held ", False), (2, 1, "new", True), (3, 2, "NEW", False), (4, 2, "New", False), (5, 9, "new", True), (6, 0, "quiet", True), (7, 1, "none", False)]]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, ticker string, cache_only boolean")
    got = {r.request_id: tuple(r)[1:] for r in csv_bars.bars_read_through(spark, requests, folder, upstream).collect()}
    new = (3, 3, dt.date(2024, 1, 5), dt.date(2024, 1, 7))
    none = (None, 0, None, None)
    assert got == {1: ("HELD", "cache", 1, 2, dt.date(2024, 1, 1), dt.date(2024, 1, 2)), 2: ("NEW", "missing", *none), 3: ("NEW", "download", *new), 4: ("NEW", "cache", *new),
                   5: ("NEW", "cache", *new), 6: ("QUIET", "missing", *none), 7: ("NONE", "missing", *none)}
    assert {r.symbol for r in csv_bars.read_bar_files(spark, folder).collect()} == {"HELD", "NEW"}
    assert stored and all(os.path.getmtime(os.path.join(d, f)) == stored[f] for d, _, fs in os.walk(folder) for f in fs if f in stored)
    again = {r.request_id: r.origin for r in csv_bars.bars_read_through(spark, requests, folder, upstream).collect()}
    assert [again[i] for i in range(1, 8)] == ["cache"] * 5 + ["missing"] * 2


def test_each_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csvbars-")
    for name, text in {"AA": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,0.5,1.5,1.4,100\n",
                       "BB": "Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,0.5,1.5,2000\n",
                       "CC": "Date,Close,Open\n2024-01-02 00:00:00-05:00,3,\n"}.items():
        with open(f"{folder}/daily_cache_{name}.csv", "w") as f:
            f.write(text)
    got = {r.symbol: r for r in csv_bars.read_bars_csv(spark, folder).collect()}
    assert (got["AA"].adj_close, got["AA"].volume) == (1.4, 100)
    assert (got["BB"].adj_close, got["BB"].volume) == (None, 2000)
    assert (got["CC"].close, got["CC"].open, got["CC"].volume, str(got["CC"].date)) == (3.0, None, None, "2024-01-02")


def test_a_line_is_parsed_once(spark, capsys):
    folder = tempfile.mkdtemp(prefix="bars-") + "/files"
    csv_bars.write_bar_files(spark.createDataFrame(delivery(1, "ONE", [1, 2]), FEED), folder)
    csv_bars.read_bar_files(spark, folder).explain()
    assert capsys.readouterr().out.count("from_csv") == 2  # headers and lines
