"""Streams go on after a failure without losing or repeating rows."""

import datetime as dt

from loom.streaming.till_stream import store_daily_units_stream


def test_daily_units_after_a_half_written_batch(spark, root, tmp_path):
    out = str(tmp_path / "out")
    first = sorted(map(tuple, store_daily_units_stream(spark, root, out).collect()))
    # as after a crash: the last batch is neither complete nor marked as done
    last = max((p for p in (tmp_path / "out/checkpoint/commits").iterdir() if p.name.isdigit()),
               key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    for mark in (tmp_path / f"out/deltas/batch={last.name}").glob("attempt=*/_SUCCESS"):
        mark.unlink()
    again = sorted(map(tuple, store_daily_units_stream(spark, root, out).collect()))
    assert first and [r[:2] for r in again] == [r[:2] for r in first]
    assert [round(r[2]) for r in again] == [round(r[2]) for r in first]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    rows = spark.createDataFrame(
        [("05.01.2013", s, 7, 2.5, 3.0, dt.datetime(2013, 1, 6)) for s in range(6)] * 2,
        "date string, store_id long, item_id long, item_price double, item_cnt_day double, "
        "recorded_at timestamp_ntz")
    rows.repartition(4).write.parquet(str(tmp_path / "shop_sales.parquet"))
    got = store_daily_units_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [(s, dt.date(2013, 1, 5), 3.0, 1, 7.5) for s in range(6)]
    assert len(list((tmp_path / "out/deltas").glob("batch=*"))) == 1
