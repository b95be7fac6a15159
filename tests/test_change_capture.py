"""Polling a table by update time: adjoining polls return each row once."""

from __future__ import annotations

import datetime as dt
import time

from tests.helpers import duck, scale_dir
from tributary.plans import purchase_feed


def test_consecutive_polls_cover_every_stamped_row_once(spark, scratch):
    folder = scale_dir("sf0.01")
    first = purchase_feed.purchase_change_capture(spark, folder, until=dt.datetime(2026, 3, 4),
                                              run=scratch)
    # The second poll starts after the stored cursor and runs to the newest row.
    second = purchase_feed.purchase_change_capture(spark, folder, run=scratch)
    third = purchase_feed.purchase_change_capture(spark, folder, run=scratch)
    ids = [r.id for r in first.union(second).collect()]
    want = [r[0] for r in duck(folder).execute(
        "SELECT id FROM purchase_changes WHERE update_ts IS NOT NULL").fetchall()]
    assert sorted(ids) == sorted(want) and len(ids) == len(set(ids))
    assert first.count() > 0 and second.count() > 0 and third.count() == 0


def test_polling_rounds_resume_after_the_stored_cursor(spark, scratch):
    folder = scale_dir("sf0.001")
    whole = {(r.id, r["round"]) for r in purchase_feed.purchase_change_rounds(spark, folder).collect()}
    resumed = purchase_feed.purchase_change_rounds(spark, folder, run=scratch)
    again = purchase_feed.purchase_change_rounds(spark, folder, run=scratch)
    assert {(r.id, r["round"]) for r in resumed.collect()} == whole
    assert again.count() == len(whole)


def test_rounds_do_not_depend_on_the_time_zone(spark, scratch, monkeypatch):
    folder = scale_dir("sf0.001")
    whole = {(r.id, r["round"]) for r in purchase_feed.purchase_change_rounds(spark, folder).collect()}
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    try:
        elsewhere = purchase_feed.purchase_change_rounds(spark, folder, run=scratch)
        assert {(r.id, r["round"]) for r in elsewhere.collect()} == whole
    finally:
        monkeypatch.undo()
        time.tzset()
    # Every round stored its cursor.
    assert spark.read.json(f"{scratch}/cursor/entry-*").count() == max(r for _, r in whole)
