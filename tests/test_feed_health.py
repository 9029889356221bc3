"""Stored profiles of export files: a later run reads only what is new or has grown."""

import datetime as dt
import tempfile
from decimal import Decimal

from layerline.plans import feed_health
from layerline.schemas import INVOICE_LINES


def test_only_new_and_grown_files_are_profiled(spark, monkeypatch):
    line = lambda file, day, quantity: ("1", "A", None, quantity, "1/1/2023 8:00", Decimal("1.5"), None, "Spain", file, dt.datetime(2023, 1, day))
    frame = lambda rows: spark.createDataFrame(rows, INVOICE_LINES)
    first = [line("a", 1, 3), line("b", 2, 4)]
    later = [*first, line("b", 3, None), line("c", 3, 8)]
    path, read = tempfile.mkdtemp(prefix="run-"), []
    profile = feed_health.profile_files
    monkeypatch.setattr(feed_health, "profile_files", lambda lines: read.append({r.source_file for r in lines.collect()}) or profile(lines))
    for rows in (first, first, later, later):
        got = feed_health.feed_health(feed_health.stored_profiles(spark, frame(rows), path)).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, feed_health.feed_health(profile(frame(rows))).collect()))
    assert read == [{"a", "b"}, {"b", "c"}]
    found = {(r.landing_date.day, r.metric): r for r in got}
    assert len(found) == 33 and found[3, "mean_quantity"].value == 8.0 and found[3, "mean_quantity"].usual == 3.5
    assert found[1, "lines"].unusual is None and found[2, "lines"].unusual is False and found[3, "lines"].unusual is True
