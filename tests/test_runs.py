from datetime import datetime, timedelta

import pytest

from layerline.plans import runs

T0 = datetime(2026, 1, 1, 12, 0, 0)


def test_wait_for_checks_every_poll_until_timeout():
    slept = []
    with pytest.raises(runs.ObjectNotFoundError):
        runs.wait_for(lambda: False, 30, 300, slept.append)
    assert slept == [30] * 10

    calls = iter([False, False, True])
    assert runs.wait_for(lambda: next(calls), 30, 300, slept.append) == 3


def test_arrival_decisions(spark):
    # Made-up delivery log: object a lands 45 s after the trigger, then is
    # rewritten; object z is empty; object m never lands.
    files = spark.createDataFrame(
        [
            (1, "b", "a", 1, T0 + timedelta(seconds=45), 10),
            (2, "b", "a", 2, T0 + timedelta(seconds=200), 12),
            (3, "b", "z", 1, T0 - timedelta(days=1), 0),
            (4, "b", "late", 1, T0 + timedelta(seconds=301), 5),
        ],
        "file_id bigint, bucket string, object_name string, generation bigint, landed_at timestamp, size_bytes bigint",
    )
    log = spark.createDataFrame(
        [
            (10, "gated_load", T0, "b", "a"),
            (11, "load", T0, "b", "a"),
            (12, "split", T0 + timedelta(seconds=250), "b", "a"),
            (13, "report", T0, "b", "z"),
            (14, "report", T0, "b", "m"),
            (15, "gated_load", T0, "b", "late"),
        ],
        "run_id bigint, job string, triggered_at timestamp, bucket string, object_name string",
    )
    got = {r.run_id: (r.outcome, r.found_at, r.file_id) for r in runs.arrival_decisions(log, files).collect()}
    assert got[10] == ("loaded", T0 + timedelta(seconds=60), 1)
    assert got[11] == ("missing", None, None)
    assert got[12] == ("loaded", T0 + timedelta(seconds=250), 2)
    assert got[13] == ("failed", T0, 3)
    assert got[14] == ("timed_out", None, None)
    assert got[15] == ("timed_out", None, None)
