"""The live totals stream, delivered in several files with a restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from dugout.streaming import live_team_home_runs
from tests.build import frame


def _deliver(spark, folder, name, rows):
    """Write the rows as one Parquet file named ``{name}.parquet`` in ``folder``."""
    staging = tempfile.mkdtemp(prefix="dugout-stage-")
    frame(spark, "batting", rows).coalesce(1).write.parquet(os.path.join(staging, "x"))
    part = glob.glob(os.path.join(staging, "x", "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


def test_restart_counts_every_row_once(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    rows = [{"playerid": p, "yearid": y, "stint": s, "teamid": t, "hr": hr}
            for p, y, s, t, hr in [("a", 2000, 1, "T", 5), ("b", 2000, 1, "T", None),
                                   ("a", 2001, 1, "T", 1), ("c", 2000, 1, "U", 2),
                                   ("a", 2000, 2, "T", 3), ("d", 1999, 1, "T", 4),
                                   ("e", None, 1, "T", 1)]]
    _deliver(spark, src, "d1", rows[:2])
    _deliver(spark, src, "d2", rows[2:3])
    store, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    live_team_home_runs(spark, src, store, ck, batch_bytes=1)
    _deliver(spark, src, "d3", rows[3:])
    _deliver(spark, src, "d4", rows[1:4])  # rows that came before
    out = live_team_home_runs(spark, src, store, ck, batch_bytes=1)
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == [(1999, "T", 4, 1, 1), (2000, "T", 8, 3, 2), (2000, "U", 2, 1, 1),
                   (2001, "T", 1, 1, 1), (None, "T", 1, 1, 1)]
    rerun = live_team_home_runs(spark, src, store, ck, batch_bytes=1)
    assert sorted((tuple(r) for r in rerun.collect()), key=str) == got
