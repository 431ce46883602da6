"""Helpers of the session."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from orbitkit import session


def test_jobs_started_side_by_side_ship_the_package_once(monkeypatch, tmp_path):
    added = []

    def add(path):
        time.sleep(0.05)
        added.append(path)

    monkeypatch.setattr(session, "ensure_checkpoint_dir", lambda spark: str(tmp_path))
    app = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made-up-application", addPyFile=add))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(session.ship_package, [app] * 4))
    assert len(added) == 1
