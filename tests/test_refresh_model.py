"""The refresh's change capture matches a plain-Python model of its rules."""

from __future__ import annotations

import pandas as pd
import pytest

from refresh_model import refresh
from vulnspark.plans import refresh as plans


def _ts(value):
    return None if value is None else pd.Timestamp(value).tz_localize(None) if pd.Timestamp(value).tzinfo is None \
        else pd.Timestamp(value).tz_convert("UTC").tz_localize(None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refresh_matches_model(spark, folder, request):
    base = request.getfixturevalue(folder)
    want = refresh(base)
    plan = plans.RefreshPlan(spark, base)
    changed = {r["cve_id"]: (r["github_link"], r["last_fetch_time"]) for r in plan.changed.collect()}
    assert changed == {k: (v["link"], v["last"]) for k, v in want["changed"].items()}
    resolved = {r["cve_id"]: (r["status"], _ts(r["landed_at"]), r["state"])
                for r in plan.resolved.drop("body").collect()}
    assert resolved == {k: (s, _ts(t), st) for k, (s, t, st) in want["resolved"].items()}
    classified = {r["cve_id"]: (r["change_type"], r["date_updated"], r["shard"]) for r in plan.classified.collect()}
    assert classified == want["classified"]
    patches = {r["cve_id"]: (r["cisa_kev"], r["kev_date_added"], r["date_updated"], r["shard"])
               for r in plan.patches.collect()}
    assert patches == want["patches"]
    unresolved = {r["cve_id"]: (r["status"], r["last_fetch_time"]) for r in plan.unresolved.collect()}
    assert unresolved == want["unresolved"]
