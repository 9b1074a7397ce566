"""Approximate distinct counts stay within max(1, 10 %) of the exact count, and
every other column equals the exact query's."""

from __future__ import annotations

import pytest

from pagepulse.plans import jobs

from compare import spark_rows

CASES = [
    ("language_activity", "language_activity_approx", ["window_start", "domain"], "unique_authors"),
    ("user_activity_windows", "user_activity_windows_approx",
     ["window_start", "user_name", "user_is_bot"], "unique_domains_count"),
    ("hourly_stats", "hourly_stats_approx", ["hour", "domain"], "unique_authors"),
    ("editor_stats", "editor_stats_approx", ["user_name"], "unique_domains"),
    ("editor_patterns", "editor_patterns_approx", ["user_name"], "unique_domains"),
]


@pytest.mark.parametrize("exact_name, approx_name, key, col", CASES)
def test_estimate_within_bound(spark, base, exact_name, approx_name, key, col):
    exact = getattr(jobs, exact_name)(spark, base)
    approx = getattr(jobs, approx_name)(spark, base)
    others = [c for c in exact.columns if c != col]
    assert spark_rows(exact.select(*others)) == spark_rows(approx.select(*others))
    joined = exact.alias("e").join(approx.alias("a"), [exact[k].eqNullSafe(approx[k]) for k in key])
    for r in joined.select(exact[col].alias("x"), approx[col].alias("y")).collect():
        assert r.y is not None
        assert abs(r.y - r.x) <= max(1, 0.1 * r.x)


def test_approximate_suspicious_users_agree_outside_ambiguous_counts(spark, base):
    exact = jobs.suspicious_user_alerts(spark, base)
    windows = jobs.user_activity_windows(spark, base)
    approx = jobs.suspicious_user_alerts_approx(spark, base)
    key = ["window_start", "user_name", "user_is_bot"]
    firm = windows.filter(~windows.unique_domains_count.isin(1, 2)).select(*key)
    pick = lambda df: spark_rows(df.join(firm, [df[k].eqNullSafe(firm[k]) for k in key], "left_semi"))
    assert pick(exact) == pick(approx)
