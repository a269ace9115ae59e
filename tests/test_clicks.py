from tests.helpers import CLICK_COLS, frame
from tidemark.operators.marketing import click_blacklist, fraud_click_share, filter_click_fraud

# 2026-03-02 00:00 UTC; at UTC+8 the day changes at 16:00 UTC.
DAY0 = 1_772_409_600


def _clicks(spark, n, user=1, ad=7, start=DAY0, step=1):
    rows = [(i, user, ad, "beifeng", "haiping", start + i * step) for i in range(n)]
    return frame(spark, rows, CLICK_COLS)


def test_quota_passes_99_and_warns_at_100(spark):
    for n, passed, warned in [(99, 99, 0), (100, 99, 1), (101, 99, 1)]:
        clicks = _clicks(spark, n)
        assert filter_click_fraud(clicks).count() == passed
        warnings = click_blacklist(clicks).collect()
        assert len(warnings) == warned
        if warned:
            assert warnings[0].ts.timestamp() == DAY0 + 99
            assert warnings[0].ad_id == 7


def test_small_quotas_keep_only_the_first_click(spark):
    clicks = _clicks(spark, 5)
    assert filter_click_fraud(clicks, max_clicks=1).count() == 1
    assert filter_click_fraud(clicks, max_clicks=2).count() == 1
    assert click_blacklist(clicks, max_clicks=1).first().ts.timestamp() == DAY0 + 1


def test_day_changes_at_16_utc(spark):
    # 150 clicks from 15:59:00 UTC, one per second, straddle the UTC+8 midnight.
    clicks = _clicks(spark, 150, start=DAY0 + 16 * 3600 - 60)
    assert filter_click_fraud(clicks).count() == 60 + 90
    share = sorted((str(r.day), r.clicks, r.passed, r.warned_users)
                   for r in fraud_click_share(clicks).collect())
    assert share == [("2026-03-02", 60, 60, 0), ("2026-03-03", 90, 90, 0)]


def test_two_ads_of_one_user_have_separate_quotas(spark):
    a = _clicks(spark, 120, ad=1)
    b = frame(spark, [(1000 + i, 1, 2, "p", None, DAY0 + i) for i in range(120)], CLICK_COLS)
    clicks = a.unionByName(b)
    assert filter_click_fraud(clicks).count() == 198
    assert sorted(r.ad_id for r in click_blacklist(clicks).collect()) == [1, 2]
