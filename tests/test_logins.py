import random

from tests.helpers import LOGIN_COLS, frame
from tidemark.operators.logins import (
    consecutive_failures,
    login_alert_comparison,
    login_bursts_by_ip,
    login_failure_bursts,
    login_failure_pairs,
)


def bursts_by_rule(rows, span=2, min_failures=2):
    """Direct replay of the burst rule, one account at a time, in (ts, seq) order."""
    out = []
    for user in sorted({r[1] for r in rows}):
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[4], r[0]))
        burst = None
        for seq, _, _, kind, ts in mine:
            if burst is not None and ts > burst[0] + span:
                if burst[2] >= min_failures:
                    out.append((user, burst[0], burst[1], burst[2]))
                burst = None
            if burst is None:
                if kind == "fail":
                    burst = [ts, ts, 1]
            elif kind == "fail":
                burst[1], burst[2] = ts, burst[2] + 1
            else:
                burst = None
        if burst is not None and burst[2] >= min_failures:
            out.append((user, burst[0], burst[1], burst[2]))
    return sorted(out)


def _bursts(spark, rows, **kw):
    df = login_failure_bursts(frame(spark, rows, LOGIN_COLS), **kw)
    return sorted((r.user_id, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()),
                   r.failures) for r in df.collect())


def test_bursts_match_rule_on_random_histories(spark):
    rnd = random.Random(7)
    kinds = ["fail"] * 6 + ["success", "FAIL", None]
    rows, seq = [], 0
    for user in range(1, 30):
        t = 1_000
        for _ in range(rnd.randint(1, 40)):
            t += rnd.choice([0, 0, 1, 1, 2, 2, 3, 5, 30])
            seq += 1
            rows.append((seq, user, "10.0.0.1", rnd.choice(kinds), t))
            if rnd.random() < 0.05:
                rows.append(rows[-1])  # a re-sent copy
    rnd.shuffle(rows)
    assert _bursts(spark, rows) == bursts_by_rule(rows)
    assert _bursts(spark, rows, span="3 seconds", min_failures=3) == bursts_by_rule(rows, 3, 3)


def test_burst_deadline_is_inclusive_for_cancel(spark):
    # Success exactly on the deadline cancels; one second later it does not.
    on_deadline = [(1, 5, "ip", "fail", 100), (2, 5, "ip", "fail", 101),
                   (3, 5, "ip", "success", 102)]
    after = [(1, 6, "ip", "fail", 100), (2, 6, "ip", "fail", 101),
             (3, 6, "ip", "success", 103)]
    assert _bursts(spark, on_deadline) == []
    assert _bursts(spark, after) == [(6, 100, 101, 2)]


def test_long_run_splits_into_bursts(spark):
    rows = [(i, 9, "ip", "fail", t) for i, t in enumerate([10, 11, 12, 13, 14, 15, 16])]
    assert _bursts(spark, rows) == bursts_by_rule(rows) == [(9, 10, 12, 3), (9, 13, 15, 3)]


def test_pairs_gap_of_two_seconds_alerts(spark):
    rows = [(1, 1, "ip", "fail", 100), (2, 1, "ip", "fail", 102), (3, 1, "ip", "fail", 105),
            (4, 2, "ip", "fail", 100), (5, 2, "ip", "success", 100), (6, 2, "ip", "fail", 101)]
    got = login_failure_pairs(frame(spark, rows, LOGIN_COLS)).collect()
    assert [(r.user_id, r.first_seq, r.last_seq) for r in got] == [(1, 1, 2)]


def test_consecutive_bound_is_strict(spark):
    rows = [(1, 1, "ip", "fail", 100), (2, 1, "ip", "fail", 105), (3, 1, "ip", "fail", 109),
            (4, 1, "ip", "fail", 109)]
    got = consecutive_failures(frame(spark, rows, LOGIN_COLS)).collect()
    assert sorted((int(r.first_ts.timestamp()), int(r.last_ts.timestamp())) for r in got) == [
        (105, 109), (109, 109)]
    three = consecutive_failures(frame(spark, rows, LOGIN_COLS), times=3, within="10 seconds")
    assert three.count() == 2


def test_alert_comparison_counts_each_rule(spark):
    rows = [(1, 1, "ip", "fail", 100), (2, 1, "ip", "fail", 101), (3, 1, "ip", "fail", 102)]
    got = login_alert_comparison(frame(spark, rows, LOGIN_COLS)).collect()
    assert [(r.user_id, r.bursts, r.pairs, r.matches) for r in got] == [(1, 1, 2, 2)]


def test_rules_do_not_depend_on_chunking(spark):
    # Chunks of a few seconds put many neighbours across chunk edges, with empty chunks between.
    rnd = random.Random(13)
    rows, seq = [], 0
    for user in range(1, 12):
        t = 5_000
        for _ in range(rnd.randint(5, 60)):
            t += rnd.choice([0, 1, 1, 2, 3, 4, 7, 20])
            seq += 1
            rows.append((seq, user, "ip", rnd.choice(["fail"] * 5 + ["success", None]), t))
    feed = frame(spark, rows, LOGIN_COLS)
    assert _bursts(spark, rows) == bursts_by_rule(rows)
    for chunk in ("1 second", "3 seconds", "7 seconds"):
        got = login_failure_bursts(feed, chunk=chunk)
        assert sorted((r.user_id, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()),
                       r.failures) for r in got.collect()) == bursts_by_rule(rows)
        for times in (2, 3):
            assert sorted(map(tuple, consecutive_failures(feed, times, chunk=chunk).collect())) == \
                sorted(map(tuple, consecutive_failures(feed, times, chunk="1 day").collect()))
        assert sorted(map(tuple, login_failure_pairs(feed, chunk=chunk).collect())) == \
            sorted(map(tuple, login_failure_pairs(feed, chunk="1 day").collect()))


def test_long_attack_over_many_chunks(spark):
    # One account fails without a pause; bursts run across chunk edges, and a success ends the last.
    rnd = random.Random(3)
    rows, t = [], 0
    for seq in range(20_000):
        t += rnd.choice([0, 1, 1, 1, 2])
        rows.append((seq, 1, "ip", "fail", t))
    rows.append((20_000, 1, "ip", "success", t + 1))
    expected = bursts_by_rule(rows)
    assert _bursts(spark, rows) == expected
    assert _bursts(spark, rows, chunk="7 seconds") == expected


def test_bursts_by_address_count_accounts(spark):
    rnd = random.Random(5)
    rows, t = [], 100
    for seq in range(3_000):
        t += rnd.choice([0, 0, 1, 1, 2, 3, 9])
        rows.append((seq, rnd.choice([None, 1, 2, 3, 4]), rnd.choice(["a", "b", "A", "", None]),
                     rnd.choice(["fail"] * 8 + ["success", None]), t))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # a re-sent copy
    # The replay takes the address as the key and works out accounts from the bursts' rows.
    swapped = [(seq, ip, user, kind, ts) for seq, user, ip, kind, ts in rows if ip]
    expected = []
    for ip in ("a", "b", "A"):
        burst = None
        mine = sorted((r for r in swapped if r[1] == ip), key=lambda r: (r[4], r[0]))
        for _, _, user, kind, ts in [*mine, (0, ip, None, "end", 1 << 40)]:
            if burst and ts > burst[0][0] + 2:
                if len(burst) > 1:
                    expected.append((ip, burst[0][0], burst[-1][0], len(burst), len({u for _, u in burst} - {None})))
                burst = None
            if kind == "fail":
                burst = [*(burst or []), (ts, user)]
            else:
                burst = None
    got = login_bursts_by_ip(frame(spark, rows, LOGIN_COLS), chunk="1 minute").collect()
    assert sorted((r.ip, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()), r.failures, r.accounts)
                  for r in got) == sorted(expected)
