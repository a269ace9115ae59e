"""Accounts that attacking addresses got into, against a plain pass over the rows."""

import os

import pytest

from tests.helpers import BEHAVIOR_COLS, frame
from tidemark.operators.logins import broken_into_accounts, login_bursts_by_ip
from tidemark.plans import logins as reports
from tidemark.sources.tables import edge_logins

EDGE_COLS = "seq long, ip string, user_id long, event_type string, epoch_s long"


def test_break_ins_of_one_attack(spark):
    # Made-up attempts: address "a" tries two accounts and gets into a third and a fourth.
    attempts = [(1, "a", 3, "success", 90), (2, "a", 1, "fail", 100), (3, "a", 2, "fail", 101),
                (4, "a", 3, "success", 110), (5, "a", 3, "success", 120), (6, "a", 4, "success", 130),
                (7, "b", 5, "fail", 100), (8, "b", 5, "fail", 101), (9, "b", 5, "success", 110),
                (10, "a", None, "success", 140), (11, None, 6, "success", 150), (12, "a", 6, None, 150)]
    bought = [(1, 3, 1, 1, "buy", 109), (2, 3, 1, 1, "buy", 110), (2, 3, 1, 1, "buy", 110),
              (3, 3, 1, 1, "pv", 111), (4, 3, 2, 1, "buy", 500), (5, 5, 2, 1, "buy", 500)]
    found = broken_into_accounts(frame(spark, attempts, EDGE_COLS), frame(spark, bought, BEHAVIOR_COLS))
    assert sorted((r.user_id, int(r.ts.timestamp()), r.ip, r.addresses, r.purchases) for r in found.collect()) == [
        (3, 110, "a", 1, 2), (4, 130, "a", 1, 0)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_break_ins_equal_a_plain_pass(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} data")
    since = {}
    for r in login_bursts_by_ip(edge_logins(spark, folder)).where("accounts >= 2").collect():
        since[r.ip] = min(since.get(r.ip, r.first_ts), r.first_ts)
    entries = {}
    for r in edge_logins(spark, folder).orderBy("ts", "seq").collect():
        if r.event_type == "success" and r.user_id is not None and r.ip in since and r.ts >= since[r.ip]:
            entries.setdefault(r.user_id, []).append(r)
    purchases = {u: set() for u in entries}
    for r in spark.read.parquet(f"{folder}/behavior_log.parquet").where("behavior = 'buy'").collect():
        if r.user_id in entries and r.epoch_s >= entries[r.user_id][0].epoch_s:
            purchases[r.user_id].add(r.seq)
    expected = {(u, e[0].ts, e[0].ip, len({r.ip for r in e}), len(purchases[u])) for u, e in entries.items()}
    assert set(map(tuple, reports.broken_into_accounts(spark, folder).collect())) == expected
