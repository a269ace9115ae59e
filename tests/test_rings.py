"""Attack rings equal a direct search over bursts that are replayed one address at a time."""

import os
import random
from collections import defaultdict

import pytest

from tidemark.operators.rings import login_attack_rings
from tidemark.plans import logins
from tests.helpers import frame

EDGE_COLS = "seq long, ip string, user_id long, event_type string, epoch_s long"


def rings_by_hand(rows):
    by_ip = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.epoch_s, r.seq)):
        if r.ip:
            by_ip[r.ip].append(r)
    near = defaultdict(set)
    for ip, own in by_ip.items():
        burst = []
        for r in [*own, None]:
            if burst and (r is None or r.epoch_s > burst[0].epoch_s + 2):
                for f in burst if len(burst) > 1 else []:
                    if f.user_id is not None:
                        near["address", ip].add(("account", str(f.user_id)))
                        near["account", str(f.user_id)].add(("address", ip))
                burst = []
            burst = [*burst, r] if r and r.event_type == "fail" else []
    found, seen = set(), set()
    for node in list(near):
        ring, todo = set(), [node]
        while todo and node not in seen:
            at = todo.pop()
            if at not in ring:
                ring.add(at)
                todo += near[at]
        seen |= ring
        addresses = [m for kind, m in ring if kind == "address"]
        found |= {(kind, m, min(addresses), len(addresses), len(ring) - len(addresses)) for kind, m in ring}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rings_of_a_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    found = logins.login_attack_rings(spark, path).collect()
    expected = rings_by_hand(spark.read.parquet(f"{path}/edge_logins.parquet").collect())
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_one_busy_address_and_a_long_chain(spark):
    """Made-up attempts: one address tries 200 accounts; 40 others each share an account with the next."""
    rnd = random.Random(6)
    rows = [(k, "10.0.0.9", k, "fail", 1000 + k // 3) for k in range(200)]
    for k in range(40):
        at = 5000 + 60 * k
        rows += [(300 + 2 * k, f"172.16.0.{k}", 1000 + k, "fail", at), (301 + 2 * k, f"172.16.0.{k}", 1001 + k, "fail", at + 1)]
    rnd.shuffle(rows)
    table = frame(spark, rows, EDGE_COLS)
    assert {tuple(r) for r in login_attack_rings(table).collect()} == rings_by_hand(table.collect())
    assert login_attack_rings(table.limit(0)).collect() == []
