"""Reports over login attempts: three failed-login rules and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import logins as rules
from tidemark.operators import rings
from tidemark.sources.tables import behavior_events, edge_logins, logins


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of failures not cancelled within two seconds of their first failure."""
    return rules.login_failure_bursts(logins(spark, data_dir))


def login_bursts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of failures per client address, with the number of accounts they tried."""
    return rules.login_bursts_by_ip(edge_logins(spark, data_dir))


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and accounts that bursts of failed logins connect, ring by ring."""
    return rings.login_attack_rings(edge_logins(spark, data_dir))


def broken_into_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that an attacking address logged into, with the purchases made on them since."""
    return rules.broken_into_accounts(edge_logins(spark, data_dir), behavior_events(spark, data_dir))


def login_failure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent failures of an account at most two seconds apart."""
    return rules.login_failure_pairs(logins(spark, data_dir))


def consecutive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two adjacent failures of an account less than five seconds apart."""
    return rules.consecutive_failures(logins(spark, data_dir), times=2, within="5 seconds")


def consecutive_failures_tight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two adjacent failures of an account less than two seconds apart."""
    return rules.consecutive_failures(logins(spark, data_dir), times=2, within="2 seconds")


def login_alert_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how many alerts each rule raises."""
    return rules.login_alert_comparison(logins(spark, data_dir))


# Reference SQL (DuckDB dialect) over the feeds registered as views under their
# own names. Tests compare the reports with these on small data. Bursts depend
# on a fold over each account's history and are tested against a direct
# implementation of the rule instead.

_ADJACENT_SQL = """
SELECT user_id, seq, epoch_s, event_type,
       lag(seq) OVER w AS p_seq, lag(epoch_s) OVER w AS p_es, lag(event_type) OVER w AS p_type
FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
"""

LOGIN_FAILURE_PAIRS_SQL = f"""
SELECT user_id, p_seq AS first_seq, make_timestamp(p_es * 1000000) AS first_ts,
       seq AS last_seq, make_timestamp(epoch_s * 1000000) AS last_ts
FROM ({_ADJACENT_SQL})
WHERE event_type = 'fail' AND p_type = 'fail' AND epoch_s - p_es <= 2
"""


def _consecutive_sql(within_s: int) -> str:
    return f"""
SELECT user_id, make_timestamp(p_es * 1000000) AS first_ts,
       make_timestamp(epoch_s * 1000000) AS last_ts, 2::BIGINT AS failures
FROM ({_ADJACENT_SQL})
WHERE event_type = 'fail' AND p_type = 'fail' AND epoch_s - p_es < {within_s}
"""


CONSECUTIVE_FAILURES_SQL = _consecutive_sql(5)
CONSECUTIVE_FAILURES_TIGHT_SQL = _consecutive_sql(2)

REFERENCE_SQL = {
    "login_failure_pairs": LOGIN_FAILURE_PAIRS_SQL,
    "consecutive_failures": CONSECUTIVE_FAILURES_SQL,
    "consecutive_failures_tight": CONSECUTIVE_FAILURES_TIGHT_SQL,
}
