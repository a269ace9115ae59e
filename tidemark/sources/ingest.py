"""Parse the shop's text-line feeds into typed rows.

Each parser takes a DataFrame of lines (one string column, ``value`` by default,
as ``spark.read.text`` or ``spark.readStream.text`` give) and returns typed rows
with a fixed schema; nothing is inferred. Extra columns named in ``keep`` (for
example ``seq``) are carried through. Work stays in JVM column expressions, so a
parser runs the same on a batch or a stream.

A malformed line stops the job by default (``on_error='fail'``): the check is a
filter that raises at run time, so no extra pass is needed. With
``on_error='drop'`` malformed lines give no row; :func:`rejected_lines` returns
them instead, for a quarantine folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"\A-?[0-9]+\z"
_LOG_TIME = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Epoch seconds that a timestamp, 64 bits of microseconds, can hold.
_MIN_EPOCH_S, _MAX_EPOCH_S = -9_223_372_036_854, 9_223_372_036_854

# Field layouts of the comma-separated feeds: (output name, kind).
USER_BEHAVIOR_FIELDS = [("user_id", "long"), ("item_id", "long"), ("category_id", "int"),
                        ("behavior", "string"), ("ts", "epoch_s")]
AD_CLICK_FIELDS = [("user_id", "long"), ("ad_id", "long"), ("province", "string"),
                   ("city", "string"), ("ts", "epoch_s")]
LOGIN_FIELDS = [("user_id", "long"), ("ip", "string"), ("event_type", "string"),
                ("ts", "epoch_s")]
ORDER_FIELDS = [("order_id", "long"), ("event_type", "string"), ("tx_id", "string"),
                ("ts", "epoch_s")]
RECEIPT_FIELDS = [("tx_id", "string"), ("pay_channel", "string"), ("ts", "epoch_s")]


def _typed_field(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, is_valid) for one text field."""
    if kind == "string":
        return raw, F.lit(True)
    target = "int" if kind == "int" else "long"
    number = raw.try_cast(target)
    valid = raw.rlike(_INTEGER) & number.isNotNull()
    if kind == "epoch_s":
        valid = valid & number.between(_MIN_EPOCH_S, _MAX_EPOCH_S)
        return F.when(valid, F.timestamp_seconds(number)), valid
    return number, valid


def _delimited(fields: Sequence[tuple[str, str]], text: Column) -> tuple[list[Column], Column]:
    parts = F.split(text, ",", -1)
    valid = text.isNotNull() & (F.size(parts) == len(fields))
    columns = []
    for i, (name, kind) in enumerate(fields):
        value, ok = _typed_field(F.get(parts, i), kind)
        valid = valid & ok
        columns.append(value.alias(name))
    return columns, valid


def _access(text: Column) -> tuple[list[Column], Column]:
    parts = F.split(text, " ", -1)
    when = F.get(parts, 3)
    # The offset is fixed: log times are UTC whatever the session zone is.
    ts = F.try_to_timestamp(F.concat(when, F.lit(" +0000")), F.lit("dd/MM/yyyy:HH:mm:ss Z"))
    valid = (text.isNotNull() & (F.size(parts) >= 7) & when.rlike(_LOG_TIME)
             & ts.isNotNull())
    columns = [F.get(parts, 0).alias("ip"), F.get(parts, 1).alias("user_id"),
               ts.alias("ts"), F.get(parts, 5).alias("method"), F.get(parts, 6).alias("url")]
    return columns, valid


def _parse(lines: DataFrame, layout, text_col: str, keep: Sequence[str],
           on_error: str) -> DataFrame:
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    text = F.col(text_col)
    columns, valid = layout(text)
    checked = lines.withColumn("_valid", valid)
    if on_error == "drop":
        checked = checked.where(F.col("_valid"))
    else:
        checked = checked.where(F.when(F.col("_valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.coalesce(text, F.lit("<null>"))))))
    return checked.select(*[F.col(c) for c in keep], *columns)


def _layout_of(kind: str):
    layouts = {
        "user_behavior": lambda t: _delimited(USER_BEHAVIOR_FIELDS, t),
        "ad_clicks": lambda t: _delimited(AD_CLICK_FIELDS, t),
        "logins": lambda t: _delimited(LOGIN_FIELDS, t),
        "orders": lambda t: _delimited(ORDER_FIELDS, t),
        "receipts": lambda t: _delimited(RECEIPT_FIELDS, t),
        "access_log": _access,
    }
    return layouts[kind]


def parse_user_behavior(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
                        on_error: str = "fail") -> DataFrame:
    """user_id,item_id,category_id,behavior,epoch_s -> user_id, item_id, category_id, behavior, ts."""
    return _parse(lines, _layout_of("user_behavior"), text_col, keep, on_error)


def parse_ad_clicks(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
                    on_error: str = "fail") -> DataFrame:
    """user_id,ad_id,province,city,epoch_s -> user_id, ad_id, province, city, ts."""
    return _parse(lines, _layout_of("ad_clicks"), text_col, keep, on_error)


def parse_logins(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
                 on_error: str = "fail") -> DataFrame:
    """user_id,ip,event_type,epoch_s -> user_id, ip, event_type, ts."""
    return _parse(lines, _layout_of("logins"), text_col, keep, on_error)


def parse_orders(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
                 on_error: str = "fail") -> DataFrame:
    """order_id,event_type,tx_id,epoch_s -> order_id, event_type, tx_id, ts.

    An order creation has an empty transaction id; it stays the empty string.
    """
    return _parse(lines, _layout_of("orders"), text_col, keep, on_error)


def parse_receipts(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
                   on_error: str = "fail") -> DataFrame:
    """tx_id,pay_channel,epoch_s -> tx_id, pay_channel, ts."""
    return _parse(lines, _layout_of("receipts"), text_col, keep, on_error)


def parse_access_log(lines: DataFrame, text_col: str = "line", keep: Sequence[str] = ("seq",),
                     on_error: str = "fail") -> DataFrame:
    """Web-server lines -> ip, user_id, ts, method, url.

    A line is split at every single space, so a doubled space yields an empty
    field. It is valid with at least seven fields and a real UTC time
    ``dd/MM/yyyy:HH:mm:ss`` in field 3 (no roll-over of 31/02 or hour 25).
    Fields 2, 4 and those after 6 are ignored; a trailing carriage return stays
    in the field that holds it.
    """
    return _parse(lines, _layout_of("access_log"), text_col, keep, on_error)


def rejected_lines(lines: DataFrame, kind: str, text_col: str = "value") -> DataFrame:
    """The input rows a parser of ``kind`` refuses, unchanged, for quarantine.

    ``kind`` is one of user_behavior, ad_clicks, logins, orders, receipts,
    access_log.
    """
    _, valid = _layout_of(kind)(F.col(text_col))
    return lines.where(~F.coalesce(valid, F.lit(False)))


#: Parser of each feed's lines.
FEED_KINDS = {"behavior_log": "user_behavior", "ad_clicks": "ad_clicks", "login_events": "logins",
              "order_events": "orders", "receipts": "receipts", "access_log": "access_log"}


def is_valid_line(feed: str = "feed", line: str = "line") -> Column:
    """Whether the parser of a row's feed accepts its line; lines of unknown feeds are malformed."""
    valid = F.lit(False)
    for name, kind in FEED_KINDS.items():
        _, accepted = _layout_of(kind)(F.col(line))
        valid = F.when(F.col(feed) == name, F.coalesce(accepted, F.lit(False))).otherwise(valid)
    return valid


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Lines that the parsers refuse, per feed and UTC day of arrival (seq, feed, arrived_s, line):
    feed, day, lines, rejected, first_rejected."""
    day = F.date_from_unix_date(F.floor(F.col("arrived_s") / 86_400).cast("int"))
    refused = F.when(~is_valid_line(), F.struct("seq", "line"))
    return (lines.select("feed", day.alias("day"), refused.alias("refused")).groupBy("feed", "day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("refused").alias("rejected"),
                 F.min("refused").alias("first"))
            .select("feed", "day", "lines", "rejected", F.col("first.line").alias("first_rejected")))
