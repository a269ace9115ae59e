import pytest
from pyspark.errors import PySparkException

from tidemark.sources.ingest import (
    parse_access_log,
    parse_orders,
    parse_user_behavior,
    rejected_lines,
)


def _lines(spark, texts, col="value"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"seq long, {col} string")


def test_orders_keep_empty_tx_id_and_drop_malformed(spark):
    lines = _lines(spark, ["1,create,,1772409624", "1,pay,abc,1772409700", "2,pay,x",
                           "x,pay,y,1", "3,pay,z,99999999999999999999", "4,create,,17\r"])
    rows = parse_orders(lines, on_error="drop").collect()
    assert [(r.order_id, r.event_type, r.tx_id) for r in rows] == [(1, "create", ""),
                                                                  (1, "pay", "abc")]
    assert rejected_lines(lines, "orders").count() == 4


def test_fail_mode_raises_on_a_malformed_line(spark):
    lines = _lines(spark, ["1,2,3,pv,100", "1,2,,pv,100"])
    with pytest.raises(PySparkException):
        parse_user_behavior(lines).collect()


def test_behavior_keeps_text_exactly(spark):
    lines = _lines(spark, ["1,2,3,pv ,100", "1,2,3,,100", "-5,2,3,PV,100"])
    rows = parse_user_behavior(lines, on_error="drop").collect()
    assert [(r.user_id, r.behavior) for r in rows] == [(1, "pv "), (1, ""), (-5, "PV")]


def test_access_log_lines(spark):
    good = "10.0.0.7 - - 02/01/2024:10:05:03 +0000 GET /item/3"
    texts = [
        good,
        good + " 200 512 \"agent with spaces\"",
        "10.0.0.7 42 - 02/01/2024:10:05:03 +0000 get /a?q=%E4\r",
        "10.0.0.7 - - 31/02/2024:10:05:03 +0000 GET /bad-date",
        "10.0.0.7 - - 02/01/2024:25:05:03 +0000 GET /bad-hour",
        "10.0.0.7 -  - 02/01/2024:10:05:03 +0000 GET /shifted",
        "10.0.0.7 - - 02/01/2024:10:05:03",
        "",
    ]
    rows = parse_access_log(_lines(spark, texts, "line"), on_error="drop").collect()
    assert [(r.seq, r.user_id, r.method, r.url) for r in rows] == [
        (0, "-", "GET", "/item/3"), (1, "-", "GET", "/item/3"), (2, "42", "get", "/a?q=%E4\r")]
    assert rows[0].ts.isoformat() == "2024-01-02T10:05:03"


def test_load_and_stream_lines_quarantine_malformed(spark, scratch):
    import os

    from tidemark.sources.loading import load_lines, stream_lines

    # Made-up receipt lines: two good, one with a non-numeric time.
    texts = ["abc,wechat,100", "def,,101", "ghi,alipay,soon"]
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "part.txt"), "w") as fh:
        fh.write("\n".join(texts) + "\n")
    lines = spark.read.text(src)
    load_lines(lines, "receipts", os.path.join(scratch, "t"), os.path.join(scratch, "q"),
               on_error="drop")
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == 2
    assert [r.value for r in spark.read.parquet(os.path.join(scratch, "q")).collect()] == [texts[2]]
    query = stream_lines(spark.readStream.text(src), "receipts", os.path.join(scratch, "st"),
                         os.path.join(scratch, "sq"), os.path.join(scratch, "ck"), on_error="drop")
    query.awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "st")).count() == 2
    assert spark.read.parquet(os.path.join(scratch, "sq")).count() == 1


def test_feeds_load_each_line_once_over_restarts(spark, scratch):
    import os

    from tidemark.sources.loading import read_loaded, stream_feeds

    # Made-up lines: one is sent again in a later file, two are malformed, one has no known feed.
    first = [(1, "receipts", "abc,wechat,100"), (2, "ad_clicks", "1,2,,,101"), (2, "ad_clicks", "1,2,,,101")]
    later = [(1, "receipts", "abc,wechat,100"), (3, "receipts", "def,alipay,soon"), (4, "refunds", "abc,5"),
             (5, "access_log", "10.0.0.7 - - 02/01/2024:10:05:03 +0000 GET /item/3"), (6, "receipts", None)]
    src, tables, refused = (os.path.join(scratch, d) for d in ("in", "tables", "quarantine"))
    schema = "seq long, feed string, line string"

    def run(rows, **options):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream_feeds(spark.readStream.schema(schema).parquet(src), tables, refused,
                     os.path.join(scratch, "checkpoint"), **options).awaitTermination()

    run(first)
    with pytest.raises(PySparkException, match="malformed line 3"):
        run(later)
    assert read_loaded(spark, tables, "access_log").count() == 0
    run([(7, "receipts", ",,-5")], on_error="drop")
    assert sorted((r.seq, r.tx_id) for r in read_loaded(spark, tables, "receipts").collect()) == [(1, "abc"), (7, "")]
    assert [r.user_id for r in read_loaded(spark, tables, "ad_clicks").collect()] == [1]
    assert read_loaded(spark, tables, "access_log").count() == 1
    assert sorted(r.seq for r in spark.read.parquet(refused).collect()) == [3, 4, 6]


def test_quarantine_report_counts_refused_lines(spark):
    """Made-up lines: the first refused one by arrival number stands for its feed and day."""
    from tidemark.sources.ingest import quarantine_report

    day = 86_400
    rows = [(1, "receipts", 0, "t1,alipay,1772409600"), (5, "receipts", 10, ""), (4, "receipts", 20, "t1;alipay;1772409600\r"),
            (4, "receipts", 20, "t1;alipay;1772409600\r"), (6, "receipts", day, "t2,wechat,1772409600"),
            (7, "unknown", day, "t2,wechat,1772409600")]
    lines = spark.createDataFrame(rows, "seq long, feed string, arrived_s long, line string")
    found = {(r.feed, str(r.day)): tuple(r)[2:] for r in quarantine_report(lines).collect()}
    assert found == {("receipts", "1970-01-01"): (4, 3, "t1;alipay;1772409600\r"), ("receipts", "1970-01-02"): (1, 0, None),
                     ("unknown", "1970-01-02"): (1, 1, "t2,wechat,1772409600")}
