from gridwatch.sources import feeds

# Messages made up for the test: valid rows, broken rows and a repeated seq.
ASSET_ROWS = [
    (1, "10,LAMP,M,39.1,-0.9,C,1,desc,own,2020-01-01 00:00:00,,50,t,v1,2020-01-01 00:00:00,2026-01-01 00:00:00"),
    (1, "10,LAMP,M,39.1,-0.9,C,1,desc,own,2020-01-01 00:00:00,,50,t,v1,2020-01-01 00:00:00,2026-01-01 00:00:00"),
    (2, "11,LAMP,M,39.1,-0.9,C,1,desc, with comma,own,,,50,f,v1,,"),
    (3, ",LAMP,M,39.1,-0.9,C,1,desc,own,,,50,f,v1,,"),
    (4, "12,LAMP,M,n/a,-0.9,C,1,desc,own,,,50,f,v1,,"),
    (5, "13,LAMP,M,39.1,-190.5,C,1,desc,own,,,50,f,v1,,"),
    (6, "14,LAMP,M,39.1,-0.9,C,1,desc,own,2026-02-30 10:00:00,,50,f,v1,,"),
    (7, "15,LAMP,M,39.1,-0.9,C,1,desc,own,,,50,yes,v1,,"),
    (8, "16,LAMP,M,39.1,-0.9,C,1,desc,own,,,50,TRUE,v1,,"),
    (9, "17,LAMP,M,39.1,-0.9,C,1,desc,own,,,50,,v1,,"),
    (10, "18,LAMP,M,39.1"),
]

FAULT_ROWS = [
    (1, "100,POWER_LOSS,t,2026-01-01 00:00:00,10,,3,patrol,"),
    (2, "101,POWER_LOSS,f,2026-01-01 00:00:00,10,2026-01-02 00:00:00,3,patrol,note, with comma"),
    (3, "abc,POWER_LOSS,t,2026-01-01 00:00:00,10,,3,patrol,"),
    (4, "102,,t,2026-01-01 00:00:00,10,,3,patrol,"),
    (5, "103,KEY,x,2026-01-01 00:00:00,10,,3,patrol,"),
    (6, "104,KEY,t,01/01/2026 00:00,10,,3,patrol,"),
    (7, "105,KEY,t,2026-01-01 00:00:00,,,3,patrol,"),
    (8, "106,power_loss ,f,2026-01-01 00:00:00,10,2026-01-01 05:00:00,1,telemetry,"),
]


def _asset_feed(spark):
    return spark.createDataFrame([(s, None, v) for s, v in ASSET_ROWS],
                                 "seq long, arrived_at timestamp_ntz, value string")


def _fault_feed(spark):
    return spark.createDataFrame([(s, None, None, v) for s, v in FAULT_ROWS],
                                 "seq long, arrived_at timestamp_ntz, msg_key string, value string")


def test_asset_rules_and_types(spark):
    feed = _asset_feed(spark)
    valid = {r.seq: r for r in feeds.parse_asset_feed(feed).collect()}
    rejects = {r.seq: r.reason for r in feeds.asset_feed_rejects(feed).collect()}
    assert rejects == {2: "field_count", 3: "id", 4: "position", 5: "position", 6: "date",
                       7: "deleted_flag", 10: "field_count"}
    assert sorted(valid) == [1, 8, 9]
    assert valid[1].is_deleted and valid[8].is_deleted and not valid[9].is_deleted
    assert valid[1].commissioning_date is None and str(valid[1].installation_date) == "2020-01-01 00:00:00"


def test_fault_rules_and_types(spark):
    feed = _fault_feed(spark)
    valid = {r.seq: r for r in feeds.parse_fault_feed(feed).collect()}
    rejects = {r.seq: r.reason for r in feeds.fault_feed_rejects(feed).collect()}
    assert rejects == {2: "field_count", 3: "id", 4: "error_key", 5: "open_flag", 6: "date", 7: "asset_id"}
    assert sorted(valid) == [1, 8]
    assert valid[8].error_key == "power_loss " and valid[8].is_open is False
    assert valid[1].closed_on is None


def test_every_seq_in_exactly_one_side(spark, small_dir):
    from gridwatch.sources.tables import read_table
    for name, parse, reject in (("asset_feed", feeds.parse_asset_feed, feeds.asset_feed_rejects),
                                ("fault_feed", feeds.parse_fault_feed, feeds.fault_feed_rejects)):
        feed = read_table(spark, small_dir, name)
        ok = {r.seq for r in parse(feed).select("seq").collect()}
        bad = {r.seq for r in reject(feed).select("seq").collect()}
        allseq = {r.seq for r in feed.select("seq").distinct().collect()}
        assert not ok & bad and ok | bad == allseq
