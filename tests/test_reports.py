"""Report ordering, ties and pattern filters on a hand-built gold table."""

from rigwatch.operators import reports as R
from rigwatch.operators.ranking import rank_desc

GOLD = "equipment_id bigint, name string, group_name string, total_failures bigint, avg_failures_per_asset double, sensor_id bigint, sensor_failures bigint, sensor_rank_by_equipment bigint, sensor_rank_by_equipment_group bigint"
ROWS = [
    (2, "PUMP-B", "Gas Compression", 5, 5.0, 20, 5, 1, 1),
    (1, "PUMP-A", "GAS COMPRESSION", 5, 5.0, 10, 3, 1, 1),
    (1, "PUMP-A", "GAS COMPRESSION", 5, 5.0, 11, 2, 2, 2),
    (3, "VALVE-c7", "WATER INJECTION", 9, 9.0, 30, 9, 1, 1),
    (4, "Pump-É1", "HVAC", 1, 1.0, 40, 1, 1, 1),
]


def test_leaderboard_one_row_per_equipment_in_order(spark):
    gold = spark.createDataFrame(ROWS, GOLD)
    rows = [tuple(r) for r in R.equipment_leaderboard(gold).collect()]
    assert rows == [(3, "VALVE-c7", 9), (1, "PUMP-A", 5), (2, "PUMP-B", 5), (4, "Pump-É1", 1)]
    assert [tuple(r) for r in R.top_equipment(gold).collect()] == [(3, "VALVE-c7", 9)]


def test_top_per_group_is_case_sensitive_and_breaks_ties_by_id(spark):
    gold = spark.createDataFrame(ROWS, GOLD)
    rows = [tuple(r) for r in R.top_equipment_per_group(gold).collect()]
    assert rows == [
        ("WATER INJECTION", "VALVE-c7", 9),
        ("GAS COMPRESSION", "PUMP-A", 5),
        ("Gas Compression", "PUMP-B", 5),
        ("HVAC", "Pump-É1", 1),
    ]


def test_empty_gold_gives_no_top(spark):
    assert R.top_equipment(spark.createDataFrame([], GOLD)).collect() == []


def test_pattern_filter(spark):
    report = R.sensor_ranking_report(spark.createDataFrame(ROWS, GOLD))
    kept = R.filter_by_patterns(report, {"group_name": "^(gas|water|power)", "name": "-[a-z][0-9]"})
    assert [r.sensor_id for r in kept.collect()] == [30]
    assert R.filter_by_patterns(report, {"name": "pump-é"}).count() == 1
    assert R.filter_by_patterns(report, {"name": ""}).count() == len(ROWS)


def test_rank_gaps_after_ties(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (1, "c", 1), (2, "d", 7)], "g bigint, s string, n bigint")
    ranks = {r.s: r.rk for r in rank_desc(df, ["g"], "n", "rk").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 1}


def test_group_averages_ascend_with_ties_by_id(spark):
    rows = [tuple(r) for r in R.group_average_report(spark.createDataFrame(ROWS, GOLD)).collect()]
    assert rows == [
        (4, "Pump-É1", "HVAC", 1.0),
        (1, "PUMP-A", "GAS COMPRESSION", 5.0),
        (2, "PUMP-B", "Gas Compression", 5.0),
        (3, "VALVE-c7", "WATER INJECTION", 9.0),
    ]
