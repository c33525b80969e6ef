"""Merging the files of stored events leaves every reader its rows, once."""

import datetime as dt

from helpers import line, log_lines
from pyspark.sql import functions as F

from rigwatch.plans import jobs
from rigwatch.sources import store as S

FILE = "equipment_failure_sensors_20240310_u{}.txt"
DAYS = ("2024-03-10", "2024-03-11", "2024-03-12")


def test_merged_days_keep_their_events(spark, scratch):
    store = S.LayerStore(spark, scratch)

    def load(unit, days):
        log = log_lines(spark, {FILE.format(unit): [line(f"{day} 00:00:0{i}", "ERROR", unit) for day in days for i in range(5)]})
        return jobs.load_bronze_events(store, log).rows_inserted

    def ids(**part):
        return sorted(r.id for r in store.read(S.BRONZE_EVENTS, **part).collect())

    def files():
        counts = store.files(S.BRONZE_EVENTS).groupBy(S.EVENT_DATE).agg(F.count(F.lit(1)).alias("n")).collect()
        return [r.n for r in sorted(counts)]

    assert files() == [] and jobs.merge_event_files(store).rows_inserted == 0
    load(1, DAYS[:2])
    load(2, DAYS[:2])
    load(3, DAYS[1:])
    before, under_way = ids(), store.read(S.BRONZE_EVENTS)
    assert files() == [2, 3, 1]
    assert store.merge_files(S.BRONZE_EVENTS) == 25
    assert files() == [1, 1, 1] and ids() == before == sorted(r.id for r in under_way.collect())
    # who has read some writes gets the others as they were, and nothing from the merge
    last = store.last_write(S.BRONZE_EVENTS)
    assert len(ids(after=1)) == 20 and ids(after=last - 1, upto=last) == ids(after=last) == []
    assert store.merge_files(S.BRONZE_EVENTS) == 0 and store.last_write(S.BRONZE_EVENTS) == last

    assert load(3, DAYS[1:]) == 0 and load(4, DAYS[:1]) == 5
    assert files() == [2, 1, 1] and len(ids()) == 35
    assert store.read_for_dates(S.BRONZE_EVENTS, [dt.date(2024, 3, 10)]).count() == 15
    assert store.merge_files(S.BRONZE_EVENTS) == 15 and len(set(ids())) == len(ids()) == 35


def test_large_days_get_a_file_for_each_share_of_their_size(spark, scratch):
    store = S.LayerStore(spark, scratch)
    for unit in range(3):
        jobs.load_bronze_events(store, log_lines(spark, {FILE.format(unit): [line(f"2024-03-10 00:{i // 60:02d}:{i % 60:02d}", "ERROR", unit) for i in range(900)]}))
    size = store.files(S.BRONZE_EVENTS).agg(F.sum("length")).first()[0]
    store.merge_files(S.BRONZE_EVENTS, file_bytes=size // 2)
    assert store.files(S.BRONZE_EVENTS).count() == 2 and store.read(S.BRONZE_EVENTS).count() == 2700
    assert store.merge_files(S.BRONZE_EVENTS, file_bytes=size // 2) == 0
