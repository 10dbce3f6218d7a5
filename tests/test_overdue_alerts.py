"""Overdue alerts from a stream: the same alerts whatever the batches, stops and late returns. All rentals are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from almanac.sources.store import TableStore
from almanac.streaming import jobs

START = dt.datetime(2021, 3, 1)
ALLOWED = {1: 3, 2: 7}  # days by film


def made_up_rentals(rnd: random.Random) -> list[tuple]:
    """Versions in arrival order: open ones, returns in time and late, repeats, and rows that arrive late."""
    arrivals = []
    for rental in range(120):
        begun = START + dt.timedelta(hours=8 * rental)
        copy = rnd.choice([10, 11, 20, 99])  # 99 is unknown
        back = begun + dt.timedelta(days=rnd.choice([1, 3, 4, 6, 7, 9]), seconds=rnd.choice([0, 1]))
        versions = [(rental, begun, copy, rental % 7, None, 1, begun)] if rnd.random() < 0.7 else []
        if rnd.random() < 0.7 or not versions:
            versions.append((rental, begun, copy, rental % 7, back, 1, back))
        for version in versions:
            delay = dt.timedelta(days=rnd.choice([0, 0, 0, 20]))
            arrivals += [(version[6] + delay, version)] * rnd.choice([1, 1, 2])
    return [version for _, version in sorted(arrivals, key=lambda a: a[0])]


def plain_alerts(rows: list[tuple]) -> set[tuple]:
    newest = {r[0]: r for r in sorted(rows, key=lambda r: r[6])}
    now = max(r[6] for r in rows)
    found = set()
    for rental, begun, copy, customer, back, _, _ in newest.values():
        film = {10: 1, 11: 1, 20: 2}.get(copy)
        if film:
            due = begun + dt.timedelta(days=ALLOWED[film])
            if (back or now) > due:
                found.add((rental, customer, film, due, back is not None))
    return found


@pytest.mark.parametrize("files", [1, 5])
def test_overdue_alerts_do_not_depend_on_batches(spark, tmp_path, files):
    rows = made_up_rentals(random.Random(4))
    size = -(-len(rows) // files)
    inventory = spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "inventory_id long, film_id long")
    film = spark.createDataFrame(list(ALLOWED.items()), "film_id long, rental_duration int")
    target = jobs.StreamTarget(TableStore(spark, str(tmp_path / "store")), "overdue", str(tmp_path / "progress"))
    for number in range(files):  # each file arrives after the stream has stopped
        part = rows[number * size : (number + 1) * size]
        spark.createDataFrame(part, jobs.RENTAL_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed = jobs.read_feed(spark, str(tmp_path / "feed"), jobs.RENTAL_SCHEMA)
        jobs.watch_overdue_rentals(feed, inventory, film, target, {"availableNow": True}).awaitTermination()
        alerts = [tuple(r) for r in jobs.read_overdue_alerts(target.store, "overdue").collect()]
        want = plain_alerts(rows[: (number + 1) * size])
        assert len(alerts) == len(want) > 5 and set(alerts) == want


def test_late_old_versions_write_no_second_alert(spark, tmp_path):
    begun, back = START, START + dt.timedelta(days=9)
    inventory = spark.createDataFrame([(10, 1)], "inventory_id long, film_id long")
    film = spark.createDataFrame(list(ALLOWED.items()), "film_id long, rental_duration int")
    target = jobs.StreamTarget(TableStore(spark, str(tmp_path / "store")), "overdue", str(tmp_path / "progress"))
    for version in [(1, begun, 10, 5, back, 1, back), (1, begun, 10, 5, None, 1, begun)]:  # the older one arrives last
        spark.createDataFrame([version], jobs.RENTAL_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed = jobs.read_feed(spark, str(tmp_path / "feed"), jobs.RENTAL_SCHEMA)
        jobs.watch_overdue_rentals(feed, inventory, film, target, {"availableNow": True}).awaitTermination()
    assert spark.read.parquet(target.store.path("overdue")).count() == 1
    assert [tuple(r) for r in jobs.read_overdue_alerts(target.store, "overdue").collect()] == [(1, 5, 1, begun + dt.timedelta(days=3), True)]
