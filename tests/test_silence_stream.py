"""Alerts for symbols whose deliveries stop equal a replay over everything landed so far."""

import datetime as dt
import random
from collections import defaultdict

from riskbars import schemas
from riskbars.sources.versions import read_together
from riskbars.streaming.silence import run_silence_stream
from tests.conftest import UTC


def replay(rows):
    landed = defaultdict(set)
    for row in rows:
        landed[row[8]].add(row[10].date())
    clock, alerts = max(max(days) for days in landed.values()), set()
    for ticker, days in landed.items():
        days = sorted(days)
        for last, resumed in zip(days, [*days[1:], None]):
            for level, limit in (("warn", 3), ("error", 7)):
                if ((resumed or clock) - last).days > limit:
                    alerts.add((ticker, last, level, last + dt.timedelta(limit + 1), resumed))
    return alerts


def delivery(ticker, landed):
    return (dt.datetime(2024, 1, 1, tzinfo=UTC), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, ticker, 1, landed)


def test_alerts_equal_a_replay_in_any_order_and_across_restarts(spark, scratch):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [delivery(ticker, start + dt.timedelta(days=rng.randrange(days), hours=rng.randrange(24)))
            for ticker, days, count in (("A", 120, 40), ("a", 120, 15), ("B ", 60, 30), ("C", 2, 3)) for _ in range(count)]
    rng.shuffle(rows)
    rows.append(delivery("LATEST", start + dt.timedelta(days=130)))

    def land(part, landed):
        spark.createDataFrame(landed, schemas.FEED_BARS).coalesce(1).write.parquet(f"{scratch}/landing/part={part}")

    def alerts():
        """Run over what is new, as after a stop, and read the alerts."""
        run_silence_stream(spark, f"{scratch}/landing/", f"{scratch}/silence", f"{scratch}/checkpoint", 1).awaitTermination()
        found = [tuple(r) for r in read_together(spark, f"{scratch}/silence")["alerts"].collect()]
        assert len(found) == len(set(found))
        return set(found)

    land(1, rows[:20])
    land(2, rows[20:40])
    early = alerts()
    assert early == replay(rows[:40])
    land(3, rows[40:] + rows[:10])
    late = alerts()
    assert late == replay(rows) and early - late       # late deliveries withdrew some
    assert {a[2] for a in late if a[0] == "C"} == {"warn", "error"}
    assert alerts() == late


def test_a_batch_applied_again_changes_nothing(spark, scratch):
    feed = spark.createDataFrame([delivery("A", dt.datetime(2024, 1, d, 23, tzinfo=UTC)) for d in (1, 5, 9, 20)], schemas.FEED_BARS)
    feed.write.parquet(f"{scratch}/landing")
    found = []
    for checkpoint in ("one", "two"):                  # the second checkpoint knows of no batch
        run_silence_stream(spark, f"{scratch}/landing/", f"{scratch}/silence", f"{scratch}/{checkpoint}").awaitTermination()
        found.append(sorted(map(tuple, read_together(spark, f"{scratch}/silence")["alerts"].collect()), key=str))
    assert found[0] == found[1] and len(found[0]) == 4
