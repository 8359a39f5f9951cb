"""The search for mainshocks by steps of magnitude, against brute force."""

from __future__ import annotations

import random
from math import asin, cos, radians, sin, sqrt

from seismine.plans import seismicity


def test_events_with_a_mainshock_are_not_looked_up_again(spark, monkeypatch):
    # Made-up earthquakes, so dense that most lie in many windows.
    rng = random.Random(3)
    quakes = [(f"q{i:03d}", rng.randrange(86400 * 20), 35 + rng.random() / 2, 179.8 + rng.random() / 5, round(2.5 + rng.expovariate(2), 2)) for i in range(300)]
    rows = [(key, f"2020-01-{1 + t // 86400:02d}T{t // 3600 % 24:02d}:{t // 60 % 60:02d}:{t % 60:02d}.000Z", *rest) for key, t, *rest in quakes]
    events = spark.createDataFrame(rows, "event_id string, time string, latitude double, longitude double, mag double")

    def holds(main, event):
        (_, t, lat, lon, mag), (_, t2, lat2, lon2, mag2) = main, event
        chord = sin(radians(lat - lat2) / 2) ** 2 + cos(radians(lat)) * cos(radians(lat2)) * sin(radians(lon - lon2) / 2) ** 2
        days = 10 ** (0.032 * mag + 2.7389 if mag >= 6.5 else 0.5409 * mag - 0.547)
        return mag2 < mag and 0 < t2 - t <= 86400 * days and 2 * 6371 * asin(sqrt(chord)) <= 10 ** (0.1238 * mag + 0.983)

    mains = {e[0]: min(((-m[4], m[1], m[0]) for m in quakes if holds(m, e)), default=None) for e in quakes}
    asked = []
    search = seismicity.strongest_windows
    monkeypatch.setattr(seismicity, "strongest_windows", lambda mains, left: asked.append({r[0] for r in left.select("event_id").collect()}) or search(mains, left))
    monkeypatch.setattr(seismicity, "FIRST_STEP", 5)
    got = {r["event_id"]: r["mainshock_id"] for r in seismicity.find_mainshocks(events).collect()}
    assert got == {key: main[2] for key, main in mains.items() if main}
    assert len(asked) > 2 and len(asked[-1]) < 150 < len(got)
    assert seismicity.find_mainshocks(events.limit(0)).count() == 0
