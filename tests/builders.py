"""Small hand-built tables for rule tests. All rows are made up for the tests."""

import datetime
import json

from fareflow import schemas


def offer(price=None, airline="Air A", flight="AA 1", legs=1, duration=120, travel_class="Economy",
          dep_time="2025-04-01 06:00", arr_time="2025-04-01 08:00", **extra):
    o = dict(extra)
    if price is not None:
        o["price"] = price
    if legs is not None:
        o["flights"] = [{"airline": airline, "flight_number": flight, "duration": duration,
                         "travel_class": travel_class,
                         "departure_airport": {"id": "SGN", "time": dep_time},
                         "arrival_airport": {"id": "HAN", "time": arr_time}}
                        for _ in range(legs)]
        if legs and airline is None:
            del o["flights"][0]["airline"]
    o.setdefault("type", "One way")
    o.setdefault("booking_token", f"tok-{flight}")
    return o


def search_row(i, payload, origin="SGN", destination="HAN", departure=datetime.date(2025, 4, 1),
               run=datetime.date(2025, 3, 2), pulled=None):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (i, f"id{i:030d}", origin, destination, departure, run, text,
            pulled or datetime.datetime(2025, 3, 2, 8, 0))


def searches(spark, rows):
    return spark.createDataFrame(rows, schemas.FLIGHT_SEARCHES)
