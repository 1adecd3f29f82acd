"""Plain-Python statements of the staging, ranking and trend rules, row by row.

They read the same Parquet tables with pandas and serve as an independent check of the
Spark jobs on small inputs.
"""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
CENT = Decimal("0.01")


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str) and DECIMAL_TEXT.match(v.strip()):
        return Decimal(v.strip())
    return None


def price(offer):
    if not isinstance(offer, dict):
        return None
    n = _number(offer.get("price"))
    return None if n is None else n.quantize(CENT, rounding=ROUND_HALF_UP)


def integral(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return int(v) if float(v) == int(v) else None


def leg0(offer):
    legs = offer.get("flights")
    if isinstance(legs, list) and legs and isinstance(legs[0], dict):
        return legs[0]
    return {}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def offers_of(payload, array="best_flights"):
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return []
    if not isinstance(doc, dict):
        return []
    arr = doc.get(array)
    return arr if isinstance(arr, list) else []


def staged_offers(searches):
    """searches: iterable of dicts with the flight_searches columns."""
    out = []
    for s in searches:
        seen = set()
        for pos, o in enumerate(offers_of(s["raw_payload"])):
            p = price(o)
            if p is None or p <= 0:
                continue
            leg = leg0(o)
            airline = _text(leg.get("airline"))
            if (airline, p) in seen:
                continue
            seen.add((airline, p))
            legs = o.get("flights")
            stops = 0 if legs is None else (len(legs) - 1 if isinstance(legs, list) else 0)
            out.append(dict(
                search_id=s["search_id"], origin=s["origin"], destination=s["destination"],
                departure_date=s["departure_date"], run_date=s["run_date"], airline=airline,
                flight_number=_text(leg.get("flight_number")),
                departure_time=_text((leg.get("departure_airport") or {}).get("time"))
                if isinstance(leg.get("departure_airport"), dict) else None,
                arrival_time=_text((leg.get("arrival_airport") or {}).get("time"))
                if isinstance(leg.get("arrival_airport"), dict) else None,
                duration_minutes=integral(leg.get("duration")),
                travel_class=_text(leg.get("travel_class")), stops=stops, price_usd=p,
                flight_type=_text(o.get("type")), booking_token=_text(o.get("booking_token")),
                pos=pos))
    return out


def round_money(x: Fraction) -> Decimal:
    """Round an exact rational to cents, half away from zero."""
    sign = -1 if x < 0 else 1
    cents = (abs(x) * 100 * 2 + 1) // 2
    return (Decimal(sign * int(cents)) * CENT).quantize(CENT)


def key(r):
    return (r["origin"], r["destination"], r["departure_date"], r["run_date"])


def cheapest_routes(staged):
    groups = {}
    for r in staged:
        groups.setdefault(key(r), []).append(r)
    out = []
    for rows in groups.values():
        prices = [Fraction(r["price_usd"]) for r in rows]
        mean = sum(prices) / len(prices)
        for r in rows:
            p = Fraction(r["price_usd"])
            out.append(dict(
                origin=r["origin"], destination=r["destination"],
                departure_date=r["departure_date"], run_date=r["run_date"],
                airline=r["airline"], flight_number=r["flight_number"],
                duration_minutes=r["duration_minutes"], stops=r["stops"],
                travel_class=r["travel_class"], price_usd=r["price_usd"],
                price_rank=1 + sum(1 for q in prices if q < p),
                avg_price_usd=round_money(mean), min_price_usd=min(r2["price_usd"] for r2 in rows),
                max_price_usd=max(r2["price_usd"] for r2 in rows),
                diff_from_avg=round_money(p - mean),
                pct_diff_from_avg=None if mean == 0 else round_money((p - mean) / mean * 100)))
    return out


def price_trends(staged):
    groups = {}
    for r in staged:
        groups.setdefault(key(r), []).append(r)
    daily = []
    for k, rows in groups.items():
        prices = [Fraction(r["price_usd"]) for r in rows]
        daily.append(dict(origin=k[0], destination=k[1], departure_date=k[2], run_date=k[3],
                          avg_price_usd=round_money(sum(prices) / len(prices)),
                          min_price_usd=min(r["price_usd"] for r in rows),
                          offer_count=len(rows)))
    series = {}
    for d in daily:
        series.setdefault((d["origin"], d["destination"], d["departure_date"]), []).append(d)
    out = []
    for rows in series.values():
        rows.sort(key=lambda d: d["run_date"])
        prev, low = None, None
        for d in rows:
            avg = d["avg_price_usd"]
            low = avg if low is None else min(low, avg)
            change = None if prev is None else avg - prev
            pct = None if prev is None or prev == 0 else round_money(
                Fraction(change) / Fraction(prev) * 100)
            out.append(dict(d, prev_day_avg_price=prev, price_change_usd=change,
                            price_change_pct=pct, all_time_min_price=low,
                            is_new_low=bool(avg == low and prev is not None)))
            prev = avg
    return out
