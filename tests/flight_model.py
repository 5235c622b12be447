"""A plain-Python statement of payload routing, record typing and ingest.

It parses each body with the standard ``json`` module and applies the rules
payload by payload, sharing nothing with the Spark operators it checks.
"""

from __future__ import annotations

import json
import re

FIELDS = [
    ("icao", "s"), ("callsign", "s"), ("origin_country", "s"), ("time_position", "i"), ("last_contact", "i"),
    ("longitude", "d"), ("latitude", "d"), ("geo_altitude", "d"), ("on_ground", "b"), ("velocity", "d"),
    ("true_track", "d"), ("vertical_rate", "d"), ("sensors", "s"), ("baro_altitude", "d"), ("squawk", "s"),
    ("spi", "b"), ("position_source", "i"),
]


def route(status, body):
    """(status label, time, records) of one payload."""
    if status != 200:
        return "error", None, None
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    t = obj.get("time")
    if not isinstance(t, int) or isinstance(t, bool) or "states" not in obj:
        return "malformed", None, None
    states = obj["states"]
    if states is None or states == []:
        return "empty", t, None
    if not isinstance(states, list) or any(not isinstance(r, list) for r in states):
        return "malformed", None, None
    if max(len(r) for r in states) != len(FIELDS):
        return "malformed", None, None
    return "ok", t, states


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _typed(v, kind):
    if v is None:
        return None
    if kind == "s":
        return _text(v)
    if kind == "i":
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
            return int(v)
        return None
    if kind == "d":
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        try:
            return float(v)
        except (TypeError, ValueError):
            return None
    if kind == "b":
        if isinstance(v, bool):
            return v
        return {"true": True, "false": False}.get(str(v).strip().lower())
    raise ValueError(kind)


def typed_record(t, rec, strip=True):
    vals = [t]
    for i, (name, kind) in enumerate(FIELDS):
        v = _typed(rec[i], kind) if i < len(rec) else None
        if strip and name == "callsign" and v is not None:
            v = v.strip()
        vals.append(v)
    return tuple(vals)


def ingest(payloads):
    """Stored rows and quarantine reasons, one payload at a time in fetch order."""
    stored = {}
    reasons = {}
    for fetch_id, fetched_at, status, body in sorted(payloads, key=lambda p: (p[1], p[0])):
        label, t, recs = route(status, body)
        if label == "error":
            reasons[fetch_id] = "http_error"
            continue
        if label == "malformed":
            reasons[fetch_id] = "malformed"
            continue
        if label == "empty":
            continue
        rows = [typed_record(t, r) for r in recs]
        icaos = [r[1] for r in rows]
        if any(i is None for i in icaos):
            reasons[fetch_id] = "null_icao"
        elif len(set(icaos)) < len(icaos):
            reasons[fetch_id] = "repeated_key"
        elif any((t, i) in stored for i in icaos):
            reasons[fetch_id] = "stored_key"
        else:
            for r in rows:
                stored[(t, r[1])] = r
    return list(stored.values()), reasons
