"""Row-by-row reference models of order-sensitive jobs, written straight from their definitions."""

from __future__ import annotations

from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

PAYMENT_COLUMNS = ["transaction_id", "event_time", "payee_id", "beneficiary_id", "payment_amount", "payment_type",
                   "ingestion_time"]


def key_text(p: dict, keys: list[str]) -> str:
    parts = []
    for k in keys:
        v = p[k]
        parts.append(f"{k}=" + ("null" if v is None else str(v)))
    return "{" + ";".join(parts) + "}"


def compare(value, op: str, limit) -> bool:
    if value is None:
        return False
    return {"EQUAL": value == limit, "NOT_EQUAL": value != limit, "GREATER": value > limit, "LESS": value < limit,
            "GREATER_EQUAL": value >= limit, "LESS_EQUAL": value <= limit}[op]


def aggregate(rows: list[dict], agg: str, field: str):
    if field in ("COUNT_FLINK", "COUNT_WITH_RESET_FLINK"):
        vals = [Decimal(1) for _ in rows]
    else:
        vals = [r["payment_amount"] for r in rows if r["payment_amount"] is not None]
    if not vals:
        return None
    if agg == "SUM":
        return sum(vals, Decimal(0))
    if agg == "MIN":
        return min(vals)
    if agg == "MAX":
        return max(vals)
    return (sum(vals, Decimal(0)) / len(vals)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def rule_evaluations(payments: list[dict], versions: list[dict], clears: list) -> list[dict]:
    """Every evaluation of an active version: rule_id, version, grouping_key, transaction_id, value, violated.

    Payments arriving together (same ingestion time and id) are in each other's history.
    """
    ordered = sorted(payments, key=lambda p: (p["ingestion_time"], p["transaction_id"]))
    histories: dict = {}
    out = []
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and (ordered[j]["ingestion_time"], ordered[j]["transaction_id"]) == \
                (ordered[i]["ingestion_time"], ordered[i]["transaction_id"]):
            j += 1
        group = ordered[i:j]
        pending = []
        for p in group:
            epoch = sum(1 for c in clears if c <= p["ingestion_time"])
            for v in versions:
                if not (v["valid_from"] <= p["ingestion_time"] and (v["valid_to"] is None or p["ingestion_time"] < v["valid_to"])):
                    continue
                part = (v["rule_id"], v["generation"], epoch, key_text(p, v["grouping_keys"]))
                hist = histories.setdefault(part, {})
                hist[tuple(p[c] for c in PAYMENT_COLUMNS)] = p
                pending.append((p, v, part))
        for p, v, part in pending:
            if v["rule_state"] == "PAUSE":
                continue
            hist = histories[part]
            hist[tuple(p[c] for c in PAYMENT_COLUMNS)] = p
            lo = p["event_time"] - timedelta(minutes=v["window_minutes"])
            frame = [r for r in hist.values() if lo <= r["event_time"] <= p["event_time"]]
            value = aggregate(frame, v["aggregator"], v["aggregate_field"])
            violated = compare(value, v["limit_operator"], v["limit_value"])
            out.append({"rule_id": v["rule_id"], "version": v["version"], "grouping_key": part[3],
                        "transaction_id": p["transaction_id"], "triggering_value": value, "violated": violated})
            if violated and v["aggregate_field"] == "COUNT_WITH_RESET_FLINK":
                histories[part] = {}
        i = j
    return out


def reconcile(events: list[dict], timeout_ms: int, pending: bool) -> list[tuple]:
    """Slot machine per order id over (time, offset) order; rows (order_id, status, big_off, small_off)."""
    by_key: dict = {}
    for e in events:
        by_key.setdefault(e["order_id"], []).append(e)
    out = []
    for key, evs in by_key.items():
        evs.sort(key=lambda e: (e["event_time"], e["msg_offset"]))
        waiting = None
        for e in evs:
            t = e["event_time"]
            if waiting is not None and (t - waiting["event_time"]) > timedelta(milliseconds=timeout_ms):
                out.append(_single(key, f"{waiting['side']}_timeout", waiting))
                waiting = None
            if waiting is not None and waiting["side"] != e["side"]:
                big, small = (waiting, e) if waiting["side"] == "big" else (e, waiting)
                out.append((key, "matched", big["msg_offset"], small["msg_offset"]))
                waiting = None
                continue
            if pending:
                out.append(_single(key, "pending", e))
            if waiting is not None:
                out.append(_single(key, "superseded", waiting))
            waiting = e
        if waiting is not None:
            out.append(_single(key, f"{waiting['side']}_timeout", waiting))
    return out


def _single(key, status, e):
    return (key, status, e["msg_offset"] if e["side"] == "big" else None,
            e["msg_offset"] if e["side"] == "small" else None)
