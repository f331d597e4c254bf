"""Reference results for streams whose output depends on per-event lateness."""

from __future__ import annotations

import datetime as dt

from tests import models
from tideline.testing.oracle import duckdb_frame

# Order events with the combined watermark of the two topics at their arrival (delays 60 s and 10 s).
ORDER_EVENTS_WITH_WATERMARK_SQL = """
WITH e AS (
  SELECT msg_offset, topic, value::JSON AS j FROM order_feed
  WHERE topic IN ('big_order', 'small_order') AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
t AS (
  SELECT msg_offset, CASE WHEN topic = 'big_order' THEN 'big' ELSE 'small' END AS side,
         j->>'$.orderId' AS order_id,
         TRY_CAST(TRY_CAST(j->>'$.createTime' AS DECIMAL(38,6)) AS BIGINT) AS ms
  FROM e),
g AS (SELECT * FROM t WHERE order_id IS NOT NULL AND order_id <> '' AND ms IS NOT NULL),
w AS (
  SELECT *, max(CASE WHEN side = 'big' THEN ms END) OVER o AS big_max,
            max(CASE WHEN side = 'small' THEN ms END) OVER o AS small_max
  FROM g WINDOW o AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT msg_offset, side, order_id, ms, least(big_max - 60000, small_max - 10000) AS wm FROM w
"""


def order_match_stream_expected(folder: str) -> list[tuple]:
    """Eager reconciliation (60 s) over the events that are not behind the watermark at arrival."""
    ev = duckdb_frame(folder, ORDER_EVENTS_WITH_WATERMARK_SQL)
    events = []
    for r in ev.to_dict("records"):
        wm = r["wm"]
        if wm is not None and wm == wm and r["ms"] < wm:
            continue
        events.append({"order_id": r["order_id"], "side": r["side"], "msg_offset": int(r["msg_offset"]),
                       "event_time": dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(r["ms"]))})
    return models.reconcile(events, 60_000, True)
