import datetime as dt
import json
import os
import random

import pytest

from tests import models
from tideline.operators import reconcile as rec

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 2, tzinfo=UTC)


def msg(offset, topic, order_id, create_ms, **extra):
    body = {"createTime": create_ms, "orderCreateTime": "2026-11-02 08:00:00", "orderId": order_id,
            "userId": "UserId:1", "goodsId": 1, "price": 10, "cityId": 1}
    body.update(extra)
    return (offset, topic, 0, T0 + dt.timedelta(milliseconds=create_ms), json.dumps(body))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reconcile_matches_slot_model(spark, seed):
    rnd = random.Random(seed)
    events = []
    for i in range(400):
        events.append({"order_id": f"o{rnd.randint(0, 40)}", "side": rnd.choice(["big", "small"]),
                       "event_time": T0 + dt.timedelta(seconds=rnd.randint(0, 300)), "msg_offset": i})
    df = spark.createDataFrame([(e["order_id"], e["side"], e["event_time"], e["msg_offset"]) for e in events],
                               "order_id string, side string, event_time timestamp, msg_offset long")
    for timeout, pending in [(5000, False), (60000, True)]:
        got = sorted(((r.order_id, r.status, r.big_msg_offset, r.small_msg_offset)
                      for r in rec.reconcile(df, "order_id", "side", "event_time", "msg_offset", ("big", "small"),
                                             timeout, pending).collect()), key=repr)
        assert got == sorted(models.reconcile(events, timeout, pending), key=repr)
