"""Shop jobs against plain sequential loops over the same rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from parkline.operators import shop_log

LOG = ("seq long, request_id string, ts timestamp_ntz, kind string, vendor_id long, item_id long, quantity long, "
       "min_count long, def_count long, employee_id long")


def loop(rows, vendors, items):
    """Replay a log one request after another: (stock rows, status and reason per request)."""
    requests = defaultdict(list)
    for r in {r[0]: r for r in rows}.values():
        requests[r[1], r[3], r[4]].append(r)
    stock, levels, moved, outcome = {}, {}, Counter(), {}
    for (_, kind, vendor), lines in sorted(requests.items(), key=lambda x: min(r[0] for r in x[1])):
        first = min(r[0] for r in lines)
        lines = sorted(r for r in lines if r[6] is not None and (r[6] > 0 or (r[6] == 0 and kind == "count")))
        reason = None
        if not lines:
            reason = "no_lines"
        elif vendor not in vendors:
            reason = "unknown_shop"
        elif any(r[5] not in items for r in lines):
            reason = "unknown_item"
        need = Counter()
        for r in lines:
            need[vendor, r[5]] += r[6]
        if reason is None and kind in ("sale", "removal"):
            if any(k not in stock for k in need):
                reason = "not_shelved"
            elif any(stock[k] < n for k, n in need.items()):
                reason = "short_stock"
        outcome[first] = reason
        if reason:
            continue
        if kind == "count":
            for r in lines:
                stock[vendor, r[5]], levels[vendor, r[5]] = r[6], (r[7] or 10, r[8] or 50)
            continue
        for k, n in need.items():
            stock[k] = stock.get(k, 0) + (n if kind == "delivery" else -n)
            moved[kind, k] += n
    out = {}
    for k, n in stock.items():
        low, full = levels.get(k, (10, 50))
        out[k] = (n, moved["sale", k], moved["removal", k], moved["delivery", k], max(0, full - n) if n < low else 0)
    return out, outcome


def as_dict(df):
    return {(r.vendor_id, r.item_id): (r.stock, r.units_sold, r.units_removed, r.units_delivered, r.restock_due)
            for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_equals_a_sequential_loop(spark, seed, many_blocks):
    rng = random.Random(seed)
    rows = []
    for request in range(150):  # made-up requests with scarce stock, so that baskets compete
        kind = rng.choices(["count", "delivery", "sale", "removal"], [1, 2, 12, 2])[0]
        vendor = rng.choice([1, 1, 1, 2, 9 if request % 20 == 0 else 1])
        for _ in range(rng.randint(1, 4)):
            rows.append((len(rows), f"r{request}", None, kind, vendor, 77 if request % 15 == 4 else rng.choice([1, 1, 2, 3, 3, 4]),
                         rng.choice([1, 2, 3, 5, 8, 0, None, -1]), rng.choice([None, 0, 3]), rng.choice([None, 20]), None))
    rows += rows[::7]  # redelivered
    vendors = spark.createDataFrame([(1,), (2,), (3,)], "vendor_id long")
    items = spark.createDataFrame([(i,) for i in range(1, 5)], "item_id long")
    done = shop_log.replay(spark.createDataFrame(rows, LOG), vendors, items)
    stock, outcome = loop(rows, {1, 2, 3}, {1, 2, 3, 4})
    assert {r.first_seq: r.reason for r in done.requests.collect()} == outcome
    assert as_dict(done.stock) == stock
    assert {None, "short_stock", "unknown_item"} <= set(outcome.values())


def test_empty_log_gives_no_stock(spark):
    done = shop_log.replay(spark.createDataFrame([], LOG), spark.createDataFrame([], "vendor_id long"),
                           spark.createDataFrame([], "item_id long"))
    assert done.stock.count() == 0 and done.requests.count() == 0
