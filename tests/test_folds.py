"""Order-dependent jobs against plain sequential loops on random small inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from parkline.functions.ordering import into_blocks, running
from parkline.operators import inventory, maintenance, memberships, ride_status


def test_running_values_of_a_hot_key_span_blocks(spark, many_blocks):
    rows = spark.range(2000).selectExpr("IF(id % 3 = 0, id, 7) AS k", "id AS seq", "id % 11 - 6 AS n")
    blocks = into_blocks(rows, ["k"], "seq")
    assert blocks.filter("k = 7").select("_block").distinct().count() > 2
    total = running(blocks, ["k"], "seq", total=("sum", F.col("n")), least=("min", F.col("n")))
    got = {r.seq: (r.total, r.least) for r in total.filter("k = 7").collect()}
    total, least = 0, 99
    for i in range(2000):
        if i % 3 or i == 7:
            total, least = total + i % 11 - 6, min(least, i % 11 - 6)
            assert got[i] == (total, least)


def test_destock_rejects_consume_nothing(spark):
    stock = spark.createDataFrame([(1, 1, 4, 10, 50), (1, 2, 0, 10, 50)],
                                  "item_id long, vendor_id long, count long, min_count long, def_count long")
    removals = spark.createDataFrame(
        [(1, 1, 1, 3), (2, 1, 1, 2), (3, 1, 1, 1), (4, 2, 1, 1), (5, 1, 1, 0), (5, 1, 1, 0), (6, 1, 9, 1)],
        "seq long, vendor_id long, item_id long, quantity long")
    result, after = inventory.destock(removals, stock)
    got = {r.seq: (r.status, r.reason) for r in result.collect()}
    assert got == {1: ("accepted", None), 2: ("rejected", "insufficient_stock"), 3: ("accepted", None),
                   4: ("rejected", "insufficient_stock"), 5: ("rejected", "bad_quantity"),
                   6: ("rejected", "not_shelved")}
    assert {(r.vendor_id, r.item_id): r["count"] for r in after.collect()} == {(1, 1): 0, (2, 1): 0}


@pytest.mark.parametrize("seed,n_baskets", [(3, 25), (4, 80), (5, 120)])
def test_checkout_baskets_equal_a_sequential_loop(spark, seed, n_baskets):
    rng = random.Random(seed)
    stock_rows = [(i, v, rng.randint(0, 12), 10, 50) for v in (1, 2) for i in range(1, 5) if (i + v) % 4]
    lines, seq = [], 0
    for b in range(n_baskets):
        vendor = rng.choice([1, 2])
        for _ in range(rng.randint(1, 3)):
            seq += 1
            lines.append((seq, f"b{b}", vendor, rng.randint(1, 5), rng.choice([1, 1, 2, 3, 0, -1])))
    items = spark.createDataFrame([(i, f"item {i}", 2.5 * i) for i in range(1, 6)], "item_id long, item_name string,"
                                                                                   " price double") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    stock = spark.createDataFrame(stock_rows, "item_id long, vendor_id long, count long, min_count long, "
                                              "def_count long")
    df = spark.createDataFrame(lines, "seq long, basket_id string, vendor_id long, item_id long, quantity long")
    baskets, after = inventory.checkout_baskets(df, stock, items)
    rows = baskets.collect()
    got = {r.basket_id: r.status for r in rows}
    sold = {r.basket_id: [(line.item_id, line.quantity, float(line.subtotal)) for line in r.sold or []] for r in rows}
    totals = {r.basket_id: float(r.total or 0) for r in rows}
    shelf = {(v, i): c for i, v, c, _, _ in stock_rows}
    by_basket: dict[str, list] = {}
    for s, b, v, i, q in lines:
        by_basket.setdefault(b, []).append((v, i, q))
    for b in sorted(by_basket, key=lambda x: min(s for s, bb, *_ in lines if bb == x)):
        need: dict = {}
        wanted = [(v, i, q) for v, i, q in by_basket[b] if q > 0]
        ok = bool(wanted)
        for v, i, q in wanted:
            if (v, i) not in shelf:
                ok = False
            else:
                need[(v, i)] = need.get((v, i), 0) + q
        ok = ok and all(q <= shelf[k] for k, q in need.items())
        if ok:
            for k, q in need.items():
                shelf[k] -= q
        assert got[b] == ("accepted" if ok else "rejected"), b
        assert sold[b] == ([(i, q, 2.5 * i * q) for _, i, q in wanted] if ok else []), b
        assert totals[b] == sum(amount for *_, amount in sold[b]), b
    assert {(r.vendor_id, r.item_id): r["count"] for r in after.collect()} == shelf


def test_restock_fold_matches_the_trigger(spark):
    start = spark.createDataFrame(
        [(1, 1, 12, 10, 50, None, None), (1, 2, 12, 10, 50, 7, 20)],
        "vendor_id long, item_id long, start_count long, min_count long, def_count long, pending_request_id long, "
        "start_pending long")
    changes = spark.createDataFrame([(1, 1, 1, 2), (2, 1, 1, 1), (3, 1, 1, 4), (4, 1, 2, 5)],
                                    "seq long, vendor_id long, item_id long, quantity long")
    per_change, final = inventory.restock_fold(changes, start)
    got = {r.seq: (r.pending_after, r.action) for r in per_change.collect()}
    assert got == {1: (None, None), 2: (41, "created"), 3: (45, "grown"), 4: (25, "grown")}
    assert {(r.item_id): (r["count"], r.pending) for r in final.collect()} == {1: (5, 45), 2: (7, 25)}


def test_baskets_of_several_shops_fail_whole(spark):
    stock = spark.createDataFrame([(1, 1, 5), (1, 2, 1), (1, 3, 2)], "item_id long, vendor_id long, count long")
    items = spark.sql("SELECT 1L AS item_id, 2.50BD AS price")
    lines = [(1, "a", 1, 1, 4), (2, "a", 2, 1, 2), (3, "b", 1, 1, 3), (4, "c", 2, 1, 1), (5, "c", 1, 1, 2), (6, "d", 3, 1, 2), (7, "e", 3, 1, 1)]
    baskets, after = inventory.checkout_baskets(
        spark.createDataFrame(lines, "seq long, basket_id string, vendor_id long, item_id long, quantity long"), stock, items)
    assert {r.basket_id: r.reason for r in baskets.collect()} == {"a": "short_stock", "b": None, "c": None, "d": None, "e": "short_stock"}
    assert {r.vendor_id: r["count"] for r in after.collect()} == {1: 0, 2: 0, 3: 0}


def test_a_product_listed_twice_is_debited_once(spark):
    stock = spark.createDataFrame([(1, 1, 3), (2, 1, 1)], "item_id long, vendor_id long, count long")
    items = spark.sql("SELECT 1L AS item_id, 2.50BD AS price UNION ALL SELECT 1L, 2.50BD")
    lines = spark.createDataFrame([(1, "a", 1, 1, 2), (2, "a", 1, 2, 1)],
                                  "seq long, basket_id string, vendor_id long, item_id long, quantity long")
    baskets, after = inventory.checkout_baskets(lines, stock, items)
    (row,) = baskets.collect()
    assert (row.status, row.lines, len(row.sold), float(row.total)) == ("accepted", 2, 3, 10.0)
    assert {r.item_id: r["count"] for r in after.collect()} == {1: 1, 2: 0}


def test_stock_folds_write_their_rows_once(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        lines = spark.range(60_000).selectExpr("id AS seq", "CAST(id AS string) AS basket_id", "id % 50 AS vendor_id",
                                               "id % 20000 AS item_id", "id % 7 + 1 AS quantity")
        stock = lines.select("vendor_id", "item_id").distinct().selectExpr("*", "9L AS count")
        for job in (lambda: inventory.destock(lines, stock)[0],
                    lambda: inventory.checkout_baskets(lines, stock, spark.sql("SELECT 1L AS item_id, 1.00BD AS price"))[0]):
            written = sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file())
            assert job().count() == 60_000
            assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) - written < 60_000 * 80
    finally:
        spark.sparkContext.setCheckpointDir(before)


def test_payment_methods_equal_a_sequential_loop(spark):
    rng = random.Random(11)
    # Made-up payment methods: labels only, no real card data.
    events, next_id = [], 100
    for seq in range(1, 120):
        member = rng.randint(1, 4)
        action = rng.choice(["add", "add", "delete", "set_default"])
        if action == "add":
            next_id += 1
            events.append((seq, member, "add", next_id, "Card", f"Visa ending in {next_id}", rng.random() < 0.3))
        else:
            events.append((seq, member, action, rng.randint(100, next_id), None, None, None))
    df = spark.createDataFrame(events, "seq long, membership_id long, action string, payment_method_id long, "
                                       "payment_type string, label string, make_default boolean")
    got = {(r.membership_id, r.payment_method_id): r.is_default
           for r in memberships.apply_payment_events(df).collect()}
    methods: dict[tuple, bool] = {}
    for seq, member, action, pid, _, _, make_default in events:
        mine = {k for k in methods if k[0] == member}
        if action == "add":
            if make_default or not mine:
                for k in mine:
                    methods[k] = False
                methods[(member, pid)] = True
            else:
                methods[(member, pid)] = False
        elif action == "delete":
            methods.pop((member, pid), None)
        else:
            for k in mine:
                methods[k] = False
            if (member, pid) in methods:
                methods[(member, pid)] = True
    assert got == methods


def test_reassignments_equal_a_sequential_loop(spark):
    rng = random.Random(5)
    orders = [(m, rng.choice([None, 1, 2]), rng.choice([None, 3])) for m in range(1, 6)]
    wo = spark.createDataFrame(
        [(m, 1, dt.date(2025, 1, 1), e, p, 9 if p else None) for m, e, p in orders],
        "maintenance_id long, ride_id long, report_date date, employee_id long, pending_employee_id long, "
        "assignment_requested_by long")
    events = [(s, rng.randint(1, 5), rng.choice(["propose", "reassign", "approve", "reject"]), 8, rng.randint(1, 6))
              for s in range(1, 40)]
    ev = spark.createDataFrame(events, "seq long, maintenance_id long, action string, actor_id long, "
                                       "new_employee_id long")
    after, _ = ride_status.apply_reassignments(wo, ev)
    got = {r.maintenance_id: (r.employee_id, r.pending_employee_id) for r in after.collect()}
    state = {m: [e, p] for m, e, p in orders}
    for _, m, action, _, new in sorted(events):
        emp, pend = state[m]
        if action == "propose":
            state[m] = [emp, new]
        elif action == "reassign":
            state[m] = [new, None]
        elif action == "approve" and pend is not None:
            state[m] = [pend, None]
        elif action == "reject" and pend is not None:
            state[m] = [emp, None]
    assert got == {m: tuple(v) for m, v in state.items()}


def test_weather_reopens_while_another_closure_is_open(spark):
    rides = spark.createDataFrame([(1, "OPEN"), (2, "BROKEN"), (3, "WEATHER CLOSURE")], "ride_id long, ride_status string")
    t = dt.datetime(2025, 7, 1, 12, 0)
    changes = spark.createDataFrame([
        (1, 10, "insert", None, None, None, True),
        (2, 11, "insert", None, None, None, True),
        (3, 10, "update", None, t, True, True),
    ], "seq long, weather_id long, op string, old_end_time timestamp_ntz, new_end_time timestamp_ntz, "
       "old_closure boolean, new_closure boolean")
    after, per_change = ride_status.weather_ride_status(rides, changes)
    assert {r.ride_id: r.status_after for r in after.collect()} == {1: "OPEN", 2: "BROKEN", 3: "OPEN"}
    assert {r.seq: r.rides_changed for r in per_change.collect()} == {1: 1, 2: 0, 3: 2}


def test_assignment_equals_a_sequential_loop(spark):
    rng = random.Random(2)
    techs = [1, 2, 3, 4]
    active = {t: rng.random() < 0.8 for t in techs}
    emps = spark.createDataFrame([(t, "Maintenance", active[t]) for t in techs] + [(9, "Staff", True)],
                                 "employee_id long, employee_type string, is_active boolean")
    rows = []
    for m in range(1, 40):
        assigned = rng.choice([None, None, 1, 2, 3, 4, 9])
        ended = dt.date(2025, 3, 1) if rng.random() < 0.3 else None
        rows.append((m, dt.date(2025, 1, rng.randint(1, 28)), ended, assigned))
    wo = spark.createDataFrame(rows, "maintenance_id long, report_date date, end_date date, employee_id long")
    got = {r.maintenance_id: (r.employee_id, r.load_before)
           for r in maintenance.assign_work_orders(wo, emps).collect()}
    load = {t: sum(1 for _, _, e, a in rows if e is None and a == t) for t in techs if active[t]}
    expected = {}
    for m, day, ended, assigned in sorted(rows, key=lambda r: (r[1], r[0])):
        if ended is None and assigned is None:
            if load:
                t = min(load, key=lambda x: (load[x], x))
                expected[m] = (t, load[t])
                load[t] += 1
            else:
                expected[m] = (None, None)
    assert got == expected


def test_ride_status_replay_equals_a_sequential_loop(spark):
    rng = random.Random(1)
    statuses = ["OPEN", "CLOSED", "BROKEN", "WEATHER CLOSURE", None]
    rides = [(i, rng.choice(statuses)) for i in range(1, 8)]
    events = []
    for seq in range(1, 150):
        kind = rng.choice(["weather", "weather", "work_order", "manual"])
        if kind == "weather":
            events.append((seq, kind, None, rng.choice(["close", "reopen"])))
        else:
            events.append((seq, kind, rng.randint(1, 8), rng.choice(statuses)))
    rdf = spark.createDataFrame(rides, "ride_id long, ride_status string")
    edf = spark.createDataFrame(events, "seq long, kind string, ride_id long, value string")
    got = {(r.seq, r.ride_id): (r.status_before, r.status_after)
           for r in ride_status.replay_ride_status(rdf, edf).collect()}
    expected = {}
    for ride, status in rides:
        for seq, kind, target, value in events:
            if kind == "weather" or target == ride:
                before, status = status, ride_status.next_status(status, kind, value)
                expected[(seq, ride)] = (before, status)
    assert got == expected


def test_renewals_are_judged_by_the_end_date_left_before_them(spark):
    rng = random.Random(5)
    day0 = dt.date(2024, 1, 1)
    ends = {m: day0 + dt.timedelta(days=rng.randint(0, 500)) for m in range(1, 9)}
    people = spark.createDataFrame([(m, None, 1, e) for m, e in ends.items()] + [(20, 1, 1, ends[1])],
                                   "membership_id long, primary_member_id long, type_id long, end_date date")
    tiers = spark.sql("SELECT 1L AS type_id, 'Gold' AS type_name, 100.00BD AS base_price, 2L AS base_members, "
                      "30.00BD AS additional_member_price")
    methods = spark.createDataFrame([(m, m) for m in ends], "payment_method_id long, membership_id long")
    asked = sorted((rng.randint(0, 1400), rng.randint(1, 8)) for _ in range(70))
    rows = [(seq, dt.datetime.combine(day0 + dt.timedelta(days=d), dt.time(9)), m, m) for seq, (d, m) in enumerate(asked)]
    after, ledger, outcome = memberships.renew_memberships(
        spark.createDataFrame(rows, "seq long, ts timestamp_ntz, membership_id long, payment_method_id long"), people, tiers, methods)
    current, terms, status = dict(ends), [], {}
    for seq, ts, m, _ in rows:
        fits = ts.date() >= current[m] - dt.timedelta(days=60)
        status[seq] = "renewed" if fits else "refused"
        if fits:
            start = max(current[m], ts.date())
            leap = (start.month, start.day) == (2, 29)
            current[m] = dt.date(start.year + 1, 3, 1) if leap else start.replace(year=start.year + 1)
            terms.append((m, start, current[m]))
    assert {r.seq: r.status for r in outcome.collect()} == status
    assert sorted((r.membership_id, r.purchased_start_date, r.purchased_end_date) for r in ledger.collect()) == sorted(terms)
    assert max(sum(t[0] == m for t in terms) for m in ends) > 2
    assert {r.membership_id: r.end_date for r in after.collect()} == {**current, 20: current[1]}
