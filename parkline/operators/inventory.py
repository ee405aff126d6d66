"""Shop inventory: vendors, products, stock, restock requests and their workflows.

Tables (the stored model):
- vendors: vendor_id, public_vendor_id, vendor_name, location_id, vendor_status (OPEN, CLOSED)
- items: item_id, public_item_id, item_type (Food, Souvenir, Apparel, Other), item_name, price, summary
- inventory: item_id, vendor_id, count, min_count, def_count
- requests: request_id, public_request_id, vendor_id, item_id, requested_count, requested_by_id, location_id,
  request_date, status (Pending, Approved, Rejected)

Event inputs carry a unique ``seq`` giving their order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.filters import directed, matching
from ..functions.ordering import busy_keys, fold_per_key, global_position, into_blocks, join_per_key, running, stored
from ..functions.text import any_contains, fold, full_name
from ..session import checkpoint_dir
from .admissions import ordered_debit
from .table_changes import upsert

ITEM_TYPES = ["Food", "Souvenir", "Apparel", "Other"]
REQUEST_STATUSES = ["Pending", "Approved", "Rejected"]
DEFAULT_MIN, DEFAULT_TARGET = 10, 50
LOW_STOCK = 10  # listing label threshold, fixed rather than the row's own minimum


def vendor_directory(vendors: DataFrame, locations: DataFrame, term: str | None = None,
                     location_id: int | None = None, status: str | None = None) -> DataFrame:
    """Shops with their area, searchable by id, name or area, filterable by area and status."""
    rows = vendors.join(locations.select("location_id", "location_name"), "location_id", "left")
    if term:
        rows = rows.filter(any_contains(["public_vendor_id", "vendor_name", "location_name"], term))
    rows = matching(rows, location_id=location_id, vendor_status=status).select(
        "vendor_id", "public_vendor_id", "vendor_name", "location_id", "location_name", "vendor_status")
    return global_position(rows, [fold("vendor_name"), F.col("vendor_id")])


def vendor_summary(vendors: DataFrame) -> DataFrame:
    return vendors.groupBy().agg(F.count(F.lit(1)).alias("total"),
                                 F.count_if(F.col("vendor_status") == "OPEN").alias("open"),
                                 F.count_if(F.col("vendor_status") == "CLOSED").alias("closed"))


def item_catalog(items: DataFrame, term: str | None = None, item_type: str | None = None,
                 sort: str = "item_name", descending: bool = False) -> DataFrame:
    """Products searchable by name, summary and public id; sortable by id, name, type or price."""
    rows = items
    if term:
        rows = rows.filter(any_contains(["item_name", "summary", "public_item_id"], term))
    rows = matching(rows, item_type=item_type)
    keys = {"item_id": F.col("item_id"), "item_name": fold("item_name"),
            "item_type": F.array_position(F.array(*[F.lit(t) for t in ITEM_TYPES]), F.col("item_type")),
            "price": F.col("price")}
    return global_position(rows, [directed(keys.get(sort, keys["item_name"]), descending), F.col("item_id")])


def item_summary(items: DataFrame) -> DataFrame:
    t = F.col("item_type")
    return items.groupBy().agg(F.count(F.lit(1)).alias("total"),
                               *[F.count_if(t == name).alias(name.lower()) for name in ITEM_TYPES])


def pending_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("status") == "Pending")


def inventory_status(inventory: DataFrame, vendors: DataFrame, items: DataFrame, requests: DataFrame,
                     status_filter: str | None = None, viewer_location: int | None = None) -> DataFrame:
    """Stock per shop and product with price and pending request, labelled.

    Pending requests are joined on (vendor, item) after filtering, as an outer
    join with an ON predicate would; two pending requests for one pair list the
    pair twice, as in the source system.
    """
    pend = pending_requests(requests).select("vendor_id", "item_id", F.col("request_id").alias("pending_request_id"),
                                             F.col("requested_count").alias("pending_count"))
    rows = (inventory.join(vendors.select("vendor_id", "vendor_name", "location_id"), "vendor_id")
            .join(items.select("item_id", "item_name", "price"), "item_id")
            .join(pend, ["vendor_id", "item_id"], "left"))
    if viewer_location is not None:
        rows = rows.filter(F.col("location_id") == viewer_location)
    if status_filter == "out_of_stock":
        rows = rows.filter(F.col("count") == 0)
    elif status_filter == "pending":
        rows = rows.filter(F.col("pending_request_id").isNotNull())
    elif status_filter == "ok":
        rows = rows.filter((F.col("count") > 0) & F.col("pending_request_id").isNull())
    label = (F.when(F.col("pending_request_id").isNotNull(), "Restock Pending")
             .when(F.col("count") < LOW_STOCK, "Low Stock").otherwise("OK"))
    return rows.select("vendor_id", "vendor_name", "location_id", "item_id", "item_name", "price", "count",
                       "min_count", "def_count", "pending_request_id", "pending_count", label.alias("stock_label"))


def inventory_summary(status: DataFrame) -> DataFrame:
    return status.groupBy().agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("count") == 0).alias("out_of_stock"),
        F.count_if(F.col("pending_request_id").isNotNull()).alias("pending"),
    )


def stock_on_hand(pairs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count for each (vendor_id, item_id) pair asked; 0 when the product is not shelved there."""
    return pairs.select("vendor_id", "item_id").join(inventory.select("vendor_id", "item_id", "count"),
                                                     ["vendor_id", "item_id"], "left").select(
        "vendor_id", "item_id", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def pending_restocks(requests: DataFrame, vendors: DataFrame, items: DataFrame, inventory: DataFrame,
                     employees: DataFrame, viewer_location: int | None = None) -> DataFrame:
    """Pending requests with shop, product, requester (or ``System Auto-Restock``) and stock or 0.

    A requester who is no longer on the staff list is shown by id.

    Scoped by the shop's location when ``viewer_location`` is given.
    """
    rows = (pending_requests(requests)
            .join(vendors.select("vendor_id", "vendor_name", F.col("location_id").alias("vendor_location")), "vendor_id")
            .join(items.select("item_id", "item_name"), "item_id")
            .join(inventory.select("vendor_id", "item_id", "count"), ["vendor_id", "item_id"], "left"))
    rows = rows.join(employees.select(F.col("employee_id").alias("requested_by_id"),
                                      full_name("first_name", "last_name").alias("requester_name")),
                     "requested_by_id", "left")
    if viewer_location is not None:
        rows = rows.filter(F.col("vendor_location") == viewer_location)
    requester = F.when(F.col("requested_by_id").isNull(), "System Auto-Restock").otherwise(
        F.coalesce("requester_name", F.col("requested_by_id").cast("string")))
    return rows.select("request_id", "vendor_id", "vendor_name", "vendor_location", "item_id", "item_name",
                       "requested_count", requester.alias("requested_by"), "request_date",
                       F.coalesce("count", F.lit(0)).cast("long").alias("current_stock"))


def restock_queue(requests: DataFrame, vendors: DataFrame, items: DataFrame,
                  viewer_location: int | None = None) -> DataFrame:
    """All requests with names: pending first, then newest; scoped by the location stored on the request."""
    rows = (requests.join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left")
            .join(items.select("item_id", "item_name"), "item_id", "left"))
    if viewer_location is not None:
        rows = rows.filter(F.col("location_id") == viewer_location)
    rows = rows.select("request_id", "vendor_id", "vendor_name", "item_id", "item_name", "requested_count",
                       "requested_by_id", "location_id", "request_date", "status")
    pending_first = F.when(F.col("status") == "Pending", 0).otherwise(1)
    return global_position(rows, [pending_first, F.col("request_date").desc(), F.col("request_id").desc()],
                           "position")


def restock_start(inventory: DataFrame, requests: DataFrame) -> DataFrame:
    """Per (vendor, item): stored count, levels, and the lowest pending request (id and quantity)."""
    pending = pending_requests(requests).groupBy("vendor_id", "item_id").agg(
        F.min_by(F.struct("request_id", "requested_count"), "request_id").alias("_p"))
    return inventory.select("vendor_id", "item_id", F.col("count").alias("start_count"), "min_count", "def_count") \
        .join(pending, ["vendor_id", "item_id"], "left").select(
        "vendor_id", "item_id", "start_count", "min_count", "def_count",
        F.col("_p.request_id").alias("pending_request_id"), F.col("_p.requested_count").alias("start_pending"))


def restock_fold(changes: DataFrame, start: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply stock removals in seq order with the auto-restock rule.

    A removal fires when both levels are set and the new count is under the
    minimum. With nothing pending the first firing creates a request for
    ``def_count - count``; afterwards (or when one was pending from the start)
    each firing removal adds its decrement. Removals of shelved pairs
    only; non-positive quantities are ignored. Pairs with very many removals are spread over tasks.
    Returns (one row per removal: count_after, pending_after, action;
    one row per touched pair: count, pending, pending_request_id, and the seq that created a request).
    """
    removed = changes.filter(F.col("quantity") > 0).select("seq", "vendor_id", "item_id", "quantity")
    pair = ["vendor_id", "item_id"]
    start = start.select(*pair, "start_count", "min_count", "def_count", "start_pending", "pending_request_id")

    def take(state: tuple | None, quantity: int) -> tuple:
        if state is None:
            return None, (False, None, None, None, None)
        count, least, target, pending, request = state
        count, action = None if count is None else count - quantity, None
        if None not in (count, least, target) and count < least:
            action = "created" if pending is None else "grown"
            pending = target - count if pending is None else pending + quantity
        return (count, least, target, pending, request), (True, count, pending, action, request)

    results = "_shelved boolean, count_after long, pending_after long, action string, pending_request_id long"
    busy = busy_keys(removed, pair)
    if busy.isEmpty():
        per_change = fold_per_key(removed, start, pair, "seq", "quantity", take, results).filter("_shelved").drop("_shelved")
    else:
        calm = fold_per_key(removed.join(F.broadcast(busy), pair, "left_anti"), start, pair, "seq", "quantity", take, results)
        per_change = calm.filter("_shelved").drop("_shelved").unionByName(
            _restock_in_blocks(removed.join(F.broadcast(busy), pair, "left_semi"), start))
    per_change = stored(per_change)
    final = per_change.groupBy(*pair).agg(
        F.max_by("count_after", "seq").alias("count"), F.max_by("pending_after", "seq").alias("pending"),
        F.max("pending_request_id").alias("pending_request_id"),
        F.min(F.when(F.col("action") == "created", F.col("seq"))).alias("created_seq"))
    return per_change, final


def _restock_in_blocks(removed: DataFrame, start: DataFrame) -> DataFrame:
    """Removals as in ``restock_fold``, for pairs with very many of them.

    Because counts only fall, the pending quantity is the running sum of firing decrements on top of the
    starting quantity, or ``def_count - count`` once a request was created: running sums that split a pair over tasks.
    """
    pair = ["vendor_id", "item_id"]
    rows = join_per_key(into_blocks(removed, pair, "seq"), start.withColumn("_shelved", F.lit(True)), pair).filter("_shelved")
    rows = (running(rows, pair, "seq", _removed=("sum", F.col("quantity")))
            .withColumn("count_after", F.col("start_count") - F.col("_removed"))
            .withColumn("_fires", F.col("min_count").isNotNull() & F.col("def_count").isNotNull()
                        & (F.col("count_after") < F.col("min_count"))))
    rows = running(rows, pair, "seq", _fired=("sum", F.col("_fires").cast("int")),
                   _grown=("sum", F.when(F.col("_fires"), F.col("quantity"))))
    had = F.col("start_pending").isNotNull()
    pending_after = (F.when(had, F.col("start_pending") + F.col("_grown"))
                     .when(F.col("_fired") > 0, F.col("def_count") - F.col("count_after")))
    first_fire = F.col("_fires") & (F.col("_fired") == 1)
    action = F.when(~F.col("_fires"), F.lit(None)).when(~had & first_fire, "created").otherwise("grown")
    return rows.select("seq", *pair, "quantity", F.col("count_after").cast("long"),
                       pending_after.cast("long").alias("pending_after"), action.alias("action"), "pending_request_id")


def auto_restock(inventory: DataFrame, changes: DataFrame, requests: DataFrame, vendors: DataFrame | None = None,
                 as_of: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Create or grow pending restock requests as stock decreases pass the reorder point.

    ``changes``: (seq, vendor_id, item_id, quantity) units removed. Growth goes
    to the lowest pending request of the pair; a created request has no
    requester, the shop's location and the ``as_of`` date.
    Returns (requests after, stock after).
    """
    _, final = restock_fold(changes, restock_start(inventory, requests))
    final = stored(final)
    grown = final.filter(F.col("pending_request_id").isNotNull()).select("pending_request_id", F.col("pending").alias("_qty"))
    created = final.filter(F.col("pending_request_id").isNull() & F.col("pending").isNotNull()).select(
        "vendor_id", "item_id", F.col("pending").alias("requested_count"), F.col("created_seq").alias("_first_seq"))
    top = requests.agg(F.coalesce(F.max("request_id"), F.lit(0))).first()[0]
    created = global_position(created, [F.col("_first_seq"), F.col("vendor_id"), F.col("item_id")], "_pos")
    if vendors is not None:
        created = created.join(vendors.select("vendor_id", "location_id"), "vendor_id", "left")
    else:
        created = created.withColumn("location_id", F.lit(None).cast("long"))
    new_requests = created.select(
        (F.lit(top) + F.col("_pos")).cast("long").alias("request_id"),
        F.concat_ws("-", F.lit("auto"), F.col("vendor_id").cast("string"), F.col("item_id").cast("string"),
                    F.col("_first_seq").cast("string")).alias("public_request_id"),
        "vendor_id", "item_id", F.col("requested_count").cast("long"),
        F.lit(None).cast("long").alias("requested_by_id"), F.col("location_id").cast("long"),
        (F.to_date(F.lit(as_of)) if as_of else F.lit(None).cast("date")).alias("request_date"),
        F.lit("Pending").alias("status"))
    after = (requests.join(grown.withColumnRenamed("pending_request_id", "request_id"), "request_id", "left")
             .withColumn("requested_count", F.coalesce("_qty", "requested_count").cast("long"))
             .drop("_qty").select(*new_requests.columns).unionByName(new_requests))
    stock = (inventory.join(final.select("vendor_id", "item_id", F.col("count").alias("_new")),
                            ["vendor_id", "item_id"], "left")
             .withColumn("count", F.coalesce("_new", "count").cast("long")).drop("_new"))
    return after, stock


def destock(removals: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove units in request order: ``0 < n <= current count``; rejects consume nothing.

    Returns (one row per removal with status, reason and count after; stock after).
    """
    pair = ["vendor_id", "item_id"]
    folded = ordered_debit(removals.dropDuplicates(["seq"]), inventory.select(*pair, F.col("count").alias("balance")), pair,
                           "quantity", busy_keys(removals, pair))
    reason = (F.when(~F.col("known"), "not_shelved")
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
              .when(~F.col("accepted"), "insufficient_stock"))
    result = folded.select("seq", *pair, "quantity", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status"),
                           reason.alias("reason"),
                           F.when(F.col("known") & (F.col("quantity") > 0), F.col("balance_after")).alias("count_after"))
    used = result.filter(F.col("status") == "accepted").groupBy("vendor_id", "item_id").agg(
        F.sum("quantity").alias("_used"))
    stock = (inventory.join(used, ["vendor_id", "item_id"], "left")
             .withColumn("count", (F.col("count") - F.coalesce("_used", F.lit(0))).cast("long")).drop("_used"))
    return result, stock


def checkout_baskets(lines: DataFrame, inventory: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Debit stock for sale baskets in order; an unshelved item or short stock fails the whole basket.

    ``lines``: seq, basket_id, vendor_id, item_id, quantity. Baskets are taken
    in the order of their first line. Lines without a positive quantity are
    skipped; a basket left with no lines or with an unshelved item fails on its
    own, and a failed basket takes nothing. Each task takes the baskets of its shops one after another. Shops with
    very many baskets or shelves, and shops that share a basket, are settled in rounds spread over tasks instead.
    Returns (one row per basket, stock after). ``sold`` lists an accepted
    basket's lines with price and subtotal; ``total`` is their sum.
    """
    pair = ["vendor_id", "item_id"]
    # A product that is listed several times is sold once, and shown with each of its prices.
    prices = items.groupBy("item_id").agg(F.collect_list(F.struct("price")).alias("prices"))
    priced = lines.dropDuplicates(["seq"]).join(prices, "item_id", "left")
    line, shops = F.struct("seq", *pair, "quantity", "prices"), F.count("vendor_id")
    baskets = stored(priced.groupBy("basket_id").agg(
        F.min("seq").alias("first_seq"), F.min_by("vendor_id", "seq").alias("_bvendor"), F.count(F.lit(1)).alias("lines"),
        (F.coalesce(F.min("vendor_id") != F.max("vendor_id"), F.lit(False)) | ((shops > 0) & (shops < F.count(F.lit(1)))))
        .alias("_across"),
        F.sort_array(F.collect_list(F.when(F.col("quantity") > 0, line))).alias("_wanted")).withColumnRenamed("_bvendor", "vendor_id"))
    shelved = inventory.select(*pair, "count").dropna(subset=pair)
    shared = baskets.filter("_across").select(F.explode("_wanted.vendor_id").alias("vendor_id"))
    busy = busy_keys(baskets.select("vendor_id").unionByName(shelved.select("vendor_id")), ["vendor_id"])
    tangled = stored(shared.unionByName(busy).distinct().withColumn("_tangled", F.lit(True)))
    shelves = shelved.groupBy("vendor_id").agg(F.collect_list(F.struct("item_id", "count")).alias("shelves"))

    def take(state: tuple | None, asked: list[dict]) -> tuple:
        if not asked:
            return state, ("empty_basket",)
        left = state[0] if state else {}
        if isinstance(left, list):
            left = {shelf["item_id"]: shelf["count"] for shelf in left}
        need = {}
        for one in asked:
            need[one["item_id"]] = need.get(one["item_id"], 0) + one["quantity"]
        if any(item not in left for item in need):
            reason = "not_shelved"
        elif any(left[item] is None or count > left[item] for item, count in need.items()):
            reason = "short_stock"
        else:
            reason = None
            for item, count in need.items():
                left[item] -= count
        return (left,) if state else None, (reason,)

    def in_order(some: DataFrame) -> DataFrame:
        asked = F.transform("_wanted", lambda one: F.struct(one["item_id"].alias("item_id"), one["quantity"].alias("quantity")))
        return fold_per_key(some.withColumn("_asked", asked), shelves, ["vendor_id"], "first_seq", "_asked", take,
                            "reason string").drop("_asked")

    if tangled.isEmpty():
        decided = in_order(baskets)
    else:
        marked = baskets.join(F.broadcast(tangled), "vendor_id", "left").withColumn(
            "_tangled", F.col("_across") | F.col("_tangled").isNotNull())
        decided = in_order(marked.filter(~F.col("_tangled")).drop("_tangled")).unionByName(
            _checkout_in_rounds(marked.filter("_tangled").drop("_tangled"), shelved))
    decided = stored(decided)
    ok = F.col("reason").isNull()
    unpriced = F.array(F.struct(F.lit(None).cast(items.schema["price"].dataType).alias("price")))
    sold = F.when(ok, F.sort_array(F.flatten(F.transform("_wanted", lambda one: F.transform(
        F.coalesce(one["prices"], unpriced), lambda listed: F.struct(
            one["seq"].alias("seq"), one["item_id"].alias("item_id"), one["quantity"].alias("quantity"),
            listed["price"].alias("price"),
            (one["quantity"] * F.coalesce(listed["price"], F.lit(0))).cast("decimal(20,2)").alias("subtotal")))))))
    add = lambda kind, name: F.aggregate("sold", F.lit(0).cast(kind), lambda total, one: (total + one[name]).cast(kind))
    result = decided.withColumn("sold", sold).select(
        "basket_id", "vendor_id", "first_seq", F.when(ok, "accepted").otherwise("rejected").alias("status"), "reason",
        F.col("lines").cast("long"), F.coalesce(add("long", "quantity"), F.lit(0)).cast("long").alias("units"),
        add("decimal(20,2)", "subtotal").alias("total"), "sold")
    taken = (decided.filter(ok).select(F.explode("_wanted").alias("one")).select("one.*")
             .groupBy(*pair).agg(F.sum("quantity").alias("_taken")))
    after = (inventory.join(taken, pair, "left")
             .withColumn("count", (F.col("count") - F.coalesce("_taken", F.lit(0))).cast("long")).drop("_taken"))
    return result, after


def _checkout_in_rounds(baskets: DataFrame, shelved: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL if accepted) to ``baskets`` without gathering a shop's baskets anywhere.

    Running totals per (shop, item) in basket order assume every earlier basket is accepted, the most stock they could use:

    1. a basket needing more of an item than is left now never fits later
       (stock only falls): it fails;
    2. a basket whose running totals stay within stock on all its items fits
       whatever happens to earlier baskets (a failure only leaves more): it is
       accepted;
    3. a basket that overdraws an item while every earlier basket on that item
       was accepted in step 2 overdraws it for certain: it fails.

    Stock falls by the accepted needs and the undecided baskets go to the next
    round. The earliest undecided basket is always settled, so the rounds end;
    they are few because most baskets are settled by the first one.
    """
    pair = ["vendor_id", "item_id"]
    wanted = baskets.select("basket_id", "first_seq", F.explode("_wanted").alias("one")).select(
        "basket_id", "first_seq", *[f"one.{c}" for c in [*pair, "quantity"]])
    need = stored(wanted.groupBy("basket_id", "first_seq", *pair).agg(F.sum("quantity").alias("need"))
                  .join(shelved, pair, "left_outer").withColumn("_bare", F.col("count").isNull()))
    bare = need.filter("_bare").select("basket_id").distinct()
    todo = need.join(bare, "basket_id", "left_anti").select("basket_id", "first_seq", *pair, "need")
    stock = shelved.select(*pair, F.col("count").alias("_left"))
    found = [bare.withColumn("_reason", F.lit("not_shelved"))]
    while not todo.isEmpty():
        cur = todo.join(stock, pair)
        hopeless = cur.filter(F.col("need") > F.col("_left")).select("basket_id").distinct()
        rest = cur.join(hopeless, "basket_id", "left_anti")
        upto = Window.partitionBy(*pair).orderBy("first_seq").rowsBetween(Window.unboundedPreceding, 0)
        rest = rest.withColumn("_over", F.sum("need").over(upto) > F.col("_left"))
        tainted = rest.groupBy("basket_id").agg(F.max(F.col("_over").cast("int")).alias("_tainted"))
        rest = rest.join(tainted, "basket_id")
        first_tainted = rest.filter(F.col("_tainted") == 1).groupBy(*pair).agg(
            F.min("first_seq").alias("_first_tainted"))
        # Each round's results are stored so that plans stay one round deep.
        rest = stored(rest.join(first_tainted, pair, "left"))
        failed = rest.filter(F.col("_over") & (F.col("first_seq") == F.col("_first_tainted"))).select("basket_id")
        verdicts = stored(rest.filter(F.col("_tainted") == 0).select("basket_id").distinct().withColumn(
            "_reason", F.lit(None).cast("string")).unionByName(
            failed.unionByName(hopeless).distinct().withColumn("_reason", F.lit("short_stock"))))
        found.append(verdicts)
        taken = rest.join(verdicts.filter("_reason IS NULL"), "basket_id", "left_semi").groupBy(*pair).agg(
            F.sum("need").alias("_taken"))
        stock = stored(stock.join(taken, pair, "left").select(*pair, (F.col("_left") - F.coalesce("_taken", F.lit(0))).alias("_left")))
        todo = stored(todo.join(verdicts, "basket_id", "left_anti"))
    reason = F.when(F.size("_wanted") == 0, "empty_basket").otherwise(F.col("_reason"))
    return baskets.join(reduce(DataFrame.unionByName, found), "basket_id", "left").withColumn("reason", reason).drop("_reason")


def submit_restock_requests(events: DataFrame, requests: DataFrame, vendors: DataFrame
                            ) -> tuple[DataFrame, DataFrame]:
    """Record new manual requests and apply permitted edits to pending ones.

    ``events``: seq, ts, action ('new' or 'edit'), restock_id (edits), actor_id,
    actor_role, actor_location, vendor_id, item_id, quantity. New requests are
    stamped with the vendor's location and the event's date. An edit needs a
    Pending request, a quantity of at least 1, and an Admin, Park Manager, the
    Location Manager of the request's location or the original requester; the
    last permitted edit of a request wins. Returns (requests after, rejected events).
    """
    ev = events.dropDuplicates(["seq"])
    loc = vendors.select("vendor_id", F.col("location_id").alias("_vloc"), F.lit(True).alias("_vendor"))
    new = ev.filter(F.col("action") == "new").join(loc, "vendor_id", "left")
    new_bad = (F.when(F.col("_vendor").isNull(), "unknown_vendor")
               .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity"))
    new = new.withColumn("reason", new_bad)
    top = requests.agg(F.coalesce(F.max("request_id"), F.lit(0))).first()[0]
    created = global_position(new.filter(F.col("reason").isNull()), [F.col("seq")], "_pos").select(
        (F.lit(top) + F.col("_pos")).cast("long").alias("request_id"),
        F.concat(F.lit("req-"), F.col("seq").cast("string")).alias("public_request_id"),
        "vendor_id", "item_id", F.col("quantity").cast("long").alias("requested_count"),
        F.col("actor_id").alias("requested_by_id"), F.col("_vloc").alias("location_id"),
        F.to_date("ts").alias("request_date"), F.lit("Pending").alias("status"))
    edits = ev.filter(F.col("action") == "edit").join(
        requests.select(F.col("request_id").alias("restock_id"), F.col("status").alias("_status"),
                        F.col("location_id").alias("_rloc"), F.col("requested_by_id").alias("_by")),
        "restock_id", "left")
    allowed = (F.col("actor_role").isin("Admin", "Park Manager")
               | ((F.col("actor_role") == "Location Manager") & (F.col("actor_location") == F.col("_rloc")))
               | (F.col("actor_id") == F.col("_by")))
    edit_bad = (F.when(F.col("_status").isNull(), "unknown_request")
                .when(F.col("_status") != "Pending", "not_pending")
                .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity")
                .when(~F.coalesce(allowed, F.lit(False)), "not_permitted"))
    edits = edits.withColumn("reason", edit_bad)
    last = edits.filter(F.col("reason").isNull()).groupBy("restock_id").agg(
        F.max_by("quantity", "seq").alias("_qty"))
    after = (requests.join(last.withColumnRenamed("restock_id", "request_id"), "request_id", "left")
             .withColumn("requested_count", F.coalesce("_qty", "requested_count").cast("long")).drop("_qty")
             .select(*created.columns).unionByName(created))
    rejected = (new.filter(F.col("reason").isNotNull()).select("seq", "action", "reason")
                .unionByName(edits.filter(F.col("reason").isNotNull()).select("seq", "action", "reason")))
    return after, rejected


def settle_restock_requests(decisions: DataFrame, requests: DataFrame, inventory: DataFrame, vendors: DataFrame
                            ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply approve/reject decisions: approval adds the quantity to stock, shelving the item if needed.

    ``decisions``: seq, request_id, decision ('approve' or 'reject'), actor_role,
    actor_location. The first permitted decision on a Pending request wins;
    Location Managers decide only for shops at their location; deciding a
    request that is no longer pending is refused. A newly shelved item gets the
    default levels (minimum 10, target 50). Returns (requests after, stock
    after, one row per decision with its outcome).
    """
    d = decisions.dropDuplicates(["seq"])
    req = requests.select("request_id", F.col("status").alias("_status"), "vendor_id", "item_id", "requested_count")
    vloc = vendors.select("vendor_id", F.col("location_id").alias("_vloc"))
    j = d.join(req, "request_id", "left").join(vloc, "vendor_id", "left")
    permitted = (F.col("actor_role").isin("Admin", "Park Manager")
                 | ((F.col("actor_role") == "Location Manager") & (F.col("actor_location") == F.col("_vloc"))))
    reason = (F.when(F.col("_status").isNull(), "unknown_request")
              .when(F.col("_status") != "Pending", "not_pending")
              .when(~F.col("decision").isin("approve", "reject"), "bad_decision")
              .when(~F.coalesce(permitted, F.lit(False)), "not_permitted"))
    j = j.withColumn("_reason", reason)
    first = j.filter(F.col("_reason").isNull()).groupBy("request_id").agg(F.min("seq").alias("_first"))
    outcome = j.join(first, "request_id", "left").select(
        "seq", "request_id", "decision",
        F.coalesce(F.col("_reason"), F.when(F.col("seq") != F.col("_first"), F.lit("already_decided"))).alias("reason"),
        "vendor_id", "item_id", "requested_count")
    outcome = outcome.withColumn("status", F.when(F.col("reason").isNull(), "applied").otherwise("refused"))
    applied = outcome.filter(F.col("status") == "applied")
    new_status = applied.select("request_id", F.when(F.col("decision") == "approve", "Approved")
                                .otherwise("Rejected").alias("_new"))
    after = (requests.join(new_status, "request_id", "left")
             .withColumn("status", F.coalesce("_new", "status")).drop("_new"))
    added = applied.filter(F.col("decision") == "approve").groupBy("vendor_id", "item_id").agg(
        F.sum("requested_count").alias("_add"))
    stock = upsert(inventory, added.withColumnRenamed("_add", "count"), ["vendor_id", "item_id"], "add", ["count"],
                   {"min_count": DEFAULT_MIN, "def_count": DEFAULT_TARGET})
    return after, stock, outcome.select("seq", "request_id", "decision", "status", "reason")
