"""The shop log: stocktakes, deliveries, sale baskets and removals replayed into stock.

A request is the log's rows alike in ``request_id``, ``kind`` and ``vendor_id``. It takes effect
whole, in the order of the requests' lowest ``seq``, or is rejected whole and changes nothing.
Redelivered rows share a ``seq`` and count once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import BLOCK, into_blocks, running

SHELF = ["vendor_id", "item_id"]
MIN_COUNT, DEF_COUNT = 10, 50  # reorder point and target level where a stocktake sets none
TAKES = ["sale", "removal"]
KINDS = ["count", "delivery", *TAKES]


@dataclass
class Replay:
    """Results of a replayed log.

    ``lines``: kept lines of all requests with the request's ``first_seq``.
    ``requests``: one row per request with ``first_seq``, status and reason.
    ``stock``: one row per shelf with final stock, units moved, levels and units due.
    """

    lines: DataFrame
    requests: DataFrame
    stock: DataFrame


def level(column: str, default: int) -> F.Column:
    """A stored stock level, or its default where it is NULL or 0."""
    return F.when(F.coalesce(F.col(column), F.lit(0)) == 0, F.lit(default)).otherwise(F.col(column)).cast("long")


def replay(log: DataFrame, shops: DataFrame, products: DataFrame) -> Replay:
    """Decide every request of the log and derive each shelf's stock.

    Lines without a positive quantity are skipped; a count may be 0. A count sets the
    item's stock and levels (its highest ``seq`` wins), a delivery adds, and both shelve the item. Sales and
    removals need every item shelved with enough stock. No stock is ever negative.
    An empty log gives empty results.
    """
    request = ["request_id", "kind", "vendor_id"]
    rows = log.select("seq", *request, "item_id", "quantity", "min_count", "def_count").dropDuplicates(["seq"])
    heads = rows.groupBy(*request).agg(F.min("seq").alias("first_seq"))
    kept = F.coalesce(F.col("quantity") > 0, F.lit(False)) | ((F.col("kind") == "count") & (F.col("quantity") == 0))
    lines = (rows.filter(kept).join(products.select("item_id", F.lit(True).alias("_item")), "item_id", "left")
             .join(heads, request).checkpoint(eager=True))
    checked = (heads.join(lines.groupBy("first_seq").agg(F.count_if(F.col("_item").isNull()).alias("_strangers")),
                          "first_seq", "left")
               .join(shops.select("vendor_id", F.lit(True).alias("_shop")), "vendor_id", "left")
               .select("first_seq", *request, F.when(~F.col("kind").isin(KINDS), "unknown_kind")
                       .when(F.col("_strangers").isNull(), "no_lines")
                       .when(F.col("_shop").isNull(), "unknown_shop")
                       .when(F.col("_strangers") > 0, "unknown_item").alias("_static")))
    sound = checked.filter(F.col("_static").isNull()).select("first_seq")
    last = F.struct("seq", "quantity", "min_count", "def_count")
    moves = (lines.join(sound, "first_seq", "left_semi").groupBy("first_seq", "kind", *SHELF)
             .agg(F.sum("quantity").alias("_sum"), F.max(last).alias("_last")))
    counted = F.col("kind") == "count"
    moves = moves.select("first_seq", "kind", *SHELF, F.when(counted, F.col("_last.quantity")).otherwise(F.col("_sum"))
                         .alias("units"), "_last.min_count", "_last.def_count")
    moves = into_blocks(moves, ["vendor_id"], "first_seq")  # which also keeps each shelf in order
    # A stocktake starts a new epoch of its shelf: what happened before no longer matters for the stock.
    brings = ~F.col("kind").isin(TAKES)
    moves = running(moves, SHELF, "first_seq", epoch=("sum", counted.cast("int")), _shelved=("sum", brings.cast("int"))) \
        .checkpoint(eager=True)
    decided = decide_takes(moves)
    moves = moves.join(decided, "first_seq", "left").withColumn("_ok", brings | F.coalesce("accepted", F.lit(False)))
    unshelved = moves.filter(F.col("_shelved") == 0).select("first_seq").distinct().withColumn("_bare", F.lit(True))
    reason = F.coalesce("_static", F.when(~F.coalesce("accepted", F.lit(True)),
                                          F.when(F.col("_bare"), "not_shelved").otherwise("short_stock")))
    requests = (checked.join(decided, "first_seq", "left").join(unshelved, "first_seq", "left")
                .select("first_seq", *request, F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                        reason.alias("reason")))
    return Replay(lines.drop("_item"), requests, shelf_totals(moves.filter("_ok")))


def decide_takes(moves: DataFrame) -> DataFrame:
    """Accept or reject every sale and removal: (first_seq, accepted).

    Each round settles requests in two ways. Everywhere, the stock that a request finds is bounded:
    the upper bound leaves out all undecided requests, the lower one takes them all off, though never below
    zero. A request within the lower bound on all its items is accepted, one above an upper bound is
    rejected. In addition each shop's first block of undecided requests, before which all is
    settled, is replayed in order; a block is one partition of a distributed sort, so a busy shop never fills a task.
    What remains is sorted into blocks again, without the shelves that have nothing undecided since their
    last stocktake. A log that fits one block takes one round.
    """
    keys = [*SHELF, "epoch"]
    takes = F.col("kind").isin(TAKES)
    live = moves.select("first_seq", *keys, BLOCK, F.when(takes, 0).otherwise(F.col("units")).alias("_in"),
                        F.when(takes, F.col("units")).otherwise(0).alias("_out"), takes.alias("_open"))

    def replay_block(rows: pd.DataFrame) -> pd.DataFrame:
        taken, verdicts = {}, []
        rows = rows.sort_values("first_seq")
        for first_seq, lines in groupby(zip(rows["first_seq"], rows["item_id"], rows["epoch"], rows["_out"], rows["_high"]),
                                        key=lambda line: line[0]):
            lines = list(lines)
            fits = all(out <= high - taken.get((item, epoch), 0) for _, item, epoch, out, high in lines)
            verdicts.append((first_seq, fits))
            if fits:
                for _, item, epoch, out, _ in lines:
                    taken[item, epoch] = taken.get((item, epoch), 0) + out
        return pd.DataFrame(verdicts, columns=["first_seq", "accepted"])

    found = []
    while True:
        settled = F.when(F.col("_open"), 0).otherwise(F.col("_out"))
        bounds = running(live, keys, "first_seq", _low=("sum", F.col("_in") - F.col("_out")),
                         _high=("sum", F.col("_in") - settled))
        bounds = running(bounds, keys, "first_seq", own=False, _floor=("min", F.col("_low"))).filter("_open") \
            .checkpoint(eager=True)
        fits = F.col("_low") >= F.least(F.lit(0), F.col("_floor"))
        bounded = (bounds.groupBy("first_seq")
                   .agg(F.bool_and(fits).alias("_fits"), F.bool_or(F.col("_out") > F.col("_high")).alias("_short"))
                   .filter(F.col("_fits") | F.col("_short")).select("first_seq", (~F.col("_short")).alias("accepted")))
        heads = bounds.groupBy("vendor_id").agg(F.min(BLOCK).alias(BLOCK))
        replayed = (bounds.join(heads, ["vendor_id", BLOCK], "left_semi").groupBy("vendor_id", BLOCK)
                    .applyInPandas(replay_block, "first_seq long, accepted boolean"))
        verdicts = bounded.unionByName(replayed).distinct().checkpoint(eager=True)
        found.append(verdicts)
        live = live.join(verdicts, "first_seq", "left").filter(F.coalesce("accepted", F.lit(True)))
        live = live.withColumn("_open", F.col("_open") & F.col("accepted").isNull()).drop("accepted", BLOCK)
        waiting = live.filter("_open").select(*keys).distinct()
        live = into_blocks(live.join(waiting, keys, "left_semi"), ["vendor_id"], "first_seq")
        if live.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def shelf_totals(moves: DataFrame) -> DataFrame:
    """Final stock, units moved, levels and units due per shelf, from its accepted moves."""
    units = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("units"))), F.lit(0)).cast("long")
    signed = F.when(F.col("kind").isin(TAKES), -F.col("units")).otherwise(F.col("units"))
    levels = F.max(F.when(F.col("kind") == "count", F.struct("epoch", "min_count", "def_count")))
    epochs = moves.groupBy(*SHELF, "epoch").agg(
        F.sum(signed).alias("_stock"), units("sale").alias("_sold"), units("removal").alias("_removed"),
        units("delivery").alias("_delivered"), levels.alias("_levels"))
    shelves = epochs.groupBy(*SHELF).agg(
        F.max_by("_stock", "epoch").cast("long").alias("stock"), F.sum("_sold").alias("units_sold"),
        F.sum("_removed").alias("units_removed"), F.sum("_delivered").alias("units_delivered"),
        F.max("_levels").alias("_levels"))
    shelves = shelves.select("*", "_levels.min_count", "_levels.def_count").drop("_levels")
    shelves = shelves.withColumn("min_count", level("min_count", MIN_COUNT)).withColumn("def_count", level("def_count", DEF_COUNT))
    due = F.when(F.col("stock") < F.col("min_count"), F.greatest(F.lit(0), F.col("def_count") - F.col("stock"))).otherwise(0)
    return shelves.withColumn("restock_due", due.cast("long"))


def baskets(done: Replay, products: DataFrame) -> DataFrame:
    """Accepted sale lines with price, subtotal and basket total; an item without a price costs nothing."""
    sold = done.requests.filter((F.col("kind") == "sale") & (F.col("status") == "accepted")).select("first_seq")
    priced = (done.lines.join(sold, "first_seq", "left_semi").join(products.select("item_id", "item_type", "price"), "item_id")
              .withColumn("subtotal", (F.col("quantity") * F.coalesce("price", F.lit(0))).cast("decimal(20,2)")))
    totals = priced.groupBy("first_seq").agg(F.sum("subtotal").cast("decimal(20,2)").alias("basket_total"))
    return priced.join(totals, "first_seq").select("first_seq", "request_id", "seq", *SHELF, "item_type", "quantity", "price",
                                                   "subtotal", "basket_total")


def vendor_sales(sold: DataFrame, shops: DataFrame) -> DataFrame:
    """Baskets, units and revenue per shop and product type, from the lines of ``baskets``."""
    # A basket's lines of one type are added up first, so that baskets are counted without a distinct.
    per_basket = sold.groupBy("vendor_id", "item_type", "first_seq").agg(
        F.sum("quantity").alias("_units"), F.sum("subtotal").alias("_revenue"))
    totals = per_basket.groupBy("vendor_id", "item_type").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"))
    return totals.join(shops.select("vendor_id", "vendor_name"), "vendor_id").select(
        "vendor_id", "vendor_name", "item_type", "baskets", "units", "revenue")


def stock_board(stock: DataFrame, shops: DataFrame, employees: DataFrame) -> DataFrame:
    """Stock figures of the shops that each viewer may see.

    Admins and Park Managers see every shop, Location Managers and Staff those of their own location.
    Stock is added up per location once; each viewer then takes one row of it.
    """
    low = F.col("stock") < 10
    per_shop = stock.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("stock_rows"), F.count_if(F.col("stock") == 0).alias("out_of_stock"),
        F.count_if(low).alias("low_stock"), F.count_if(F.col("restock_due") > 0).alias("restocks_due"),
        F.sum("restock_due").alias("units_due"))
    figures = ["stock_rows", "out_of_stock", "low_stock", "restocks_due", "units_due"]
    shop_rows = shops.select("vendor_id", "location_id").join(per_shop, "vendor_id", "left")
    # Each shop counts in the scope of the whole park and in that of its own location.
    scopes = F.array_compact(F.array(F.lit("park"), F.col("location_id").cast("string")))
    board = shop_rows.withColumn("scope", F.explode(scopes)).groupBy("scope").agg(
        F.count(F.lit(1)).alias("shops"), *[F.sum(c).alias(c) for c in figures])
    role = F.col("employee_type")
    viewers = employees.filter(F.col("is_active") & role.isin("Admin", "Park Manager", "Location Manager", "Staff")).select(
        F.col("employee_id").alias("viewer_id"),
        F.when(role.isin("Admin", "Park Manager"), "park").otherwise(F.col("location_id").cast("string")).alias("scope"))
    return viewers.join(board, "scope", "left").select(
        "viewer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["shops", *figures]])
