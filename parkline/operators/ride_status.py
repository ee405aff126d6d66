"""Ride status under weather closures and work-order events.

Weather: only an inserted closure with no end shuts rides (OPEN becomes
WEATHER CLOSURE); ending any closure reopens every weather-closed ride, even
while another closure is still open. BROKEN and CLOSED rides never change.
The input must be a change log (old and new values), not the final intervals.

Work orders: a report or reopen sets the ride BROKEN; a completion sets the
ride to the status it names (OPEN or CLOSED) even if other orders are open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOVABLE = ["OPEN", "WEATHER CLOSURE"]


def weather_transitions(changes: DataFrame) -> DataFrame:
    """Classify weather changes: 'close', 'reopen' or nothing.

    ``changes``: seq, weather_id, op ('insert' or 'update'), old_end_time,
    new_end_time, old_closure, new_closure.
    """
    close = (F.col("op") == "insert") & F.col("new_end_time").isNull() & F.coalesce(F.col("new_closure"), F.lit(False))
    reopen = ((F.col("op") == "update") & F.col("old_end_time").isNull() & F.col("new_end_time").isNotNull()
              & F.coalesce(F.col("old_closure"), F.lit(False)))
    return changes.withColumn("transition", F.when(close, "close").when(reopen, "reopen"))


def weather_ride_status(rides: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay weather changes over the rides.

    Every closure moves all OPEN rides together and every reopening moves all
    weather-closed rides together, so after the first transition all movable
    rides share one state: a ride's final status is set by the last transition.
    A transition changes rides only when it flips that shared state (or, for
    the first one, when rides are in its source status). The change log is one
    row per weather start or end, so ordering it is a small, bounded sort.
    Returns (rides with status before and after, one row per change with the
    number of rides it changed).
    """
    t = weather_transitions(changes).filter(F.col("transition").isNotNull())
    counts = rides.groupBy().agg(F.count_if(F.col("ride_status") == "OPEN").alias("_open"),
                                 F.count_if(F.col("ride_status") == "WEATHER CLOSURE").alias("_wc")).first()
    n_open, n_wc = counts["_open"], counts["_wc"]
    w = Window.orderBy("seq")
    prev = F.lag("transition").over(w)
    changed = (F.when(prev.isNull(), F.when(F.col("transition") == "close", F.lit(n_open)).otherwise(F.lit(n_wc)))
               .when(prev != F.col("transition"), F.lit(n_open + n_wc)).otherwise(F.lit(0)))
    per_change = t.select("seq", "weather_id", "transition", changed.cast("long").alias("rides_changed"))
    last = t.agg(F.max_by("transition", "seq").alias("_last"), F.max("seq").alias("_last_seq"))
    after = (F.when(F.col("ride_status").isin(*MOVABLE) & F.col("_last").isNotNull(),
                    F.when(F.col("_last") == "close", "WEATHER CLOSURE").otherwise("OPEN"))
             .otherwise(F.col("ride_status")))
    last_row = last.first()
    out = rides.select("ride_id", F.col("ride_status").alias("ride_status")).withColumn(
        "_last", F.lit(last_row["_last"]))
    return out.select("ride_id", F.col("ride_status").alias("status_before"), after.alias("status_after")), per_change


def apply_work_order_events(work_orders: DataFrame, rides: DataFrame, events: DataFrame
                            ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay report, reopen, complete and edit events; set each ride's status.

    ``events``: seq, maintenance_id, ride_id, action ('report', 'reopen',
    'complete', 'edit'), report_date, start_date, end_date, cost, ride_status,
    summary. Each column of an order takes its value from the last event that
    sets it (``max_by`` over seq); a ride takes the status of its last
    status-setting event. An event on an order that is neither stored nor
    reported by then is refused; columns that no event sets keep their stored
    values. Returns (orders after, rides after, refused events).
    """
    a = F.col("action")
    stored = work_orders.select("maintenance_id", F.lit(True).alias("_stored"))
    reported = events.filter(a == "report").groupBy("maintenance_id").agg(F.min("seq").alias("_reported"))
    judged = events.dropDuplicates(["seq"]).join(stored, "maintenance_id", "left").join(reported, "maintenance_id", "left")
    known = F.col("_stored").isNotNull() | F.coalesce(F.col("_reported") <= F.col("seq"), F.lit(False))
    e = judged.filter(known).select(*events.columns)
    refused = judged.filter(~known).select("seq", "maintenance_id", "action", F.lit("unknown_order").alias("reason"))

    def last(value, when):
        return F.max_by(F.struct(value.alias("v")), F.when(when, F.col("seq")))

    per_order = e.groupBy("maintenance_id").agg(
        F.max_by("ride_id", F.when(a == "report", F.col("seq"))).alias("_ride"),
        last(F.col("report_date"), a == "report").alias("_report"),
        last(F.col("start_date"), a == "complete").alias("_start"),
        last(F.when(a == "complete", F.col("end_date")), a.isin("complete", "reopen")).alias("_end"),
        last(F.col("cost"), a == "complete").alias("_cost"),
        last(F.col("summary"), a.isin("report", "edit")).alias("_summary"),
    )
    cols = work_orders.columns
    merged = work_orders.join(per_order, "maintenance_id", "full_outer").select(
        "maintenance_id",
        F.coalesce("ride_id", "_ride").alias("ride_id"),
        F.when(F.col("_report").isNotNull(), F.col("_report.v")).otherwise(F.col("report_date")).alias("report_date"),
        F.when(F.col("_start").isNotNull(), F.col("_start.v")).otherwise(F.col("start_date")).alias("start_date"),
        F.when(F.col("_end").isNotNull(), F.col("_end.v")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(F.col("_summary").isNotNull(), F.col("_summary.v")).otherwise(F.col("summary")).alias("summary"),
        F.when(F.col("_cost").isNotNull(), F.col("_cost.v")).otherwise(F.col("cost")).alias("cost"),
        *[c for c in cols if c not in ("maintenance_id", "ride_id", "report_date", "start_date", "end_date", "summary",
                                       "cost")],
    ).select(*cols)
    status_of = F.when(a.isin("report", "reopen"), F.lit("BROKEN")).when(a == "complete", F.col("ride_status"))
    ride_events = e.join(work_orders.select("maintenance_id", F.col("ride_id").alias("_known_ride")), "maintenance_id",
                         "left").withColumn("_rid", F.coalesce("_known_ride", "ride_id"))
    per_ride = ride_events.filter(status_of.isNotNull()).groupBy(F.col("_rid").alias("ride_id")).agg(
        F.max_by(status_of, "seq").alias("_status"), F.max("seq").alias("last_event_seq"))
    rides_after = rides.join(per_ride, "ride_id", "left").withColumn(
        "ride_status", F.coalesce("_status", "ride_status")).drop("_status")
    return merged, rides_after, refused


def apply_reassignments(work_orders: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay transfer proposals, direct reassignments, approvals and rejections.

    ``events``: seq, maintenance_id, action ('propose', 'reassign', 'approve',
    'reject'), actor_id, new_employee_id. A proposal is live until the next
    event on the order; approving promotes the live proposal, rejecting clears
    it, and either is refused when nothing is live (the previous event, or the
    stored pending value when there is none). A direct reassignment sets the
    technician and clears any proposal. Returns (orders after, events with
    outcome).
    """
    e = events.dropDuplicates(["seq"]).join(
        work_orders.select("maintenance_id", F.col("pending_employee_id").alias("_stored_pending"),
                           F.col("assignment_requested_by").alias("_stored_by")), "maintenance_id", "left")
    w = Window.partitionBy("maintenance_id").orderBy("seq")
    prev_action = F.lag("action").over(w)
    prev_value = F.lag("new_employee_id").over(w)
    live = F.when(prev_action.isNull(), F.col("_stored_pending")).when(prev_action == "propose", prev_value)
    e = e.withColumn("_live", live)
    outcome = (F.when(F.col("action").isin("approve", "reject") & F.col("_live").isNull(), "refused")
               .when(F.col("action").isin("propose", "reassign", "approve", "reject"), "applied")
               .otherwise("refused"))
    e = e.withColumn("outcome", outcome)
    sets_emp = F.when((F.col("action") == "reassign"), F.col("new_employee_id")).when(
        (F.col("action") == "approve") & (F.col("outcome") == "applied"), F.col("_live"))
    ok = e.filter(F.col("outcome") == "applied")
    per_order = ok.groupBy("maintenance_id").agg(
        F.max_by(F.struct(sets_emp.alias("v")), F.when(sets_emp.isNotNull(), F.col("seq"))).alias("_emp"),
        F.max_by(F.struct("action", "new_employee_id", "actor_id"), "seq").alias("_last"),
    )
    cols = work_orders.columns
    last_is_propose = F.col("_last.action") == "propose"
    orders = work_orders.join(per_order, "maintenance_id", "left").withColumn(
        "employee_id", F.when(F.col("_emp").isNotNull(), F.col("_emp.v")).otherwise(F.col("employee_id"))
    ).withColumn(
        "pending_employee_id", F.when(F.col("_last").isNull(), F.col("pending_employee_id"))
        .when(last_is_propose, F.col("_last.new_employee_id"))
    ).withColumn(
        "assignment_requested_by", F.when(F.col("_last").isNull(), F.col("assignment_requested_by"))
        .when(last_is_propose, F.col("_last.actor_id"))
    ).select(*cols)
    return orders, e.select("seq", "maintenance_id", "action", "actor_id", "new_employee_id", "outcome")


def next_status(status, kind: str, value):
    """One ride's status after one event.

    kind 'weather': value 'close' moves OPEN to WEATHER CLOSURE, 'reopen'
    moves WEATHER CLOSURE to OPEN; 'work_order': value is the status the event
    sets (BROKEN on a report or reopen, OPEN or CLOSED on completion);
    'manual': value is the new status.
    """
    if kind == "weather":
        if value == "close" and status == "OPEN":
            return "WEATHER CLOSURE"
        if value == "reopen" and status == "WEATHER CLOSURE":
            return "OPEN"
        return status
    if value is None:
        return status
    return value


def fan_out_events(events: DataFrame, rides: DataFrame) -> DataFrame:
    """Per-ride event log: weather events (no ride) are sent to every ride.

    ``events``: seq, kind, ride_id (NULL for weather), value. The fan-out is a
    join of the weather rows with the ride dimension on a constant scope key.
    """
    ride_ids = rides.select("ride_id", F.lit(1).alias("_scope"))
    weather = events.filter(F.col("kind") == "weather").drop("ride_id").withColumn("_scope", F.lit(1)) \
        .join(ride_ids, "_scope").drop("_scope")
    own = events.filter(F.col("kind") != "weather")
    return own.unionByName(weather.select(*own.columns))


def replay_ride_status(rides: DataFrame, events: DataFrame) -> DataFrame:
    """Batch twin of the live ride-status stream: every event's effect on every ride it reaches.

    Set-based: after any event a ride's status is its last direct setting (or
    its stored status), unless weather changes came after that setting and it
    was OPEN or WEATHER CLOSURE, in which case the last weather change decides
    (a closure gives WEATHER CLOSURE, a reopening OPEN). Running ``last`` values
    per ride give both, with no row-by-row fold.
    """
    log = fan_out_events(events.dropDuplicates(["seq"]), rides).join(
        rides.select("ride_id", F.col("ride_status").alias("_initial")), "ride_id")
    upto = Window.partitionBy("ride_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    is_weather = F.col("kind") == "weather"
    sets = F.when(~is_weather & F.col("value").isNotNull(), F.struct("seq", "value"))
    moves = F.when(is_weather, F.struct("seq", "value"))
    log = (log.withColumn("_set", F.last(sets, ignorenulls=True).over(upto))
           .withColumn("_move", F.last(moves, ignorenulls=True).over(upto)))
    base = F.coalesce(F.col("_set.value"), F.col("_initial"))
    weather_after = F.col("_move").isNotNull() & (F.col("_set").isNull() | (F.col("_move.seq") > F.col("_set.seq")))
    after = (F.when(weather_after & base.isin(*MOVABLE),
                    F.when(F.col("_move.value") == "close", F.lit("WEATHER CLOSURE")).otherwise(F.lit("OPEN")))
             .otherwise(base))
    log = log.withColumn("status_after", after)
    before = F.coalesce(F.lag("status_after").over(Window.partitionBy("ride_id").orderBy("seq")), F.col("_initial"))
    return log.select("seq", "ride_id", "kind", before.alias("status_before"), "status_after")
