"""Reports from change logs: how actions and incidents came to their current state.

Changes of a record are ordered by ``changed_at``, then ``change_id``.  A change that was delivered
twice has the same place in that order, so it never counts as another step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import count_where, date_lit, days_between, first_match, is_open, rounded_ratio_2dp
from riskloom.plans.actions import test_key, trace_actions
from riskloom.plans.risks import risk_base
from riskloom.sources.registers import Registers


def place() -> Column:
    """Where a change lies in its record's history."""
    return F.struct("changed_at", "change_id")


def up_to(moment: str, as_of: dt.date) -> Column:
    """The moment is dated on or before ``as_of``."""
    return F.col(moment) < date_lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")


def action_units(r: Registers, *columns: str) -> DataFrame:
    """(action_id, ``columns``, business_unit) for each action in the register, copies once."""
    actions = r.issues_actions.select("action_id", "source_type", "linked_record_id", *columns).distinct()
    traced = trace_actions(actions, risk_base(r.risks, r.applications), r.controls, r.control_tests, r.incidents, r.applications)
    return traced.select("action_id", *columns, "business_unit").distinct()


def in_final_run(key: str, state: str, value: str) -> Column:
    """Whether a change belongs to the unbroken run of changes to ``value`` that its record ends with."""
    last_other = F.max(F.when(~F.col(state).eqNullSafe(value), place())).over(Window.partitionBy(key))
    return (F.col(state) == value) & (last_other.isNull() | (place() > last_other))


def final_run_start(changes: DataFrame, key: str, state: str, value: str) -> DataFrame:
    """(key, ``since``) for records whose last change has the state ``value``.

    ``since`` is when the unbroken run of such changes that ends there began, so a record that was
    reopened counts from its last closure.
    """
    return (changes.select(key, state, "changed_at", "change_id").withColumn("final", in_final_run(key, state, value)).filter("final")
            .groupBy(key).agg(F.min("changed_at").alias("since")))


def action_backlog(changes: DataFrame, r: Registers, dates: list[dt.date]) -> DataFrame:
    """Open and overdue actions per business unit at each month end in ``dates`` (consecutive, at least one).

    Each state of an action adds one where its open and its overdue time begin and takes one away where
    they end.  Running sums over these give every month, so no action is copied to each month.
    """
    months = len(dates)

    def month_of(day: Column) -> Column:
        """Position of the first month end on or after ``day``."""
        return (F.year(day) * 12 + F.month(day) - (dates[0].year * 12 + dates[0].month)).cast("int")

    at = F.greatest(month_of(F.col("changed_at")), F.lit(0))
    states = (changes.filter(up_to("changed_at", dates[-1])).groupBy("action_id", at.alias("start"))
              .agg(F.max_by(F.struct("status", "due_date"), place()).alias("s")))
    end = F.coalesce(F.lead("start").over(Window.partitionBy("action_id").orderBy("start")), F.lit(months))
    late = F.greatest(F.col("start"), month_of(F.date_add("s.due_date", 1)))
    states = states.withColumn("end", end).filter(is_open("s.status", P.CLOSED)).withColumn("late", late)
    is_late = F.col("s.due_date").isNotNull() & (F.col("late") < F.col("end"))

    def step(month: Column, open_: Column | int, overdue: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(open_).alias("open"), overdue.cast("int").alias("overdue"))

    steps = F.array(
        step(F.col("start"), 1, F.lit(0)), step(F.col("end"), -1, F.when(is_late, -1).otherwise(0)),
        step(F.when(is_late, F.col("late")).otherwise(F.lit(months)), 0, F.when(is_late, 1).otherwise(0)))
    unit = F.coalesce("business_unit", F.lit(P.FALLBACK_UNIT)).alias("business_unit")
    per_unit = (states.join(action_units(r), "action_id", "left").select(unit, F.explode(steps).alias("d"))
                .filter(F.col("d.month") < months)
                .groupBy("business_unit", "d.month").agg(F.sum("d.open").alias("open"), F.sum("d.overdue").alias("overdue")))
    so_far = Window.partitionBy("business_unit").orderBy("month")
    levels = per_unit.select(
        "business_unit", "month", F.coalesce(F.lead("month").over(so_far), F.lit(months)).alias("next"),
        F.sum("open").over(so_far).alias("open_actions"), F.sum("overdue").over(so_far).alias("overdue_actions"))
    return levels.filter("open_actions > 0").withColumn("month", F.explode(F.sequence("month", F.col("next") - 1))).select(
        F.get(F.array(*map(date_lit, dates)), F.col("month")).alias("as_of"), "business_unit", "open_actions", "overdue_actions")


def action_closure_lag(changes: DataFrame, r: Registers, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Days from due date to final closure per business unit and severity, and the share closed on time."""
    closed = final_run_start(changes.filter(up_to("changed_at", as_of)), "action_id", "status", P.CLOSED)
    due = action_units(r, "due_date", "severity").filter(F.col("due_date").isNotNull())
    lags = due.join(closed, "action_id").withColumn("lag", days_between("due_date", F.col("since").cast("date")))
    figures = lags.groupBy("business_unit", "severity").agg(
        F.count(F.lit(1)).alias("closed_actions"), count_where(F.col("lag") <= 0).alias("on_time_actions"),
        F.avg("lag").alias("avg_lag_days"), F.median("lag").alias("median_lag_days"))
    return figures.select("business_unit", "severity", "closed_actions", "on_time_actions",
                          rounded_ratio_2dp(F.col("on_time_actions"), F.col("closed_actions"), scale=100).alias("on_time_pct"),
                          "avg_lag_days", "median_lag_days")


def incident_resolution_trend(incidents: DataFrame, changes: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Incidents per month of opening and severity: resolved, open, beyond their SLA, and how long they took."""
    resolved = final_run_start(changes.filter(up_to("changed_at", as_of)), "incident_id", "state", "Resolved")
    opened = incidents.filter(up_to("opened_at", as_of)).select("incident_id", "severity", "sla_breached", "opened_at").distinct()
    seconds = (F.col("since") - F.col("opened_at")).cast("interval second").cast("decimal(20,6)").cast("double")
    is_resolved = F.col("since").isNotNull()
    return (opened.join(resolved, "incident_id", "left")
            .groupBy(F.trunc("opened_at", "month").alias("opened_month"), "severity").agg(
                F.count(F.lit(1)).alias("incidents"),
                count_where(is_resolved).alias("resolved_incidents"), count_where(~is_resolved).alias("open_incidents"),
                count_where(F.col("sla_breached") == 1).alias("sla_breached_incidents"),
                F.avg(seconds / 3600).alias("avg_hours_to_resolve"),
                F.max(F.when(~is_resolved, days_between(F.col("opened_at").cast("date"), date_lit(as_of)))).alias("oldest_open_days")))


def action_due_date_slippage(changes: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Actions whose due date was moved later: how often, how far, and whether only that keeps them on time."""
    due = F.col("due_date")
    earlier = Window.partitionBy("action_id").orderBy("changed_at", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    moved = days_between(F.last("due_date", ignorenulls=True).over(earlier), "due_date")
    per_action = changes.filter(up_to("changed_at", as_of)).withColumn("moved", moved).groupBy("action_id").agg(
        F.max_by("status", place()).alias("status"),
        F.min_by("due_date", F.when(due.isNotNull(), place())).alias("first_due_date"),
        F.max_by("due_date", F.when(due.isNotNull(), place())).alias("current_due_date"),
        count_where(F.col("moved") > 0).alias("extensions"),
        F.sum(F.greatest("moved", F.lit(0))).alias("days_extended"))
    hidden = is_open("status", P.CLOSED) & (F.col("first_due_date") < date_lit(as_of)) & (F.col("current_due_date") >= date_lit(as_of))
    return per_action.filter("extensions > 0").withColumn("hidden_overdue", F.coalesce(hidden, F.lit(False)))


def action_applications(r: Registers) -> DataFrame:
    """(action_id, application_id) for actions whose source record names an application, registered or not.

    Risk actions belong to the application of their risk, Control Test actions to that of the tested control's
    risk, and Incident PIR actions to that of their incident.
    """
    source = F.col("source_type")
    actions = r.issues_actions.select("action_id", "source_type", F.col("linked_record_id").alias("link")).filter(F.col("link").isNotNull())
    risks = r.risks.select("risk_id", "application_id").filter(F.col("application_id").isNotNull())
    of_risks = actions.filter(source == P.SOURCE_RISK).select("action_id", F.col("link").alias("risk_id"))
    of_tests = actions.filter(source == P.SOURCE_CONTROL_TEST).select("action_id", test_key(F.col("link")).alias("test_id")).filter("test_id IS NOT NULL")
    # Only the tests that actions name meet the controls.
    tests = r.control_tests.select("test_id", "control_id").join(of_tests.distinct(), "test_id")
    of_tests = tests.join(r.controls.select("control_id", "risk_id"), "control_id").select("action_id", "risk_id")
    of_incidents = actions.filter(source == P.SOURCE_INCIDENT).select("action_id", F.col("link").alias("incident_id")).join(
        r.incidents.select("incident_id", "application_id").filter(F.col("application_id").isNotNull()), "incident_id")
    linked = of_risks.union(of_tests).join(risks, "risk_id").select("action_id", "application_id")
    return linked.union(of_incidents.select("action_id", "application_id")).distinct()


def open_actions_at_incident(changes: DataFrame, r: Registers) -> DataFrame:
    """For each incident, the actions of its application that were open, and overdue, just before it began.

    Each state of an action adds one to its application when it begins to be open, or overdue, and takes one away
    when it ends.  Incidents lie on the same time line and read the running sums, so none meets the actions one by
    one.  Each day of an application is summed by itself, from what the days before it left over.
    """
    at, until = F.col("changed_at"), F.col("until")
    following = F.lead("changed_at").over(Window.partitionBy("action_id").orderBy("changed_at", "change_id"))
    late = F.date_add("due_date", 1).cast("timestamp_ntz")
    # At one moment a due date passes first, then incidents are read, then changes take effect.
    passes, reads, changes_at = 0, 1, 2

    def step(moment: Column, order: Column | int, open_: int, overdue: int) -> Column:
        return F.struct(moment.alias("at"), F.lit(order).alias("order"), F.lit(open_).alias("open"), F.lit(overdue).alias("overdue"))

    is_late = F.coalesce(late <= until, F.col("due_date").isNotNull())
    states = changes.select("action_id", "changed_at", "status", "due_date", following.alias("until")).filter(is_open("status", P.CLOSED))
    steps = F.array(
        step(at, changes_at, 1, 0), F.when(until.isNotNull(), step(until, changes_at, -1, 0)),
        F.when(is_late, step(F.greatest(late, at), F.when(late > at, passes).otherwise(changes_at), 0, 1)),
        F.when(is_late & until.isNotNull(), step(until, changes_at, 0, -1)))
    steps = states.join(action_applications(r), "action_id").select("application_id", F.explode(F.array_compact(steps)).alias("s")).select("application_id", "s.*")

    incidents = r.incidents.select("incident_id", "application_id", "severity", "opened_at").distinct()
    placed = incidents.filter(F.col("application_id").isNotNull())
    line = steps.unionByName(placed.select("*", F.col("opened_at").alias("at"), F.lit(reads).alias("order")), allowMissingColumns=True)
    line = line.withColumn("day", F.col("at").cast("date"))
    per_day = line.groupBy("application_id", "day").agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"), F.count("incident_id").alias("incidents"))
    earlier = Window.partitionBy("application_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left_over = per_day.select("application_id", "day", F.sum("open").over(earlier).alias("open"), F.sum("overdue").over(earlier).alias("overdue"), "incidents")
    line = line.unionByName(left_over.filter("incidents > 0").drop("incidents").withColumn("order", F.lit(-1)), allowMissingColumns=True)
    so_far = Window.partitionBy("application_id", "day").orderBy(F.col("order") >= 0, "at", "order")
    columns = ["incident_id", "application_id", "severity", "opened_at"]
    known = line.select(*columns, *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"{c}_actions") for c in ("open", "overdue"))).filter("incident_id IS NOT NULL")
    unplaced = incidents.filter(F.col("application_id").isNull())
    return known.unionByName(unplaced.withColumns({f"{c}_actions": F.lit(0).cast("long") for c in ("open", "overdue")}))


def action_spans(changes: DataFrame, as_of: dt.date) -> DataFrame:
    """(action_id, raised, closed) as dates: the first change, and the last closure if the action is closed at ``as_of``."""
    final = in_final_run("action_id", "status", P.CLOSED)
    return changes.filter(up_to("changed_at", as_of)).select("action_id", "changed_at", final.alias("final")).groupBy("action_id").agg(
        F.min("changed_at").cast("date").alias("raised"), F.min(F.when(F.col("final"), F.col("changed_at"))).cast("date").alias("closed"))


def action_closure_survival(changes: DataFrame, actions: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Share of actions still open after so many days, per severity, for each number of days after which one closed.

    This is the Kaplan-Meier estimate: an action that is still open at ``as_of`` counts among those at risk for as
    long as it has been watched, and is never taken as closed.  An action that was reopened closes when it did so
    for the last time.
    """
    spans = actions.select("action_id", "severity").distinct().join(action_spans(changes, as_of), "action_id")
    days = days_between("raised", F.coalesce("closed", date_lit(as_of)))
    counts = spans.groupBy("severity", days.alias("days")).agg(F.count(F.lit(1)).alias("actions"), F.count("closed").alias("closed_actions"))
    longer = Window.partitionBy("severity").orderBy(F.desc("days"))
    counts = counts.withColumn("at_risk", F.sum("actions").over(longer)).filter("closed_actions > 0")
    share = F.product(1 - F.col("closed_actions") / F.col("at_risk")).over(Window.partitionBy("severity").orderBy("days"))
    return counts.select("severity", "days", "at_risk", "closed_actions", share.alias("share_open"))


def incident_state_paths(changes: DataFrame) -> DataFrame:
    """Sequences of states that incidents go through, how many take each, and the mean hours in each of its steps.

    Changes to the state that an incident already has begin no step, so a change delivered twice counts once.
    """
    state = F.coalesce("state", F.lit("(none)"))
    before = F.lag("state").over(Window.partitionBy("incident_id").orderBy("changed_at", "change_id"))
    steps = changes.select("incident_id", "changed_at", "change_id", state.alias("state")).withColumn("before", before)
    steps = steps.filter(~F.col("before").eqNullSafe(F.col("state"))).groupBy("incident_id").agg(
        F.sort_array(F.collect_list(F.struct("changed_at", "change_id", "state"))).alias("steps"))
    path = F.array_join("steps.state", " > ")
    hours = (F.get("steps", F.col("place") + 1)["changed_at"] - F.col("at")["changed_at"]).cast("interval second").cast("decimal(20,6)").cast("double") / 3600
    return (steps.select(path.alias("path"), "steps", F.posexplode("steps").alias("place", "at"))
            .groupBy("path", (F.col("place") + 1).alias("step"), F.col("at.state").alias("state"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg(hours).alias("avg_hours")))


def repeat_findings(changes: DataFrame, r: Registers, as_of: dt.date = P.DEFAULT_AS_OF, window_days: int = 365) -> DataFrame:
    """Actions raised on an application within ``window_days`` after one of the same title was closed there.

    Closures are summed per application, title and day before a window looks back over the days, so actions of the
    same title never meet one by one.
    """
    group = ["application_id", "action_title"]
    actions = r.issues_actions.select("action_id", "action_title").distinct().join(action_applications(r), "action_id").join(action_spans(changes, as_of), "action_id")
    closed = actions.filter("closed IS NOT NULL").select(*group, F.col("closed").alias("day"), "action_id")
    days = closed.unionByName(actions.select(*group, F.col("raised").alias("day")), allowMissingColumns=True).groupBy(*group, "day").agg(
        F.count("action_id").alias("closures"), F.max("action_id").alias("last_id"))
    before = Window.partitionBy(*group).orderBy(F.unix_date("day")).rangeBetween(-window_days, -1)
    latest = F.max(F.when(F.col("closures") > 0, F.struct("day", "last_id"))).over(before)
    days = days.select(*group, F.col("day").alias("raised"), F.sum("closures").over(before).alias("earlier_actions"), latest.alias("latest")).filter("earlier_actions > 0")
    return actions.join(days, [*group, "raised"]).select(
        "action_id", *group, F.col("raised").alias("raised_on"), "earlier_actions", F.col("latest.last_id").alias("previous_action_id"),
        F.col("latest.day").alias("previous_closed_on"))


def action_log_reconciliation(changes: DataFrame, actions: DataFrame) -> DataFrame:
    """Actions whose register entry differs from their last change, or that one of both lacks."""
    entry = actions.select("action_id", F.struct(F.col("status").alias("register_status"), F.col("due_date").alias("register_due_date")).alias("entry")).distinct()
    last = changes.groupBy("action_id").agg(F.max_by(F.struct(
        F.col("status").alias("logged_status"), F.col("due_date").alias("logged_due_date"), F.col("changed_at").alias("last_changed_at")), place()).alias("last"))
    both = entry.join(last, "action_id", "full")
    status = ~F.col("entry.register_status").eqNullSafe(F.col("last.logged_status"))
    due = ~F.col("entry.register_due_date").eqNullSafe(F.col("last.logged_due_date"))
    difference = first_match([(F.col("last").isNull(), "not in log"), (F.col("entry").isNull(), "not in register"),
                              (status & due, "both"), (status, "status"), (due, "due date")], None)
    return both.select("action_id", difference.alias("difference"), "entry.*", "last.*").filter(F.col("difference").isNotNull())


def due_date_alerts(changes: DataFrame) -> DataFrame:
    """(action_id, alerts) for each action: the days on which it is open past a due date for the first time.

    An alert has a due_date, an alert_date and the status on that day.  Days to come count with the last change, so
    an alert_date can lie ahead.  Of several changes on one day only the last one holds.  A due date can appear
    again after a reopening; ``first_alerts`` keeps the earliest.  ``changes`` can also be a stream.
    """
    history = F.array_sort(F.collect_set(F.struct("changed_at", "change_id", "status", "due_date")))
    following = F.slice("history", F.lit(2), F.greatest(F.size("history") - 1, F.lit(0)))
    steps = F.arrays_zip(F.col("history").alias("change"), following.alias("next"))

    def alert(step: Column) -> Column:
        due = step["change"]["due_date"]
        return F.struct(due.alias("due_date"), F.greatest(step["change"]["changed_at"].cast("date"), F.date_add(due, 1)).alias("alert_date"),
                        step["change"]["status"].alias("status"), step["next"]["changed_at"].cast("date").alias("until"))

    def holds(found: Column) -> Column:
        before_next = found["until"].isNull() | (found["alert_date"] < found["until"])
        return found["due_date"].isNotNull() & (found["status"] != P.CLOSED) & before_next

    return changes.groupBy("action_id").agg(history.alias("history")).select(
        "action_id", F.filter(F.transform(steps, alert), holds).alias("alerts"))


def first_alerts(alerts: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """One row for each action and due date that it was open past by ``as_of``, from ``due_date_alerts``."""
    found = alerts.select("action_id", F.explode("alerts").alias("alert")).select("action_id", "alert.*").filter(F.col("alert_date") <= date_lit(as_of))
    return found.groupBy("action_id", "due_date").agg(F.min(F.struct("alert_date", "status")).alias("first")).select("action_id", "due_date", "first.*")
