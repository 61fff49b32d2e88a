"""Applies a batch of account changes in order, without reading it in order.

Whether a change is applied depends on all earlier ones: they may have deleted its account, taken its email or left
one admin.  The batch is decided in rounds.  The first assumes that every well-formed change applies; each further
one decides all changes anew from the state that the last round's decisions leave before each.  A decision depends
on earlier changes only, so after every round at least one more of them from the start is final, and decisions that
no longer change are those of a replay one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import email_is_valid, normalize_email, normalize_name
from cadence.operators.accounts import audit_events
from cadence.operators.ranking import number_rows
from cadence.session import checkpointed

ACTIONS = ("update_name", "update_identity", "update_role", "delete")
SPAN = 100_000
"""Positions that are counted as one stretch of the batch."""


def _prepared(changes: DataFrame) -> DataFrame:
    """Changes with their position, normalised new values, and the first rule that they break by themselves."""
    order = [F.col("seq").asc(), F.col("change_id").asc()]
    rows = number_rows(changes, [], F.floor(F.col("seq") / SPAN), order)
    action = F.col("action")
    identity = action == "update_identity"
    first, last, email = normalize_name("first_name"), normalize_name("last_name"), normalize_email("email")
    new_name = F.when(identity, F.concat_ws(" ", first, last)).when(action == "update_name", normalize_name("name"))
    broken = (
        F.when(~action.isin(*ACTIONS), "unknown_action")
        .when((new_name == "") | identity & ((first == "") | (last == "")), "missing_name")
        .when(identity & (email == ""), "missing_email")
        .when(identity & ~email_is_valid(email), "invalid_email")
        .when((action == "update_role") & ~F.coalesce(F.col("role").isin("admin", "user"), F.lit(False)), "invalid_role")
    )
    return rows.select(
        "change_id", "seq", "account_id", "action", "position", broken.alias("broken"), new_name.alias("new_name"),
        F.when(identity, first).alias("new_first"), F.when(identity, last).alias("new_last"), F.when(identity, email).alias("new_email"),
        F.when(action == "update_role", F.col("role")).alias("new_role"), (action == "delete").alias("deletes"),
    )


def _sum_before(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add the sum of a column over all earlier positions, by stretches of the batch."""
    span = F.floor(F.col("position") / SPAN)
    spans = rows.groupBy(span.alias("_span")).agg(F.sum(value).alias("_sum"))
    earlier = F.sum("_sum").over(Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    within = F.sum(value).over(Window.partitionBy("_span").orderBy("position").rowsBetween(Window.unboundedPreceding, -1))
    joined = rows.withColumn("_span", span).withColumn("_within", within).join(spans.select("_span", earlier.alias("_earlier")), "_span")
    total = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_earlier"), F.lit(0))
    return joined.withColumn(name, total).drop("_span", "_within", "_earlier")


def _decide(rows: DataFrame, accounts: DataFrame, admins: int) -> DataFrame:
    """Outcome and reason of every change, given which of them (`applied`) take effect."""
    effect = lambda column: F.when(F.col("applied"), F.col(column))
    start = accounts.select(F.col("id").alias("account_id"), F.lit(0).cast("long").alias("position"), F.col("email").alias("_email"),
                            F.col("role").alias("_role"), F.lit(False).alias("_gone"))
    changed = rows.select("account_id", "position", effect("new_email").alias("_email"), effect("new_role").alias("_role"),
                          F.coalesce(effect("deletes"), F.lit(False)).alias("_gone"))
    of_account = Window.partitionBy("account_id").orderBy("position")
    before = of_account.rowsBetween(Window.unboundedPreceding, -1)
    log = start.unionByName(changed)
    state = log.select("position", F.last("_role", True).over(before).alias("role_before"),
                       (F.min("position").over(before) == 0).alias("known"), F.max("_gone").over(before).alias("gone")).where("position > 0")
    held = log.where("_email IS NOT NULL OR _gone").withColumn("until", F.lead("position").over(of_account)).where("_email IS NOT NULL")
    held = held.select(F.col("_email").alias("new_email"), F.col("account_id").alias("holder"), F.col("position").alias("since"), "until")
    wanted = rows.where("new_email IS NOT NULL AND broken IS NULL").select("position", "account_id", "new_email").join(held, "new_email")
    taken = wanted.where("holder <> account_id AND since < position AND (until IS NULL OR until > position)")
    taken = taken.select("position").distinct().withColumn("taken", F.lit(True))

    here = F.coalesce(F.col("known") & ~F.col("gone"), F.lit(False))
    was_admin = here & F.coalesce(F.col("role_before") == "admin", F.lit(False))
    leaves = was_admin & (F.col("deletes") | F.coalesce(F.col("new_role") == "user", F.lit(False)))
    joins = here & ~was_admin & F.coalesce(F.col("new_role") == "admin", F.lit(False))
    known = rows.join(state, "position", "left").join(taken, "position", "left").withColumn("here", here).withColumn("leaves", leaves)
    known = known.withColumn("_step", F.when(F.col("applied"), joins.cast("int") - leaves.cast("int")).otherwise(0))
    known = _sum_before(known, "_step", "_steps")
    reason = F.coalesce("broken", F.when(F.col("taken"), "email_exists"), F.when(F.col("leaves") & (F.col("_steps") + admins == 1), "last_admin"))
    outcome = F.when(~F.col("here"), "unknown_account").when(reason.isNotNull(), "refused").otherwise("applied")
    return known.select(*rows.columns, outcome.alias("outcome"), F.when(F.col("here"), reason).alias("reason"))


def decided_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every change with its position, new values, outcome (applied, refused or unknown_account) and reason."""
    usable = accounts.where("id <> 0")
    admins = accounts.where("role = 'admin'").count()
    rows = checkpointed(_prepared(changes).withColumn("applied", F.col("broken").isNull()))
    while True:
        decided = checkpointed(_decide(rows, usable, admins))
        now: Column = F.col("outcome") == "applied"
        if not decided.where(now != F.col("applied")).limit(1).count():
            return decided.drop("applied", "broken")
        rows = decided.withColumn("applied", now).drop("outcome", "reason")


def change_outcomes(decided: DataFrame) -> DataFrame:
    """One row per decided change: its place in the batch, its outcome, and the rule that refused it."""
    return decided.select("change_id", "seq", "account_id", "action", "position", "outcome", "reason")


def change_events(decided: DataFrame, changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """The audit event of each decided change, about the email that its account had before the batch."""
    subjects = accounts.select(F.col("id").alias("account_id"), F.col("email").alias("subject"))
    rows = decided.join(changes.select("change_id", "submitted_at"), "change_id").join(subjects, "account_id", "left")
    details = F.coalesce("reason", "outcome")
    return audit_events(rows, F.concat(F.lit("user_"), F.col("action")), "subject", F.col("outcome") == "applied", details, "change_id")


def apply_changes(decided: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts that remain, whole, with the latest value that an applied change gave each field."""
    applied = decided.where("outcome = 'applied'")
    fields = {"name": "new_name", "first_name": "new_first", "last_name": "new_last", "email": "new_email", "role": "new_role"}
    latest = applied.groupBy(F.col("account_id").alias("id")).agg(
        F.max("deletes").alias("_gone"), *(F.max_by(new, F.when(F.col(new).isNotNull(), F.col("position"))).alias(new) for new in fields.values())
    )
    kept = accounts.join(latest, "id", "left").where("_gone IS NULL OR NOT _gone")
    return kept.withColumns({old: F.coalesce(new, old) for old, new in fields.items()}).select(*accounts.columns)
