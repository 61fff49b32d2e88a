"""Erases what deleted accounts left behind, and counts it.

Some tables name an account by its id, others by an email.  What an account owned goes; what only mentions it, such as
a request or an audit event, stays for the statistics without saying whose it was.  An email that a remaining account
uses by now is no longer the erased one's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import normalize_email
from cadence.operators.accounts import spread_blanks

OWNED = {"workouts": ("workout_history", "athlete_id"), "exports": ("device_exports", "athlete_id"), "uploads": ("history_uploads", "athlete_id"),
         "changes": ("account_changes", "account_id")}
"""Rows that belong to an account, by the name under which they are counted: their table and the column with its id."""

TRACES = (*OWNED, "requests", "auth_events", "signups")


def erased_accounts(accounts: DataFrame, remaining: DataFrame) -> DataFrame:
    """(id, email) of the accounts that are no longer there; the email is null if it is blank or somebody else's now."""
    gone = accounts.join(remaining.select("id"), "id", "left_anti").select("id", normalize_email("email").alias("email"))
    taken = remaining.select(normalize_email("email").alias("email")).distinct().withColumn("taken", F.lit(True))
    free = F.col("taken").isNull() & (F.col("email") != "")
    return gone.join(taken, "email", "left").select("id", F.when(free, F.col("email")).alias("email"))


def count_traces(erased: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per erased account with the number of rows that each kind of table holds of it.  Copies of events count once."""
    ids, emails = erased.select("id"), erased.where("email IS NOT NULL")
    found = {trace: tables[name].select(F.col(column).alias("id")).join(ids, "id") for trace, (name, column) in OWNED.items()}
    requests = tables["request_events"].select(F.col("account_id").alias("id"), "request_id")
    found["requests"] = requests.join(ids, "id").dropDuplicates(["request_id"])
    named = F.array_distinct(F.array(normalize_email("email"), normalize_email("actor_email")))
    events = tables["auth_events"].select("event_id", F.explode(named).alias("email")).where("email <> ''")
    found["auth_events"] = events.join(emails, "email").dropDuplicates(["event_id", "id"])
    found["signups"] = tables["signups"].select(normalize_email("email").alias("email")).where("email <> ''").join(emails, "email")
    counts = [rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).withColumn("trace", F.lit(trace)) for trace, rows in found.items()]
    together = reduce(DataFrame.unionByName, counts).groupBy("id").agg(*(F.sum(F.when(F.col("trace") == t, F.col("n"))).alias(t) for t in TRACES))
    return ids.join(together, "id", "left").fillna(0, list(TRACES))


def without_traces(erased: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without anything that names an erased account."""
    ids = erased.select(F.col("id").alias("_id"))
    emails = erased.where("email IS NOT NULL").select(F.col("email").alias("_email")).distinct()

    def without_email(rows: DataFrame, column: str, row_id: str) -> DataFrame:
        keyed = rows.withColumn("_key", spread_blanks(normalize_email(column), row_id)).join(emails, F.col("_key") == F.col("_email"), "left")
        return keyed.withColumn(column, F.when(F.col("_email").isNull(), F.col(column)).otherwise("")).select(rows.columns)

    kept = {name: tables[name].join(ids, F.col(column) == F.col("_id"), "left_anti") for name, column in [*OWNED.values(), ("accounts", "id")]}
    kept["account_changes"] = without_email(kept["account_changes"], "email", "change_id")
    requests = tables["request_events"].join(ids, F.col("account_id") == F.col("_id"), "left")
    kept["request_events"] = requests.withColumn("account_id", F.when(F.col("_id").isNull(), F.col("account_id"))).drop("_id")
    kept["auth_events"] = without_email(without_email(tables["auth_events"], "email", "event_id"), "actor_email", "event_id")
    kept["signups"] = tables["signups"].join(emails, normalize_email("email") == F.col("_email"), "left_anti")
    return kept
