"""Account and audit jobs: each reads its tables from a folder and returns a DataFrame.

Jobs that change or export something write it below ``out_dir``, by default a new folder in the session's checkpoint
folder, and add to what is there already.  The tables that they read stay as they are.

The pseudonym parameters default to a demonstration secret and a low round
count; production runs pass the deployment's secret and 600,000 rounds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import account_changes as C
from cadence.operators import accounts as A
from cadence.operators import erasure as E
from cadence.operators import telemetry as T
from cadence.session import checkpointed, scratch_dir
from cadence.sources.tables import read_table

ERASED_FROM = ("accounts", "account_changes", "workout_history", "device_exports", "history_uploads", "request_events", "auth_events", "signups")

DEMO_SECRET, DEMO_SALT, DEMO_ROUNDS = "s3cret", "reset-salt", 1000


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def identity_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised email, name and full name of every account."""
    return A.identity_normalize(_t(spark, base_dir, "accounts"))


def email_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict-rule validity of every signup's email."""
    return A.email_validate(_t(spark, base_dir, "signups"))


def email_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked email of every account."""
    return A.email_mask(_t(spark, base_dir, "accounts"))


def account_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name, initials, name split and flags of every account."""
    return A.account_profile(_t(spark, base_dir, "accounts"))


def account_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts in roster order with the admin count."""
    return A.account_roster(_t(spark, base_dir, "accounts"))


def masked_roster_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The roster for display, with masked emails instead of raw ones; written to `roster` as well."""
    path = os.path.join(out_dir or scratch_dir(spark, "roster-export"), "roster")
    A.masked_roster_export(_t(spark, base_dir, "accounts")).write.parquet(path)
    return spark.read.parquet(path)


def account_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current accounts plus upgraded legacy rows."""
    return A.account_backfill(_t(spark, base_dir, "accounts"), _t(spark, base_dir, "legacy_accounts"))


def account_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account each audit event's subject email names."""
    return A.account_lookup(_t(spark, base_dir, "auth_events"), _t(spark, base_dir, "accounts"))


def _add(out_dir: str, **tables: DataFrame) -> None:
    for name, rows in tables.items():
        rows.write.mode("append").parquet(os.path.join(out_dir, name))


def account_import(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every signup in a batch.

    Adds the new accounts to `accounts`, the others to `rejected_signups` with their reason, and one audit event for
    each signup to `auth_events`.
    """
    signups, accounts = _t(spark, base_dir, "signups"), _t(spark, base_dir, "accounts")
    outcomes = checkpointed(A.account_import(signups, accounts))
    rejected = signups.join(outcomes.where("outcome <> 'created'").select("signup_id", F.col("outcome").alias("reason")), "signup_id")
    _add(out_dir or scratch_dir(spark, "account-import"), accounts=A.created_accounts(outcomes, signups, accounts), rejected_signups=rejected,
         auth_events=A.signup_events(outcomes, signups))
    return outcomes


def email_pseudonymize(spark: SparkSession, base_dir: str, secret=DEMO_SECRET, salt=DEMO_SALT,
                       rounds=DEMO_ROUNDS) -> DataFrame:
    """Stable salted pseudonym of every distinct email in the audit input."""
    return A.email_pseudonymize(_t(spark, base_dir, "auth_events"), secret, salt, rounds)


def audit_trail(spark: SparkSession, base_dir: str, secret=DEMO_SECRET, salt=DEMO_SALT,
                rounds=DEMO_ROUNDS, out_dir: str | None = None) -> DataFrame:
    """Pseudonymised audit records and log lines, one per event.

    Writes the lines as text to `log`, whose files are in order of time when read by name, and hourly counts per action
    and result to `counts`.
    """
    out_dir, events = out_dir or scratch_dir(spark, "audit-trail"), _t(spark, base_dir, "auth_events")
    records = checkpointed(A.audit_records(events, secret, salt, rounds))
    A.log_lines(records).write.text(os.path.join(out_dir, "log"))
    counts = T.with_totals(T.window_counts(records, "auth_events_total"))
    counts.select("action", "result", "window_start", "count", "total").write.parquet(os.path.join(out_dir, "counts"))
    return records.select("event_id", "ts", "level", "subject_id", "actor_id", "line")


def account_apply_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The accounts after a batch of changes.

    Writes them whole to `accounts`, and adds what became of each change to `change_outcomes` and its audit event to
    `auth_events`.
    """
    out_dir, changes, accounts = out_dir or scratch_dir(spark, "account-changes"), _t(spark, base_dir, "account_changes"), _t(spark, base_dir, "accounts")
    decided = C.decided_changes(changes, accounts)
    path = os.path.join(out_dir, "accounts")
    C.apply_changes(decided, accounts).write.parquet(path)
    _add(out_dir, change_outcomes=C.change_outcomes(decided), auth_events=C.change_events(decided, changes, accounts))
    return spark.read.parquet(path).select("id", "name", "first_name", "last_name", "email", "role")


def account_change_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every change of a batch."""
    return C.change_outcomes(C.decided_changes(_t(spark, base_dir, "account_changes"), _t(spark, base_dir, "accounts")))


def erase_deleted_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each account left behind that a batch of changes deletes; all tables are written to ``out_dir`` without it."""
    out_dir, tables = out_dir or scratch_dir(spark, "erasure"), {name: _t(spark, base_dir, name) for name in ERASED_FROM}
    remaining = C.apply_changes(C.decided_changes(tables["account_changes"], tables["accounts"]), tables["accounts"])
    erased = checkpointed(E.erased_accounts(tables["accounts"], remaining))
    for name, rows in E.without_traces(erased, tables).items():
        rows.write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return E.count_traces(erased, tables)
