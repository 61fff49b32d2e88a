"""Account records and the authentication audit trail as bulk DataFrame jobs.

Form-at-a-time rules (normalise, validate, create, mask, pseudonymise) are
applied to whole tables.  Everything is built-in column expressions except the
pseudonym, a salted PBKDF2 digest computed in Arrow batches over the distinct
normalised emails only and joined back.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import (
    email_is_valid,
    full_name,
    initials,
    mask_email,
    normalize_email,
    normalize_name,
    words,
)
from cadence.operators.ranking import give_out_ids, number_rows
from cadence.session import checkpointed

ROLES = ("admin", "user")


def identity_normalize(accounts: DataFrame) -> DataFrame:
    """Normalised email, name and composed full name per account."""
    return accounts.select(
        "id",
        normalize_email("email").alias("email"),
        normalize_name("name").alias("name"),
        full_name("first_name", "last_name").alias("full_name"),
    )


def email_validate(signups: DataFrame) -> DataFrame:
    """Normalised email and its strict-rule validity per signup."""
    e = normalize_email("email")
    return signups.select("signup_id", e.alias("email"), email_is_valid(e).alias("valid"))


def email_mask(accounts: DataFrame) -> DataFrame:
    """Masked normalised email per account."""
    return accounts.select("id", mask_email(normalize_email("email")).alias("masked"))


def _display_name():
    full = full_name("first_name", "last_name")
    name = normalize_name("name")
    return F.when(full != "", full).when(name != "", name).otherwise(F.col("email"))


def account_profile(accounts: DataFrame) -> DataFrame:
    """Display name, initials, first/last split, avatar and verified-admin flags."""
    display = _display_name()
    first, last = normalize_name("first_name"), normalize_name("last_name")
    dwords = words(display)
    has_parts = (first != "") | (last != "")
    first_part = F.when(has_parts, first).otherwise(F.coalesce(F.try_element_at(dwords, F.lit(1)), F.lit("")))
    last_part = F.when(has_parts, last).otherwise(F.array_join(F.slice(dwords, 2, 1 << 30), " "))
    return accounts.select(
        "id",
        display.alias("display_name"),
        initials(display).alias("initials"),
        first_part.alias("first_part"),
        last_part.alias("last_part"),
        (F.col("avatar_data").isNotNull() & (F.length("avatar_data") > 0)).alias("has_avatar"),
        ((F.col("role") == "admin") & F.coalesce(F.col("email_verified"), F.lit(False))).alias("verified_admin"),
    )


def _with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (broadcast: its size is one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def account_roster(accounts: DataFrame) -> DataFrame:
    """Accounts by name (email when the name is empty), with the admin count on every row."""
    keyed = accounts.select(
        "id", F.when(F.col("name") != "", F.col("name")).otherwise(F.col("email")).alias("sort_key"), "role"
    )
    numbered = number_rows(keyed, [], F.substring("sort_key", 1, 3), [F.col("sort_key").asc(), F.col("id").asc()])
    admins = accounts.agg(F.count(F.when(F.col("role") == "admin", F.lit(1))).alias("admins"))
    out = _with_totals(numbered, admins)
    return out.select("id", "sort_key", "position", "admins", (F.col("admins") > 0).alias("has_admin"))


def masked_roster_export(accounts: DataFrame) -> DataFrame:
    """Roster position, display name, initials, masked email and role; no raw email."""
    roster = account_roster(accounts).select("id", "position")
    display = _display_name()
    shown = accounts.select(
        "id", display.alias("display_name"), initials(display).alias("initials"),
        mask_email(normalize_email("email")).alias("masked_email"), "role",
    )
    return roster.join(shown, "id").select("id", "position", "display_name", "initials", "masked_email", "role")


ACCOUNT_DEFAULTS = {
    "name": "''", "first_name": "''", "last_name": "''", "email_verified": "false", "avatar_data": "CAST(NULL AS BINARY)",
    "avatar_mime": "''", "role": "'user'",
}
"""SQL values of the fields that a new account, or one in the old schema, doesn't have yet."""

ACCOUNT_COLUMNS = ["id", "name", "first_name", "last_name", "email", "email_verified", "avatar_data", "avatar_mime", "role", "created_at"]


def with_defaults(accounts: DataFrame) -> DataFrame:
    """Accounts in the current schema."""
    missing = {c: F.expr(default) for c, default in ACCOUNT_DEFAULTS.items() if c not in accounts.columns}
    return accounts.withColumns(missing).select(*ACCOUNT_COLUMNS)


def account_backfill(accounts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current accounts plus legacy rows (ids not already present) with defaulted columns."""
    fresh = legacy.join(accounts.select("id"), "id", "left_anti").select("id", "email", "created_at")
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(with_defaults(fresh))


def spread_blanks(email: Column, row_id: str) -> Column:
    """A join key: the email, or for a blank one a text that no email equals and no other row has.

    Most audit events have no actor; as one key they would all meet in one task.
    """
    return F.when(email != "", email).otherwise(F.concat(F.lit("\n"), F.col(row_id).cast("string")))


def account_lookup(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each audit event's normalised subject email to an account id (exact stored match)."""
    ev = events.dropDuplicates(["event_id"]).select("event_id", normalize_email("email").alias("email_norm"))
    ids = accounts.where(F.col("email") != "").select(F.col("email").alias("_key"), F.col("id").alias("account_id"))
    keyed = ev.withColumn("_key", spread_blanks(F.col("email_norm"), "event_id"))
    return keyed.join(ids, "_key", "left").select("event_id", "email_norm", "account_id")


def account_import(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome per signup, first failing rule wins; the first valid signup of an email creates it.

    The in-batch duplicate check is a per-email minimum of seq (partially
    aggregated, so a popular email does not land in one task) joined back.
    """
    s = signups.select(
        "signup_id", "seq", normalize_name("name").alias("name_n"), normalize_email("email").alias("email_n"), "role"
    )
    rule = (
        F.when(F.col("name_n") == "", F.lit("missing_name"))
        .when(F.col("email_n") == "", F.lit("missing_email"))
        .when(~F.col("email_n").contains("@"), F.lit("invalid_email"))
        .when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), F.lit("invalid_role"))
    )
    s = s.withColumn("_rule", rule)
    stored = accounts.select(F.col("email").alias("email_n")).distinct().withColumn("_stored", F.lit(True))
    s = s.join(stored, "email_n", "left")
    candidates = s.where(F.col("_rule").isNull() & F.col("_stored").isNull())
    first = candidates.groupBy("email_n").agg(F.min("seq").alias("_first_seq"))
    s = s.join(first, "email_n", "left")
    outcome = (
        F.when(F.col("_rule").isNotNull(), F.col("_rule"))
        .when(F.col("_stored") | (F.col("seq") != F.col("_first_seq")), F.lit("email_exists"))
        .otherwise(F.lit("created"))
    )
    s = s.withColumn("outcome", outcome)
    created = F.col("outcome") == "created"
    return s.select(
        "signup_id", "outcome",
        F.when(created, F.col("name_n")).alias("name"),
        F.when(created, F.col("email_n")).alias("email"),
        F.when(created, F.col("role")).alias("role"),
    )


def created_accounts(outcomes: DataFrame, signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """The new accounts of an import, with ids above all existing ones."""
    made = outcomes.where("outcome = 'created'").join(signups.select("signup_id", F.col("submitted_at").alias("created_at")), "signup_id")
    highest = accounts.agg(F.max("id")).first()[0] or 0
    return with_defaults(give_out_ids(made.select("name", "email", "role", "created_at"), highest))


# ---------------------------------------------------------------- pseudonyms and audit


def audit_events(rows: DataFrame, action: Column, subject: str, succeeded: Column, details: Column, row_id: str) -> DataFrame:
    """One audit event per row (submitted_at, ...), to be added to those of the service.

    An event's id follows from its action and the row's id, so a repeated job writes copies that readers drop.
    """
    return rows.select(
        F.xxhash64(action, F.col(row_id)).alias("event_id"), F.col("submitted_at").alias("ts"), action.alias("action"),
        F.coalesce(F.col(subject), F.lit("")).alias("email"), F.when(succeeded, "success").otherwise("failure").alias("result"),
        F.lit("").alias("actor_email"), details.alias("details"),
    )


def signup_events(outcomes: DataFrame, signups: DataFrame) -> DataFrame:
    """The audit event of each signup."""
    rows = signups.select("signup_id", "submitted_at", normalize_email("email").alias("subject")).join(outcomes.select("signup_id", "outcome"), "signup_id")
    return audit_events(rows, F.lit("user_create"), "subject", F.col("outcome") == "created", F.col("outcome"), "signup_id")


def pseudonym_udf(secret: str, salt: str, rounds: int):
    """Arrow-batched PBKDF2-HMAC-SHA256 of normalised emails, first 12 hex digits; blank stays blank."""
    salt_bytes = f"{secret}:{salt}".encode("utf-8")
    rounds = int(rounds)

    @F.pandas_udf("string")
    def pseudonym(emails: pd.Series) -> pd.Series:
        def one(e):
            if e is None or e == "":
                return ""
            return hashlib.pbkdf2_hmac("sha256", e.encode("utf-8"), salt_bytes, rounds, dklen=32).hex()[:12]

        return emails.map(one)

    return pseudonym


def pseudonym_table(emails: DataFrame, secret: str, salt: str, rounds: int) -> DataFrame:
    """(email_norm, pseudonym) for the distinct normalised values of column ``raw``.

    Hashing is the expensive step (600,000 rounds in production), so it runs
    once per distinct email, spread over tasks, never per event.
    """
    distinct = emails.select(normalize_email("raw").alias("email_norm")).distinct()
    return distinct.select("email_norm", pseudonym_udf(secret, salt, rounds)("email_norm").alias("pseudonym"))


def email_pseudonymize(events: DataFrame, secret: str, salt: str, rounds: int) -> DataFrame:
    """(raw, pseudonym) for every distinct raw value of email or actor_email."""
    raws = events.select(F.col("email").alias("raw")).unionByName(events.select(F.col("actor_email").alias("raw")))
    raws = raws.where(F.col("raw").isNotNull()).distinct()
    table = pseudonym_table(raws, secret, salt, rounds)
    keyed = raws.withColumn("email_norm", normalize_email("raw"))
    return keyed.join(table, "email_norm", "left").select("raw", "pseudonym")


def audit_records(events: DataFrame, secret: str, salt: str, rounds: int) -> DataFrame:
    """Pseudonymised audit records and their log lines, one per distinct event_id."""
    ev = events.dropDuplicates(["event_id"]).withColumn("_subject", normalize_email("email")).withColumn(
        "_actor", normalize_email("actor_email"))
    emails = ev.select(F.col("email").alias("raw")).unionByName(ev.select(F.col("actor_email").alias("raw")))
    # Hashing is slow on purpose, so its result is kept for both joins.
    table = checkpointed(pseudonym_table(emails, secret, salt, rounds).where("email_norm <> ''"))
    joined = ev
    for role in ("subject", "actor"):
        ids = table.select(F.col("email_norm").alias("_key"), F.col("pseudonym").alias(f"{role}_id"))
        joined = joined.withColumn("_key", spread_blanks(F.col(f"_{role}"), "event_id")).join(ids, "_key", "left").drop("_key")
    joined = joined.fillna("", ["subject_id", "actor_id"])
    level = F.when(F.col("result") == "success", F.lit("INFO")).otherwise(F.lit("WARNING"))
    line = F.format_string(
        "auth_event action=%s result=%s subject_id=%s actor_id=%s details=%s",
        "action", "result", "subject_id", "actor_id", "details",
    )
    return joined.select("event_id", "ts", level.alias("level"), "subject_id", "actor_id", line.alias("line"),
                         "action", "result")


def log_lines(records: DataFrame) -> DataFrame:
    """The records as lines of a log, in order of time: ranges of it are sorted side by side, not in one task."""
    stamp = F.date_format("ts", "yyyy-MM-dd HH:mm:ss,SSS")
    return records.orderBy("ts", "event_id").select(F.concat_ws(" ", stamp, "level", "line").alias("value"))
