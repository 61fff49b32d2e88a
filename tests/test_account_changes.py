"""Batches of account changes against a replay one by one."""

import os

import pytest

from cadence.operators import account_changes as C
from cadence.plans import account_reports as R
from cadence.sources.tables import read_table

FIELDS = ("name", "first_name", "last_name", "email", "role")


def replay(spark, changes, accounts):
    """Outcomes and final accounts, with the library's own text rules applied to each value beforehand."""
    new = {r.change_id: r for r in C._prepared(changes).collect()}
    now = {r.id: {f: r[f] for f in FIELDS} for r in accounts.collect()}
    outcomes = {}
    for change in sorted(new.values(), key=lambda c: (c.seq, c.change_id)):
        account = now.get(change.account_id) if change.account_id else None
        only_admin = account and account["role"] == "admin" and sum(a["role"] == "admin" for a in now.values()) == 1
        reason = change.broken
        if reason is None and change.new_email is not None and any(a["email"] == change.new_email for a in now.values() if a is not account):
            reason = "email_exists"
        if reason is None and only_admin and (change.deletes or change.new_role == "user"):
            reason = "last_admin"
        outcomes[change.change_id] = ("unknown_account", None) if account is None else ("refused", reason) if reason else ("applied", None)
        if account is not None and reason is None:
            if change.deletes:
                del now[change.account_id]
            values = dict(zip(FIELDS, (change.new_name, change.new_first, change.new_last, change.new_email, change.new_role)))
            account.update({f: v for f, v in values.items() if v is not None})
    return outcomes, now


def check(spark, changes, accounts):
    outcomes, final = replay(spark, changes, accounts)
    decided = C.decided_changes(changes, accounts)
    rows = C.change_outcomes(decided).collect()
    assert {r.change_id: (r.outcome, r.reason) for r in rows} == outcomes
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    assert {r.id: {f: r[f] for f in FIELDS} for r in C.apply_changes(decided, accounts).collect()} == final
    return [outcomes[k] for k in sorted(outcomes)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    check(spark, read_table(spark, tables, "account_changes"), read_table(spark, tables, "accounts"))


def test_each_rule_and_chains_of_decisions(spark):
    accounts = spark.createDataFrame([(1, "A", "", "", "a@x.org", "admin"), (2, "B", "", "", "b@x.org", "user"), (3, "C", "", "", "c@x.org", "owner")],
                                     "id long, name string, first_name string, last_name string, email string, role string")
    steps = [
        (1, "delete", None, None, None, None, None),  # the only admin
        (2, "update_role", None, None, None, None, "admin"),
        (1, "update_role", None, None, None, None, "user"),  # now there is another
        (2, "delete", None, None, None, None, None),  # the only admin again
        (3, "update_identity", None, "C", "D", "B@x.org ", None),  # taken
        (2, "update_identity", None, "B", "E", "new@x.org", None),
        (3, "update_identity", None, "C", "D", "B@x.org ", None),  # free since
        (1, "delete", None, None, None, None, None),
        (1, "update_name", "late", None, None, None, None),  # gone
        (2, "update_name", " ", None, None, None, None),
        (2, "update_role", None, None, None, None, "Admin"),
        (2, "rename", "x", None, None, None, None),
        (0, "delete", None, None, None, None, None),
        (None, "delete", None, None, None, None, None),
        (3, "update_identity", None, "C", "D", "", None),
        (3, "update_identity", None, "C", "D", "no", None),
        (3, "update_name", "  See   Dee ", None, None, None, None),
    ]
    changes = spark.createDataFrame([(i, i // 2, *s) for i, s in enumerate(steps)], "change_id long, seq long, account_id long, action string, "
                                    "name string, first_name string, last_name string, email string, role string")
    no, yes, gone = (lambda r: ("refused", r)), ("applied", None), ("unknown_account", None)
    assert check(spark, changes, accounts) == [
        no("last_admin"), yes, yes, no("last_admin"), no("email_exists"), yes, yes, yes, gone, no("missing_name"), no("invalid_role"),
        no("unknown_action"), gone, gone, no("missing_email"), no("invalid_email"), yes,
    ]


def test_results_are_written(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    final = R.account_apply_changes(spark, tables, str(tmp_path))
    written = {name: spark.read.parquet(str(tmp_path / name)) for name in ("accounts", "change_outcomes", "auth_events")}
    accounts, changes = read_table(spark, tables, "accounts"), read_table(spark, tables, "account_changes")
    assert written["accounts"].columns == accounts.columns
    assert written["accounts"].select(*final.columns).exceptAll(final).count() == 0 < final.count() == written["accounts"].count()
    untouched = accounts.join(changes, accounts.id == changes.account_id, "left_anti")
    assert untouched.exceptAll(written["accounts"]).count() == 0
    outcomes = {r.change_id: r for r in written["change_outcomes"].collect()}
    emails = {r.id: r.email for r in accounts.collect()}
    expected = sorted(
        (c.submitted_at, f"user_{c.action}", emails.get(c.account_id, ""), "success" if outcomes[c.change_id].outcome == "applied" else "failure",
         outcomes[c.change_id].reason or outcomes[c.change_id].outcome) for c in changes.collect())
    events = written["auth_events"].collect()
    assert sorted((e.ts, e.action, e.email, e.result, e.details) for e in events) == expected
    assert len({e.event_id for e in events}) == len(events)
