"""Account jobs against plain-Python statements of the same rules, on real and odd tables."""

import datetime as dt
import hashlib
import os

import pandas as pd
import pytest

from cadence.operators import accounts as A
from cadence.plans import account_reports as R


def norm_email(v):
    return "" if v is None else v.strip().lower()


def norm_name(v):
    return " ".join((v or "").split())


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_identity_normalize(spark, folder):
    got = {r.id: (r.email, r.name, r.full_name) for r in R.identity_normalize(spark, folder).collect()}
    for r in table(folder, "accounts").itertuples():
        assert got[r.id] == (norm_email(r.email), norm_name(r.name),
                             norm_name(norm_name(r.first_name) + " " + norm_name(r.last_name)))


# Made-up addresses with what the rules say about them.
@pytest.mark.parametrize("email, ok", [
    ("a@b.c", True), ("A.B@Example.ORG ", True), ("first+tag@mail.example.com", True), ("é@ü.de", True), ("x" * 248 + "@ab.cd", True),
    ("x" * 249 + "@ab.cd", False), (None, False), ("", False), ("  ", False), ("a.b.c", False), ("a@@b.c", False), ("a@b@c.d", False),
    ("@b.c", False), ("a@", False), ("a@bc", False), (".a@b.c", False), ("a.@b.c", False), ("a@.b.c", False), ("a@b.c.", False),
    ("a..b@c.d", False), ("a@b..c", False), ("a b@c.d", False), ("a\u00a0b@c.d", False),
])
def test_email_syntax(spark, email, ok):
    row = A.email_validate(spark.createDataFrame([(1, email)], "signup_id long, email string")).first()
    assert row.valid is ok


@pytest.mark.parametrize("email, masked", [
    ("Athlete@Example.com", "a***e@example.com"), (" ab@c.d", "a*@c.d"), ("x@c.d", "*@c.d"), ("@c.d", "***@c.d"), ("ab@c@d", "a*@c@d"),
    ("öçü@c.d", "ö***ü@c.d"), ("nobody", ""), ("", ""),
])
def test_masking(spark, email, masked):
    assert A.email_mask(spark.createDataFrame([(1, email)], "id long, email string")).first().masked == masked


PROFILES = [  # first name, last name, name, email -> display name, initials, first part, last part
    (("Ada ", " King  Noel", "x", "a@b.c"), ("Ada King Noel", "AN", "Ada", "King Noel")),
    (("", "Curie", "Marie", "m@c.fr"), ("Curie", "CU", "", "Curie")),
    (("", " ", " grace  brewster hopper", "g@h.us"), ("grace brewster hopper", "GH", "grace", "brewster hopper")),
    (("", "", "", "jo@mail.example"), ("jo@mail.example", "JE", "jo@mail.example", "")),
    (("", "", "é", "e@e.e"), ("é", "É", "é", "")),
    (("", "", "@.", "e@e.e"), ("@.", "U", "@.", "")),
]


def test_profiles(spark):
    rows = [(i, *names, b"" if i else b"png", "admin" if i < 2 else "Admin", i != 1) for i, (names, _) in enumerate(PROFILES)]
    schema = "id long, first_name string, last_name string, name string, email string, avatar_data binary, role string, email_verified boolean"
    got = {r.id: r for r in A.account_profile(spark.createDataFrame(rows, schema)).collect()}
    for i, (_, expected) in enumerate(PROFILES):
        assert (got[i].display_name, got[i].initials, got[i].first_part, got[i].last_part) == expected
        assert (got[i].has_avatar, got[i].verified_admin) == (i == 0, i == 0)


def test_lookup_and_audit_lines(spark):
    at = dt.datetime(2026, 3, 9, 12)
    events = [(1, at, "login", " ANN@b.c ", "success", "", 'said "hi"'), (1, at, "login", " ANN@b.c ", "success", "", 'said "hi"'),
              (2, at, "delete", "gone@b.c", "failure", "ann@b.c", ""), (3, at, "login", "", "failure", " ", "x")]
    ev = spark.createDataFrame(events, "event_id long, ts timestamp_ntz, action string, email string, result string, actor_email string, details string")
    accounts = spark.createDataFrame([(7, "ann@b.c"), (8, ""), (9, "GONE@b.c")], "id long, email string")
    assert {r.event_id: r.account_id for r in A.account_lookup(ev, accounts).collect()} == {1: 7, 2: None, 3: None}
    code = lambda e: hashlib.pbkdf2_hmac("sha256", e.encode(), b"k:s", 5, 32).hex()[:12]
    rows = {r.event_id: r for r in A.audit_records(ev, "k", "s", 5).collect()}
    assert len(rows) == 3 and [rows[i].level for i in (1, 2, 3)] == ["INFO", "WARNING", "WARNING"]
    assert (rows[2].subject_id, rows[2].actor_id, rows[3].subject_id, rows[3].actor_id) == (code("gone@b.c"), code("ann@b.c"), "", "")
    assert rows[1].line == f'auth_event action=login result=success subject_id={code("ann@b.c")} actor_id= details=said "hi"'


def test_account_import(spark, folder):
    got = {r.signup_id: (r.outcome, r.name, r.email, r.role) for r in R.account_import(spark, folder).collect()}
    stored = set(table(folder, "accounts").email)
    for r in table(folder, "signups").sort_values("seq").itertuples():
        name, email = norm_name(r.name), norm_email(r.email)
        if not name:
            want = ("missing_name", None, None, None)
        elif not email:
            want = ("missing_email", None, None, None)
        elif "@" not in email:
            want = ("invalid_email", None, None, None)
        elif r.role not in ("admin", "user"):
            want = ("invalid_role", None, None, None)
        elif email in stored:
            want = ("email_exists", None, None, None)
        else:
            stored.add(email)
            want = ("created", name, email, r.role)
        assert got[r.signup_id] == want, r


def test_email_pseudonymize(spark, folder):
    got = {r.raw: r.pseudonym for r in R.email_pseudonymize(spark, folder).collect()}
    ev = table(folder, "auth_events")
    raws = set(ev.email.dropna()) | set(ev.actor_email.dropna())
    assert set(got) == raws
    for raw in raws:
        e = norm_email(raw)
        want = hashlib.pbkdf2_hmac("sha256", e.encode(), b"s3cret:reset-salt", 1000, 32).hex()[:12] if e else ""
        assert got[raw] == want


def test_account_roster(spark, folder):
    got = {r.id: (r.sort_key, r.position, r.admins) for r in R.account_roster(spark, folder).collect()}
    acc = table(folder, "accounts")
    keys = sorted(((r.name if r.name != "" else r.email), r.id) for r in acc.itertuples())
    admins = int((acc.role == "admin").sum())
    for pos, (key, i) in enumerate(keys, 1):
        assert got[i] == (key, pos, admins)


def test_import_adds_accounts_rejects_and_events(spark, folder, tmp_path):
    outcomes = {r.signup_id: r for r in R.account_import(spark, folder, str(tmp_path)).collect()}
    added, rejected, events = (spark.read.parquet(str(tmp_path / n)).collect() for n in ("accounts", "rejected_signups", "auth_events"))
    created = [o for o in outcomes.values() if o.outcome == "created"]
    signups, highest = table(folder, "signups").set_index("signup_id"), int(table(folder, "accounts").id.max())
    assert sorted(a.id for a in added) == list(range(highest + 1, highest + 1 + len(created)))
    stamps = {o.email: signups.submitted_at[o.signup_id].to_pydatetime() for o in created}
    assert sorted((a.name, a.email, a.role) for a in added) == sorted((o.name, o.email, o.role) for o in created)
    assert all(a.created_at == stamps[a.email] and (a.first_name, a.email_verified, a.avatar_data) == ("", False, None) for a in added)
    assert {r.signup_id: r.reason for r in rejected} == {i: o.outcome for i, o in outcomes.items() if o.outcome != "created"}
    told = [(e.email, e.result, e.details) for e in events]
    assert sorted(told) == sorted((norm_email(signups.email[i]), "success" if o.outcome == "created" else "failure", o.outcome) for i, o in outcomes.items())
    assert len({e.event_id for e in events}) == len(outcomes)


def test_audit_log_is_in_order_and_counted(spark, folder, tmp_path):
    records = R.audit_trail(spark, folder, out_dir=str(tmp_path)).collect()
    files = sorted((tmp_path / "log").glob("part-*"))
    log = "".join(f.read_text(encoding="utf-8") for f in files)
    ordered = sorted(records, key=lambda r: (r.ts, r.event_id))
    assert log == "".join(f"{r.ts:%Y-%m-%d %H:%M:%S},{r.ts.microsecond // 1000:03} {r.level} {r.line}\n" for r in ordered)
    events = table(folder, "auth_events").drop_duplicates("event_id")
    hours = events.groupby(["action", "result", events.ts.dt.floor("h")]).size()
    counts = spark.read.parquet(str(tmp_path / "counts")).collect()
    assert {(r.action, r.result, pd.Timestamp(r.window_start)): r["count"] for r in counts} == hours.to_dict()
    assert {(r.action, r.result): max(c.total for c in counts if (c.action, c.result) == (r.action, r.result)) for r in counts} == (
        events.groupby(["action", "result"]).size().to_dict())


def test_backfill(spark, folder):
    current, legacy = table(folder, "accounts"), table(folder, "legacy_accounts")
    got = {r.id: r for r in R.account_backfill(spark, folder).collect()}
    assert got.keys() == {*current.id, *legacy.id}
    for r in legacy[~legacy.id.isin(current.id)].itertuples():
        assert tuple(got[r.id]) == (r.id, "", "", "", r.email, False, None, "", "user", r.created_at.to_pydatetime())
    for r in current.itertuples():
        assert (got[r.id].name, got[r.id].email, got[r.id].role) == (r.name, r.email, r.role)


def test_masked_roster_is_written_without_emails(spark, folder, tmp_path):
    got = {r.id: r for r in R.masked_roster_export(spark, folder, str(tmp_path)).collect()}
    written = spark.read.parquet(str(tmp_path / "roster"))
    assert written.count() == len(got) and "email" not in written.columns
    positions = {r.id: r.position for r in R.account_roster(spark, folder).collect()}
    profiles = {r.id: (r.display_name, r.initials) for r in R.account_profile(spark, folder).collect()}
    masks = {r.id: r.masked for r in R.email_mask(spark, folder).collect()}
    for r in table(folder, "accounts").itertuples():
        assert tuple(got[r.id]) == (r.id, positions[r.id], *profiles[r.id], masks[r.id], r.role)


def test_erasure_of_deleted_accounts(spark, folder, tmp_path):
    got = {r.id: tuple(r)[1:] for r in R.erase_deleted_accounts(spark, folder, str(tmp_path)).collect()}
    tables = {name: table(folder, name) for name in R.ERASED_FROM}
    remaining = {r.id: norm_email(r.email) for r in R.account_apply_changes(spark, folder).collect()}
    erased = {r.id: norm_email(r.email) for r in tables["accounts"].itertuples() if r.id not in remaining}
    emails = {e for e in erased.values() if e and e not in remaining.values()}
    assert erased and emails and got.keys() == erased.keys()
    requests, events = (tables[n].drop_duplicates(key) for n, key in (("request_events", "request_id"), ("auth_events", "event_id")))
    named = [{norm_email(r.email), norm_email(r.actor_email)} for r in events.itertuples()]
    for i, email in erased.items():
        owned = [int((tables[n][c] == i).sum()) for n, c in (("workout_history", "athlete_id"), ("device_exports", "athlete_id"),
                                                             ("history_uploads", "athlete_id"), ("account_changes", "account_id"))]
        by_email = [sum(email in names for names in named), sum(norm_email(e) == email for e in tables["signups"].email)] if email in emails else [0, 0]
        assert got[i] == (*owned, int((requests.account_id == i).sum()), *by_email)

    for name, before in tables.items():
        after = pd.read_parquet(tmp_path / f"{name}.parquet")
        assert list(after.columns) == list(before.columns)
        for column in {"id", "athlete_id", "account_id"} & set(after.columns):
            assert not after[column].isin(list(erased)).any()
        for column in {"email", "actor_email"} & set(after.columns):
            assert not {norm_email(e) for e in after[column]} & emails
        gone = before[next((c for c in ("id", "athlete_id", "account_id") if c in before), "email")].map(lambda v: v in erased or isinstance(v, str) and norm_email(v) in emails)
        assert len(after) == len(before) - (0 if name in ("request_events", "auth_events") else gone.sum())
