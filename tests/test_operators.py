"""Operators on small made-up rows, including the odd cases the snapshots rarely hold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crmscope.functions import columns as C
from crmscope.functions.kinds import task_kind, with_task_kind
from crmscope.operators import activity, hierarchy, pipeline, stats, touches
from crmscope.sources.snapshot import SCHEMAS, read_table


def test_missing_real_and_flags(spark):
    values = [None, "", " ", "nan", " NaT ", "None", "null", "0", "false", "No", "n", "F", "1", "Yes", "Cert 2023-01-15"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["missing"], r["real"], r["flag"]) for r in df.select(
        "v", C.is_missing("v").alias("missing"), C.is_real("v").alias("real"), C.text_flag("v").alias("flag")
    ).collect()}
    assert got[None] == (True, False, False)
    assert got[""] == (False, False, False)
    assert got[" "] == (False, False, False)
    assert got[" NaT "] == (True, False, False)
    assert got["0"] == (False, True, False)
    assert got["No"] == (False, True, False)
    assert got["Yes"] == (False, True, True)
    assert got["Cert 2023-01-15"] == (False, True, True)


def test_dates_and_timestamps(spark):
    rows = [("2024-01-05",), ("2024-1-5",), ("2024-02-30",), ("TBD",), ("2024-01-05T10:11:12.000Z",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    out = {r["d"]: (r["day"], r["ts"]) for r in df.select(
        "d", C.iso_date("d").alias("day"), F.date_format(C.text_to_timestamp("d"), "yyyy-MM-dd HH:mm:ss").alias("ts")
    ).collect()}
    assert str(out["2024-01-05"][0]) == "2024-01-05" and out["2024-01-05"][1] == "2024-01-05 00:00:00"
    assert out["2024-1-5"] == (None, None)
    assert out["2024-02-30"] == (None, None)
    assert out["TBD"] == (None, None)
    assert out["2024-01-05T10:11:12.000Z"][1] == "2024-01-05 10:11:12"


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-01T23:30:00Z",)], "t string").select(
        F.to_timestamp("t").alias("ts")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(df.select(C.utc_date("ts")).first()[0]) == "2024-03-01"
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(C.utc_date("ts")).first()[0]) == "2024-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "subject,task_type,seconds,call_type,recording,kind",
    [
        ("  Left VM re: renewal", None, None, None, None, "Call"),
        ("Quote sent", "Email", None, None, None, "Email"),
        ("Quote sent", None, 12.0, None, None, "Call"),
        ("Quote sent", None, 0.0, "", "", "Activity"),
        ("RE: pricing", None, None, None, None, "Email"),
        ("Text message to office", None, None, None, None, "SMS"),
        ("drop-off brochures", None, None, None, None, "Visit"),
        ("Cardiac training follow-up", None, None, None, None, "Demo"),
        ("Team meeting", None, None, None, None, "Event"),
        ("Ｃall back (full width)", None, None, None, None, "Activity"),
        (None, None, None, None, None, "Activity"),
        ("dialpad call log", None, None, None, None, "Call"),
        ("follow up", "call", None, None, None, "Call"),
    ],
)
def test_task_kind_rules(spark, subject, task_type, seconds, call_type, recording, kind):
    df = spark.createDataFrame(
        [(subject, task_type, seconds, call_type, recording)],
        "Subject string, Type string, CallDurationInSeconds double, CallType string, Dialpad_Call_Recording_URL string",
    )
    assert df.select(task_kind()).first()[0] == kind
    assert with_task_kind(df).select("kind").first()[0] == kind


def test_related_id_windows_equal_substring_match(spark, sf001):
    """The window equi-join finds exactly the (call, account) pairs a case-blind substring test finds."""
    calls = read_table(spark, sf001, "call_logs")
    accounts = read_table(spark, sf001, "accounts")
    keys = accounts.select(F.col("Id").alias("account_id"), C.ascii_lower("Id").alias("key"))
    fast = touches.related_id_windows(calls.select(F.col("Id").alias("call_id"), "RelatedObjectIds"), "call_id",
                                      ["call_id"]).join(keys, "key").select("account_id", "call_id").distinct()
    slow = calls.crossJoin(accounts.select(F.col("Id").alias("account_id"))).where(
        C.ascii_lower("RelatedObjectIds").contains(C.ascii_lower("account_id"))
    ).select("account_id", F.col("Id").alias("call_id")).distinct()
    assert sorted(fast.collect()) == sorted(slow.collect())


def test_hierarchy_resolves_chains_and_marks_cycles(spark):
    # Made-up accounts: a chain a<-b<-c, a parent that does not exist, a blank parent and a 2-cycle.
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("e", ""), ("x", "y"), ("y", "x"), ("w", "x"), ("s", "s")]
    accounts = spark.createDataFrame(rows, "Id string, ParentId string")
    got = {r["account_id"]: (r["top_id"], r["depth"], r["path"]) for r in hierarchy.account_hierarchy(accounts).collect()}
    assert got["a"] == ("a", 0, "a")
    assert got["c"] == ("a", 2, "c>b>a")
    assert got["d"] == ("d", 0, "d")
    assert got["e"] == ("e", 0, "e")
    assert got["x"] == (None, None, None) and got["y"] == (None, None, None) and got["w"] == (None, None, None)
    assert got["s"] == (None, None, None)


def test_cycle_beside_deep_chains_keeps_paths_short(spark):
    # 2,000 accounts in chains of four, and two accounts that name each other.
    parents = [(f"a{i}", f"a{i - 1}" if i % 4 else None) for i in range(2000)] + [("x", "y"), ("y", "x")]
    state = hierarchy._initial_state(spark.createDataFrame(parents, "Id string, ParentId string"))
    got = {r["account_id"]: r for r in hierarchy.account_hierarchy(
        spark.createDataFrame(parents, "Id string, ParentId string")).collect()}
    assert got["a1999"]["path"] == "a1999>a1998>a1997>a1996" and got["a1999"]["depth"] == 3
    assert got["x"]["top_id"] is None and got["y"]["path"] is None
    for _ in range(3):  # the rounds that chains of four take, the last of which resolves nobody
        state = hierarchy._jump(state)
    assert max(len(r["path"].split(">")) for r in state.collect()) <= 8


def test_lower_quantile_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None, "skewed"]:
        n = 5000 if g == "skewed" else rnd.randint(1, 40)
        for _ in range(n):
            rows.append((g, rnd.choice([None, rnd.uniform(-50, 50), float(rnd.randint(0, 5))])))
    df = spark.createDataFrame(rows, "g string, v double")
    for bins in (8, 1024):
        got = {r["g"]: r["quantile"] for r in stats.lower_quantile(df, ["g"], "v", 0.5, bins=bins).collect()}
        for g in ["a", "b", None, "skewed"]:
            vals = sorted(v for k, v in rows if k == g and v is not None)
            if not vals:
                assert g not in got
                continue
            assert got[g] == vals[(len(vals) + 1) // 2 - 1], (bins, g)
    # Other positions too: the 90th percentile with refinement rounds.
    p90 = {r["g"]: r["quantile"] for r in stats.lower_quantile(df, ["g"], "v", 0.9, bins=4).collect()}
    vals = sorted(v for k, v in rows if k == "skewed" and v is not None)
    assert p90["skewed"] == vals[-(-len(vals) * 9 // 10) - 1]


def test_approximate_reach_within_five_percent(spark, sf001):
    sends = read_table(spark, sf001, "email_sends")
    approx = {r["list_email_id"]: r["reach"] for r in activity.approx_list_reach(sends).collect()}
    exact = {r["list_email_id"]: r["recipients"] for r in activity.email_list_summary(sends).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert (approx[k] == 0) if v == 0 else abs(approx[k] - v) <= 0.05 * v


def test_deal_quantiles_within_one_percent(spark, sf001):
    opps = read_table(spark, sf001, "opportunities")
    got = {r["deal_type"]: r for r in pipeline.deal_amount_quantiles(opps).collect()}
    won = [(r["Type"], r["Amount"]) for r in opps.where((F.col("IsWon") == 1) & F.col("Amount").isNotNull()).collect()]
    for t in {t for t, _ in won}:
        vals = sorted(a for k, a in won if k == t)
        assert got[t]["deals"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = next(v for i, v in enumerate(vals) if (i + 1) >= q * len(vals))
            assert abs(got[t][col] - exact) <= 0.01 * abs(exact)


def test_won_totals_add_up(spark, odd):
    opps = read_table(spark, odd, "opportunities")
    accounts = read_table(spark, odd, "accounts")
    kpi = pipeline.sales_kpis(opps).first()["won_total"]
    groups = pipeline.won_by_account_group(opps, accounts).agg(F.sum("amount")).first()[0]
    years = pipeline.won_by_year(opps).agg(F.sum("total")).first()[0] or 0.0
    null_years = opps.where((F.col("IsWon") == 1) & F.col("CloseDate").isNull()).agg(F.sum("Amount")).first()[0] or 0.0
    assert groups == pytest.approx(kpi)
    assert years + null_years == pytest.approx(kpi)


def test_declared_schemas_match_snapshot_files(spark, sf001):
    for name, schema in SCHEMAS.items():
        found = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        assert [f.name for f in found.fields] == schema.fieldNames(), name


def test_timeline_kinds_are_the_known_kinds(spark, odd):
    from crmscope.functions.kinds import KINDS

    s_kinds = {r["kind"] for r in jobs_touch_counts(spark, odd).select("kind").distinct().collect()}
    assert s_kinds <= set(KINDS)


def jobs_touch_counts(spark, base):
    from crmscope.plans import jobs

    return jobs.touch_counts(spark, base)


def test_num_first_of_and_id_shapes(spark):
    df = spark.createDataFrame(
        [("12.5", None, "", "x"), ("NaN", "0", "b", "001ABCDEFGHIJKLMNO"), ("abc", None, None, "Veterinarianship")],
        "n string, a string, b string, w string",
    )
    rows = df.select(
        C.num("n").alias("num"), C.first_of("a", "b").alias("first"),
        C.looks_like_id("w").alias("loose"), C.looks_like_id("w", strict=True).alias("strict"),
    ).collect()
    assert rows[0]["num"] == 12.5 and rows[1]["num"] is None and rows[2]["num"] is None
    assert rows[0]["first"] is None and rows[1]["first"] == "b"
    assert [r["loose"] for r in rows] == [False, True, False]
    # A 16-letter word is no id; an 18-character value with a blank inside passes only the loose rule.
    shapes = spark.createDataFrame([("Veterinary clinic!",)], "w string").select(
        C.looks_like_id("w").alias("loose"), C.looks_like_id("w", strict=True).alias("strict")
    ).first()
    assert shapes["loose"] is True and shapes["strict"] is False


def test_case_touch_body_and_redaction(spark):
    from crmscope.sources.snapshot import SCHEMAS

    # Made-up case: the patient is an invented animal and owner.
    case = {f: None for f in SCHEMAS["cases"].fieldNames()}
    case.update(Id="500A", AccountId="001A", CaseNumber="42", Subject="Abdomen read", STAT="Yes",
                Immediate_Area_of_Concern="liver", Description="Please read", Notes_on_OPD="fasted",
                Patient_Name="Biscuit Fernhall", Patient_Age="7")
    cases = spark.createDataFrame([tuple(case[f] for f in SCHEMAS["cases"].fieldNames())], SCHEMAS["cases"])
    accounts = spark.createDataFrame([("001A",)], "Id string")
    shown = touches.touch_cases(accounts, cases).first()
    assert shown["body"] == "Area of concern: liver\n\nPlease read\n\nOPD notes: fasted"
    assert "Biscuit Fernhall (age 7)" in shown["meta"] and shown["stat"] is True
    hidden = touches.touch_cases(accounts, cases, redact=True).first()
    assert "Biscuit" not in (hidden["meta"] or "") and hidden["body"] == shown["body"]


def test_task_paths_through_leads_and_relations(spark):
    from crmscope.sources.optional import OPTIONAL_SCHEMAS
    from crmscope.sources.snapshot import SCHEMAS

    def frame(name, rows, schemas=SCHEMAS):
        fields = schemas[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas[name])

    # Made-up records: account A with contact C and opportunity O; lead L converted into A; account B.
    accounts = frame("accounts", [{"Id": "001A", "Name": "A", "IsDeleted": 0}, {"Id": "001B", "Name": "B", "IsDeleted": 0}])
    contacts = frame("contacts", [{"Id": "003C", "AccountId": "001A", "IsDeleted": 0},
                                  {"Id": "003D", "AccountId": "001B", "IsDeleted": 1}])
    opps = frame("opportunities", [{"Id": "006O", "AccountId": "001A", "Name": "O", "IsClosed": 0}])
    tasks = frame("tasks", [
        {"Id": "00T1", "WhoId": "00QL", "Subject": "call"},
        {"Id": "00T2", "Subject": "note"},
        {"Id": "00T3", "WhoId": "003D", "Subject": "to a deleted contact"},
        {"Id": "00T4", "WhatId": "006O", "AccountId": "001B", "Subject": "two accounts"},
    ])
    leads = frame("leads", [{"Id": "00QL", "ConvertedAccountId": "001A"}], OPTIONAL_SCHEMAS)
    relations = frame("task_relations", [{"Id": "0RE1", "TaskId": "00T2", "RelationId": "003C"},
                                         {"Id": "0RE2", "TaskId": "00T2", "RelationId": "003D"}], OPTIONAL_SCHEMAS)
    got = sorted((r["account_id"], r["record_id"]) for r in touches.touch_tasks(
        accounts, contacts, opps, tasks, leads=leads, task_relations=relations).collect())
    assert got == [("001A", "00T1"), ("001A", "00T2"), ("001A", "00T4"), ("001B", "00T4")]
    plain = sorted((r["account_id"], r["record_id"]) for r in touches.touch_tasks(accounts, contacts, opps, tasks).collect())
    assert plain == [("001A", "00T4"), ("001B", "00T4")]
