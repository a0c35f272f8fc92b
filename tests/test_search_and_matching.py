"""Search indexes, matching pairs, conversations and summaries on small made-up rows and against exact counts."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from crmscope.operators import activity, contacts, matching, search
from crmscope.plans import jobs
from crmscope.plans.storage import store_sorted
from tests.conftest import duck_for
from tests.support import duck_rows


def test_any_piece_of_text_is_found(spark):
    # Texts made up for the test, with characters that patterns would treat specially.
    tasks = spark.createDataFrame(
        [("t1", "Renewal Quote", "100% _sure_"), ("t1", "Renewal Quote", "100% _sure_"), ("t2", "ab", None),
         ("t3", "Ärzte\nhaus 😀 end", ""), ("t4", "x" * 30000 + " needle", "(a|b)*")], "Id string, Subject string, Description string")
    calls = spark.createDataFrame([("c1", "renewal quo", None, "", "n", "0% _")], "Id string, " + ", ".join(f"{c} string" for c in search.CALL_TEXTS))
    cases = spark.createDataFrame([("k1", "s", "QUOTE", None, "100%")], "Id string, " + ", ".join(f"{c} string" for c in search.SEARCHED["case"]))
    places = search.searched_texts(tasks, calls, cases, 4)
    texts = places.select("part", "text_key", "text").distinct()
    grams = texts.select(F.explode(search.trigrams(F.col("text"))).alias("gram"), "part", "text_key")
    rows = [(kind, r["Id"], c, r[c]) for kind, table in (("task", tasks), ("call", calls), ("case", cases))
            for r in table.collect() for c in search.SEARCHED[kind]]
    for term in ("quo", "RENEWAL QUOTE", "newal", "0% _", "ärz", "e\nh", " 😀 ", "😀 end", "needle", "|b)*", "xyz", "100%"):
        found = search.record_search(grams, texts, places, term).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == {r[:3] for r in rows if r[3] and term.lower() in r[3].lower()}, term
    with pytest.raises(ValueError):
        search.record_search(grams, texts, places, "ab")
    part = places.where("record_id = 't4' and column_name = 'Subject'").first()["part"]
    plan = search.record_search(grams, texts, places, "needle")._jdf.queryExecution().toString()
    assert f"IN ({part})" in plan or f"= {part})" in plan


def test_a_second_search_reads_the_stored_index(spark, odd):
    first = jobs.record_search(spark, odd, "quote")
    second = jobs.record_search(spark, odd, "renewal quote")
    assert set(second.inputFiles()) == set(first.inputFiles())
    assert set(second.collect()) <= set(first.collect())
    assert "tasks.parquet" not in second._jdf.queryExecution().toString()


def test_accounts_are_found_by_what_was_said(spark, odd):
    index = jobs.text_index(spark, odd)
    word, account, records = index.orderBy(F.desc("records"), "word", "account_id").first()
    found = {r["account_id"]: r["records"] for r in search.accounts_that_mention(index, word.upper()).collect()}
    assert found[account] == records and len(found) == index.where(F.col("word") == word).count()
    assert search.accounts_that_mention(index, f"{word}, nosuchword").isEmpty()
    assert search.accounts_that_mention(index, " - ").isEmpty()
    assert "In(word" in search.accounts_that_mention(index, f"{word} quote")._jdf.queryExecution().toString()


def test_words_are_counted_where_the_records_of_an_account_are_together(spark, monkeypatch):
    monkeypatch.setattr(search, "RECORDS_A_SHARE", 3)
    # Texts made up for the test; a1 has more records than one task takes, and some rows come twice.
    texts = [(f"t{i}", "Quote sent", "quote" if i % 2 else None) for i in range(10)] + [("t0", "Quote sent", None), ("u", None, None), (None, "lost", "")]
    tasks = spark.createDataFrame(texts, "Id string, Subject string, Description string")
    calls = spark.createDataFrame([("c", None, "ÄRZTE-haus 7", "", "haus", None)], "Id string, " + ", ".join(f"{c} string" for c in search.CALL_TEXTS))
    texted = spark.createDataFrame([("s", " - ")], "Id string, Body string")
    feed = spark.createDataFrame([("p", "Post", 0, "d", None, "sent<br>sent"), ("q", "Post", 1, "d", "gone", "gone")],
                                 "Id string, Object string, IsDeleted int, ParentId string, Title string, Body string")
    links = "account_id string, record_id string"
    reached = spark.createDataFrame([("a1", f"t{i}") for i in range(10)] + [("a2", r) for r in ("t1", "c", "s", "u", "nowhere", None)], links)
    index = search.text_index(reached, spark.createDataFrame([("a2", "d")], links), tasks, calls, tasks.limit(0), texted, feed)
    assert sorted(map(tuple, index.collect())) == [
        ("7", "a2", 1), ("haus", "a2", 1), ("quote", "a1", 10), ("quote", "a2", 1), ("sent", "a1", 10), ("sent", "a2", 2), ("ärzte", "a2", 1)]
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [account_id" in plan[plan.index("Generate explode"):]


def test_a_sorted_table_is_not_merged_into_few_large_sorts(spark):
    stored = store_sorted(spark.range(1000).selectExpr("id % 10 word", "id"), "sorted", "word", "id")
    assert len(stored.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_jobs_reuse_the_stored_reach_map(spark, odd):
    jobs.account_edges(spark, odd)
    plan = jobs.activity_feed_counts(spark, odd)._jdf.queryExecution().toString()
    assert "account_edges" in plan and "tasks.parquet" not in plan


def test_overlapping_visits(spark):
    def visit(i, owner, start, end):
        return (i, owner, start and f"2025-{start}:00.000Z", end and f"2025-{end}:00.000Z")

    rows = [
        visit("a", "r", "03-01T09:00", "03-01T10:00"), visit("b", "r", "03-01T09:30", "03-03T08:00"),
        visit("c", "r", "03-01T10:00", "03-01T11:00"), visit("d", "r", "03-02T23:00", None), visit("e", "r", None, "03-02T23:00"),
        visit("f", "r", "03-03T07:00", "03-03T09:00"), visit("g", "other", "03-01T09:00", "03-04T10:00"),
        visit("h", None, "03-01T09:00", "03-01T10:00"), visit("i", "r", "03-05T10:00", "03-05T09:00"), visit("j", "r", "", "nan"),
    ]
    found = matching.rep_visit_overlaps(spark.createDataFrame(rows, "Id string, OwnerId string, ArrivalTime string, DepartureTime string"))
    assert sorted((r["visit_a"], r["visit_b"]) for r in found.collect()) == [
        ("a", "b"), ("b", "c"), ("b", "d"), ("b", "e"), ("b", "f")]


@pytest.mark.parametrize("threshold", [0.35, 0.6, 0.8, 1.0])
def test_similar_names_match_a_comparison_of_all_pairs(spark, threshold):
    rng = random.Random(6)
    names = ["Oak Vet Clinic", "oak  vet clinic", "Oak Vet Clinik", "Oakvet Clinic", "Öak Vet Clinic", "ab", "AB ", "abc", "abcd", ""]
    for _ in range(40):
        name = list(rng.choice(["River Animal Hospital", "North Shore Veterinary", "Paws", "River Animal Clinic"]))
        for _ in range(rng.randrange(4)):
            name[rng.randrange(len(name))] = rng.choice("aeioux ")
        names.append("".join(name))
    rows = [(f"{i:03}", n, rng.choice(["Bonn", " bonn", "Ulm", None]), int(i % 17 == 0)) for i, n in enumerate(names)]
    accounts = spark.createDataFrame(rows, "Id string, Name string, BillingCity string, IsDeleted int")

    def key(text):
        return " ".join((text or "").lower().split())

    expected = {}
    for a, b in itertools.combinations([r for r in rows if not r[3]], 2):
        x, y = ({key(r[1])[i:i + 3] for i in range(len(key(r[1])) - 2)} for r in (a, b))
        similarity = 1.0 if key(a[1]) == key(b[1]) else len(x & y) / len(x | y) if x | y else 0.0
        if key(a[2]) == key(b[2]) and similarity >= threshold:
            expected[a[0], b[0]] = similarity
    found = matching.similar_accounts(accounts, threshold).collect()
    assert {(r["id_a"], r["id_b"]): r["similarity"] for r in found} == expected and len(found) == len(expected)


def test_conversations_end_after_the_gap(spark):
    def at(days, seconds=0):
        return dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=days, seconds=seconds)

    people = spark.createDataFrame([("p", 0), ("q", 0), ("gone", 1)], "Id string, IsDeleted int")
    logs = "Id string, ParentObjectId string, ActivityDate timestamp, CreatedDate timestamp"
    calls = spark.createDataFrame([("1", "p", at(0), at(9)), ("1", "p", at(0), at(9)), ("2", "p", None, at(7)), ("3", "gone", None, at(1))], logs)
    texts = spark.createDataFrame([("4", "p", at(14, 1), at(0)), ("5", "p", at(14, 2), at(0))], logs)
    tasks = spark.createDataFrame([("6", "p", "text: hello", at(20)), ("7", "p", "demo", at(21)), ("8", "q", "call back", at(3))],
                                  "Id string, WhoId string, Subject string, CreatedDate timestamp").selectExpr(
        "*", "string(null) Type", "double(null) CallDurationInSeconds", "string(null) CallType", "string(null) Dialpad_Call_Recording_URL")
    found = contacts.contact_conversations(people, tasks, calls, texts).select(
        "contact_id", F.unix_seconds("started"), F.unix_seconds("ended"), "calls", "texts").collect()
    assert sorted(map(tuple, found)) == [
        ("p", at(0).timestamp(), at(7).timestamp(), 2, 0), ("p", at(14, 1).timestamp(), at(20).timestamp(), 0, 3),
        ("q", at(3).timestamp(), at(3).timestamp(), 1, 0)]


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_shared_recipients_are_close_to_exact_counts(spark, request, snapshot):
    base = request.getfixturevalue(snapshot)
    exact = duck_rows(duck_for(base), """WITH r AS (SELECT DISTINCT ListEmailId AS l, nullif(lower(trim(EmailAddress)), '') AS e FROM email_sends)
        SELECT l, list(e) FILTER (e IS NOT NULL) FROM r GROUP BY ALL""")[1]
    people = {name: set(found or []) for name, found in exact}
    found = jobs.campaign_overlap(spark, base).collect()
    assert sorted((r["list_a"], r["list_b"]) for r in found) == list(itertools.combinations(sorted(people), 2))
    for r in found:
        a, b = people[r["list_a"]], people[r["list_b"]]
        assert abs(r["shared"] - len(a & b)) <= 0.05 * len(a | b) and abs(r["together"] - len(a | b)) <= 0.05 * len(a | b)


def test_summaries_take_new_sends_and_stay_within_the_error(spark):
    sends = spark.range(240_000).selectExpr("concat('L', id % 3) ListEmailId", "concat(' A', id div (1 + id % 3), '@x.org') EmailAddress")
    old, new = sends.where("EmailAddress < ' A5'"), sends.where("EmailAddress >= ' A5'")
    summaries = activity.with_new_sends(activity.recipient_summaries(old), new)
    exact = {r["l"]: set(r["e"]) for r in sends.groupBy(F.col("ListEmailId").alias("l")).agg(F.collect_set("EmailAddress").alias("e")).collect()}
    found = activity.campaign_overlap(summaries).collect()
    assert len(found) == 3
    for r in found:
        a, b = exact[r["list_a"]], exact[r["list_b"]]
        assert abs(r["shared"] - len(a & b)) <= 0.05 * len(a | b) and abs(r["together"] - len(a | b)) <= 0.05 * len(a | b)


def test_the_stored_index_takes_few_bytes_for_each_trigram_of_a_text(spark, tmp_path):
    ids = spark.range(60000).select(F.col("id").cast("string").alias("Id"))
    ids.withColumn("Subject", F.concat(F.lit("renewal quote of clinic "), "Id")).write.parquet(f"{tmp_path}/tasks.parquet")
    for name in ("call_logs", "cases"):
        ids.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.record_search(spark, str(tmp_path), "clinic 5999")
    assert found.count() == 11
    files = [f for f in found.inputFiles() if "/grams/" in f]
    size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
    assert size < 4 * spark.read.parquet(*files).count()


def test_few_texts_are_indexed_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "CHARACTERS_A_LOT", 1000)
    rows = [(f"{i % 40}", f"text {i % 40} " + "x" * 90, None) for i in range(45)]
    tasks = spark.createDataFrame(rows, "Id string, Subject string, Description string")
    tasks.write.parquet(f"{tmp_path}/tasks.parquet")
    for name in ("call_logs", "cases"):
        tasks.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.record_search(spark, str(tmp_path), "Text 3")
    assert sorted(r["record_id"] for r in found.collect()) == ["3", *(f"{i}" for i in range(30, 40))]
    assert len([f for f in found.inputFiles() if "/grams/" in f]) >= 3
