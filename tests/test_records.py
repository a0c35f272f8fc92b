"""Views over optional objects on small made-up rows, and over the feed, calendar and visits of an export."""

from __future__ import annotations

import pytest

from crmscope import records
from crmscope.operators.feed import ACTIVITY_FEED_COUNTS_SQL
from crmscope.plans import jobs
from crmscope.sources.optional import OPTIONAL_SCHEMAS
from crmscope.sources.snapshot import SCHEMAS
from tests.conftest import duck_for


def frame(spark, name, rows):
    schema = SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def small_export(spark):
    # Made-up records: account A (contact C live, contact X deleted, opportunity O, case K), account B.
    accounts = frame(spark, "accounts", [{"Id": "001A", "Name": "A", "IsDeleted": 0}, {"Id": "001B", "Name": "B"}])
    contacts = frame(spark, "contacts", [{"Id": "003C", "AccountId": "001A", "IsDeleted": 0},
                                         {"Id": "003X", "AccountId": "001A", "IsDeleted": 1}])
    opps = frame(spark, "opportunities", [{"Id": "006O", "AccountId": "001A", "Name": "O", "IsClosed": 0}])
    cases = frame(spark, "cases", [{"Id": "500K", "AccountId": "001A", "CaseNumber": "1"}])
    tasks = frame(spark, "tasks", [{"Id": "00TT", "WhatId": "001B"}])
    assets = frame(spark, "assets", [])
    users = frame(spark, "users", [{"Id": "005U", "Name": "Una Rep", "IsActive": 1}])
    edges = records.record_edges(accounts, contacts, opps, cases, tasks, assets, frame(spark, "contracts", []),
                                 frame(spark, "leads", []))
    return users, edges


def test_notes_reach_and_author_filter(spark):
    users, edges = small_export(spark)
    notes = frame(spark, "notes", [
        {"Id": "002a", "ParentId": "003C", "OwnerId": "005U", "Body": "one<br>two", "IsDeleted": 0},
        {"Id": "002b", "ParentId": "003X", "OwnerId": "005U", "IsDeleted": 0},
        {"Id": "002c", "ParentId": "006O", "OwnerId": None, "IsDeleted": 0},
        {"Id": "002d", "ParentId": "001A", "OwnerId": "005U", "IsDeleted": 1},
        {"Id": "002e", "ParentId": "500K", "OwnerId": "005U", "IsDeleted": 0},
    ])
    rows = {r["note_id"]: r for r in records.account_notes(notes, users, edges).collect()}
    assert set(rows) == {"002a", "002c"}
    assert rows["002a"]["body"] == "one\ntwo" and rows["002c"]["author"] == "(unknown)"
    unknown = records.account_notes(notes, users, edges, author="(unknown)").collect()
    assert [r["note_id"] for r in unknown] == ["002c"]
    counts = {(r["account_id"], r["author"]): r["notes"] for r in records.notes_by_author(notes, users, edges).collect()}
    assert counts == {("001A", "Una Rep"): 1, ("001A", "(unknown)"): 1}


def test_file_paths_and_labels(spark):
    _, edges = small_export(spark)
    files = frame(spark, "file_blobs", [
        {"content_version_id": "068a", "parent_id": "500K", "parent_type": "500", "title": "scan", "extension": "pdf",
         "size_bytes": 10, "is_inline": 0, "release_bucket": "c"},
        {"content_version_id": "068b", "parent_id": "00TT", "parent_type": "00T", "title": None, "extension": "",
         "size_bytes": None, "is_inline": 1, "release_bucket": "2026-06-22-e"},
    ])
    got = {r["file_id"]: r for r in records.account_files(files, edges, "early/", "late/").collect()}
    assert got["068a"]["path"] == "early/c/068a.pdf" and got["068a"]["parent_label"] == "Case"
    assert got["068b"]["path"] == "late/e/068b.bin" and got["068b"]["account_id"] == "001B"
    assert got["068b"]["title"] == "(untitled)" and got["068b"]["inline"] is True


def test_feed_comments_reach_through_feed_items(spark):
    users, edges = small_export(spark)
    posts = frame(spark, "feed_posts", [{"Id": "0D5p", "ParentId": "006O", "IsDeleted": 0, "Title": "hi"}])
    items = frame(spark, "news_feed", [{"Id": "0D6n", "ParentId": "001A", "Type": "TrackedChange"}])
    changes = frame(spark, "feed_tracked_change", [
        {"Id": "c1", "FeedItemId": "0D6n", "FieldName": "Phone", "OldValue": "1", "NewValue": "2"},
        {"Id": "c2", "FeedItemId": "0D6n", "FieldName": "OwnerId", "OldValue": "005Hov8QS7UOyemIMD", "NewValue": "x"},
    ])
    comments = frame(spark, "feed_comments", [
        {"Id": "0D7a", "ParentId": "0D5p", "IsDeleted": 0, "CommentBody": "reply"},
        {"Id": "0D7b", "ParentId": "0D6n", "IsDeleted": 0, "CommentBody": "on a change"},
        {"Id": "0D7c", "ParentId": "006O", "IsDeleted": 0, "CommentBody": "not on a feed item"},
    ])
    feed = records.activity_feed(edges, posts, items, changes, comments, users).collect()
    kinds = sorted((r["kind"], r["feed_id"], r["field"] or "") for r in feed)
    assert kinds == [("Comment", "0D7a", ""), ("Comment", "0D7b", ""), ("Post", "0D5p", ""),
                     ("Tracked change", "0D6n", "Phone")]
    assert sorted(r["rank"] for r in feed) == [1, 2, 3, 4]


GIVEN = {
    "touch_bookings": """
        SELECT DISTINCT c.AccountId, b.Id FROM calendar_events b JOIN contacts c ON lower(b.InviteeEmail) = lower(c.Email)
        JOIN accounts a ON a.Id = c.AccountId WHERE b.Source = 'Booking' AND c.IsDeleted = 0 AND c.Email <> ''""",
    "touch_events": """
        WITH owned AS (SELECT Id AS account_id, Id AS record FROM accounts UNION SELECT AccountId, Id FROM opportunities
          UNION SELECT AccountId, Id FROM cases)
        SELECT DISTINCT a.Id, e.Id FROM calendar_events e JOIN owned o ON o.record IN (e.AccountId, e.WhatId)
        JOIN accounts a ON a.Id = o.account_id WHERE e.Source = 'Calendar'""",
    "touch_visits": "SELECT DISTINCT a.Id, w.Id FROM waypoints w JOIN accounts a ON w.AccountId = a.Id",
}


@pytest.mark.parametrize("name", sorted(GIVEN))
def test_touches_of_bookings_events_and_visits_in_the_export(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001).select("account_id", "record_id").collect()
    want = sorted(duck_for(sf001).execute(GIVEN[name]).fetchall())
    assert want and sorted(map(tuple, rows)) == want


def test_visits_name_route_and_times(spark, sf001):
    visits = {r["record_id"]: r for r in jobs.touch_visits(spark, sf001).collect()}
    for row in duck_for(sf001).execute("SELECT Id, RouteName, ArrivalTime, DepartureTime FROM waypoints").fetchall():
        if row[0] in visits:
            times = [t[11:16] for t in row[2:] if t and t != "nan"]
            assert (visits[row[0]]["route"], visits[row[0]]["time_range"]) == (row[1], "–".join(times) or None)


def test_feed_holds_the_posts_changes_and_comments_of_the_export(spark, sf001):
    rows = jobs.activity_feed(spark, sf001).groupBy("kind").count().collect()
    want = duck_for(sf001).execute(f"SELECT sum(posts), sum(changes), sum(comments) FROM ({ACTIVITY_FEED_COUNTS_SQL})").fetchone()
    assert {r["kind"]: r["count"] for r in rows} == dict(zip(("Post", "Tracked change", "Comment"), want))
