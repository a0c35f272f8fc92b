"""The detail page of an account as one nested document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.operators.pipeline import deal_status


def _lists(rows: DataFrame, name: str, fields: dict[str, str]) -> DataFrame:
    """(account_id, name): each account's distinct records as structs, by id."""
    record = F.struct(F.col("Id").alias("id"), *(F.col(c).alias(f) for f, c in fields.items()))
    return rows.where(F.col("AccountId").isNotNull()).select(
        F.col("AccountId").alias("account_id"), record.alias("record")).distinct().groupBy("account_id").agg(
        F.sort_array(F.collect_list("record")).alias(name))


def account_dossier(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, assets: DataFrame,
                    cases: DataFrame, waypoints: DataFrame) -> DataFrame:
    """One row per account with its people, deals, equipment, cases and rep visits as lists, empty where it has none.

    A document holds all records of its account, so its size is the size of that page.
    """
    live = F.col("IsDeleted") == 0
    parts = [
        _lists(contacts.where(live), "people", {"name": "Name", "title": "Title", "email": "Email"}),
        _lists(opportunities.withColumn("status", deal_status()), "deals", {"name": "Name", "status": "status", "amount": "Amount"}),
        _lists(assets.where(live), "equipment",
               {"name": "Name", "system": "Ultrasound_System", "serial": "SerialNumber", "price": "Price"}),
        _lists(cases, "cases", {"number": "CaseNumber", "subject": "Subject", "status": "Status"}),
        _lists(waypoints, "visits", {"date": "VisitDate", "route": "RouteName", "notes": "Notes"}),
    ]
    page = accounts.select(F.col("Id").alias("account_id"), F.col("Name").alias("name"))
    for part in parts:
        name = part.columns[1]
        page = page.join(part, "account_id", "left").withColumn(name, F.coalesce(name, F.array().cast(part.schema[name].dataType)))
    return page


ACCOUNT_DOSSIER_COUNTS_SQL = """SELECT a.Id AS account_id, a.Name AS name,
  (SELECT count(*) FROM contacts c WHERE c.AccountId = a.Id AND c.IsDeleted = 0) AS people,
  (SELECT count(*) FROM opportunities o WHERE o.AccountId = a.Id) AS deals,
  (SELECT count(*) FROM assets s WHERE s.AccountId = a.Id AND s.IsDeleted = 0) AS equipment,
  (SELECT count(*) FROM cases x WHERE x.AccountId = a.Id) AS cases,
  (SELECT count(*) FROM waypoints w WHERE w.AccountId = a.Id) AS visits
FROM accounts a"""
