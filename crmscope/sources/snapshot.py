"""Declared schemas of the CRM export and a loader for one snapshot folder.

Every table is read with its declared ``StructType`` so a job never depends on
schema inference, and a table that is absent from the folder comes back as an
empty DataFrame with that schema: optional objects then flow through joins as
"no rows" instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crmscope.sources.optional import OPTIONAL_SCHEMAS

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def _strings(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, S) for n in names]


# Columns and types of the twelve exported objects, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(*_strings("Id", "Name", "Email", "Title"), ("IsActive", L), ("CreatedDate", TS)),
    "accounts": _schema(
        *_strings(
            "Id", "Name", "ParentId", "Corporate_Group", "OwnerId", "Hospital_ID", "BillingStreet",
            "BillingCity", "BillingState", "BillingPostalCode", "Phone", "Email", "Website", "Territory",
            "Regional_Clinical_Specialist", "Ultrasound_System", "Clinic_Performance_Tier",
            "Practice_Specialty", "Scan_Package", "US_Install_Date", "Most_Recent_Install_Date",
            "Last_OSR_Call_Visit", "Scan_Package_End_Date", "EMA_Support_End_Date", "EMA_Hardware_End_Date",
        ),
        ("Number_of_Doctors", D),
        *[(n, L) for n in ("Partner", "VIP", "Past_Due", "Compliant", "Has_Ultrasound", "IsDeleted")],
        ("CreatedDate", TS),
    ),
    "contacts": _schema(
        *_strings(
            "Id", "AccountId", "Name", "FirstName", "LastName", "Title", "Department", "Email", "Phone",
            "MobilePhone", "EmailBouncedReason", "EmailBouncedDate", "pi_grade",
        ),
        ("pi_score", D),
        *_strings(
            "pi_last_activity", "MailingCity", "MailingState", "Confirmed_Date", "HasOptedOutOfEmail",
            "DoNotCall", "No_longer_at_Company", "Primary_Contact", "Certification", "Cardiac_Certification",
            "Contact_Confirmed", "Abdomen_M1", "Abdomen_M2", "Abdomen_M3", "Abdominal_M4", "Abdominal_M5",
            "Cardiac_M1", "Cardiac_M2", "Cardiac_M5",
        ),
        ("IsDeleted", L),
        ("CreatedDate", TS),
    ),
    "opportunities": _schema(
        *_strings(
            "Id", "AccountId", "OwnerId", "Name", "StageName", "Type", "Sub_Type", "LeadSource",
            "Reason_Lost", "Reason_Lost_Note", "Description", "NextStep",
        ),
        ("Amount", D),
        ("IsWon", L),
        ("IsClosed", L),
        *_strings("CloseDate", "Demo_Completed_Date"),
        ("CreatedDate", TS),
    ),
    "assets": _schema(
        *_strings(
            "Id", "AccountId", "ContactId", "Name", "SerialNumber", "AssetSerialNumber", "AssetPartNumber",
            "Ultrasound_System", "Status", "Description", "InstallDate", "PurchaseDate",
        ),
        ("Price", D),
        ("IsCompetitorProduct", L),
        ("IsDeleted", L),
        ("CreatedDate", TS),
    ),
    "tasks": _schema(
        *_strings(
            "Id", "AccountId", "WhatId", "WhoId", "OwnerId", "Subject", "Status", "Type", "Description",
            "CallDisposition", "CallType", "Dialpad_Call_Recording_URL",
        ),
        ("CallDurationInSeconds", D),
        ("ActivityDate", S),
        ("CreatedDate", TS),
    ),
    "call_logs": _schema(
        *_strings(
            "Id", "ParentObjectId", "RelatedObjectIds", "AgentName", "CallFrom", "CallTo", "CallType",
            "CallDisposition", "CallDispositionNotes", "AICallPurpose", "AIOutcome", "AISummary",
            "AIActionItems", "RecordingURL", "Comments",
        ),
        ("CallDuration", D),
        ("ConnectedDuration", D),
        ("ActivityDate", TS),
        ("CreatedDate", TS),
    ),
    "email_sends": _schema(
        *_strings("Id", "RecipientId", "ListEmailId", "EmailAddress", "Result"), ("CreatedDate", TS)
    ),
    "cases": _schema(
        *_strings(
            "Id", "AccountId", "CaseNumber", "Subject", "Status", "Priority", "Level_of_Urgency",
            "Type_of_Scan", "Patient_Name", "Patient_Age", "Immediate_Area_of_Concern", "Notes_on_OPD",
            "Description", "Sonographer_Call_Back_Log_Priority", "STAT",
        ),
        ("CreatedDate", TS),
        ("ClosedDate", TS),
        ("X1st_Callback_Time", TS),
        ("X1st_Callback_Completed_At", TS),
    ),
    "field_history": _schema(
        *_strings("Id", "ParentId", "ParentSobjectType", "Field", "OldValue", "NewValue", "CreatedById"),
        ("CreatedDate", TS),
    ),
    "contact_metrics": _schema(
        *_strings("Id", "ContactId", "Month"),
        ("EndDateTime", TS),
        *[
            (n, L)
            for n in (
                "EmailsSent", "EmailsOpened", "EmailsClicked", "EmailsReplied", "EmailsHardBounced",
                "EmailsSoftBounced", "CallsConnect", "CallsLeftVoicemail",
            )
        ],
    ),
    "upgrade_deals": _schema(
        ("hs_deal_id", L),
        *_strings("AccountId", "hs_system", "hs_install_date", "status", "hs_deal_stage", "hs_deal_product"),
        ("hs_deal_amount", D),
        ("hs_deal_createdate", S),
    ),
}

# Text columns that hold business dates as exported ('YYYY-MM-DD', sometimes with a time part, or dirty).
DATE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": (),
    "accounts": (
        "US_Install_Date", "Most_Recent_Install_Date", "Last_OSR_Call_Visit", "Scan_Package_End_Date",
        "EMA_Support_End_Date", "EMA_Hardware_End_Date",
    ),
    "contacts": (
        "EmailBouncedDate", "pi_last_activity", "Confirmed_Date", "Abdomen_M1", "Abdomen_M2", "Abdomen_M3",
        "Abdominal_M4", "Abdominal_M5", "Cardiac_M1", "Cardiac_M2", "Cardiac_M5",
    ),
    "opportunities": ("CloseDate", "Demo_Completed_Date"),
    "assets": ("InstallDate", "PurchaseDate"),
    "tasks": ("ActivityDate",),
    "call_logs": (),
    "email_sends": (),
    "cases": (),
    "field_history": (),
    "contact_metrics": ("Month",),
    "upgrade_deals": ("hs_install_date", "hs_deal_createdate"),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def declared_schema(name: str) -> T.StructType:
    """Schema of a core export table or of an optional object."""
    if name in SCHEMAS:
        return SCHEMAS[name]
    return OPTIONAL_SCHEMAS[name]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one export table with its declared schema; an absent table is empty."""
    schema = declared_schema(name)
    path = table_path(base, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class Snapshot:
    """The tables of one snapshot folder, read lazily and once per instance."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            declared_schema(name)
        except KeyError:
            raise AttributeError(name) from None
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def optional(self, name: str) -> DataFrame | None:
        """The table when the snapshot folder holds it, else None (for paths that only exist with it)."""
        if not _exists(self.spark, table_path(self.base, name)):
            return None
        return getattr(self, name)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    if "://" not in path and not path.startswith("/"):
        path = os.path.abspath(path)
    return _exists(spark, path)
