"""Declared schemas of CRM objects that only some exports carry.

Notes, feed items, files, attachments, quotes, opportunity history, extra
serial numbers, buying-group memberships, training records, contracts, SMS,
demo bookings, calendar events, rep visit waypoints and routes, web tracking,
campaigns, campaign members, leads and task relations (extra records a task
is about). A snapshot without one of them reads it
as an empty DataFrame with this schema, so the views built on it return no
rows instead of failing.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def _strings(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, S) for n in names]


OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "notes": _schema(*_strings("Id", "ParentId", "OwnerId", "Title", "Body"), ("IsDeleted", L), ("CreatedDate", TS)),
    "feed_posts": _schema(*_strings("Id", "ParentId", "InsertedById", "Title", "Body"), ("IsDeleted", L),
                          ("CreatedDate", TS)),
    "news_feed": _schema(*_strings("Id", "ParentId", "InsertedById", "Title", "Body", "Type"), ("CreatedDate", TS)),
    "feed_tracked_change": _schema(*_strings("Id", "FeedItemId", "FieldName", "OldValue", "NewValue")),
    "feed_comments": _schema(*_strings("Id", "ParentId", "InsertedById", "CommentBody"), ("IsDeleted", L),
                             ("CreatedDate", TS)),
    "file_blobs": _schema(*_strings("content_version_id", "parent_id", "parent_type", "title", "extension"),
                          ("size_bytes", L), ("is_inline", L), ("release_bucket", S)),
    "attachments": _schema(*_strings("Id", "AccountId", "ParentId", "Name", "ContentType", "Description",
                                     "CreatedById"),
                           ("BodyLength", L), ("IsDeleted", L), ("CreatedDate", TS)),
    "quotes": _schema(*_strings("Id", "Name", "QuoteNumber", "Status", "AccountId", "OpportunityId", "CreatedById"),
                      ("TotalPrice", D), ("ExpirationDate", S), ("CreatedDate", TS)),
    "opp_history": _schema(*_strings("Id", "OpportunityId", "StageName"), ("Amount", D), ("CloseDate", S),
                           ("CreatedDate", TS)),
    "serial_numbers": _schema(*_strings("Id", "AccountId", "Name"), ("IsDeleted", L), ("CreatedDate", TS)),
    "tvc_memberships": _schema(*_strings("Id", "AccountId", "ParentAccountId", "Name", "MembershipStatus"),
                               ("CreatedDate", TS)),
    "training_records": _schema(*_strings("Id", "AccountId", "ContactId", "OpportunityId", "TrainingType", "Status",
                                          "Sonographer", "TrainingDate", "CompletionDate"),
                                ("CreatedDate", TS)),
    "contracts": _schema(*_strings("Id", "AccountId", "Name", "ContractNumber", "Contract_Type", "Status",
                                   "StartDate", "ActivatedDate", "CompanySignedDate", "CustomerSignedDate",
                                   "CustomerSignedTitle"),
                         ("ContractTerm", D), ("Shipped", S), ("IsDeleted", L), ("CreatedDate", TS)),
    "sms_logs": _schema(*_strings("Id", "ParentObjectId", "RelatedObjectIds", "AgentName", "CompanyNumber",
                                  "CustomerNumber", "Direction", "Body", "MessageStatus", "Subject"),
                        ("CreatedDate", TS), ("ActivityDate", TS)),
    "calendly_actions": _schema(*_strings("Id", "EventTypeName", "EventSubject", "InviteeName", "InviteeEmail",
                                          "PublisherName", "Location", "CancelReason"),
                                ("EventStartTime", TS), ("EventCanceled", L), ("InviteeCanceled", L)),
    "calendar_events": _schema(*_strings("Id", "AccountId", "WhatId", "OwnerId", "Subject", "Description", "Location",
                                         "Type", "Sales_Rep", "ActivityDate", "Calendly_IsNoShow",
                                         "Calendly_IsRescheduled", "Demo_Completed_Date"),
                               ("StartDateTime", TS), ("DurationInMinutes", D)),
    "waypoints": _schema(*_strings("Id", "AccountId", "OwnerId", "RouteId", "Notes", "VisitDate"),
                         ("ArrivalTime", TS), ("DepartureTime", TS)),
    "maps_routes": _schema(*_strings("Id", "Name"), ("TravelDistance", D), ("TravelTime", D)),
    "web_tracking": _schema(*_strings("ContactId", "LeadGrade", "FirstConversionEvent", "RecentConversionEvent",
                                      "FoundSiteVia", "FirstConversionDate", "RecentConversionDate"),
                            ("WebsiteVisits", L), ("TotalPageViews", L), ("UniquePagesViewed", L),
                            ("RecentVisit", TS)),
    "campaigns": _schema(*_strings("Id", "Name", "Type", "Status", "StartDate", "EndDate")),
    "campaign_members": _schema(*_strings("Id", "CampaignId", "ContactId", "LeadId", "Status", "FirstRespondedDate"),
                                ("HasResponded", L), ("CreatedDate", TS)),
    "task_relations": _schema(*_strings("Id", "TaskId", "RelationId")),
    "leads": _schema(*_strings("Id", "Company", "FirstName", "LastName", "ConvertedAccountId")),
}
