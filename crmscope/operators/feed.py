"""The feed on an account and its records, by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import looks_like_id, utc_month
from crmscope.operators.reach import ACCOUNT_EDGES_SQL


def activity_feed_counts(edges: DataFrame, feed: DataFrame) -> DataFrame:
    """Posts, tracked changes and comments per account and month.

    ``edges`` is the reach map; ``feed`` holds posts, system news items, their field changes and
    comments, told apart by Object. Changes and comments reach an account through the post or item
    they belong to; changes that only show record ids are left out, since each comes with names too.
    """
    live = F.col("IsDeleted") == 0
    items = feed.where(((F.col("Object") == "Post") & live) | (F.col("Object") == "NewsItem")).select(
        F.col("ParentId").alias("record_id"), F.col("Id").alias("item"), "Object", "Type",
        utc_month("CreatedDate").alias("month"),
    ).join(edges.select("account_id", "record_id"), "record_id").drop("record_id").distinct()
    changes = feed.where((F.col("Object") == "Change") & F.col("FieldName").isNotNull() & ~looks_like_id("OldValue")
                         & ~looks_like_id("NewValue")).select(F.col("FeedItemId").alias("item"), "Id").distinct()
    comments = feed.where((F.col("Object") == "Comment") & live).select(
        F.col("ParentId").alias("item"), "Id", utc_month("CreatedDate").alias("month")).distinct()
    tracked = items.where("Object = 'NewsItem' and Type = 'TrackedChange'").select("account_id", "month", "item")
    rows = (
        items.where("Object = 'Post'").select("account_id", "month", F.lit("posts").alias("what"))
        .unionByName(tracked.join(changes, "item").select("account_id", "month", F.lit("changes").alias("what")))
        .unionByName(items.select("account_id", "item").join(comments, "item")
                     .select("account_id", "month", F.lit("comments").alias("what")))
    )
    return rows.groupBy("account_id", "month").agg(
        *(F.count_if(F.col("what") == n).alias(n) for n in ("posts", "changes", "comments")))


ACTIVITY_FEED_COUNTS_SQL = f"""WITH edges AS ({ACCOUNT_EDGES_SQL}),
items AS (
  SELECT DISTINCT e.account_id, f.Id, f.Object, f.Type, f.CreatedDate FROM feed_posts f
  JOIN edges e ON f.ParentId = e.record_id WHERE f.Object = 'NewsItem' OR (f.Object = 'Post' AND f.IsDeleted = 0)
),
found AS (
  SELECT account_id, Id, 'p' AS what, CreatedDate FROM items WHERE Object = 'Post'
  UNION SELECT i.account_id, c.Id, 'c', i.CreatedDate FROM items i JOIN feed_posts c ON c.FeedItemId = i.Id
  WHERE c.Object = 'Change' AND i.Object = 'NewsItem' AND i.Type = 'TrackedChange' AND c.FieldName IS NOT NULL
    AND NOT coalesce(length(c.OldValue) IN (15, 18) AND regexp_matches(c.OldValue, '^[0-9A-Za-z]{{3}}'), false)
    AND NOT coalesce(length(c.NewValue) IN (15, 18) AND regexp_matches(c.NewValue, '^[0-9A-Za-z]{{3}}'), false)
  UNION SELECT i.account_id, c.Id, 'r', c.CreatedDate FROM items i JOIN feed_posts c ON c.ParentId = i.Id
  WHERE c.Object = 'Comment' AND c.IsDeleted = 0
)
SELECT account_id, CAST(date_trunc('month', timezone('UTC', CreatedDate)) AS DATE) AS month,
  count(*) FILTER (what = 'p') AS posts, count(*) FILTER (what = 'c') AS changes, count(*) FILTER (what = 'r') AS comments
FROM found GROUP BY ALL"""
