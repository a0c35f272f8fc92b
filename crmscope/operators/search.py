"""Search by what was written: a word index per account, and a trigram index that finds any piece of text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmscope.operators import touches
from crmscope.operators.channels import messages_as_calls
from crmscope.operators.reach import ACCOUNT_EDGES_SQL, parent_links
from crmscope.operators.touches import TOUCH_CANDIDATES_CTE

WORD = r"[\p{L}\p{Nd}]+"
BREAKS = r"<br>|</?p>"
SHORTEST_TERM = 3
RECORDS_A_SHARE = 2_000  # accounts with more records are shared among tasks; so many records repeat most of their words
ROWS_A_PART, MOST_PARTS = 50_000, 4096  # searched texts are dealt to folders, of which a search reads those it needs
CHARACTERS_A_LOT, TEXTS_A_LOT = 3_000_000, 25_000  # at most, of the texts that one task indexes at a time
INDEX_PAGES = {"parquet.page.row.count.limit": str(2 * TEXTS_A_LOT), "parquet.dictionary.page.size": str(4 << 20)}

CALL_TEXTS = ("AICallPurpose", "AISummary", "AIActionItems", "CallDispositionNotes", "Comments")
SEARCHED = {
    "task": ("Subject", "Description"),
    "call": CALL_TEXTS,
    "case": ("Subject", "Description", "Immediate_Area_of_Concern", "Notes_on_OPD"),
}


def words_of(*texts: Column) -> Column:
    """The distinct words of some texts, lower-cased: longest runs of letters and decimal digits."""
    together = F.concat_ws("\n", *texts)
    return F.array_distinct(F.transform(F.regexp_extract_all(together, F.lit(WORD), F.lit(0)), F.lower))


def account_texts(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, tasks: DataFrame,
                  call_logs: DataFrame, cases: DataFrame, sms_logs: DataFrame) -> DataFrame:
    """(account_id, record_id) of the tasks, calls, text messages and cases of each account, each pair once."""
    links = parent_links(accounts, contacts, opportunities)
    parts = [
        touches.touch_tasks(accounts, contacts, opportunities, tasks, links, detail=False),
        touches.touch_calls(accounts, contacts, opportunities, call_logs, links, detail=False),
        touches.touch_calls(accounts, contacts, opportunities, messages_as_calls(sms_logs), links, detail=False),
        touches.touch_cases(accounts, cases),
    ]
    return reduce(DataFrame.unionByName, [p.select("account_id", "record_id") for p in parts])


def text_index(reached: DataFrame, edges: DataFrame, tasks: DataFrame, call_logs: DataFrame, cases: DataFrame,
               sms_logs: DataFrame, feed: DataFrame) -> DataFrame:
    """How many records of each account hold each word: (word, account_id, records).

    ``reached`` is as from ``account_texts``; posts of the feed belong to the accounts that the reach
    map ``edges`` ties their parent record to. Each record's words are cut out once and then travel
    instead of its texts, as one string, which takes less room than a list. They are counted where the
    records of an account are together, so that a task holds each word of an account once. Accounts with
    many records are shared among tasks, and only their counts are added up after that.
    """
    posts = feed.where((F.col("Object") == "Post") & (F.col("IsDeleted") == 0))
    of_posts = posts.select(F.col("ParentId").alias("parent"), F.col("Id").alias("record_id")).distinct().join(
        edges.select("account_id", F.col("record_id").alias("parent")), "parent").select("account_id", "record_id").distinct()
    written = [
        (tasks, ("Subject", "Description"), None), (cases, ("Subject", "Description"), None), (call_logs, CALL_TEXTS, None),
        (sms_logs, ("Body",), None), (posts, ("Title", "Body"), BREAKS),
    ]
    words = reduce(DataFrame.unionByName, [
        rows.select(F.col("Id").alias("record_id"), F.array_join(words_of(*(
            F.regexp_replace(c, blanks, " ") if blanks else F.col(c) for c in columns)), " ").alias("words"))
        for rows, columns, blanks in written]).where(F.col("words") != "")
    pairs = reached.unionByName(of_posts)
    large = pairs.groupBy("account_id").agg(F.ceil(F.count("*") / RECORDS_A_SHARE).alias("shares")).where("shares > 1")
    shared = pairs.join(F.broadcast(large), "account_id", "left").select(
        "account_id", "record_id", F.pmod(F.xxhash64("record_id"), F.coalesce("shares", F.lit(1))).alias("share"))
    told = shared.join(touches.in_parts(words, "record_id").dropDuplicates(["record_id"]), "record_id").drop("record_id")
    counts = touches.in_parts(told, "account_id", "share").select(
        "account_id", "share", F.explode(F.split("words", " ")).alias("word")).groupBy("word", "account_id", "share").count()
    return touches.in_parts(counts, "word", "account_id").groupBy("word", "account_id").agg(F.sum("count").alias("records"))


def accounts_that_mention(index: DataFrame, phrase: str) -> DataFrame:
    """Accounts whose records hold all words of a phrase: (account_id, records), most records of the rarest word first.

    A phrase without words finds nothing. Reads only those parts of the stored index that hold the words.
    """
    words = [r[0] for r in index.sparkSession.range(1).select(F.explode(words_of(F.lit(phrase)))).collect()]
    return index.where(F.col("word").isin(words)).groupBy("account_id").agg(
        F.min("records").alias("records"), F.count("*").alias("found")).where(F.col("found") == len(words)).drop(
        "found").orderBy(F.desc("records"), "account_id")


def searched_texts(tasks: DataFrame, call_logs: DataFrame, cases: DataFrame, parts: int) -> DataFrame:
    """Every text that ``record_search`` covers, lower-cased: (record_type, record_id, column_name, part, text_key, text)."""
    sources = {"task": tasks, "call": call_logs, "case": cases}
    texts = [rows.select(F.lit(kind).alias("record_type"), F.col("Id").alias("record_id"), F.stack(
        F.lit(len(SEARCHED[kind])), *(x for c in SEARCHED[kind] for x in (F.lit(c), F.lower(c)))).alias("column_name", "text"))
        for kind, rows in sources.items()]
    return reduce(DataFrame.unionByName, texts).where(F.length("text") >= SHORTEST_TERM).withColumn(
        "text_key", F.xxhash64("text")).withColumn("part", F.pmod("text_key", F.lit(parts)).cast("int"))


def trigrams(text: Column) -> Column:
    """The distinct runs of three characters of a text, found in one pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1)))


def text_grams(texts: DataFrame) -> DataFrame:
    """Which trigrams each text holds: (gram, part, text_key)."""
    return texts.select(F.explode(trigrams(F.col("text"))).alias("gram"), "part", "text_key")


def record_search(grams: DataFrame, texts: DataFrame, places: DataFrame, term: str) -> DataFrame:
    """Records with a text that contains ``term``: (record_type, record_id, column_name).

    ``grams`` (gram, part, text_key) names the texts that hold each trigram, ``texts`` (part, text_key, text)
    is partitioned by part, ``places`` says where each text stands. Only texts with all of the term's
    trigrams are compared, and only the parts that hold such texts are read. Terms under three characters
    are refused.
    """
    if len(term) < SHORTEST_TERM:
        raise ValueError(f"a search term needs at least {SHORTEST_TERM} characters: {term!r}")
    small = grams.sparkSession.range(1).select(F.lower(F.lit(term))).first()[0]
    wanted = sorted({small[i:i + SHORTEST_TERM] for i in range(len(small) - SHORTEST_TERM + 1)})
    may_match = grams.where(F.col("gram").isin(wanted)).groupBy("part", "text_key").agg(
        F.count("*").alias("n")).where(F.col("n") == len(wanted)).drop("n")
    parts = [row[0] for row in may_match.select("part").distinct().collect()]
    texts, places = (rows.where(F.col("part").isin(parts)) for rows in (texts, places))
    found = texts.join(may_match, ["part", "text_key"]).where(F.contains("text", F.lit(small))).select("part", "text_key")
    return places.join(found, ["part", "text_key"]).select("record_type", "record_id", "column_name").distinct()


# ---------------------------------------------------------------- the same results in DuckDB SQL, for the tests

TEXT_INDEX_SQL = rf"""WITH {TOUCH_CANDIDATES_CTE},
written AS (
  SELECT account_id, record_id, concat_ws(' ', t.Subject, t.Description) AS body
    FROM tt JOIN tasks t ON record_id = Id
  UNION SELECT account_id, record_id, concat_ws(' ', {", ".join(CALL_TEXTS)}) FROM tc JOIN call_logs ON record_id = Id
  UNION SELECT account_id, record_id, concat_ws(' ', Subject, Description) FROM tcs JOIN cases ON record_id = Id
  UNION SELECT l.account_id, m.Id, m.Body FROM sms_logs m JOIN links l ON m.ParentObjectId = l.ref_id
  UNION SELECT acc.Id, m.Id, m.Body FROM sms_logs m JOIN acc
    ON length(acc.Id) = 18 AND contains(lower(m.RelatedObjectIds), lower(acc.Id))
  UNION SELECT e.account_id, f.Id, regexp_replace(concat_ws(' ', f.Title, f.Body), '<br>|</?p>', ' ', 'g')
    FROM feed_posts f JOIN ({ACCOUNT_EDGES_SQL}) e ON f.ParentId = e.record_id WHERE f.Object = 'Post' AND f.IsDeleted = 0
),
words AS (SELECT DISTINCT account_id, record_id, unnest(regexp_extract_all(body, '[\p{{L}}\p{{Nd}}]+')) AS word FROM written)
SELECT lower(word) AS word, account_id, count(DISTINCT record_id) AS records FROM words GROUP BY ALL"""

RECORD_SEARCH_SQL = "\nUNION\n".join(
    f"SELECT '{kind}' AS record_type, Id AS record_id, '{c}' AS column_name FROM {table} WHERE contains(lower({c}), 'renewal q')"
    for kind, table in (("task", "tasks"), ("call", "call_logs"), ("case", "cases")) for c in SEARCHED[kind])
