"""Languages, quality classifier, addresses, pseudonyms and nearest neighbours."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmscope.llm import language, neighbours, pseudonyms, quality_classifier, url_filter


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumn("held", F.col("doc_id") % 5 == 0)
    model = language.train(docs.where("not held"))
    found = language.identify(docs.where("held"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !?", "x"), ("и", "x")], "text string, score string")
    rows = language.identify(odd, model).collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True, True, True, False]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language.identify(odd, language.train(docs.where(F.lit(False)))).first()["lang_pred"] == "und"


def test_languages_are_learned_from_whole_texts(spark):
    # Texts made up for the test: every page opens with the same long notice, in neither language.
    notice, bodies = "please accept all terms before reading " * 200, {"de": "über straße und wald ", "fr": "la forêt près du château "}
    pages = [(lang, notice + f"{i} " + body * 900) for lang, body in bodies.items() for i in range(8)]
    model = language.train(spark.createDataFrame(pages, "lang string, text string"))
    found = language.identify(spark.createDataFrame([(k, v * 5) for k, v in bodies.items()], "lang string, text string"), model)
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in found.collect())


def test_classifier_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).dropDuplicates(["doc_id"])
    model = quality_classifier.train(docs, labels.where("doc_id % 4 <> 0"))
    judged = quality_classifier.score(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.9 * judged.count()
    odd = spark.createDataFrame([(1, None, None, None)], "doc_id long, text string, source string, lang string")
    assert 0 <= quality_classifier.score(odd, model).first()["score"] <= 1
    assert quality_classifier.train(docs.where(F.lit(False)), labels)(np.zeros((1, 582))).shape == (1,)


def test_every_unlabelled_text_can_teach(spark):
    # Texts made up for the test. Those of the small source come last by hash, behind 3,200 that say nothing.
    ids = [r[0] for r in spark.range(3640).orderBy(F.xxhash64("id")).collect()]
    good, bad = "plain words in a calm sentence. " * 9, "$$$ 777 ### WIN 999 !!! " * 9
    rows = [(i, (good, bad)[n % 2], "main") for n, i in enumerate(ids[:400])]
    rows += [(i, None, "main") for i in ids[400:3600]] + [(i, good, "small") for i in ids[3600:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, 1 - n % 2) for n, i in enumerate(ids[:400])], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    assert model.page.weights[zlib.crc32(b"source=small") % quality_classifier.NAMES] > 0


def test_addresses():
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    judge = url_filter.UrlJudge(rules, url_filter.STRICT_TERMS, url_filter.SOFT_TERMS, 2).judge
    assert judge("http://a.Example.NET/en/1?x") == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert judge("http://a.example.net/de") == ("a.example.net", "/de", "net/", "block")
    assert judge("http://notexample.com/de/") == ("notexample.com", "/de/", None, "allow")
    assert judge("http://a.net?q") == ("a.net", "", None, "allow")
    assert judge("http://casino.org")[3] == "block" and judge("http://casinos.org")[3] == "allow"
    assert judge("http://free.org")[3] == "allow" and judge("http://free-ads.org")[3] == "block"
    assert judge("http://free.org/free")[3] == "allow"
    assert judge(None) == judge("") == judge("no address") == ("", "", None, "allow")


def test_pseudonyms_keep_form_and_links(spark):
    # Names and numbers made up for the test.
    texts = ["to a.b@mail.example.com", "or A.B@mail.example.com.", "4111 1111 1111 1111", "4111111111111111",
             "4111111111111112", "at 10.0.0.7 on 1984-02-29", "not 1984-02-30", "+1 (523) 555-1055", None, "", "1.2.3"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, n int")
    new = [r["text"] for r in pseudonyms.pseudonymize(docs, "k", count="n").orderBy("doc_id").collect()]
    assert new[0][3:] == new[1][3:-1] and "a.b@" not in new[0] and new[0].endswith(".com")
    assert new[2].replace(" ", "") == new[3] != texts[3] and len(new[2]) == len(texts[2])
    assert [new[i] for i in (4, 6, 8, 9, 10)] == [texts[i] for i in (4, 6, 8, 9, 10)]
    assert "10.0.0.7" not in new[5] and "1984-02-29" not in new[5] and new[7].startswith("+1 (")
    beside = spark.createDataFrame([("4111111111111111 5555555555554444",), ("4111 1111 1111 1111 123 or 212-555-0187",)], "text string")
    first, second = (r["text"] for r in pseudonyms.pseudonymize(beside, "k").collect())
    assert first.split()[0] == new[3] and first.split()[1] != "5555555555554444"
    assert second.startswith(new[2] + " 123 or ") and "212-555-0187" not in second
    numbers = spark.range(1000).select(F.array(*[F.expr(f"id div {10 ** k} % 10").cast("int") for k in range(3)]).alias("d"))
    tens = F.array(*[F.lit(10)] * 3)
    assert numbers.select(pseudonyms.permuted(F.col("d"), tens, F.lit("k")).alias("p")).distinct().count() == 1000


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((600, 16))
    x[500:] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (5, x[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    got = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(0, 600, 20)}
    hits = 0
    for q, ids in got.items():
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        hits += len(set(best) & set(ids))
        assert len(ids) == 20 and q not in ids
        assert q or ids == best  # equal vectors come by id
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest(vectors.where(F.lit(False)), vectors).count() == 0


def test_neighbours_across_cells_and_blocks(spark, monkeypatch):
    for name, most in {"CELL": 100, "TASK_VECTORS": 60, "TASK_QUERIES": 20}.items():
        monkeypatch.setattr(neighbours, name, most)
    rng = np.random.default_rng(2)
    x = rng.standard_normal((60, 24))[rng.integers(0, 60, 3000)] + 0.05 * rng.standard_normal((3000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3001, [1.0] * 5), (3020, [9.0] * 30)]  # two of other lengths
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.candidates(vectors, vectors.where("vec_id % 20 = 0"), 20, 12, 0.98, 7, "vec_id", "embedding").cache()
    assert found.agg(F.sum("computed")).first()[0] < 0.4 * 3000 * 150
    got = {}
    for row in neighbours.ranked(found.where("ids is not null"), 20).collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    best = {q: {i for i in np.argsort(-(x @ x[q]))[:21] if i != q} for q in range(0, 3000, 20)}
    assert got.keys() == best.keys() and {len(ids) for ids in got.values()} == {20}
    assert sum(len(best[q] & set(got[q])) for q in best) >= 0.9 * 20 * len(best)


def test_the_key_stays_out_of_plans_and_account_numbers_stay_valid(spark, monkeypatch):
    # Numbers made up for the test, with right check digits but for the second account number.
    texts = ["pay DE89 3704 0044 0532 0130 00 now", "DE88370400440532013000", "GB82WEST12345698765432", "ssn 123-45-6789.",
             "000-45-6789", "666-45-6789", "DE89370400440532013000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'x' secret_", "'y' replaced_")
    hidden = pseudonyms.pseudonymize(docs, "a-very-secret-key", count="n")
    assert hidden.columns == [*docs.columns, "n"] and hidden.where("secret_ = 'x' and replaced_ = 'y'").count() == len(texts)
    rows = hidden.orderBy("doc_id").collect()
    assert "a-very-secret-key" not in hidden._jdf.queryExecution().toString()
    assert [r["n"] for r in rows] == [1, 0, 1, 1, 0, 0, 1]
    first, last = rows[0]["text"][4:-4], rows[6]["text"]
    assert first.replace(" ", "") == last != texts[6] and [len(g) for g in first.split()] == [4, 4, 4, 4, 4, 2]
    for number in (last, rows[2]["text"]):
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    area, group, serial = rows[3]["text"][4:-1].split("-")
    assert 0 < int(area) < 900 and area != "666" and int(group) and int(serial)
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.warns(UserWarning, match="PSEUDONYM_KEY"):
        assert pseudonyms.secret_key() != pseudonyms.secret_key()
    monkeypatch.setenv("PSEUDONYM_KEY", "own")
    assert pseudonyms.secret_key() == "own"


def test_dates_and_phone_numbers_in_other_formats(spark):
    # Numbers made up for the test.
    texts = ["1984-12-31", "31.12.1984", "12/31/1984", "31/12/1984", "3.7.1984", "31.2.1984", "13/32/1984", "212 555 0187", "212-555-0187"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = [r["text"] for r in pseudonyms.pseudonymize(docs, "k").orderBy("doc_id").collect()]
    year, month, day = new[0].split("-")
    assert new[1] == f"{day}.{month}.{year}" != texts[1]
    assert new[2] != texts[2] and new[2].split("/")[1::-1] == new[3].split("/")[:2] and int(new[3][:2]) > 12
    assert new[4] != texts[4] and new[5:7] == texts[5:7]
    assert new[7] == new[8].replace("-", " ") != texts[7]
    days = spark.range(36525).select(F.date_format(F.expr("date_add(date'2000-01-01', int(id))"), "MM/dd/yyyy").alias("text"))
    moved = pseudonyms.pseudonymize(days, "k", count="n")
    assert moved.select("text").distinct().count() == 36525 and moved.where("try_to_date(text, 'MM/dd/yyyy') is null").count() == 0


def test_personal_data_is_found_as_by_each_form_alone_and_worked_out_once(spark):
    # Pieces made up for the test, put together at random so that forms touch each other, words and marks.
    pieces = ["a.b@mail.example.com", "x", "Z9", " ", ".", "-", "=", ": '", "+", "(", "ä", "\n", "7", "10.0.0.7", "1984-02-29", "3/7/1984", "0f" * 16,
              "ab" * 16, "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "123-45-6789", "+1 (523) 555-1055", "212 555 0187", "4111111111111111"]
    rng = random.Random(3)
    texts = [None, ""] + ["".join(rng.choices(pieces, k=rng.randrange(1, 9))) for _ in range(20_000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(8)
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    one_by_one = found("|".join(pseudonyms.FORMS.values()))
    assert docs.where(F.size(one_by_one) > 0).count() > 10_000 and docs.where(~found(pseudonyms.ANY).eqNullSafe(one_by_one)).count() == 0
    hidden = pseudonyms.pseudonymize(docs, "k", count="n")
    assert hidden.where("text is null and n = 0").count() == 1
    assert hidden._jdf.queryExecution().analyzed().toString().count("sha2(") <= 2 * len(pseudonyms.FORMS)
