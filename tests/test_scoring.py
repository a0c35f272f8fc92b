"""Win probability: trained on closed deals, measured by ROC AUC on the held-out closed deals."""

from __future__ import annotations

from pyspark.sql import functions as F

from crmscope.operators import scoring
from crmscope.sources.snapshot import read_table


def _auc(pairs: list[tuple[float, int]]) -> float:
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_holdout_auc_and_rows(spark, sf001):
    opps = read_table(spark, sf001, "opportunities")
    scored = scoring.win_probability(opps)
    labels = opps.select(F.col("Id").alias("opportunity_id"), "IsWon", "IsClosed")
    rows = scored.join(labels, "opportunity_id").collect()
    assert all(0.0 <= r["win_probability"] <= 1.0 for r in rows)
    assert {r["split"] for r in rows} <= {"open", "holdout"}
    assert all(r["IsClosed"] == 0 for r in rows if r["split"] == "open")
    holdout = [(r["win_probability"], r["IsWon"]) for r in rows if r["split"] == "holdout"]
    assert holdout and all(r["opportunity_id"][-1] in "ABCDEFGH" for r in rows if r["split"] == "holdout")
    assert _auc(holdout) >= 0.65
    expected = opps.where(
        (F.col("IsClosed") == 0)
        | ((F.col("IsClosed") == 1) & F.col("IsWon").isNotNull() & F.substring("Id", -1, 1).isin(*"ABCDEFGH"))
    ).count()
    assert len(rows) == expected
