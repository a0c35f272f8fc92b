"""Quality rules combined by weak supervision.

Each rule votes for or against a text or abstains. How often a rule errs is
estimated from all votes together by expectation maximisation, without labels,
and a text is kept by its posterior probability of being good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from crmscope.llm.words import let, words
from crmscope.plans.storage import store

WINDOW = 8  # words of a passage that counts as repeated
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters")
VOTES = (1, 0, -1)
MOST_FALSE_ALARMS, LEAST_FINDS = 0.01, 0.1  # what a rule is trusted with: chances of a vote against good and bad texts
ASSUMED = 10.0  # number of texts that the starting values count for


@dataclass(frozen=True)
class Model:
    """Share of good texts, and for each rule the chances of its votes on good and on bad texts."""

    good: float
    chances: dict[str, tuple[dict[int, float], dict[int, float]]]


def _repeated_words(found: Column) -> Column:
    """Number of words that lie in a window of WINDOW words found twice or more in the text."""
    n = F.size(found)
    hashes = F.when(n > WINDOW, F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)),
                                            lambda i: F.xxhash64(F.slice(found, i, WINDOW))))

    def covered(pairs: Column) -> Column:
        """Words under repeated windows, from (hash, position) pairs in order."""
        last = F.size(pairs)
        repeated = F.filter(pairs, lambda p, i: (
            ((i > 0) & (F.get(pairs, i - 1)["hash"] == p["hash"]))
            | ((i < last - 1) & (F.get(pairs, i + 1)["hash"] == p["hash"]))))
        starts = F.sort_array(F.transform(repeated, lambda p: p["at"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("end"))
        return F.aggregate(starts, zero, lambda s, at: F.struct(
            (s["n"] + F.least(F.lit(WINDOW), at + WINDOW - s["end"])).alias("n"), (at + WINDOW).alias("end")))["n"]

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(pairs, covered)).otherwise(0)

    return F.coalesce(let(hashes, count), F.lit(0))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with what the rules look at, all long and 0 for null texts.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines
    with a word that equal an earlier line; n_repeat_words: words in 8-word windows found twice or more;
    n_upper and n_letters: upper-case and all ASCII letters. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    length = F.length(whole)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = let(words(F.col(text)), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    measured = F.struct(
        found.alias("words"), F.length(F.translate(whole, WHITE_SPACE, "")).alias("word_chars"),
        (length - F.length(F.translate(whole, SYMBOLS, ""))).alias("n_symbols"),
        let(lines, lambda some: F.size(some) - F.size(F.array_distinct(some))).alias("n_dup_lines"),
        (length - F.length(F.translate(whole, upper, ""))).alias("n_upper"),
        (length - F.length(F.translate(whole, upper + upper.lower(), ""))).alias("n_letters"))
    values = {"n_words": "words.n", "n_repeat_words": "words.repeated"}
    # A generator's output is a column of its own: later filters and rules read it instead of measuring again.
    return docs.select(*(c for c in docs.columns if c not in STATS), F.explode(F.array(measured)).alias("stats_")).select(
        "*", *(F.col(f"stats_.{values.get(s, s)}").cast("long").alias(s) for s in STATS)).drop("stats_")


def votes() -> dict[str, Column]:
    """The rules by name, as votes: 1 good, -1 bad, 0 abstains. Finding no defect is no vote for a text."""
    n, chars = F.col("n_words"), F.col("word_chars")
    per_word = F.when(n > 0, chars / n)

    def against(defect: Column) -> Column:
        return F.when(defect, -1).otherwise(0)

    return {
        "symbols": against(F.col("n_symbols") > 0.05 * chars),
        "repeats": against(F.col("n_repeat_words") > 0.2 * n),
        "lines": against(F.col("n_dup_lines") > 0.03 * n),
        "capitals": against(F.col("n_upper") > 0.3 * F.col("n_letters")),
        "word_length": F.when(per_word.between(3.5, 8), 1).when((per_word < 2.5) | (per_word > 12), -1).otherwise(0),
        "length": F.when(n >= 50, 1).otherwise(0),
    }


def posterior(model: Model) -> Column:
    """Probability that a text is good, given its votes in columns named as the rules."""
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for rule, (when_good, when_bad) in model.chances.items():
        ratio = {vote: math.log(when_good[vote] / when_bad[vote]) for vote in VOTES}
        odds += F.when(F.col(rule) == 1, ratio[1]).when(F.col(rule) == -1, ratio[-1]).otherwise(ratio[0])
    return 1 / (1 + F.exp(-odds))


def _set_against(chances: dict[int, float], chance: float) -> None:
    """Set the chance of a vote against a text; the other two share the rest as before."""
    rest = (1 - chance) / (1 - chances[-1])
    chances.update({vote: chance if vote == -1 else chances[vote] * rest for vote in VOTES})


def estimate(voted: DataFrame, max_rounds: int = 100) -> Model:
    """How each rule votes on good and on bad texts, and the share of good ones, from votes alone.

    All rows given take part. They are counted by voting pattern first, and six rules have 729 patterns at most,
    so the rounds of expectation maximisation work on that small table of counts. An empty table keeps
    the starting values, which say that rules seldom vote against good texts. Bounds on that chance keep
    the two classes from taking on another meaning, such as long and short texts.
    """
    rules = list(votes())
    patterns = [(row[:-1], row[-1]) for row in voted.groupBy(*rules).agg(F.count("*")).collect()]
    start = Model(0.8, {})
    for i, rule in enumerate(rules):
        # How often a rule votes for texts, where it is not against them, starts out alike in both classes.
        seen = {v: 1 + sum(n for pattern, n in patterns if pattern[i] == v) for v in VOTES}
        share = seen[1] / (seen[1] + seen[0])
        start.chances[rule] = tuple({1: share * (1 - x), 0: (1 - share) * (1 - x), -1: x} for x in (0.01, 0.3))
    model = start
    for _ in range(max_rounds):
        classes = [0.0, 0.0]
        counts = {rule: ({v: 0.0 for v in VOTES}, {v: 0.0 for v in VOTES}) for rule in rules}
        for pattern, n in patterns:
            good, bad = model.good, 1 - model.good
            for rule, vote in zip(rules, pattern):
                good *= model.chances[rule][0][vote]
                bad *= model.chances[rule][1][vote]
            for c, weight in enumerate((n * good / (good + bad), n * bad / (good + bad))):
                classes[c] += weight
                for rule, vote in zip(rules, pattern):
                    counts[rule][c][vote] += weight
        last, model = model, Model((classes[0] + 8) / (sum(classes) + 10), {
            rule: tuple({v: (counts[rule][c][v] + ASSUMED * start.chances[rule][c][v]) / (classes[c] + ASSUMED)
                         for v in VOTES} for c in (0, 1)) for rule in rules})
        for when_good, when_bad in model.chances.values():
            _set_against(when_good, min(when_good[-1], MOST_FALSE_ALARMS))
            _set_against(when_bad, max(when_bad[-1], LEAST_FINDS))
        if abs(model.good - last.good) < 1e-6:
            break
    return model


def base_failed() -> Column:
    """Texts that no vote can save: under 20 words, or more than 30 % of words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with the statistics, base_failed, quality (posterior probability) and kept.

    Statistics are worked out once to estimate the rules and once more for the result, so no text is
    stored or shuffled. Null and empty texts have no words and fail. An empty table gives an empty result.
    """
    rules = votes()
    measured = with_statistics(docs.select(text), text).where(~base_failed())
    model = estimate(measured.select(*(vote.alias(r) for r, vote in rules.items())))
    return verdicts(with_statistics(docs, text), model, threshold)


def verdicts(measured: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Rows with statistics, judged by an estimated model."""
    rules = votes()
    own = ("base_failed", "quality", "kept")
    given = [c for c in measured.columns if c not in (*own, *rules)]
    judged = measured.select(*given, *(vote.alias(r) for r, vote in rules.items()))
    return judged.select(*given, base_failed().alias("base_failed"), posterior(model).alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def statistics_and_verdicts(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """As ``judge``, but without the text: the statistics are stored once and serve both steps."""
    measured = store(with_statistics(docs, text).drop(text), "text_statistics")
    model = estimate(measured.where(~base_failed()).select(*(vote.alias(r) for r, vote in votes().items())))
    return verdicts(measured, model, threshold)


def good_documents(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with unchanged columns."""
    kept = judge(docs.select(F.struct(*docs.columns).alias("row_"), F.col(text).alias("text_")), "text_", threshold)
    return kept.where("kept").select("row_.*")
