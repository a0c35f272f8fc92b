"""Text quality by co-training two classifiers that look at different things.

One sees what a text says and how it is spelt, the other what is known about the
page: source, language, length and layout. In each round both score unlabelled
texts, and the surest verdicts of one become training labels of the other. Their
calibrated verdicts are then combined to score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window, functions as F

CONTENT, NAMES, LAYOUT = 512, 64, 6  # features: hashed letter pairs; hashed source and language; layout
PIECE = 1 << 20  # bytes of a text looked at together
Verdicts = tuple[np.ndarray, np.ndarray, np.ndarray]  # features of texts, whom each teaches (0: content, 1: page), its class
_CLASSES = np.zeros(256, dtype=np.int64)  # letters by themselves, the rest by kind
for _c in range(256):
    _CLASSES[_c] = (_c - 96 if 97 <= _c <= 122 else 27 if 65 <= _c <= 90 else 28 if 48 <= _c <= 57
                    else 29 if _c in b" \t\r" else 30 if _c == 10 else 31 if _c in b".,;:'\"!?()-" else 33 if _c >= 128 else 32)


def features(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    """Content features, then page features, of one whole text; nulls count as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    pairs, kinds, last = np.zeros(34 * 34), np.zeros(34), 29
    for start in range(0, len(data), PIECE):
        classes = np.concatenate([[last], _CLASSES[data[start:start + PIECE]]])
        pairs += np.bincount(classes[:-1] * 34 + classes[1:], minlength=34 * 34)
        kinds += np.bincount(classes[1:], minlength=34)
        last = classes[-1]
    out = np.zeros(CONTENT + NAMES + LAYOUT, dtype=np.float32)
    size, lines = max(len(data), 1), kinds[30] + 1
    out[:CONTENT] = np.sqrt(np.bincount(np.arange(34 * 34) % CONTENT, weights=pairs, minlength=CONTENT) / size)
    for name in (f"source={source}", f"lang={lang}"):
        out[CONTENT + zlib.crc32(name.encode("utf-8", "surrogatepass")) % NAMES] = 1
    out[CONTENT + NAMES:] = (np.log1p(len(data)) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10,
                             *(kinds[[27, 31, 32]] * 4 / size))
    return out


@dataclass(frozen=True)
class Logistic:
    """A logistic model with calibrated output."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (x @ self.weights[:-1] + self.weights[-1]) + self.shift

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
    """Penalised logistic regression by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Logistic(weights)


def calibrated(model: Logistic, x: np.ndarray, y: np.ndarray) -> Logistic:
    """The model with slope and shift fitted on texts that it has not learned from."""
    if len(set(y)) < 2:
        return model
    scale = fit(model.margin(x)[:, None], y, penalty=0.1)
    return Logistic(model.weights, float(max(scale.weights[0], 0.0)), float(scale.weights[1]))


@dataclass(frozen=True)
class QualityModel:
    content: Logistic
    page: Logistic
    prior: float  # log odds of a good text

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability that texts are good; the views' evidence adds up, their common prior counts once."""
        margin = self.content.margin(x[:, :CONTENT]) + self.page.margin(x[:, CONTENT:]) - self.prior
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def co_train(x: np.ndarray, y: np.ndarray, surest: Callable[[tuple[Logistic, Logistic]], Verdicts],
             rounds: int = 3) -> QualityModel:
    """Co-training on labelled features (y: 0 or 1); a fifth of the labels calibrates.

    In each round ``surest`` gets the models of both views and returns what each teaches the other about
    unlabelled texts. With labels of one class or none, all texts score that share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        flat = np.zeros(x.shape[1] + 1)
        return QualityModel(Logistic(flat[:CONTENT + 1], shift=prior), Logistic(flat[CONTENT:], shift=prior), prior)
    held = np.arange(len(y)) % 5 == 4
    views = (slice(0, CONTENT), slice(CONTENT, None))
    learned = [(x[~held], y[~held]), (x[~held], y[~held])]
    for last in [False] * rounds + [True]:
        models = [fit(known[:, view], labels) for (known, labels), view in zip(learned, views)]
        if last:
            break
        found, pupils, verdicts = surest((models[0], models[1]))
        if not len(found):
            break
        learned = [(np.vstack([known, found[pupils == pupil]]), np.append(labels, verdicts[pupils == pupil]))
                   for pupil, (known, labels) in enumerate(learned)]
    content, page = (calibrated(m, x[held][:, view], y[held]) for m, view in zip(models, views))
    return QualityModel(content, page, prior)


def _features(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, list[Row]]:
    """Features of the documents named in a small table by doc_id, and their rows of that table."""

    @F.pandas_udf("binary")
    def packed(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        return pd.Series([features(*row).tobytes() for row in zip(text, source, lang)], dtype=object)

    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id").select(
        *chosen.columns, packed("text", "source", "lang").alias("features")).collect()
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["features"])))
    x = np.frombuffer(b"".join(r["features"] for r in rows), dtype=np.float32).reshape(-1, CONTENT + NAMES + LAYOUT)
    return x, rows


def surest_verdicts(docs: DataFrame, known: DataFrame, models: tuple[Logistic, Logistic],
                    taught: tuple[set, set], confident: float = 0.95, exchanged: int = 200) -> DataFrame:
    """What each view can teach the other (pupil 0: content, 1: page) about documents that are not in ``known``.

    Every document is scored. Of the verdicts that are at least ``confident``, the ``exchanged`` surest of
    each class are returned for each pupil as (doc_id, pupil, verdict), without ids it was ``taught`` before.
    """
    least = float(np.log(confident / (1 - confident)))

    def verdicts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack([features(*row) for row in zip(batch["text"], batch["source"], batch["lang"])])
            for pupil, margin in ((1, models[0].margin(x[:, :CONTENT])), (0, models[1].margin(x[:, CONTENT:]))):
                new = (np.abs(margin) >= least) & ~batch["doc_id"].isin(taught[pupil]).to_numpy()
                yield pd.DataFrame({"doc_id": batch["doc_id"][new], "pupil": pupil, "verdict": (margin[new] > 0).astype(int),
                                    "sure": np.abs(margin[new]).round(9)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.where("doc_id is not null").select("doc_id", "text", "source", "lang").mapInPandas(
        verdicts, f"doc_id {id_type}, pupil int, verdict int, sure double").join(known, "doc_id", "left_anti")
    # Ranked within parts first, so that no task sorts all verdicts of a class.
    order = [F.desc("sure"), F.xxhash64("doc_id"), "doc_id"]
    for part in ([F.xxhash64("doc_id") % 64], []):
        nth = F.row_number().over(Window.partitionBy("pupil", "verdict", *part).orderBy(*order))
        found = found.withColumn("nth", nth).where(F.col("nth") <= exchanged)
    return found.select("doc_id", "pupil", "verdict").distinct()


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 3000) -> QualityModel:
    """Learn from documents (doc_id, text, source, lang) and labels (doc_id, quality 0 or 1).

    The fit uses at most ``most_labelled`` labelled documents, chosen by a hash of the id. All documents
    without a label are scored in each round of co-training; only the features of the surest reach the
    driver. Labels other than 0 and 1 are left out; of several labels of a document the lowest counts.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    x, rows = _features(docs, known.orderBy(F.xxhash64("doc_id")).limit(most_labelled))
    taught: tuple[set, set] = (set(), set())

    def surest(models: tuple[Logistic, Logistic]) -> Verdicts:
        found, chosen = _features(docs, surest_verdicts(docs, known, models, taught))
        for row in chosen:
            taught[row["pupil"]].add(row["doc_id"])
        return found, np.array([r["pupil"] for r in chosen]), np.array([r["verdict"] for r in chosen])

    return co_train(x, np.array([r["quality"] for r in rows], dtype=float), surest)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with score, the probability of good quality, and kept (score at least ``threshold``).

    Whole texts are scored, each row alone; null texts, sources and languages count as empty ones.
    Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, source, lang in batches:
            rows = [features(*row) for row in zip(text, source, lang)]
            yield pd.Series(model(np.stack(rows)) if rows else [], dtype=float)

    return docs.withColumn("score", scores("text", "source", "lang")).withColumn("kept", F.col("score") >= threshold)
