"""Quality classification by co-training of a text view and a metadata view.

Two classifiers see different sides of a document: its words and shape, or
its source, language and length.  Over a few rounds each scores all unlabelled
documents and labels those it is surest of for the other.  Both are then
calibrated together on labelled documents that neither has seen, and score the
whole corpus.  Only the labelled sample, of bounded size, and the few documents
that a round picks reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.sources.tables import read_table

# Bounds of the labelled sample and of the words that the classifiers are fitted on.
LABELLED_DOCUMENTS = 15_000
MOST_WORDS = 300

ROUNDS = 3
PSEUDO_LABELS = 200  # a round, view and class
LEAST_SURE = 0.9
KEEP_FROM = 0.5

_SYMBOLS = b"#$%&*!|<>{}[]=~^@\\_+/"
_BINS = 8


def shape_of(text: str) -> list[float]:
    """How a text looks, apart from its words: ten shares and means."""
    data = text.encode()
    words = data.split()
    n, size = len(words) or 1, len(data) or 1
    upper = sum(map(data.count, (bytes([c]) for c in range(65, 91))))
    return [upper / size, (size - len(data.translate(None, _SYMBOLS))) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            len(set(words)) / n**0.7, (size - n) / n, np.log1p(len(words)), data.count(b"\n") / n, data.count(b"|") / n,
            data.count(b"!") / n, (size - len(data.translate(None, b"0123456789"))) / size]


@dataclass
class View:
    """A logistic classifier over whether binned values and named features are present."""

    edges: list[np.ndarray]
    names: dict[object, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def rows(self, values: np.ndarray, named: list[set]) -> np.ndarray:
        x = np.zeros((len(named), 1 + _BINS * len(self.edges) + len(self.names)))
        x[:, 0] = 1
        for j, edges in enumerate(self.edges):
            x[np.arange(len(x)), 1 + j * _BINS + np.searchsorted(edges, values[:, j])] = 1
        for i, found in enumerate(named):
            for name in found & self.names.keys():
                x[i, 1 + _BINS * len(self.edges) + self.names[name]] = 1
        return x

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        self.weights = fit_logistic(x, y)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 2.0) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the first column is the intercept."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _named(row) -> set:
    return {("source", row.source), ("lang", row.lang)}


def _words(text: str) -> set[str]:
    return {w.strip(".,;:!?\"'()") for w in text.lower().split()}


@dataclass
class QualityModel:
    """Both views and the weights that combine their log-odds."""

    text: View
    metadata: View
    combine: np.ndarray

    def score(self, docs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of the text view and of the metadata view, and the calibrated probability."""
        texts = docs["text"].fillna("").tolist()
        a, b = np.empty(len(docs)), np.empty(len(docs))
        for start in range(0, len(docs), 1000):
            part = slice(start, start + 1000)
            some = texts[part]
            a[part] = self.text.rows(np.array([shape_of(t) for t in some]), [_words(t) for t in some]) @ self.text.weights
            b[part] = self.metadata.rows(docs[["n_chars"]].to_numpy(float, na_value=-1)[part],
                                         [_named(r) for r in docs.iloc[part].itertuples()]) @ self.metadata.weights
        return a, b, 1 / (1 + np.exp(-np.clip(np.stack([np.ones(len(a)), a, b]).T @ self.combine, -30, 30)))


_FEATURES = ("doc_id bigint, source string, lang string, n_chars bigint, good boolean, "
             "shape array<double>, words array<string>")


def _view_rows(views: list[View], table: pd.DataFrame) -> list[np.ndarray]:
    """Rows of the text view and of the metadata view for documents with features."""
    return [views[0].rows(np.stack(table["shape"]), [set(w) for w in table["words"]]),
            views[1].rows(table[["n_chars"]].to_numpy(float, na_value=-1), [_named(r) for r in table.itertuples()])]


def _surest(others: DataFrame, views: list[View], taught: list[pd.DataFrame]) -> pd.DataFrame:
    """The unlabelled documents that each view is surest of, at most `PSEUDO_LABELS` a class, with its guess as good.

    Column pupil tells which view is to learn from them; documents that it
    learnt before are left out.  Equal odds are decided by the smaller doc_id.
    """
    known = [set(t["doc_id"]) for t in taught]

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            for teacher, x in enumerate(_view_rows(views, batch)):
                odds, pupil = x @ views[teacher].weights, 1 - teacher
                for sign in (1, -1):
                    sure = batch.assign(good=sign > 0, pupil=pupil, sureness=sign * odds)
                    sure = sure[(sure["sureness"] > np.log(LEAST_SURE / (1 - LEAST_SURE))) & ~sure["doc_id"].isin(known[pupil])]
                    yield sure.sort_values(["sureness", "doc_id"], ascending=[False, True]).head(PSEUDO_LABELS)

    rank = F.row_number().over(Window.partitionBy("pupil", "good").orderBy(F.desc("sureness"), "doc_id"))
    return (others.mapInPandas(pick, f"{_FEATURES}, pupil int, sureness double").withColumn("rank", rank)
            .where(F.col("rank") <= PSEUDO_LABELS).toPandas())


def _telling_words(sample: DataFrame) -> dict[object, int]:
    """Words whose share among good and bad documents differs most surely, at most `MOST_WORDS`."""
    words = sample.where("good IS NOT NULL").select("good", F.explode(F.array_distinct(F.transform(
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"),
        lambda w: F.btrim(w, F.lit(".,;:!?\"'()"))))).alias("word"))
    n = sample.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    good, bad = (n[0] or 0) + 1, (n[1] or 0) + 1
    a, b = F.count_if("good") + good / (good + bad), F.count_if(~F.col("good")) + bad / (good + bad)
    sureness = F.abs(F.log(a / good) - F.log(b / bad)) / F.sqrt(1 / a + 1 / b)
    found = (words.where("word <> ''").groupBy("word").agg(sureness.alias("z"), F.count("*").alias("n"))
             .where("n >= 5 AND z >= 4").orderBy(F.desc("z"), "word").limit(MOST_WORDS).collect())
    return {r["word"]: i for i, r in enumerate(found)}


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on documents (doc_id, text, source, lang, n_chars) and labels (doc_id, good).

    Labels that are null, or whose document is missing, are ignored.  About
    `LABELLED_DOCUMENTS` labels at most are used, picked by a hash of the id;
    of several labels of a document, it counts as good only if all say so.
    All other documents can get pseudo-labels.  Returns None unless both
    classes are there.
    """
    share = lambda df, most: F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(
        1_000_000 * min(1.0, most / max(df.count(), 1)))
    known = labels.where("good IS NOT NULL").select("doc_id", "good")
    known = known.where(share(known, LABELLED_DOCUMENTS)).groupBy("doc_id").agg(F.every("good").alias("good"))
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars")
    sample = docs.join(F.broadcast(known), "doc_id").checkpoint()  # bounded by LABELLED_DOCUMENTS
    names = _telling_words(sample)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            yield batch.drop(columns="text").assign(shape=texts.map(shape_of),
                                                    words=texts.map(lambda t: sorted(_words(t) & names.keys())))

    table = sample.mapInPandas(features, _FEATURES).toPandas().sort_values("doc_id", ignore_index=True)
    y = table["good"].eq(True).to_numpy(float)
    if min(y.sum(), (1 - y).sum()) < 2:
        return None
    others = (docs.join(F.broadcast(known), "doc_id", "left_anti").withColumn("good", F.lit(None).cast("boolean"))
              .mapInPandas(features, _FEATURES).checkpoint())

    edges = lambda v: [np.unique(np.quantile(c, np.linspace(0, 1, _BINS + 1)[1:-1])) for c in v.T]
    views = [View(edges(np.stack(table["shape"])), names), View(edges(table[["n_chars"]].to_numpy(float, na_value=-1)), {})]
    held_out = np.arange(1, len(y) + 1) % 4 == 0
    taught = [table[~held_out] for _ in views]
    for r in range(ROUNDS + 1):
        # Sources and languages that only pseudo-labelled documents have count too.
        views[1].names = {x: i for i, x in enumerate(sorted(set().union(*map(_named, taught[1].itertuples())), key=str))}
        for k, view in enumerate(views):
            view.fit(_view_rows(views, taught[k])[k], taught[k]["good"].eq(True).to_numpy(float))
        if r < ROUNDS:
            sure = _surest(others, views, taught)
            taught = [pd.concat([t, sure.loc[sure["pupil"] == k, t.columns]]) for k, t in enumerate(taught)]
    rows = _view_rows(views, table)
    both = np.stack([np.ones(len(y)), rows[0] @ views[0].weights, rows[1] @ views[1].weights]).T
    return QualityModel(*views, fit_logistic(both[held_out], y[held_out], ridge=0.1))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add text_odds, metadata_odds, score and keep to documents.

    score is the calibrated probability that a document is good, keep whether
    it reaches `KEEP_FROM`.  Null and empty texts are scored like any other.
    Without a model every document is kept with a null score.  All rows and
    other columns pass through; columns of the four names are replaced.
    """
    docs = docs.drop("text_odds", "metadata_odds", "score", "keep")
    if model is None:
        return docs.withColumns({**{c: F.lit(None).cast("double") for c in ("text_odds", "metadata_odds", "score")},
                                 "keep": F.lit(True)})

    @F.pandas_udf("text_odds double, metadata_odds double, score double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        a, b, p = model.score(pd.DataFrame({"text": text, "source": source, "lang": lang, "n_chars": n_chars}))
        return pd.DataFrame({"text_odds": a, "metadata_odds": b, "score": p})

    return (docs.withColumn("_s", score("text", "source", "lang", F.col("n_chars").cast("double")))
            .select(*docs.columns, "_s.*").withColumn("keep", F.col("score") >= KEEP_FROM))


def good_documents(labels: DataFrame) -> DataFrame:
    """doc_id and good: of quality and not toxic; null where either is unknown."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents and whether to keep each."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, good_documents(read_table(spark, data_dir, "labels")))
    return score_quality(docs, model).select("doc_id", "keep", "score", "text_odds", "metadata_odds")
