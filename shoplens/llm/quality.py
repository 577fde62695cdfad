"""Quality of documents, learned from few labels by co-training two views.

One classifier reads the text, the other only what is known about it: its
language, source and length. In each round both label rows that have no
label, and each hands the ones it is surest of to the other to learn from.
Both are then calibrated on labels neither has seen and combined.

What a text says, such as insults, needs its words: for labels of that kind
the text view also sees what the most telling words of a text speak for.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled and unlabelled rows that are read to learn from, at most.
SAMPLE = 20_000
#: Columns that a source or language is hashed into.
HASHED = 64
#: Telling words that are looked for, at most, and how sure it must be that a word tells something:
#: twice the log of the likelihood ratio, which chance brings over 25 for one word in a million.
WORDS, TELLING = 256, 25.0
SYMBOLS = "|!*#$%&@~^<>{}[]=_+\\/"

TEXT_FEATURES = ("log_words", "word_length", "distinct", "longest_repeat", "upper", "symbols", "digits", "separators",
                 "stops", "lines")


def text_features(text: str | None) -> tuple[float, ...]:
    """How a text is written, as numbers of about the same size; null counts as empty text."""
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    symbols = sum(map(text.count, SYMBOLS))
    return (np.log1p(len(words)) / 5, min(chars / n, 50) / 10, len(set(words)) / n, repeats / n,
            sum(map(str.isupper, words)) / n, min(symbols / n, 5.0), min(sum(map(text.count, "0123456789")) / chars * 10, 5.0),
            text.count(" | ") / n * 2, min(text.count(".") / n * 5, 5.0), min(text.count("\n") / n * 10, 5.0))


def words_of(text: str | None) -> set[str]:
    """The different words of a text in lower case, without punctuation; null counts as empty text."""
    return set(re.findall(r"\w+", (text or "").lower()))


def metadata_features(lang: str | None, source: str | None, length: float) -> np.ndarray:
    """Language and source by hash, and the length; nulls are a value of their own."""
    out = np.zeros(2 * HASHED + 1)
    for i, value in enumerate((lang, source)):
        out[i * HASHED + sum(b * 31 ** k for k, b in enumerate(str(value).encode()[:16])) % HASHED] = 1
    out[-1] = np.log1p(length) / 10
    return out


@dataclass
class Linear:
    """Logistic regression on standardised columns."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> Linear:
        """Newton's method; both classes weigh the same however rare one is."""
        mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        w, ridge = np.zeros(z.shape[1]), np.full(z.shape[1], penalty)
        ridge[-1] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope = z.T @ (share * (p - y)) + ridge * w
            step = np.linalg.solve((z * (share * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ z + np.diag(ridge), slope)
            w -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, w[:-1], float(w[-1]))

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights + self.bias, -30, 30)


@dataclass
class Model:
    """The two views and how their scores combine; ``combined`` of None keeps everything.

    With ``words``, each with how much it speaks for class 1, the text view has two more columns.
    """

    text: Linear | None = None
    metadata: Linear | None = None
    combined: Linear | None = None
    words: dict[str, float] = field(default_factory=dict)

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        if self.combined is None or not len(text):
            return np.ones(len(text))
        views = np.column_stack([self.text.score(text), self.metadata.score(metadata)])
        return 1 / (1 + np.exp(-self.combined.score(views)))


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, aside: np.ndarray, rounds: int = 4, confident: float = 0.97,
             share: float = 0.1) -> Model:
    """Learn from rows with ``labels`` 0 or 1, and from the others (-1) by exchange.

    The labelled rows set ``aside`` calibrate and combine the views. In each round a view gives the other its surest rows, ``share`` of
    the unlabelled ones at most and only those over ``confident``. Without
    both classes there is nothing to learn: every row then scores 1.
    """
    held, train = np.flatnonzero((labels >= 0) & aside), np.flatnonzero((labels >= 0) & ~aside)
    if min(len(np.unique(labels[held])), len(np.unique(labels[train]))) < 2:
        return Model()
    views = (text, metadata)
    taught = [labels.copy(), labels.copy()]
    for mine in taught:
        mine[held] = -1
    free = labels < 0
    for turn in range(rounds + 1):
        models = [Linear.fit(x[y >= 0], y[y >= 0]) for x, y in zip(views, taught)]
        if turn == rounds:
            break
        for i, other in ((0, 1), (1, 0)):
            open_rows = np.flatnonzero(free & (taught[other] < 0))
            sure = 1 / (1 + np.exp(-np.abs(scores := models[i].score(views[i][open_rows]))))
            best = np.argsort(-sure, kind="stable")[:int(share * free.sum())]
            best = best[sure[best] >= confident]
            taught[other][open_rows[best]] = scores[best] > 0
    stacked = np.column_stack([m.score(x[held]) for m, x in zip(models, views)])
    return Model(*models, Linear.fit(stacked, labels[held]))


def _text_view(texts: pd.Series, words: dict[str, float]) -> np.ndarray:
    """``TEXT_FEATURES``, and with ``words`` also what speaks most for class 0 and for class 1."""
    view = np.zeros((len(texts), len(TEXT_FEATURES) + 2 * bool(words)))
    for row, text in zip(view, texts):
        row[:len(TEXT_FEATURES)] = text_features(text)
        if words:
            told = [0.0, *(words[word] for word in words.keys() & words_of(text))]
            row[-2:] = min(told), max(told)
    return view


def _metadata_view(langs: pd.Series, sources: pd.Series, lengths: pd.Series) -> np.ndarray:
    return np.array([metadata_features(*row) for row in zip(langs, sources, lengths)], float).reshape(-1, 2 * HASHED + 1)


def telling_words(labelled: DataFrame) -> dict[str, float]:
    """Words that one class of ``labelled`` (``text``, ``label`` 0 or 1) has far more often than the other, with the log of the odds."""
    @F.pandas_udf("array<string>")
    def different(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(words_of(t)) for t in texts])

    docs = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(docs) < 2:
        return {}
    counted = (labelled.select("label", F.explode(different("text")).alias("word")).groupBy("word")
               .agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")))
    parts = [F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("n0") + F.col("n1")) * (docs[i] / sum(docs.values()))))).otherwise(0.0)
             for i, n in enumerate(("n0", "n1"))]
    odds = F.log((F.col("n1") + 0.5) / (F.col("n0") + 0.5) * (docs[0] / docs[1]))
    best = counted.select("word", odds.alias("odds"), (2 * (parts[0] + parts[1])).alias("ratio")).filter(F.col("ratio") >= TELLING)
    return {r["word"]: r["odds"] for r in best.orderBy(F.desc("ratio"), "word").limit(WORDS).collect()}


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample: int = SAMPLE, wording: bool = False) -> Model:
    """Learn from at most ``sample`` labelled and about as many unlabelled documents, drawn by a hash of the id.

    A quarter of the labelled ones is set aside to calibrate. With ``wording``
    the text view also sees the words that tell the classes apart in the others.
    """
    known = (labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
             .agg(F.min(label_col).cast("int").alias("_label")).orderBy(F.xxhash64("_id")).limit(sample))
    ids = docs.select(F.col(id_col).alias("_id"))
    unknown = (ids.join(labels.select(F.col(id_col).alias("_id")), "_id", "left_anti")
               .orderBy(F.xxhash64("_id")).limit(sample).withColumn("_label", F.lit(-1)))

    aside = F.pmod(F.xxhash64("_id", F.lit("aside")), F.lit(4)) == 0
    words = telling_words(docs.join(F.broadcast(known.filter(~aside)), docs[id_col] == F.col("_id")).select(
        docs[text_col].alias("text"), F.col("_label").alias("label"))) if wording else {}

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_text_view(texts, words)))

    # Both parts are bounded by the sample, so they can be sent to every task.
    drawn = docs.join(F.broadcast(known.unionByName(unknown)), docs[id_col] == F.col("_id"))
    rows = drawn.select("_id", "_label", aside.alias("_aside"), docs["lang"].alias("_lang"), docs["source"].alias("_source"),
                        F.coalesce(F.length(docs[text_col]), F.lit(0)).alias("_length"), features(docs[text_col]).alias("_text")).toPandas()
    if rows.empty:
        return Model()
    rows = rows.sort_values("_id", kind="stable")
    model = co_train(np.stack(rows["_text"].to_numpy()), _metadata_view(rows["_lang"], rows["_source"], rows["_length"]),
                     rows["_label"].to_numpy(), rows["_aside"].to_numpy())
    return replace(model, words=words)


def learn_civil(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the column ``toxic`` of ``labels`` which documents are not toxic."""
    return learn(docs, labels.select("doc_id", (1 - F.col("toxic")).alias("civil")), label_col="civil", wording=True)


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with ``score_col``, the calibrated chance that a document is good.

    Every row is scored, from its whole text. Null text counts as empty and
    null language or source as values of their own. Equal rows get equal
    scores; a column of that name is replaced.
    """
    @F.pandas_udf("double")
    def chance(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.Series:
        lengths = texts.map(lambda t: len(t or ""), na_action=None)
        return pd.Series(model.probability(_text_view(texts, model.words), _metadata_view(langs, sources, lengths)))

    kept = [docs[c] for c in docs.columns if c != score_col]
    return docs.select(*kept, chance(docs[text_col], docs["lang"], docs["source"]).alias(score_col))
