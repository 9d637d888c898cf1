"""Quality classifier by co-training of two views of a page.

One classifier sees the text alone (how kinds of characters follow each other,
repetition, line shape), the other the page's metadata alone (source, language,
length).  Both start from the labelled documents.  In each round either view picks,
among all documents that it has not labelled yet, those it is surest of, as many good
as bad ones, and the other view learns from them.  A label handed over weighs as much as
the giving view has proved on labelled documents kept aside: the word of a view that
knows little counts for little.  In the end both views are combined into one score.

What both views see is worked out once for every document and saved.  Each round goes
over all of that in Spark; only the documents handed over come to the driver.  Their
number grows with the square root of the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import bytehash
from feedmill.llm.common import read_table, run_dir, saved

# Labelled documents that training uses at most.
LABELLED = 6000
ROUNDS = 4
# Steps into which probabilities are counted to find the surest documents.
STEPS = 1000
# Share of good labelled documents that the threshold may cost at most.
GOOD_LOST = 0.001

# Kinds of bytes: white space, line end, lower case, upper case, digit, full
# stop and comma, other ASCII signs by group, and bytes of other letters.
KINDS = np.full(256, 11, np.uint8)
KINDS[:128] = 10
for kind, signs in enumerate([b" \t\r\x0b\x0c", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"-()", b"!?", b"*#$%&", b"|<>{}[]\\/=+^~_", b"@"]):
    KINDS[list(signs)] = kind
N_KINDS = 12

BUCKETS = 64
TEXT_FEATURES = N_KINDS * N_KINDS + 6
PAGE_FEATURES = 2 * BUCKETS + 3


def text_features(data: np.ndarray) -> np.ndarray:
    """The content view: shares of neighbouring kinds of bytes, word length and repetition."""
    out = np.zeros(TEXT_FEATURES, np.float32)
    if len(data) < 2:
        return out
    kinds = KINDS[data]
    pairs = np.bincount(kinds[:-1] * np.uint8(N_KINDS) + kinds[1:], minlength=N_KINDS * N_KINDS)
    out[: N_KINDS * N_KINDS] = np.sqrt(pairs / (len(data) - 1))
    starts, ends = bytehash.word_bounds(data)
    words = max(len(starts), 1)
    hashes = bytehash.span_hashes(bytehash.prefix_sums(bytehash.TABLE[data]), starts, ends)
    lines = int((data == 10).sum()) + 1
    distinct = lambda values: len(np.unique(values)) / max(len(values), 1)
    out[-6:] = (len(data) / words / 10, distinct(hashes), distinct(bytehash.rolling_sums(hashes, 3)) if len(hashes) > 3 else 1, np.log1p(words) / 10, np.log1p(words / lines) / 5, 1)
    return out


def page_features(source: str | None, lang: str | None, chars: int | None) -> np.ndarray:
    """The metadata view: hashed source and language, and the length given for the page."""
    out = np.zeros(PAGE_FEATURES, np.float32)
    for place, value in enumerate((source, lang)):
        if value is not None:
            data = np.frombuffer(value.encode() + b" ", np.uint8)
            out[place * BUCKETS + int(bytehash.rolling_hashes(data, len(data))[0] % np.uint64(BUCKETS))] = 1
    size = np.log1p(max(chars or 0, 0)) / 10
    out[-3:] = (size, size * size, 1)
    return out


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 25, trust: np.ndarray | float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, both classes with equal weight; ``trust`` weighs the rows."""
    trust = np.broadcast_to(trust, len(y))
    share = np.clip(np.average(y, weights=trust), 1e-6, 1 - 1e-6)
    weight = trust * np.where(y > 0.5, 0.5 / share, 0.5 / (1 - share)) / trust.sum()
    x, w = x.astype(np.float64), np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + penalty * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        move = np.linalg.solve(curve, slope)
        w -= move * min(1.0, 5.0 / (np.abs(move).max() + 1e-12) * 4)
        if np.abs(move).max() < 1e-4:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    text: np.ndarray
    page: np.ndarray
    blend: np.ndarray
    threshold: float
    # Labels that each view received in each round: (text view, metadata view).
    received: list[tuple[int, int]]

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by both views together, by the text and by the metadata."""
        a, b = text @ self.text, page @ self.page
        return sigmoid(np.stack([a, b, np.ones_like(a)], axis=1) @ self.blend), sigmoid(a), sigmoid(b)


VIEWS = "doc_id string, key bigint, text_view binary, source string, lang string, n_chars bigint"


def see_documents(docs: DataFrame, folder: str) -> DataFrame:
    """What the two views see of every document, saved in ``folder``.

    ``key`` stands for id and text; rows that repeat both share it.
    """

    def run(batches):
        for batch in batches:
            for part in pa.Table.from_batches([batch]).to_batches(max_chunksize=1000):
                views = pa.array([text_features(t).tobytes() for t in bytehash.text_views(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([views if name == "text_view" else part.column(name) for name in names], names=names)

    key = F.xxhash64(F.col("doc_id").cast("string"), "text").alias("key")
    rows = docs.select("doc_id", key, "text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("bigint"))
    names = ["doc_id", "key", "text_view", "source", "lang", "n_chars"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return saved(rows.mapInArrow(run, VIEWS.replace("doc_id string", f"doc_id {kind}")), f"{folder}/views")


def _matrices(part) -> tuple[np.ndarray, np.ndarray]:
    """Features of a batch of ``see_documents``: those of the text and of the metadata."""
    if not part.num_rows:
        return np.zeros((0, TEXT_FEATURES), np.float32), np.zeros((0, PAGE_FEATURES), np.float32)
    text = np.frombuffer(b"".join(part.column("text_view").to_pylist()), np.float32).reshape(-1, TEXT_FEATURES)
    return text, np.stack([page_features(*row) for row in zip(*(part.column(c).to_pylist() for c in ("source", "lang", "n_chars")))])


@dataclass
class View:
    """One classifier on its own: its weights, and how its margin turns into a probability."""

    weights: np.ndarray
    scale: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights
        return sigmoid(np.stack([margin, np.ones_like(margin)], axis=1) @ self.scale)


def _surest(seen: DataFrame, views: list[View], known: list[np.ndarray], count: int, turn: int = 0) -> list[pa.Table]:
    """For each view, some ``count`` documents that it is surest are good, and as many bad ones.

    ``known`` holds the sorted keys that each view has labelled before.  A first pass counts
    documents by probability; a second one takes those beyond the limits that this
    gives.  Where more documents are equally sure than are wanted, their keys and ``turn`` decide.
    """

    def steps(part):
        for view, features in enumerate(_matrices(part)):
            probability = views[view].probability(features)
            keys = part.column("key").to_numpy()
            at = np.minimum(np.searchsorted(known[view], keys), max(len(known[view]) - 1, 0))
            new = known[view][at] != keys if len(known[view]) else np.ones(len(keys), bool)
            yield view, probability, np.minimum(probability * STEPS, STEPS - 1).astype(np.int64), new, keys

    def tally(batches):
        counts = np.zeros((2, STEPS), np.int64)
        for part in batches:
            for view, _, step, new, _ in steps(part):
                counts[view] += np.bincount(step[new], minlength=STEPS)
        view, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(view), pa.array(step), pa.array(counts[view, step])], names=["view", "step", "n"])

    counts = np.zeros((2, STEPS), np.int64)
    for r in seen.mapInArrow(tally, "view bigint, step bigint, n bigint").groupBy("view", "step").agg(F.sum("n").alias("n")).collect():
        counts[r.view, r.step] = r.n
    # Share of each step's documents to take: all of the surest, then a part, then none.
    share = np.zeros((2, STEPS))
    for view in (0, 1):
        for side in (range(STEPS - 1, STEPS // 2 - 1, -1), range(STEPS // 2)):
            left = count
            for step in side:
                share[view, step] = min(1.0, left / max(counts[view, step], 1))
                left = max(left - counts[view, step], 0)

    def take(batches):
        for part in batches:
            for view, probability, step, new, keys in steps(part):
                draw = (bytehash.mix(keys.view(np.uint64) + np.uint64(turn)) >> np.uint64(11)) / float(1 << 53)
                rows = pa.array(np.flatnonzero(new & (draw < share[view][step])))
                columns = [pa.array(np.full(len(rows), view)), pa.array(probability).take(rows)]
                yield pa.RecordBatch.from_arrays([*columns, *(part.column(c).take(rows) for c in names)], names=["view", "label", *names])

    names = ["key", "text_view", "source", "lang", "n_chars"]
    kinds = VIEWS.removeprefix("doc_id string, ")
    found = seen.mapInArrow(take, f"view bigint, label double, {kinds}").toArrow().combine_chunks().sort_by([("view", "ascending"), ("key", "ascending")])
    return [found.filter(pc.equal(found["view"], view)) for view in (0, 1)]


def learn(seen: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> Model | None:
    """Fit the classifier on ``see_documents``; ``labels`` has doc_id and quality (1 good, 0 bad).

    A document labelled twice counts with both labels.  None without labels of both classes.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit("label")), "doc_id").limit(LABELLED)  # few enough rows to broadcast
    given = seen.join(F.broadcast(chosen), "doc_id").toArrow().combine_chunks().sort_by([("key", "ascending"), ("quality", "ascending")])
    quality, features = given["quality"].to_numpy(), _matrices(given)
    aside = np.arange(len(quality)) % 4 == 0
    if len(set(quality[aside])) < 2 or len(set(quality[~aside])) < 2:
        return None
    # What each view learns from: features, labels and how far to trust them.
    lessons = [([f[~aside]], [quality[~aside]], [np.ones((~aside).sum())]) for f in features]

    def fitted(view: int) -> View:
        x, y, trust = map(np.concatenate, lessons[view])
        weights = fit(x, y, trust=trust)
        margin = features[view][aside] @ weights
        return View(weights, fit(np.stack([margin, np.ones_like(margin)], axis=1), quality[aside], penalty=1e-3))

    views, received = [fitted(0), fitted(1)], []
    known = [np.unique(given["key"].to_numpy())] * 2
    count = int(np.ceil(np.sqrt(seen.count()) / 2))
    for turn in range(rounds):
        handed = _surest(seen, views, known, count, turn)
        for view, rows in enumerate(handed):
            if rows.num_rows:
                label = rows["label"].to_numpy()
                for kept, new in zip(lessons[1 - view], (_matrices(rows)[1 - view], (label > 0.5).astype(float), (2 * label - 1) ** 2)):
                    kept.append(new)
                known[view] = np.union1d(known[view], rows["key"].to_numpy())
        received.append((handed[1].num_rows, handed[0].num_rows))
        views = [fitted(0), fitted(1)]
    margins = np.stack([*(f[aside] @ v.weights for f, v in zip(features, views)), np.ones(aside.sum())], axis=1)
    blend = fit(margins, quality[aside], penalty=1e-3)
    good = sigmoid(margins @ blend)[quality[aside] == 1]
    return Model(views[0].weights, views[1].weights, blend, float(min(0.5, np.quantile(good, GOOD_LOST))), received)


def score(seen: DataFrame, model: Model | None) -> DataFrame:
    """Quality of every document: doc_id, score, text_score, page_score and kept.

    NULL texts and metadata count as empty.  Without a model (no labels of both
    classes) every document has score 1 and is kept.  Repeated rows each get a
    row with the same score, an empty table none.
    """

    def run(batches):
        for part in batches:
            both, a, b = model.scores(*_matrices(part)) if model else [np.ones(part.num_rows)] * 3
            columns = [part.column("doc_id"), *(pa.array(s, pa.float64()) for s in (both, a, b)), pa.array(both >= (model.threshold if model else 0))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "text_score", "page_score", "kept"])

    kind = seen.schema["doc_id"].dataType.simpleString()
    return seen.mapInArrow(run, f"doc_id {kind}, score double, text_score double, page_score double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier learned from ``labels`` keeps, with all their columns.

    Rows are judged where they stand, so no text is shuffled.  NULL texts and metadata count
    as empty; without labels of both classes all rows stay.
    """
    model = learn(see_documents(docs, run_dir(docs.sparkSession, "quality")), labels)
    if model is None:
        return docs

    @F.pandas_udf("boolean")
    def good(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        kept = np.zeros(len(text), bool)
        for at in range(0, len(text), 1000):
            part = slice(at, at + 1000)
            views = bytehash.text_views(pa.array(text[part], pa.large_string(), from_pandas=True))
            given = zip(*(column[part].astype(object).where(column[part].notna(), None) for column in (source, lang, n_chars)))
            kept[part] = model.scores(np.stack([text_features(v) for v in views]), np.stack([page_features(*row) for row in given]))[0] >= model.threshold
        return pd.Series(kept)

    return docs.where(good("text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("bigint")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    seen = see_documents(read_table(spark, tables_dir, "documents"), run_dir(spark, "quality"))
    return score(seen, learn(seen, read_table(spark, tables_dir, "labels")))
