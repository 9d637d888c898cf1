"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 bytes in segments.  One network runs forwards and one
backwards through every segment; from both states a softmax labels every byte
position, and a document's probabilities are the mean of those of its
positions.  The network is trained here, in numpy, by backpropagation through
time on a bounded sample of labelled texts; documents are then scored in Spark
tasks, whole texts at a time, many segments side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.bytehash import text_views
from feedmill.llm.common import read_table

HIDDEN = 8
SEGMENT = 256
# Segments that one step of the network handles together.
WIDTH = 4096

# Training: texts for each language, characters of each, bytes in a sequence.
TEXTS_PER_LANGUAGE = 600
EXCERPT = 600
SEQUENCE = 64
STEPS = 240
BATCH = 256
RATE = 0.01
LONGEST_GRADIENT = 0.5

UNKNOWN = "und"


@dataclass
class Network:
    """Weights: for both directions the input table (3H x 256) and the recurrent
    matrix (3H x H) for the update, reset and candidate parts; then the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def new_weights(languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    both = {f"{part}{way}": normal(3 * HIDDEN, 256 if part == "in" else HIDDEN) for part in ("in", "re") for way in "fb"}
    return both | {"out": normal(languages, 2 * HIDDEN), "bias": np.zeros((languages, 1), np.float32)}


def run_states(table: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, keep: bool = False):
    """States (steps x H x width) of one direction over ``steps`` (steps x width byte values).

    With ``keep``, also what backpropagation needs of each step.
    """
    h = np.zeros((HIDDEN, steps.shape[1]), np.float32)
    states, kept = np.empty((len(steps), *h.shape), np.float32), []
    for t, symbols in enumerate(steps):
        a, u = table.take(symbols, axis=1), recurrent @ h
        gates = a[: 2 * HIDDEN]
        gates += u[: 2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        z, r, un = gates[:HIDDEN], gates[HIDDEN:], u[2 * HIDDEN :]
        n = a[2 * HIDDEN :]
        n += r * un
        np.tanh(n, out=n)
        if keep:
            kept.append((h, z, r, n, un))
        h = np.add(n, z * (h - n), out=states[t])
    return states, kept


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return e / e.sum(axis=axis, keepdims=True)


def label_positions(weights: dict[str, np.ndarray], steps: np.ndarray) -> np.ndarray:
    """Language probabilities (steps x languages x width) of every position."""
    forward, _ = run_states(weights["inf"], weights["ref"], steps)
    backward, _ = run_states(weights["inb"], weights["reb"], steps[::-1])
    out = weights["out"]
    return softmax(out[:, :HIDDEN] @ forward + out[:, HIDDEN:] @ backward[::-1] + weights["bias"], 1)


def gradients(weights: dict[str, np.ndarray], steps: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over all positions and its gradients, by backpropagation through time."""
    runs = {"f": run_states(weights["inf"], weights["ref"], steps, True), "b": run_states(weights["inb"], weights["reb"], steps[::-1], True)}
    forward, backward, out = runs["f"][0], runs["b"][0][::-1], weights["out"]
    p = softmax(out[:, :HIDDEN] @ forward + out[:, HIDDEN:] @ backward + weights["bias"], 1)
    columns = np.arange(steps.shape[1])
    loss = -float(np.log(p[:, labels, columns] + 1e-9).mean())
    p[:, labels, columns] -= 1
    p /= steps.size
    both = np.concatenate([forward, backward], axis=1)
    grads = {k: np.zeros_like(v) for k, v in weights.items()}
    grads["out"] = np.einsum("tlw,thw->lh", p, both, optimize=True)
    grads["bias"] = p.sum(axis=(0, 2))[:, None]
    to_states = {"f": out[:, :HIDDEN].T @ p, "b": (out[:, HIDDEN:].T @ p)[::-1]}
    for way, (_, kept) in runs.items():
        order, recurrent = steps if way == "f" else steps[::-1], weights[f"re{way}"]
        later, table = np.zeros_like(kept[0][0]), grads[f"in{way}"]
        for t in range(len(steps) - 1, -1, -1):
            before, z, r, n, un = kept[t]
            d = to_states[way][t] + later
            dn = d * (1 - z) * (1 - n * n)
            dz = d * (before - n) * z * (1 - z)
            dr = dn * un * r * (1 - r)
            grads[f"re{way}"] += np.concatenate([dz, dr, dn * r]) @ before.T
            later = d * z + recurrent.T @ np.concatenate([dz, dr, dn * r])
            np.add.at(table.T, order[t], np.concatenate([dz, dr, dn]).T)
    return loss, grads


def train(texts: list[bytes], languages: list[str], seed: int = 7) -> Network:
    """Fit the network on texts and their languages, each language with equal weight."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    pieces = [[t.ljust(SEQUENCE, b" ") for t, l in zip(texts, languages) if l == name] for name in names]
    weights = new_weights(len(names), rng)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1 if len(names) > 1 else 1):
        labels = rng.integers(len(names), size=BATCH)
        rows = []
        for label in labels:
            text = pieces[label][rng.integers(len(pieces[label]))]
            at = rng.integers(len(text) - SEQUENCE + 1)
            rows.append(np.frombuffer(text, np.uint8, SEQUENCE, at))
        _, grads = gradients(weights, np.stack(rows, axis=1), labels)
        # Long products of slopes can blow a gradient up: its length is limited.
        size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        grads = {k: g * min(1.0, LONGEST_GRADIENT / (size + 1e-9)) for k, g in grads.items()}
        rate = RATE * min(1.0, 2 - 2 * step / (STEPS + 1))
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return Network(names, weights)


def classify(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Mean position probabilities (texts x languages); an empty text has zeros."""
    sizes = np.array([len(t) for t in texts])
    parts = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), parts)
    lengths = np.full(len(owner), SEGMENT)
    lengths[np.cumsum(parts)[parts > 0] - 1] = (sizes - (parts - 1) * SEGMENT)[parts > 0]
    padded = np.full((len(owner), SEGMENT), 32, np.uint8)
    row = 0
    for text, n in zip(texts, parts):
        padded[row : row + n].reshape(-1)[: len(text)] = text
        row += n
    sums = np.zeros((len(texts), len(network.languages)))
    order = np.argsort(lengths, kind="stable")  # segments of like length run together, so short texts cost little
    for at in range(0, len(order), WIDTH):
        rows = order[at : at + WIDTH]
        longest = int(lengths[rows[-1]])
        p = label_positions(network.weights, np.ascontiguousarray(padded[rows, :longest].T))
        if lengths[rows[0]] < longest:
            p *= (np.arange(longest)[:, None] < lengths[rows])[:, None, :]
        np.add.at(sums, owner[rows], p.sum(axis=0).T)
    return sums / np.maximum(sizes, 1)[:, None]


def training_texts(docs: DataFrame, text_col: str, lang_col: str, id_col: str, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[bytes], list[str]]:
    """About ``per_language`` excerpts of each language, chosen by a hash of the id."""
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}  # one row for each language
    if not counts:
        return [], []
    share = F.element_at(F.create_map(*[F.lit(x) for l, n in counts.items() for x in (l, per_language / n)]), F.col(lang_col))
    draw = lambda salt: F.pmod(F.xxhash64(F.col(id_col), F.lit(salt)), F.lit(1 << 30))
    room = F.greatest(F.length(text_col) - EXCERPT, F.lit(0)) + 1
    rows = (
        known.where(draw("row") < share * float(1 << 30))
        .select(F.col(text_col).substr((draw("place") % room + 1).cast("int"), F.lit(EXCERPT)).alias("t"), F.col(lang_col).alias("l"), draw("row").alias("d"))
        .orderBy("d", "t").limit(2 * per_language * len(counts)).collect()
    )
    return [r["t"].encode() for r in rows], [r["l"] for r in rows]


def predict(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and score (0 to 1) of every text: the id column, lang_pred, score.

    A NULL text, or one without letters, is ``und`` with score 0, and so is
    every text when nothing was learned.  Repeated rows each get a row.
    """
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col), F.when(lettered, F.col(text_col)).alias("_text"))

    def run(batches):
        for batch in batches:
            for part in pa.Table.from_batches([batch]).to_batches(max_chunksize=1000):
                texts, found = text_views(part.column(1)), [(UNKNOWN, 0.0)] * part.num_rows
                if network.languages:
                    p = classify(network, texts)
                    found = [(network.languages[k], float(s)) if len(t) else (UNKNOWN, 0.0) for k, s, t in zip(p.argmax(axis=1), p.max(axis=1), texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([min(1.0, s) for _, s in found], pa.float64())],
                    names=[id_col, "lang_pred", "score"],
                )

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = train(*training_texts(docs.where(~held_out), "text", "lang", "doc_id"))
    return predict(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
