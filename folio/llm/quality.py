"""Document quality by attention-based multiple-instance learning.

Labels belong to documents, while faults sit in some of their passages. Every passage is
encoded on its own; gated attention learns from the document labels which passages matter,
and the document is scored on their weighted sum (Ilse, Tomczak and Welling, 2018).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import words
from folio.llm.common import documents, held_out, labelled, map_arrow
from folio.session import read_table

PASSAGE = 64  # words
THRESHOLD = 0.3
# Labelled documents that a model is fitted on at most.
FIT_LIMIT = 12_000

# Characters told apart: capitals, other letters, digits; table bars, symbols, sentence marks.
_KINDS = np.zeros((6, 256), bool)
for _kind, _group in zip(_KINDS, (range(65, 91), [*range(97, 123), *range(128, 256)], range(48, 58),
                                  b"|", b"#$%&*+/<=>@[]^_`{}~\\", b".,;:!?'\"()-")):
    _kind[list(_group)] = True
FEATURES = 10  # see passages()


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature row for every passage, and where each text's passages begin.

    A passage is ``PASSAGE`` words, the last of a text what is left. A text without words has
    one passage of zeros.
    """
    starts, ends = words.runs(~words._WHITE[data], offsets)
    hashes = words.span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    parts = np.maximum(1, -(-count // PASSAGE))
    bag = np.concatenate(([0], np.cumsum(parts)))
    place = np.arange(bag[-1]) - np.repeat(bag[:-1], parts)
    a = np.repeat(first[:-1], parts) + place * PASSAGE
    b = np.minimum(a + PASSAGE, np.repeat(first[1:], parts))
    n = b - a
    some = n > 0
    begin, end = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    begin[some], end[some] = starts[a[some]], ends[b[some] - 1]
    columns = []
    size = np.maximum(1, end - begin)
    for kind in _KINDS:
        sums = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        columns.append((sums[end] - sums[begin]) / size)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1])
    repeats = again[b] - again[np.minimum(a + 1, b)]
    columns += [repeats / np.maximum(1, n - 1), n / PASSAGE, np.log1p((end - begin) / np.maximum(1, n)) / 4,
                (columns[3] > 0.01) * 1.0]
    return np.stack(columns, 1).astype(np.float32), bag


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Gated attention over passage encodings."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        sizes = {"encode": (FEATURES, hidden), "bias": (hidden,), "look": (hidden, hidden), "gate": (hidden, hidden),
                 "weigh": (hidden, 1), "out": (hidden, 1), "base": (1,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 else np.zeros(s) for k, s in sizes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, bag: np.ndarray) -> dict:
        p, at = self.p, bag[:-1]
        owner = np.repeat(np.arange(len(at)), np.diff(bag))
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["encode"] + p["bias"])
        look, gate = np.tanh(h @ p["look"]), _sigmoid(h @ p["gate"])
        s = ((look * gate) @ p["weigh"])[:, 0]
        e = np.exp(s - np.maximum.reduceat(s, at)[owner])
        a = e / np.add.reduceat(e, at)[owner]
        z = np.add.reduceat(a[:, None] * h, at)
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "z": z, "owner": owner,
                "score": _sigmoid((z @ p["out"])[:, 0] + p["base"])}

    def score(self, x: np.ndarray, bag: np.ndarray) -> np.ndarray:
        return self._forward(x, bag)["score"]

    def _gradient(self, x: np.ndarray, bag: np.ndarray, y: np.ndarray) -> dict:
        p, f = self.p, self._forward(x, bag)
        h, a, owner = f["h"], f["a"], f["owner"]
        miss = (f["score"] - y)[:, None] / len(y)
        dz = (miss @ p["out"].T)[owner]
        da = (dz * h).sum(1)
        ds = a * (da - np.add.reduceat(a * da, bag[:-1])[owner])
        both = ds[:, None] @ p["weigh"].T
        dlook = both * f["gate"] * (1 - f["look"] ** 2)
        dgate = both * f["look"] * f["gate"] * (1 - f["gate"])
        dh = (a[:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - h ** 2)
        return {"encode": f["x"].T @ dh, "bias": dh.sum(0), "look": h.T @ dlook, "gate": h.T @ dgate,
                "weigh": (f["look"] * f["gate"]).T @ ds[:, None], "out": f["z"].T @ miss, "base": miss.sum(0)}

    def fit(self, x: np.ndarray, bag: np.ndarray, y: np.ndarray, steps: int = 1500, batch: int = 256,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Adam on random batches of documents."""
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        rng = np.random.default_rng(seed)
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        for t in range(1, steps + 1):
            docs = rng.integers(0, len(y), batch)
            sizes = np.diff(bag)[docs]
            ends = np.cumsum(sizes)
            rows = np.arange(ends[-1]) + np.repeat(bag[docs] - ends + sizes, sizes)
            g = self._gradient(x[rows], np.concatenate(([0], ends)), y[docs])
            for k, w in self.p.items():
                d = g[k] + decay * w
                m[k] += 0.1 * (d - m[k])
                v[k] += 0.001 * (d * d - v[k])
                w -= rate * (1 - t / (steps + 1)) * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.999 ** t)) + 1e-8)
        return self


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in words.slices(batch.column("text")):
            x, bag = passages(data, offsets)
            rows = [x[a:b].tobytes() for a, b in zip(bag[:-1], bag[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(rows)),
                                              batch.column("label").slice(row, len(rows)),
                                              pa.array(rows, pa.binary())], names=["doc_id", "label", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = FIT_LIMIT) -> AttentionModel:
    """A model of ``label`` from about ``limit`` labelled documents outside the held-out fold.

    Without labels of both kinds the model gives every document the share of ones (0.5 without any).
    """
    rows = map_arrow(labelled(docs, labels, label, limit), _encode, "doc_id long, label int, passages binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["passages"]))
    model = AttentionModel()
    y = np.array([r["label"] for r in rows], np.float64)
    if len(set(y.tolist())) < 2:
        model.p["out"][:] = 0
        model.p["base"][:] = 0 if not len(y) else 4 * (2 * y[0] - 1)
        return model
    x = np.frombuffer(b"".join(r["passages"] for r in rows), np.float32).reshape(-1, FEATURES)
    bag = np.concatenate(([0], np.cumsum([len(r["passages"]) // (4 * FEATURES) for r in rows])))
    return model.fit(x, bag, y)


def with_quality(docs: DataFrame, model: AttentionModel, carried: str = "*") -> DataFrame:
    """``row, score`` for every row: how likely its quality label is 1, from its whole text.

    ``row`` holds the ``carried`` columns unchanged, by default all. Null and empty texts are
    scored as one empty passage.
    """
    rows = docs.select(F.struct(carried).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(row, len(offsets) - 1),
                                                  pa.array(model.score(*passages(data, offsets)))],
                                                 names=["row", "score"])
    return map_arrow(rows, run, rows.drop("text").withColumn("score", F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document, learned from the labels outside the held-out fifth."""
    docs = documents(spark, data_dir)
    scored = with_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")), "doc_id")
    return scored.select("row.doc_id", "score").select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
