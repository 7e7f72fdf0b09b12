"""Language identification by averaged hashed subword embeddings and a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample of labelled
documents. Part of the sample sets the softmax temperature, so that scores are honest
probabilities; a prediction that is more likely wrong than right is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import map_batches, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 15
DIM = 16
# Digits, punctuation and white space all read as a blank; capital ASCII letters as small ones.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
FOLD[65:91] += 32


def subwords(data: np.ndarray) -> np.ndarray:
    """Hash buckets of the three and four bytes from each position, as two rows."""
    folded = np.concatenate((FOLD[data], np.full(3, 32, np.uint8))).astype(np.uint32)
    three = folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16)
    four = three | folded[3:] << np.uint32(24)
    return np.stack([(three * np.uint32(2654435761)) >> np.uint32(17), (four * np.uint32(2246822519)) >> np.uint32(17)])


@dataclass
class LanguageModel:
    """Class scores of every subword bucket, and the calibration of their average."""

    languages: list[str]
    table: np.ndarray  # buckets x languages: embedding times output weights
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.5

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Uncalibrated class scores of each row of joined texts."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            if b > a:
                parts = [self.table[subwords(data[k : min(b, k + 65536)]).ravel()].sum(0, dtype=np.float64) for k in range(a, b, 65536)]
                out[i] = np.sum(parts, 0) / (2 * (b - a))
        return out + self.bias

    def scores(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 8, rate: float = 4.0, seed: int = 0) -> LanguageModel:
    """Fit a model; a fifth of the texts sets its temperature and is not trained on."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIM, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    raw = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    held = rng.random(len(texts)) < 0.2 if len(texts) >= 50 else np.zeros(len(texts), bool)
    learned = np.flatnonzero(~held)
    counted = {i: np.unique(subwords(raw[i]), return_counts=True) for i in learned}
    total = epochs * len(learned)
    for step in range(total):
        if step % len(learned) == 0:
            order = rng.permutation(learned)
        i = order[step % len(learned)]
        at, n = counted[i]
        if not n.sum():
            continue
        share = (n / n.sum()).astype(np.float32)
        mean = share @ embed[at]
        z = mean @ weights + bias
        error = np.exp(z - z.max())
        error /= error.sum()
        error[target[i]] -= 1
        pace = np.float32(rate * (1 - step / total))
        back = weights @ error
        weights -= pace * np.outer(mean, error)
        bias -= pace * np.float32(0.01) * error
        embed[at] -= pace * share[:, None] * back
    model = LanguageModel(names, embed @ weights, bias.astype(np.float64))
    checked = np.flatnonzero(held) if held.any() else learned
    offsets = np.cumsum([0, *(len(raw[i]) for i in checked)])
    logits = model.logits(np.concatenate([raw[i] for i in checked]), offsets)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.scores(logits)[np.arange(len(checked)), target[checked]], 1e-12)).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return model


def labelled_sample(docs: DataFrame, usable: Column, rows: int = 4000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], list[str]]:
    """Whole texts and labels of about `rows` usable labelled documents, chosen by a hash of their id.

    `rows` bounds what the driver holds, whatever the size of docs.
    """
    labelled = docs.where(usable & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    n = labelled.select(id_col).count()
    # A hash below the wanted share; all documents where there are few.
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / max(n, 1)) + 1)
    found = labelled.where(chosen).select(text_col, lang_col).limit(2 * rows).collect()
    return [r[0] for r in found], [r[1] for r in found]


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: all columns of docs in a struct `row`, lang_pred, score and accepted.

    A NULL text, one without a letter, and any text where there is no model get `und`, score
    0 and are not accepted. Repeated rows stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        m = shared.value

        def step(batch: pa.RecordBatch) -> dict:
            text = batch.column("text")
            known = np.array([m is not None and t is not None and any(map(str.isalpha, t)) for t in text.to_pylist()])
            if m is None:
                names, score, accepted = [UNKNOWN] * len(text), np.zeros(len(text)), known
            else:
                found = m.scores(m.logits(*text_bytes(text)))
                score = np.where(known, found.max(1), 0.0)
                names = [m.languages[k] if ok else UNKNOWN for k, ok in zip(found.argmax(1), known, strict=True)]
                accepted = known & (score >= m.least_score)
            return {"row": batch.column("row"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(score, pa.float64()), "accepted": pa.array(accepted)}

        return step

    kind = dict(rows.dtypes)["row"]
    return map_batches(rows, start, f"row {kind}, lang_pred string, score double, accepted boolean")
