"""Document quality from passages, by attention-based multiple-instance learning.

Only whole documents are labelled, yet a few bad passages may decide. Every
passage is encoded as a vector; a gated attention network, learned together
with the classifier from the document labels, weighs the passages; and the
weighted mean of their vectors gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.labelled import labelled_sample
from textsift.llm.stages import text_bytes

PASSAGE_BYTES = 1_024
GRAM_BUCKETS = 1_024
PASSAGES_AT_ONCE = 1_024


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """Blocks of rows, one row a passage: square roots of the shares of its hashed byte triples. An empty text is one passage of zeros."""
    step = PASSAGE_BYTES * PASSAGES_AT_ONCE
    for at in range(0, max(len(text), 1), step):
        codes = np.frombuffer(text[at : at + step] + b"\n\n", np.uint8).astype(np.uint32)
        grams = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(0x9E3779B1) >> np.uint32(22)
        passages = max(1, -(-len(grams) // PASSAGE_BYTES))
        cells = np.arange(len(grams)) // PASSAGE_BYTES * GRAM_BUCKETS + grams
        found = np.bincount(cells, minlength=passages * GRAM_BUCKETS).reshape(passages, GRAM_BUCKETS)
        yield np.sqrt(found / np.maximum(found.sum(1, keepdims=True), 1)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, of the gated attention and of the classifier."""

    encode: np.ndarray
    shift: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, seed: int, width: int = 24, gates: int = 12) -> AttentionModel:
        draw = np.random.default_rng(seed).normal
        small = lambda *shape: (draw(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls(small(GRAM_BUCKETS, width) * 4, small(width) * 0, small(width, gates), small(width, gates), small(gates), small(width), small(1) * 0)

    def score(self, text: bytes) -> float:
        """The probability of label 1; passages are read in blocks, so memory doesn't grow with the text."""
        total, weight, highest = 0.0, 0.0, -np.inf
        for block in passage_features(text):
            hidden = np.tanh(block @ self.encode + self.shift)
            pull = (np.tanh(hidden @ self.content) * sigmoid(hidden @ self.gate)) @ self.attend
            top = max(highest, float(pull.max()))
            own, before = np.exp(pull - top), np.exp(highest - top)
            total, weight, highest = total * before + own @ hidden, weight * before + own.sum(), top
        return float(sigmoid(total / weight @ self.classify + self.bias[0]))

    def gradients(self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The mean log loss's gradient for documents whose passages stand one after another, in the order of the fields."""
        starts, of = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.repeat(np.arange(len(sizes)), sizes)
        hidden = np.tanh(passages @ self.encode + self.shift)
        content, gate = np.tanh(hidden @ self.content), sigmoid(hidden @ self.gate)
        pull = np.exp((content * gate) @ self.attend)
        share = pull / np.add.reduceat(pull, starts)[of]
        whole = np.add.reduceat(share[:, None] * hidden, starts)
        error = (sigmoid(whole @ self.classify + self.bias[0]) - labels) / len(sizes)
        to_whole = (error[:, None] * self.classify)[of]
        to_share = (to_whole * hidden).sum(1)
        to_pull = share * (to_share - np.add.reduceat(share * to_share, starts)[of])
        to_content = to_pull[:, None] * self.attend * gate * (1 - content**2)
        to_gate = to_pull[:, None] * self.attend * content * gate * (1 - gate)
        to_hidden = share[:, None] * to_whole + to_content @ self.content.T + to_gate @ self.gate.T
        to_sum = to_hidden * (1 - hidden**2)
        return [
            passages.T @ to_sum,
            to_sum.sum(0),
            hidden.T @ to_content,
            hidden.T @ to_gate,
            (content * gate).T @ to_pull,
            whole.T @ error,
            error.sum(keepdims=True),
        ]


def fit_attention(texts: list[bytes], labels: np.ndarray, passes: int = 15, batch: int = 64, rate: float = 0.005, seed: int = 7) -> AttentionModel:
    """Fit by Adam over shuffled batches. The same texts in the same order give the same model."""
    model, order = AttentionModel.random(seed), np.random.default_rng(seed)
    bags = [np.concatenate(list(passage_features(text))) for text in texts]
    weights = list(vars(model).values())
    slow, fast = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(passes):
        shuffled = order.permutation(len(bags))
        for at in range(0, len(bags), batch):
            chosen, step = shuffled[at : at + batch], step + 1
            found = model.gradients(np.concatenate([bags[i] for i in chosen]), np.array([len(bags[i]) for i in chosen]), labels[chosen])
            for w, g, m, v in zip(weights, found, slow, fast):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> AttentionModel:
    """Fit on the documents that ``labels`` (``doc_id, quality``) marks, about ``max_rows`` of them at most."""
    sample = labelled_sample(docs, labels, "quality", max_rows)
    return fit_attention(list(sample.text), sample.label.to_numpy(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` of every row: the probability, 0 to 1, that its whole text is good.

    A null text is an empty one, scored like any other. Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch.id, "score": [shared.value.score(text) for text in batch.text]}, columns=["id", "score"])

    texts = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    return texts.mapInPandas(rows, f"id {docs.schema[id_column].dataType.simpleString()}, score double")
