"""Document quality from its passages, by attention-based multiple-instance learning.

Only whole documents are labelled.  Each passage is encoded from its words and
the pairs of character kinds in it; a gated attention layer learns which passages decide a
document's label, and the document's score comes from the weighted sum of its
passages.  All weights are learned together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.hashing import hash_words, word_bounds
from strata.llm.support import sums_between, text_slices

PASSAGE_BYTES = 1024
#: Characters told apart; each of the rest belongs to one kind: other, vowel, consonant, capital, digit, beyond ASCII.
SINGLE = " \n\t.,;:!?'\"-|#*$%&<>(){}[]/\\=_~^+@"
KINDS = np.zeros(256, np.int32)
KINDS[97:123] = 2
KINDS[[ord(c) for c in "aeiouy"]] = 1
KINDS[65:91] = 3
KINDS[48:58] = 4
KINDS[128:] = 5
KINDS[[ord(c) for c in SINGLE]] = np.arange(6, 6 + len(SINGLE))
COUNT = 6 + len(SINGLE)
#: Words are told apart by a hash with this many values.
WORDS = 1024
#: Weight of words beside pairs of characters; with more, rare words are learned by heart.
WORD_WEIGHT = 0.25
#: Bytes of letters, those beyond ASCII included.
LETTERS = np.isin(KINDS, [1, 2, 3, 5])


def describe_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features of every passage, where each document's passages start and the last one's end)."""
    sizes = np.diff(bounds)
    passages = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // PASSAGE_BYTES)))])
    kinds = KINDS[data]
    before = np.concatenate([kinds[:1] * 0, kinds[:-1]])
    before[bounds[:-1][sizes > 0]] = KINDS[10]
    inside = np.arange(len(data)) - np.repeat(bounds[:-1], sizes)
    passage = np.repeat(passages[:-1], sizes) + inside // PASSAGE_BYTES
    pairs = np.bincount((passage * COUNT + before) * COUNT + kinds, minlength=passages[-1] * COUNT * COUNT)
    starts, ends = word_bounds(LETTERS[data], bounds)
    word = (hash_words(data, starts, ends) % np.uint64(WORDS)).astype(np.int64)
    words = np.bincount(passage[starts] * WORDS + word, minlength=passages[-1] * WORDS)
    shares = []
    for counts, weight in ((pairs, 1), (words, WORD_WEIGHT)):
        counts = counts.reshape(passages[-1], -1).astype(np.float32)
        shares.append(weight * np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))))
    return np.hstack(shares), passages


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(weights: dict[str, np.ndarray], x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, gates, attention weights, document vectors and scores."""
    w, owner = weights, np.repeat(np.arange(len(passages) - 1), np.diff(passages))
    code = np.tanh(x @ w["encode"] + w["shift"])
    value, gate = np.tanh(code @ w["value"]), sigmoid(code @ w["gate"])
    weight = np.exp(np.clip((value * gate) @ w["attend"], -30, 30))
    weight = weight / sums_between(weight, passages)[owner]
    document = sums_between(weight[:, None] * code, passages)
    return {"owner": owner, "code": code, "value": value, "gate": gate, "weight": weight, "document": document,
            "score": sigmoid(document @ w["score"] + w["base"])}


def gradients(weights: dict[str, np.ndarray], x: np.ndarray, passages: np.ndarray, goal: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss for every weight."""
    w, f = weights, forward(weights, x, passages)
    code, value, gate, weight, owner = f["code"], f["value"], f["gate"], f["weight"], f["owner"]
    error = (f["score"] - goal) / len(goal)
    to_document = np.outer(error, w["score"])[owner]
    pull = (code * to_document).sum(1)
    to_attend = weight * (pull - sums_between(weight * pull, passages)[owner])
    mixed = np.outer(to_attend, w["attend"])
    to_value, to_gate = mixed * gate * (1 - value ** 2), mixed * value * gate * (1 - gate)
    to_code = weight[:, None] * to_document + to_value @ w["value"].T + to_gate @ w["gate"].T
    to_code *= 1 - code ** 2
    return {"encode": x.T @ to_code, "shift": to_code.sum(0), "value": code.T @ to_value, "gate": code.T @ to_gate,
            "attend": (value * gate).T @ to_attend, "score": f["document"].T @ error, "base": error.sum()}


def fit_quality(sample: pd.DataFrame, width: int = 24, rounds: int = 30, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Learn from a sample of (text, label), label 1 for good documents, with Adam steps of 128 documents."""
    random = np.random.default_rng(7)
    rows = pa.record_batch({"text": pa.array(sample["text"], pa.string())})
    parts = [describe_passages(data, bounds) for _, data, bounds in text_slices(iter([rows]), "text")]
    documents = [x[a:b] for x, passages in parts for a, b in zip(passages[:-1], passages[1:])]
    goal = sample["label"].to_numpy(float)

    def draw(*shape: int) -> np.ndarray:
        return random.normal(0, 1 / np.sqrt(shape[0]), shape)

    weights = {"encode": 4 * draw(COUNT * COUNT + WORDS, width), "shift": np.zeros(width), "value": draw(width, width // 2),
               "gate": draw(width, width // 2), "attend": draw(width // 2), "score": draw(width), "base": np.zeros(())}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread, step = dict(mean), 0
    for _ in range(rounds):
        order = random.permutation(len(documents))
        for at in range(0, len(order), 128):
            batch = order[at:at + 128]
            passages = np.concatenate([[0], np.cumsum([len(documents[i]) for i in batch])])
            slope = gradients(weights, np.concatenate([documents[i] for i in batch]), passages, goal[batch])
            step += 1
            for k, g in slope.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.999 * spread[k] + 0.001 * g ** 2
                weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
    return {k: np.asarray(v, np.float32) for k, v in weights.items()}


def score_quality(docs: DataFrame, weights: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """Add score (0 to 1, higher for better text) to every document, from all of its passages.

    A NULL or empty text is one passage without content.  The new column replaces
    a column of that name; all others stay.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, text_column):
            found = forward(weights, *describe_passages(data, bounds))["score"]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found.astype(np.float64))], schema.names)

    return docs.mapInArrow(score, schema)
