"""Toxicity scores from a factorization machine over hashed terms.

Each distinct word of a text and its first letters are hashed into a fixed
number of slots. The model adds a weight per slot and, for every pair of slots
that occur together, the product of their factors, so it learns that two terms
are worse together than the sum of both. It is fitted with AdaGrad on a
bounded sample of labelled documents; every document is then scored from its
whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.columns import read_table

SLOTS = 1 << 20
PREFIXES = (4, 5)
#: Labelled documents used for fitting, at most; more are thinned out by a hash of their id.
MAX_LABELLED = 12_000
#: Slots among which pairs are sought that matter only together.
PAIRED = 2000
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")
_REMEMBERED = 500_000


class Terms:
    """Slots of a text's terms. Remembers the slots of words it has seen, up to a fixed number of words."""

    def __init__(self, slots: int = SLOTS):
        self.slots = slots
        self.known: dict[str, tuple[int, ...]] = {}

    def _of_word(self, word: str) -> tuple[int, ...]:
        terms = (word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n))
        found = tuple(zlib.crc32(term.encode()) % self.slots for term in terms)
        if len(self.known) >= _REMEMBERED:
            self.known.clear()
        self.known[word] = found
        return found

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct slots in ascending order; none for a missing text."""
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            found.update(self.known.get(word) or self._of_word(word))
        return np.sort(np.fromiter(found, np.int32, len(found)))


def log_odds(rows: list[np.ndarray], labels: np.ndarray, slots: int, margin: float = 3.0) -> np.ndarray:
    """Log-odds of each slot between documents of label 1 and 0, moved ``margin`` standard errors towards zero.

    A slot seen in a few documents only may lean either way by chance; it gets zero.
    """
    def count(label: int) -> np.ndarray:
        chosen = [row for row, own in zip(rows, labels, strict=True) if own == label]
        return np.bincount(np.concatenate([*chosen, np.zeros(0, np.int32)]), minlength=slots) + 0.5

    positive = labels.sum()
    if not 0 < positive < len(labels):
        return np.zeros(slots, np.float32)
    with_1, with_0 = count(1), count(0)
    odds = np.log(with_1 / (positive + 1)) - np.log(with_0 / (len(labels) - positive + 1))
    sure = np.abs(odds) - margin * np.sqrt(1 / with_1 + 1 / with_0)
    return (np.sign(odds) * np.maximum(sure, 0)).astype(np.float32)


def paired_slots(rows: list[np.ndarray], labels: np.ndarray, slots: int, most: int = PAIRED, margin: float = 6.0) -> tuple[np.ndarray, np.ndarray]:
    """Slots that tell the labels apart together with another one, and the strength of each pair of them.

    The strength is how far the log-odds of a text with both slots are from
    what either slot alone adds, moved ``margin`` standard errors towards zero,
    so that none of the many pairs gets one by chance. Pairs are sought among
    the ``most`` slots that vary most between texts.
    """
    texts = np.bincount(np.concatenate([*rows, np.zeros(0, np.int32)]), minlength=slots)
    common = np.argsort(-texts * (len(rows) - texts), kind="stable")[:most]
    common = np.sort(common[texts[common] > 0])
    held = np.zeros((len(rows), len(common)), np.float32)
    for own, row in zip(held, rows, strict=True):
        own[np.flatnonzero(np.isin(common, row, assume_unique=True))] = 1
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(common), 256):
        strength, doubt = 0.0, 0.0
        for label, sign in ((1, 1), (0, -1)):
            part = held[labels == label]
            one, other = part[:, at : at + 256].sum(0)[:, None], part.sum(0)
            both = part[:, at : at + 256].T @ part
            for cell, side in ((both, 1), (one - both, -1), (other - both, -1), (len(part) - one - other + both, 1)):
                strength = strength + sign * side * np.log(cell + 0.5)
                doubt = doubt + 1 / (cell + 0.5)
        sure = np.sign(strength) * np.maximum(np.abs(strength) - margin * np.sqrt(doubt), 0)
        a, b = np.nonzero(sure)
        found.append((a[a + at != b] + at, b[a + at != b], sure[a, b][a + at != b]))
    a, b, sure = (np.concatenate([part[i] for part in found]) if found else np.zeros(0, np.int64) for i in range(3))
    chosen, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    pairs = np.zeros((len(chosen), len(chosen)))
    pairs[place[: len(a)], place[len(a) :]] = sure
    return common[chosen], pairs


@dataclass
class FactorizationMachine:
    """Slots enter with their log-odds between the two labels as value.

    Slots without any enter with the value 1 if they tell the labels apart
    together with another slot; the rest is left out.
    """

    bias: float
    slots: np.ndarray  # in ascending order
    values: np.ndarray
    weights: np.ndarray
    factors: np.ndarray  # one row for each slot

    @classmethod
    def fit(
        cls, rows: list[np.ndarray], labels: np.ndarray, slots: int = SLOTS, factors: int = 4,
        epochs: int = 40, batch: int = 256, rate: float = 0.1, shrink: float = 1e-4, seed: int = 7,
    ) -> FactorizationMachine:
        """AdaGrad on the logistic loss. Without rows of both labels every score is the share of label 1."""
        draw = np.random.default_rng(seed)
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        values = log_odds(rows, labels, slots)
        paired, pairs = paired_slots(rows, labels, slots)
        alone = values != 0
        values[paired[~alone[paired]]] = 1
        used = np.flatnonzero(values)
        model = cls(
            float(np.log(share / (1 - share))), used, values[used], np.where(alone[used], 0.5, 0.0),
            draw.normal(0, 0.05, (len(used), factors)),
        )
        if len(paired) and not alone[paired].all():
            # start from factors whose products come near the strengths of the pairs
            size, axes = np.linalg.eigh(pairs)
            near = axes[:, -factors:] * np.sqrt(np.maximum(size[-factors:], 0))
            new = ~alone[paired]
            model.factors[np.searchsorted(used, paired[new]), : near.shape[1]] += near[new]
        if not len(used):
            return model
        rows = [model._places(row) for row in rows]
        seen_w, seen_v = np.full(len(used), 1e-2), np.full((len(used), factors), 1e-2)
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                own, place = _flat([rows[i] for i in chosen])
                error = _chance(model._total(own, place, len(chosen))) - labels[chosen]
                x, v = model.values[place], model.factors[place]
                sums = np.stack([np.bincount(own, x * v[:, f], len(chosen)) for f in range(factors)], 1)[own]
                pull = (error[own] * x)[:, None] * (sums - x[:, None] * v)
                grad_w = np.bincount(place, error[own] * x, len(used)) / len(chosen) + shrink * model.weights
                grad_v = np.stack([np.bincount(place, pull[:, f], len(used)) for f in range(factors)], 1) / len(chosen)
                grad_v += shrink * model.factors
                seen_w += grad_w**2
                seen_v += grad_v**2
                model.weights -= rate * grad_w / np.sqrt(seen_w)
                model.factors -= 0.2 * rate * grad_v / np.sqrt(seen_v)
                model.bias -= 0.1 * rate * float(error.mean())
        return model

    def _places(self, row: np.ndarray) -> np.ndarray:
        """Where the known slots of a row stand in the model."""
        at = np.searchsorted(self.slots, row)
        at[at == len(self.slots)] = 0
        return at[self.slots[at] == row] if len(self.slots) else at[:0]

    def _total(self, own: np.ndarray, place: np.ndarray, rows: int) -> np.ndarray:
        x = self.values[place]
        total = self.bias + np.bincount(own, x * self.weights[place], rows)
        for column in self.factors.T:
            v = x * column[place]
            total += 0.5 * (np.bincount(own, v, rows) ** 2 - np.bincount(own, v * v, rows))
        return total

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """The chance of label 1 for each row of slots."""
        return _chance(self._total(*_flat([self._places(row) for row in rows]), len(rows)))


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every entry."""
    return np.repeat(np.arange(len(rows)), [len(row) for row in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> FactorizationMachine:
    """A model of ``labels`` (doc_id, toxic) from the texts of ``docs``, without the held-out documents.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id; one task fits the model to them. Missing labels are skipped; a document labelled twice counts as
    toxic if either row says so.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    @F.pandas_udf("array<int>")
    def slots_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for batch in texts:
            yield batch.map(terms, na_action=None)

    # the chosen labels are max_labelled rows at most
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", slots_of("text").alias("slots"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"toxic": [], "slots": []}), *batches])
        model = FactorizationMachine.fit([np.asarray(row, np.int32) for row in found["slots"]], found["toxic"].to_numpy(float))
        yield pd.DataFrame({"bias": [model.bias]} | {name: [getattr(model, name).tobytes()] for name in arrays})

    # an ordered sample gives the same model every time
    arrays = {"slots": np.int64, "values": np.float32, "weights": np.float64, "factors": np.float64}
    ordered = rows.repartition(1).sortWithinPartitions("doc_id", "slots").select("toxic", "slots")
    learned = ordered.mapInPandas(fit, "bias double, " + ", ".join(f"{name} binary" for name in arrays)).first()
    if learned is None:
        return FactorizationMachine.fit([], np.zeros(0))
    slots, values, weights, factors = (np.frombuffer(learned[name], kind) for name, kind in arrays.items())
    return FactorizationMachine(learned["bias"], slots, values, weights, factors.reshape(len(slots), -1) if len(slots) else factors.reshape(0, 1))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """The score of a text, from 0 to 1; a missing text scores as an empty one."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for batch in texts:
            yield pd.Series(model.score([terms(t) for t in batch]))

    return score(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity, learned from the table of labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    model = fit_toxicity(docs, labels)
    return docs.filter(toxicity(docs["text"], model) < THRESHOLD)
