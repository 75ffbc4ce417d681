"""Toxicity scores of documents from a recurrent classifier over word windows.

The classifier is trained on a bounded sample of labelled documents.  A toxic
document usually has a short toxic passage, so training works on windows: each
round takes every document's currently highest-scoring window and fits the
network to the document labels, with other windows of clean documents added.
A document's score is that of its highest window, over all overlapping windows
of the whole text.

Documents whose ``crc32(doc_id) % 3`` is 1 are held out: their labels are never
used, so they measure how well the scores carry over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import gru
from ledgerline.llm.words import plain_words

WINDOW, STRIDE = 40, 20
#: A training sample has at most so many documents, each of at most so many characters.
SAMPLE_ROWS, SAMPLE_CHARS = 6000, 20_000
#: Words in less than this share of the sampled documents, or in fewer than four, have no vector of their own.
MIN_SHARE, VOCABULARY = 1 / 400, 20_000
THRESHOLD = 0.7
#: Words known by their spelling alone in a training step, so that it counts as much as the word itself.
HIDDEN_SHARE = 0.5
#: Stand-ins for the place after a text's end and for the word of a text without words.
PAD, NO_WORD = b" ", b"-"


def held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def window_starts(n_words: int) -> np.ndarray:
    """Where windows start, so that they cover all words and overlap by half; one for an empty text."""
    return np.arange(0, max(1, n_words - STRIDE), STRIDE)


def vocabulary(words: list[bytes]) -> dict[bytes, int]:
    """Numbers of common words."""
    return {w: n + 2 for n, w in enumerate(words)} | {PAD: gru.PADDING}


class Windows:
    """Overlapping windows over the words of several texts, with the spelling of each distinct word."""

    def __init__(self, texts: Iterable[list[bytes]], known: dict[bytes, int]) -> None:
        words_at, starts, owners, size = [], [], [], 0
        distinct: dict[bytes, int] = {}
        for n, words in enumerate(texts):
            at = window_starts(len(words))
            starts.append(at + size)
            owners.append(np.full(len(at), n))
            words = words + [PAD] * WINDOW  # no window runs into the next text
            size += len(words)
            words_at.append(np.array([distinct.setdefault(w, len(distinct)) for w in words], np.int32))
        self.words = np.concatenate(words_at)
        self.ids = np.array([known.get(w, gru.UNKNOWN) for w in distinct], np.int32)
        self.spellings = gru.Spellings(list(distinct))
        self.starts, self.owners = np.concatenate(starts), np.concatenate(owners)

    def at(self, chosen: np.ndarray) -> tuple[np.ndarray, tuple]:
        words = self.words[np.arange(WINDOW)[:, None] + self.starts[chosen]]
        return self.ids[words], self.spellings.of(words)

    def logits(self, weights: dict) -> np.ndarray:
        parts = np.split(np.arange(len(self.starts)), range(2048, len(self.starts), 2048))
        return np.concatenate([gru.window_logits(weights, *self.at(part)) for part in parts])


class ToxicityModel:
    """Network weights with the vocabulary they belong to."""

    def __init__(self, known: dict[bytes, int], weights: dict[str, np.ndarray]) -> None:
        self.known, self.weights = known, weights

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Highest window score of each text, from 0 to 1; a text without words is one unknown word."""
        best = np.full(len(texts), -np.inf)
        first, waiting, size = 0, [], 0
        for n, text in enumerate(texts):
            waiting.append(plain_words(text) or [NO_WORD])
            size += len(waiting[-1])
            if size > 50_000 or n == len(texts) - 1:
                windows = Windows(waiting, self.known)
                np.maximum.at(best, windows.owners + first, windows.logits(self.weights))
                first, waiting, size = n + 1, [], 0
        return 1 / (1 + np.exp(-best.clip(-30, 30)))


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 4, steps: int = 150, seed: int = 0) -> ToxicityModel:
    """Fit the network to texts labelled 1 (toxic) or 0."""
    rng = np.random.default_rng(seed)
    words = (Counter(), Counter())
    for text, label in zip(texts, labels.tolist(), strict=True):
        words[label].update(set(plain_words(text)))
    counts, least = words[0] + words[1], max(4, MIN_SHARE * len(texts))
    common = sorted((w for w in counts if counts[w] >= least), key=lambda w: (-counts[w], w))[:VOCABULARY]
    known = vocabulary(common)
    weights = gru.new_weights(len(common) + 2, seed)
    if not labels.any() or labels.all():  # with one class there is nothing to tell apart
        weights["out"][:] = 0
        weights["bias"][:] = 4 if labels.any() else -4
        return ToxicityModel(known, weights)

    windows = Windows((plain_words(t) or [NO_WORD] for t in texts), known)
    first = np.searchsorted(windows.owners, np.arange(len(texts)))
    clean = np.flatnonzero(labels[windows.owners] == 0)
    # The first choice of windows goes by how much more often a word occurs in toxic documents.
    odds = np.zeros(len(common) + 2)
    share = [labels.size - labels.sum() + 2, labels.sum() + 2]
    odds[2:] = [np.log((words[1][w] + 1) / share[1]) - np.log((words[0][w] + 1) / share[0]) for w in common]
    places = np.arange(WINDOW)[:, None] + windows.starts
    worth = odds[windows.ids][windows.words[places]].max(axis=0)
    adam = gru.Adam(weights, 0.01)
    for turn in range(rounds):
        if turn:
            worth = windows.logits(weights)
        ranked = np.lexsort((-worth, windows.owners))
        chosen = np.concatenate((ranked[first], rng.choice(clean, min(len(clean), 2 * len(texts)), replace=False)))
        for _ in range(steps):
            part = rng.choice(chosen, 256)
            ids, spelled = windows.at(part)
            hidden = (rng.random(ids.shape) < HIDDEN_SHARE) & (ids != gru.PADDING)
            adam.step(gru.gradients(weights, np.where(hidden, gru.UNKNOWN, ids), spelled, labels[windows.owners[part]]))
    return ToxicityModel(known, weights)


def train_on_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents that are not held out, chosen by a hash of their id.

    Documents of more than ``SAMPLE_CHARS`` characters are not trained on, so
    that the sample has a fixed bound; they are scored whole like all others.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.filter((F.length("text") <= SAMPLE_CHARS) & ~held_out())
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic").distinct()
    # The sample is chosen by ids alone, so that only its own texts leave their partitions.
    order = F.xxhash64("doc_id")
    chosen = known.join(texts.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(order, "toxic").limit(rows)
    sample = (
        texts.join(F.broadcast(chosen), "doc_id")
        .orderBy(order, "text", "toxic")
        .limit(rows)
        .select(F.col("text").cast("binary"), F.col("toxic").cast("int"))
        .toArrow()
    )
    return train([bytes(t) for t in sample["text"].to_pylist()], sample["toxic"].to_numpy())


def add_scores(docs: DataFrame, model: ToxicityModel, text_col: str, score_col: str) -> DataFrame:
    """``docs`` with the toxicity score of each text; a NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [(t or "").encode() for t in batch[text_col].to_pylist()]
                yield batch.append_column(score_col, pa.array(shared.value.scores(texts), pa.float64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{score_col}` double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text of the whole ``documents`` table, as ``labels`` marks it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return add_scores(docs, model, "text", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
