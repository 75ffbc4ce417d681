"""Find documents that contain benchmark items or long extracts of them, tolerating substituted words.

Spaced seeds are fixed masks over a run of words: positions marked 1 are
hashed, the others are ignored, so a hash still matches when an ignored word
was replaced.  Every word position of every document is hashed under each mask
and joined with the hashes of the benchmark.  Each hit says how document and
item may lie beside each other; the whole item is then compared with the
document in that position, word by word.  Short items are hashed whole and
match only where all their words follow each other.

Before the join, document hashes are checked against a bitmap of the
benchmark's hashes.  Its size is fixed, whatever the size of the benchmark, so
it can be broadcast, and only the few hashes it lets through are shuffled.

Words are compared without letter case, white space and punctuation, in one
Unicode form, so that accented capitals and composed accents make no difference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bitmap import hash_bitmap, in_bitmap
from ledgerline.llm.staging import free_name, stage, with_row_key
from ledgerline.llm.words import folded_words

#: Each mask hashes five words; together they leave no gap for evenly spread substitutions.
MASKS = ("11111", "1101011", "110010011", "1010100101", "100110001001")
#: Words in a row that an extract of a longer item needs.
EXTRACT_WORDS = 25


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a UTF-8 text."""
    words = folded_words(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the marked words at every position where the mask fits."""
    out = np.full(max(0, len(words) - len(mask) + 1), xxhash.xxh64_intdigest(mask), np.uint64)
    for place, mark in enumerate(mask):
        if mark == "1":
            out = (out ^ words[place : place + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def found_words(doc: np.ndarray, item: np.ndarray, shifts: list[int], min_share: float, extract: int) -> int:
    """How many of an item's words stand in a document, in any of the given positions.

    Words count where they lie in a stretch of ``extract`` words, or in the
    whole item if that is shorter, of which at least ``min_share`` agree.
    """
    size = min(extract, len(item))
    found = np.zeros(len(item), bool)
    for shift in shifts:
        first, end = max(0, -shift), min(len(item), len(doc) - shift)
        same = np.zeros(len(item), bool)
        same[first:end] = item[first:end] == doc[first + shift : end + shift]
        sums = np.concatenate(([0], np.cumsum(same)))
        good = np.flatnonzero(sums[size:] - sums[:-size] >= min_share * size)
        change = np.zeros(len(item) + 1, np.int64)
        np.add.at(change, good, 1)
        np.add.at(change, good + size, -1)
        found |= same & (np.cumsum(change[:-1]) > 0)
    return int(found.sum())


def _item_seeds(items: DataFrame, min_words: int) -> DataFrame:
    """Seeds of ``(id, text)`` rows; a text of fewer than ``min_words`` words has one that marks all of them."""
    return _seeds(items, lambda n: MASKS if n >= min_words else ("1" * n,) if n else ())


def _seeds(texts: DataFrame, masks: Callable[[int], tuple[str, ...]], bitmap=None) -> DataFrame:
    """``(id, start, hash, words)`` for the seeds of ``(id, text)`` rows that pass the bitmap.

    ``masks`` gives the masks for a text of so many words, which is also in ``words``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = word_hashes(text or b"")
                for mask in masks(len(words)):
                    hashes = seed_hashes(words, mask)
                    starts = np.arange(len(hashes))
                    if bitmap is not None:
                        starts = np.flatnonzero(in_bitmap(bitmap.value, hashes))
                        if mask not in MASKS:  # one place of a short item is enough
                            starts = starts[np.unique(hashes[starts], return_index=True)[1]]
                    if len(starts):
                        columns = [pa.array([own] * len(starts), pa.int64()), pa.array(starts)]
                        columns += [pa.array(hashes[starts].view("i8")), pa.array([len(words)] * len(starts), pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "hash", "words"])

    return texts.mapInArrow(run, "id long, start long, hash long, words long")


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    min_share: float = 0.8,
    min_words: int = 10,
) -> DataFrame:
    """``(doc_id, item_id, found_words, share)`` for every document that contains an item or a long extract.

    ``share`` is the part of the item's words that the document holds.  Items
    of fewer than ``min_words`` words are too short to tell a changed copy from
    chance and are found where all their words stand in order; an item of one
    common word is thus found in every document with that word.  NULL and empty
    texts contain nothing; rows that share an id count as one document.
    """
    texts = stage(benchmark.select(F.col(item_col).cast("long").alias("item"), F.col("text").cast("binary").alias("item_text")), "items")
    items = stage(_item_seeds(texts, min_words), "benchmark-seeds")
    short = [row["words"] for row in items.filter(F.col("words") < min_words).select("words").distinct().collect()]
    masks = tuple(dict.fromkeys((*MASKS, *("1" * n for n in short))))
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(items, "hash"))
    searched = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = stage(_seeds(searched, lambda _: masks, bitmap), "hits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cache(word_hashes)
        for batch in batches:
            rows = []
            for doc, item, text, item_text, shifts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = known(item_text)
                share = min_share if len(words) >= min_words else 1
                count = found_words(word_hashes(text), words, shifts, share, EXTRACT_WORDS)
                rows.append((doc, item, count, count / len(words)))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "found_words", "share"])

    types = [pa.int64()] * 3 + [pa.float64()]
    seeds = items.select(F.col("id").alias("item"), "hash", F.col("start").alias("item_start"))
    hits = found.join(seeds, "hash").groupBy("id", "item").agg(F.collect_set(F.col("start") - F.col("item_start")).alias("shifts"))
    # Written first, so that Spark knows how few they are and need not move all texts.
    pairs = stage(hits, "hit-pairs").withColumnRenamed("id", "hit")
    beside = searched.join(pairs, F.col("id").eqNullSafe(F.col("hit"))).join(texts, "item")
    compared = beside.select("id", "item", "text", "item_text", "shifts").mapInArrow(
        compare, "doc_id long, item_id long, found_words long, share double"
    )
    best = compared.filter("found_words > 0").groupBy("doc_id", "item_id")
    return best.agg(F.max("found_words").alias("found_words"), F.max("share").alias("share"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the whole ``documents`` table that contain an item of ``benchmark`` or a long extract."""
    return benchmark_overlaps(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", number_rows=with_row_key) -> DataFrame:
    """``docs`` without those that contain a benchmark item or a long extract; ``number_rows`` tells repeated rows apart."""
    key = free_name(docs, "row_key")
    keyed = number_rows(docs, key)
    leaked = benchmark_overlaps(keyed, benchmark, key, text_col).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaked, key, "left_anti").drop(key)
