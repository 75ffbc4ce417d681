"""Near-duplicate documents by SimHash, found with anchor points of a covering code.

Fingerprints have 64 bits; two documents are linked when theirs differ in at
most three.  Comparing all pairs is out of the question, so fingerprints meet
at anchors.  The anchors are the words of a covering code: two blocks of 23
bits each use the perfect Golay code, in which every word lies within 3 bits
of exactly one code word, and the other 18 bits are covered by a single word.
That gives 2**24 anchors.

A link of three bits has a point on the way that is two bits from one end and
one from the other.  That point's own anchor is within covering radius plus
two of both ends.  So a copy of each fingerprint goes to every anchor within
the covering radius plus its share of the threshold (about 61 of them), and
fingerprints are compared only with others at the same anchor.

Equal fingerprints are merged first, so a text copied a million times is one
fingerprint.  An anchor reports a spanning forest of its links, never all
pairs, and connected components over those links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import free_name, stage, with_row_key
from ledgerline.operators.components import connected_components

SEED = 42
BLOCK = 23
RADIUS = 3
#: Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text over word shingles, repeats counted; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 16):
        part = spans[at : at + (1 << 16)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` per document, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()]
            prints = pa.array(np.array(prints, "u8").view("i8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator; 0 for code words."""
    out, step = np.zeros(len(words), np.int64), 1
    for bit in range(BLOCK):
        out ^= np.where(words >> bit & 1, step, 0)
        step <<= 1
        if step >> 11:
            step ^= GENERATOR
    return out


@cache
def _error_patterns(slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns of weight up to ``RADIUS + slack`` by syndrome, then by excess over the radius.

    Returns the patterns and ``first``, where ``first[s, e]`` is the place of
    the first pattern of syndrome ``s`` with excess ``e`` or more.
    """
    words, excess = [], []
    for weight in range(RADIUS + slack + 1):
        for bits in combinations(range(BLOCK), weight):
            words.append(sum(1 << b for b in bits))
            excess.append(max(0, weight - RADIUS))
    words = np.array(words)
    keys = _syndromes(words) * (slack + 1) + excess
    order = np.argsort(keys, kind="stable")
    edges = np.searchsorted(keys[order], np.arange(2048 * (slack + 1) + 1))
    first = edges[np.arange(2048)[:, None] * (slack + 1) + np.arange(slack + 2)]
    return words[order], first


def anchors_near(prints: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within covering radius plus ``slack`` of each fingerprint.

    Returns row numbers into ``prints`` and anchors.  The slack is shared by
    the two blocks: what one block goes over its radius, the other may not.
    """
    patterns, first = _error_patterns(slack)
    mask = (1 << BLOCK) - 1
    low, high = prints & mask, prints >> BLOCK & mask
    low_first, high_first = first[_syndromes(low)], first[_syndromes(high)]
    rows, anchors = [], []
    for used in range(slack + 1):
        n_low = low_first[:, used + 1] - low_first[:, used]
        n_high = high_first[:, slack - used + 1] - high_first[:, 0]
        counts = n_low * n_high
        row = np.repeat(np.arange(len(prints)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        a = low[row] ^ patterns[low_first[row, used] + nth // n_high[row]]
        b = high[row] ^ patterns[high_first[row, 0] + nth % n_high[row]]
        rows.append(row)
        anchors.append(a | b << BLOCK)
    return np.concatenate(rows), np.concatenate(anchors)


def forest(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one anchor that differ in few bits, without redundant ones.

    The rows are sorted by anchor.  Step ``s`` compares every row with the one
    ``s`` places on, for all anchors at once.  Returns pairs of row numbers.
    """
    root = np.arange(len(prints))
    left, right = [], []
    rows, step = np.arange(len(prints) - 1), 1
    while len(rows):
        rows = rows[rows + step < len(prints)]
        rows = rows[anchors[rows] == anchors[rows + step]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        while len(near) and (root[root] != root).any():
            root = root[root]
        step += 1
    return np.array(left, int), np.array(right, int)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, link)`` rows: linked fingerprints share a ``link`` value."""
    slack = (max_bits + 1) // 2

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for at in range(0, len(own), 2000):
                rows, anchors = anchors_near(own[at : at + 2000], slack)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(own[at : at + 2000][rows])], ["anchor", "fingerprint"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(anchors, own):
            a, b = forest(anchors, own.view("u8"), max_bits)
            low, high = np.minimum(own[a], own[b]), np.maximum(own[a], own[b])
            return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["low", "high"])

        anchors = own = np.zeros(0, np.int64)
        for batch in batches:
            anchors = np.concatenate((anchors, batch.column(0).to_numpy()))
            own = np.concatenate((own, batch.column(1).to_numpy()))
            whole = np.searchsorted(anchors, anchors[-1]) if len(anchors) else 0
            if whole:
                yield linked(anchors[:whole], own[:whole])
                anchors, own = anchors[whole:], own[whole:]
        yield linked(anchors, own)

    copies = prints.mapInArrow(replicate, "anchor long, fingerprint long")
    pairs = (
        copies.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "low long, high long")
        .distinct()
    )
    link = F.monotonically_increasing_id()
    numbered = stage(pairs.withColumn("link", link), "simhash-links")
    return numbered.select(F.explode(F.array("low", "high")).alias("fingerprint"), "link")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    Documents are grouped when a chain of links joins them; ``component_id``
    is the smallest id of the group.  A NULL or blank text has fingerprint
    zero and is linked like any other.  NULL ids never name a group unless all
    its ids are NULL.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    owners = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(
        owners.select("fingerprint"), _links(owners.select("fingerprint"), max_bits), "fingerprint", "link"
    )
    labelled = stage(owners.join(labels, "fingerprint"), "fingerprint-groups")
    groups = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints in hex."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(
    docs: DataFrame, text_col: str = "text", shingle: int = 3, max_bits: int = 3, number_rows=with_row_key
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; ``number_rows`` tells repeated rows apart."""
    key = free_name(docs, "row_key")
    keyed = number_rows(docs, key)
    groups = near_duplicate_groups(keyed, key, text_col, shingle, max_bits)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").drop(key)
