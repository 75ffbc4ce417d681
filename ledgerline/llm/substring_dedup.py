"""Remove word passages that an earlier document already holds, without shuffling passages that occur once.

A window is ``width`` consecutive words.  Each word covered by a window that
also starts in a document with a smaller id is removed.

The first pass counts windows in a count-min sketch: two rows of cells, in each
of which a window adds to one cell.  Windows that follow each other mostly
share the smallest hash among their grams, so a document counts each such gram
once.  A gram's cells hold at least the number of documents with any of its
windows, so a window that two documents share always has two cells of 2 or more.

The second pass reads the texts again and takes only windows estimated
repeated.  They are grouped exactly, by 128 bits of hashes, as segments of
neighbouring windows.  Only where documents have different segments with one
gram does a third pass hash their windows, to group them one by one.  The
sketch has a fixed size; when it fills up, more segments go through the exact
grouping and the result stays the same.

A NULL text has no words.  Documents without an id count as later than all
others, and keep what they share with each other only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bitmap import BITS, hash_bitmap, in_bitmap
from ledgerline.llm.staging import stage
from ledgerline.llm.windows import window_hashes, window_segments

#: Rows of an output batch, and the largest id, which stands for none.
_BATCH, _LAST = 50_000, (1 << 63) - 1


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_length(width: int) -> int:
    """Words of the grams that bring windows together."""
    return max(1, width * 2 // 5)


def sketch_cells(grams: np.ndarray) -> np.ndarray:
    """The cells of each gram in the two rows of the sketch, as leading bits of a 64-bit number."""
    kept = ~np.uint64((1 << 64 - BITS) - 1)
    one, other = grams >> np.uint64(1), grams << np.uint64(BITS) >> np.uint64(1) | np.uint64(1 << 63)
    return np.stack([one & kept, other & kept])


def _cell_rows(texts: DataFrame, width: int) -> DataFrame:
    """``(cell)``: what each document adds to the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            segments = (window_segments(_word_hashes(text), width, gram_length(width)) for text in batch["text"].to_pylist())
            cells = np.concatenate([sketch_cells(np.unique(grams)).ravel() for grams, _, _ in segments])
            for at in range(0, len(cells), _BATCH):
                yield pa.RecordBatch.from_arrays([pa.array(cells[at : at + _BATCH].view("i8"))], ["cell"])

    return texts.select("text").mapInArrow(run, "cell long")


def _chosen_segments(texts: DataFrame, width: int, chosen: Callable[[np.ndarray], np.ndarray], windows: bool = False) -> DataFrame:
    """``(gram, segment, rank, text_key, start, size)`` of the segments with ``chosen`` grams.

    With ``windows`` the last three give way to a hash of each of the segment's windows.
    """
    names = ["gram", "segment", "rank"] + (["windows"] if windows else ["text_key", "start", "size"])

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        arrays = [pa.array(c.view("i8")) for c in columns[: 3 if windows else 6]]
        if windows:
            offsets = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(offsets, columns[4].view("i8")))
        return pa.RecordBatch.from_arrays(arrays, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for batch in batches:
            for text, rank, key in zip(*(batch[c].to_pylist() for c in ("text", "rank", "text_key")), strict=True):
                words = _word_hashes(text)
                grams, starts, sizes = window_segments(words, width, gram_length(width))
                wanted = chosen(grams)
                if not wanted.any():
                    continue
                hashes = [window_hashes(words, width)[np.repeat(wanted, sizes)]] if windows else []
                grams, starts, sizes = grams[wanted], starts[wanted], sizes[wanted]
                pieces = (words[a:b].tobytes() for a, b in zip(starts, starts + sizes + width - 1, strict=True))
                segments = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(starts))
                place = [] if windows else [np.full(len(grams), key), starts]
                found.append((grams, segments, np.full(len(grams), rank), *place, sizes, *hashes))
                rows += len(grams)
                if rows >= _BATCH:
                    yield table(found)
                    found, rows = [], 0
        if found:
            yield table(found)

    return texts.mapInArrow(run, ", ".join(f"{n} {'array<long>' if n == 'windows' else 'long'}" for n in names))


def _given_up(texts: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """``(gram, segment, first, places)`` of the segments that some document has to give up.

    Documents after the ``first`` holder give up all of the segment.  The first
    one gives up the windows at ``places``, which an earlier document holds in
    another segment; NULL stands for none.
    """
    ranks = [F.min("rank").alias("first"), F.max("rank").alias("last")]
    segments = stage(found.groupBy("gram", "segment").agg(*ranks), "distinct-segments")
    grams = segments.groupBy("gram").agg(F.count("*").alias("variants"), F.min("first").alias("first"), F.max("first").alias("last"))
    # The leading bits of chosen grams are mostly zeros, as the smallest hashes are chosen.
    mixed = grams.filter("variants > 1 AND first < last").select(F.shiftleft("gram", 32).alias("gram"))
    bitmap = texts.sparkSession.sparkContext.broadcast(hash_bitmap(mixed, "gram"))
    pieces = _chosen_segments(texts, width, lambda grams: in_bitmap(bitmap.value, grams << np.uint64(32)), windows=True)
    distinct = pieces.groupBy("gram", "segment").agg(F.min("rank").alias("first"), F.first("windows").alias("windows"))
    # Written first, so that the join can split a window that very many segments hold.
    windows = stage(distinct.select("gram", "segment", "first", F.posexplode("windows").alias("place", "window")), "mixed-windows")
    holders = windows.groupBy("gram", "window").agg(F.min("first").alias("holder"), F.max("first").alias("last"))
    holders = stage(holders.filter("holder < last").drop("last"), "window-holders")
    earlier = windows.join(holders, ["gram", "window"]).filter("holder < first").groupBy("gram", "segment", "first")
    places = earlier.agg(F.collect_list("place").alias("places"))
    return segments.filter("first < last").drop("last").join(places, ["gram", "segment", "first"], "full")


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` per document; ``kept`` joins the words that stay by one space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("rank"),
        F.xxhash64(text).alias("text_key"),
        text.cast("binary").alias("text"),
    )
    cells = _cell_rows(texts, width).groupBy("cell").count().filter("count > 1")
    sketch = docs.sparkSession.sparkContext.broadcast(hash_bitmap(cells, "cell"))
    texts_by_rank = texts.drop("doc_id")
    repeated = _chosen_segments(texts_by_rank, width, lambda grams: in_bitmap(sketch.value, sketch_cells(grams)).all(axis=0))
    found = stage(repeated, "repeated-segments")
    given_up = stage(_given_up(texts_by_rank, found, width), "given-up-segments")
    places = F.when(F.col("rank") == F.col("first"), F.col("places"))
    runs = (
        found.join(given_up, ["gram", "segment"])
        .filter("rank > first OR places IS NOT NULL")
        .select("rank", "text_key", F.struct("start", "size", places.alias("places")).alias("run"))
        .groupBy("rank", "text_key")
        .agg(F.collect_set("run").alias("runs"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                words = text.split()
                change = np.zeros(len(words) + 1, np.int64)
                for run in runs or ():
                    at = run["start"] + np.array(run["places"] or range(run["size"]))
                    change[at] += 1
                    change[at + width] -= 1
                kept = [word for word, gone in zip(words, np.cumsum(change).tolist(), strict=False) if not gone] if runs else words
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names, types = ["doc_id", "n_words", "n_removed", "kept"], [pa.int64()] * 3 + [pa.string()]
    whole = texts.join(runs, ["rank", "text_key"], "left").select("doc_id", "text", "runs")
    return whole.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 50 words in the whole ``documents`` table, with a digest of what stays."""
    found = drop_repeated_windows(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
