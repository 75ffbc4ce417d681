"""Remove passages that occur more than once in the corpus, found by suffix sorting.

Every byte covered by a string of ``width`` bytes that also starts anywhere
else is removed, in all copies.  Matches do not cross documents.

A suffix array of the whole corpus would not fit any machine, so equal strings
are first brought together.  Each window of ``width`` bytes is assigned to the
smallest hash among the short grams inside it, which depends on the window's
bytes alone.  Neighbouring windows mostly share that gram and form a segment.

* A gram that occurs in one segment only rules out repeats there.
* Segments with the same bytes are one; if there are several, all their windows
  repeat.  A passage copied a million times is handled once.
* Different segments with a common gram go to the same shard, whose suffixes
  are sorted by induction with disk-backed queues.  Neighbours in that order
  with a common prefix of ``width`` bytes are repeats.
* A gram with more segments than are sorted together, as around a passage that
  very many documents hold, has its windows counted by a hash of all their
  bytes instead, so that they spread over all tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bitmap import hash_bitmap, in_bitmap
from ledgerline.llm.staging import stage, with_row_key
from ledgerline.llm.suffix_sort import repeated_starts, sort_suffixes
from ledgerline.llm.windows import window_segments

#: Bytes of segments in one shard, and of those whose suffixes are sorted together; a gram with more is not sorted.
SHARD_BYTES, SORTED_BYTES = 16 << 20, 1 << 20


def gram_length(width: int) -> int:
    """Bytes of the grams that bring windows together.

    Long grams are seldom shared by chance, so fewer segments need sorting;
    short ones make fewer segments.
    """
    return max(1, width * 2 // 5)


def segments(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams, first windows and numbers of windows of a text's segments."""
    return window_segments(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), width, gram_length(width))


def _segment_rows(docs: DataFrame, width: int, bitmap=None, without=None) -> DataFrame:
    """``(gram, segment, row, start, windows[, bytes])``; bytes only for grams in the bitmap, and only those rows.

    Grams in the bitmap ``without`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                grams, starts, windows = segments(text, width)
                if bitmap is not None:
                    wanted = in_bitmap(bitmap.value, grams)
                    if without is not None:
                        wanted &= ~in_bitmap(without.value, grams)
                    grams, starts, windows = grams[wanted], starts[wanted], windows[wanted]
                for at in range(0, len(grams), 10_000):
                    a, n = starts[at : at + 10_000], windows[at : at + 10_000]
                    pieces = [text[i:j] for i, j in zip(a.tolist(), (a + n + width - 1).tolist(), strict=True)]
                    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))
                    columns = [pa.array(grams[at : at + 10_000].view("i8")), pa.array(hashes.view("i8"))]
                    columns += [pa.array(np.full(len(a), row)), pa.array(a), pa.array(n)]
                    columns += [] if bitmap is None else [pa.array(pieces, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["gram", "segment", "row_key", "start", "windows"] + ([] if bitmap is None else ["bytes"])
    schema = ", ".join(f"{n} {'binary' if n == 'bytes' else 'long'}" for n in names)
    return docs.mapInArrow(run, schema)


def _repeated_runs(text: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated windows in segments that lie end to end: segment number, first window, number of windows."""
    ends = np.cumsum(sizes)
    change = np.zeros(len(text) + 1, np.int8)
    change[ends - sizes], change[ends - width + 1] = 1, -1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)  # windows that end in their segment
    repeated = repeated_starts(text, sort_suffixes(text), width, inside)
    first, end = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2).T
    owner = np.searchsorted(ends, first, side="right")
    return owner, first - (ends - sizes)[owner], end - first


def _sorted_repeats(pieces: DataFrame, width: int, shards: int) -> DataFrame:
    """``(gram, segment, first, repeated)``: runs of windows that repeat among segments of one gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ((batch[c].to_pylist() for c in ("gram", "segment", "bytes")) for batch in batches)
        rows = (row for batch in columns for row in zip(*batch, strict=True))
        grams = groupby(rows, key=lambda row: row[0])
        more = True
        while more:
            owners, sizes, total = [], [], 0
            with tempfile.TemporaryFile() as file:
                while total < SORTED_BYTES and (more := next(grams, None)):
                    before = len(sizes)
                    for gram, segment, data in more[1]:
                        file.write(data)
                        owners.append((gram, segment))
                        sizes.append(len(data))
                    if len(sizes) == before + 1:  # nothing to compare it with
                        owners.pop()
                        file.seek(-sizes.pop(), 1)
                    total = file.tell()
                file.truncate()
                if owners:
                    owner, first, repeated = _repeated_runs(np.memmap(file, np.uint8, "r"), np.array(sizes), width)
                    found = [*np.array(owners)[owner].T, first, repeated]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["gram", "segment", "first", "repeated"])

    by_gram = pieces.repartition(shards, "gram").sortWithinPartitions("gram")
    return by_gram.mapInArrow(run, "gram long, segment long, first long, repeated long")


def _counted_repeats(pieces: DataFrame, width: int) -> DataFrame:
    """The same rows as ``_sorted_repeats``, from counts of whole windows; no gram has to fit one task."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                texts = batch["bytes"].to_pylist()
                counts = [len(t) - width + 1 for t in texts]
                hashes = (xxhash.xxh3_64_intdigest(t[i : i + width]) for t, n in zip(texts, counts, strict=True) for i in range(n))
                columns = [np.repeat(batch[c].to_numpy(), counts) for c in ("gram", "segment")]
                columns += [np.concatenate([np.arange(n) for n in counts]), np.fromiter(hashes, np.uint64, sum(counts)).view("i8")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "segment", "place", "window"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"]
            counts = places.value_lengths().to_numpy()
            flat = places.flatten().to_numpy()
            owner = np.repeat(np.arange(len(counts)), counts)
            new = (np.diff(flat, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0)
            first = np.flatnonzero(new)
            columns = [batch[c].to_numpy()[owner[first]] for c in ("gram", "segment")]
            columns += [flat[first], np.diff(first, append=len(flat))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "segment", "first", "repeated"])

    found = pieces.mapInArrow(windows, "gram long, segment long, place long, window long")
    # Written first, so that the join can split a window that very many segments hold.
    often = stage(found.groupBy("gram", "window").count().filter("count > 1").select("gram", "window"), "repeated-windows")
    places = found.join(often, ["gram", "window"]).groupBy("gram", "segment").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return places.mapInArrow(runs, "gram long, segment long, first long, repeated long")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400
) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per document.

    ``kept`` holds the UTF-8 bytes that stay, put together; it may begin or end
    inside a character.  A NULL text counts as empty, and texts shorter than
    ``width``, which is 8 or more, stay whole.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keyed = with_row_key(docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")), "row_key")
    rows = stage(_segment_rows(keyed, width), "segments")
    distinct = stage(rows.groupBy("gram", "segment").agg(F.count("*").alias("copies"), F.max("windows").alias("windows")), "distinct-segments")
    size = F.sum(F.col("windows") + width - 1).alias("size")
    mixed = stage(distinct.groupBy("gram").agg(F.count("*").alias("variants"), size).filter("variants > 1"), "mixed-grams")
    total, largest = (n or 0 for n in mixed.agg(F.sum("size"), F.max("size")).first())
    shards = 1 + total // SHARD_BYTES
    context = docs.sparkSession.sparkContext
    bitmap, large = context.broadcast(hash_bitmap(mixed, "gram")), None
    if largest > SORTED_BYTES:
        large = context.broadcast(hash_bitmap(mixed.filter(F.col("size") > SORTED_BYTES), "gram"))

    def pieces(*bitmaps) -> DataFrame:
        return _segment_rows(keyed, width, *bitmaps).select("gram", "segment", "bytes").dropDuplicates(["gram", "segment"])

    copied = distinct.filter("copies > 1").select("gram", "segment", F.lit(0).cast("long").alias("first"), F.col("windows").alias("repeated"))
    repeats = copied.union(_sorted_repeats(pieces(bitmap, large), width, shards))
    if large:
        repeats = repeats.union(_counted_repeats(stage(pieces(large), "large-grams"), width))
    repeats = stage(repeats, "repeats")
    found = rows.join(repeats, ["gram", "segment"]).select(
        "row_key", F.struct((F.col("start") + F.col("first")).alias("start"), "repeated").alias("run")
    )
    runs = found.groupBy("row_key").agg(F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                spans: list[list[int]] = []
                for start, end in sorted((r["start"], r["start"] + r["repeated"] + width - 1) for r in runs or ()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((doc, len(text), len(text) - len(kept), len(spans), kept))
            columns = zip(*out, strict=True)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    types = [pa.int64()] * 4 + [pa.binary()]
    whole = keyed.join(runs, "row_key", "left").select("doc_id", "text", "runs")
    return whole.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 400 bytes in the whole ``documents`` table, with a digest of what stays."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
