"""Drop lines that repeat across the corpus, exactly or with one small change.

Two lines are linked when one edit turns one into the other.  The edit grows
with the line: it is a whole word in lines of ``word_lines`` words or more, and
a character in shorter ones, as a changed word may be all that such a line says.

A line split into two segments, one more than the edits allowed, has one that
the other line contains unchanged.  So every line is indexed by its halves, and
probes the places that halves have in a line one shorter.  No pairs are made of
lines that share a half.  They are indexed again by what surrounds every single
word or character of the other half: lines that agree there are all linked with
one another.  Each is compared with the first of them by a bit-parallel edit
distance over the band of allowed shifts.  Work so grows with the length of such
lines, not with the square of their number.

Only hashes are shuffled, and the texts of lines that share a half,
found by a bitmap of fixed size.  Repeated lines are one hash, so a line that
every document has costs no more than any other.

Of linked lines, directly or over others, the first by document id and line
number stays and names their class.  Blank lines are never dropped; lines shorter than ``min_chars``
count as repeated only when equal.  White space around a line is ignored.
Words end at single spaces, so a second space is a word more, and a space inside
a word changes two words.  Rows that share an id count as one document, a NULL
text as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bitmap import hash_bitmap, in_bitmap
from ledgerline.llm.staging import stage
from ledgerline.operators.components import connected_components

#: What a line leaves out of its surroundings: nothing, a unit that the next one repeats, or another unit.
GAP, REPEATED_UNIT, UNIT = 0, 1, 2


def line_units(line: str, word_lines: int) -> list[str] | str:
    """What one edit changes: the words of a long line, the characters of a short one."""
    words = line.split(" ")
    return words if len(words) >= word_lines else line


def half_keys(units: list[str] | str) -> list[int]:
    """Hashes of both halves of a line, and of the places they have in a line one unit shorter.

    Each stands for a change in the other half: the second half comes first.
    """
    n, keys = len(units), []
    for out in (0, 1):
        middle = (n - out) // 2
        for half, part in enumerate((units[middle + out :], units[:middle])):
            text = part if isinstance(part, str) else " ".join(part)
            keys.append(xxhash.xxh64_intdigest(text, 2 * (n - out) + half))
    return keys


def surroundings(units: list[str] | str, key: int) -> list[tuple[int, int]]:
    """``(hash, role)`` of what surrounds every place in the half that ``half_keys(units)[key]`` leaves open."""
    out, half = divmod(key, 2)
    rest = len(units) - out
    first, stop = (rest // 2, rest + 1) if half else (0, rest // 2)  # the end of the line is a place too
    before = running_hashes(units, int(isinstance(units, str)), stop)[first:]
    after = running_hashes(units[::-1], 2, rest - first + 1)[::-1]
    found = []
    for p, start, end in zip(range(first, stop), before, after, strict=False):
        repeated = units[p : p + 1] == units[p + 1 : p + 2]
        role = GAP if not out else REPEATED_UNIT if repeated else UNIT
        found.append(((start * 0x9E3779B97F4A7C15 + end) % (1 << 64), role))
    return found


def running_hashes(units: list[str] | str, seed: int, count: int) -> list[int]:
    """Hashes of the first 0, 1, 2 ... units, ``count`` in all."""
    state = xxhash.xxh64(seed=seed)
    found = [state.intdigest()]
    for unit in units[: count - 1]:
        state.update(unit + " ")
        found.append(state.intdigest())
    return found


def within_edits(a: list[str] | str, b: list[str] | str, most: int) -> bool:
    """Whether the edit distance is at most ``most``.

    Each column of the distance table is kept as the steps between its rows,
    one bit each, and only for rows at most ``most`` off the diagonal.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    full = (1 << 2 * most + 1) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i + most
    up, down, distance = full ^ (1 << most) - 1, 0, 0
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & full
        level = ((same & up) + up ^ up | same | down) & full
        right_up, right_down = (down | ~(level | up)) & full, level & up
        distance += ~level >> most & 1
        if distance > 2 * most:
            return False
        up, down = (right_down | ~(level >> 1 | right_up)) & full, level >> 1 & right_up
    for i in range(len(a) - len(b)):  # down the last column to its end
        distance += (up >> most + i & 1) - (down >> most + i & 1)
    return distance <= most


def _lines(text_col: str):
    return F.transform(F.split(F.coalesce(text_col, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c")))


def _link_lines(docs: DataFrame, word_lines: int, min_chars: int) -> DataFrame:
    """``(hash, link, role)`` rows: all lines with the same ``link`` are one edit apart."""
    lines = docs.select(F.explode(_lines("text")).alias("line")).filter(F.length("line") >= min_chars)
    hashed = lines.select("line", F.xxhash64("line").alias("hash"))

    def keys_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([half_keys(line_units(line, word_lines)) for line in batch["line"].to_pylist()], np.uint64).reshape(-1, 4)

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = keys_of(batch).ravel().view("i8"), np.repeat(batch["hash"].to_numpy(), 4)
            out = np.tile(np.array([0, 0, 1, 1], np.int8), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(hashes), pa.array(out)], ["key", "hash", "out"])

    shared = (
        hashed.mapInArrow(halves, "key long, hash long, out tinyint")
        .groupBy("key")
        .agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.max("out").alias("out"))
        .filter("low < high AND out = 1")
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(shared, "key"))

    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = in_bitmap(bitmap.value, keys_of(batch).ravel()).reshape(-1, 4)
            yield batch.filter(pa.array(hits.any(axis=1)))

    texts = stage(hashed.mapInArrow(sharing, "line string, hash long").dropDuplicates(["hash"]), "candidate-lines")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = in_bitmap(bitmap.value, keys_of(batch).ravel()).reshape(-1, 4)
            for line, own, hit in zip(batch["line"].to_pylist(), batch["hash"].to_pylist(), hits, strict=True):
                units = line_units(line, word_lines)
                found = [place for key in np.flatnonzero(hit) for place in surroundings(units, int(key))]
                links = np.array([link for link, _ in found], np.uint64).view("i8")
                roles = np.array([role for _, role in found], np.int8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), own)), pa.array(links), pa.array(roles)], ["hash", "link", "role"]
                )

    around = stage(texts.mapInArrow(places, "hash long, link long, role tinyint"), "line-places")
    groups = around.groupBy("link").agg(F.min("hash").alias("other"), F.max("hash").alias("high"), F.max("role").alias("top"))
    members = stage(around.join(groups.filter("other < high AND top > 0").select("link", "other"), "link"), "line-groups")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["line"].to_pylist(), batch["other_line"].to_pylist(), strict=True)
            near = [within_edits(line_units(a, word_lines), line_units(b, word_lines), 1) for a, b in both]
            yield batch.select(["hash", "link", "role"]).filter(pa.array(near, pa.bool_()))

    others = texts.select(F.col("hash").alias("other"), F.col("line").alias("other_line"))
    compared = members.join(texts, "hash").join(others, "other").select("hash", "link", "role", "line", "other_line")
    return stage(compared.mapInArrow(verify, "hash long, link long, role tinyint"), "line-links")


def _link_counts(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """``(hash, near)``: how many lines of the corpus are linked to each line without being equal to it.

    Two lines of one length agree around one place only.  A line and one with
    a unit more agree around every place of a run of equal units, and count at
    the run's last.
    """
    ends = links.join(distinct.select("hash", "copies"), "hash")
    sums = ends.groupBy("link").agg(
        F.sum(F.when(F.col("role") != GAP, F.col("copies")).otherwise(0)).alias("edited"),
        F.sum(F.when(F.col("role") == UNIT, F.col("copies")).otherwise(0)).alias("longer"),
        F.sum(F.when(F.col("role") == GAP, F.col("copies")).otherwise(0)).alias("shorter"),
    )
    near = (
        F.when(F.col("role") == GAP, F.col("longer"))
        .when(F.col("role") == UNIT, F.col("edited") - F.col("copies") + F.col("shorter"))
        .otherwise(F.col("edited") - F.col("copies"))
    )
    return ends.join(sums, "link").groupBy("hash").agg(F.sum(near).alias("near"))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", word_lines: int = 20, min_chars: int = 20
) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, dropped_lines, classes)`` per document; line numbers count from 0.

    ``classes`` has an entry for every line that others repeat or that repeats
    others: its ``line_no``, the place of the line that stays as ``keeper``, and
    as ``links`` the number of lines equal to it or one edit away from it.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    places = docs.select("doc_id", F.posexplode(_lines("text")).alias("line_no", "line"))
    places = places.select("doc_id", "line_no", F.when(F.col("line") != "", F.xxhash64("line")).alias("hash"))
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    distinct = stage(places.filter("hash IS NOT NULL").groupBy("hash").agg(first, F.count("*").alias("copies")), "distinct-lines")
    near = _link_lines(docs, word_lines, min_chars)
    labels = connected_components(distinct.select("hash"), near, "hash", "link")
    labelled = stage(distinct.join(labels, "hash"), "line-classes")
    keepers = labelled.groupBy("component").agg(F.min("first").alias("keeper"))
    links = (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links")
    counted = labelled.join(_link_counts(distinct, near), "hash", "left").select("hash", "component", links)
    by_hash = counted.filter("links > 0").join(keepers, "component").select("hash", "keeper", "links")
    entry = F.when(F.col("keeper").isNotNull(), F.struct("line_no", "keeper", "links"))

    def dropped(x):
        return ~(x["keeper"]["doc_id"].eqNullSafe(F.col("doc_id")) & (x["keeper"]["line_no"] == x["line_no"]))

    return (
        places.join(by_hash, "hash", "left")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list(entry)).alias("classes"))
        .withColumn("dropped_lines", F.transform(F.filter("classes", dropped), lambda x: x["line_no"]))
        .select("doc_id", "n_lines", F.size("dropped_lines").cast("long").alias("n_dropped"), "dropped_lines", "classes")
    )


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of the whole ``documents`` table."""
    return repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
