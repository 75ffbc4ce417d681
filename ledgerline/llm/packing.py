"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized whole; only those longer than a sequence are cut.  The
pieces are dealt at random into packing groups of bounded size, each packed in
one task.  Each piece, as they come, goes to the fullest bin that has room.  A local search
over the bins that are not full then moves a piece to another bin or swaps one
piece for one, one for two or two for one whenever that raises the sum of
squared fills.  Full bins get fuller and the emptiest ones run empty, which
saves sequences.

A group packs to within about one sequence of its lower bound, so groups of
thousands of pieces cost almost nothing against packing all pieces at once.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.staging import free_name, stage

END_OF_DOCUMENT = b"\0\0\0\0"
#: Words remembered by a tokenizing process, about 100 MB; later new words are encoded each time.
CACHED_WORDS = 500_000

#: A word of unaccented or Latin-1 letters, perhaps with closing signs, which never share a token with a letter.
PLAIN_WORD = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE spells each byte as a letter: itself if printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    The tokenizer drops white space and ignores letter case, so a text's
    tokens are those of its words, and each word is encoded once.  A word of
    plain letters is one unit to the tokenizer and goes straight to its BPE
    model, which is several times faster than the whole text pipeline.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        plain = PLAIN_WORD.fullmatch(text := word.decode())
        if plain and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain:
            spelled = text.lower().encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        raw = text.encode()
        if b"<|" not in raw:  # special tokens keep their letter case
            raw = raw.lower()
        return b"".join(map(self.__getitem__, raw.split()))


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document and an end mark 0, cut into pieces of at most ``length``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian
    unsigned 32-bit numbers.  A NULL or empty text is the end mark alone.
    ``tokenizer`` is the path of a word-level BPE file on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    ids = word_ids.encode(text or "") + END_OF_DOCUMENT
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[start : start + 4 * length]
                        rows.append((doc, piece, start // 4, len(part) // 4, part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
                )

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of row numbers: each piece, as they come, goes where it leaves the least room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # (room left, bin), sorted
    for row, need in enumerate(lengths.tolist()):
        at = bisect_left(rooms, (need, -1))
        if at == len(rooms):
            room, to = size, len(bins)
            bins.append([])
        else:
            room, to = rooms.pop(at)
        bins[to].append(row)
        if room > need:
            insort(rooms, (room - need, to))
    return bins


class Choices:
    """What can be taken out of a bin: one or two pieces, in order of their length."""

    def __init__(self, rows: list[int], lengths: list[int]) -> None:
        self.one = sorted((lengths[i], i) for i in rows)
        self.two = sorted((x + y, a, b) for n, (x, a) in enumerate(self.one) for y, b in self.one[:n])
        self.one_sizes, self.two_sizes = [x[0] for x in self.one], [x[0] for x in self.two]


def _better_exchange(small: Choices, big: Choices, room: int) -> tuple[int, tuple, tuple]:
    """How much ``big`` can gain within ``room``, and the pieces to take out of ``small`` and of ``big`` for it.

    Tries a move, one for one, and two for one in either direction.
    """
    best, found = 0, ((), ())
    into = ((small.one_sizes, small.one), (small.two_sizes, small.two))
    for sizes, new, old in ((*into[0], [(0,), *big.one]), (*into[0], big.two), (*into[1], [(0,), *big.one])):
        for out in old:
            at = bisect_right(sizes, out[0] + room) - 1
            if at >= 0 and sizes[at] - out[0] > best:
                best, found = sizes[at] - out[0], (new[at][1:], out[1:])
        if best == room:
            break
    return best, *found


def local_search(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Empty the least filled bins into the other underfull ones, the fullest first, until no exchange helps.

    Every exchange moves fill from a bin to a fuller one, so the sum of
    squared fills rises each time and the search ends.  It also ends when
    there are no more bins than all pieces need at least.
    """
    fill = [int(lengths[b].sum()) for b in bins]
    used, least = len(bins), -(-sum(fill) // size)
    sizes = lengths.tolist()
    choices = [Choices(b, sizes) for b in bins]
    improved = True
    while improved and used > least:
        improved = False
        waiting = sorted((i for i in range(len(bins)) if 0 < fill[i] < size), key=fill.__getitem__)
        for small in waiting:
            again = used > least
            while again and bins[small]:
                again = False
                for big in reversed(waiting):
                    room = size - fill[big]
                    if big == small or not room or fill[big] < fill[small] or not bins[big]:
                        continue
                    gain, new, old = _better_exchange(choices[small], choices[big], room)
                    if gain:
                        bins[small] = [i for i in bins[small] if i not in new] + list(old)
                        bins[big] = [i for i in bins[big] if i not in old] + list(new)
                        fill[small] -= gain
                        fill[big] += gain
                        choices[small], choices[big] = Choices(bins[small], sizes), Choices(bins[big], sizes)
                        again = improved = True
                    if not bins[small]:
                        used -= 1
                        break
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, size: int = 2048, group_pieces: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` from 1 to ``size``.

    All other columns pass through; a column that already has one of the two
    names keeps it, and the new one gets an underscore.  Sequences hold at most
    ``size`` tokens with no gap between pieces.  ``group_pieces`` is how many pieces one task
    packs together.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    group_col, *added = (free_name(pieces, c) for c in ("packing_group", "sequence_id", "offset"))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = local_search(best_fit(lengths, size), lengths, size)
        rows = np.concatenate([np.array(b) for b in bins])
        ends = np.concatenate([np.cumsum(lengths[b]) for b in bins])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        packed = table.take(pa.array(rows))
        places = (packed[group_col].to_numpy() * (1 << 32) + number, ends - lengths[rows])
        packed = packed.drop_columns([group_col])
        for name, place in zip(added, places, strict=True):
            packed = packed.append_column(name, pa.array(place))
        return packed

    # By row number: ids may be NULL or repeated.
    dealt = pieces.withColumn(group_col, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy(group_col).applyInArrow(pack, f"{schema}, {added[0]} long, {added[1]} long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of its ids."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(x.as_py()) for x in batch["ids"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sums], [*batch.schema.names[:4], "ids_crc32"])

    pieces = token_pieces(docs, tokenizer or default_tokenizer(), size)
    placed = pieces.mapInArrow(checksums, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return pack_pieces(stage(placed, "token-pieces"), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
