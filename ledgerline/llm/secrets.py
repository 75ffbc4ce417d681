"""Find credentials in texts by known forms and by high entropy.

Three forms are searched as patterns: assigned passwords and keys, access key
ids, and long hexadecimal numbers.  On top of those, long runs of letters and
digits are scanned with a sliding window: a window whose characters are spread
almost evenly (high Shannon entropy for its character class) looks random and
is reported.  Runs of letters or digits alone are harmless, and placeholder words
are cut out of a run before the rest of it is scanned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_mixed")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")

WINDOW = 20
#: Per character class: runs to scan, and the least entropy in bits of a window of 20 characters.
CLASSES = {
    "entropy_hex": (re.compile(f"(?<![0-9A-Fa-f])[0-9A-Fa-f]{{{WINDOW},}}"), 3.0),
    "entropy_mixed": (re.compile(f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{WINDOW},}}"), 3.8),
}
#: Harmless runs: words of letters alone, one class of digits alone.
ALLOWED = re.compile(r"[A-Za-z_/-]+|[0-9]+")
#: Harmless parts of a run: placeholders and ordered alphabets.
PLACEHOLDER = re.compile("example|placeholder|abcdefgh|01234567", re.IGNORECASE)

_WEIGHT = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str, bits: float) -> list[tuple[int, int]]:
    """Merged windows of ``text`` with at least ``bits`` of entropy, from counts kept as the window slides."""
    counts: dict[str, int] = {}
    weight, spans = 0.0, []
    for end, new in enumerate(text, 1):
        n = counts[new] = counts.get(new, 0) + 1
        weight += _WEIGHT[n] - _WEIGHT[n - 1]
        if end > WINDOW:
            old = text[end - WINDOW - 1]
            n = counts[old] = counts[old] - 1
            weight += _WEIGHT[n] - _WEIGHT[n + 1]
        if end >= WINDOW and log2(WINDOW) - weight / WINDOW >= bits:
            if spans and spans[-1][1] >= end - WINDOW:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - WINDOW, end))
    return spans


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every finding, sorted; ``kind`` is a place in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for kind, (runs, bits) in CLASSES.items():
        for run in runs.finditer(text):
            if not ALLOWED.fullmatch(run[0]):
                edges = [0, *(x for m in PLACEHOLDER.finditer(run[0]) for x in m.span()), len(run[0])]
                for start, end in zip(edges[::2], edges[1::2], strict=True):
                    at = run.start() + start
                    found += [(at + a, KINDS.index(kind), at + b) for a, b in random_spans(run[0][start:end], bits)]
    return sorted(found)


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the known forms, a digest of their spans, and all spans.

    Spans are ``kind:start:end`` in characters, the end exclusive.  A NULL text
    counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t or "") for t in batch.column(1).to_pylist()]
            counts = [pa.array([sum(f[1] == kind for f in one) for one in found], pa.int64()) for kind in range(3)]
            base = [sha256(_listed([f for f in one if f[1] < 3]).encode()).hexdigest() for one in found]
            columns = [batch.column(0), *counts, pa.array(base, pa.string()), pa.array(map(_listed, found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return texts.mapInArrow(run, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of the whole ``documents`` table."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
