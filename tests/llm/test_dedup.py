"""Exact, near-duplicate, line and passage deduplication against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, line_dedup, passage_dedup, simhash, suffix_sort

SCHEMA = "doc_id long, text string, row_key string"  # row_key clashes with a name the operators use


def rows(spark, texts, first_id=1):
    return spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts, first_id)], SCHEMA)


ODD = [None, "", " \t\n", "a b", "ab", "a  b", "é" * 5, "word " * 5000, "a b"]


def test_exact_groups_keep_the_longest_then_the_first(spark):
    got = {r.doc_id: r for r in exact_dedup.dedup_against_index(rows(spark, ODD), exact_dedup.new_index(spark)).collect()}
    assert [got[n].keep_id for n in range(1, 10)] == [3, 3, 3, 6, 6, 6, 7, 8, 6]
    assert [n for n in got if got[n].kept] == [n for n in got if got[n].keep_id == n]
    assert got[4].group_size == 4 and got[4].text_sha256 == sha256(b"ab").hexdigest()


def test_exact_index_remembers_earlier_batches(spark):
    index = exact_dedup.new_index(spark)
    first, later = rows(spark, ["one", "two"]), rows(spark, ["t w o", "three", "three"], 10)
    assert exact_dedup.drop_exact_duplicates(first, index).count() == 2
    for _ in range(2):  # running a batch again changes nothing
        got = exact_dedup.dedup_against_index(later, index).collect()
        assert sorted((r.doc_id, r.keep_id, r.kept) for r in got) == [(10, 2, False), (11, 11, True), (12, 11, False)]


def test_exact_copies_without_an_id_in_later_batches(spark):
    index = exact_dedup.new_index(spark)
    docs = spark.createDataFrame([(None, "a", "x"), (None, "b", "x"), (None, "b", "x")], SCHEMA)
    kept = lambda df, batch=None: exact_dedup.dedup_against_index(df, index, batch=batch).filter("kept").count()
    assert [kept(docs), kept(docs), kept(docs.limit(1)), kept(docs, "next day")] == [2, 2, 0, 0]


def test_exact_groups_match_a_plain_version(spark):
    rng = random.Random(7)
    docs = [(n, "".join(rng.choices("ab \t\né", k=rng.randint(0, 5))), "x") for n in rng.sample(range(300), 300)]
    groups = {}
    for n, text, _ in docs:
        groups.setdefault("".join(text.split()), []).append((-len(text), n))
    got = exact_dedup.dedup_against_index(spark.createDataFrame(docs, SCHEMA), exact_dedup.new_index(spark)).collect()
    texts = {n: "".join(text.split()) for n, text, _ in docs}
    assert len(got) == 300
    for r in got:
        group = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.doc_id)


def test_exact_keeps_one_of_fully_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x")] * 3 + [(5, "b", "x")] * 2, SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(docs, exact_dedup.new_index(spark))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["a", "b"]


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    for text in ["", "one", "One two", "a b c d a b c É é", "x " * 40]:
        assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_every_close_pair_meets_at_an_anchor():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            b ^= 1 << bit
        prints = np.array([a, b], np.uint64).view(np.int64)
        owner, anchors = simhash.anchors_near(prints, 2)
        assert set(anchors[owner == 0]) & set(anchors[owner == 1])


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(120)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(120)] = "changed"
    prints = [plain_fingerprint(t or "") for t in texts]
    label = list(range(1, len(texts) + 1))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows(spark, texts)).collect()}
    assert [got[n] for n in range(1, len(texts) + 1)] == label
    assert len(set(label)) < len(texts) - 10
    assert simhash.drop_near_duplicates(rows(spark, texts)).count() == len(set(label))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_check_matches_the_full_table():
    rng = random.Random(3)
    for _ in range(4000):
        a = "".join(rng.choices("abc", k=rng.randint(4, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b) + 1)
            b[at : at + 1] = rng.choice(["", "a", "bc"])
        b, most = "".join(b), rng.randint(1, 3)
        assert line_dedup.within_edits(a, b, most) == line_dedup.within_edits(list(a), list(b), most) == (edits(a, b) <= most)


def test_line_classes_match_all_pairs(spark):
    """Lines of few letters and words, so that many are near each other, some around several places."""
    rng = random.Random(11)
    lines = ["".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(60)]
    lines += [" ".join(rng.choices(["no", "yes"], k=rng.randint(8, 11))) for _ in range(150)]
    units = [line.split() if len(line.split()) >= 8 else line for line in lines]
    near = [[type(a) is type(b) and edits(a, b) <= 1 for b in units] for a in units]
    first = list(range(len(lines)))
    for _ in lines:
        first = [min(first[m] for m in range(len(lines)) if near[n][m]) for n in range(len(lines))]
    got = line_dedup.repeated_lines(rows(spark, lines, 0), word_lines=8, min_chars=1).collect()
    found = {r.doc_id: (c.keeper.doc_id, c.links) for r in got for c in r.classes}
    assert found == {n: (first[n], sum(near[n]) - 1) for n in range(len(lines)) if sum(near[n]) > 1}
    assert {r.doc_id for r in got if r.n_dropped} == {n for n in range(len(lines)) if first[n] != n}


def test_a_long_line_with_one_word_changed(spark):
    words = [f"word{n}" for n in range(30)]
    texts = [" ".join(words), " ".join([*words[:9], "another", *words[10:]]), "  ".join([" ".join(words[:9]), " ".join(words[9:])]), " ".join(words[:15])]
    got = {r.doc_id: r.n_dropped for r in line_dedup.repeated_lines(rows(spark, texts)).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0}


def test_repeated_lines(spark):
    long = "This is a line of more than twenty characters"
    texts = [f"{long}.\nshort\n\n", f"  {long}!\nshort\nshorts\n", None, f"{long}.\nits own line"]
    got = {r.doc_id: (r.n_lines, r.dropped_lines) for r in line_dedup.repeated_lines(rows(spark, texts)).collect()}
    assert got == {1: (4, []), 2: (4, [0, 1]), 3: (1, []), 4: (2, [0])}


def test_repeated_lines_name_their_keeper_and_links(spark):
    long = "This is a line of more than twenty characters"
    texts = [f"own\n{long}.", f"{long}!\nshort", f"{long}.\nshort", f"{long}!?"]
    got = {r.doc_id: [(c.line_no, *c.keeper, c.links) for c in r.classes] for r in line_dedup.repeated_lines(rows(spark, texts)).collect()}
    assert got == {1: [(1, 1, 1, 2)], 2: [(0, 1, 1, 3), (1, 2, 1, 1)], 3: [(0, 1, 1, 2), (1, 2, 1, 1)], 4: [(0, 1, 1, 1)]}


@pytest.mark.parametrize("in_memory", [3, 1 << 20])
def test_suffixes_are_sorted(monkeypatch, in_memory):
    monkeypatch.setattr(suffix_sort, "IN_MEMORY", in_memory)
    rng = np.random.default_rng(4)
    for _ in range(200):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 40)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_sort.sort_suffixes(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_large_grams_are_not_sorted_in_one_task(spark, monkeypatch):
    rng, width = random.Random(6), 60
    passage = "".join(rng.choices("abcdefgh", k=100))
    around = lambda: "".join(rng.choices("abcdefgh", k=80))
    texts = [around() + passage + around() for _ in range(40)] + [passage[:70] * 2]
    sort, sizes = passage_dedup._sorted_repeats, []

    def measured(pieces, *rest):
        sizes.extend(r["size"] for r in pieces.groupBy("gram").agg(F.sum(F.length("bytes")).alias("size")).collect())
        return sort(pieces, *rest)

    monkeypatch.setattr(passage_dedup, "_sorted_repeats", measured)
    monkeypatch.setattr(passage_dedup, "SORTED_BYTES", 1000)
    check_passages(spark, texts, width)
    assert max(sizes, default=0) <= 1000


def test_repeated_passages_match_all_windows(spark):
    rng, width = random.Random(5), 60
    passage = ["".join(rng.choices("abcdé ", k=150)) for _ in range(3)]
    texts = [*ODD, "x" * 200]
    for _ in range(30):
        texts.append("".join(rng.choices("abcd ", k=rng.randint(0, 90))) + rng.choice(passage)[rng.randint(0, 60) :])
    check_passages(spark, texts, width)


def check_passages(spark, texts, width):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    got = {r.doc_id: r for r in passage_dedup.repeated_passages(rows(spark, texts), width=width).collect()}
    for n, d in enumerate(data, 1):
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        assert got[n].kept == bytes(c for c, g in zip(d, gone, strict=True) if not g)
        assert (got[n].n_bytes, got[n].n_removed) == (len(d), sum(gone))
        assert got[n].n_spans == sum(g > b for g, b in zip(gone, b"\0" + gone, strict=False))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.drop_exact_duplicates(none, exact_dedup.new_index(spark)).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert passage_dedup.repeated_passages(none).count() == 0
