"""Exact, near-duplicate and passage deduplication against plain-Python versions.  All texts are made up."""

import random
from collections import defaultdict

import pytest

from ledger_ingest.llm.components import connected_components
from ledger_ingest.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ledger_ingest.llm.near_dedup import near_duplicates
from ledger_ingest.llm.repeats import repeated_passages

SCHEMA = "doc_id long, text string, name string, bucket int, place int"


def table(spark, texts):
    """Documents with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, text, None, 0, 1) for i, text in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact copies, edited copies, shared passages, and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[draw.choice(words) for _ in range(draw.choice((30, 80, 300)))] for _ in range(12)]
    rows = [" ".join(text) for text in base]
    for text in base[:6]:
        for edits in (0, 1, 2, 4, 8, 16):
            copy = list(text)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    rows.append(" ".join(base[0][5:25] + base[1][:14] + base[7][3:15]))
    rows += [None, "", " \n\t", "one", "ONE", "two words", "Two  words", "é " * 40, "\x1c\x1d a"]
    draw.shuffle(rows)
    return list(enumerate(rows, start=10))


def test_exact_duplicates_equal_brute_force_across_block_borders(spark, texts):
    docs = [*texts, (900, "ab" * 10), (901, "ab" * 10), (902, "ab" * 9 + "ac"), (903, "ab" * 8), (904, "ab" * 8 + "ab\x00")]
    groups = defaultdict(list)
    for i, text in docs:
        groups[text or ""].append(i)
    expected = {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in docs}
    rows = exact_duplicates(table(spark, docs), block_chars=4).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected
    assert len(rows) == len(docs)
    kept = drop_exact_duplicates(table(spark, docs), block_chars=4)
    assert {r.doc_id for r in kept.collect()} == {i for i, row in expected.items() if row[2]}
    assert kept.columns == table(spark, []).columns


def test_rows_that_repeat_an_id_are_kept_apart_by_their_text(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "b"), (None, "c")])
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert rows == {(1, 1, 1, True), (1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (None, None, 1, True)}


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(spark, texts, n, percent):
    sets = {i: shingles(text, n) for i, text in texts}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = near_duplicates(table(spark, texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61), (62, 61)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 1 for i in range(2, 41)} | {61: 60, 62: 60}


def test_repeated_passages_equal_brute_force(spark, texts):
    first, split = {}, {i: (text or "").encode().split() for i, text in texts}
    for i, words in split.items():
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j : j + 13]), i)
    expected = {}
    for i, words in split.items():
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < i for k in range(j, j + 13)}
        if gone:
            expected[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    rows = repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected
    assert all(sum(s.stop - s.start for s in r.spans) == r.n_removed for r in rows)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    for found in (exact_duplicates(docs), near_duplicates(docs), repeated_passages(docs)):
        assert found.collect() == []
