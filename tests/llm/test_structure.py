"""Token counts, periodic runs and conversation repair against plain-Python versions.  All texts and chat turns are made up."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledger_ingest.llm import conversations, periodic_runs, token_counts
from ledger_ingest.llm.queries import tokenizer_path
from ledger_ingest.llm.transducer import CHUNK_BYTES, Transducer, transducer

ODD_TEXTS = [
    None, "", " ", "a\t\n b", "it's  O'Neil's 3.5x\n\n  zz  \n", "'re 'rx 'll'l 'lla ''s x''s '", "x <|endoftext|>  y<|endoftext|>", "<|endoftext|>",
    "  \n\n\n  Hello　　w   x\xa0\xa0y  \xa0z", "  x   y", "你好，世界。再见 再见  你", "\U0001f937\U0001f3fd‍♂️ ok",
    "-" * 2100, "a" * 5000, "\n" * 3000, " " * 3000 + "x", "'" * 1000 + "s",
]


def random_texts(count):
    draw = random.Random(1)
    letters = "abesrtlvmd'' \n\t  .,!1234éñżЖ你\xa0　́\U0001f937"
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(3 * CHUNK_BYTES))) for _ in range(count)]


def test_transducer_counts_and_encodes_as_the_library():
    tokenizer, texts = Tokenizer.from_file(tokenizer_path()), [text or "" for text in ODD_TEXTS] + random_texts(800)
    compiled, batch = transducer(tokenizer_path()), pa.array([text.encode() for text in texts], pa.binary())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert compiled.counts(batch).tolist() == [len(ids) for ids in expected]
    assert [ids.tolist() for ids in compiled.encode(batch)] == expected
    assert compiled.counts(batch.slice(3, 4)).tolist() == [len(ids) for ids in expected[3:7]]
    compiled._forget()
    assert compiled.counts(batch.slice(30)).tolist() == [len(ids) for ids in expected[30:]]


def test_transducer_refuses_other_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Transducer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_keep_every_row(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [(i if i else None, text, "clash") for i, text in enumerate(ODD_TEXTS)] + [(3, "a\t\n b", "clash")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    found = token_counts.token_counts(docs, tokenizer_path())
    assert found.dtypes == [("doc_id", "int"), ("n_bytes", "bigint"), ("n_tokens", "bigint")]
    expected = [(i, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for i, text, _ in rows]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert token_counts.token_counts(docs.limit(0), tokenizer_path()).collect() == []


def runs_by_comparison(words, shortest, periods):
    """Every stretch in which words one period apart are equal, under its smallest period."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, periods * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(1, 120))]
    start, period = draw.randrange(len(words)), 1 + draw.randrange(9)
    for i in range(start + period, min(len(words), start + draw.randrange(90))):
        words[i] = words[i - period]
    return words


def test_runs_equal_a_comparison_of_all_periods():
    draw = random.Random(2)
    for _ in range(400):
        words = looping_words(draw)
        for shortest, periods in ((24, 3), (6, 3), (4, 2), (10, 4)):
            assert periodic_runs.find_runs(np.array(words), shortest, periods) == runs_by_comparison(words, shortest, periods)


def test_long_runs_take_time_in_proportion():
    assert periodic_runs.find_runs(np.arange(100_000) % 7) == [(0, 100_000, 7)]


def test_texts_are_cut_to_one_period(spark):
    draw = random.Random(4)
    texts = [" \t".join(f"w{word}" for word in looping_words(draw)) for _ in range(150)] + [None, "", "\n ", "la " * 23, "la " * 24, "a b " * 12, "ü " * 30]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)] + [(0, texts[0], "clash")], "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = runs_by_comparison(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.text == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


def every_repair(turns):
    """Cost and edits of all repairs with at most three added turns."""
    due, found = conversations._DUE, []

    def extend(place, written, cost, edits):
        if place == len(turns) and written in conversations._COMPLETE:
            found.append((cost, edits))
        if edits.count("I") < 3:
            extend(place, conversations._WRITTEN[due[written]], cost + 2, edits + "I")
        if place < len(turns):
            extend(place + 1, written, cost + 3, edits + "D")
            turn = turns[place]
            if turn != "x":
                cut = turn.isupper()
                extend(place + 1, conversations._WRITTEN[due[written]], cost + 2 + cut, edits + "R")
                if turn.lower() == due[written] or turn.lower() == "s" and written == conversations.NOTHING:
                    extend(place + 1, conversations._WRITTEN[turn.lower()], cost + cut, edits + "K")

    extend(0, conversations.NOTHING, 0, "")
    return found


def test_cheapest_edits_equal_a_search_of_all_repairs():
    draw = random.Random(3)
    for _ in range(150):
        turns = "".join(draw.choice("suaouauaxSUAO") for _ in range(draw.randrange(5)))
        assert conversations.cheapest_edits(turns) == min(every_repair(turns))


TURNS = "conv_id long, turn long, role string, text string, edits string"


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, None, "user", "Why?"), (2, 3, "user", "Why?"), (2, 6, "assistant", "Because "),
        (3, 1, "tool", None), (3, 2, None, " \n"),
        (None, 5, "tool", "What is it? "), (None, 6, "assistant", "A test.\n"),
    ]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], TURNS)
    report, repaired = conversations.repair_conversations(docs)
    assert {row.conv_id: tuple(row)[1:] for row in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 2, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 1, 2, "RK"),
    }
    lines = {}
    for row in sorted(repaired.collect(), key=lambda row: (row.part, row.block, row.place)):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert lines[2] == ["user:Why?", "assistant:Because "] and lines[None] == ["user:What is it? ", "assistant:A test.\n"]
    digests = {row.conv_id: row.sha256 for row in conversations.transcript_digests(repaired).collect()}
    assert digests == {key: hashlib.sha256("\n".join(one).encode()).hexdigest() for key, one in lines.items()}
    for table in conversations.repair_conversations(docs.limit(0)):
        assert table.collect() == []


def test_a_conversation_cut_into_blocks_is_repaired_as_a_whole(spark):
    """One conversation holds most of the turns and lies in several partitions."""
    draw = random.Random(5)
    rows = [(conv, i, draw.choice(["user", "assistant", "system", "x"]), draw.choice(["Yes.", f"No {i}.", "cut", ""])) for conv in (1, 7, 9) for i in range(400 if conv == 7 else 9)]
    report, _ = conversations.repair_conversations(spark.createDataFrame([(*row, "") for row in rows], TURNS), block_turns=5)
    for row in report.collect():
        seen, code, letters = set(), "", []
        for _, _, role, text in (r for r in rows if r[0] == row.conv_id):
            letter = "o" if role == "x" else role[0]
            code += "x" if not text or (role, text) in seen else letter if text.endswith(".") else letter.upper()
            letters.append(role[0])
            seen.add((role, text))
        assert (row.cost, row.audit) == conversations.cheapest_edits(code)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:], strict=False))
        assert row.gaps == 0
