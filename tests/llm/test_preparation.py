"""Quality, mixing, packing, token files, page text, scores and fixity on small tables.  All texts are made up."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledger_ingest.llm import compact, encoder, fixity, mixing, ngram_model, packing, page_text, quality, token_files
from ledger_ingest.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, slot int, path string"
ODD = [None, "", " ", "a\t\n b", "it's  O'Neil's 3.5x\n\n  zz  \n", "<|endoftext|> x", "é́ ñ ＡＢＣ ١٢٣ abc١", ". ,,, a.b c!? "]


def table(spark, texts, source="s"):
    return spark.createDataFrame([(i, text, "en", source, 1, None) for i, text in enumerate(texts)], SCHEMA)


def reference_ids(texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, end] for text in texts]


@pytest.fixture(scope="module")
def texts():
    return [*ODD, *(f"Sentence {i} is here. " * (i % 90) for i in range(150)), "long " * 30000]


def test_encoder_equals_the_tokenizer(texts):
    found = encoder.Encoder(tokenizer_path()).encode(pa.array([(text or "").encode() for text in texts], pa.binary()))
    assert [ids.tolist() for ids in found] == [ids[:-1] for ids in reference_ids(texts, 0)]


def test_packing_places_every_token_once_with_little_padding(spark, texts):
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(table(spark, texts).coalesce(1), tokenizer_path()).collect():
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, ids in enumerate(reference_ids(texts, 0)):
        pieces = sorted(documents[i], key=lambda r: r.start)
        assert [x for r in pieces for x in np.frombuffer(r.token_ids, "<u4").tolist()] == ids
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
    sizes = []
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        sizes.append(sum(r.length for r in pieces))
    assert max(sizes) <= 1024
    assert sum(sizes) > 0.97 * 1024 * (len(sizes) - 1)


def test_best_cuts_equal_an_exhaustive_search():
    draw = np.random.default_rng(3)
    for _ in range(50):
        places = np.concatenate(([0], np.cumsum(draw.integers(1, 9, 12))))
        prices = draw.integers(0, 5, len(places))
        cost = {0: 0}
        for j in range(1, len(places)):
            cost[j] = min(cost[i] + 10 - places[j] + places[i] for i in range(j) if places[j] - places[i] <= 10) + prices[j]
        cuts = packing.best_cuts(places, prices, 10)
        assert sum(10 - places[j] + places[i] + prices[j] for i, j in zip(cuts, cuts[1:], strict=False)) == cost[len(places) - 1]


def test_token_files_round_trip_in_id_order(spark, texts, tmp_path):
    docs = table(spark, texts).orderBy("text")
    manifest = token_files.write_token_files(docs, tokenizer_path(), 2, f"file:{tmp_path}/tokens")
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.doc_id)
    expected = reference_ids(texts, 2)
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == [0, *np.cumsum([len(ids) for ids in expected])[:-1].tolist()]
    with pytest.raises(ValueError, match="mounts"):
        token_files.write_token_files(docs, tokenizer_path(), 2, "hdfs://store/tokens")


def test_quality_rejects_junk_and_keeps_clean_text(spark):
    clean = [" ".join(f"word{(i * j) % 997}" for j in range(1, 80)) for i in range(1, 60)]
    junk = [" ".join(f"word{j}###" for j in range(80)), "same line of text here\n" * 30, "few words", None, " ".join(f"WORD{j}" * 2 for j in range(80))]
    rows = {r.doc_id: r for r in quality.judge_quality(table(spark, clean + junk)).collect()}
    assert all(rows[i].kept for i in range(len(clean)))
    assert not any(rows[len(clean) + i].kept for i in range(len(junk)))
    repeated = rows[len(clean) + 1]
    assert (repeated.n_words, repeated.n_dup_lines, repeated.n_repeat_words) == (150, 29, 150)


def test_quality_measures_small_sources_by_their_own_kind_at_every_size(spark):
    prose = [(i, " ".join(f"word{(i * j) % 997}" for j in range(1, 80)), "en", "prose") for i in range(1, 400)]
    code = [(1000 + i, " ".join(f"$x{(i * j) % 997} | y" for j in range(1, 60)), "en", "code") for i in range(1, 60)]
    rows = quality.judge_quality(spark.createDataFrame(prose + code, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.kept for r in rows)
    found = []
    for peers in (199, 200):
        shares = [("en", "a", 0.3)] * peers + [("en", "b", 0.0)] * 2000
        measures = spark.createDataFrame(shares, "lang string, source string, symbols double").selectExpr("*", *(f"symbols {n}" for n in quality.SHARES if n != "symbols"))
        found.append(quality.thresholds(measures).where("source = 'a'").first().max_symbols)
    assert found[0] == pytest.approx(found[1], abs=0.001)


def test_quality_thresholds_are_exact_quartiles_however_rows_are_spread(spark):
    shares = [(lang, source, (i * i % 97) / 100) for lang, source, n in (("en", "a", 400), ("en", None, 90), (None, "a", 7)) for i in range(n)]
    measures = spark.createDataFrame(shares, "lang string, source string, symbols double").selectExpr("*", *(f"symbols {n}" for n in quality.SHARES if n != "symbols"))
    found = [sorted(map(repr, quality.thresholds(measures.repartition(n)).collect())) for n in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 3

    def quartiles(chosen):
        values = sorted(value for *group, value in shares if chosen(group))
        return [values[-(-rank * len(values) // 4) - 1] for rank in (1, 3)]

    own = 400 / (400 + quality.LANGUAGE_PEERS)
    (low, high), (all_low, all_high) = quartiles(lambda g: g == ["en", "a"]), quartiles(lambda g: g[0] == "en")
    spread = own * (high - low) + (1 - own) * (all_high - all_low) + own * (1 - own) * abs(high - all_high)
    limit = quality.thresholds(measures).where("lang = 'en' and source = 'a'").first().max_symbols
    assert abs(limit - (own * high + (1 - own) * all_high + quality.FENCE * spread)) < 1e-9


@pytest.mark.parametrize("weights", [[52.556, 5.0, 2.5, 1.0, 0.01, 1 / 3], [1.0] * 20, [i**-1.5 for i in range(1, 300)], [1.0, 1.0, 0.0], [7.0]])
def test_schedule_stays_within_one_block_of_every_exact_share(weights):
    blocks = mixing.source_blocks(weights, 1000)
    cycle = sum(len(slots) for _, slots in blocks)
    assert sorted(slot for _, slots in blocks for slot in slots) == list(range(cycle))
    sizes = np.zeros((len(weights), cycle))
    for source, (size, slots) in enumerate(blocks):
        assert size <= 500
        sizes[source, slots] = size
    placed = np.cumsum(np.tile(sizes, 12 if len(weights) < 30 else 2), axis=1)
    shares = np.array(weights) / sum(weights)
    assert np.abs(placed - shares[:, None] * placed.sum(axis=0)).max() < 1000


def test_every_prefix_of_the_mix_follows_the_weights(spark):
    """Rows of many sizes, one source with most of them, repeated rows, and blocks small enough for several cycles."""
    docs = [(i % 2900, "x" * (i * i % 83), "big" if i % 3 else f"s{i % 4}") for i in range(6000)]
    weights = {"big": 5.0, "s0": 2.0, "s1": 1.5, "s2": 1.0, "s3": 0.5}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix_sources(frame, weights, block_bytes=5).collect()
    again = mixing.mix_sources(frame.repartition(5), weights, block_bytes=5).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter(docs)
    left = Counter()
    for _, text, source in docs:
        left[source] += len(text)
    places = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.source, r.mix_place, len(r.text))):
        assert row.mix_place == places[row.source]
        places[row.source] += len(row.text)
    placed = Counter()
    for row in sorted(rows, key=lambda r: (r.mix_slot, r.mix_place)):
        placed[row.source] += len(row.text)
        if any(placed[source] == left[source] for source in left):
            break
        whole = sum(placed.values())
        # Rows are not cut, so each source may be ahead by a row besides its block.
        assert all(abs(placed[source] - weight / 10 * whole) < 5 + 2 * 83 for source, weight in weights.items())
    assert max(r.mix_slot for r in rows) > 2 * mixing.CYCLE_BLOCKS


def test_mixing_takes_any_number_of_sources(spark):
    docs = spark.range(100_001).selectExpr("id doc_id", "'x' text", "cast(id as string) source")
    assert mixing.mix_sources(docs).select("mix_slot").distinct().count() == 100_001


def test_mixing_keeps_every_row_once_and_orders_blocks(spark):
    docs = table(spark, ["x" * 100] * 60, "a").union(table(spark, ["y" * 100] * 30, None))
    rows = mixing.mix_sources(docs, weights={"a": 2.0, "": 1.0}, block_bytes=500).collect()
    assert Counter(r.source for r in rows) == {"a": 60, None: 30}
    assert len({(r.source, r.mix_place) for r in rows}) == 90
    first = sorted(rows, key=lambda r: (r.mix_slot, r.mix_place))[:45]
    assert abs(sum(r.source == "a" for r in first) - 30) <= 5


def test_page_text_keeps_the_article_and_drops_shared_lines(spark):
    menu = "<div><p>Home</p><p>All about ducks</p></div>"
    pages = [
        (1, "http://a.example/x/1", "<nav>menu</nav><article><h1>T &amp; U</h1><p>One  <b>two</b><br>three<div class='comments'><p>Nice!</p></div></article><footer>f</footer>"),
        (2, "http://b.example/x/1", f"<script>var p='<p>no</p>'</script>{menu}<p>First page.</p>"),
        (3, "http://b.example/x/2", f"{menu}<p>Second page.</p><form><p>Mail</p></form>"),
        (4, None, None),
        (5, "not a url", "<p class=notice>gone<p>plain &lt;b&gt; text"),
    ]
    found = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "T & U\n\nOne two three", 2: "First page.", 3: "Second page.", 4: "", 5: "plain <b> text"
    }


def test_shared_lines_are_a_longest_common_subsequence(monkeypatch):
    draw = np.random.default_rng(4)
    for limit in (page_text._MATRIX_BITS, 6):
        monkeypatch.setattr(page_text, "_MATRIX_BITS", limit)
        for _ in range(300):
            lines, other = (draw.choice(list("abcdef"), draw.integers(0, 14)).tolist() for _ in range(2))
            best = np.zeros((len(lines) + 1, len(other) + 1), int)
            for i, line in enumerate(lines):
                for j, their in enumerate(other):
                    best[i + 1, j + 1] = best[i, j] + 1 if line == their else max(best[i, j + 1], best[i + 1, j])
            shared = [lines[i] for i in sorted(page_text.shared_lines(lines, other))]
            rest = iter(other)
            assert len(shared) == best[-1, -1] and all(line in rest for line in shared)


def test_article_text_is_not_taken_for_furniture():
    own = '<h2 class="section-header">A</h2><p class="market-share">B</p><p title="the hidden cost">C</p><p data-x="display:none">D</p>'
    gone = "<div class='share big'>x</div><p hidden>x</p><p style='color:red; display: none'>x</p><div id=comments>x</div>"
    assert page_text.page_lines(f"<article>{own}{gone}</article><div class='site-menu'>x</div>") == (["A", "B", "C", "D"], [True] * 4)


def test_page_text_keeps_the_text_of_copies(spark):
    menu = "<p>Home</p><p>All about ducks</p>"
    pages = [(i, f"http://b.example/x?session={i}", f"{menu}<p>One text.</p>") for i in range(3)]
    pages += [(3, "http://b.example/y", f"{menu}<p>Other text.</p>"), (4, "http://c.example/y", "<p>Alone</p>"), (5, "http://c.example/y", "<p>Alone</p>")]
    found = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {0: "One text.", 1: "One text.", 2: "One text.", 3: "Other text.", 4: "Alone", 5: "Alone"}


def test_page_text_compares_pages_with_an_article_too(spark):
    """Made-up pages: the menu is in no telling element, and each page opens before its article."""
    menu, quote = "<div><p>Home</p><p>All about ducks</p></div>", "<p>Ducks swim.</p>"
    pages = [(i, f"http://b.example/x/{i}", f"{menu}<p>Lead {i}.</p><article><p>Text {i}.</p>{quote}</article>") for i in range(3)]
    pages += [(3, "http://b.example/x/3", f"{menu}<p>Text 3.</p>{quote}"), (4, "http://c.example/", f"{menu}<article><p>Alone.</p></article>")]
    found = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    expected = {i: f"Lead {i}.\n\nText {i}.\n\nDucks swim." for i in range(3)} | {3: "Text 3.\n\nDucks swim.", 4: "Alone."}
    assert {r.page_id: r.text for r in found.collect()} == expected


def test_pair_counts_of_any_size_are_kept(tmp_path):
    pairs, counts = np.array([1, 2, 3, 4, 5]), np.array([1, 3, 128, 40_000_000, 9_000_000_000])
    part = ngram_model._write_successors(str(tmp_path / "p"), pairs, counts, 8)
    level = ngram_model._Successors(part["path"], part["first"], part["pointer_width"], 8, part["largest"])
    found, _ = level.find(np.zeros(5, np.int64), pairs)
    assert found[:3].tolist() == [1, 3, 128]
    assert found.tolist() == pytest.approx(counts.tolist(), rel=0.08)


def test_language_model_equals_its_formula_and_beats_single_words(spark, tmp_path):
    train = ["the cat sat on the mat", "the cat ran", "A dog sat on the log", None, "the cat sat on the log"] * 5
    test = ["the cat sat on the mat", "unseen words", "", None]
    rows = {r.doc_id: r for r in ngram_model.score(table(spark, test), ngram_model.train(table(spark, train), str(tmp_path))).collect()}
    counts = Counter(word for text in train for word in [*(text or "").lower().split(), None])
    total = sum(counts.values())
    for i, text in enumerate(test):
        tokens = [*(text or "").split(), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert rows[i].base_score == pytest.approx(base)
    assert rows[0].score > rows[0].base_score


def test_known_words_never_have_no_probability(spark, tmp_path):
    """All pairs occur four times, so nothing tells how often new pairs come up."""
    train = [f"w{i} v{i}" for i in range(30)] * 4 + ["u"]
    rows = ngram_model.score(table(spark, ["w1 u", "w1 v2", "u u", "new w1"]), ngram_model.train(table(spark, train), str(tmp_path))).collect()
    assert all(math.isfinite(row.score) for row in rows)


def test_compact_sequences_return_what_was_written(tmp_path):
    draw = np.random.default_rng(1)
    for size, top in ((1, 1), (1000, 50), (5000, 10**9)):
        values = np.sort(draw.integers(0, top, size))
        width = compact.write_monotone(str(tmp_path / "m"), values)
        at = draw.permutation(size)
        assert (compact.Monotone(str(tmp_path / "m"), width)[at] == values[at]).all()
        compact.write_packed(str(tmp_path / "p"), values, 30)
        assert (compact.Packed(str(tmp_path / "p"), 30)[at] == values[at].astype(np.uint64)).all()


def test_fixity_audit_locates_changed_and_lost_records(spark):
    """The second replica is damaged on purpose."""
    records = [(f"a{i % 3}", i * 700, f"record {i}") for i in range(400)]
    damaged = [(a, o, "other" if o == 7000 else r) for a, o, r in records if o != 14000] + [("a9", 0, "new")]
    schema = "archive string, offset long, record string"
    found = fixity.audit_replicas(spark.createDataFrame(records, schema), spark.createDataFrame(damaged, schema), range_bytes=2000)
    assert {(r.archive, r.offset, r.status) for r in found.collect()} == {
        ("a1", 7000, "altered"), ("a2", 14000, "missing in second"), ("a9", 0, "missing in first")
    }


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = table(spark, [])
    model = ngram_model.train(docs, str(tmp_path))
    manifest = token_files.write_token_files(docs, os.fspath(tokenizer_path()), 2, str(tmp_path))
    for found in (
        quality.judge_quality(docs), mixing.mix_sources(docs), packing.pack_documents(docs, tokenizer_path()),
        ngram_model.score(docs, model), token_files.read_token_files(manifest),
        page_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert found.collect() == []


def test_corpus_is_packed_in_the_order_of_the_mix(spark, tmp_path):
    """The files hold the mix in order but grow in size, and larger files are read first."""
    for part in range(4):
        rows = [(part * 100 + i, f"{part} {i} " + "word " * 40 * part, part, i) for i in range(20 * (part + 1))]
        spark.createDataFrame(rows, "doc_id long, text string, mix_slot long, mix_place long").coalesce(1).write.mode("append").parquet(str(tmp_path / "mixed"))
    packed = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    ids = [r.doc_id for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset))]
    assert len(set(ids)) == 200 and ids == sorted(ids)
