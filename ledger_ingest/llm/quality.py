"""Quality rules whose thresholds follow the data: one set per language and source.

Junk pushes up a few shares of a text: symbols among its characters, capitals, lines
that repeat, words inside repeated phrases.  Their distribution is summarised in
mergeable quantile sketches per language and source; a document is rejected when a
share lies far above what is usual among its peers.  Everything runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledger_ingest.llm.tables import saved

_SPACE = " \t-\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A group's quartiles are averaged with its language's, which weigh as much as this many documents.
LANGUAGE_PEERS = 20
# A share is too high above q75 + FENCE * max(spread, slack), the spread being q75 - q25 or more; the slack keeps a few
# stray symbols or lines from counting where nearly all peers have none.
FENCE = 3.0
# Steps into which a sketch divides a share of 1.
STEPS = 2000
SHARES = {"symbols": 0.01, "capitals": 0.05, "dup_lines": 0.1, "repeats": 0.1}


def text_measures(docs: DataFrame) -> DataFrame:
    """Count words, symbols and repeats in each whole text (null text: none), per row of docs.

    Columns: doc_id, lang, source; n_words; word_chars (code points in words);
    n_symbols (characters of #*$%&|<>); n_dup_lines (lines with a word that equal an
    earlier line); n_repeat_words (words inside 3-word windows found twice or more in
    the text); n_capitals; n_lines (lines with a word).
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", "lang", "source",
        F.array_remove(F.split(text, f"[{_SPACE}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
        (F.char_length(text) - F.regexp_count(text, F.lit(f"[{_SPACE}]"))).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
    )
    # A window is named by the hash of its three words; equal windows sort together.
    window = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    windows = F.when(F.size("words") > 2, F.slice(window, F.lit(1), F.size("words") - 2)).otherwise(F.array().cast("array<bigint>"))
    hashed = counted.withColumn("windows", windows)
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    grouped = hashed.withColumn("placed", F.when(F.size("windows") > F.size(F.array_distinct("windows")), placed))
    twice = F.filter("placed", lambda p, k: (p["h"] == F.get("placed", k - 1)["h"]) | (p["h"] == F.get("placed", k + 1)["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda p: p["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
    )["n"]
    return grouped.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.col("n_capitals").cast("long"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def thresholds(measures: DataFrame) -> DataFrame:
    """Highest accepted shares per language and source, from quantile sketches of all documents.

    measures has lang, source and the columns named in SHARES.  A sketch counts the documents
    per step of a share, so sketches merge by adding and always give the same quantiles.
    Returns lang, source and one max_<share> column each.  Quartiles move from the language's
    to the group's own as the group grows, by the same formula at every size.
    """
    shares = F.explode(F.array(*(F.struct(F.lit(name).alias("share"), F.round(F.col(name) * STEPS).cast("long").alias("step")) for name in SHARES)))
    sketches = measures.select("lang", "source", shares.alias("at")).groupBy("lang", "source", "at.share", "at.step").agg(F.count("*").alias("n"))
    own_quartiles = _quartiles(sketches, ["lang", "source"])
    language = _quartiles(sketches, ["lang"])
    both = own_quartiles.alias("s").join(language.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))

    def fence(name: str, slack: float) -> Column:
        own = F.col("s.peers") / (F.col("s.peers") + LANGUAGE_PEERS)
        low, high, all_low, all_high = (F.col(f"{side}.{rank}_{name}") for side in "sl" for rank in ("low", "high"))
        # Averaging moves the fence of an unlike group away from its documents; the distance, as part of the spread, makes up for it.
        spread = own * (high - low) + (1 - own) * (all_high - all_low) + own * (1 - own) * F.abs(high - all_high)
        return (own * high + (1 - own) * all_high + FENCE * F.greatest(spread, F.lit(slack))).alias(f"max_{name}")

    return both.select("s.lang", "s.source", *(fence(name, slack) for name, slack in SHARES.items()))


def _quartiles(sketches: DataFrame, group: list[str]) -> DataFrame:
    """Merge sketches per group: its documents (peers), and low_<share> and high_<share>, the quartiles."""
    merged = sketches.groupBy(*group, "share", "step").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group, "share")
    ranked = merged.withColumns({"upto": F.sum("n").over(whole.orderBy("step")), "peers": F.sum("n").over(whole)})
    quartiles = (
        F.min(F.when((F.col("share") == name) & (4 * F.col("upto") >= rank * F.col("peers")), F.col("step") / STEPS)).alias(f"{side}_{name}")
        for name in SHARES for side, rank in (("low", 1), ("high", 3))
    )
    return ranked.groupBy(*group).agg(F.max("peers").alias("peers"), *quartiles)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed minimum rules and by thresholds learned from its peers.

    docs has doc_id, text, lang and source (null lang or source form groups of their
    own).  Returns text_measures plus base_failed (fewer than 50 words, or over half of
    the words in repeated windows) and kept.
    """
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    measures = saved(
        text_measures(docs).withColumns(
            {
                "symbols": part("n_symbols", "word_chars"),
                "capitals": part("n_capitals", "word_chars"),
                "dup_lines": part("n_dup_lines", "n_lines"),
                "repeats": part("n_repeat_words", "n_words"),
            }
        ),
        "measures",
    )
    limits = thresholds(measures)
    same = F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name in SHARES:
        usual = usual & (F.col(name) <= F.col(f"max_{name}"))
    judged = measures.alias("m").join(limits.alias("t"), same).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & usual).select(
        *(f"m.{name}" for name in measures.columns if name not in SHARES), "base_failed", "kept"
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of docs that pass, all columns unchanged; rows that repeat a doc_id must repeat its text."""
    gone = judge_quality(docs).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone.hint("merge"), docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")
