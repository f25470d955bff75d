"""The corpus operators over a folder of tables, each a function of (spark, folder).

Tables are `<folder>/documents.parquet` (doc_id, text, lang, source) and
`<folder>/pages.parquet` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_ingest.llm import exact_dedup, mixing, near_dedup, ngram_model, packing, page_text, quality, repeats, token_counts, token_files
from ledger_ingest.llm.words import text_bytes
from ledger_ingest.tables import new_run_folder, read_table

TOKENIZER = "byte_bpe_50k.json"
# Documents with more tokens don't fit a short context whole.
TOKEN_LIMIT = 512


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal one that stays, the size of its group and its text's SHA-256."""
    docs = read_table(spark, folder, "documents")
    found = exact_dedup.exact_duplicates(docs)
    digests = docs.select("doc_id", F.sha2(text_bytes("text"), 256).alias("text_sha256"))
    return found.join(digests, "doc_id").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return page_text.main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, similarity 0.85."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece, with its checksum."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses because an earlier one holds their passage, and a digest of the rest."""
    docs = read_table(spark, folder, "documents")
    cut = repeats.repeated_passages(docs).select("doc_id", "n_removed", F.sha2("text", 256).alias("cut_sha256"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), "[ \t-\r]+"), "")
    whole = docs.select("doc_id", F.size(words).cast("long").alias("n_words"), F.sha2(F.array_join(words, " "), 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("cut_sha256", "sha256").alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the mix of all sources."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), columns=["doc_id", "source"])


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    manifest = token_files.write_token_files(
        read_table(spark, folder, "documents"), tokenizer_path(), end_id=2, folder=new_run_folder(spark, "tokens")
    )
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a word-pair model; one document in five is held out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = ngram_model.train(docs.where(~held_out), new_run_folder(spark, "model"))
    return ngram_model.score(docs, model).withColumn("held_out", held_out)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
