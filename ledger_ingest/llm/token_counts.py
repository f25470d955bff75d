"""How many tokens every text has, counted by a transducer compiled from the tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledger_ingest.llm.transducer import transducer
from ledger_ingest.llm.words import slices, text_bytes


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of every text: doc_id, n_bytes (UTF-8) and n_tokens.

    docs has doc_id and text; other columns are ignored.  A null text counts as empty and
    has no tokens; repeated rows each give a row, and a null doc_id stays null.  tokenizer
    is a byte-level BPE file of the tokenizers library, and the counts are those of its
    encode() without added special tokens.  Nothing is shuffled: each task reads its
    texts about a megabyte at a time, however long a text is.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = transducer(tokenizer)
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                sizes = pa.compute.binary_length(part["text"]).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], sizes, pa.array(compiled.counts(part["text"]), pa.int64())], schema.names)

    schema = StructType([docs.schema["doc_id"]]).add("n_bytes", LongType()).add("n_tokens", LongType())
    return docs.select(F.col("doc_id"), text_bytes("text").alias("text")).mapInArrow(counted, schema)
