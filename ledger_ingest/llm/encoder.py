"""Token ids of whole texts by a tokenizer file of the tokenizers library, fast enough for bulk work."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledger_ingest.llm.transducer import is_byte_level, transducer


class Encoder:
    """Encodes texts as the library does by default, adding no special tokens.

    Byte-level BPE files are compiled to a transducer; others go through the library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            self.compiled = transducer(path) if is_byte_level(json.load(file)) else None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each UTF-8 text of a binary array without nulls, as unsigned integers of self.dtype."""
        if self.compiled:
            return [ids.astype(self.dtype) for ids in self.compiled.encode(texts)]
        found = self.tokenizer.encode_batch_fast(texts.cast(pa.string()).to_pylist(), add_special_tokens=False)
        return [np.array(one.ids, self.dtype) for one in found]


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(path)


@cache
def sentence_ends(path: str) -> np.ndarray:
    """For each id, whether its text ends a sentence or a line."""
    tokenizer = encoder(path).tokenizer
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    return np.array([text.rstrip(" ").endswith((".", "!", "?", "\n")) for text in texts])
