"""A byte-level BPE tokenizer compiled to a deterministic transducer over bytes.

A state holds what the rest of a text can still depend on: the kind of the current run
of characters, and the endings of the text that a longer token may yet take up.  Every
transition is annotated with the tokens it emits, so that the sum up to any byte is the
number of tokens of the text up to there; a byte that joins tokens emits a negative number.
Transitions are compiled when a text first takes them and remembered by the worker.

Texts are read in chunks, all at once.  A chunk maps its entry state to an exit state and
the transitions between.  The maps compose in rounds over all chunks: each is followed
from the exit of the chunk before it, only until it meets the path it took before,
which is mostly within a word.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledger_ingest.llm.words import text_offsets

CHUNK_BYTES = 128
# States remembered per Python worker (about 200 MB); beyond it the memory starts afresh.
MOST_STATES = 400_000
# Chunks followed one byte at a time when fewer than these are left.
FEW_CHUNKS = 8

INSIDE, LETTER, NUMBER, OTHER, SPACE = range(5)
_NONE = 0xFFFFFFFF
_SYMBOL_BITS = 11  # a byte and the kind of the character it starts
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_FRESH = ((b"", None, 0),)
_START = ("", _FRESH, b"", 0, b"")


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: visible ones as in Latin-1, the others, in order, from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return [chr(byte) if byte in visible else chr(256 + hidden.index(byte)) for byte in range(256)]


def is_byte_level(parts: dict) -> bool:
    """Whether a tokenizer file is of the kind that compiles: plain byte-level BPE."""
    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    plain = not any(model.get(option) for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    return (
        plain and model.get("type", "BPE") == "BPE" and not parts.get("normalizer") and split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space") and split.get("use_regex", True)
    )


class Transducer:
    """Token counts and ids of texts, as the tokenizers library gives them without adding special tokens.

    The string of a special token inside a text is that token, which is the library's default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        if not is_byte_level(parts):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        tokenizer = Tokenizer.from_file(path)
        self.model, self.split = tokenizer.model, tokenizer.pre_tokenizer
        self.characters = byte_characters()
        byte_of = {character: byte for byte, character in enumerate(self.characters)}
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        if any(token[option] for token in parts["added_tokens"] for option in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has special tokens that take in or need the text around them")
        self.special = {text.encode(): i for text, i in special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.written_out = re.compile(b"(" + b"|".join(map(re.escape, longest_first)) + b")") if special else None
        self.ids = {bytes(byte_of[c] for c in text): i for text, i in parts["model"]["vocab"].items() if text not in special}
        if any(word.encode() not in self.ids for word in _CONTRACTIONS):
            raise ValueError(f"{path} has no tokens for contractions")
        self.open = {beginning: beginning for token in self.ids for beginning in (token[:i] for i in range(1, len(token)))}
        self.tokens = {token: token for token in self.ids}
        self.kinds = np.zeros(0x110000, np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.numbers = {_START: 0}
        self.states = [_START]
        self.joins: dict[tuple[bytes, bytes], bool] = {}
        self.used = 0
        self.short: dict[int, int] = {}
        self.to, self.emits = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        # Of each state: id and bytes of the last token, id and bytes of a white-space token before it (-1: none, -2: several).
        self.last = np.full((1 << 16, 4), -1, np.int32)
        self._spread(1 << 18)

    # Compiling

    def _tokenize(self, text: bytes) -> list[int]:
        return [token.id for token in self.model.tokenize("".join(map(self.characters.__getitem__, text)))]

    def _apart(self, first: bytes, second: bytes) -> bool:
        """Whether two tokens in a row stay as they are.  Tokens are those of a text if and only if all neighbours do."""
        pair = (first, second)
        if pair not in self.joins:
            self.joins[pair] = self._tokenize(first + second) == [self.ids[first], self.ids[second]]
        return self.joins[pair]

    def _feed(self, endings: tuple, byte: bytes) -> tuple[tuple, int]:
        """Add a byte to a run: (ending that a token may go on from, token before it, tokens since) for each ending."""
        for ending, before, since in endings:
            token = self.tokens.get(ending + byte)
            if token and (before is None or self._apart(before, token)):
                emitted = 1 - since
                break
        longer = [(self.open.get(ending + byte), before, since + emitted) for ending, before, since in endings]
        return ((b"", token, 0), *(one for one in longer if one[0])), emitted

    def _step(self, state: tuple, kind: int, byte: bytes) -> tuple[tuple, int]:
        """The state after a byte, and the tokens it emits.

        A state is (run, endings, last white-space character, tokens it added, white space before this byte).
        Runs are a kind, "" after a finished piece, an apostrophe that starts a piece, or the letter after one.
        White space counts as if the text ended there; a following word takes the last blank back.
        """
        run, endings, blank, added, _ = state
        if kind == INSIDE:
            endings, emitted = self._feed(endings, byte)
            return (run, endings, blank + byte if run == SPACE else b"", added + emitted if run == SPACE else 0, b""), emitted
        if kind == SPACE:
            endings, emitted = self._feed(endings if run == SPACE else _FRESH, byte)
            return (SPACE, endings, byte, emitted, b""), emitted
        if run == SPACE:
            if blank == b" ":
                endings, first = self._feed(_FRESH, blank)
                endings, second = self._feed(endings, byte)
                return (kind, endings, b"", 0, blank), first + second - added
            endings, emitted = self._feed(_FRESH, byte)
            return ("'" if byte == b"'" else kind, endings, b"", 0, blank), emitted + len(self._tokenize(blank)) - added
        if run == "'" and byte in (b"s", b"t", b"m", b"d") or run in ("r", "v", "l") and byte == (b"l" if run == "l" else b"e"):
            word = b"'" + (b"" if run == "'" else run.encode()) + byte
            return ("", ((b"", self.tokens[word], 0),), b"", 0, b""), 0 if run == "'" else -1
        if run == "'" and byte in (b"r", b"v", b"l"):
            endings, emitted = self._feed(_FRESH, byte)
            return (byte.decode(), endings, b"", 0, b""), emitted
        if run == kind or run == "'" and kind == OTHER or run in ("r", "v", "l") and kind == LETTER:
            endings, emitted = self._feed(endings, byte)
            return (kind, endings, b"", 0, b""), emitted
        endings, emitted = self._feed(_FRESH, byte)
        return ("'" if byte == b"'" else kind, endings, b"", 0, b""), emitted

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            if number == len(self.last):
                self.last = np.concatenate((self.last, np.full_like(self.last, -1)))
            token, blank = state[1][0][1], state[4]
            ids = self._tokenize(blank) if blank else []
            self.last[number] = self.ids[token], len(token), (-1, ids[0] if ids else -1, -2)[min(len(ids), 2)], len(blank)
        return number

    def _compile(self, key: int) -> None:
        state, emitted = self._step(self.states[key >> _SYMBOL_BITS], key >> 8 & 7, bytes((key & 255,)))
        if self.used == len(self.to):
            self.to, self.emits = (np.concatenate((x, np.zeros_like(x))) for x in (self.to, self.emits))
        self.to[self.used], self.emits[self.used] = self._number(state), emitted
        if 3 * self.used >= len(self.table):
            self._spread(2 * len(self.table))
        slot, flat = (key * 2654435769 & _NONE) >> int(self.shift), self.table.view(np.uint64).reshape(-1)
        while int(flat[slot]) & _NONE != _NONE:
            slot = (slot + 1) % len(flat)
        flat[slot] = self.used << 32 | key
        self.used += 1

    # Transitions by state and symbol: a hash table in arrays

    def _spread(self, size: int) -> None:
        old = self.table if self.used else np.empty((0, 2), np.uint32)
        self.shift = np.uint32(32 - size.bit_length() + 1)
        self.table = np.full((size, 2), _NONE, np.uint32)  # key and transition
        # Later writes win a slot, so early transitions, which are the frequent ones, go last and stay where they are found first.
        old = old[old[:, 0] != _NONE]
        self._place(*old[np.argsort(-old[:, 1].astype(np.int64))].T)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435769)) >> self.shift

    def _place(self, keys: np.ndarray, values: np.ndarray) -> None:
        slot = self._slot(keys)
        while len(keys):
            free = self.table[slot, 0] == _NONE
            self.table[slot[free], 0] = keys[free]
            put = free & (self.table[slot, 0] == keys)
            self.table[slot[put], 1] = values[put]
            keys, values, slot = keys[~put], values[~put], (slot[~put] + np.uint32(1)) & np.uint32(len(self.table) - 1)

    def _take(self, keys: np.ndarray) -> np.ndarray:
        """The transition of each key."""
        found = self.table.view(np.uint64).reshape(-1).take(self._slot(keys)).view(np.uint32)
        taken = found[1::2].astype(np.int32)
        wrong = np.flatnonzero(found[::2] != keys)
        if len(wrong):
            taken[wrong] = self._search(keys[wrong])
        return taken

    def _search(self, keys: np.ndarray) -> np.ndarray:
        taken, left, slot = np.empty(len(keys), np.int32), np.arange(len(keys)), self._slot(keys)
        while len(left):
            here = self.table[slot, 0]
            right, free = here == keys[left], here == _NONE
            taken[left[right]] = self.table[slot[right], 1]
            if free.any():
                for key in np.unique(keys[left[free]]).tolist():
                    self._compile(key)
                taken[left[~right]] = self._search(keys[left[~right]])
                break
            left, slot = left[~right], (slot[~right] + np.uint32(1)) & np.uint32(len(self.table) - 1)
        return taken

    # Reading texts

    def _kinds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and kind of every character."""
        if len(data) and data.max() < 128:
            starts, points = np.arange(len(data)), data
        else:
            starts = np.flatnonzero(data & 0xC0 != 0x80)
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kinds = self.kinds[points]
        if not kinds.all():
            for point in np.unique(points[kinds == 0]).tolist():
                joined = (len(self.split.pre_tokenize_str(before + chr(point))) == 1 for before in "a1!")
                self.kinds[point] = next((kind for kind, one in zip((LETTER, NUMBER, OTHER), joined, strict=True) if one), SPACE)
            kinds = self.kinds[points]
        return starts, kinds

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The transition at every byte, the texts' offsets, and where a word ends before white space."""
        if len(self.states) > MOST_STATES:
            self._forget()
        offsets = text_offsets(texts)
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer is not None else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        starts, kinds = self._kinds(data)
        ends = starts[1:][(kinds[1:] == SPACE) & (kinds[:-1] != SPACE)]
        chunks = -(-len(data) // CHUNK_BYTES)
        symbols, follows = np.full(chunks * CHUNK_BYTES, SPACE << 8 | 32, np.uint32), np.ones(chunks * CHUNK_BYTES, np.uint32)
        symbols[: len(data)] = data
        symbols[starts] |= kinds.astype(np.uint32) << 8
        follows[offsets[:-1][offsets[:-1] < len(data)]] = 0
        symbols[len(data) :], follows[len(data) :] = SPACE << 8 | 32, 0
        symbols, follows = (np.ascontiguousarray(x.reshape(chunks, CHUNK_BYTES).T) for x in (symbols, follows << _SYMBOL_BITS))
        taken = np.full((CHUNK_BYTES, chunks), -1, np.int32)
        entry, leaves = np.zeros(chunks, np.int64), np.zeros(chunks, np.int64)
        for i in range(CHUNK_BYTES):
            taken[i] = self._take(leaves.astype(np.uint32) * follows[i] | symbols[i])
            leaves = self.to.take(taken[i])
        while True:
            before = np.concatenate(([0], leaves[:-1]))[:chunks] * (follows[:1].ravel() > 0)
            changed = np.flatnonzero(before != entry)
            if not len(changed):
                return taken.T.reshape(-1)[: len(data)], offsets, ends
            entry[changed] = before[changed]
            follow = self._follow_few if len(changed) <= FEW_CHUNKS else self._follow
            follow(changed, before[changed], symbols, follows, taken, leaves)

    def _follow(self, chunks: np.ndarray, state: np.ndarray, symbols: np.ndarray, follows: np.ndarray, taken: np.ndarray, leaves: np.ndarray) -> None:
        """Follow chunks from their entry states until they meet the path they took before."""
        state = state.astype(np.uint32)
        for i in range(CHUNK_BYTES):
            now = self._take(state * follows[i, chunks] | symbols[i, chunks])
            other = now != taken[i, chunks]
            taken[i, chunks] = now
            if not other.all():
                chunks, now = chunks[other], now[other]
                if not len(chunks):
                    return
            state = self.to.take(now).astype(np.uint32)
        leaves[chunks] = state

    def _follow_few(self, chunks: np.ndarray, states: np.ndarray, symbols: np.ndarray, follows: np.ndarray, taken: np.ndarray, leaves: np.ndarray) -> None:
        """The same, byte by byte: a long text without any break takes a round for each chunk."""
        for chunk, state in zip(chunks.tolist(), states.tolist(), strict=True):
            path = []
            for symbol, follow, old in zip(symbols[:, chunk].tolist(), follows[:, chunk].tolist(), taken[:, chunk].tolist(), strict=True):
                key = state * follow | symbol
                now = self.short.get(key)
                if now is None:
                    now = int(self._take(np.array([key], np.uint32))[0])
                    self.short[key] = now
                if now == old:
                    break
                path.append(now)
                state = int(self.to[now])
            else:
                leaves[chunk] = state
            taken[: len(path), chunk] = path

    def _pieces(self, texts: pa.Array) -> list[list[bytes]] | None:
        """Every text split around the special tokens written out in it; None if there are none."""
        buffer, offsets = texts.buffers()[2], text_offsets(texts)
        if not self.written_out or buffer is None or not self.written_out.search(memoryview(buffer)[offsets[0] : offsets[-1]]):
            return None
        return [self.written_out.split(text) for text in texts.to_pylist()]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each UTF-8 text of a binary array without nulls."""
        pieces = self._pieces(texts)
        if pieces is None:
            return self._counts(texts)
        ends = np.cumsum([0, *(len(parts) // 2 + 1 for parts in pieces)])
        total = np.cumsum([0, *self._counts(pa.array([part for parts in pieces for part in parts[::2]], pa.binary()))])
        return np.diff(total[ends]) + np.diff(ends) - 1

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each UTF-8 text of a binary array without nulls."""
        pieces = self._pieces(texts)
        if pieces is None:
            return self._encode(texts)
        plain = iter(self._encode(pa.array([part for parts in pieces for part in parts[::2]], pa.binary())))
        return [np.concatenate([[self.special[part]] if i % 2 else next(plain) for i, part in enumerate(parts)]).astype(np.int32) for parts in pieces]

    def _counts(self, texts: pa.Array) -> np.ndarray:
        taken, offsets, _ = self._read(texts)
        total = np.concatenate(([0], np.cumsum(self.emits[taken], dtype=np.int64)))
        return np.diff(total[offsets])

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Follow the texts, then their tokens backwards from every word's end.

        The state at a word's end knows the last token; the state before that token knows the one before it.
        """
        taken, offsets, ends = self._read(texts)
        states, last = self.to[taken], self.last
        ids = np.full(len(taken), -1, np.int32)
        bounds = np.zeros(len(taken) + 1, bool)
        bounds[offsets] = bounds[ends] = True
        bounds = np.flatnonzero(bounds)
        low, at = bounds[:-1], bounds[1:]
        while len(at):
            token = last[states[at - 1]]
            ids[at - 1] = token[:, 0]
            at = at - token[:, 1]
            left = at > low
            low, at = low[left], at[left]
            blank = last[states[at]]
            alone = np.flatnonzero(blank[:, 2] != -1)
            if len(alone):
                ids[at[alone] - 1] = blank[alone, 2]
                at[alone] -= blank[alone, 3]
                left = at > low
                low, at = low[left], at[left]
        written = np.flatnonzero(ids != -1)
        found = ids[written]
        edges = np.searchsorted(written, offsets)
        split = [found[a:b] for a, b in pairwise(edges.tolist())]
        for row in set((np.searchsorted(edges, np.flatnonzero(found == -2), side="right") - 1).tolist()):
            split[row] = self._piecewise(texts[row].as_py().decode())
        return split

    def _piecewise(self, text: str) -> np.ndarray:
        """Ids of a text in which rare white space, itself of several tokens, stands before a word."""
        pieces = self.split.pre_tokenize_str(text)
        return np.array([token.id for piece, _ in pieces for token in self.model.tokenize(piece)], np.int32)


@cache
def transducer(path: str) -> Transducer:
    """The transducer of a tokenizer file, one per Python worker."""
    return Transducer(path)
