"""Byte-level byte-pair encoding of whole texts, and decoding.

A batch of texts is one numpy array of characters. Character classes cut it into pieces as the
vocabulary's split pattern does, and each piece gets a hash. Pieces not met before are encoded
together as padded matrices, one per range of lengths: in each round every row merges its leftmost
pair of the lowest rank, found in a hash table of id pairs; then finished rows leave the matrix and
the others close up by one column. The ids of a text are gathered from those of its pieces.
"""

from __future__ import annotations

import base64
import functools
import heapq
import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How these vocabularies split a text before merging bytes; pieces() below follows it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE, END = range(5)
_NO_MERGE = 2**31 - 1


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (``.tiktoken``) or of a byte-level ``tokenizer.json``."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level vocabularies write printable bytes as themselves and the others as U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


@functools.cache
def character_classes() -> np.ndarray:
    """The class of each character: letter, number, white space or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    # Surrogates are no characters; a stand-in keeps the positions in step.
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, name in ((LETTER, "L"), (NUMBER, "N")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            table[run.start():run.end()] = kind
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 2**64)))


def _hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of ``chars``, never zero."""
    up, down = _powers(1 << max(16, len(chars).bit_length()))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(0x10001)) * up[:len(chars)], out=sums[1:])
    out = (sums[ends] - sums[starts]) * down[starts]
    out ^= out >> np.uint64(32)
    return np.maximum(out * np.uint64(0xD6E8FEB86659FD93), np.uint64(1))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all spans, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def pieces(chars: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the pieces of the split pattern start.

    ``chars`` holds texts one after another, each closed by one character at a position in ``end``,
    which becomes a piece of its own.
    """
    kind = character_classes()[chars]
    kind[end] = END
    start = np.ones(len(chars), bool)
    start[1:] = kind[1:] != kind[:-1]
    start[end] = True
    # The last white space before a visible character stands alone, or joins it if it is a space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE))
    start[last] = True
    start[last[chars[last] == 0x20] + 1] = False
    # A contraction ends after its letters, unless its apostrophe belongs to a piece already begun.
    marks = np.flatnonzero((chars == 0x27) & start)
    if len(marks):
        one, two = (chars[np.minimum(marks + i, len(chars) - 1)] for i in (1, 2))
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        marks, size = marks[short | long], np.where(short, 2, 3)[short | long]
        start[marks + 1] = False
        start[marks + size] = True
    return np.flatnonzero(start)


class HashTable:
    """Open-addressing hash table from non-zero 64-bit keys to 32-bit values, for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.resize(keys, values)

    def resize(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.count, self.bits = 0, max(8, (3 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.zeros(1 << self.bits, np.int32)
        self.add(keys, values)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table lacks."""
        if 2 * (self.count + len(keys)) > len(self.keys):
            old = self.keys != 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            return self.resize(keys, values)
        self.count += len(keys)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], slots[~placed] + 1 & len(self.keys) - 1
        return None

    def find(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """The value of each key, or ``missing``."""
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], np.int32(missing))
        open_ = np.flatnonzero((found != keys) & (found != 0))
        while len(open_):
            slots[open_] = slots[open_] + 1 & len(self.keys) - 1
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != 0)]
        return out


class BytePairCodec:
    """Encodes texts to packed ids (little-endian unsigned 32-bit integers) and decodes them."""

    #: Characters encoded at a time; distinct pieces kept for later texts; rows of a matrix; bytes
    #: of the longest piece in a matrix, as longer ones are merged one by one with a heap.
    batch_chars, kept_pieces, matrix_rows, matrix_bytes = 1_000_000, 1_000_000, 1 << 13, 512

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left + 1 << 32 | right + 1] = rank
        self.table = HashTable(np.fromiter(self.pairs, np.uint64, len(self.pairs)),
                               np.fromiter(self.pairs.values(), np.int32, len(self.pairs)))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Keep only the pieces that are tokens themselves."""
        whole = {}
        for i, token in enumerate(self.tokens):
            try:
                whole[token.decode()] = i
            except UnicodeDecodeError:
                continue
        whole.pop("", None)
        ends = np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole)))
        chars = np.frombuffer("".join(whole).encode("utf-32-le"), np.uint32)
        self.known = HashTable(_hashes(chars, np.concatenate([[0], ends[:-1]]), ends),
                               np.arange(len(whole), dtype=np.int32))
        # The characters of piece k are text[place[k]:place[k + 1]], and its ids are pool[first[k]:first[k + 1]].
        self.text, self.place = chars, np.concatenate([[0], ends])
        self.first = np.arange(len(whole) + 1)
        self.pool = np.fromiter(whole.values(), np.int32, len(whole))

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or a value above all ids; -1 merges with nothing."""
        keys = (left + 1).astype(np.uint64) << np.uint64(32) | (right + 1).astype(np.uint64)
        return self.table.find(np.maximum(keys, np.uint64(1)), _NO_MERGE)

    def _merge_matrix(self, raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of the pieces at ``starts`` in the bytes ``raw``: a row for each, padded with -1."""
        columns = np.arange(sizes.max())
        ids = self.byte_ids[raw[np.minimum(starts[:, None] + columns, len(raw) - 1)]]
        ids[columns >= sizes[:, None]] = -1
        ranks = np.full(ids.shape, _NO_MERGE, np.int32)
        ranks[:, :-1] = self._merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        out, rows = np.full(ids.shape, -1, np.int32), np.arange(len(ids))
        while len(rows):
            each = np.arange(len(rows))
            at = ranks.argmin(1)
            best = ranks[each, at]
            go = best != _NO_MERGE
            if not go.all():
                out[rows[~go], :ids.shape[1]] = ids[~go]
                rows, ids, ranks, at, best = rows[go], ids[go], ranks[go], at[go], best[go]
                each = np.arange(len(rows))
            if not len(rows):
                break
            # Every row that is left loses one token, so the last column falls away.
            behind = np.arange(ids.shape[1] - 1) > at[:, None]
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks = np.where(behind, ranks[:, 1:], ranks[:, :-1])
            ids[each, at] = best
            after = np.where(at + 1 < ids.shape[1], ids[each, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            ranks[each, at] = self._merged(best, after)
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self._merged(ids[inner, before], best[inner])
        return out

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Ids of one very long piece: the same merges in the same order, taken from a heap."""
        ids = self.byte_ids[piece].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        rank_of = lambda a, b: self.pairs.get(ids[a] + 1 << 32 | ids[b] + 1) if a >= 0 and b >= 0 else None
        heap = [(rank, i) for i in range(len(ids) - 1) if (rank := rank_of(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or rank_of(i, after[i]) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if (rank := rank_of(a, b)) is not None:
                    heapq.heappush(heap, (rank, a))
        return np.array([i for i in ids if i >= 0], np.int32)

    def _learn(self, raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray, chars: np.ndarray, chars_at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode new pieces, given as spans of the bytes ``raw`` and of ``chars``; return their numbers."""
        order = np.argsort(sizes, kind="stable")
        short = int(np.searchsorted(sizes[order], self.matrix_bytes, "right"))
        pool, counts = [self.pool], []
        for at in range(0, short, self.matrix_rows):
            rows = order[at:min(short, at + self.matrix_rows)]
            ids = self._merge_matrix(raw, starts[rows], sizes[rows])
            counts.append((ids >= 0).sum(1))
            pool.append(ids[ids >= 0])
        for i in order[short:]:
            pool.append(self._merge_long(raw[starts[i]:starts[i] + sizes[i]]))
            counts.append(pool[-1:][0].shape)
        numbers = np.empty(len(order), np.int32)
        numbers[order] = np.arange(len(order), dtype=np.int32) + np.int32(len(self.first) - 1)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(counts))])
        self.pool = np.concatenate(pool)
        self.text = np.concatenate([self.text, chars[_spans(chars_at[order], lengths[order])]])
        self.place = np.concatenate([self.place, self.place[-1] + np.cumsum(lengths[order])])
        return numbers

    def _mistaken(self, chars: np.ndarray, starts: np.ndarray, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The pieces that are not the known piece with their hash."""
        wrong = self.place[slots + 1] - self.place[slots] != sizes
        same = np.flatnonzero(~wrong)
        differing = self.text[_spans(self.place[slots[same]], sizes[same])] != chars[_spans(starts[same], sizes[same])]
        if differing.any():
            wrong[same[np.searchsorted(np.cumsum(sizes[same]), np.flatnonzero(differing), "right")]] = True
        return np.flatnonzero(wrong)

    def _encode(self, texts: list[str]) -> list[bytes]:
        joined = "\n".join([*texts, ""])
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        end = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = pieces(chars, end)
        ends = np.append(starts[1:], len(chars))
        sizes, closing = ends - starts, np.searchsorted(starts, end)
        hashes = _hashes(chars, starts, ends)
        slots = self.known.find(hashes, -1)
        slots[closing] = 0
        offsets = None

        def learn(at: np.ndarray) -> np.ndarray:
            nonlocal offsets
            if offsets is None:
                offsets = np.zeros(len(chars) + 1, np.int64)
                np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), out=offsets[1:])
            first = offsets[starts[at]]
            return self._learn(np.frombuffer(joined.encode(), np.uint8), first, offsets[ends[at]] - first, chars, starts[at], sizes[at])

        if (slots < 0).any():
            new, at = np.unique(hashes[slots < 0], return_index=True)
            self.known.add(new, learn(np.flatnonzero(slots < 0)[at]))
            slots[slots < 0] = self.known.find(hashes[slots < 0], -1)
        texts = np.ones(len(starts), bool)
        texts[closing] = False
        texts = np.flatnonzero(texts)
        # A hash only proposes a known piece. Others that share it are encoded for themselves.
        mistaken = texts[self._mistaken(chars, starts[texts], slots[texts], sizes[texts])]
        if len(mistaken):
            slots[mistaken] = learn(mistaken)
        first = self.first[slots]
        counts = self.first[slots + 1] - first
        counts[closing] = 0
        done = np.cumsum(counts)
        ids = self.pool[np.repeat(first - done + counts, counts) + np.arange(done[-1])].astype("<u4").tobytes()
        cuts = [0, *(4 * done[closing]).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Packed ids of each text; null is an empty text. Special tokens are ordinary text."""
        out: list[bytes] = []
        part, size = [], 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= self.batch_chars:
                out += self._encode(part)
                part, size = [], 0
                if self.known.count > self.kept_pieces:
                    self._forget()
        return out + self._encode(part) if part else out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once in each Python process."""
    return BytePairCodec(load_ranks(path))


def encode_text(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit integers.

    Null and empty texts give empty ids, and texts of any length are encoded whole. ``vocabulary`` is a file that every executor can open.
    """
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(codec(vocabulary).encode(texts.tolist()), dtype=object)

    return encoded(text)


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The text bytes behind a column of packed token ids; null stays null."""
    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        own = codec(vocabulary)
        return pd.Series([None if p is None else own.decode(p) for p in packed], dtype=object)

    return decoded(ids)
