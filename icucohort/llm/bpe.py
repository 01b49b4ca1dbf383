"""Byte-level BPE: encoding whole documents to token ids and decoding them again.

Texts are cut into words where the vocabulary's split pattern cuts them; the kinds of
neighbouring characters tell the places, for all texts of a batch at once. Each word starts as
one symbol per byte, and the neighbouring pair with the lowest merge rank is merged first. All
words that are new in a batch of texts go through their merges side by side, in arrays. Very
long words go alone: a priority queue holds the rank of every pair, and entries whose pair has
changed since they were queued are stale and are skipped. Decoding joins the vocabulary's
byte strings.
Python workers keep the ids of words they have met, as Arrow arrays.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from .storage import in_batches

#: Words that a Python worker remembers before it starts afresh (about 4 MB).
REMEMBERED = 100_000
#: Longest word, in bytes, that is merged side by side with others, and words in one go.
SHORT_WORD, SIDE_BY_SIDE = 200, 10_000
#: Texts that are cut into words at once.
ENCODED_ROWS = 300


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


#: Kinds of characters in the split pattern; all others are 0.
SPACE, LETTER, NUMBER = 1, 2, 3


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        every = "".join(map(chr, range(first, last)))
        for kind, members in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for run in regex.finditer(members, every):
                kinds[first + run.start():first + run.end()] = kind
    return kinds


def word_starts(points: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether a word starts at each code point of joined texts, which begin at ``begins``.

    The same words as ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    finds in each text.
    """
    kinds = character_kinds()[points]
    starts = np.ones(len(points), bool)
    # A word is a run of one kind, with the blank before it if there is one.
    starts[1:] = (kinds[1:] != kinds[:-1]) & (points[:-1] != ord(" "))
    # The last of several spaces stands apart from them, unless the text ends there.
    space = kinds == SPACE
    apart = space[:-1] & ~space[1:]
    apart[begins[1:] - 1] = False
    starts[:-1] |= apart
    starts[begins] = True
    # Short forms like 's end after their letters, also within a run of letters.
    marks = np.flatnonzero((points == ord("'")) & starts)
    if len(marks):
        room = np.append(begins, len(points))[np.searchsorted(begins, marks, "right")] - marks
        one, two = (points[np.minimum(marks + n, len(points) - 1)] for n in (1, 2))
        size = np.where(np.isin(one, [*map(ord, "stmd")]) & (room > 1), 1, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b)) & (room > 2)] = 2
        marks, size = marks[size > 0], size[size > 0]
        starts[marks + 1] = False
        after = marks + size + 1
        starts[after[after < len(points)]] = True
    return starts


def binaries(data: pa.Buffer | np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The parts of ``data`` between neighbouring ``bounds``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def bounds_of(parts: pa.LargeBinaryArray) -> np.ndarray:
    """Where each part starts in the array's data, and where the last one ends."""
    return np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:parts.offset + len(parts) + 1]


class ByteBpe:
    """Encoder and decoder of one vocabulary file (the JSON text of a ``tokenizers`` file).

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocab: dict[str, int] = parsed["model"]["vocab"]
        symbol = byte_symbols()
        back = {c: b for b, c in symbol.items()}
        self.first = [vocab[symbol[b]] for b in range(256)]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in parsed["model"]["merges"]]
        self.merges = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.strings = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            self.strings[i] = bytes(back[c] for c in token)
        for token, i in special.items():
            self.strings[i] = token.encode()
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        by_length = sorted(special, key=len, reverse=True)
        self.special_at = re.compile("(" + "|".join(map(re.escape, by_length)) + ")") if special else None
        keys = sorted(self.merges)
        self.pairs = np.array([*keys, -1])
        self.pair_ranks = np.array([*map(self.merges.get, keys), _NONE])
        self.first_of, self.merged_of = np.array(self.first), np.array(self.merged)
        self.byte_ranks = self._ranks(self.first_of[:, None], self.first_of[None, :])
        self._forget()

    def _forget(self) -> None:
        """Start afresh with the special tokens as the only known words."""
        self.known = pa.array([t.encode() for t in self.special], pa.large_binary())
        self.known_ids = pa.array([*self.special.values()], pa.large_binary())
        self.remembered = 0

    def _merged_alone(self, word: bytes) -> bytes:
        symbols = [self.first[b] for b in word]
        n, find, merged = len(symbols), self.merges.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # ranks[i]: merge rank of the pair that starts at i now, or None.
        ranks = [find(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
        ranks.append(None)
        # A queue entry is one number: the rank above, the position of the left symbol below.
        queue = [rank << 32 | i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            if ranks[i] != rank:
                continue  # stale: one of the two symbols has been merged since
            new = symbols[i] = merged[rank]
            j = after[i]
            symbols[j] = _NONE
            ranks[i] = ranks[j] = None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := find(new << 32 | symbols[k])) is not None:
                    ranks[i] = rank
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = ranks[h] = find(symbols[h] << 32 | new)
                if rank is not None:
                    heappush(queue, rank << 32 | h)
        return np.array([s for s in symbols if s != _NONE], "<u4").tobytes()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NONE)

    def _merged_together(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of each word. Every turn merges one pair in each word that still has one."""
        bounds = bounds_of(words)
        data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        sizes, ends = np.diff(bounds), bounds[1:] - bounds[0]
        first = starts = ends - sizes
        symbols = self.first_of[data]
        left = np.ones(len(symbols), bool)
        # Of the symbols of open words: their place, and the rank of the pair that starts there.
        place, ranks = np.arange(len(symbols)), np.append(self.byte_ranks[data[:-1], data[1:]], _NONE)
        ranks[ends - 1] = _NONE
        while len(place):
            best = np.minimum.reduceat(ranks << 31 | np.arange(len(place)), starts)
            more = best >> 31 < _NONE
            i, rank = best[more] & 0x7FFFFFFF, best[more] >> 31
            symbols[place[i]] = self.merged_of[rank]
            left[place[i + 1]] = False
            keep = np.repeat(more, sizes)
            keep[i + 1] = False
            place, ranks, i = place[keep], ranks[keep], i - starts[more]
            sizes = sizes[more] - 1
            ends = np.cumsum(sizes)
            starts = ends - sizes
            i += starts
            ranks[i] = _NONE
            for j in (i[i > starts] - 1, i[i + 1 < ends]):
                ranks[j] = self._ranks(symbols[place[j]], symbols[place[j + 1]])
        ends = 4 * np.cumsum(np.add.reduceat(left, first, dtype=np.int64))
        return binaries(symbols[left].astype("<u4"), np.append(0, ends))

    def _learn(self, words: pa.LargeBinaryArray, long: int) -> None:
        """Remember the ids of new words, of which the last ``long`` ones are merged alone."""
        short = len(words) - long
        coded = [self._merged_together(words.slice(i, min(SIDE_BY_SIDE, short - i))) for i in range(0, short, SIDE_BY_SIDE)]
        alone = pa.array(map(self._merged_alone, words.slice(short).to_pylist()), pa.large_binary())
        self.known = pa.concat_arrays([self.known, words])
        self.known_ids = pa.concat_arrays([self.known_ids, *coded, alone])
        self.remembered += len(words)

    def _cut(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Words and special tokens of texts that are not empty, and the first one of each text."""
        parts, firsts, whole = [], [], []
        for text in texts:
            firsts.append(len(parts))
            if self.special_at is None or not self.special_at.search(text):
                parts.append(text)
                continue
            for part in filter(None, self.special_at.split(text)):
                if part in self.special:
                    whole.append(len(parts))
                parts.append(part)
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(p) for p in parts])
        begins = np.append(0, ends[:-1])
        starts = word_starts(points, begins)
        for i in whole:
            starts[begins[i] + 1:ends[i]] = False
        data = joined.encode()
        at = np.flatnonzero(starts)
        texts_at = np.searchsorted(at, begins[firsts])
        if len(data) > len(points):
            at = np.flatnonzero(np.frombuffer(data, np.int8) >= -64)[at]  # bytes that begin a character
        return binaries(data, np.append(at, len(data))), texts_at

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """Packed ids of each text; null counts as empty. Special tokens in it keep their id."""
        if self.remembered > REMEMBERED:
            self._forget()
        full = [t for t in texts if t]
        if not full:
            return [b""] * len(texts)
        words, firsts = self._cut(full)
        coded = words.dictionary_encode()
        words = coded.dictionary
        at = pc.index_in(words, value_set=self.known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(at < 0)
        if len(new):
            long = np.diff(bounds_of(words))[new] > SHORT_WORD
            new = np.concatenate([new[~long], new[long]])
            at[new] = len(self.known) + np.arange(len(new))
            self._learn(words.take(pa.array(new)), int(long.sum()))
        ids = self.known_ids.take(pa.array(at)).take(coded.indices)
        bounds = bounds_of(ids)
        found = iter(binaries(ids.buffers()[2], np.append(bounds[firsts], bounds[-1])).to_pylist())
        return [next(found) if t else b"" for t in texts]

    def encode(self, text: str | None) -> bytes:
        """Packed ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, with a replacement character for broken UTF-8."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


#: Above all ids and ranks: no pair to merge, or a symbol that its left neighbour has taken in.
_NONE = 0x7FFFFFFF


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> ByteBpe:
    """The encoder of a vocabulary, built once in each Python process."""
    return ByteBpe(spec)


def vocabulary(spark: SparkSession, path: str):
    """Broadcast a vocabulary file (its size does not depend on the data)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id",
                     text: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text, and the text that these ids decode to.

    Returns ``key``, ``token_ids`` (binary: little-endian unsigned 32-bit integers) and,
    with ``decode``, ``decoded_text``. A null text counts as empty and has no tokens;
    repeated rows each return a row; other columns are ignored; an empty table returns
    none.
    """
    spec = vocabulary(docs.sparkSession, tokenizer_path)
    kind = docs.schema[key].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODED_ROWS):
                part = batch.slice(start, ENCODED_ROWS)
                ids = bpe.encode_all(part.column(1).to_pylist())
                columns = {key: part.column(0), "token_ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded_text"] = pa.array(map(bpe.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{key}` {kind}, token_ids binary" + ", decoded_text string" * decode
    return in_batches(docs.select(key, text), encoded, schema)
