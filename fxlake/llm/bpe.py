"""Byte-level BPE as a streaming transducer with bounded look-ahead.

A merge list lets text far to the right change tokens on the left only
through a chain of overlapping merges.  ``sufficient_lookahead`` computes the
longest such chain, so tokens that end that far before the bytes seen so far
are final and are emitted at once; memory stays constant however long a piece
of text is.  Decoding feeds token bytes through an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

# white space as Unicode's White_Space property has it
SPACES = "\t-\r \x85\xa0  -     　"
# a run of white space with the word after it: tokens never cross from a word into white space
WORDS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
WORD_END = re.compile(f"[^{SPACES}](?=[{SPACES}])")
# the split of byte-level BPE vocabularies, over the letters of ``SHAPES``; \x01 stands between texts
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[a-z]+| ?0+| ?[^\sa-z0\x01]+|\s+(?![^\s\x01])|\s+|\x01")
BLOCK_CHARS = 1 << 16
BLOCK_WORDS = 1 << 16
MEMO_WORDS = 1 << 18
MEMO_CHARS = 48


class Memo(dict):
    """A bounded table of results for short words; emptied when full."""

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, word: str):
        value = self.make(word)
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = value
        return value


class WordTable(dict):
    """A bounded table of results for words; those of all unseen words of a block are made together."""

    def __init__(self, make: Callable[[list[str]], Iterable]):
        super().__init__()
        self.make = make

    def look_up(self, words: list[str]) -> list:
        new = set(words).difference(self)
        if len(self) + len(new) > MEMO_WORDS:
            self.clear()
            new = set(words)
        new = list(new)
        self.update(zip(new, self.make(new)))
        found = list(map(self.__getitem__, words))
        for word in new:
            if len(word) > MEMO_CHARS:
                del self[word]
        return found


SPLIT = pre_tokenizers.ByteLevel(add_prefix_space=False)


class _Shapes(dict):
    """Character classes as plain letters: a letter, 0 digit, white space, ! other."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = unicodedata.category(char)[0]
        if unicodedata.category(char) == "Cn":  # perhaps assigned in the tokenizers library's newer tables
            kind = next((k for k, sample in (("L", "a"), ("N", "1")) if len(SPLIT.pre_tokenize_str(sample + char)) == 1), "C")
        if re.match(f"[{SPACES}]", char):
            out = " " if char == " " else "\n"
        elif kind == "L":
            out = char if char in "stremvld" else "a"
        else:
            out = "0" if kind == "N" else "'" if char == "'" else "!"
        self[code] = out
        return out


SHAPES = _Shapes()


def pieces(text: str) -> Iterator[str]:
    """The pieces within which byte-level BPE merges."""
    for m in PIECES.finditer(text.translate(SHAPES)):
        yield text[m.start():m.end()]


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes after a position that can still change the tokens before it.

    Suppose two texts agree up to a position.  A merge (u, v) that happens
    across it in one of them only moves the point up to which they agree left
    by len(u).  The next such merge comes later in the list, and its right part
    begins with what stood there, so it has u on its left edge.  The largest sum of
    len(u) over such a chain is enough.
    """
    left: dict[bytes, bytes] = {}
    reach: dict[bytes, int] = {}
    most = 1
    for u, v in merges:
        far, edge = 0, v
        while edge:
            far = max(far, reach.get(edge, 0))
            edge = left.get(edge, b"")
        far += len(u)
        reach[u] = max(reach.get(u, 0), far)
        left.setdefault(u + v, u)
        most = max(most, far)
    return most


class ByteBpe:
    """Encoder and decoder for a byte-level BPE ``tokenizer.json`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        vocab = model["vocab"]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        self.no_rank = len(self.merges)
        self.byte_ids = [0] * 256
        for char, byte in letters.items():
            self.byte_ids[byte] = vocab[char]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = {i: raw(t) for t, i in vocab.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead((raw(a), raw(b)) for a, b in pairs)
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(names)})") if names else None
        self._pair_tables(vocab)
        self.words = WordTable(self.encode_words)

    def merge(self, data: bytes) -> list[int]:
        """Token ids of ``data``: the earliest merge in the list first, left to right."""
        rank_of, none = self.ranks.get, self.no_rank
        ids = [self.byte_ids[b] for b in data]
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != none:
            joined, i = self.merges[rank][2], ranks.index(rank)
            ids[i:i + 2] = [joined]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], joined), none)
            if i < len(ranks):
                ranks[i] = rank_of((joined, ids[i + 1]), none)
        return ids

    def _pair_tables(self, vocab: dict[str, int]) -> None:
        """Merges as arrays for ``merge_all``; the id after the last one stands between pieces."""
        self.between = max([*vocab.values(), *self.special.values()]) + 1
        pairs = np.array([(a * (self.between + 1) + b, rank) for (a, b), rank in self.ranks.items()] or [(0, self.no_rank)], np.int64)
        self.pair_keys, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.joined = np.array([joined for _, _, joined in self.merges], np.int64)
        self.first_ids = np.array([*self.byte_ids, self.between], np.int64)
        a, b = np.divmod(np.arange(257 * 257), 257)
        self.first_ranks = self._ranks_of(self.first_ids[a], self.first_ids[b])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * (self.between + 1) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.no_rank)

    def merge_all(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many short pieces, end to end, and the number of tokens of each.

        ``text`` has the bytes of all pieces, ``lengths`` the bytes of each.
        Gives what ``merge`` gives: every pass does the next merge of each piece
        that still has one.
        """
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        lengths = lengths + 1
        ends = np.cumsum(lengths)
        data = np.full(int(ends[-1]), 256, np.int64)
        inside = np.ones(len(data), bool)
        inside[ends - 1] = False
        data[inside] = text
        out, is_token = np.zeros(len(data), np.int32), np.zeros(len(data), bool)
        ids, place, starts = self.first_ids[data], np.arange(len(data)), ends - lengths
        ranks = self.first_ranks[data * 257 + np.roll(data, -1)]
        while len(ids):
            best = np.minimum.reduceat((ranks << 32) + np.arange(len(ids)), starts)
            going = best >> 32 < self.no_rank
            at = best[going] & (1 << 32) - 1
            ids[at] = self.joined[best[going] >> 32]
            sizes = np.diff(starts, append=len(ids))
            stays = np.repeat(going, sizes)
            done = ~stays
            out[place[done]], is_token[place[done]] = ids[done], ids[done] != self.between
            ranks[at - 1] = self._ranks_of(ids[at - 1], ids[at])
            ranks[at] = self._ranks_of(ids[at], ids[at + 2])
            stays[at + 1] = False
            ids, place, ranks = ids[stays], place[stays], ranks[stays]
            starts = np.cumsum(sizes[going] - 1) - (sizes[going] - 1)
        return out[is_token], np.add.reduceat(is_token, ends - lengths, dtype=np.int64)

    def stream(self, blocks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece given in blocks, each emitted once it is final."""
        held = b""
        for block in blocks:
            held += block
            stable = len(held) - self.lookahead
            if stable <= 0:
                continue
            end = 0
            for token in self.merge(held):
                if end + len(self.token_bytes[token]) > stable:
                    break
                end += len(self.token_bytes[token])
                yield token
            held = held[end:]
        yield from self.merge(held)

    def piece(self, data: bytes) -> Iterator[int]:
        step = 2 * self.lookahead
        if len(data) <= step:
            return iter(self.merge(data))
        return self.stream(data[i:i + step] for i in range(0, len(data), step))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit integers; a special token has its own id."""
        alone = {i: word for i, word in enumerate(words) if len(word) > MEMO_CHARS or word in self.special}
        short = [word for i, word in enumerate(words) if i not in alone] if alone else words
        # all short words in one text, each closed by a mark that is a piece and a token of its own
        starts = np.cumsum([0, *map(len, PIECES.findall("".join([word.translate(SHAPES) + "\x01" for word in short])))])
        marks = np.searchsorted(starts, np.cumsum([len(word) + 1 for word in short], dtype=np.int64) - 1)
        data = np.frombuffer("".join([word + "\x01" for word in short]).encode(), np.uint8)
        chars = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ids, sizes = self.merge_all(data, np.diff(chars[starts]))
        raw, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(sizes)[marks]).tolist()
        found = [raw[a:b - 4] for a, b in zip([0, *ends], ends)]
        for i, word in alone.items():  # in ascending order
            tokens = [self.special[word]] if word in self.special else (t for p in pieces(word) for t in self.piece(p.encode()))
            found.insert(i, np.fromiter(tokens, "<i4").tobytes())
        return found

    def split(self, text: str) -> list[str]:
        """The text cut around the special tokens written in it, which take the odd places."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return [text]
        return self.special_pattern.split(text)

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of whole texts; special tokens written in them become their ids."""
        found: list[list[bytes]] = []
        words: list[str] = []
        marks: list[tuple[int, int]] = []  # text and number of its words, in order

        def look_up() -> None:
            ids, start = self.words.look_up(words), 0
            for i, n in marks:
                found[i].append(b"".join(ids[start:start + n]))
                start += n
            words.clear()
            marks.clear()

        for i, text in enumerate(texts):
            found.append([])
            for k, part in enumerate(self.split(text)):
                for block in [[part]] if k % 2 else word_blocks(part):
                    words += block
                    marks.append((i, len(block)))
                    if len(words) >= BLOCK_WORDS:
                        look_up()
        look_up()
        return [np.frombuffer(b"".join(ids), "<i4") for ids in found]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, replacing bytes that are no UTF-8."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        step, table = BLOCK_CHARS, self.token_bytes
        out = [decoder.decode(b"".join(map(table.__getitem__, ids[i:i + step].tolist())))
               for i in range(0, len(ids), step)]
        return "".join(out) + decoder.decode(b"", True)


def word_blocks(text: str) -> Iterator[list[str]]:
    """The text's words in blocks, each cut where a word ends."""
    start = 0
    while start < len(text):
        cut = WORD_END.search(text, start + BLOCK_CHARS)
        end = cut.end() if cut else len(text)
        yield WORDS.findall(text, start, end)
        start = end


@functools.lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The tokenizer of a file, read once in each worker process."""
    return ByteBpe(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of each text as ``array<int>``; null and empty texts give an empty array.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` file that
    every executor can open.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        found = bpe.encode_all(t.as_py() or "" for t in texts)
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of each ``array<int>`` of token ids; a null array or id counts as empty."""
    @F.arrow_udf("string")
    def texts(tokens: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        return pa.array([bpe.decode(t.values.drop_null().to_numpy(zero_copy_only=False) if t.is_valid else np.zeros(0, int))
                         for t in tokens], pa.string())

    return texts(ids)
