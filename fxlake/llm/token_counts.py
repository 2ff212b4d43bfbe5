"""Token counts from a finite-state transducer, without making token lists.

The transducer reads a text word by word (white space and the word after it).
Each transition emits the number of tokens that it completes; transitions are
compiled from the merge list when first taken.  A chunk of text maps the state
before it to a state after it and a count.  The only state is the text of the
word left open, so the map of a chunk is its first word's rest, the tokens of
its whole words and its open last word.  Maps of neighbouring chunks compose,
and composing is associative: chunks are counted on their own and combined by a
prefix scan.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.llm.bpe import WORD_END, WORDS, WordTable, load

CHUNK_CHARS = 1 << 16
#: Chunks, of any texts, whose maps are made together.
GROUP_CHARS = 1 << 19


class ChunkMap(NamedTuple):
    """What a chunk does to the open word before it.

    ``first`` ends that word and ``last`` stays open; between them lie
    ``tokens`` tokens.  A chunk in which no word ends has ``last`` None and
    only lengthens the open word by ``first``.
    """

    first: str
    tokens: int = 0
    last: str | None = None


class CountingTransducer:
    """Counts the tokens that a byte-level BPE ``tokenizer.json`` file gives."""

    def __init__(self, path: str):
        self.bpe = load(path)
        self.transitions = WordTable(self._compile)

    def _compile(self, words: list[str]) -> list[int]:
        """Tokens emitted by the transition over each whole word."""
        return [len(ids) // 4 for ids in self.bpe.encode_words(words)]

    def emits(self, word: str) -> int:
        return self.transitions.look_up([word])[0]

    def chunks(self, texts: list[str]) -> list[ChunkMap]:
        """The map of each chunk, whatever comes before and after it."""
        cuts = [WORD_END.search(text) for text in texts]
        words = [WORDS.findall(text, cut.end()) if cut else [] for text, cut in zip(texts, cuts)]
        counts, start, maps = self.transitions.look_up([w for found in words for w in found[:-1]]), 0, []
        for text, cut, found in zip(texts, cuts, words):
            if cut is None:
                maps.append(ChunkMap(text))
                continue
            end = start + len(found) - 1
            maps.append(ChunkMap(text[:cut.end()], sum(counts[start:end]), found[-1]))
            start = end
        return maps

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read as one."""
        if a.last is None:
            # the end of a word may lie between the two
            return self._joined(a.first, b)
        middle = self._joined(a.last, b)
        if middle.last is None:
            return ChunkMap(a.first, a.tokens, middle.first)
        return ChunkMap(a.first, a.tokens + self.emits(middle.first) + middle.tokens, middle.last)

    def _joined(self, open_word: str, b: ChunkMap) -> ChunkMap:
        cut = WORD_END.search(open_word + b.first)
        if cut is None or cut.end() == len(open_word) + len(b.first):
            return ChunkMap(open_word + b.first, b.tokens, b.last)
        first, rest = (open_word + b.first)[:cut.end()], (open_word + b.first)[cut.end():]
        if b.last is None:
            return ChunkMap(first, 0, rest)
        return ChunkMap(first, self.emits(rest) + b.tokens, b.last)

    def count_all(self, texts: Iterable[str]) -> list[int]:
        """Tokens of whole texts; a special token written in one counts as one."""
        totals: list[int] = []
        chunks: list[str] = []
        marks: list[tuple[int, int]] = []  # text and number of chunks of each part without special tokens

        def add_up() -> None:
            maps, start, whole = self.chunks(chunks), 0, []
            for _, n in marks:
                level = maps[start:start + n]
                while len(level) > 1:  # one level of the scan's tree
                    level = [functools.reduce(self.compose, level[i:i + 2]) for i in range(0, len(level), 2)]
                whole += level
                start += n
            ends = self.transitions.look_up([w for m in whole for w in (m.first, m.last or "")])
            for (i, _), m, first, last in zip(marks, whole, ends[::2], ends[1::2]):
                totals[i] += first + m.tokens + last
            chunks.clear()
            marks.clear()

        held = 0
        for i, text in enumerate(texts):
            parts = self.bpe.split(text)
            totals.append(len(parts) // 2)
            for part in filter(None, parts[::2]):
                cut = [part[k:k + CHUNK_CHARS] for k in range(0, len(part), CHUNK_CHARS)]
                chunks += cut
                marks.append((i, len(cut)))
                held += len(part)
                if held >= GROUP_CHARS:
                    add_up()
                    held = 0
        add_up()
        return totals

    def count(self, text: str) -> int:
        return self.count_all([text])[0]


@functools.lru_cache(maxsize=4)
def transducer(path: str) -> CountingTransducer:
    """The transducer of a file, made once in each worker process."""
    return CountingTransducer(path)


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text as ``bigint``; 0 for null and empty texts.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` file that
    every executor can open.
    """
    @F.arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(transducer(tokenizer).count_all(t.as_py() or "" for t in texts), pa.int64())

    return counts(text)
