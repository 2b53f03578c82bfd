"""Byte-level BPE encoding by a walk over the trie of a text's distinct words.

The encoding of a word's prefix is fixed by its last token and the encoding of what
stands before that token.  One remembered token per trie node is therefore enough, and
a prefix that many words share is encoded once.  Which token ends a prefix is decided
by pairs: tokens stand next to each other in an encoding only if merging the bytes of
both gives those two tokens again.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# Unicode white space, and the word pattern of byte-level BPE vocabularies.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                     rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Pieces that the word pattern never joins: one optional space and what follows it, or white space.
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
REMEMBERED_PIECES = 500_000
REMEMBERED_PAIRS = 200_000
TEXTS_AT_ONCE = 400


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write a printable byte as itself, the others as letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Tokenizer:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = _byte_of_letter()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        model = data["model"]
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()
                    if token not in {a["content"] for a in data["added_tokens"]}}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.added = {a["content"]: a["id"] for a in data["added_tokens"]}
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in data["added_tokens"]):
            raise ValueError("added tokens that absorb white space or need word borders are not supported")
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.bytes_of = np.empty(1 + max(*self.ids.values(), *self.added.values()), object)
        for token, i in [*self.ids.items(), *((content.encode(), i) for content, i in self.added.items())]:
            self.bytes_of[i] = token
        self.packed_added = {content: i.to_bytes(4, "little") for content, i in self.added.items()}
        self.pieces = dict(self.packed_added)
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.whole = functools.lru_cache(None)(lambda token: self.merged(token) == [token])
        self.follows: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of ``data`` by plain repeated merging of the pair of lowest rank."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stable(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding; an empty ``left`` is a word's start.

        Takes the merges that built both tokens back, the latest first.  If the pieces that
        then meet at the border would have merged before that step, or in the same step
        further left, the two tokens never come about.
        """
        if not self.whole(right):
            return False
        before, undone_right = len(self.ranks), False
        while left:
            rank = self.ranks.get((left, right), len(self.ranks))
            if rank < before or rank == before and undone_right and rank < len(self.ranks):
                return False
            left_rank, _, left_tail = self.made.get(left, (-1, b"", b""))
            right_rank, right_head, _ = self.made.get(right, (-1, b"", b""))
            if left_rank == right_rank == -1:
                break
            before, undone_right = max(left_rank, right_rank), right_rank >= left_rank
            left, right = (left, right_head) if undone_right else (left_tail, right)
        return True

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each distinct word with its ids, as little-endian unsigned 32-bit integers.

        Sorted words visit their trie depth first: what the previous word shares with the
        next one is the path that stays.  ``last[n]`` is the last token of the first ``n``
        bytes.  Exactly one token fits at each place, so the shortest are tried first.
        """
        packed, follows, last, before = self.packed, self.follows, [b""], b""
        for word in sorted(words):
            del last[len(os.path.commonprefix((before, word))) + 1:]
            for end in range(len(last), len(word) + 1):
                for start in range(end - 1, -1, -1):
                    token = word[start:end]
                    if token in packed:
                        pair = last[start], token
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self.stable(*pair)
                        if fits:
                            last.append(token)
                            break
            found, end = [], len(word)
            while end:
                found.append(packed[last[end]])
                end -= len(last[end])
            found.reverse()
            yield word, b"".join(found)
            before = word
        if len(follows) > REMEMBERED_PAIRS:
            follows.clear()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text, packed; a NULL text has none."""
        texts = ["" if t is None else t for t in texts]
        parts = [self.added_pattern.split(t) if any(a in t for a in self.added) else [t] for t in texts]
        cut = [list(chain.from_iterable([part] if part in self.added else PIECE.findall(part) for part in text))
               for text in parts]
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces = dict(self.packed_added)
        new = set().union(*cut).difference(self.pieces)
        words = {piece: [piece.encode()] if piece.removeprefix(" ").isalpha() else [w.encode() for w in WORD.findall(piece)]
                 for piece in new}
        known = dict(self.encode_words(set(chain.from_iterable(words.values()))))
        self.pieces.update((piece, known[ws[0]] if len(ws) == 1 else b"".join([known[w] for w in ws]))
                           for piece, ws in words.items())
        return [b"".join(map(self.pieces.__getitem__, text)) for text in cut]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = self.bytes_of[np.frombuffer(packed, dtype="<u4")]
        return b"".join(tokens.tolist()).decode("utf-8", "replace")


@functools.lru_cache(1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


class Codec:
    """Adds encoded and decoded columns to a table, with one tokenizer file.

    The driver reads the file (a few MB) and ships it to the executors.  A worker keeps
    the tokenizer and the ids of the pieces it has met, a bounded number of them, and
    takes ``TEXTS_AT_ONCE`` rows at a time, so its memory does not grow with the table.
    NULL and empty texts have no tokens and decode to an empty text.  Other columns stay;
    one named like an added column is replaced.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self.definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(self, docs: DataFrame, text: str = "text", token_ids: str = "token_ids") -> DataFrame:
        """``docs`` with the token ids of ``text`` as binary, four little-endian bytes each."""
        return self._added(docs, text, {token_ids: "binary"}, lambda tokenizer, texts: [tokenizer.encode(texts)])

    def decode(self, docs: DataFrame, token_ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
        """``docs`` with the text of packed ``token_ids``."""
        return self._added(docs, token_ids, {decoded: "string"},
                           lambda tokenizer, packed: [[tokenizer.decode(p or b"") for p in packed]])

    def round_trip(self, docs: DataFrame, text: str = "text", token_ids: str = "token_ids",
                   decoded: str = "decoded") -> DataFrame:
        """``docs`` with both the token ids of ``text`` and the text they decode to, made in one worker."""
        def both(tokenizer: Tokenizer, texts: list[str | None]) -> list[list]:
            packed = tokenizer.encode(texts)
            return [packed, list(map(tokenizer.decode, packed))]

        return self._added(docs, text, {token_ids: "binary", decoded: "string"}, both)

    def _added(self, docs: DataFrame, source: str, columns: dict[str, str],
               work: Callable[[Tokenizer, list], list[list]]) -> DataFrame:
        definition = self.definition
        kept = [name for name in docs.columns if name not in columns]
        schema = docs.select(kept).schema
        for name, kind in columns.items():
            schema = schema.add(name, kind)
        types = [pa.binary() if kind == "binary" else pa.string() for kind in columns.values()]

        def batches_with_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _tokenizer(definition.value)
            for batch in batches:
                for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    rows = batch.slice(start, TEXTS_AT_ONCE)
                    made = work(tokenizer, rows.column(source).to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(name) for name in kept), *map(pa.array, made, types)], schema.names)

        return docs.mapInArrow(batches_with_columns, schema)
