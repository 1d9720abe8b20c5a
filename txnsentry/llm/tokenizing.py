"""Exact token ids at corpus speed: every distinct word piece is encoded once per worker.

Byte-level and word-level BPE never join characters across a change from
non-space to space, so a text's ids are the ids of its space-separated pieces
one after the other. Arrow splits the texts and finds the distinct pieces, the
tokenizers library encodes those not seen before, and NumPy puts the ids in
the order of the text. A tokenizer that works otherwise gets whole texts.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space without the plain space and the line feed.
OTHER_SPACE = "\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SLICE_BYTES = 1_500_000
CACHED_PIECES = 700_000


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Stretches of consecutive texts of about ``size`` bytes together; a longer text is alone or last in its own."""
    parts = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = (np.flatnonzero(np.diff(parts)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        if a < b:
            yield texts[a:b]


class PieceEncoder:
    """Token ids of texts, equal to those of the whole text encoded without special tokens."""

    def __init__(self, tokenizer_text: str, cached_pieces: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_text)
        self.tokenizer.encode_special_tokens = True
        self.cached_pieces = cached_pieces
        probe = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")] \
            if self.tokenizer.pre_tokenizer else []
        self.kind = {("a", "b"): "words", ("a", "Ġb"): "space-led"}.get(tuple(probe), "whole")
        if self.kind != "whole":
            self.visible = self._visible_bytes()
            self.lowers = self._encode_raw(["ABC"]) == self._encode_raw(["abc"])
            self.ends = dict(zip(".,", self._encode_raw([".", ","])))
        self._forget()

    def _visible_bytes(self) -> dict[int, str]:
        """The character that stands for each byte of UTF-8 text in the vocabulary, as the tokenizer itself shows it."""
        shown = {}
        for char in map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x100)]):
            (piece, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(char)
            shown.update(zip(char.encode(), piece))
        (piece, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[:1]
        return shown | ({0x20: piece[0]} if self.kind == "space-led" else {})

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.starts = np.zeros(1024, np.int64)
        self.lengths = np.zeros(1024, np.int64)
        self.ids = np.zeros(4096, np.uint32)
        self.met_again = np.zeros(1024, bool)
        self.used = 0

    def _forget_rare(self) -> None:
        """Keep the pieces that came up again since the last time, unless they are most of the table."""
        kept = np.flatnonzero(self.met_again[:len(self.slots)])
        if 2 * len(kept) > self.cached_pieces:
            return self._forget()
        sizes = self.lengths[kept]
        ends = np.cumsum(sizes)
        self.ids = self.ids[np.repeat(self.starts[kept] - ends + sizes, sizes) + np.arange(sizes.sum())]
        self.starts, self.lengths, self.used = ends - sizes, sizes, len(self.ids)
        # Slots follow the order in which the pieces were added.
        self.slots = dict(zip(compress(self.slots, self.met_again.tolist()), range(len(kept))))
        self.met_again = np.zeros(len(kept), bool)

    def _encode_raw(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Plain words go straight to the vocabulary's merges; the rest also through the text rules."""
        tokenize, visible = self.tokenizer.model.tokenize, self.visible
        found: list[list[int] | None] = [None] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            plain = _PLAIN_WORD.fullmatch(piece)
            if plain:
                word = piece if self.kind == "space-led" else plain[1].lower() if self.lowers else plain[1]
                end = plain[2]
                if end and self.kind == "space-led":
                    word = piece[:-1]
                found[i] = [t.id for t in tokenize(word.encode().decode("latin-1").translate(visible))]
                if end:
                    found[i] += self.ends[end]
            else:
                rest.append(i)
        for i, ids in zip(rest, self._encode_raw([pieces[i] for i in rest])):
            found[i] = ids
        return found

    def _slots_of(self, pieces: list[str]) -> np.ndarray:
        """Places of the pieces in the tables of starts and lengths; unseen ones are encoded first."""
        if len(self.slots) > self.cached_pieces:
            self._forget_rare()
        found = list(map(self.slots.get, pieces))
        self.met_again[[s for s in found if s is not None]] = True
        new = list(dict.fromkeys(p for p, s in zip(pieces, found) if s is None))
        if new:
            encoded = self._encode_pieces(new)
            sizes = np.fromiter(map(len, encoded), np.int64, len(new))
            flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
            first, end = len(self.slots), self.used + len(flat)
            self.ids = _room(self.ids, end)
            self.starts = _room(self.starts, first + len(new))
            self.lengths = _room(self.lengths, first + len(new))
            self.met_again = _room(self.met_again, first + len(new))
            self.ids[self.used:end] = flat
            self.starts[first:first + len(new)] = self.used + np.cumsum(sizes) - sizes
            self.lengths[first:first + len(new)] = sizes
            self.used = end
            self.slots.update(zip(new, range(first, first + len(new))))
            found = list(map(self.slots.__getitem__, pieces))
        return np.array(found, np.int64)

    def _assemble(self, codes: np.ndarray, pieces: list[str], offsets: np.ndarray) -> Iterator[np.ndarray]:
        slots = self._slots_of(pieces)[codes]
        sizes = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[slots] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[offsets]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[a:b]

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self.kind == "words":
            spaced = pc.replace_substring(texts, "\n", " ")
        else:
            # A NUL marks the piece that begins the text and has no space before it; each line feed gets a
            # space before it that belongs to the cut, not to the text.
            mark, none = pa.scalar("\0", pa.large_string()), pa.scalar("", pa.large_string())
            spaced = pc.binary_join_element_wise(mark, pc.replace_substring(texts, "\n", " \n"), none)
        split = pc.split_pattern(spaced, " ")
        distinct = split.flatten().dictionary_encode()
        pieces = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.kind == "space-led":
            pieces = [p[1:] if p[:1] == "\0" else p if p[:1] == "\n" else " " + p for p in pieces]
        offsets = split.offsets.to_numpy()
        yield from self._assemble(distinct.indices.to_numpy(), pieces, offsets - offsets[0])

    def _encode_spaced(self, text: str) -> np.ndarray:
        """Ids of a text with runs of white space: each run stays with the word after it."""
        pieces = _PIECES.findall(text)
        return next(self._assemble(np.arange(len(pieces)), pieces, np.array([0, len(pieces)])))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text in turn; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.kind == "whole":
            for i in range(0, len(texts), 64):
                for ids in self._encode_raw(texts[i:i + 64].to_pylist()):
                    yield np.array(ids, np.uint32)
            return
        odd = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False) \
            if self.kind == "space-led" else np.zeros(len(texts), bool)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        cuts = np.flatnonzero((np.diff(sizes) > 0) | (odd[1:] != odd[:-1])) + 1 if len(texts) else []
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            if a < b and odd[a]:
                yield from map(self._encode_spaced, texts[a:b].to_pylist())
            elif a < b:
                yield from self._encode_slice(texts[a:b])


# One word of Latin letters (the space or nothing before it), perhaps with a full stop or comma.
_PLAIN_WORD = re.compile(" ?([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_PIECES = re.compile(f"[ \n{OTHER_SPACE}]*[^ \n{OTHER_SPACE}]+|[ \n{OTHER_SPACE}]+")
_IRREGULAR = f"[ \n][ \n]|[\\x00{OTHER_SPACE}]"


def _room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


@functools.lru_cache(maxsize=2)
def shared_encoder(tokenizer_text: str, cached_pieces: int = CACHED_PIECES) -> PieceEncoder:
    """The worker process's encoder, kept between tasks."""
    return PieceEncoder(tokenizer_text, cached_pieces)
