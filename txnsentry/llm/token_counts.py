"""Token counts that follow edits without encoding a whole text again.

A text is cut where a word ends and white space begins, places that no token
crosses. The pieces are the leaves of a tree of sums of characters and tokens.
An edit finds its leaves by descending the tree, encodes them and a neighbour
where it touches their edge, and corrects the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.secret_scan import match_positions
from txnsentry.llm.storage import documents, tokenizer_json
from txnsentry.llm.tokenizing import OTHER_SPACE, PieceEncoder, shared_encoder

SPACE = f" \n{OTHER_SPACE}"
LEAF = re.compile(f"(?:[{SPACE}]*[^{SPACE}]+){{1,48}}(?:[{SPACE}]+\\Z)?|[{SPACE}]+")
# An address begins where nothing before it could belong to it, so long runs of letters are read once.
CONTACT = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+|\+?[0-9][0-9 ()-]{7,}[0-9]"
COUNTS = "doc_id long, n_tokens long, edited_tokens long, n_edits long, n_chars long, encoded_chars long"


class TokenTree:
    """A text's leaves and their sums; ``sums[1]`` holds the text's characters and tokens."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.leaves, tokens = leaves or [""], tokens or [0]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(tokens)] = [(len(leaf), n) for leaf, n in zip(self.leaves, tokens)]
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2
        self.encoded = 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf with the character at ``position`` (or the last one with any), and where it begins."""
        node, begin = 1, 0
        position = min(position, int(self.sums[1, 0]) - 1)
        while node < self.width:
            node *= 2
            if position >= begin + self.sums[node, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return max(node - self.width, 0), begin

    def edit(self, start: int, end: int, new: str, encoder: PieceEncoder) -> None:
        """Replace the characters from ``start`` up to ``end``."""
        if not self.sums[1, 0]:
            first, last, begin = 0, 0, 0
        else:
            # One character either side, as it decides with the new text whether the edge still parts tokens.
            first, begin = self._leaf_at(max(start - 1, 0))
            last, _ = self._leaf_at(end)
        text = "".join(self.leaves[first:last + 1])
        text = text[:start - begin] + new + text[end - begin:]
        self.encoded += len(text)
        self.leaves[first:last + 1] = [text] + [""] * (last - first)
        self._set(first, len(text), len(next(encoder.encode(pa.array([text])))))
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        change = np.array([chars, tokens]) - self.sums[node]
        while node and change.any():
            self.sums[node] += change
            node //= 2


def trees(texts: list[str], encoder: PieceEncoder) -> list[TokenTree]:
    leaves = [LEAF.findall(text) for text in texts]
    flat = pa.array([leaf for own in leaves for leaf in own], pa.large_string())
    counts = iter([len(ids) for ids in encoder.encode(flat)])
    return [TokenTree(own, [next(counts) for _ in own]) for own in leaves]


def count_through_edits(docs: DataFrame, edits: Column, tokenizer_text: str) -> DataFrame:
    """Tokens of each text before and after its edits, and how many characters had to be encoded again.

    ``edits`` is an array of ``(start, end, new)`` in code points of the
    original text; they must not overlap. Null texts are empty; null edits are
    none; repeated rows are counted each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_text)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                docs, texts, changes = (c.to_pylist() for c in batch.slice(a, 500).columns)
                rows = []
                for doc, text, tree, own in zip(docs, texts, trees(texts, encoder), changes):
                    before = tree.tokens
                    for change in sorted(own or [], key=lambda e: -e["start"]):
                        tree.edit(change["start"], change["end"], change["new"], encoder)
                    rows.append((doc, before, tree.tokens, len(own or []), len(text), tree.encoded))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "n_tokens", "edited_tokens", "n_edits", "n_chars", "encoded_chars"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text, edits.alias("edits")).mapInArrow(run, COUNTS)


def contact_edits(text: Column) -> Column:
    """Edits that put a short mark in the place of e-mail addresses and telephone numbers."""
    gaps = F.split(text, CONTACT, -1)
    found = F.when(text.rlike(CONTACT), match_positions(gaps, F.regexp_extract_all(text, F.lit(CONTACT), F.lit(0))))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("[contact]").alias("new")))


def counts_with_contacts_masked(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all stored documents before and after masking contact data."""
    return count_through_edits(documents(spark, base), contact_edits(F.col("text")), tokenizer_json("byte_bpe_50k.json"))
