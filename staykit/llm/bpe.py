"""Byte-level BPE over whole texts by joining the encodings of their halves.

A text is halved until its parts are short enough to encode at once, and
neighbouring parts are joined by encoding a window around the cut anew.  Two facts tell how far the
window must grow.  No piece of the split pattern runs from a visible character into a following space, so a
token that begins with a space after one that ends visibly is the same in any context: the tokens outside a window with
such ends are final.  Inside one long piece, a row of tokens is the encoding of its bytes exactly if
every two neighbours encode to themselves; so there the window grows until the tokens at both of its ends agree
with those outside.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame

from staykit.llm.batches import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longest part, in characters or bytes, that is encoded at once.
LEAF = 1024

SEAM = regex.compile(r"[!-~\w](?=[ \n])")
LAST_SEAM = regex.compile(SEAM.pattern, regex.REVERSE)
PIECES = regex.compile(PATTERN)


class TreeEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file, given as bytes."""

    def __init__(self, rank_file: bytes, leaf: int = LEAF):
        rows = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.base = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf
        self.ends_visibly = {rank for token, rank in ranks.items() if 0x21 <= token[-1] <= 0x7E}
        self.begins_blank = {rank for token, rank in ranks.items() if token[0] in b" \n"}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, as encoding it in one go would give them."""
        if len(text) <= self.leaf:
            return self.base.encode_ordinary(text)
        middle = len(text) // 2
        after, before = SEAM.search(text, middle, len(text) - 1), LAST_SEAM.search(text, 0, middle)
        if after and before:
            return self._join_halves(self.encode(text[:middle]), self.encode(text[middle:]))
        if seam := after or before:
            return self.encode(text[:seam.end()]) + self.encode(text[seam.end():])
        return self._encode_pieces(text)

    def _join_halves(self, left: list[int], right: list[int]) -> list[int]:
        low, high = len(left) - 1, 1
        while low > 0 and not (left[low] in self.begins_blank and left[low - 1] in self.ends_visibly):
            low -= 1
        while high < len(right) and not (right[high] in self.begins_blank and right[high - 1] in self.ends_visibly):
            high += 1
        window = self.base.decode_bytes(left[low:] + right[:high]).decode()
        return left[:low] + self._encode_window(window) + right[high:]

    def _encode_window(self, text: str) -> list[int]:
        return self.base.encode_ordinary(text) if len(text) <= self.leaf else self._encode_pieces(text)

    def _encode_pieces(self, text: str) -> list[int]:
        return [token for piece in PIECES.findall(text) for token in self._encode_piece(piece.encode())]

    def _encode_piece(self, piece: bytes) -> list[int]:
        if len(piece) <= self.leaf:
            return self.base._encode_single_piece(piece)
        middle = len(piece) // 2
        return self._join(self._encode_piece(piece[:middle]), self._encode_piece(piece[middle:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        before, after = 1, 1
        while True:
            window = self.base._encode_single_piece(self.base.decode_bytes(left[-before:] + right[:after]))
            left_holds = before >= len(left) or self._stable(left[-before - 1], window[0])
            right_holds = after >= len(right) or self._stable(window[-1], right[after])
            if left_holds and right_holds:
                return left[:-before] + window + right[after:]
            before, after = before * (1 if left_holds else 2), after * (1 if right_holds else 2)

    def _stable(self, first: int, second: int) -> bool:
        return self.base._encode_single_piece(self.base.decode_bytes([first, second])) == [first, second]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids: those of each half, one after the other."""
        if len(ids) <= self.leaf:
            return self.base.decode_bytes(ids)
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def encode_texts(docs: DataFrame, rank_file: bytes, with_ids: bool = True) -> DataFrame:
    """``(doc_id, n_tokens, ids, ids_sha256, decoded_sha256)`` of every text.

    ``rank_file`` is the content of a rank file, which is small and of fixed size.
    A null text is encoded as the empty text.  The first digest is of the ids as little-endian
    unsigned 32-bit integers, the second of the bytes decoded from them.
    ``with_ids=False`` leaves out the ids themselves.  Other columns are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TreeEncoder(rank_file)
        for batch in small_batches(batches):
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text or "")
                packed = np.array(ids, dtype="<u4")
                rows.append((len(ids), packed.astype("int32") if with_ids else None,
                             hashlib.sha256(packed.tobytes()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out if with_ids else out.drop(columns="ids")

    ids = "ids array<int>, " if with_ids else ""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        encode, f"doc_id {kind}, n_tokens long, {ids}ids_sha256 string, decoded_sha256 string")
