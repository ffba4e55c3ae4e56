"""Finding benchmark items inside documents, allowing for edits."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20

# Items with fewer characters must occur letter for letter, as whole words.  Those with fewer than MIN_WORDS words, such as
# "yes", say too little to be found inside other text: only a document that equals one matches.
MIN_CHARS = 40
MIN_WORDS = 3

# Characters of benchmark items that tasks search for at once; a larger benchmark takes several searches.
BLOCK_CHARS = 20_000_000


def normal_form(text: str | None) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, chars_per_edit: int) -> list[tuple[int, str]]:
    """``item`` cut into one piece more than its edit budget, each with its offset.

    The budget cannot touch every piece, so wherever the item occurs with that
    many edits, at least one piece occurs unchanged.
    """
    n = len(item) // chars_per_edit + 1
    cuts = [i * len(item) // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str, positions: dict[str, int] | None = None) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where that part ends.

    Myers' method: a column of the edit table is two integers with a bit per character of ``item``.
    """
    if positions is None:
        positions = bit_positions(item)
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, edits = full, 0, len(item)
    best, end = edits, 0
    for i, char in enumerate(text):
        same = positions.get(char, 0)
        across = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (full & ~(across | rises)), rises & across
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        same |= falls
        rises, falls = down | (full & ~(same | up)), up & same
        if edits < best:
            best, end = edits, i + 1
    return best, end


def bit_positions(item: str) -> dict[str, int]:
    positions: dict[str, int] = {}
    for i, char in enumerate(item):
        positions[char] = positions.get(char, 0) | 1 << i
    return positions


class ItemFinder:
    """Finds items of a benchmark in texts; ``items`` are ``(item_id, normal form)``."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT, min_chars: int = MIN_CHARS):
        self.chars_per_edit = chars_per_edit
        self.items = [(i, text, bit_positions(text)) for i, text in items if len(text) >= min_chars]
        self.whole: dict[str, list[int]] = {}
        self.short: list[int] = []
        where: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            if 0 < len(text) < min_chars and len(text.split()) < MIN_WORDS:
                self.whole.setdefault(text, []).append(item_id)
            elif 0 < len(text) < min_chars:
                where.setdefault(text, []).append((-1 - len(self.short), 0))
                self.short.append(item_id)
        for k, (_, text, _) in enumerate(self.items):
            for offset, piece in pieces(text, chars_per_edit):
                where.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        if where:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """``(item_id, edits)`` of each item in the text, at the first place within its budget."""
        text = normal_form(text)
        found = {item_id: 0 for item_id in self.whole.get(text, ())}
        tried: dict[int, int] = {}
        for last, (length, places) in (self.automaton.iter(text) if self.items or self.short else ()):
            for k, offset in places:
                if k < 0:
                    if not (text[last - length:last - length + 1].isalnum() and last >= length or text[last + 1:last + 2].isalnum()):
                        found[self.short[-1 - k]] = 0
                    continue
                item_id, item, positions = self.items[k]
                start = last + 1 - length - offset
                if item_id in found or tried.get(k) == start:
                    continue
                tried[k] = start
                budget = len(item) // self.chars_per_edit
                edits, _ = best_match(item, text[max(0, start - budget):max(0, start + len(item) + budget)], positions)
                if edits <= budget:
                    found[item_id] = edits
        return sorted(found.items())


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
                         min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, item_id, edits)`` for every document that holds a benchmark item.

    Letter case and white space do not matter.  An item matches with at most one
    edit for every ``chars_per_edit`` characters.  Items shorter than ``min_chars`` match without edits, between other
    words, and those of one or two words only as a whole document.  Null and empty items and texts match nothing;
    repeated documents are reported as often as they occur.  Other columns are ignored, and empty tables give no rows.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        patterns = docs.sparkSession.sparkContext.broadcast([(r["item_id"], normal_form(r["text"])) for r in rows])
        part = docs.select("doc_id", "text").mapInPandas(
            _finder(patterns, chars_per_edit, min_chars), f"doc_id {kind}, item_id long, edits int")
        found = part if found is None else found.union(part)
    return found


def _finder(patterns, chars_per_edit: int, min_chars: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = ItemFinder(patterns.value, chars_per_edit, min_chars)
        for batch in batches:
            hits = [(i, item, edits) for i, text in enumerate(batch["text"]) for item, edits in finder.find(text)]
            at = [i for i, _, _ in hits]
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at].array, "item_id": [h[1] for h in hits],
                                "edits": [h[2] for h in hits]})
    return find
