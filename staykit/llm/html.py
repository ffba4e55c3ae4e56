"""Main text of web pages, chosen by how much text their tag paths hold."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())

# Elements that never hold an article's own text.
CHROME = frozenset("""nav header footer aside form script style noscript template button select option textarea
    iframe svg canvas object dialog menu head title""".split())

# Names in class, id or role that mark a page's furniture, alone or before a hyphen or underscore.
FURNITURE = re.compile(r"""(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?
    |footer|gdpr|header|masthead|menu|modal|nav\w*|newsletter|notice|notification|paywall|popup|promo\w*|related|replies
    |search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_]\w*)*""", re.I | re.X)

# Elements that close an open element of the second kind when they begin.
CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}

CONTAINERS = ("article", "main")

# Names of what readers write, which may be longer than the article.
TALK = re.compile(r"(?:comments?|replies)(?:[-_]\w*)*", re.I)


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A wrapper may itself stand in a wrapper; so many around each other are opened.
NESTED_WRAPPERS = 10


@dataclass
class Block:
    """Text between two block-level tags, and the number of the path of elements that it lies in."""

    path: int
    text: str


@dataclass
class Paths:
    """The tag paths of a page: each has the number of the path one element shorter, which is smaller, and its last tag.

    Path 0 is the page itself.
    """

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)

    def below(self, path: int, tag: str, label: str) -> int:
        number = self.numbers.setdefault((path, label), len(self.tag))
        if number == len(self.tag):
            self.parent.append(path)
            self.tag.append(tag)
        return number

    def sums(self, values: Counter[int]) -> list[int]:
        """The values of each path together with those of all longer ones that begin with it."""
        totals = [values[path] for path in range(len(self.tag))]
        for path in range(len(totals) - 1, 0, -1):
            totals[self.parent[path]] += totals[path]
        return totals

    def inside(self, root: int) -> list[bool]:
        """Whether each path begins with ``root``."""
        held = [root == 0]
        for path in range(1, len(self.tag)):
            held.append(path == root or held[self.parent[path]])
        return held

    def container(self, path: int) -> int:
        """The innermost ``article`` or ``main`` element on a path, or 0."""
        while path and self.tag[path] not in CONTAINERS:
            path = self.parent[path]
        return path


@dataclass
class Wrapper:
    """A form, or an element named like furniture, with what it hides."""

    start: int
    form: bool
    talk: bool
    chars: int = 0
    held: frozenset[str] = frozenset()


def _is_furniture(tag: str, attributes: str, within_article: bool) -> bool:
    if tag in CHROME:
        return not (tag == "header" and within_article)
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False
    names = [name for _, value in ATTRIBUTE.findall(attributes) for name in value.strip("\"'").split()]
    if tag == "article":
        return any(name.lower() in ("comment", "reply", "ad") for name in names)
    return any(FURNITURE.fullmatch(name) for name in names)


def page_blocks(page: str) -> tuple[list[Block], Paths]:
    """The text blocks of a page outside its furniture, with character references decoded.

    Forms and elements named like furniture sometimes wrap the content itself.  They are opened if they
    hold a ``main`` element, a form also if it holds an ``article``, and on pages that mark
    neither elsewhere if they hold most of the text.  Furniture inside them stays hidden.
    """
    opened: set[int] = set()
    for _ in range(NESTED_WRAPPERS):
        blocks, paths, wrappers = _scan(page, opened)
        marked = any(tag in CONTAINERS for tag in paths.tag)
        size = sum(len(block.text) for block in blocks) + sum(w.chars for w in wrappers)
        content = {w.start for w in wrappers if "main" in w.held or w.form and w.held
                   or not marked and not w.talk and w.chars > size / 2}
        if not content:
            break
        opened |= content
    return blocks, paths


def _scan(page: str, opened: set[int]) -> tuple[list[Block], Paths, list[Wrapper]]:
    """Blocks outside furniture, and the wrappers that hide text; those that start at ``opened`` hide nothing."""
    paths = Paths()
    blocks: list[Block] = []
    wrappers: list[Wrapper] = []
    wrapper: Wrapper | None = None
    stack: list[tuple[str, int]] = []
    open_tags: Counter[str] = Counter()
    hidden_chrome = 0  # open elements below the outermost furniture element that never hold text
    pieces: list[str] = []
    hidden = 0  # depth of the stack at the outermost furniture element, or 0

    def flush() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(stack[-1][1] if stack else 0, text))
            pieces.clear()

    def close(depth: int) -> None:
        nonlocal hidden, hidden_chrome
        closed = [tag for tag, _ in stack[depth:]]
        if any(tag not in INLINE for tag in closed):
            flush()
        open_tags.subtract(closed)
        hidden_chrome -= sum(tag in CHROME for tag in closed[max(0, hidden - depth):]) if hidden else 0
        del stack[depth:]
        if hidden > depth:
            hidden = hidden_chrome = 0

    for token in TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if not hidden and (token[0][0] != "<" or token[0] == "<"):
                pieces.append(token[0])
            elif hidden and wrapper and token[0][0] != "<" and not hidden_chrome:
                wrapper.chars += len(token[0].strip())
            continue
        tag = tag.lower()
        if token[2]:
            if open_tags[tag] > 0:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag not in INLINE:
            flush()
            wanted = {"p", CLOSES.get(tag, "p"), tag if tag in CLOSES else "p"}
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in wanted:
                    close(i)
                    break
                if stack[i][0] not in INLINE:
                    break
        if tag in VOID:
            if tag == "br" and not hidden:
                pieces.append(" ")
            continue
        if token[4].endswith("/") and tag not in INLINE:
            continue
        names = " ".join(v.strip("\"'") for k, v in ATTRIBUTE.findall(token[4])) if "=" in token[4] else ""
        within_article = any(open_tags[t] > 0 for t in CONTAINERS)
        above = stack[-1][1] if stack else 0
        stack.append((tag, above if hidden or tag in INLINE else paths.below(above, tag, f"{tag}.{names}")))
        open_tags[tag] += 1
        if hidden:
            hidden_chrome += tag in CHROME
            if wrapper and tag in CONTAINERS and not _is_furniture(tag, token[4], True):
                wrapper.held |= {tag}
        elif token.start() not in opened and _is_furniture(tag, token[4], within_article or tag in CONTAINERS):
            hidden = len(stack)
            wrapper = None
            if tag == "form" or tag not in CHROME:
                wrapper = Wrapper(token.start(), tag == "form", any(map(TALK.fullmatch, names.split())))
                wrappers.append(wrapper)
    flush()
    return blocks, paths, wrappers


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """Text and punctuation per block of each tag path, smoothed over neighbouring paths and fused."""
    order: dict[int, int] = {}
    for block in blocks:
        order.setdefault(block.path, len(order))
    sums = np.zeros((len(order), 3))
    for block in blocks:
        marks = sum(map(block.text.count, ".,;:?!"))
        sums[order[block.path]] += (1, len(block.text), marks)
    ratios = sums[:, 1:] / sums[:, :1]
    around = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (around[:-2] + 4 * around[1:-1] + around[2:]) / 6
    return dict(zip(order, np.sqrt(smooth[:, 0] * (1 + smooth[:, 1])).tolist()))


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line; empty if there is none.

    Tag paths that reach half of the best path's score are content, and the smallest element around them is the
    article, so that its headings and short paragraphs stay.  It is widened to the ``article`` or ``main`` element that
    it lies in, or else as long as that adds nothing but headings.  Where a page marks such elements, only
    paths inside one compete.
    """
    blocks, paths = page_blocks(page or "")
    inside = [False]
    for path in range(1, len(paths.tag)):
        inside.append(paths.tag[path] in CONTAINERS or inside[paths.parent[path]])
    blocks = [b for b in blocks if inside[b.path]] or blocks
    if not blocks:
        return ""
    scores = path_scores(blocks)
    limit = max(scores.values()) / 2
    content = Counter(paths.parent[path] for path, score in scores.items() if score >= limit)
    around = paths.sums(content)
    root = max(path for path, held in enumerate(around) if held == around[0])
    if container := paths.container(root):
        root = container
    else:
        other = paths.sums(Counter(b.path for b in blocks if paths.tag[b.path] not in HEADINGS))
        while root and paths.tag[paths.parent[root]] not in ("", "html", "body") and other[paths.parent[root]] == other[root]:
            root = paths.parent[root]
    held = paths.inside(root)
    return "\n".join(block.text for block in blocks if held[block.path])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    Null and empty pages give an empty text; repeated rows are repeated, other columns ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kind}, url string, text string, n_chars long")
