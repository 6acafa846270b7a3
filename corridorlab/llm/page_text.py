"""The main text of web pages.

A page is read as a sequence of words, which score above zero, and tags, which
score below.  The main text is the contiguous part with the greatest sum, found
in one scan.  The weights come from pages that label their main text themselves,
with an ``article`` or ``main`` element: a word weighs as much as the share of
words in the same kind of element that are main text, and a tag costs more the
rarer it is there.  A page's own label bounds its region, where no tag costs
anything.

Elements that never hold main text are passed over wherever they stand: scripts,
menus, forms, asides and footers by their tag or role, and adverts, notices and
comments by their class or id.  A page that has no text but in elements of such
classes is read without regard to them.

Defined results: null and empty pages give an empty text; a page cut off anywhere
is read as far as it goes; repeated pages are read alike; other columns pass
through, but for one named ``text``, which is replaced.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements as HTML groups them.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_BLANKS = frozenset("br img td th wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
_MARKS = ("article", "main")
# Elements and roles that never hold main text.
_OTHER_TAGS = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe menu nav noembed noframes noscript object "
    "script select style svg template textarea title video xmp".split()
)
_OTHER_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search tablist toolbar".split()
)
# Words in classes and ids of elements around the main text.
_OTHER_CLASSES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion related replies share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "widget".split()
)
#: First words of class names that describe a page, not what an element is.
_ABOUT_PAGE = frozenset("has is no with without".split())
_KNOWN = frozenset(
    "address article blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header li main ol p pre "
    "section summary table tbody tr ul".split()
) | _INLINE | _BLANKS | _OTHER_TAGS
_ENDED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s/>]|\Z)", re.I)


@dataclass
class Block:
    """Text between two block tags: its element, its words inside and outside
    of links, the tags since the block before, and whether it lies in an
    element to pass over, by tag or by class, or in one that labels main text."""

    element: str
    text: str
    words: int
    linked: int
    tags: list[str]
    by_tag: bool
    by_class: bool
    mark: int


@dataclass
class _Open:
    """An element being read."""

    name: str
    by_tag: bool
    by_class: bool
    mark: int


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c or "" for name, a, b, c in _ATTRIBUTE.findall(text)} if "=" in text or "hidden" in text else {}


def _named_other(attributes: dict[str, str]) -> bool:
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        if parts and parts[0].lower() not in _ABOUT_PAGE and any(p.lower() in _OTHER_CLASSES for p in parts):
            return True
    return False


@dataclass
class _Page:
    """Reads a page into blocks."""

    blocks: list[Block] = field(default_factory=list)
    stack: list[_Open] = field(default_factory=lambda: [_Open("body", False, False, 0)])
    counts: dict[str, int] = field(default_factory=lambda: defaultdict(int))
    text: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    in_link: bool = False
    marks: int = 0

    def say(self, text: str) -> None:
        text = html.unescape(text) if "&" in text else text
        self.text.append(text)
        if self.in_link:
            self.linked.append(text)

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            at = self.stack[-1]
            linked = sum(len(text.split()) for text in self.linked)
            self.blocks.append(Block(at.name, " ".join(words), len(words), min(linked, len(words)), self.tags, at.by_tag, at.by_class, at.mark))
            self.tags = []
        self.text, self.linked, self.in_link = [], [], False

    def pop(self) -> None:
        self.counts[self.stack.pop().name] -= 1

    def open(self, name: str, attributes: dict[str, str]) -> None:
        top = self.stack[-1]
        while len(self.stack) > 1 and (top.name == "p" or top.name in _ENDED_BY_NEXT.get(name, ())):
            self.pop()
            top = self.stack[-1]
        mark = top.mark
        whole = name in ("html", "body", *_MARKS)
        by_tag = top.by_tag or name in _OTHER_TAGS or attributes.get("role", "").lower() in _OTHER_ROLES or "hidden" in attributes
        by_tag = by_tag or (name == "header" and not mark)
        by_class = top.by_class or (not whole and _named_other(attributes)) or (name == "article" and _named_other(attributes))
        if name in _MARKS and not by_tag and not by_class:
            self.marks += 1
            mark = self.marks if name == "article" else -self.marks
        self.stack.append(_Open(name, by_tag, by_class, mark))
        self.counts[name] += 1

    def close(self, name: str) -> None:
        if self.counts[name]:
            while self.stack[-1].name != name:
                self.pop()
            self.pop()


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have words."""
    out, at = _Page(), 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        if token is None:
            out.say(page[at:])
            break
        if token.start() > at:
            out.say(page[at : token.start()])
        at = token.end()
        closing, name, rest = token.groups()
        if not name:
            continue
        name = name.lower()
        if name in _RAW and not closing:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        out.tags.append(name if name in _KNOWN else "other")
        if name in _BLANKS:
            out.text.append(" ")
        if name == "a":
            out.in_link = not closing
        if name in _INLINE or name in _BLANKS:
            continue
        out.end_block()
        if closing:
            out.close(name)
        elif name not in _VOID:
            out.open(name, _attributes(rest))
    out.end_block()
    return out.blocks


def _labelled(found: list[Block]) -> list[bool] | None:
    """Which blocks lie in the element that labels the page's main text: the
    ``article``, or else ``main``, with the most words; none if other such
    elements together have more, as on a page of many short articles."""
    words: dict[int, int] = defaultdict(int)
    for block in found:
        if block.mark and not block.by_tag and not block.by_class:
            words[block.mark] += block.words
    for kind in ([m for m in words if m > 0], [m for m in words if m < 0]):
        if kind:
            best = max(kind, key=lambda m: (words[m], -abs(m)))
            return [block.mark == best for block in found] if 2 * words[best] >= sum(words[m] for m in kind) else None
    return None


def _kinds(block: Block) -> list[tuple[str, int]]:
    """The words of a block, by element and links, and its tags."""
    element = block.element if block.element in _KNOWN else "other"
    return [(f"{element} text", block.words - block.linked), (f"{element} link", block.linked), *((tag, 1) for tag in block.tags)]


def _weights(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The weight of each kind from how often it is main text and how often
    not: words between 0 and 1, tags below 0."""
    share = {kind: (inside + 1) / (inside + outside + 2) for kind, (inside, outside) in counts.items()}
    return {kind: value if " " in kind else log(value) for kind, value in share.items()}


#: Weights of kinds that no labelled page has.
_UNKNOWN_WORD, _UNKNOWN_LINK, _UNKNOWN_TAG = 0.5, 0.1, -0.1


def fit(pages: DataFrame) -> dict[str, float]:
    """The weight of every kind of word and tag, from all pages that label
    their main text.  There are fewer than 300 kinds."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for page in batch.column("html").to_pylist():
                found = blocks(page or "")
                for block, inside in zip(found, _labelled(found) or ()):
                    for kind, n in _kinds(block):
                        counts[kind][not inside] += n
        columns = [list(counts), [a for a, _ in counts.values()], [b for _, b in counts.values()]]
        kinds = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["kind", "inside", "outside"])

    found = pages.select("html").mapInArrow(count, "kind string, inside bigint, outside bigint")
    total = found.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    return _weights({row["kind"]: (row["inside"], row["outside"]) for row in total})


def _score(block: Block, weights: dict[str, float]) -> tuple[float, float]:
    """The sums over a block's tags and over its words."""
    unknown = lambda kind: _UNKNOWN_TAG if " " not in kind else _UNKNOWN_WORD if kind.endswith("text") else _UNKNOWN_LINK
    words, *tags = [(n * weights.get(kind, unknown(kind)), kind) for kind, n in _kinds(block)]
    return sum(value for value, kind in tags if " " not in kind), words[0] + sum(value for value, kind in tags if " " in kind)


def main_text(page: str, weights: dict[str, float]) -> str:
    """The main text of a page, one line for each block."""
    found = blocks(page)
    marked = _labelled(found)
    chosen = [b for at, b in enumerate(found) if not b.by_tag and not b.by_class and (marked is None or marked[at])]
    chosen = chosen or [b for b in found if not b.by_tag]
    best = (0.0, 0, 0)
    total, begin = 0.0, 0
    for at, block in enumerate(chosen):
        tags, words = _score(block, weights)
        tags = tags if marked is None else 0.0
        if total + tags <= 0:  # better to start here, at the first word
            total, begin = 0.0, at
        else:
            total += tags
        total += words
        if total >= best[0]:
            best = (total, begin, at + 1)
    return "\n".join(block.text for block in chosen[best[1] : best[2]])


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The pages with ``text``, the main text of ``html``."""
    kept = [field for field in pages.schema.fields if field.name != "text"]
    names = [field.name for field in kept] + ["text"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    schema = ", ".join([f"`{field.name}` {field.dataType.simpleString()}" for field in kept] + ["text string"])
    return pages.select(*[F.col(f"`{field.name}`") for field in kept]).mapInArrow(read, schema)
