"""The main text of web pages by their best-scoring region.

A page is read as one sequence of words and tags. Words score positive and
tags negative, each by the kind of element, and a linear scan finds the
contiguous region with the largest sum. The weights are learnt from pages
that label their own main text with an ``article`` or ``main`` element.

Elements that are no part of an article (menus, forms, elements named as
adverts, notices, comments and the like) are left out before the scan, wherever
they stand, but not where they hold the article itself: many pages wrap all
they have in a form or in something named after a sidebar.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
                     | <(script|style|template|noscript|svg|iframe|textarea|title)\b
                       (?:(?<=svg)(?:"[^"]*"|'[^']*'|[^>"'])*+(?<=/)>  # only an svg can close itself
                         |.*?(?:</\1\s*>|\Z))
                     | <[/!?a-z](?:"[^"]*"|'[^']*'|[^>"'])*+>
                     | <[/!?a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
TAG_NAME = re.compile(r"</?([a-z][a-z0-9:-]*)", re.I)
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\sstyle\s*=\s*(?:"[^"]*display\s*:\s*none|'[^']*display\s*:\s*none|display:none)
                     | ^(?:"[^"]*"|'[^']*'|[^"'>])*?\shidden(?=[\s>=/])""", re.I | re.X)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
LEFT_OUT = frozenset("head nav aside footer form dialog menu button select".split())
# Parts of class names, ids and roles of elements that are left out.
LEFT_OUT_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha
    comment comments consent contentinfo cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice notices notification pagination pager popup promo promoted promotion recommended
    related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
    toolbar widget complementary alert alertdialog""".split())
# Other parts that such names may have. With any further word a name says
# something else: "related-posts" is left out, "related-work" and "no-ads" aren't.
NEUTRAL_NAMES = frozenset("""area articles bar block bottom box button buttons center column container content form
    global group header icons id inner item items left links list main media module outer page panel posts primary
    right row secondary section site slot stories text thread title top unit wrap wrapper""".split())
MAIN = frozenset(("article", "main"))

# Weight of words and tags of kinds that no labelled page shows.
WORD_WEIGHT, TAG_WEIGHT = 1.0, -0.5
# Pages the weights are learnt from, at most.
FITTED_PAGES = 2000


def _named_as_extra(tag: str) -> bool:
    for _, names in NAMING.findall(tag):
        for name in names.strip("\"'").split():
            words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
            if not LEFT_OUT_NAMES.isdisjoint(words) and all(w in LEFT_OUT_NAMES or w in NEUTRAL_NAMES for w in words):
                return True
    return False


@dataclass
class Extra:
    """An element that seems to be no part of the article."""
    around: int  # the extra it stands in, -1 for none
    by_tag: bool
    words: int = 0
    holds_main: bool = False
    holds_paragraph: bool = False


@dataclass
class Block:
    """Text of one block element between two block tags, with the tags that
    came before it."""
    kind: str
    in_main: bool
    tags: list[tuple[str, bool]]
    parts: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


@dataclass
class Open:
    """An open element; what holds for all inside it is noted once."""
    name: str
    kind: str
    in_main: bool
    extra: int


def _left_out(extras: list[Extra], plain_words: int) -> list[bool]:
    """Which extras are left out: all but those that hold the article. Without
    an article or main element, that is one with paragraphs beside which the
    page has next to no text."""
    for extra in reversed(extras):
        if extra.around >= 0:
            outer = extras[extra.around]
            outer.words += extra.words
            outer.holds_main |= extra.holds_main
            outer.holds_paragraph |= extra.holds_paragraph
    out = [False]  # its last item stands for "in no extra", index -1
    for extra in extras:
        article = extra.holds_main or (not extra.by_tag and extra.holds_paragraph and extra.words > 4 * plain_words)
        out.insert(len(out) - 1, not article or out[extra.around])
    return out


def blocks_of(page: str) -> Iterator[Block]:
    """Blocks of a page in order, without the elements that are left out. The
    last block may be empty and hold only closing tags."""
    stack, open_names = [Open("", "body", False, -1)], Counter()
    extras: list[Extra] = []
    # Blocks with the extra that each part and tag stands in.
    found: list[tuple[str, bool, list, list]] = [("body", False, [], [])]
    plain_words = 0

    def close(name: str) -> None:
        while open_names[name]:
            closed = stack.pop().name
            open_names[closed] -= 1
            if closed == name:
                return

    def add_text(text: str) -> None:
        nonlocal plain_words
        if text:
            found[-1][3].append((text, stack[-1].extra))
            if stack[-1].extra >= 0:
                extras[stack[-1].extra].words += len(text.split())
            else:
                plain_words += len(text.split())

    at = 0
    for token in TOKEN.finditer(page):
        add_text(page[at:token.start()])
        at = token.end()
        tag = token.group()
        name = TAG_NAME.match(tag)
        if not name or token.group(1):
            continue
        name, closing = name.group(1).lower(), tag[1] == "/"
        if name == "br":
            add_text(" ")
            continue
        before = stack[-1].extra
        if closing:
            close(name)
        else:
            if name in BLOCKS and open_names["p"]:
                close("p")
            if name in ("li", "option", "td", "th", "tr", "dd", "dt") and stack[-1].name == name:
                close(name)
            outer = stack[-1]
            if name not in VOID:
                by_tag = name in LEFT_OUT - {"form"} or (name == "header" and not outer.in_main)
                extra = outer.extra
                if by_tag or name == "form" or (name not in ("html", "body", "main")
                                                and (_named_as_extra(tag) or bool(HIDDEN.search(tag)))):
                    extras.append(Extra(extra, by_tag))
                    extra = len(extras) - 1
                elif extra >= 0:
                    extras[extra].holds_main |= name in MAIN
                    extras[extra].holds_paragraph |= name == "p"
                stack.append(Open(name, name if name in BLOCKS else outer.kind, outer.in_main or name in MAIN, extra))
                open_names[name] += 1
        inner = stack[-1]
        if name in BLOCKS:
            found.append((inner.kind, inner.in_main, [], []))
        # A tag at the edge of an extra belongs to it.
        found[-1][2].append(((name, inner.in_main), max(before, inner.extra)))
    add_text(page[at:])

    left_out, tags = _left_out(extras, plain_words), []
    for kind, in_main, block_tags, parts in found:
        tags += [tag for tag, extra in block_tags if not left_out[extra]]
        kept = [text for text, extra in parts if not left_out[extra]]
        if "".join(kept).strip():
            yield Block(kind, in_main, tags, kept)
            tags = []
    yield Block("body", False, tags)


def main_text(page: str | None, words: dict[str, float], tags: dict[str, float]) -> str:
    """Blocks of the best-scoring region, white space joined, a blank line
    between blocks; empty if nothing scores above zero."""
    blocks, best, start, running = [], (0.0, 0, 0), 0, 0.0
    for block in blocks_of(page or ""):
        text = block.text()
        running += sum(tags.get(name, TAG_WEIGHT) for name, _ in block.tags)
        if running <= 0:
            start, running = len(blocks), 0.0
        blocks.append(text)
        running += words.get(block.kind, WORD_WEIGHT) * len(text.split())
        if running > best[0]:
            best = (running, start, len(blocks))
    return "\n\n".join(t for t in blocks[best[1]:best[2]] if t)


def learn_weights(pages: DataFrame, id_column: str = "page_id", html_column: str = "html",
                  rows: int = FITTED_PAGES) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of words and tags by kind: the logarithm of how much more often
    they stand inside a page's labelled main text than outside it, over at
    most ``rows`` of the pages that label theirs. Word weights are at least a
    tenth and tag weights at most minus a hundredth, so that the scan stays
    one of positive words and negative tags."""
    @F.arrow_udf("boolean")
    def labels_main(pages: pa.Array) -> pa.Array:
        return pa.array([any(b.in_main for b in blocks_of(p.as_py())) for p in pages], pa.bool_())

    # The pattern spares most pages without a label the reading of their blocks.
    labelled = pages.where(F.col(id_column).isNotNull() & F.col(html_column).rlike(r"(?i)<(article|main)\b")) \
        .where(labels_main(html_column))
    chosen = labelled.select(id_column).distinct() \
        .orderBy(F.xxhash64(id_column)).limit(rows)
    sample = pages.join(F.broadcast(chosen), id_column, "left_semi").select(F.col(html_column).alias("html"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                blocks = list(blocks_of(page or ""))
                if any(b.in_main for b in blocks):
                    for b in blocks:
                        found["word", b.kind, b.in_main] += len(b.text().split())
                        found.update(("tag", name, inside) for name, inside in b.tags)
        yield pa.RecordBatch.from_pylist(
            [{"what": w, "kind": k, "inside": i, "n": n} for (w, k, i), n in found.items()],
            pa.schema([("what", pa.string()), ("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    counted = sample.mapInArrow(count, "what string, kind string, inside boolean, n long") \
        .groupBy("what", "kind").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inner"),
                                     F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outer")).collect()
    ratio = {(r["what"], r["kind"]): log((r["inner"] + 1) / (r["outer"] + 1)) for r in counted}
    return ({k: min(max(v, 0.1), 3.0) for (what, k), v in ratio.items() if what == "word"},
            {k: max(min(v, -0.01), -3.0) for (what, k), v in ratio.items() if what == "tag"})


def with_main_text(pages: DataFrame, weights: tuple[dict[str, float], dict[str, float]],
                   html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page.

    Null, empty and contentless pages get an empty text; broken markup is
    read as far as it goes. A column ``text`` is replaced; an empty table
    gives no rows.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), *weights) for p in pages], pa.string())

    return pages.withColumn("text", text(F.col(html_column)))
