"""Extracting the main text of web pages as the best-scoring run of a page.

A page is read as a sequence of words and tags. Words score positive, tags negative, and
the run with the largest sum is the main text; one pass finds it. How much a word or tag
scores depends on the element around it, by weights learned from pages that mark their
article themselves. Menus, adverts, forms, reader comments and the like are told by their
elements' names, whole classes and roles; they score negative as a whole and are left out
even inside the run. A class that only has such a word in it, as in comment-list, lowers the
score of the words inside. Headings and elements around the article are never left out for
their classes. Words of links score apart from others, so that lists of links outside the
articles don't speak against the lists in them. A run inside an article element stands for
the whole of it, closing lists and tables included, and no run ends within a line.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches
from caseshare.llm.numbering import sampled

TRAINING_PAGES = 2_000   # about so many pages that mark their article are learned from

# A tag that isn't closed before the next one starts is text, so no part of a page is read twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^<>]*>"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_HINT = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that make up lists and tables.
LISTS = frozenset("caption dd dl dt li ol table tbody td tfoot th thead tr ul".split())
# Elements that never hold main text.
ASIDE = frozenset("nav footer aside form menu button select dialog head".split())
# Words in a class, id or role that mark an element as something beside the main text.
ASIDE_HINTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_ARTICLE = frozenset(("article", "main"))
_NEVER_HINTED = _ARTICLE | frozenset("html body h1 h2 h3 h4 h5 h6".split())


def hints(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether a whole class, id, role or label marks an element as beside the main text, and whether a part does.

    Ids often repeat the words of a heading, so only whole ones count. A paragraph is beside the
    main text for a whole class alone.
    """
    if name in _NEVER_HINTED or not attributes.strip():
        return False, False
    whole = part = False
    for attribute, *values in _HINT.findall(attributes):
        value = "".join(values).lower()
        if name == "p":
            whole |= attribute.lower() == "class" and any(n in ASIDE_HINTS for n in value.split())
            continue
        names = [value.strip()] if attribute.lower() == "aria-label" else value.split()
        whole |= any(n in ASIDE_HINTS for n in names)
        part |= attribute.lower() != "id" and any(w in ASIDE_HINTS for w in re.split(r"[^a-z]+", value))
    return whole, part


def article_holders(tokens: list[re.Match[str]]) -> set[int]:
    """Places of the start tags whose elements hold the article.

    They hold over half of the page's words and its longest article element, or without one
    its first h1; or they hold over nine tenths of the words.
    """
    stack: list[tuple[str, int, int]] = []
    open_names: Counter[str] = Counter()
    spans: list[tuple[str, int, int, int]] = []      # name, first token, last token, words
    words = 0
    for i, token in enumerate(tokens):
        name = (token["name"] or "").lower()
        if token["text"] is not None:
            words += len(token["text"].split())
        elif name and token["end"]:
            if open_names[name]:
                while True:
                    last, start, before = stack.pop()
                    open_names[last] -= 1
                    spans.append((last, start, i, words - before))
                    if last == name:
                        break
        elif name and name not in VOID and not token["attributes"].endswith("/"):
            if name in BLOCKS and stack and stack[-1][0] == "p":
                stack.pop()
                open_names["p"] -= 1
            stack.append((name, i, words))
            open_names[name] += 1
    spans += [(name, start, len(tokens), words - before) for name, start, before in stack]
    marks = [(n, -start) for name, start, _, n in spans if name in _ARTICLE] or [
        (0, -start) for name, start, _, _ in spans if name == "h1"]
    mark = -max(marks)[1] if marks else -1
    return {start for _, start, stop, n in spans if 2 * n > words and start <= mark < stop or 10 * n > 9 * words}


class Part(NamedTuple):
    """A piece of text, a tag, or a whole element beside the main text."""

    kind: str            # text, linked (text of a link), hinted (text maybe beside the main text), tag or aside
    element: str         # the tag, or the block around the text
    text: str | None
    new_line: bool
    inside: bool         # in an article or main element
    depth: int           # number of elements around it
    article: int         # depth of the contents of the closest article element, or 0


def page_parts(page: str) -> Iterator[Part]:
    """The parts of a page in order.

    An element beside the main text comes as one part, its contents left out. Start tags of
    blocks close an open paragraph, and end tags everything opened since their start.
    """
    stack: list[str] = []
    blocks = ["body"]            # the blocks among them
    open_names: Counter[str] = Counter()
    aside = 0        # depth of the outermost element beside the main text, or 0
    hinted = 0       # the same for an element that may be beside it
    articles = 0
    within = [0]     # depths of the contents of open article elements
    tokens = list(_TOKEN.finditer(page))
    holders: set[int] | None = None
    for i, token in enumerate(tokens):
        name = (token["name"] or "").lower()
        if token["text"] is not None:
            if not aside:
                kind = "hinted" if hinted else "linked" if open_names["a"] else "text"
                yield Part(kind, blocks[-1], token["text"], False, articles > 0, len(stack), within[-1])
        elif not name:
            continue
        elif token["end"]:
            if open_names[name]:
                while stack:
                    last = stack.pop()
                    open_names[last] -= 1
                    if last in BLOCKS:
                        blocks.pop()
                    articles -= last in _ARTICLE
                    if last == "article":
                        within.pop()
                    if last == name:
                        break
                if hinted > len(stack):
                    hinted = 0
                if aside > len(stack):
                    aside = 0
                    continue
            if not aside:
                yield Part("tag", name, None, name in BLOCKS, articles > 0, len(stack), within[-1])
        else:
            if name in BLOCKS and stack and stack[-1] == "p" and not aside:
                stack.pop()
                blocks.pop()
                open_names["p"] -= 1
            if not aside:
                beside = name in ASIDE or name == "header" and not articles
                whole, part = (False, False) if beside else hints(name, token["attributes"])
                if name == "form" or whole or part:
                    holders = article_holders(tokens) if holders is None else holders
                    if i in holders:
                        beside = whole = part = False
                if part and not hinted and name not in VOID:
                    hinted = len(stack) + 1
                if beside or whole:
                    aside = len(stack) + 1
                    yield Part("aside", name, None, True, articles > 0, len(stack), within[-1])
                else:
                    yield Part("tag", name, None, name in BLOCKS, articles > 0, len(stack), within[-1])
            if name not in VOID and not token["attributes"].endswith("/"):
                stack.append(name)
                open_names[name] += 1
                if name in BLOCKS:
                    blocks.append(name)
                articles += name in _ARTICLE
                if name == "article":
                    within.append(len(stack))
            elif aside == len(stack) + 1:
                aside = 0


def count_parts(page: str) -> Counter[tuple[str, str, bool]]:
    """How many words and tags of each kind and element lie inside and outside the article."""
    counts: Counter[tuple[str, str, bool]] = Counter()
    for part in page_parts(page):
        counts[part.kind, part.element, part.inside] += len(part.text.split()) if part.text else 1
    return counts


class PageWeights:
    """Scores of words and tags by the element they stand in."""

    def __init__(self, counts: Mapping[tuple[str, str, bool], int]):
        self.odds = {(kind, element): math.log(
            (counts.get((kind, element, True), 0) + 1) / (counts.get((kind, element, False), 0) + 1))
            for kind, element, _ in counts}

    def score(self, kind: str, element: str, words: int) -> float:
        """Score of a tag, or of so many words.

        Words outside any known kind of element count 1, and linked ones as others do there
        unless learned otherwise. Hinted words count -0.5 unless learned otherwise, and 0.5 at
        most. Tags never score above zero.
        """
        if kind == "hinted":
            return words * max(-1.0, min(0.5, self.odds.get((kind, element), -0.5)))
        if kind in ("text", "linked"):
            plain = self.odds.get(("text", element), 1.0)
            return words * max(-1.0, min(1.0, self.odds.get((kind, element), plain)))
        return -0.5 if kind == "aside" else max(-1.0, min(-0.05, self.odds.get((kind, element), -0.05)))


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and stop of the run with the largest sum, the first and shortest of equals; (0, 0) if none is positive."""
    best, found, run, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        run += score
        if run > best:
            best, found = run, (start, i + 1)
        elif run < 0:
            run, start = 0.0, i + 1
    return found


def after_lists(parts: list[Part], stop: int) -> int:
    """Where the lists and tables end that follow at once; ``stop`` itself if they are links for the most part."""
    last, words = stop, Counter()
    while last < len(parts):
        part = parts[last]
        n = len((part.text or "").split())
        if part.element not in LISTS and (n or part.new_line):
            break
        words[part.kind] += n
        last += 1
    return last if words["text"] > words["linked"] + words["hinted"] else stop


def whole_run(parts: list[Part], start: int, stop: int) -> list[Part]:
    """The parts of a run, widened to whole lines, its closing lists and the article element that holds all of it.

    What was added to fill up the article leaves out text that may be beside it.
    """
    while start and not parts[start - 1].new_line:
        start -= 1
    while stop < len(parts) and not parts[stop].new_line:
        stop += 1
    if stop < len(parts) and parts[stop].element == "p":     # the end of the last paragraph
        stop += 1
    stop = after_lists(parts, stop)
    article = min(part.article for part in parts[start:stop])
    first, last = start, stop
    if article and all(part.depth >= article for part in parts[start:stop]):
        while first and parts[first - 1].depth >= article:
            first -= 1
        while last < len(parts) and parts[last].depth >= article:
            last += 1
    return ([part for part in parts[first:start] if part.kind != "hinted"] + parts[start:stop]
            + [part for part in parts[stop:last] if part.kind != "hinted"])


def extract_text(page: str | None, weights: PageWeights) -> str:
    """The main text: one line per block, white space within it reduced to single spaces.

    Null and empty pages, and pages without a positive run, give an empty text.
    """
    parts = list(page_parts(page or ""))
    start, stop = best_run([weights.score(p.kind, p.element, len(p.text.split()) if p.text else 0) for p in parts])
    lines: list[list[str]] = [[]]
    for part in whole_run(parts, start, stop) if stop else []:
        if part.new_line:
            lines.append([])
        elif part.text:
            lines[-1].append(html.unescape(part.text))
        elif part.element == "br":
            lines[-1].append(" ")
    return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


def fit_page_weights(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> PageWeights:
    """Learn from a repeatable sample of about ``training_pages`` pages with an article element.

    The counts of words and tags by element are summed in Spark; only elements of the HTML
    standard that the sample holds come back, a few hundred rows at most.
    """
    bound_text_batches(pages.sparkSession)
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("page_id", "html")
    rate = training_pages / max(marked.count(), 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[tuple[str, str, bool]] = Counter()
        for batch in batches:
            for page in batch["html"]:
                total.update(count_parts(page))
        rows = [(kind, element, inside, n) for (kind, element, inside), n in total.items()
                if element in BLOCKS or element in VOID or kind == "aside"]
        yield pd.DataFrame(rows, columns=["kind", "element", "inside", "n"])

    counted = marked.where(sampled("page_id", rate)).mapInPandas(
        count, "kind string, element string, inside boolean, n bigint")
    rows = counted.groupBy("kind", "element", "inside").agg(F.sum("n").alias("n")).collect()
    return PageWeights({(r["kind"], r["element"], r["inside"]): r["n"] for r in rows})


def extract_pages(pages: DataFrame, weights: PageWeights) -> DataFrame:
    """Per page: page_id, url, text and n_chars."""
    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([extract_text(t, weights) for t in texts], dtype="object")

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
