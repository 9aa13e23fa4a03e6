"""Main text of web pages, selected by the tag paths that carry it.

All blocks of a page with the same path of tags form one group. Paths with long,
punctuated texts are content; menus, footers and the like have short ones without
punctuation.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|<[a-zA-Z/!?][^<>]*\Z", re.S)
_LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|comments?|replies|disqus|sidebar|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"popup|modal|contentinfo|complementary|search|login|pagination)(?:$|[\s_-])",
    re.I,
)
# Names that sections of an article may have as well, such as "related-work". They hide an element
# only if it holds no more text of its own than links.
_TOPIC = re.compile(r"(?<![^\s_-])(?:related|recommended|search|social|share|sharing|login|navigation|pagination|alert|banner)(?![^\s_-])", re.I)
# Elements nested deeper share the path of the one at this depth; their text stays.
DEEPEST = 100
SENTENCE = 80  # characters that a block with a sentence has at least
_THREAD = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.I)
RAW = {"script", "style", "template", "noscript", "iframe", "svg", "textarea", "title", "select", "option", "object", "math", "canvas"}
DROPPED = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"} | RAW
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
BLOCKS = set(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th "
    "caption header footer nav aside form fieldset address hr figcaption figure details summary hgroup center dialog menu".split()
)
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"}
# Elements that hold text of their own even where it is short.
TEXTS = {"article", "main", "p", "pre", "blockquote", "li", "dt", "dd", "td", "th", "caption", "figcaption", "summary", "address"}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters inside links) of the blocks of ``page`` outside boilerplate."""
    found: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, bool]] = []  # open block tags and whether they start boilerplate
    opened: dict[str, int] = defaultdict(int)  # how many elements of each tag are open
    topics: set[str] = set()  # elements inside the article that may be sections of it
    labelled: dict[str, bool] = {}  # elements named like boilerplate, and whether they are named like a comment thread
    hidden, in_link, parts, linked, articles, at = 0, 0, [], 0, 0, 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((tuple(name for name, _ in stack[:DEEPEST]), text, linked))
        parts, linked = [], 0

    def close(upto: int) -> None:
        nonlocal hidden
        flush()
        for tag, flag in stack[upto:]:
            hidden -= flag
            opened[tag.split("#")[0]] -= 1
        del stack[upto:]

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            linked += len(text) if in_link else 0

    while match := _TOKEN.search(page, at):
        add(page[at : match.start()])
        at, name = match.end(), (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            if name == "a":
                in_link = max(0, in_link - 1)
            elif opened[name]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0].split("#")[0] == name))
        elif name == "br":
            add(" ")
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style") else at
        elif name == "a":
            in_link += 1
        elif name in BLOCKS or name in DROPPED:
            flush()
            if stack and stack[-1][0] == "p":
                close(len(stack) - 1)
            if name in CLOSES and stack and stack[-1][0] in CLOSES[name]:
                close(len(stack) - 1)
            inside = opened["article"] or opened["main"]
            labels = " ".join(m.strip("\"'") for m in _LABELS.findall(match[3]))
            drop = name in DROPPED or (name == "header" and not inside) or (
                name == "article" and opened["article"]
            )
            named = name not in ("html", "body", "article", "main", "hr") and bool(_BOILERPLATE.search(labels))
            opened[name] += name != "hr"
            if name in ("article", "main") or (named and not drop):
                articles += 1
                name = f"{name}#{articles}"
            if named and not drop:
                labelled[name] = bool(_THREAD.search(labels))
                if inside and not _BOILERPLATE.search(_TOPIC.sub(" ", labels)):
                    topics.add(name)
            if name != "hr":
                stack.append((name, drop))
                hidden += drop
    add(page[at:])
    flush()
    return _without_labelled(found, labelled, _worded(found, topics)) if labelled else found


def _worded(found: list[tuple[tuple[str, ...], str, int]], topics: set[str]) -> set[str]:
    """Those ``topics`` with a sentence of their own and more text outside links than inside."""
    own, sentences = defaultdict(int), set()
    for path, text, linked in found:
        for tag in topics.intersection(path):
            own[tag] += len(text) - 2 * linked
            if 2 * linked < len(text) and len(text) >= SENTENCE and _PUNCTUATION.search(text):
                sentences.add(tag)
    return {tag for tag in sentences if own[tag] > 0}


def _without_labelled(
    found: list[tuple[tuple[str, ...], str, int]], labelled: dict[str, bool], sections: set[str]
) -> list[tuple[tuple[str, ...], str, int]]:
    """``found`` without the blocks in ``labelled`` elements, except ``sections`` and those around the article or most of the text.

    Names such as "has-sidebar" also stand on what surrounds the article. A comment thread can
    be longer than its article, so its length doesn't count.
    """
    sizes: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text, linked in found:
        for i, tag in enumerate(path):
            if tag.startswith(("article", "main")):
                sizes[path[: i + 1]] += len(text) - linked
    home = max(sizes, key=lambda path: (not any(labelled.get(tag) for tag in path), sizes[path]), default=())
    shown = set(home) | sections
    total, parts = 0, defaultdict(list)
    for path, text, linked in found:
        if path[: len(home)] == home and not any(labelled.get(tag) and tag not in shown for tag in path):
            total += len(text) - linked
            for tag in labelled.keys() & set(path):
                parts[tag].append(len(text) - linked)
    # A single block, such as a notice on an otherwise empty page, surrounds nothing.
    shown.update(tag for tag, own in parts.items() if len(own) > 1 and 2 * sum(own) > total)
    kept = [block for block in found if all(tag in shown for tag in block[0] if tag in labelled)]
    return [(tuple(tag.split("#")[0] if tag in labelled else tag for tag in path), text, linked) for path, text, linked in kept]


def _selected(found: list[tuple[tuple[str, ...], str, int]], fused: np.ndarray, numbers: list[int]) -> list[int]:
    """``numbers`` of the blocks whose path carries text, and of headings and short texts next to them."""
    paths: dict[tuple[str, ...], list[float]] = defaultdict(list)
    for (path, _, _), value in zip(found, fused):
        paths[path].append(value)
    # Paths count alike, so that an article of many paragraphs has no lower threshold than a short one.
    threshold = min(np.std([np.mean(values) for values in paths.values()]), fused.max() / 4)
    kept = fused >= threshold
    tags = [path[-1].split("#")[0] if path else "" for path, _, _ in found]
    heading = [tag in HEADINGS for tag in tags]
    short = [tag in TEXTS and 2 * linked < len(text) for tag, (_, text, linked) in zip(tags, found)]
    for order in (range(1, len(found)), range(len(found) - 2, -1, -1)):
        step = -1 if order.step == 1 else 1
        for i in order:
            # A heading belongs to what follows it.
            kept[i] |= kept[i + step] and (short[i] or (heading[i] and step == 1))
    if heading and heading[-1]:
        kept[-1] = True
    return [number for number, keep in zip(numbers, kept) if keep]


def main_text(page: str | None) -> str:
    """Text of the article in ``page``, blocks joined by an empty line."""
    found = blocks(page or "")
    if not found:
        return ""
    groups: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for i, (path, _, _) in enumerate(found):
        groups[path].append(i)
    ratio, marks = np.zeros(len(found)), np.zeros(len(found))
    for members in groups.values():
        own = [found[i] for i in members]
        chars = sum(len(text) - linked for _, text, linked in own)
        ratio[members] = max(0, chars) / len(own)
        marks[members] = sum(len(_PUNCTUATION.findall(text)) for _, text, _ in own) / len(own)
    near = np.exp(-(np.arange(-2, 3) ** 2) / 2)
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), near / near.sum(), mode="valid")
    fused = np.sqrt(ratio * smooth) * np.log2(2 + marks)
    # The article is the element that holds most of the fused weight.
    weight: dict[tuple[str, ...], float] = defaultdict(float)
    for (path, text, _), value in zip(found, fused):
        outer = [i for i, tag in enumerate(path) if tag.startswith(("article", "main"))]
        weight[path[: outer[0] + 1] if outer else path[:-1]] += value * len(text)
    home = max(weight, key=weight.get)
    own = [i for i, (path, _, _) in enumerate(found) if path[: len(home)] == home]
    return "\n\n".join(found[i][1] for i in _selected([found[i] for i in own], fused[own], own))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html, any other columns).

    A null or empty page, or one without an article, gives an empty text. Repeated rows each
    get their result.
    """
    extracted = F.pandas_udf(lambda html_pages: pd.Series([main_text(p) for p in html_pages], dtype="object"), "string")
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
