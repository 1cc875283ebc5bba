"""Main text of web pages from the distribution of text over their blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.arrow import map_rows

# Elements that end a line of the page.
BLOCKS = set("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol optgroup option p pre section summary table tbody
td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is code or data; it ends only at the element's own end tag.
RAW = set("script style textarea title noscript iframe xmp".split())
# Elements whose content is left out up to their end tag; without one, only the start tag is.
SKIPPED = {"template", "svg", "select"}
# Elements whose text is never the article's.
ASIDE = set("nav header footer aside form menu dialog button head option optgroup".split())
# Words in class, id or role that hint at such text on any element.
ASIDE_WORDS = set("""ad ads advert advertisement advertising banner sponsor sponsored promo nav navbar navigation menu menubar
breadcrumb breadcrumbs header masthead footer sidebar aside complementary widget cookie cookies consent notice alert popup
modal overlay newsletter subscribe signup login search form comment comments commentlist disqus respond reply replies related
recommended share sharing social toolbar pagination pager skip copyright contentinfo""".split())
MAIN = {"article", "main"}
# Sums over so many lines tell running text from single lines.
WINDOW = 3
# Characters in a window that make running text, on pages with longer text than that.
RUNNING = 120
# A long run in hinted elements overrules the hint where the text outside has no window of this length,
# or one that is so many times shorter.
LONG, DWARFED = 400, 8
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold text as such, however short: always, or unless most of it is links.
TEXTS = HEADINGS | {"p", "blockquote", "pre", "figcaption", "caption"}
ITEMS = {"li", "dt", "dd", "td", "th"}

# Pieces of a page.  In a tag, quotes count after an equals sign.  A page with a tag that never ends
# that way is read on by the second pattern, where a tag ends at the first angle bracket; so each
# character is looked at a bounded number of times.
_PIECE = (r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(%s)>|<[!?][^>]*+(?:>|\Z)|[^<]++|<")
_TOKEN = re.compile(_PIECE % r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+""", re.S)
_PLAIN = re.compile(_PIECE.replace("[^\\s/>]", "[^\\s/<>]") % "[^<>]*+", re.S)
_MARK = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Line:
    """A block's text and how much of it counts as content.

    Also the number of hinted elements around it, and whether it is inside an
    article element, a heading and an element that holds text as such.
    """

    text: str
    weight: int
    hints: int
    in_main: bool
    heading: bool
    is_text: bool


class Element(NamedTuple):
    """An open element, with what it takes over from those around it."""

    name: str = ""
    block: str = ""
    aside: bool = False
    hints: int = 0
    in_main: bool = False
    in_link: bool = False


def _is_aside(name: str, attributes: str, in_main: bool) -> bool:
    """Whether the element's text is never the article's."""
    if name in ASIDE and not (name == "header" and in_main):  # an article's header holds its title
        return True
    return name not in ("html", "body") and bool(_HIDDEN.search(attributes))


def _is_hinted(name: str, attributes: str, in_main: bool) -> bool:
    if not attributes or name in ("html", "body"):
        return False
    words = set()
    for mark in _MARK.findall(attributes):
        for token in mark.strip("\"'").lower().split():
            parts = re.split(r"[^a-z0-9]+", token)
            if parts[0] not in ("has", "with", "no"):  # such classes tell about other elements
                words.update(parts)
    if in_main or name in MAIN:
        words.discard("header")
    return bool(words & ASIDE_WORDS)


def _closed(page: str, name: str) -> dict[int, int]:
    """Where the elements of a name end that have an end tag, by where their start tags end."""
    ends, open_ = {}, []
    for tag in re.finditer(rf"<(/?){name}(?=[\s/>])[^<>]*+>", page, re.I):
        if not tag[1]:
            if not tag[0].endswith("/>"):
                open_.append(tag.end())
        elif open_:
            ends[open_.pop()] = tag.end()
    return ends


def page_lines(page: str) -> list[Line]:
    """The page's blocks as lines, without markup; text that is never the article's weighs nothing.

    Unclosed elements end with the element around them, as browsers do it.
    """
    lines: list[Line] = []
    parts: list[str] = []
    stack = [Element()]
    names: Counter[str] = Counter()
    skipped: dict[str, dict[int, int]] = {}
    linked, after_break = 0, False

    def end_line(at_break: bool = False):
        nonlocal linked, after_break
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            around = stack[-1]
            is_text = (around.block in TEXTS or at_break or after_break
                       or around.block in ITEMS and 2 * linked <= len(text))
            lines.append(Line(text, 0 if around.aside else len(text), around.hints, around.in_main,
                              around.block in HEADINGS, is_text))
        linked, after_break = 0, at_break

    at, pattern = 0, _TOKEN
    while match := pattern.match(page, at):
        name = match[2]
        if name is None:
            if match[0] == "<" and pattern is _TOKEN and page[at + 1:at + 3].strip("/")[:1].isalpha():
                pattern = _PLAIN
                continue
            at = match.end()
            if not match[0].startswith(("<!", "<?")):
                parts.append(match[0])
                linked += len(match[0].strip()) if stack[-1].in_link else 0
            continue
        at = match.end()
        name, attributes = name.lower(), match[3]
        if match[1]:
            if name in BLOCKS:
                end_line(name == "br")
            if names[name]:
                while (closed := stack.pop().name) != name:
                    names[closed] -= 1
                names[name] -= 1
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name in SKIPPED:
            if name not in skipped:
                skipped[name] = _closed(page, name)
            at = skipped[name].get(at, at)
            continue
        around = stack[-1]
        marked, hinted = _is_aside(name, attributes, around.in_main), _is_hinted(name, attributes, around.in_main)
        if name in BLOCKS or marked or hinted:
            end_line(name == "br")
        if name not in VOID and not attributes.endswith("/"):
            names[name] += 1
            stack.append(Element(name, name if name in BLOCKS else around.block, around.aside or marked,
                                 around.hints + hinted, around.in_main or name in MAIN, around.in_link or name == "a"))
    end_line()
    return lines


def window_sums(weights: list[int]) -> list[int]:
    """The weight of the window that ends at each line, and of those that end after the last one."""
    padded = [0] * (WINDOW - 1) + weights + [0] * (WINDOW - 1)
    return [sum(padded[i:i + WINDOW]) for i in range(len(padded) - WINDOW + 1)]


def drop_hinted(lines: list[Line]) -> None:
    """Take the weight of lines in more hinted elements than the page's running text is in."""
    longest = {n: max(window_sums([line.weight * (line.hints == n) for line in lines]))
               for n in sorted({line.hints for line in lines})}
    top = max(longest.values(), default=0)
    level = next((n for n, most in longest.items() if most >= LONG and most * DWARFED >= top), 0)
    for line in lines:
        line.weight *= line.hints <= level


def main_runs(lines: list[Line]) -> list[tuple[int, int]]:
    """Ranges of lines between a surge and the next dive of the windowed text length.

    The sum over a window surges where it reaches that of running text, or a
    quarter of the page's largest if that is less, and dives where it falls below.
    Short lines at the ends of a run are left out, up to a heading.
    """
    sums = window_sums([line.weight for line in lines])
    least = max(min(RUNNING, max(sums, default=0) / 4), 1)
    runs, surge = [], None
    for i, total in enumerate([*sums, 0]):
        if total >= least and surge is None:
            surge = i
        elif total < least and surge is not None:
            start, end = max(surge - WINDOW + 1, runs[-1][1] if runs else 0), min(i, len(lines))
            surge = None
            while start < end and lines[start].weight * WINDOW < least and not (lines[start].heading and lines[start].weight):
                start += 1
            while start < end and lines[end - 1].weight * WINDOW < least:
                end -= 1
            if start < end:
                runs.append((start, end))
    return runs


def main_text(page: str) -> str:
    """The blocks in the page's runs of text, one per line.

    If the page has an article element with text, only its blocks take part, and those
    in elements for text count as running text however short they are.
    """
    lines = page_lines(page)
    drop_hinted(lines)
    article = [line for line in lines if line.in_main]
    if any(line.weight for line in article):
        lines = article
        for line in lines:
            if line.is_text and line.weight:
                line.weight = max(line.weight, RUNNING)
    return "\n".join(line.text for start, end in main_runs(lines) for line in lines[start:end] if line.weight)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` (empty if none) and its ``n_chars`` for every page."""
    def extract(sources: list[str]):
        texts = [main_text(s) for s in sources]
        return texts, [len(t) for t in texts]

    return map_rows(pages, [F.coalesce("html", F.lit(""))], "text string, n_chars long", lambda: extract,
                    keep=["page_id", "url"])
