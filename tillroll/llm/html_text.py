"""Main text of web pages by the distribution of text over line blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Lines whose text lengths are summed into one block.
WINDOW = 3
#: Characters in a block from which running text begins, on pages that mark no article.
SURGE = 80

# Elements without readable text, elements that are never part of an article, and elements that begin a line.
_SILENT = "script|style|noscript|template|textarea|select|iframe|object|svg|canvas|title"
_ASIDE = set("nav footer aside form menu dialog button fieldset".split())
_LINES = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, with the start tags that then end them.
_ENDED_BY = {
    "p": _LINES - set("body caption center dd dt li option summary tbody td tfoot th thead tr".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
    "head": {"body"},
}
# Elements out of which no start tag ends anything, but for their own rows and cells.
_ENCLOSING = set("ul ol dl table button".split())
# Words of class, id and role values that name page furniture.
_FURNITURE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead comments disqus newsletter subscribe signup popup modal overlay pagination pager toolbar "
    "complementary contentinfo".split()
)
# Words that name furniture alone or with words of layout, but not in names such as related-work.
_SOMETIMES = set("banner comment notice notices promotion related replies reply share sharing social widget".split())
_LAYOUT = set(
    "area articles bar block body bottom box button buttons container content form group icons inner item items left line links list "
    "outer page panel posts right row section site slot stories text tools top wrap wrapper".split()
)

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _is_furniture(name: str, rest: str, in_article: bool) -> bool:
    if name in _ASIDE or (name == "header" and not in_article):
        return True
    if not rest or name in ("html", "body", "article", "main"):
        return False
    for value in " ".join(value for found in _NAMES.findall(rest) for value in found if value).lower().split():
        words = {word for word in re.split(r"[^a-z]+", value) if word}
        if words & _FURNITURE or (words & _SOMETIMES and words <= _SOMETIMES | _LAYOUT):
            return True
    return False


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """(text, characters outside links, inside an article) for each line of the page outside its furniture.

    Elements end where HTML says that they do, also without an end tag.  Furniture inside a line does not break it.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = 0
    # The open elements, each with whether it is furniture, and how many of them are furniture, links and articles.
    opened: list[tuple[str, bool]] = []
    count = {"furniture": 0, "link": 0, "article": 0}

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), count["article"] > 0))
        parts.clear()
        linked = 0

    def tally(name: str, furniture: bool, step: int) -> None:
        if name in _LINES and not count["furniture"]:
            end_line()
        count["furniture"] += step * furniture
        count["link"] += step * (name == "a")
        count["article"] += step * (name in ("article", "main"))

    def end_from(place: int) -> None:
        while len(opened) > place:
            tally(*opened.pop(), -1)

    def end_omitted(name: str) -> None:
        for place in range(len(opened) - 1, -1, -1):
            other = opened[place][0]
            if name in _ENDED_BY.get(other, ()):
                end_from(place)
            elif other in _ENCLOSING:
                return

    def end_element(name: str) -> None:
        for place in range(len(opened) - 1, -1, -1):
            other = opened[place][0]
            if other == name:
                return end_from(place)
            # The end tag of an inline element does not reach out of a block.
            if other in _LINES and name not in _LINES and name not in _ASIDE:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if not count["furniture"]:
            text = html[at : token.start()]
            parts.append(text)
            linked += len(text) * (count["link"] > 0)
        at = token.end()
        name = (token["name"] or "").lower()
        if token["close"]:
            end_element(name)
        elif name == "br":
            parts.append(" ")
        elif name and name not in _EMPTY:
            end_omitted(name)
            furniture = _is_furniture(name, token["rest"], count["article"] > 0)
            tally(name, furniture, 1)
            opened.append((name, furniture))
        elif name == "hr" and not count["furniture"]:
            end_line()
    if not count["furniture"]:
        parts.append(html[at:])
    end_line()
    return lines


def main_text(html: str) -> str:
    """The page's running text, one line per block element.

    On pages that mark their article, that is the text in it.  On others, each line starts a block of WINDOW
    lines; a block's text length surges where text outside links begins and dives to nothing where it ends.
    Stretches in which a block reaches SURGE (or the page's best block, if none does) are running text, and all
    lines from the first one's surge to the last one's dive are kept, short ones and links too.
    """
    lines = page_lines(html)
    if any(inside for _, _, inside in lines):
        return "\n".join(text for text, _, inside in lines if inside)
    lengths = np.array([length for _, length, _ in lines] + [0] * WINDOW, dtype=np.int64)
    blocks = sum(lengths[i : len(lengths) - WINDOW + i + 1] for i in range(WINDOW))
    filled = np.concatenate(([False], blocks > 0, [False]))
    surges, dives = np.flatnonzero(filled[1:] & ~filled[:-1]), np.flatnonzero(~filled[1:] & filled[:-1])
    least = min(SURGE, int(blocks.max()))
    running = [(surge, dive) for surge, dive in zip(surges, dives, strict=True) if blocks[surge:dive].max() >= least]
    if not running:
        return ""
    first, last = running[0][0], running[-1][1]
    # The first blocks begin up to WINDOW lines early, on lines without text of their own.
    first += int(np.flatnonzero(lengths[first:last])[0])
    return "\n".join(text for text, _, _ in lines[first:last])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages with the column `text` in place of their html; null or empty html gives an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(html)]
            kept = [name for name in batch.schema.names if name not in (html, "text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(texts, type=pa.string())], names=[*kept, "text"]
            )

    fields = [field for field in pages.schema.fields if field.name not in (html, "text")]
    columns = [*(field.name for field in fields), F.col(html)]
    return pages.select(columns).mapInArrow(extract, StructType([*fields, StructField("text", StringType())]))
