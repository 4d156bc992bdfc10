"""The main text of web pages, as the best-scoring run of words and tags.

A page is read as a sequence in which words score positive and tags negative.
One linear scan finds the contiguous run with the highest sum. Pages that mark
their article with ``<article>`` or ``<main>`` are the labels from which the
weights are learnt: each tag costs more the more often it stands outside the
article. The same goes for the names that elements have as class, id or role:
words in an element whose name stands beside articles, such as ``sidebar``, score
negative, and those in one that belongs to articles cost no tags. The innermost
element with such a name decides.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import map_texts
from turnstile.sources.parquet import read_table

# Labelled pages to learn from (expected number), chosen by a hash of the address.
SAMPLE_PAGES = 2000
# Words that a tag costs if it never stands in an article.
TAG_COST = 5.0
# Pages that must have a class, id or role for it to count.
LEAST_PAGES = 5
# Weight of the assumption below, in occurrences of a tag.
ASSUMED = 5

# Tags taken to belong to articles until the labelled pages say otherwise.
TEXT_TAGS = frozenset("""article b blockquote br code em figcaption figure h1 h2 h3 h4 h5 h6 i img main p pre q s section
    small span strong sub sup table tbody td th tr u""".split())
# Elements that start and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
HIDDEN = "hidden"
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
RAW_TAGS = frozenset("iframe noscript object script style svg template textarea title".split())
ARTICLE_TAGS = frozenset(("article", "main"))

# Elements taken to stand beside articles, and names taken to mark such elements, until labelled pages say otherwise.
SIDE_TAGS = frozenset("aside button dialog footer form header menu nav select".split())
SIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disqus footer form header masthead menu modal nav navbar navigation newsletter
    notice notices popup promo promoted related respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
# In a name such as no-sidebar these say that the element is something else.
DENIALS = frozenset("has no not with without".split())
# These elements are text, whatever their names are.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Share of words outside articles from which on a name says beside, and up to which it says inside.
BESIDE, INSIDE = 0.9, 0.1

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.DOTALL)
_ATTRIBUTES = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PARTS = re.compile(r"[a-z]+|[0-9]+")


def _names(tag: str, attributes: str) -> list[str]:
    """What an element is called: its tag if that can stand beside or around articles, and ``.name`` for class, id and role."""
    found = [tag] if tag in SIDE_TAGS or tag in ARTICLE_TAGS else []
    if attributes and tag not in HEADINGS and tag not in ("html", "body"):
        for name, *values in _ATTRIBUTES.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name in ("class", "id", "role"):
                found += [f".{own}" for own in value.split()]
            elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
                found.append(HIDDEN)
    return found


def _is_side(name: str) -> bool:
    """Whether a name is taken to mark elements beside articles."""
    if name in SIDE_TAGS or name == HIDDEN:
        return True
    parts = _NAME_PARTS.findall(name) if name[0] == "." else ()
    return not SIDE_NAMES.isdisjoint(parts) and DENIALS.isdisjoint(parts)


@dataclass
class Page:
    """A page as scored events (tag name or number of words) and blocks of text."""

    events: list[str | int] = field(default_factory=list)
    names: list[tuple[tuple[str, ...], ...]] = field(default_factory=list)  # per event: those of the open elements, the innermost last
    within: list[int | None] = field(default_factory=list)  # per event: open elements around the article; None outside it
    blocks: list[str] = field(default_factory=list)
    block_events: list[list[int]] = field(default_factory=list)  # the events of each block's words


def parse(source: str) -> Page:
    """Read markup leniently: missing and surplus end tags are allowed."""
    page, stack, text, own = Page(), [], [], []
    article = None  # number of named elements around it, and its depth

    def close_block() -> None:
        joined = " ".join("".join(text).split())
        if joined:
            page.blocks.append(joined)
            page.block_events.append(own.copy())
        text.clear()
        own.clear()

    def add(event: str | int) -> None:
        page.events.append(event)
        page.names.append(stack[-1][1] if stack else ())
        page.within.append(article and article[0])

    at = 0
    while at < len(source):
        tag = _TOKEN.search(source, at)
        words = source[at:tag.start() if tag else len(source)]
        if words:
            words = html.unescape(words)
            if count := len(words.split()):
                own.append(len(page.events))
                add(count)
            text.append(words)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in BLOCK_TAGS:
            close_block()
        elif name in ("br", "td", "th"):
            text.append(" ")
        if tag[1] or tag[4]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
                if article is not None and article[1] > depth:
                    article = None
            add(name)
            continue
        if name in RAW_TAGS:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        if name in BLOCK_TAGS and any(entry[0] == "p" for entry in stack[-8:]):
            # A block ends an open paragraph.
            del stack[max(k for k, entry in enumerate(stack) if entry[0] == "p"):]
        add(name)
        if name not in VOID_TAGS:
            around = stack[-1][1] if stack else ()
            names = tuple(_names(name, tag[3] or tag[6] or ""))
            if article is not None and name == "header":
                names = names[1:]  # the head of an article
            stack.append((name, (*around, names) if names else around))
            if name in ARTICLE_TAGS and article is None and not any(_is_side(n) for own_names in stack[-1][1] for n in own_names):
                article = (len(around), len(stack))
    close_block()
    return page


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest positive sum; the first of equals."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for place, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, place
        total += score
        if total > best:
            best, span = total, (start, place + 1)
    return span


def _cost(name: str, within: int, outside: int) -> float:
    """Words that a tag costs, or of which an element with the name has none in articles."""
    if name in TEXT_TAGS or name in ARTICLE_TAGS:
        within += ASSUMED
    elif name[0] != "." or _is_side(name):
        outside += ASSUMED
    return TAG_COST * outside / max(within + outside, 1)


class _Sides:
    """Whether words in elements of given names stand inside (1) or beside (-1) articles, or the names don't say (0)."""

    def __init__(self, costs: dict[str, float]):
        self._costs = costs
        self._known: dict[tuple[tuple[str, ...], ...], int] = {(): 0}

    def _of_element(self, names: tuple[str, ...]) -> int:
        shares = [(self._costs[n] if n in self._costs else _cost(n, 0, 0)) / TAG_COST for n in names if n in self._costs or n[0] != "." or _is_side(n)]
        return -1 if any(share >= BESIDE for share in shares) else int(any(share <= INSIDE for share in shares))

    def __call__(self, names: tuple[tuple[str, ...], ...]) -> int:
        if names not in self._known:
            self._known[names] = self._of_element(names[-1]) or self(names[:-1])
        return self._known[names]


def main_text(source: str | None, costs: dict[str, float]) -> str:
    """Blocks of the best run whose words score positive, joined by an empty line; empty if there are no words."""
    page, side = parse(source or ""), _Sides(costs)
    sides = [side(names) for names in page.names]
    scores = [(event if own >= 0 else -event) if isinstance(event, int) else
              0.0 if own > 0 else -costs.get(event, _cost(event, 0, 0)) for event, own in zip(page.events, sides, strict=True)]
    start, end = best_run(scores)
    return "\n\n".join(block for block, events in zip(page.blocks, page.block_events, strict=True)
                       if any(start <= event < end and scores[event] > 0 for event in events))


def _occurrences(page: Page) -> Counter:
    """How often each tag, and how many words under each name, stand within the page's article and outside it."""
    seen = Counter()
    for event, names, around in zip(page.events, page.names, page.within, strict=True):
        if isinstance(event, str):
            if event not in ARTICLE_TAGS and not (around is not None and event in SIDE_TAGS):
                seen[event, around is not None] += 1
            continue
        for depth, own in enumerate(names):
            for name in own:
                # Adverts and comments that a page has inside its article are no part of the text.
                if name[0] == "." and not (around is not None and depth >= around and _is_side(name)):
                    seen[name, around is not None] += event
    return seen


def learn_costs(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Cost of each tag and name, from where they stand in pages that mark their article.

    Names that fewer than LEAST_PAGES of these pages have are left out.
    """
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    total = marked.count()
    chosen = marked.filter(F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample / max(total, 1)))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen, having = Counter(), Counter()
        for source in batch.column(0):
            own = _occurrences(parse(source.as_py()))
            seen += own
            having.update({name: 1 for name, _ in own})
        return pa.RecordBatch.from_arrays(
            [pa.array([name for name, _ in seen], pa.string()), pa.array([own for _, own in seen], pa.bool_()),
             pa.array(list(seen.values()), pa.int64()), pa.array([having[name] for name, _ in seen], pa.int64())],
            ["name", "within", "n", "pages"])

    counts = map_texts(chosen, ["html"], "name string, within boolean, n long, pages long", count)
    rows = (counts.groupBy("name").agg(F.sum(F.when(F.col("within"), F.col("n")).otherwise(0)).alias("within"),
                                       F.sum(F.when(F.col("within"), 0).otherwise(F.col("n"))).alias("outside"),
                                       F.sum("pages").alias("pages"))
            .filter(~F.col("name").startswith(".") | (F.col("pages") >= LEAST_PAGES)).collect())
    return {r.name: _cost(r.name, r.within, r.outside) for r in rows}


def extract(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """Per row: page_id, url, text and n_chars (code points). NULL and wordless pages have an empty text."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(source.as_py(), costs) for source in batch.column(2)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return map_texts(pages, ["page_id", "url", "html"], "page_id long, url string, text string, n_chars long", run)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page of the ``pages`` table of ``base``."""
    pages = read_table(spark, base, "pages")
    return extract(pages, learn_costs(pages))
