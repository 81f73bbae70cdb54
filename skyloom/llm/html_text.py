"""Main text of web pages by template deduction over the pages of a host.

Elements (as paths of tags and classes) and text blocks are tokens. Over a host's
pages each token has an occurrence vector, known by a sum of page hashes, so that
tokens sharing a vector meet without any task seeing all pages. A class of tokens
with one vector is valid when it holds elements and enough different pages; pages
with the same longest block are copies of one. Text that belongs to a valid class
is part of the host's template, like menus, notices and forms.

Template text goes. Within an article only whole parts go: a list or division whose
text is all template, as a menu is, but not a heading or paragraph that happens to
stand on every page. Where most of a host's free text is in article elements,
these are the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import materialise
from .joins import join_uneven
from .text import utf8

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that start and end a block of text.
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open paragraph or item of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ARTICLE = frozenset({"article", "main"})
#: Elements that never hold an article's text; header only outside an article's start.
ASIDE = frozenset("head nav footer aside form button select template svg canvas object audio video dialog menu".split())
#: Elements that hold parts of a page, rather than a piece of its text.
HOLDERS = frozenset("article aside div dl footer form header main menu nav ol section span table ul".split())
#: Words in the class, id and role of a holder that mark the same, and those that can stand beside them.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
BESIDE_NAMES = frozenset("area article bar block bottom box buttons container entry form global header holder icons inner item items left links list main media module outer page panel post posts primary right secondary section site slot text top user wrap wrapper".split())


@lru_cache(maxsize=10_000)
def _marks_aside(name: str) -> bool:
    """Whether a name as a whole says so: ``cookie-notice`` does, ``related-work`` does not."""
    words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
    return bool(words & ASIDE_NAMES) and words <= ASIDE_NAMES | BESIDE_NAMES


@dataclass(frozen=True)
class Block:
    """Some text between two block tags: what holds it, as a token and as an element of the page."""

    text: str
    path: int
    article: bool
    #: The innermost holder within an article, by its number in the page; -1 without.
    holder: int


@dataclass(frozen=True)
class Page:
    #: Text outside of boilerplate elements, in page order.
    blocks: list[Block]
    #: How often each path of elements occurs.
    paths: dict[int, int]
    #: The holder around each holder within an article.
    around: list[int]


def parse(page: str) -> Page:
    """The text blocks and elements of a page.

    Tags may be left open. A closing tag without an open one is ignored; an open
    one inside another that closes ends with it. The time taken is in proportion to the page.
    """
    stack: list[tuple[str, int, int, bool, bool, int]] = []  # tag, path, path of the holder, in boilerplate, in an article, holder
    open_tags, open_blocks = Counter(), []  # how many of each tag are open, and where the open block elements are
    blocks: list[Block] = []
    paths: dict[int, int] = defaultdict(int)
    around: list[int] = []
    parts: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            _, _, path, _, article, holder = stack[-1] if stack else ("", 0, 0, False, False, -1)
            blocks.append(Block(text, path, article, holder))

    def close(down_to: int) -> None:
        if open_blocks and open_blocks[-1] >= down_to:
            flush()
        while open_blocks and open_blocks[-1] >= down_to:
            open_blocks.pop()
        open_tags.subtract(tag for tag, *_ in stack[down_to:])
        del stack[down_to:]

    while match := _TAG.search(page, at):
        if match.start() > at and not (stack and stack[-1][3]):
            parts.append(html.unescape(page[at:match.start()]))
        at = match.end()
        end, tag, names = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if open_tags[tag] > 0:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if tag == "br":
            parts.append(" ")
        while open_blocks and stack[open_blocks[-1]][0] in SELF_CLOSING.get(tag, ()):
            close(open_blocks[-1])
        if tag in BLOCK:
            flush()
        named = [(k.lower(), v.strip("\"'")) for k, v in _NAMES.findall(names or "")]
        _, path, held, aside, article, holder = stack[-1] if stack else ("", 0, 0, False, False, -1)
        path = _key(str(path), tag, *(v for k, v in named if k == "class"))
        paths[path] += 1
        if tag not in ("html", "body", *ARTICLE):
            aside |= tag in ASIDE or tag == "header" and not article or tag in HOLDERS and any(_marks_aside(v) for _, v in named)
        if tag in VOID or (names or "").endswith("/"):
            continue
        if tag in HOLDERS:
            held = path
            if article:
                around.append(holder)
                holder = len(around) - 1
        if tag in BLOCK:
            open_blocks.append(len(stack))
        open_tags[tag] += 1
        stack.append((tag, path, held, aside, article or tag in ARTICLE, holder))
    if at < len(page) and not (stack and stack[-1][3]):
        parts.append(html.unescape(page[at:]))
    flush()
    return Page(blocks, paths, around)


def _key(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts)) >> 2


def text_token(block: Block) -> int:
    """A text is known by its holder too, but not by its own element, whose class may tell the current page."""
    return _key(str(block.path), block.text)


_TOKENS = {"host": pa.string(), "token": pa.int64(), "vector": pa.int64(), "longest": pa.list_(pa.int64()), "pages": pa.int64(), "chars": pa.int64(), "article_chars": pa.int64()}


def _count_tokens(batches: Iterator[pa.RecordBatch], least_pages: int) -> Iterator[pa.RecordBatch]:
    """Sum each token's vector over the pages of a partition, and for each host (token null) its pages and characters.

    ``longest`` has the longest blocks of an element's pages, as hashes, or ``least_pages`` of them; it is null for texts.
    """
    found: dict[tuple[str, int | None], list] = {}

    def rows() -> pa.RecordBatch:
        columns = list(zip(*((host, token, *v) for (host, token), v in found.items()))) or [()] * len(_TOKENS)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TOKENS.values())], list(_TOKENS))

    for batch in batches:
        for host, url, html_ in zip(batch["host"].to_pylist(), batch["url"].to_pylist(), utf8(batch["html"])):
            text = html_.decode()
            page, own = parse(text), _key("page", url or "", text)
            longest = _key(max((b.text for b in page.blocks), key=lambda t: (len(t), t), default=""))
            for token, n in page.paths.items():
                sums = found.setdefault((host, token), [0, [], 0, 0, 0])
                sums[0] = (sums[0] + own * n) % 2**62
                if len(sums[1]) < least_pages and longest not in sums[1]:
                    sums[1].append(longest)
            for token, n in Counter(map(text_token, page.blocks)).items():
                sums = found.setdefault((host, token), [0, None, 0, 0, 0])
                sums[0] = (sums[0] + own * n) % 2**62
            whole = found.setdefault((host, None), [0, None, 0, 0, 0])
            whole[2] += 1
            whole[3] += sum(len(b.text) for b in page.blocks)
            whole[4] += sum(len(b.text) for b in page.blocks if b.article)
        if len(found) > 100_000:
            yield rows()
            found.clear()
    yield rows()


@dataclass(frozen=True)
class Deduction:
    """When a class of tokens is part of a template."""

    #: Pages with different main text that share a class.
    least_pages: int = 3
    #: Share of a host's text from which on its article elements hold the main text.
    article_share: float = 0.5


def templates(pages: DataFrame, rules: Deduction = Deduction()) -> DataFrame:
    """Per ``host``, its number of ``pages``, whether its ``articles`` hold the main text, and the ``fixed`` text tokens of its template."""
    vector = F.pmod(F.sum(F.col("vector").cast("decimal(38,0)")), F.lit(2**62)).cast("long")
    different = F.size(F.array_distinct(F.flatten(F.collect_set("longest"))))
    counted = pages.mapInArrow(partial(_count_tokens, least_pages=rules.least_pages), "host string, token long, vector long, longest array<long>, pages long, chars long, article_chars long")
    tokens = materialise(counted.groupBy("host", "token").agg(
        vector.alias("vector"), different.alias("different"), *[F.sum(c).alias(c) for c in ("pages", "chars", "article_chars")]), "page-tokens")
    valid = tokens.where(F.col("token").isNotNull() & (F.col("different") >= rules.least_pages)).select("host", "vector").distinct()
    fixed = tokens.where("token is not null and different = 0").join(valid, ["host", "vector"]).groupBy("host").agg(F.collect_list("token").alias("fixed"))
    articles = F.col("article_chars") >= rules.article_share * F.col("chars")
    return tokens.where("token is null").select("host", "pages", articles.alias("articles")).join(fixed, "host", "left")


def main_text(html_: str, articles: bool, fixed: frozenset[int]) -> str:
    """The main blocks of a page, one a line, by the template of its host; all text if none would be left."""
    page = parse(html_)
    blocks = [b for b in page.blocks if articles and b.article] or page.blocks
    free = [text_token(b) not in fixed for b in blocks]
    in_use = {-1}  # holders with some free text
    for block, is_free in zip(blocks, free):
        holder = block.holder
        while is_free and holder not in in_use:
            in_use.add(holder)
            holder = page.around[holder]
    kept = [b for b, is_free in zip(blocks, free) if is_free or b.article and b.holder in in_use]
    return "\n".join(b.text for b in kept or blocks)


#: Text tokens of templates that may be broadcast (16 MB), and the hosts.
MOST_TOKENS, MOST_HOSTS = 2_000_000, 200_000


def extract_main_text(pages: DataFrame, rules: Deduction = Deduction()) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page (``page_id``, ``url``, ``html``).

    White space within a block becomes one space. A page without text, or with
    null html, has an empty text. Pages without a host share one template.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit("")).alias("host"))
    found = materialise(templates(hosted.select("host", "url", "html"), rules), "page-templates")
    size = found.agg(F.count(F.lit(1)).alias("hosts"), F.sum("pages").alias("pages"), F.sum(F.greatest(F.size("fixed"), F.lit(0))).alias("tokens")).first()
    if size["hosts"] <= MOST_HOSTS and (size["tokens"] or 0) <= MOST_TOKENS:
        joined = hosted.join(F.broadcast(found), "host")
    else:
        # Fewer than 10,000 hosts can each have over a 10,000th of all pages.
        joined = join_uneven(hosted, found, ["host"], found.where(F.col("pages") > size["pages"] // 10_000).select("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[str, frozenset[int]] = {}
        for batch in batches:
            texts = []
            for page, host, articles, fixed in zip(utf8(batch["html"]), batch["host"].to_pylist(), batch["articles"].to_pylist(), batch["fixed"]):
                if host not in sets:
                    if len(sets) > 1_000:
                        sets.clear()
                    sets[host] = frozenset(fixed.as_py() or ())
                texts.append(main_text(page.decode(), articles, sets[host]))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (joined.select("page_id", "url", "html", "host", "articles", "fixed")
            .mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
