"""Main text of web pages, with the template of each host deduced from its pages.

Tokens (text blocks and structural tags) that occur equally often in the same
pages of a host form an equivalence class (Arasu and Garcia-Molina, "Extracting
Structured Data from Web Pages").  Classes that span nearly all of a host's
pages are its template: their tags nest the page into slots, and their texts
are the same everywhere.  Menus, adverts and other furniture are told by their
elements.  A page that marks its article keeps all of it; the template only
cleans pages that don't.

An occurrence vector is kept as one hash, summed over pages, so classes come
from two plain aggregations, and a host with a third of all pages is no
different from any other.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.host_trust import url_host
from kinora.llm.rows import map_batches, read_table, stored

#: A class belongs to the template if it spans this share of a host's pages, and this many at least.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 10
#: A template's text of more words than this is taken for content that several pages share, and stays.
TEMPLATE_WORDS = 25

#: Elements whose content is no text of the page.
_RAW = "script style noscript template textarea title svg math iframe object select"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW.replace(' ', '|')})\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section"
    " summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end where another of their kind, or the element around them, begins or ends.
_SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
_FURNITURE = frozenset("nav footer aside form button menu dialog search".split())
_FURNITURE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split()
)
#: Words of a class or id that name furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login paywall comment comments"
    " disqus respond replies reply discussion sidebar sidebars widget widgets menu menus nav navbar navigation breadcrumb"
    " breadcrumbs pagination pager share sharing social related recommended footer masthead toolbar skip".split()
)
#: Words of a class or id around articles that are not the page's own.
_OTHERS_NAMES = frozenset(
    "comment comments disqus respond replies reply discussion related recommended sponsor sponsored promo promotion widget"
    " widgets".split()
)
#: How surely an element is furniture.  A layout's name, as in ``has-sidebar``, says nothing about an article inside.
_LAYOUT, _OTHERS, _CERTAIN = 1, 2, 3
#: Whose article a block is in: one among others' articles counts if the page has no article besides.
_DOUBTFUL, _OWN = 1, 2
#: Path of furniture inside a line of text, which is left out of the line.
_MUTED = "-"
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _furniture(tag: str, attributes: str, in_article: bool) -> int:
    if tag in _FURNITURE or tag == "header" and not in_article:
        return _CERTAIN
    if not attributes or tag in ("body", "html", "article", "main"):
        return 0
    found = 0
    for name, *values in _NAMED.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return _CERTAIN
        if name == "role" and value.lower() in _FURNITURE_ROLES:
            return _CERTAIN
        if name in ("class", "id"):
            parts = {part.lower() for part in _PARTS.findall(value)}
            if not parts.isdisjoint(_OTHERS_NAMES) or not _FURNITURE_NAMES.isdisjoint(value.lower().split()):
                found = _OTHERS
            elif not parts.isdisjoint(_FURNITURE_NAMES):
                found = max(found, _LAYOUT)
    return found


def blocks(html: str) -> Iterator[tuple[str, str, int, int]]:
    """The text blocks of a page in order: path of elements, text, whose article if any, how surely furniture."""
    stack: list[tuple[str, str, int, int]] = [("", "", 0, 0)]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str, int, int]]:
        text = " ".join(references.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield stack[-1][1], text, *stack[-1][2:]

    for token in _TOKEN.finditer(html):
        if not stack[-1][1].startswith(_MUTED):
            parts.append(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in _BLOCKS:
            yield from block()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in _VOID:
            if tag in _BLOCKS:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in _SELF_CLOSING and (stack[i][0] == tag or stack[i][0] == "p"):
                        del stack[i:]
                        break
                    if stack[i][0] in _BLOCKS:
                        break
            _, path, in_article, furniture = stack[-1]
            hidden = furniture if furniture == _CERTAIN else max(furniture, _furniture(tag, attributes, in_article > 0))
            if tag in ("article", "main"):
                in_article = _DOUBTFUL if in_article == _DOUBTFUL or furniture == _OTHERS else _OWN
                if furniture < _CERTAIN:
                    path, hidden = path.removeprefix(_MUTED), 0
            if tag in _BLOCKS:
                path = f"{path}/{tag}"
            elif hidden and not furniture:
                path = _MUTED
            stack.append((tag, path, in_article, hidden))
    if not stack[-1][1].startswith(_MUTED):
        parts.append(html[at:])
    yield from block()


def _hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace")), "big", signed=True)


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line, without furniture.

    A page without an article or main element gives all its blocks but the
    short texts of the template.  If the page has no other texts than the
    template's, it is a copy of its neighbours and stays whole.
    """
    found = [(text, in_article) for _, text, in_article, furniture in blocks(html) if not furniture]
    whose = max((in_article for _, in_article in found), default=0)
    texts = [text for text, in_article in found if in_article == whose]
    if not whose:
        shared = [_hash(text) in template for text in texts] if template else []
        if not all(shared):
            texts = [t for t, same in zip(texts, shared, strict=True) if not same or t.count(" ") >= TEMPLATE_WORDS]
    return "\n".join(texts)


def occurrences(pages: DataFrame) -> DataFrame:
    """``(host, token, is_text, vector)``: each token of each page, with a hash of the page and its count there."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, tokens, texts, vectors = [], [], [], []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                page = _hash(html or "")
                counts: Counter[tuple[int, bool]] = Counter()
                for path, text, in_article, furniture in blocks(html or ""):
                    counts[_hash(path), False] += 1
                    if not furniture and not in_article:
                        counts[_hash(text), True] += 1
                for (token, is_text), n in counts.items():
                    hosts.append(host)
                    tokens.append(token)
                    texts.append(is_text)
                    vectors.append(_hash(f"{page} {n}"))
            columns = [pa.array(hosts, pa.string()), pa.array(tokens, pa.int64()), pa.array(texts, pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(vectors, pa.int64())], names=["host", "token", "is_text", "vector"]
            )

    rows = pages.select(url_host("url").alias("host"), "html")
    return map_batches(rows, step, "host string, token long, is_text boolean, vector long")


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: hashes of the texts that belong to each host's template.

    Tokens with equal sums of page hashes have the same occurrence vector.  A
    valid class spans nearly all pages and also holds a tag, which nests it.
    """
    # Sums of each half of the hashes, which stay within a long for two billion pages of a host.
    halves = F.struct(F.sum(F.shiftright("vector", 32)), F.sum(F.col("vector").bitwiseAND(F.lit(0xFFFFFFFF))))
    tokens = stored(
        occurrences(pages)
        .groupBy("host", "token", "is_text")
        .agg(F.count("*").alias("pages"), halves.alias("vector"))
        .where(F.col("pages") >= TEMPLATE_PAGES),
        "page-tokens",
    )
    sizes = pages.groupBy(url_host("url").alias("host")).agg(F.count("*").alias("all_pages"))
    classes = (
        tokens.groupBy("host", "vector", "pages")
        .agg(F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"), F.min("is_text").alias("no_tag"))
        .where(~F.col("no_tag") & (F.size("texts") > 0))
    )
    valid = classes.join(sizes, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    Null, empty and textless pages have an empty text.  Pages with a null url
    share the empty host.  Repeated rows each give their text.
    """
    templates = stored(host_templates(pages), "host-templates").withColumnRenamed("host", "_host")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py() or "", frozenset(template.as_py() or ()))
                for html, template in zip(batch["html"], batch["template"], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select("page_id", "url", "html").join(templates, url_host("url") == F.col("_host"), "left").drop("_host")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_batches(rows, step, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of the crawl."""
    return extracted(read_table(spark, tables, "pages"))
