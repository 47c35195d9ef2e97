"""Main text of web pages, with each host's page template deduced from its own pages.

Tags and text runs that occur equally often on every page of a host were written by its page
template, not for one page. Such tokens form equivalence classes: groups that share one
occurrence vector. Classes that hold tags and recur on most pages make up the template; a
token's role includes the containers around it, so classes nest as their containers do. What
stands in the remaining slots of the article is the text of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read, stored, text_batches
from salesmart.llm.urls import split_url

MIN_PAGES = 5
PAGE_SHARE = 0.8
# a longer block is an article's own words, unless the template writes the whole container around it
TEMPLATE_WORDS = 12
# browsers nest no deeper either; what follows stands in the last container
DEPTH = 512

CONTAINERS = {"html", "head", "body", "nav", "header", "footer", "aside", "main", "article", "section", "div", "form",
              "ul", "ol", "dl", "table", "figure", "dialog", "title", "noscript", "select", "button", "textarea", "template",
              "iframe", "svg", "menu"}
BLOCKS = CONTAINERS | {"p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "br", "hr", "tr", "td", "th", "caption",
                       "blockquote", "pre", "figcaption", "address", "thead", "tbody", "option", "legend", "details", "summary"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# containers that never hold an article's text
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "dialog", "noscript", "select", "button", "textarea", "template",
              "iframe", "svg", "menu", "title"}
# of these, the ones that also rule out an article within them; a form may hold the whole page
TEASER_TAGS = ASIDE_TAGS - {"form"}
# words in a class or id that say the same
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|"
    r"sidebar|side|aside|widget|related|recommended|share|sharing|social|comments?|replies|disqus|respond|cookies?|consent|"
    r"gdpr|notices?|popup|modal|newsletter|subscribe|signup|login|search|legal|copyright)(?:$|[\s_-])", re.IGNORECASE)

_TEASER_NAMES = re.compile(r"(?:^|\s)(?:comments?|replies|related|recommended|sidebar|widget|promo|teaser)(?:$|\s)", re.IGNORECASE)

# whatever is left open ends with the page, so no part of a page is scanned twice
_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)|<[!?][^>]*+(?:>|$)
                    |<(/?)([A-Za-z][\w:-]*+)((?:[^>=]|=\s*+(?:"[^"]*+(?:"|$)|'[^']*+(?:'|$))?)*+)(?:>|$)""",
                    re.DOTALL | re.IGNORECASE | re.VERBOSE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


def page_tokens(page: str) -> Iterator[tuple[str, str, str, tuple[int, ...]]]:
    """The tags (``tag``) and text runs (``text``) of a page as ``(kind, containers, content, places)``.

    ``places`` tells containers of one name apart by where they start. Only containers nest; a missing end tag is closed by the end of the container around it.
    """
    around: list[str] = []
    places: tuple[int, ...] = ()
    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield "text", "/".join(around), page[at:m.start()], places
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        names = " ".join(sorted(x.strip("\"'") for x in _NAMES.findall(m[4]))) if m[4] else ""
        label = f"{name}.{names}".replace("/", " ") if names else name
        if m[2]:
            opened = next((i for i in range(len(around) - 1, -1, -1) if around[i].split(".", 1)[0] == name), None)
            if opened is not None:
                del around[opened:]
                places = places[:opened]
            yield "tag", "/".join(around), f"/{name}", places
        else:
            yield "tag", "/".join(around), label, places
            if name in CONTAINERS and not m[4].endswith("/") and len(around) < DEPTH:
                around.append(label)
                places += (m.start(),)
    if at < len(page):
        yield "text", "/".join(around), page[at:], places


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def role(kind: str, around: str, content: str) -> int:
    """A number for a token in its containers."""
    return xxhash.xxh3_64_intdigest(f"{kind}\n{around}\n{content}") - (1 << 63)


def host_templates(pages: DataFrame) -> DataFrame:
    """The text runs that each host's template writes, as ``(host, template)``.

    Occurrence vectors are compared by a sum over the pages of hash values of page and count,
    so they are gathered by partial sums and never put together. Copies of a page count as one.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, tokens = [], []
            for page in batch.column(1).to_pylist():
                counts: Counter = Counter()
                for kind, around, content, _ in page_tokens(page or ""):
                    text = clean(content) if kind == "text" else content
                    if text:
                        counts[role(kind, around, text), kind == "tag"] += 1
                keys.append(xxhash.xxh3_64_intdigest(page or "") - (1 << 63))
                tokens.append([{"token": token, "is_tag": is_tag, "times": times} for (token, is_tag), times in counts.items()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array(tokens, held)],
                                             names=["host", "page", "tokens"])

    held = pa.list_(pa.struct([("token", pa.int64()), ("is_tag", pa.bool_()), ("times", pa.int32())]))
    # only numbers for a page's tokens are sent on, not its html
    seen = (pages.select("host", "html")
            .mapInArrow(occurrences, "host string, page long, tokens array<struct<token: long, is_tag: boolean, times: int>>"))
    distinct = stored(seen.dropDuplicates(["host", "page"]), "page-tokens")
    found = (distinct.select("host", "page", F.inline("tokens")).groupBy("host", "token", "is_tag")
             .agg(F.sum(F.shiftright(F.xxhash64("page", "times"), 24)).alias("vector"), F.count("*").alias("pages")))
    total = distinct.groupBy("host").agg(F.count("*").alias("total")).where(F.col("total") >= MIN_PAGES)
    frequent = found.join(total, "host").where(F.col("pages") >= PAGE_SHARE * F.col("total"))
    classes = (frequent.groupBy("host", "vector")
               .agg(F.max("is_tag").alias("valid"), F.collect_list(F.when(~F.col("is_tag"), F.col("token"))).alias("texts")))
    return (classes.where("valid and size(texts) > 0").groupBy("host")
            .agg(F.flatten(F.collect_list("texts")).alias("template")))


def containers(around: str) -> list[tuple[str, str]]:
    """Tag and names of each container in a path, from the outside in."""
    return [(c.partition(".")[0], c.partition(".")[2]) for c in around.split("/") if c]


def start_of(path: list[tuple[str, str]], home: str) -> int | None:
    """How many containers lead into the ``home`` element of a path; none for a teaser or a reader's comment."""
    at = next((i for i, (tag, _) in enumerate(path) if tag == home), None)
    if at is None or any(tag in TEASER_TAGS or _TEASER_NAMES.search(names) for tag, names in path[:at + 1]):
        return None
    return at + 1


def article_start(path: list[tuple[str, str]], home: str | None) -> int | None:
    """How many containers lead into the article that holds this path, or None outside it.

    The names of the article's own element say nothing about its text. Without such an element the
    body is the article, and its ``header`` is the site's, not the article's title.
    """
    start = start_of(path, home) if home else sum(tag in ("html", "body") for tag, _ in path)
    if start is None or any(tag in ASIDE_TAGS or ASIDE_NAMES.search(names) or (tag == "header" and not home)
                            for tag, names in path[start:]):
        return None
    return start


def article_text(page: str | None, template: set[int]) -> str:
    """Text of the slots in a page's article, blocks joined by one space.

    The article is what ``article`` holds, else ``main``, else the body; containers made for
    menus, adverts, comments and the like do not belong to it, nor do containers and short
    paragraphs that the template writes as a whole. Headings stay, and so does every run of text
    in a block with words of the page's own.
    """
    tokens = list(page_tokens(page or ""))
    paths = {f"{t[1]}/{t[2]}" for t in tokens if t[0] == "tag" and t[2].partition(".")[0] in ("article", "main")}
    home = next((x for x in ("article", "main") if any(start_of(containers(p), x) is not None for p in paths)), None)
    runs: list[tuple[int, tuple[int, ...], str]] = []
    # containers and blocks with words of the page's own, and containers with text of the template
    own: set[int] = set()
    own_blocks: set[int] = set()
    written: set[int] = set()
    judged: dict[str, int | None] = {}
    block, heading, drops = 0, False, False
    for kind, around, content, within in tokens:
        if around not in judged:
            judged[around] = article_start(containers(around), home)
        if kind == "tag":
            name = content.split(".", 1)[0]
            if name.strip("/") in BLOCKS:
                block, heading = block + 1, name in HEADINGS
        elif judged[around] is not None:
            text, inner = html.unescape(content), within[judged[around]:]
            runs.append((block, inner, text))
            plain = " ".join(text.split())
            if plain and role("text", around, plain) not in template:
                own.update(inner)
                drops = bool(template)
                own_blocks.add(block)
            elif plain and (heading or plain.count(" ") >= TEMPLATE_WORDS):
                own_blocks.add(block)
            if plain and not heading:
                written.update(inner)
    # a template leaves room for an article: where it seems to write all of it, the pages are copies and nothing is dropped
    parts: list[str] = []
    last = 0
    for block, inner, text in runs:
        if not drops or (block in own_blocks and not any(c in written and c not in own for c in inner)):
            parts += [" ", text] if block != last else [text]
            last = block
    return " ".join("".join(parts).split())


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, to the rows of ``pages``.

    A null or empty page, or one without an article's text, gives an empty text; an empty table
    gives no rows, and a very long page is read whole, in time that grows with its length. Pages of a
    host with fewer than five pages, and pages without a url, are read without a template.
    Repeated rows stay; a column named ``text`` is replaced.
    """
    text_batches(pages.sparkSession)
    hosted = pages.drop("text").withColumn("_host", split_url(F.col("url"))[0])
    templates = stored(host_templates(hosted.select(F.col("_host").alias("host"), "html")), "page-templates")

    @F.pandas_udf("string")
    def text(page: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([article_text(p, set() if t is None else set(map(int, t))) for p, t in zip(page, template, strict=True)], dtype=object)

    return (hosted.join(templates.withColumnRenamed("host", "_host"), "_host", "left")
            .withColumn("text", text("html", "template")).drop("_host", "template"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_articles(read(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
