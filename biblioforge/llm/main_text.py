"""Extract the main text of web pages by removing what a site repeats.

Every element of a page is hashed with all it contains. Spark counts, for each
host, with how many different texts an element occurs. What occurs with
half of a host's texts or more is the site's template and is deleted; a text
that is copied to many pages is still one text, so copies don't delete each
other. Elements that are boilerplate by their kind or name (menus, footers,
adverts, forms, comments) go on any page, so that hosts with few pages come
out clean too. All else stays: an article element may be a mere teaser beside
the main text, so it decides nothing.

Defined results: a null or empty page has an empty text. A page without a host
in its url is its own site. Broken markup is read as browsers do: unclosed
elements end with what holds them. Rows that repeat a page_id are each
extracted. Other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import read
from biblioforge.session import new_work_folder, written

#: An element is template if it stands beside so many different texts, and so large a share of the host's.
TEMPLATE_TEXTS, TEMPLATE_SHARE = 10, 0.5

#: Hashes of 16 letters up to which the templates of all hosts are sent to every task.
BROADCAST_HASHES = 500_000

#: A comment, a declaration or a tag. What isn't closed runs to the end of the page, so each character is read once.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CLOSED_BY_ITSELF = frozenset("p li dt dd tr td th option".split())
BOILERPLATE = frozenset("nav header footer aside form button select dialog menu head svg".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe widget".split())
#: Words that a boilerplate name may have beside it, as in "site-header"; any other makes it another name, as in "no-sidebar".
PLACES = frozenset("area bar bottom box container global inner left list main outer page primary right secondary section site top wrapper".split())
#: Elements that hold the main text whatever they are called.
CONTAINERS = frozenset("html body main".split())

PARSED = "page_id long, url string, host string, main string, runs array<string>, elements array<struct<code:string,first:int,last:int>>"


def names_boilerplate(attributes: str) -> bool:
    """Whether a class, an id or the role of an element says that it is boilerplate."""
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.split(r"[_-]+", name)) - PLACES
            if words and words <= BOILERPLATE_NAMES:
                return True
    return False


def parse(page: str) -> tuple[list[str], list[tuple[str, int, int]]]:
    """The runs of text that aren't boilerplate by kind, and each element's hash with its first and last run.

    A boundary between blocks is a space in a run. Dropped runs are empty, so that elements keep their numbers.
    """
    runs, elements = [], []
    stack: list[list] = []  # name, first run, hash, boilerplate
    open_names: Counter[str] = Counter()
    hidden = at = 0

    def close() -> None:
        nonlocal hidden
        name, first, code, boring = stack.pop()
        open_names[name] -= 1
        hidden -= boring
        digest = code.hexdigest()
        if len(runs) > first and name not in INLINE:  # a word in bold is no part of a template
            elements.append((digest, first, len(runs) - 1))
        if stack:
            stack[-1][2].update(digest.encode())

    def add(text: str) -> None:
        runs.append("" if hidden else text)
        if stack and not text.isspace():
            stack[-1][2].update(text.encode("utf-8", "replace"))

    while at < len(page):
        found = _TOKEN.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            add(html.unescape(page[at:end]))
        if not found:
            break
        at = found.end()
        closing, name, rest = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name not in INLINE:
            add(" ")
        if name in RAW:
            if not closing and not rest.endswith("/"):
                over = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = over.end() if over else len(page)
        elif closing:
            if open_names[name]:
                while stack[-1][0] != name:
                    close()
                close()
        elif name not in VOID and not rest.endswith("/"):
            if name in CLOSED_BY_ITSELF and stack and stack[-1][0] == name:
                close()
            boring = name in BOILERPLATE or name not in CONTAINERS and names_boilerplate(rest)
            hidden += boring
            open_names[name] += 1
            stack.append([name, len(runs), blake2b(name.encode(), digest_size=8), boring])
    while stack:
        close()
    return runs, elements


def parsed_pages(pages: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.iloc[a:a + 500]
                found = [parse(page or "") for page in part["html"]]
                main = [blake2b("".join(r).encode("utf-8", "replace"), digest_size=8).hexdigest() for r, _ in found]
                yield part[["page_id", "url", "host"]].assign(main=main, runs=[r for r, _ in found], elements=[
                    [{"code": c, "first": i, "last": j} for c, i, j in e] for _, e in found])

    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .withColumn("host", F.coalesce(F.nullif(host, F.lit("")), F.concat(F.lit("page "), F.monotonically_increasing_id())))
            .mapInPandas(scan, PARSED))


def site_templates(parsed: DataFrame) -> DataFrame:
    """Per host, the hashes of its template's elements.

    Each stands beside half of the host's texts, so there are few, however many pages a host has.
    """
    texts = parsed.groupBy("host").agg(F.count_distinct("main").alias("texts"))
    seen = (parsed.select("host", "main", F.explode(F.expr("array_distinct(transform(elements, e -> e.code))")).alias("code"))
            .distinct().groupBy("host", "code").agg(F.count("*").alias("beside")))
    return (seen.where(F.col("beside") >= TEMPLATE_TEXTS).join(texts, "host").where(F.col("beside") >= TEMPLATE_SHARE * F.col("texts"))
            .groupBy("host").agg(F.collect_set("code").alias("template")))


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars."""
    folder = new_work_folder(pages.sparkSession, "parsed-pages")
    parsed_pages(pages).write.option("compression", "zstd").parquet(folder)  # half the size of the default
    parsed = pages.sparkSession.read.schema(PARSED).parquet(folder)
    templates = written(site_templates(parsed), "site-templates")
    gone = F.expr("filter(elements, e -> array_contains(template, e.code))")
    stays = F.expr("transform(runs, (run, i) -> if(exists(gone, g -> i between g.first and g.last), ' ', run))")
    text = F.when(F.size("gone") > 0, F.array_join(stays, "")).otherwise(F.array_join("runs", ""))
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_HASHES:
        templates = F.broadcast(templates)  # then pages stay where they are; otherwise they are shuffled by host
    return (parsed.join(templates, "host", "left").withColumn("gone", F.coalesce(gone, F.array()))
            .select("page_id", "url", F.btrim(F.regexp_replace(text, r"(?U)\s+", " ")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark, folder: str) -> DataFrame:
    """The main texts of a table folder's pages."""
    return main_texts(read(spark, folder, "pages"))
