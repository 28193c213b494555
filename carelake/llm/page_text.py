"""Extract the main text of web pages by what the pages of a host have in common.

Pages of one host share a template. Its commonest layouts give one pattern page
each, and every page is aligned with the pattern that it resembles most by simple
tree matching. A pattern's element is constant, and thus template, when one
text stands there on ``SHARE`` of the pages aligned with it; where the text
differs, it is content. Only pages with the constant text lose it, so a footer of
another year, a stub or a broken page doesn't disturb the others. Texts are
counted by grouped aggregation, so a host may have any number of pages.

The text of a page is then that of its article (or of the whole body, if
nothing is marked as one), without template elements and without elements that
their tag or name marks as menu, header, footer, sidebar, notice, advert, form
or comments. A name counts only if it says nothing else: "related-posts" goes,
"related-work" stays. Paragraphs and headings inside an article are never taken for
template, so an article that a site repeats is kept. Null and empty pages have
an empty text. Pages with the same text count once; a host with fewer than
``AGREEING`` different texts has no template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Set

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.page_trees import Node, blocks, matched, outline, pack, parse, template_mark
from carelake.session import cut_lineage

#: Different pages that must agree on an element before it counts as template, and
#: their least share of the pages that have text at its place.
AGREEING, SHARE = 3, 0.5
#: Layouts of a host that give a pattern, each with at least ``AGREEING`` pages but for the first.
PATTERNS = 3
#: Instead of a digest: the page has some text at the place.
ANY_TEXT = 0
#: A tag with its class: the different ones of a page, in order, are its layout.
_TAG = r"<[a-zA-Z]+(?:\s+class=[\"']?[^\"'>]*)?"


def host_of(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for host, html, patterns in zip(rows["host"], rows["html"], rows["patterns"]):
            parts = outline(parse(html))
            for part, place in matched(parts, patterns):
                found.append((host, place, ANY_TEXT, parts[0].text))
                if part.fixed:
                    found.append((host, place, template_mark(place, part.text), parts[0].text))
        yield pd.DataFrame(found, columns=["host", "place", "text", "page"])


def _articles(page: Node) -> list[Node]:
    """The outermost elements marked as article, else as main part."""
    for tag in ("article", "main"):
        found, todo = [], [page]
        while todo:
            node = todo.pop()
            if node is not page and node.surrounds:
                continue
            if node.tag == tag:
                found.append(node)
            else:
                todo += [c for c in reversed(node.children) if isinstance(c, Node)]
        if found:
            return [node for node in found if not node.teaser] or found
    return []


def main_text(html: str | None, patterns: Sequence[bytes] = (), template: Set[int] = frozenset()) -> str:
    """Text of the article in ``html``; ``template`` marks the constant texts of the host's ``patterns``."""
    if not html:
        return ""
    page = parse(html)
    if template:
        for part, place in matched(outline(page), patterns):
            if part.fixed and template_mark(place, part.text) in template:
                for node in part.slot:
                    node.hidden = True
    return "\n".join(blocks(_articles(page) or [page]))


def _main_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        texts = [main_text(html) if template is None else main_text(html, patterns, frozenset(template))
                 for html, patterns, template in zip(rows["html"], rows["patterns"], rows["template"])]
        yield rows[["page_id", "url"]].assign(text=texts)


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows[["host", "rank"]].assign(outline=[pack(outline(parse(html))) for html in rows["html"]])


def host_patterns(rows: DataFrame) -> DataFrame:
    """``host, patterns``: outlines of the shortest page of each common layout, for ``rows`` of ``host, html``."""
    tags = F.regexp_extract_all(F.translate("html", "0123456789", ""), F.lit(_TAG), F.lit(0))
    page = F.struct(F.length("html").alias("length"), F.xxhash64("html").alias("digest"))
    layouts = (rows.select("host", page.alias("page"), F.xxhash64(F.array_distinct(tags)).alias("layout"))
               .groupBy("host", "layout").agg(F.count("*").alias("n"), F.min("page").alias("page")))
    enough = layouts.groupBy("host").agg(F.sum("n").alias("n")).where(F.col("n") >= AGREEING)
    common = Window.partitionBy("host").orderBy(F.desc("n"), "layout")
    # Stored, so that its size is known when it meets the pages: a small one needs no shuffle of theirs.
    chosen = cut_lineage(
        layouts.withColumn("rank", F.row_number().over(common)).where(F.col("rank") <= PATTERNS)
        .where((F.col("rank") == 1) | (F.col("n") >= AGREEING)).join(enough, "host", "left_semi")
        .select("host", "rank", "page.digest"))
    pages = (rows.withColumn("digest", F.xxhash64("html")).join(chosen, ["host", "digest"])
             .groupBy("host", "rank").agg(F.min("html").alias("html")))
    return cut_lineage(pages.mapInPandas(_outlines, "host string, rank int, outline binary").groupBy("host")
                       .agg(F.sort_array(F.collect_list(F.struct("rank", "outline"))).alias("ranked"))
                       .select("host", F.col("ranked.outline").alias("patterns")))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, patterns, template``: pattern pages of each host, and marks of the texts constant in them."""
    rows = pages.select(host_of("url").alias("host"), "html").where("html != '' and host != ''")
    patterns = host_patterns(rows)
    votes = rows.join(patterns, "host").mapInPandas(_votes, "host string, place long, text long, page long")
    often = cut_lineage(votes.groupBy("host", "place", "text").agg(F.count_distinct("page").alias("n"))
                        .where(F.col("n") >= AGREEING))
    places = often.where(F.col("text") == ANY_TEXT).select("host", "place", F.col("n").alias("pages"))
    fixed = (often.where(F.col("text") != ANY_TEXT).join(places, ["host", "place"])
             .where(F.col("n") >= SHARE * F.col("pages")))
    return cut_lineage(fixed.groupBy("host").agg(F.collect_set("text").alias("template")).join(patterns, "host"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page."""
    rows = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    return (rows.join(host_templates(pages), "host", "left").select("page_id", "url", "html", "patterns", "template")
            .mapInPandas(_main_texts, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page as plain text, with its length."""
    found = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
