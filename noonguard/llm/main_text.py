"""Extracts the main text of web pages with wrappers inferred for each site.

The streams of a site's pages (see ``page_streams``) are merged into one wrapper. Its slots tell
which texts belong to the article: those that are not the same throughout the site. That a text is
inside an element that holds articles is a hint: its slot counts as fixed only if every page has it.
Menus, notices, adverts, forms, comments and the like are known by the names of the elements around them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .page_streams import END, TEXT, parse_page
from .word_codes import chunks
from .wrappers import merge, paths, slots_in

#: Streams merged by one task into one wrapper; more are merged in several turns.
STREAMS_AT_ONCE = 256

ARTICLE = frozenset("article main post entry story content".split())
BESIDE_TAGS = frozenset("<nav <footer <aside <form <button <dialog <head <title <menu <iframe".split())
#: Whole names of classes, ids and roles.
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promotion related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice main-menu main-nav main-navigation nav-bar nav-menu "
    "newsletter-signup related-articles related-posts share-bar share-buttons site-footer site-nav site-navigation "
    "social-links social-share".split())


def in_article(path: list[str]) -> bool:
    return any(ARTICLE & set(re.split("[.-]", name[1:])) for name in path if not name.startswith(("<body", "<html")))


def beside(path: list[str]) -> bool:
    """Whether an element around a text is a menu, notice or the like; a header is one outside articles."""
    for depth, name in enumerate(path):
        tag, *names = name.split(".")
        if tag in BESIDE_TAGS or (tag != "<body" and BESIDE_NAMES & set(names)):
            return True
        if (tag == "<header" or {"header", "site-header"} & set(names)) and not in_article(path[:depth + 1]):
            return True
    return False


def article_freed(stream: list[str]) -> list[str]:
    """``stream`` without the names that tell of menus and the like on the article and what contains it.

    The article is the first article element outside of menus, forms and the like, or else the first main element.
    """
    for wanted in ("<article", "<main"):
        around: list[int] = []
        for place, token in enumerate(stream):
            if token.startswith(END):
                around.pop()
            elif token != TEXT:
                around.append(place)
                tags = [stream[i].split(".")[0] for i in around]
                if tags[-1] == wanted and not BESIDE_TAGS & set(tags):
                    freed = list(stream)
                    for i in around:
                        tag, *names = stream[i].split(".")
                        freed[i] = ".".join([tag, *(name for name in names if name not in BESIDE_NAMES)])
                    return freed
    return stream


def text_hash(blocks: list[str]) -> int:
    digest = hashlib.blake2b("\n".join(blocks).encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(digest.digest(), "big", signed=True)


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stream of each page and a hash for the texts of each of its slots."""
    for batch in batches:
        for part in chunks(batch, "html"):
            streams, texts = [], []
            for html in part["html"].to_pylist():
                page = parse_page(html or "")
                slots: list[list[str]] = [[] for _ in range(page.slots)]
                for slot, block in page.blocks():
                    slots[slot].append(block)
                streams.append(json.dumps(page.stream))
                texts.append([text_hash(blocks) for blocks in slots])
            yield pa.RecordBatch.from_arrays(
                [part["site"], pa.array(streams, pa.string()), pa.array(texts, pa.list_(pa.int64()))],
                ["site", "stream", "texts"])


def merge_group(group: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for the wrappers of a group, the most frequent first."""
    ordered = group.sort_values(["pages", "wrapper"], ascending=[False, True])
    wrapper = []
    for text in ordered["wrapper"]:
        other = [(item, False) if isinstance(item, str) else tuple(item) for item in json.loads(text)]
        wrapper = merge(wrapper, other) if wrapper else other
    return pd.DataFrame({"site": group["site"].iloc[:1], "wrapper": [json.dumps(wrapper)], "pages": [group["pages"].sum()]})


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """One wrapper for each ``site`` of ``streams`` (``site``, ``stream``, ``pages``).

    A site's streams are merged in groups of about ``STREAMS_AT_ONCE``, then the wrappers of the
    groups, until one is left, so no task holds all streams of a large site.
    """
    folder = run_dir(streams.sparkSession, "wrappers")
    wrappers, turn = streams.select("site", F.col("stream").alias("wrapper"), "pages"), 0
    while True:
        sizes = wrappers.groupBy("site").agg(F.ceil(F.count("*") / STREAMS_AT_ONCE).alias("groups"))
        grouped = wrappers.join(sizes, "site").withColumn("part", F.pmod(F.xxhash64("wrapper"), F.col("groups")))
        wrappers = write_table(grouped.groupBy("site", "part").applyInPandas(
            merge_group, "site string, wrapper string, pages bigint"), f"{folder}/{turn}")
        turn += 1
        if wrappers.groupBy("site").count().where("count > 1").isEmpty():
            return wrappers


def place_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text of a stream its slot in the wrapper and what the elements around it tell."""
    for batch in batches:
        rows = []
        for site, stream, wrapper in zip(batch["site"], batch["stream"], batch["wrapper"]):
            tokens = json.loads(stream)
            whole = [token for token, _ in json.loads(wrapper)]
            for text, (slot, path) in enumerate(zip(slots_in(whole, tokens), paths(article_freed(tokens)))):
                rows.append((site, stream, text, slot, in_article(path), beside(path)))
        yield pd.DataFrame(rows, columns=["site", "stream", "text", "slot", "article", "beside"])


def article_slots(pages: DataFrame) -> DataFrame:
    """``site``, ``stream_key`` and ``kept``: the texts of a stream that belong to the article.

    A text outside of article elements is part of the site's frame if most of its pages have it and it
    is the same on all of these, unless the pages are copies throughout. What an article element holds
    is never part of the frame, so headings that all articles share stay.
    """
    folder = run_dir(pages.sparkSession, "page_slots")
    read = pages.select("site", "html").mapInArrow(read_pages, "site string, stream string, texts array<bigint>")
    texts = (
        read.select("site", "stream", F.posexplode("texts").alias("text", "content"))
        .groupBy("site", "stream", "text")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"), F.count("*").alias("pages"))
    )
    texts = write_table(texts, f"{folder}/texts")
    streams = texts.where("text = 0").select("site", "stream", "pages")
    placed = write_table(
        streams.join(infer_wrappers(streams).select("site", "wrapper"), "site").select("site", "stream", "wrapper")
        .mapInPandas(place_slots, "site string, stream string, text int, slot int, article boolean, beside boolean"),
        f"{folder}/placed")
    slots = placed.join(texts, ["site", "stream", "text"]).groupBy("site", "slot").agg(
        F.sum("pages").alias("pages"), (F.min("low") == F.max("high")).alias("same"),
        F.bool_or("article").alias("hinted"))
    sites = (
        streams.groupBy("site").agg(F.sum("pages").alias("all_pages"))
        .join(slots.groupBy("site").agg(F.bool_and("same").alias("copies")), "site")
    )
    fixed = slots.join(sites, "site").select(
        "site", "slot", F.expr(
            "same AND NOT copies AND pages > 2 AND NOT hinted AND 2 * pages > all_pages").alias("fixed"))
    return (
        placed.join(fixed, ["site", "slot"]).where("NOT beside AND NOT fixed")
        .groupBy("site", F.xxhash64("stream").alias("stream_key")).agg(F.collect_list("text").alias("kept"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of text are joined by an empty line. A null or empty page has an empty text, repeated
    rows are reported each, pages without a site in their url form a site of their own, and an empty
    table gives an empty result.
    """
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", site.alias("site"), "html")
    slots = write_table(article_slots(pages), run_dir(pages.sparkSession, "article_slots"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html"):
                trees = [parse_page(html or "") for html in part["html"].to_pylist()]
                found = [[{"slot": slot, "block": block} for slot, block in tree.blocks()] for tree in trees]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], part["site"], pa.array([json.dumps(t.stream) for t in trees]),
                     pa.array(found, pa.list_(pa.struct([("slot", pa.int32()), ("block", pa.string())])))],
                    ["page_id", "url", "site", "stream", "blocks"])

    read = pages.mapInArrow(blocks, "page_id bigint, url string, site string, stream string, "
                                    "blocks array<struct<slot: int, block: string>>")
    kept = F.filter("blocks", lambda b: F.array_contains("kept", b["slot"]))
    return (
        read.withColumn("stream_key", F.xxhash64("stream")).drop("stream").join(slots, ["site", "stream_key"], "left")
        .select("page_id", "url", F.coalesce(F.array_join(kept["block"], "\n\n"), F.lit("")).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{path}/pages.parquet"))
