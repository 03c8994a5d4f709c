"""Extract the main text of web pages by removing each site's template.

The first pass hashes every element subtree and counts the pages it occurs on per host. The second pass removes the
recurring subtrees. Frequency can't detect boilerplate that varies between pages, such as reader comments, or any on a
host with only one or two pages, so elements that the markup identifies as boilerplate are removed as well.

Template learning shuffles only hashes, and aggregates them before joining on host. Small templates are joined in full
to every page of their host. For large templates, pages are hashed again and joined only to the subtrees they contain.
"""

from bisect import bisect_left
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from skyledger.llm.markup import Page, Role, Subtree
from skyledger.llm.support.columns import (
    Arrays,
    attach,
    map_column,
    map_texts,
    text_or_empty,
    unique_column_name,
)
from skyledger.llm.support.texts import Texts, lengths_to_offsets, iter_text_slices
from skyledger.llm.support.urls import extract_host
from skyledger.runtime.checkpoints import (
    materialize,
    materialize_with_stats,
    materialize_to_parquet,
)

_HASHES_SCHEMA = "content bigint, subtrees array<struct<place:bigint,digest:bigint>>"
# Templates with more subtrees than this are joined per subtree instead of being copied to every page of the host.
_LISTED_SUBTREES = 1024


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for treating a subtree as part of its host's template. It must occur on `min_pages` pages, and either

    - on `fixed_share` of the host's pages (e.g. a masthead), or
    - on `rotating_share` of them or on `rotating_pages` pages, at a tag path where `place_share` of all subtrees recur
      (e.g. a rotating advert, or the sidebar of one section of a large site).

    Articles quote each other, so inside a marked article a subtree must occur on `article_share` of the host's pages
    and on twice `min_pages`.
    """

    min_pages: int = 3
    fixed_share: float = 0.5
    rotating_share: float = 0.01
    place_share: float = 0.7
    article_share: float = 0.8
    rotating_pages: int = 100


def learn_templates(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    thresholds: TemplateThresholds = TemplateThresholds(),
) -> DataFrame:
    """Return each host's template subtrees: `host`, `digest`, `pages` (count) and `in_article` (applies in articles).

    Pages are deduplicated by host and main text, so a duplicated article isn't mistaken for a template. Pages without
    a host are ignored.
    """
    with_host = pages.select(
        extract_host(url).alias("host"), F.col(html).alias("html")
    ).filter(F.col("host") != "")
    hashed = map_texts(with_host, "html", _HASHES_SCHEMA, _hash_pages)
    deduplicated = materialize(
        hashed.groupBy("host", "content").agg(F.max("subtrees").alias("subtrees"))
    )
    host_counts = deduplicated.groupBy("host").agg(F.count("*").alias("host_pages"))
    subtrees = deduplicated.select("host", F.inline("subtrees"))
    page_count = F.col("pages")
    subtree_counts = subtrees.groupBy("host", "place", "digest").agg(
        F.count("*").alias("pages")
    )
    recurring = materialize(subtree_counts.filter(page_count >= thresholds.min_pages))
    path_counts = materialize(
        subtrees.groupBy("host", "place")
        .agg(F.count("*").alias("at_place"))
        .join(
            recurring.groupBy("host", "place").agg(
                F.sum(page_count).alias("recurring_at_place")
            ),
            ["host", "place"],
        )
    )
    page_share = page_count / F.col("host_pages")
    is_recurring_path = F.col("recurring_at_place") >= thresholds.place_share * F.col(
        "at_place"
    )
    is_rotating = (page_share >= thresholds.rotating_share) | (
        page_count >= thresholds.rotating_pages
    )
    is_template = (page_share >= thresholds.fixed_share) | (
        is_rotating & is_recurring_path
    )
    in_article = (page_share >= thresholds.article_share) & (
        page_count >= 2 * thresholds.min_pages
    )
    stats = recurring.join(path_counts, ["host", "place"]).join(
        materialize_with_stats(host_counts).join_side(), "host"
    )
    return stats.filter(is_template).select(
        "host", "digest", "pages", in_article.alias("in_article")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add `text` (the remaining blocks joined by newlines) and `template_blocks` (template blocks removed) to each row.

    If a page marks an article or main section, only that is kept; otherwise all content is kept except blocks that are
    mostly links. Template removal never drops more than half of a marked article's text.

    Null or empty HTML yields empty text. No template applies to a null URL or one without a host. Pages of any length
    and depth are parsed in full, duplicate rows get the same text, and empty input returns an empty DataFrame.
    """
    template_col = unique_column_name(pages, "template")
    is_large_col = unique_column_name(pages, "is_large")
    templates = materialize_to_parquet(
        templates.select("host", "digest", "in_article"), "templates"
    )
    size_flags = templates.groupBy("host").agg(
        (F.count("*") > _LISTED_SUBTREES).alias(is_large_col)
    )
    large_hosts = materialize_with_stats(size_flags.filter(is_large_col))
    key = extract_host(url)
    if large_hosts.count:
        pages = attach(
            pages, extract_host(url), large_hosts.join_side(), "host", "left"
        )
        key = F.when(
            F.col(is_large_col), F.concat_ws("/", key, F.sha2(text_or_empty(html), 256))
        ).otherwise(key)
        per_page = _match_template_subtrees(
            pages.filter(is_large_col).select(key, extract_host(url), html), templates
        )
        templates = templates.join(large_hosts.join_side(), "host", "anti").union(
            per_page
        )

    digest_sets = F.struct(
        F.collect_set("digest").alias("anywhere"),
        F.collect_set(F.when(F.col("in_article"), F.col("digest"))).alias("in_article"),
    )
    lookup = (
        templates.toDF("owner", "digest", "in_article")
        .groupBy("owner")
        .agg(digest_sets.alias(template_col))
    )
    joined = attach(
        pages, key, materialize_with_stats(lookup).join_side(), "owner", "left"
    )
    page = F.struct(
        text_or_empty(html).alias("html"),
        key.alias("owner"),
        F.col(template_col).alias("template"),
    )
    return map_column(
        joined, page, "text string, template_blocks int", _extract_batches
    ).drop(template_col, is_large_col)


def _match_template_subtrees(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the template subtrees found on each page. `pages` has key, host and HTML columns, in that order."""
    hashed = map_texts(
        pages.toDF("page", "host", "html"), "html", _HASHES_SCHEMA, _hash_pages
    )
    subtrees = hashed.select("page", "host", F.inline("subtrees"))
    return subtrees.join(templates, ["host", "digest"]).select(
        "page", "digest", "in_article"
    )


def _hash_pages(htmls: Texts) -> Arrays:
    def to_int64(digests: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(digests), "<i8")

    content_hashes, subtrees = [], []
    for page in map(Page, htmls.strings.to_pylist()):
        content_hashes.append(
            xxh3_64_digest(_extract_page_text(page, (), ())[0].encode())
        )
        subtrees.append({subtree.digest: subtree.place for subtree in page.subtrees})
    path_hashes = to_int64(
        path_hash for page_subtrees in subtrees for path_hash in page_subtrees.values()
    )
    digests = to_int64(digest for page_subtrees in subtrees for digest in page_subtrees)
    pairs = pa.StructArray.from_arrays([path_hashes, digests], ["place", "digest"])
    offsets = pa.array(lengths_to_offsets(list(map(len, subtrees))), pa.int32())
    return {
        "content": to_int64(content_hashes),
        "subtrees": pa.ListArray.from_arrays(offsets, pairs),
    }


def _extract_batches(batches: Iterator[pa.StructArray]) -> Iterator[Arrays]:
    def get_digests(template: pa.StructScalar, name: str) -> set[bytes]:
        return (
            set(template[name].values.to_numpy().astype("<i8").view("V8").tolist())
            if template.is_valid
            else set()
        )

    for batch in batches:
        digest_cache = {}
        for rows, htmls in iter_text_slices(batch.field("html")):
            results = []
            keys = batch.field("owner")[rows].to_pylist()
            templates = batch.field("template")[rows]
            for html, key, template in zip(htmls.strings.to_pylist(), keys, templates):
                if key not in digest_cache:
                    digest_cache[key] = get_digests(template, "anywhere"), get_digests(
                        template, "in_article"
                    )
                results.append(_extract_page_text(Page(html), *digest_cache[key]))
            yield dict(zip(("text", "template_blocks"), map(list, zip(*results))))


def _extract_page_text(
    page: Page, template: Container[bytes], article_template: Container[bytes]
) -> tuple[str, int]:
    """Return the page's text without template and boilerplate blocks, and the number of template blocks removed."""
    char_offsets = list(accumulate(map(len, page.blocks), initial=0))

    def count_chars(subtree: Subtree) -> int:
        return char_offsets[subtree.stop] - char_offsets[subtree.start]

    def get_block_ids(subtrees: Iterable[Subtree]) -> set[int]:
        block_ids, end = set(), 0
        for subtree in subtrees:
            block_ids.update(range(max(subtree.start, end), subtree.stop))
            end = max(end, subtree.stop)
        return block_ids

    def find_all(role: Role) -> list[Subtree]:
        return [subtree for subtree in page.subtrees if subtree.role is role]

    # Some sites wrap the whole page in a form, or in a layout container named after its sidebar.
    content_starts = [
        subtree.start
        for subtree in page.subtrees
        if subtree.role is Role.MAIN or subtree.tag == "h1"
    ]

    def is_page_wrapper(subtree: Subtree) -> bool:
        has_main_content = bisect_left(content_starts, subtree.start) < bisect_left(
            content_starts, subtree.stop
        )
        return has_main_content and 2 * count_chars(subtree) > char_offsets[-1]

    boilerplate = get_block_ids(
        subtree for subtree in find_all(Role.FURNITURE) if not is_page_wrapper(subtree)
    )
    recurring = get_block_ids(
        subtree for subtree in page.subtrees if subtree.digest in template
    )
    article = (
        get_block_ids(find_all(Role.ARTICLE)) - boilerplate
        or get_block_ids(find_all(Role.MAIN)) - boilerplate
    )
    if article:
        matched = article & get_block_ids(
            subtree for subtree in page.subtrees if subtree.digest in article_template
        )
        can_remove = 2 * sum(len(page.blocks[i]) for i in matched) <= sum(
            len(page.blocks[i]) for i in article
        )
        recurring = recurring - article | (matched if can_remove else set())
        content_blocks = article - recurring
    else:
        all_blocks = range(len(page.blocks))
        link_blocks = set(compress(all_blocks, page.is_link))
        content_blocks = (
            set(all_blocks)
            - recurring
            - boilerplate
            - link_blocks
            - get_block_ids(find_all(Role.HEADER))
        )
    return "\n".join(page.blocks[i] for i in sorted(content_blocks)), len(recurring)
