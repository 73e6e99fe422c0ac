"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the long n-grams that occur on
several distinct pages. Blocks covered by these n-grams are dropped as boilerplate; unique blocks are kept.

Repetition alone misclassifies two cases, so each block's threshold depends on its markup. Articles quote and copy
each other, so inside the article an n-gram counts as template text only if it occurs on nearly all of the host's
pages. Ads, comments and the menus of a single-page host never repeat, so blocks marked up as such are always dropped.
Blocks whose markup only suggests boilerplate are dropped only if they also repeat. If a page has no article markup,
the element with the most unique text is used as the article, with ties going to the first.

A large host is randomly partitioned into groups, each with its own suffix array. Their counts are aggregated by
n-gram hash and the totals are joined back to the groups, so each page is classified using host-wide counts.
"""

import json
import math
from collections import Counter
from dataclasses import dataclass
from itertools import compress, pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nimbostar.llm.batches import (
    Words,
    map_texts,
    run_indices,
    run_positions,
    is_run_start,
    rolling_hashes,
)
from nimbostar.llm.html_blocks import ARTICLE, UNMARKED, Block, parse_blocks
from nimbostar.llm.rows import broadcast_if_small
from nimbostar.operators.lookup import join_aggregate
from nimbostar.sources.scratch import materialize

_REPORT = pa.schema(
    dict.fromkeys(["host", "group", "run", "pages", "unmarked"], pa.int64())
)
# Probability that a group samples too few pages containing a template n-gram to report it.
_MISS_CHANCE = 1e-12


@dataclass(frozen=True)
class ExtractionSettings:
    run_words: int = 8
    """N-gram length: the minimum number of consecutive words that counts as a repeat."""
    repeated_pages: int = 2
    """Outside the article, an n-gram in the unmarked text of at least this many pages is boilerplate."""
    template_share: float = 0.8
    """Inside the article, the minimum fraction of the host's pages an n-gram must occur on to be boilerplate."""
    template_pages: int = 8
    """Minimum page count, required in addition to ``template_share``."""
    group_bytes: int = 1 << 20
    """Target HTML size per group. Larger hosts are randomly partitioned into groups of about this size."""
    group_pages: int = 32
    """Minimum average pages per group, so each group can detect which n-grams are too rare to be template text."""


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling. Tokens are small non-negative integers.

    Returns the suffix array and an interval id for each of its positions. Suffixes in the same interval share
    a prefix of at least ``depth`` tokens.
    """
    ranks, prefix_len = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_len, depth - prefix_len)
        keys = ranks * (ranks.max(initial=0) + 2)
        keys[: max(len(keys) - step, 0)] += ranks[step:] + 1
        order = np.argsort(keys)
        intervals = np.cumsum(is_run_start(keys[order])) - 1
        if (prefix_len := prefix_len + step) >= depth:
            return order, intervals
        ranks[order] = intervals


def assign_ngram_ids(
    tokens: np.ndarray, page_lengths: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the id (suffix array interval) of the n-gram starting at each token of the concatenated pages."""
    num_pages = len(page_lengths)
    # End each page with a unique separator token so that shared n-grams never cross page boundaries.
    stream = np.insert(
        tokens.astype(np.int64) + num_pages,
        np.cumsum(page_lengths),
        np.arange(num_pages),
    )
    order, intervals = suffix_array(stream, ngram_size)
    ngram_ids = np.empty_like(intervals)
    ngram_ids[order] = intervals
    return ngram_ids[stream >= num_pages]


def ngram_page_counts(
    ngram_ids: np.ndarray, page_lengths: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """For each token, count the pages where its n-gram starts at a position selected by ``mask``."""
    num_pages = len(page_lengths)
    keys = np.sort((ngram_ids * num_pages + run_indices(page_lengths))[mask])
    return np.bincount(
        keys[is_run_start(keys)] // num_pages, minlength=len(ngram_ids) + num_pages
    )[ngram_ids]


def max_over_covering_ngrams(ngram_values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the maximum value among the n-grams covering each token, given values indexed by n-gram start."""
    maxima = ngram_values.copy()
    for offset in range(1, ngram_size):
        np.maximum(maxima[offset:], ngram_values[:-offset], out=maxima[offset:])
    return maxima


@dataclass
class _BlockStats:
    """A block with its word count and the number of words covered by repeated and by template n-grams."""

    block: Block
    words: int
    repeated: int
    template: int
    own: float
    """Uniqueness score: the word count, with each word weighted by 1 / the number of pages sharing it."""


def _select_main_text(page: list[_BlockStats]) -> str:
    if article := [stats for stats in page if stats.block.zone == ARTICLE]:
        eligible, container = article, None
    else:
        eligible, uniqueness = [
            stats for stats in page if stats.block.zone == UNMARKED
        ], Counter()
        for stats in eligible:
            uniqueness[stats.block.container] += stats.own
        container = max(uniqueness, key=uniqueness.get, default=None)
        article = [stats for stats in eligible if stats.block.container == container]
    # If every article block contains template n-grams, the pages are duplicates of one article.
    is_duplicate = all(stats.template for stats in article)
    # Ignore a boilerplate hint that covers the whole article, since it describes a wrapper element.
    use_hints = not is_duplicate and not all(stats.block.suspect for stats in article)

    def should_keep(stats: _BlockStats) -> bool:
        if container in (None, stats.block.container) and not (
            use_hints and stats.block.suspect
        ):
            return is_duplicate or stats.template <= stats.words / 2
        return stats.repeated <= stats.words / 2

    return " ".join(stats.block.text for stats in eligible if should_keep(stats))


class _Group:
    """The distinct pages in one group of a host's rows, with page counts for each n-gram.

    When a host has rows with identical HTML, only the original is counted, even if the duplicates are in other groups.
    """

    def __init__(self, rows: pa.Table, settings: ExtractionSettings):
        self._settings = settings
        self._row_pages = rows["page"].to_pylist()
        json_by_page = dict(zip(self._row_pages, rows["blocks"].to_pylist()))
        self._pages = {
            page: [*starmap(Block, json.loads(blocks))]
            for page, blocks in json_by_page.items()
        }
        self._originals = set(
            compress(self._row_pages, rows["is_original"].to_pylist())
        )
        self._host_pages = rows["host_pages"][0].as_py() or len(self._pages)
        self._blocks = [block for page in self._pages.values() for block in page]
        self._words = words = Words.of(
            pa.array([block.text for block in self._blocks], pa.string())
        )
        self._first_words = np.append(0, np.cumsum(words.per_text))
        self._first_blocks = np.cumsum([0, *map(len, self._pages.values())])

        page_lengths = np.diff(self._first_words[self._first_blocks])
        ngram_size = settings.run_words
        self._runs = assign_ngram_ids(words.codes, page_lengths, ngram_size)
        self._whole = run_positions(page_lengths) + ngram_size <= np.repeat(
            page_lengths, page_lengths
        )
        unmarked = np.array(
            [block.zone == UNMARKED or block.suspect for block in self._blocks], bool
        )
        self._touches_unmarked = max_over_covering_ngrams(
            unmarked.repeat(words.per_text)[::-1], ngram_size
        )[::-1]
        count_mask = self._whole & np.repeat(
            [page in self._originals for page in self._pages], page_lengths
        )
        self._counts = {
            "pages": ngram_page_counts(self._runs, page_lengths, count_mask),
            "unmarked": ngram_page_counts(
                self._runs, page_lengths, count_mask & self._touches_unmarked
            ),
        }

    def report(self) -> dict[str, np.ndarray]:
        """Return hashes and counts of the n-grams that need host totals: those in unmarked or possible template text.

        The group is a random sample of its host, so Hoeffding's inequality gives a lower bound on the count of a
        template n-gram within it.
        """
        num_pages = len(self._originals)
        min_pages = num_pages * self._settings.template_share - math.sqrt(
            num_pages * -math.log(_MISS_CHANCE) / 2
        )
        starts = np.flatnonzero(
            self._whole
            & (self._touches_unmarked | (self._counts["pages"] >= min_pages))
        )
        starts = starts[np.unique(self._runs[starts], return_index=True)[1]]
        return {"run": self._hashes(starts)} | {
            name: counts[starts] for name, counts in self._counts.items()
        }

    def adopt(self, host_totals: pa.Table) -> None:
        """Overwrite the group's counts for the n-grams present in ``host_totals``."""
        starts = np.flatnonzero(self._whole)
        indices = pd.Index(host_totals["run"].to_numpy()).get_indexer(
            self._hashes(starts)
        )
        for name, counts in self._counts.items():
            counts[starts[indices >= 0]] = host_totals[name].to_numpy()[
                indices[indices >= 0]
            ]

    def main_texts(self) -> list[str]:
        """Return the main text for each input row."""
        settings, counts = self._settings, self._counts
        template_threshold = max(
            settings.template_pages,
            math.ceil(settings.template_share * self._host_pages),
        )
        ngram_counts = np.where(
            counts["pages"] >= template_threshold,
            counts["pages"],
            counts["unmarked"].clip(1),
        )
        page_counts = max_over_covering_ngrams(ngram_counts, settings.run_words)
        word_metrics = (
            page_counts >= settings.repeated_pages,
            page_counts >= template_threshold,
            1 / page_counts,
        )
        block_sums = (
            np.add.reduceat(values, self._first_words[:-1]).tolist()
            for values in word_metrics
        )
        block_stats = list(
            map(_BlockStats, self._blocks, self._words.per_text.tolist(), *block_sums)
        )
        texts = (
            _select_main_text(block_stats[start:stop])
            for start, stop in pairwise(self._first_blocks)
        )
        return [*map(dict(zip(self._pages, texts)).get, self._row_pages)]

    def _hashes(self, starts: np.ndarray) -> np.ndarray:
        return rolling_hashes(self._words.hashes(), self._settings.run_words)[starts]


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host, or an empty string if it has none."""
    return lower(
        regexp_extract(coalesce(url, lit("")), r"^[^/?#]*//(?:[^/?#]*@)?([^/?#:]*)", 1)
    )


def _distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on ``host``, ``page`` and ``row``, adding the count (``copies``) and per-row size (``bytes``)."""
    # Add a fixed overhead so that pages with empty HTML still have a size.
    size = F.max(octet_length("html") + 200).alias("bytes")
    return materialize(
        rows.groupBy("host", "page", "row").agg(count("*").alias("copies"), size),
        "distinct-rows",
    )


def _parse_blocks_to_json(markups: pa.Array) -> pa.Array:
    """Serialize each page's blocks to JSON, which both passes over a partitioned host parse much faster than HTML."""
    pages = (
        [[*vars(block).values()] for block in parse_blocks(markup)]
        for markup in markups.to_pylist()
    )
    return pa.array(
        [json.dumps(blocks, ensure_ascii=False) for blocks in pages], pa.string()
    )


def _assign_groups(
    rows: DataFrame, distinct: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Add ``blocks``, ``group``, ``is_original`` and, for partitioned hosts, the page count ``host_pages``."""
    pages = distinct.groupBy("host", "page").agg(
        F.min("row").alias("original"),
        F.sum("copies").alias("rows"),
        expr("sum(copies * bytes)").alias("bytes"),
    )
    pages = materialize(pages, "distinct-pages")
    num_groups = least(
        ceil(F.sum("bytes") / settings.group_bytes),
        floor(F.sum("rows") / settings.group_pages),
    )
    hosts = pages.groupBy("host").agg(
        num_groups.alias("groups"), count("*").alias("host_pages")
    )
    large_hosts = materialize(hosts.where("groups > 1"), "large-hosts")
    duplicate_pages = (
        pages.where("rows > 1")
        .join(large_hosts, "host", "left_semi")
        .select("page", "original")
    )
    return (
        rows.join(broadcast_if_small(large_hosts), "host", "left")
        .join(
            broadcast_if_small(materialize(duplicate_pages, "copied-pages")),
            "page",
            "left",
        )
        .withColumn("group", pmod("row", coalesce("groups", lit(1))))
        .withColumn("is_original", col("row") == coalesce("original", "row"))
        .withColumn("blocks", map_texts(_parse_blocks_to_json, "html", "string"))
        .select(
            "host",
            "group",
            "row",
            "id",
            "url",
            "page",
            "blocks",
            "is_original",
            "host_pages",
        )
    )


def _with_host_totals(
    group_counts: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return host totals for each group's repeated n-grams, where they exceed the group's own counts."""
    # The aggregation and the join reuse this shuffle, so the group counts are computed only once.
    group_counts = group_counts.repartition("run", "group")
    totals = group_counts.groupBy("host", "run").agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("pages", "unmarked"))
    )
    repeated = totals.where(
        (col("all_pages") >= settings.template_pages) | (col("all_unmarked") > 1)
    )
    return (
        join_aggregate(group_counts, repeated, ["host", "run"])
        .where("all_pages > pages or all_unmarked > unmarked")
        .select("host", "group", "run", "all_pages", "all_unmarked")
        .toDF(*_REPORT.names)
    )


def _extract_texts(
    rows: DataFrame, distinct: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return ``row``, ``id``, ``url`` and the extracted ``text`` for each input row."""
    rows = _assign_groups(rows, distinct, settings)

    def count_ngrams(group: pa.Table) -> pa.Table:
        if not group["host_pages"][0].is_valid:
            return _REPORT.empty_table()
        ngram_counts = _Group(group, settings).report()
        keys = {
            name: pa.repeat(group[name][0], len(ngram_counts["run"]))
            for name in ("host", "group")
        }
        return pa.table(keys | ngram_counts, _REPORT)

    def extract(group: pa.Table, host_totals: pa.Table) -> pa.Table:
        page_group = _Group(group, settings)
        if len(host_totals):
            page_group.adopt(host_totals)
        return group.select(["row", "id", "url"]).append_column(
            "text", pa.array(page_group.main_texts(), pa.string())
        )

    groups = rows.groupBy("host", "group")
    host_totals = _with_host_totals(
        groups.applyInArrow(count_ngrams, from_arrow_schema(_REPORT)), settings
    )
    output_schema = rows.select("row", "id", "url", col("url").alias("text")).schema
    return groups.cogroup(host_totals.groupBy("host", "group")).applyInArrow(
        extract, output_schema
    )


def extract_main_text(
    pages: DataFrame,
    settings: ExtractionSettings = ExtractionSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and ``text``: its non-boilerplate blocks joined by single spaces.

    Null HTML and pages without main text produce an empty string. Pages without a host are compared with each other.
    Pages are never truncated, and a task holds at most one group of a host at a time. A row with more than
    ``group_pages`` exact copies is extracted once, and the result is joined back to every copy.
    """
    rows = (
        pages.select(id_column, url_column, html_column)
        .toDF("id", "url", "html")
        .fillna({"html": ""})
    )
    rows = rows.withColumn("host", xxhash64(url_host(col("url"))))
    # xxhash64 skips nulls, so include explicit null flags.
    row_hash = xxhash64(isnull("id"), "id", isnull("url"), "url", "html")
    rows = rows.withColumns({"page": xxhash64("host", "html"), "row": row_hash})
    distinct = _distinct_rows(rows)
    is_hot_key = col("copies") > settings.group_pages
    hot_keys = distinct.where(is_hot_key).select("row")
    if hot_keys.isEmpty():
        return (
            _extract_texts(rows, distinct, settings)
            .drop("row")
            .toDF(id_column, url_column, "text")
        )

    hot_keys = broadcast_if_small(hot_keys)
    hot_rows = rows.join(hot_keys, "row", "left_semi")
    deduped = rows.join(hot_keys, "row", "left_anti").unionByName(
        materialize(hot_rows.distinct(), "repeated-rows")
    )
    distinct = distinct.withColumn(
        "copies", when(is_hot_key, 1).otherwise(col("copies"))
    )
    texts = materialize(_extract_texts(deduped, distinct, settings), "main-texts")
    hot_texts = hot_rows.select("row").join(
        texts.join(hot_keys, "row", "left_semi"), "row"
    )
    texts = texts.join(hot_keys, "row", "left_anti").unionByName(hot_texts)
    return texts.drop("row").toDF(id_column, url_column, "text")
