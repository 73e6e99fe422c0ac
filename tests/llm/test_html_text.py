"""Tests for HTML main text extraction. All pages and hosts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from nimbostar.llm import html_text
from nimbostar.llm.html_blocks import FURNITURE, parse_blocks
from nimbostar.llm.html_text import (
    ExtractionSettings,
    extract_main_text,
    max_over_covering_ngrams,
    assign_ngram_ids,
    ngram_page_counts,
    suffix_array,
)
from tests.llm.corpus import CLASHING_COLUMNS, random_words
from tests.support import final_plan, table, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def random_sentence(rng: random.Random, num_words: int = 25) -> str:
    return " ".join(random_words(rng, num_words))


def extracted(
    spark, html_docs: list[str], settings: ExtractionSettings = ExtractionSettings()
) -> list[str]:
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"https://news.example/{n}", markup)
            for n, markup in enumerate(html_docs)
        ],
    )
    return [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages_df, settings), "page_id", "text"
        )
    ]


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
def test_suffix_array_is_sorted_up_to_depth(tokens, depth):
    order, intervals = suffix_array(np.array(tokens, int), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@given(st.lists(st.text("01", max_size=14), min_size=1, max_size=5), st.integers(1, 5))
def test_page_counts_match_brute_force_substring_search(pages, ngram_size):
    def max_page_count(page: str, pos: int) -> int:
        substrings = (
            page[start:stop]
            for start in range(pos + 1)
            for stop in range(pos + 1, len(page) + 1)
        )
        return max(
            (
                sum(substring in other for other in pages)
                for substring in substrings
                if len(substring) >= ngram_size
            ),
            default=1,
        )

    tokens = np.array([*map(int, "".join(pages))], int)
    page_lengths = np.array([*map(len, pages)])
    actual = max_over_covering_ngrams(
        ngram_page_counts(
            assign_ngram_ids(tokens, page_lengths, ngram_size),
            page_lengths,
            tokens >= 0,
        ),
        ngram_size,
    )
    assert actual.tolist() == [
        max_page_count(page, pos) for page in pages for pos in range(len(page))
    ]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b>c  d&nbsp;&amp;lt; &#233;<br>e</p>f", ["abc d &lt; é e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c</p> -->1 < 2',
            ["1 < 2"],
        ),
        (
            "<P title='a>b' CLASS=ad>buy<p>text<img src=x/><span class=share>like</span>",
            ["text"],
        ),
        (
            "<ul><li class=promo>buy<li>item</ul><form><p>name</form><div hidden>x</div>",
            ["item"],
        ),
        (
            "<div class='has-sidebar'>text<div id=comments><article>nice</article></div></div>",
            ["text"],
        ),
        (
            "<article><header><h1>Title</h1><p>By us</p></header><p>x<footer>y</footer></article>",
            ["Title", "x"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>News</a></div><p>see <a href=/c>this</a> one",
            ["see this one"],
        ),
        ("</div></b>kept<p>cut <a href='x", ["kept", "cut"]),
    ],
)
def test_parses_html_into_text_blocks(markup, texts):
    assert [
        block.text for block in parse_blocks(markup) if block.zone != FURNITURE
    ] == texts


def test_wrappers_and_partial_name_matches_do_not_mark_article_as_boilerplate(spark):
    expected_by_html = {
        "<form><label>Search</label><article><h1>Title</h1><p>Story</article></form>": "Title Story",
        "<div class=content-sidebar-wrap><article>Story</article><div class=sidebar>More</div></div>": "Story",
        "<article class='post comments-open'><p>Story<div class=comments-area>Nice</div></article>": "Story",
        "<article><p>Story<section id=social-impact><p>Effects</section></article>": "Story Effects",
        "<article><h2 class=section-header>Part</h2><p>Story</article>": "Part Story",
        "<div class='page sidebar-right'><article><header><h1>Title</h1></header>Story</article></div>": "Title Story",
        "<p>The whole story<div class=sidebar><article>Teaser</article></div>": "The whole story",
        "<aside><article>Teaser</article></aside><div class=cookie-banner>Accept</div><form>Name</form>": "",
    }
    assert extracted(spark, [*expected_by_html]) == [*expected_by_html.values()]


def test_partial_class_name_match_is_boilerplate_when_repeated_across_pages(spark):
    rng = random.Random(6)
    share_prompt = random_sentence(rng)
    quote = random_sentence(rng)
    articles = [random_sentence(rng) for _ in range(3)]
    html_docs = [
        f"<article><p>{article}<p>{quote}<div class=share-this>{share_prompt}</div></article>"
        for article in articles
    ]
    assert extracted(spark, html_docs) == [f"{article} {quote}" for article in articles]


def test_first_container_is_selected_as_article_on_size_tie(spark):
    rng = random.Random(7)
    text_a = random_sentence(rng)
    text_b = random_sentence(rng)
    html_docs = [
        f"<div><p>{first}</div><div><p>{second}</div>"
        for first, second in [(text_a, text_b), (text_b, text_a)]
    ]
    assert extracted(spark, html_docs) == [text_a, text_b]


def reference_main_texts(pages: list[list[list[str]]]) -> list[str]:
    """Compute the expected main text of pages without semantic markup by counting every word 8-gram.

    Each page is a list of containers, and each container is a list of text blocks.
    """
    words = [
        " ".join(block for container in page for block in container).split()
        for page in pages
    ]
    ngrams = [
        [tuple(page[start : start + 8]) for start in range(len(page) - 7)]
        for page in words
    ]
    page_counts = Counter(ngram for page in ngrams for ngram in set(page))
    texts = []
    for page, page_words, page_ngrams in zip(pages, words, ngrams):
        covering_ngrams = (
            page_ngrams[max(pos - 7, 0) : pos + 1] for pos in range(len(page_words))
        )
        word_page_counts = iter(
            [max(map(page_counts.get, window), default=1) for window in covering_ngrams]
        )
        containers = [
            [
                (block, [next(word_page_counts) for _ in block.split()])
                for block in container
            ]
            for container in page
        ]
        article = max(
            containers,
            key=lambda container: sum(
                1 / count for _, counts in container for count in counts
            ),
        )
        content_blocks = []
        for container in containers:
            threshold = 0.8 * len(pages) if container is article else 2
            content_blocks += [
                block
                for block, counts in container
                if sum(n >= threshold for n in counts) <= len(counts) / 2
            ]
        texts.append(" ".join(content_blocks))
    return texts


@pytest.mark.parametrize("group_bytes", [1 << 20, 1])
def test_extraction_without_semantic_markup_matches_reference(spark, group_bytes):
    rng = random.Random(8)
    passage_rates = {
        random_sentence(rng, rng.randrange(4, 30)): rate
        for rate in (1, 1, 0.9, 0.8, 0.7, 0.3, 0.05, 0.02) * 2
    }
    pages = []
    for _ in range(60):
        page = [
            [random_sentence(rng, 5)],
            [random_sentence(rng, 150), random_sentence(rng, 3)],
            [],
        ]
        for i, (passage, rate) in enumerate(passage_rates.items()):
            if rng.random() < rate:
                page[i % 3].append(
                    " ".join([passage, *random_words(rng, rng.choice([0, 0, 2, 15]))])
                )
        pages.append(page)
    html_docs = [
        "".join(f"<div><p>{'<p>'.join(container)}</div>" for container in page)
        for page in pages
    ]
    texts = extracted(
        spark, html_docs, ExtractionSettings(group_bytes=group_bytes, group_pages=10)
    )
    assert texts == reference_main_texts(pages)
    assert sum(map(len, texts)) < 0.75 * sum(
        len(block) for page in pages for container in page for block in container
    )


@given(
    st.lists(
        st.sampled_from(
            "< > / <p <a </a> <b> </p> <nav> <h1> <header> <li> = ' x <!-- &#1 <script".split()
        )
    )
)
def test_malformed_html_parses_into_normalized_non_empty_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


@pytest.mark.parametrize("group_bytes", [4 << 20, 30_000])
def test_detects_repeated_template_without_semantic_markup(spark, group_bytes):
    rng = random.Random(1)
    header, notice, footer, quote = (random_sentence(rng) for _ in range(4))
    bodies = [
        [
            random_sentence(rng),
            quote if n % 4 == 0 else random_sentence(rng),
            random_sentence(rng, 3),
        ]
        for n in range(120)
    ]
    html_docs = [
        f"<div><div>{header}</div></div><div><p>{first}<p>{notice}<p>{second}<p>{third}</div><div>{footer} {n}</div>"
        for n, (first, second, third) in enumerate(bodies)
    ]
    assert extracted(spark, html_docs, ExtractionSettings(group_bytes=group_bytes)) == [
        *map(" ".join, bodies)
    ]


def test_split_host_drops_passages_shared_by_distinct_pages_but_not_by_duplicates(
    spark,
):
    rng = random.Random(4)
    articles = [random_sentence(rng, 60) for _ in range(90)]
    teasers = [random_sentence(rng) for _ in range(60)]
    asides = teasers[:30] * 2 + teasers[30:]
    html_docs = [
        f"<div><p>{article}</div><div><p>{aside}</div>"
        for article, aside in zip(articles, asides)
    ]
    expected = articles[:60] + [
        f"{article} {aside}" for article, aside in zip(articles[60:], asides[60:])
    ]
    settings = ExtractionSettings(group_bytes=1, group_pages=5)
    assert (
        extracted(spark, html_docs + html_docs[60:] * 3, settings)
        == expected + expected[60:] * 3
    )


@pytest.mark.parametrize("group_pages", [1, 7, 60, 1000])
def test_template_threshold_applies_per_host_regardless_of_group_size(
    spark, group_pages
):
    rng = random.Random(5)
    at_threshold = random_sentence(rng)
    below_threshold = random_sentence(rng)
    articles = [random_sentence(rng) for _ in range(200)]
    bodies = [
        [at_threshold * (n < 160), article, below_threshold * (n > 40)]
        for n, article in enumerate(articles)
    ]
    html_docs = [f"<article><p>{'<p>'.join(body)}</article>" for body in bodies]
    expected = [" ".join(body[1:]).strip() for body in bodies]
    settings = ExtractionSettings(group_bytes=1, group_pages=group_pages)
    assert (
        extracted(spark, html_docs + html_docs[-1:] * 100, settings)
        == expected + expected[-1:] * 100
    )


def test_split_host_handles_groups_with_few_or_no_words(spark):
    html_docs = [
        None,
        "",
        "<nav>menu</nav>",
        "<script>x</script>",
        "one",
        "<p>one two three",
    ] * 4
    texts = extracted(
        spark, html_docs, ExtractionSettings(group_bytes=1, group_pages=1)
    )
    assert texts == ["", "", "", "", "one", "one two three"] * 4


def test_plan_has_one_full_page_scan_and_one_grouped_map(spark, tmp_path):
    rows = [
        (n, "http://a.example/", f"<p>the same eight words are on every page {n}")
        for n in range(64)
    ]
    table(spark, PAGES_SCHEMA, rows).write.parquet(path := str(tmp_path / "pages"))
    plan = final_plan(
        extract_main_text(spark.read.parquet(path), ExtractionSettings(group_bytes=1))
    )
    assert (
        plan.count("FileScan parquet [page_id")
        == plan.count("FlatMapGroupsInArrow")
        == 1
    )


def test_duplicate_rows_are_extracted_once_and_preserved_in_output(spark, monkeypatch):
    class SizeCheckedGroup(html_text._Group):
        def main_texts(self):
            assert len(texts := super().main_texts()) < 50
            return texts

    monkeypatch.setattr(html_text, "_Group", SizeCheckedGroup)
    rows = [(None, None, None)] * 200 + [(0, "http://a.example/", "again")] * 300
    rows += [(n // 2, "http://a.example/", f"page {n // 2}") for n in range(2, 12)]
    assert collect_sorted_tuples(
        extract_main_text(table(spark, PAGES_SCHEMA, rows))
    ) == [(*row[:2], row[2] or "") for row in rows]


def test_duplicate_articles_and_repeats_within_page_are_not_boilerplate(spark):
    rng = random.Random(2)
    article = random_sentence(rng, 80)
    paragraph = random_sentence(rng)
    assert (
        extracted(
            spark, [f"<nav>{n}</nav><article><p>{article}</article>" for n in range(12)]
        )
        == [article] * 12
    )
    markup = f"<div><p>{article}</div><div><p>{paragraph}<p>{paragraph}</div>"
    assert extracted(spark, [markup, markup, "other"]) == [
        f"{article} {paragraph} {paragraph}"
    ] * 2 + ["other"]


def test_hosts_are_processed_independently_and_edge_case_rows_are_preserved(spark):
    rng = random.Random(3)
    text_a = random_sentence(rng, 60)
    text_b = random_sentence(rng, 60)
    shared_text = random_sentence(rng)
    long_text = random_sentence(rng, 300_000)
    rows = [
        (None, None, None),
        (1, "http://a.example/", f"<div><p>{text_a}</div><div><p>{shared_text}</div>"),
        (2, "http://b.example/", f"<div><p>{text_b}</div><div><p>{shared_text}</div>"),
        (3, "no url", "<div>" * 20_000 + long_text),
        *[(4, "http://c.example", "<nav>only a menu</nav>")] * 2,
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["text", *CLASHING_COLUMNS], lit("own"))
    )
    expected = [
        "",
        f"{text_a} {shared_text}",
        f"{text_b} {shared_text}",
        long_text,
        "",
        "",
    ]
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, expected)
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
