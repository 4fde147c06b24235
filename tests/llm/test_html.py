"""Tests for main text extraction on synthetic HTML pages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetmill.llm import html_text
from sheetmill.llm.html_blocks import parse_page
from sheetmill.llm.html_text import extract_main_text
from sheetmill.llm.queries import html_extraction
from sheetmill.llm.suffix_array import count_substrings
from tests.llm.corpus import generate_text
from tests.support.traffic import shuffled


def write_pages_table(corpus, pages: list[tuple]):
    urls, sources = (pa.array(values, pa.string()) for values in zip(*pages))
    ids = pa.array(range(len(pages)))
    return corpus.table(
        "pages", page_id=ids, url=urls, html=sources, host=urls, lane=urls
    )


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20)),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_suffix_array_finds_each_shared_substring_once(streams, length, min_count):
    ngram_sets = [
        {tuple(s[i : i + length]) for i in range(len(s) - length + 1)} for s in streams
    ]
    expected = [
        ngram
        for ngram in set().union(*ngram_sets)
        if sum(ngram in ngrams for ngrams in ngram_sets) >= min_count
    ]
    tokens = np.array([token for stream in streams for token in stream], int)
    stream_ids = np.array([i for i, stream in enumerate(streams) for _ in stream], int)
    starts, counts = count_substrings(tokens, stream_ids, length)
    starts = starts[counts >= min_count]
    assert sorted(tuple(tokens[i : i + length]) for i in starts) == sorted(expected)


@pytest.mark.parametrize(
    "source, roles, blocks",
    [
        (
            "<p>a <b>b</b>c &amp;amp; &#233;\n d<br>e<p>1 < 2",
            "pp",
            ["a bc &amp; é d e", "1 < 2"],
        ),
        (
            '<title>t</title><SCRIPT>"</p>"</SCRIPT><!-- <p>c --><p title="a>b">x',
            "p",
            ["x"],
        ),
        (
            '<p class="top ad">x<p class="has-ads">y<span hidden>z</span>',
            "-p",
            ["x", "y"],
        ),
        ("<header>x</header><article><header>y</header>z", "-aa", ["x", "y", "z"]),
        ("<form><main>x</main><div id=comments><article>y", "ms", ["x", "y"]),
        (
            "<li><a href=/>Home</a><li>An <a href=/>item</a> here",
            "-p",
            ["Home", "An item here"],
        ),
        ("<p>a<svg><g>b</g></svg> c</div></b><style>unclosed", "p", ["a c"]),
        ("<div>" * 20_000 + "&#" + "9" * 5_000 + ';<a href="', "p", ["\ufffd"]),
    ],
    ids=range(8),
)
def test_parse_page_splits_html_into_blocks(source, roles, blocks):
    page = parse_page(source)
    assert (page.roles, page.parts[1::2]) == (roles, blocks)


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_detects_boilerplate_by_repetition_without_semantic_markup(
    corpus, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    header = generate_text("top", 10)
    rare_block = generate_text("rare", 10)
    footer = generate_text("bottom", 12)
    articles = [generate_text(n, 36) + f"\n{rare_block}" * (n < 15) for n in range(80)]
    pages = [
        (
            f"http{'s' * (n % 2)}://{'Site' if n % 3 else 'site'}.example/{n}",
            f"<div>{header * (n < 16)}</div>{to_html_paragraphs(article)}<div>{footer} {n}</div>",
        )
        for n, article in enumerate(articles)
    ]
    pages += [
        ("https://other.example/", to_html_paragraphs(footer)),
        (None, to_html_paragraphs(footer)),
    ]
    rows = sorted(
        extract_main_text(write_pages_table(corpus, pages), min_share=0.2).collect()
    )
    expected = [generate_text(n, 36).replace("\n", "\n\n") for n in range(80)] + [
        footer,
        footer,
    ]
    assert [row.text for row in rows] == expected
    assert [row.n_repeated_words for row in rows] == [33] * 15 + [23] + [13] * 64 + [
        0,
        0,
    ]


def reference_remove_repeated_blocks(sources: list[str], min_pages: int) -> list[str]:
    """Return each page's text without repeated blocks, using brute-force counts of six-token windows."""
    pages = [parse_page(source).parts for source in sources]
    streams = [" ".join(parts).split() for parts in pages]
    windows = [
        [tuple(tokens[i : i + 6]) for i in range(len(tokens) - 5)] for tokens in streams
    ]
    page_counts = Counter(
        window for page_windows in windows for window in set(page_windows)
    )
    texts = []
    for parts, page_windows in zip(pages, windows):
        token_to_part = [
            part_index for part_index, part in enumerate(parts) for _ in part.split()
        ]
        starts = [
            i
            for i, window in enumerate(page_windows)
            if page_counts[window] >= min_pages
        ]
        covered = Counter(
            token_to_part[i] for i in {start + n for start in starts for n in range(6)}
        )
        kept_indices = [
            n
            for n in range(1, len(parts), 2)
            if 2 * covered[n] <= token_to_part.count(n)
        ]
        texts.append("\n\n".join(parts[n] for n in kept_indices))
    return texts


def test_sharding_does_not_miss_substrings_near_threshold(corpus, tiny_limits):
    rng = random.Random(8)
    lines_by_page = [[generate_text(n, 60)] for n in range(400)]
    for n_pages in [2, 5, 19, 21, 60, *[20] * 25, *[3] * 25]:
        notice = generate_text(rng.random(), 9)
        for lines in rng.sample(lines_by_page, n_pages):
            lines.append(notice)
    sources = [to_html_paragraphs("\n".join(lines)) for lines in lines_by_page]
    write_pages_table(corpus, [("https://site.example/", source) for source in sources])
    rows = sorted(corpus.run(html_extraction))
    assert [row.text for row in rows] == reference_remove_repeated_blocks(
        sources, min_pages=3
    )
    assert sum(row.n_repeated_words for row in rows) == 9 * (
        5 + 19 + 21 + 60 + 20 * 25 + 3 * 25
    )


def test_duplicate_articles_do_not_inflate_candidates_sent_to_shards(
    corpus, tiny_limits, monkeypatch
):
    original_repeats = html_text._repeats
    candidate_dfs = []

    def spy_repeats(*args):
        candidate_dfs.append(original_repeats(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(html_text, "_repeats", spy_repeats)
    sources = [
        to_html_paragraphs(f"{generate_text(n, 48)}\n{generate_text('footer', 12)}")
        for n in range(400)
    ]
    pages = write_pages_table(
        corpus, [("https://site.example/", source) for source in sources]
    )
    extract_main_text(pages.union(pages))
    assert 0 < candidate_dfs[0].select(F.explode("substrings")).distinct().count() < 60


def test_removes_rare_advert_from_large_host_but_keeps_duplicates_and_quotes(
    corpus, tiny_limits
):
    articles = [generate_text(n, 48) for n in range(300)]
    articles += [articles[20]] * 9 + [
        f"{generate_text('quoting', 48)}\n{generate_text(20, 12)}"
    ]
    articles += [f"{articles[21]}\nEdit {n}." for n in range(4)]
    advert = f"<div>{generate_text('advert', 9)}</div>"
    tags = ["section", "main", "article"]
    sources = [
        f"<{tags[n % 3]}>{advert * (n < 3)}{to_html_paragraphs(article)}</{tags[n % 3]}>"
        for n, article in enumerate(articles)
    ]
    write_pages_table(corpus, [("https://site.example/", source) for source in sources])
    rows = sorted(corpus.run(html_extraction))
    assert [row.text for row in rows] == [
        article.replace("\n", "\n\n") for article in articles
    ]


def test_handles_article_tags_duplicates_and_edge_case_pages(corpus):
    def build_page(n: int, article: str, notice: str = "") -> str:
        boilerplate = f"<nav>{generate_text(f'menu {n}', 5)}</nav><div>{generate_text(f'offer {n}', 9)}</div>"
        return f"{boilerplate}<article>{to_html_paragraphs(article)}<p>{notice}</article><footer>{n}</footer>"

    duplicate_text = generate_text("copied", 48)
    long_text = generate_text("long", 60_000)
    articles = (
        [generate_text(n, 24) for n in range(6)]
        + [duplicate_text] * 5
        + [f"{duplicate_text}\nAn edit.", long_text]
    )
    pages = [
        ("//news.example/", build_page(n, articles[n], generate_text("notice", 8)))
        for n in range(6)
    ]
    pages += [
        ("https://copies.example/a", build_page(0, article)) for article in articles[6:]
    ]
    pages += [
        ("no url", None),
        (None, ""),
        (None, "<nav>only a menu</nav>"),
        (None, "😀 bare"),
    ]
    write_pages_table(corpus, pages)
    rows = sorted(corpus.run(html_extraction))
    expected = [article.replace("\n", "\n\n") for article in articles] + [
        "",
        "",
        "",
        "😀 bare",
    ]
    assert [row.url for row in rows] == [url for url, _ in pages]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_extracts_text_for_duplicate_rows_and_null_ids(corpus):
    article = generate_text(1, 12)
    page = write_pages_table(
        corpus, [("https://site.example/", to_html_paragraphs(article))]
    )
    pages = page.union(page).union(page.withColumn("page_id", F.lit(None)))
    rows = extract_main_text(pages).collect()
    assert Counter((row.page_id, row.text) for row in rows) == {
        (0, article): 2,
        (None, article): 1,
    }


@pytest.mark.parametrize("n_versions", [1, 400])
def test_rows_with_same_id_and_url_are_spread_across_shards(
    spark, tiny_limits, n_versions
):
    articles = [generate_text(n, 24).replace("\n", " ") for n in range(n_versions)]
    sources = F.lit(
        [
            f"<p>{article}</p><footer>{generate_text('end', 8)}</footer>"
            for article in articles
        ]
    )
    pages = spark.range(0, 400, numPartitions=16).select(
        F.lit(7).cast("long").alias("page_id"),
        F.lit("https://site.example/").alias("url"),
        sources[(F.col("id") % n_versions).cast("int")].alias("html"),
    )
    pages_with_host = pages.withColumn("host", F.xxhash64("url"))
    sharded_df = html_text._parse_and_shard_pages(
        pages_with_host, html_text._plan_shards(pages_with_host, min_pages=20)
    )
    assert (
        max(Counter(row.lane for row in sharded_df.select("lane").collect()).values())
        <= 100
    )

    text_counts = Counter(row.text for row in extract_main_text(pages).collect())
    assert text_counts == dict.fromkeys(articles, 400 // n_versions)


@pytest.mark.parametrize("lane_pages", [20, 200])
def test_unique_substrings_are_not_shuffled_in_full(
    spark, corpus, monkeypatch, lane_pages
):
    monkeypatch.setattr(html_text, "LANE_PAGES", lane_pages)
    articles = [generate_text(n, 3_000, 3_000) for n in range(100)]
    footer = generate_text("footer", 12)
    sources = [f"<p>{article}</p><div>{footer}</div>" for article in articles]
    pages = write_pages_table(
        corpus, [("https://site.example/", source) for source in sources]
    )
    with shuffled(spark) as shuffle_metrics:
        rows = sorted(extract_main_text(pages).collect())
    assert [row.text for row in rows] == articles
    assert shuffle_metrics["bytes"] < 1.5 * sum(map(len, sources))


@pytest.mark.parametrize("later_partitions", [2, 5])
def test_detects_repeats_when_input_partitioning_changes_after_planning(
    spark, monkeypatch, later_partitions
):
    monkeypatch.setattr(html_text, "LANE_PAGES", 3)
    monkeypatch.setattr("sheetmill.llm.sketches.BUCKET_SLOTS", 20_000)
    articles = [generate_text(n, 36, 36) for n in range(150)]
    adverts = [f"<div>{generate_text(f'advert {n // 3}', 9)}</div>" for n in range(150)]
    sources = F.lit(
        [
            advert + to_html_paragraphs(article)
            for advert, article in zip(adverts, articles)
        ]
    )
    pages = spark.sql(
        "SELECT id AS page_id, 'https://site.example/' AS url FROM range(150)"
    )
    pages = pages.withColumn("html", sources[F.col("page_id").cast("int")])
    conf_key = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(conf_key, 2)
        extracted_df = extract_main_text(pages)
        spark.conf.set(conf_key, later_partitions)
        assert [row.text for row in sorted(extracted_df.collect())] == articles
    finally:
        spark.conf.unset(conf_key)
