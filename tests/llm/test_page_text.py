"""Test boilerplate removal by page diffing on synthetic sites with known article text."""

from __future__ import annotations

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkin.llm import queries
from reelkin.llm.kernels.html_lines import longest_common_subsequence, parse_lines
from reelkin.llm.page_text import extract_text
from reelkin.llm.ranges import range_partition_with_overlap
from tests.llm.corpora import (
    to_multiset,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)


def extract_page_texts(spark, pages):
    extracted_df = extract_text(
        add_conflicting_columns(
            spark.createDataFrame(pages, "page_id long, url string, html string")
        )
    )
    rows = extracted_df.collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return to_multiset((row.page_id, row.url, row.text) for row in rows)


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and indices == sorted(set(indices))
    assert all(left[idx] in right_iter for idx in indices)


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;&#233;&lt;p&gt;<p>d<br>e<br> <br>f",
            ["a bc &é<p>", "d e", "f"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>x'</script><!-- <p>y -->z",
            ["z"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form>b<footer>e</footer>",
            ["a", "b"],
        ),
        (
            "x<article><header><h1>t</h1></header><p>a<article>reply</article></article>y",
            ["t", "a"],
        ),
        (
            "<main class='has-sidebar'><p class='cookie-notice'>n<p>a<div id=comments><p>c</div></main>x",
            ["a"],
        ),
        (
            "<ul><li><a href=/>Home</a><li>see <a href=/>it</a> here</ul><p hidden>h</p>",
            ["see it here"],
        ),
        ("</div><div><i>a</div></i></b>b <![x]> 1 < 2", ["a", "b 1 < 2"]),
        (
            "<form><div class=sidebarLeft><h1><a>t</a></h1><p class=x7ad3>a<p class=topAd2>b</div></form>",
            ["t", "a"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<article><p class=notice><b><i>n<p>a<noscript><p>x</noscript><ul><li class=ad><em>y<li>b",
            ["a", "b"],
        ),
    ],
    ids=[
        "text",
        "code",
        "furniture",
        "article",
        "names",
        "links",
        "ill-formed",
        "wrappers",
        "deep",
        "open-styling",
    ],
)
def test_parse_lines_extracts_content(markup, lines):
    assert parse_lines(markup)["lines"] == lines


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;=\"' x9", "<p", "<a ", "<![", "script", "</", "&#x"]
        )
    ).map("".join)
)
def test_parse_lines_handles_malformed_markup(markup):
    assert all(
        line == " ".join(line.split()) != "" for line in parse_lines(markup)["lines"]
    )


def test_diffing_removes_boilerplate_without_markup_hints(session):
    rng, pages, expected = random.Random(1), [], []
    for host, n_pages in (("big.example", 60), ("small.example", 4)):
        for section in ("news", "sport", "zoo"):
            for page_number in range(n_pages):
                article = (
                    [generate_text(rng, 12) for _ in range(rng.randint(1, 4))]
                    if page_number != 2
                    else []
                )
                body = wrap_in_divs(
                    f"Welcome to {host}",
                    f"All about {section}",
                    *article[:1],
                    "Buy now",
                    *article[1:],
                    "Bye",
                )
                scheme = rng.choice(["http", "https"])
                authority = rng.choice([host, f"{host.upper()}:80"])
                url = f"{scheme}://{authority}/{section}/{page_number}"
                pages.append((len(pages), url, body))
                expected.append((*pages[-1][:2], "\n\n".join(article)))
    rng.shuffle(pages)
    assert extract_page_texts(session, pages) == to_multiset(expected)


def test_boilerplate_label_is_removed_with_its_container(spark):
    def build_page(i):
        advert = wrap_in_divs(f"<p>Paid for<p>Offer {i}")
        story = f"<p>You are here<h1>Story {i}</h1><p>The long first part of story {i}</p>{advert}"
        return wrap_in_divs(
            story,
            f"<p>Second part {i}<p>Print",
            wrap_in_divs(*(f"<p>Opinion {i}.{n}<p>Answer" for n in range(2))),
        )

    pages = [(i, f"https://a.example/{i}", build_page(i)) for i in range(3)]
    expected = [
        (i, url, f"Story {i}\n\nThe long first part of story {i}\n\nSecond part {i}")
        for i, url, _ in pages
    ]
    assert extract_page_texts(spark, pages) == to_multiset(expected)


def test_removes_only_article_lines_shared_by_all_reference_pages(spark):
    articles = [
        [f"Story {i}", *["A famous saying"] * (i % 2), f"Body {i}"] for i in range(8)
    ]
    articles += [articles[1], [*articles[1], "An update"]]
    pages = [
        (
            i,
            f"https://a.example/{lines[0][-1]}",
            f"<article><h1>{lines[0]}</h1>{wrap_in_divs(*lines[1:], 'Tell a friend')}",
        )
        for i, lines in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == to_multiset(
        (*page[:2], "\n\n".join(lines)) for page, lines in zip(pages, articles)
    )


def test_finds_reference_pages_past_long_runs_of_duplicate_or_empty_pages(session):
    def build_story(name, *extra_lines, title=""):
        lines = [
            f"Start of {name}",
            f"Middle of {name}",
            f"End of {name}",
            *extra_lines,
        ]
        return (
            f"<title>{title}</title>{wrap_in_divs('Menu', *lines, 'Bye')}",
            "\n\n".join(lines),
        )

    stories_with_comments = [
        build_story("b", *(f"Opinion {i}.{n}" for n in range(9)), title="B")
        for i in range(10)
    ]
    stories_by_host = {
        "equal": [build_story("b")] * 20,
        "refetched": [
            build_story("b", f"Seen {i} times", title="B") for i in range(20)
        ],
        "one-title": [
            build_story("b", f"Seen {i} times", title="Site") for i in range(20)
        ],
        "empty": [*[("", "")] * 10, build_story("b"), *[(None, "")] * 10],
        "discussed": [build_story("b", title="B"), *stories_with_comments],
    }
    pages, expected = [], {}
    for host, stories in stories_by_host.items():
        leading_stories = (
            [] if host == "discussed" else [build_story("a", title="Site")]
        )
        for page_number, (markup, text) in enumerate(
            [*leading_stories, *stories, build_story("c", title="Site")]
        ):
            pages.append(
                (len(pages), f"https://{host}.example/{page_number:02}", markup)
            )
            if (markup, text) not in stories_with_comments:
                expected[pages[-1][1]] = text
    actual = extract_page_texts(session, pages)
    assert actual.total() == len(pages)
    assert {url: text for _, url, text in actual if url in expected} == expected


def test_edge_case_pages(spark):
    many_lines = [f"line {i}" for i in range(20_000)]
    cases = [
        ((1, "https://a.example/1", None), ""),
        ((2, "https://a.example/2", ""), ""),
        *[((3, "https://a.example/3", wrap_in_divs("Menu", "twice 😀")), "twice 😀")]
        * 2,
        (
            (None, "https://a.example/3", wrap_in_divs("Menu", *many_lines)),
            "\n\n".join(many_lines),
        ),
        (
            (4, "https://alone.example/3", wrap_in_divs("Menu", "alone")),
            "Menu\n\nalone",
        ),
        ((5, None, wrap_in_divs("Menu", "no address")), "Menu\n\nno address"),
        ((6, "/3", wrap_in_divs("Menu", "no host")), "Menu\n\nno host"),
        ((None, None, None), ""),
    ]
    assert extract_page_texts(spark, [page for page, _ in cases]) == to_multiset(
        (*page[:2], text) for page, text in cases
    )
    assert not extract_page_texts(spark, [])


@pytest.mark.parametrize("n_keys, cyclic", [(1, True), (500, True), (500, False)])
def test_partition_overlap_preserves_lag_and_lead_across_boundaries(
    spark, n_keys, cyclic
):
    keys = [i**3 - 1_000 for i in range(n_keys)]
    partitioned_df = range_partition_with_overlap(
        spark.createDataFrame([(key,) for key in keys], "key long"), "key", 1, cyclic
    )
    window_spec = Window.partitionBy("range").orderBy("side", "key")
    neighbors_df = partitioned_df.select(
        "side", "key", F.lag("key").over(window_spec), F.lead("key").over(window_spec)
    )
    padded_keys = [keys[-1], *keys, keys[0]] if cyclic else [None, *keys, None]
    assert to_multiset(neighbors_df.filter("side = 0").drop("side")) == to_multiset(
        zip(keys, padded_keys, padded_keys[2:])
    )
    assert max(to_multiset(partitioned_df, "range").values()) <= max(n_keys / 4, 3)


def test_query_extracts_article_text(spark, medium_dir):
    def extract_article(markup):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, lines))

    expected = [
        (page_id, extract_article(markup))
        for page_id, markup in read_table_rows(medium_dir, "pages", "page_id", "html")
    ]
    assert to_multiset(
        queries.page_texts(spark, medium_dir), "page_id", "text"
    ) == to_multiset(expected)
