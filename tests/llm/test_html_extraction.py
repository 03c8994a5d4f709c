import pytest

from skyledger.llm.html_extraction import extract_main_text, learn_templates
from skyledger.llm.markup import Page
from skyledger.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.plain import generate_text

PAGE_SCHEMA = "page_id int, url string, html string"


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(page_id, *page, "old", "mine") for page_id, page in enumerate(pages)]
    df = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, text string, host string")
    extracted = sorted(extract_main_text(df, learn_templates(df)).collect())
    assert all(row.host == "mine" for row in extracted)
    return [row.text for row in extracted]


def make_non_semantic_page(page_id: int, content: str) -> str:
    """Build a page with one of five ads and no semantic markup to identify its boilerplate."""
    return (
        f"<div data-page={page_id}>Our site</div><div><div>Buy product {page_id % 5}</div></div>"
        f"<section>{content}</section><div>All rights reserved</div>"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n\t c&nbsp;</p><P>d<br>e", ["ab c", "d", "e"]),
        (
            "&amp;lt; &#65;&#x42; &copy &bogus; 1 < 2 &#0000000000067;",
            ["&lt; AB © &bogus; 1 < 2 C"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<p>a<span hidden>b</span><svg><text>c</text></svg><svg/><span class=ad>d</span><button>e</button>f",
            ["af"],
        ),
        (
            "</div>a<ul><li>b<li>c</ul><p hidden>d<p>e<!-- never closed",
            ["a", "b", "c", "e"],
        ),
        ('a<div class="never closed', ["a"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_text_blocks(html, blocks):
    assert Page(html).blocks == blocks


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a b='", '<a b="x" ', "<!--", "<script ", "</b>", "<", "<p><b>", "=  "],
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert Page(f"<p>kept</p>{unit * 60_000}").blocks[0] == "kept"


@pytest.mark.parametrize("broadcast_limit", [2**26, 0])
def test_boilerplate_is_removed_only_on_the_host_where_it_repeats(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    articles = [
        [generate_text(seed, 30), *(["A much quoted line."] if seed < 6 else [])]
        for seed in range(30)
    ]
    articles += [articles[-1]] * 15
    contents = [
        "".join(f"<p>{paragraph}" for paragraph in article) for article in articles
    ]
    pages = [
        (f"https://A.example/{i}", make_non_semantic_page(min(i, 29), content))
        for i, content in enumerate(contents)
    ]
    *actual, other_host_text = extract_texts(
        spark, [*pages, ("https://b.example/", make_non_semantic_page(0, "<p>Story"))]
    )
    assert actual == ["\n".join(article) for article in articles]
    assert other_host_text == "Our site\nBuy product 0\nStory\nAll rights reserved"


def test_removes_low_frequency_sidebars_on_large_site(spark):
    def make_page(page_id: int) -> str:
        sidebar = "".join(
            f"<li>Notice {line} of section {page_id % 110}" for line in range(10)
        )
        return (
            make_non_semantic_page(page_id, f"<p>Story {page_id}")
            + f"<ul>{sidebar}</ul>"
        )

    large_site = [
        ("https://a.example/", make_page(page_id)) for page_id in [*range(11_000), 0]
    ]
    small_site = [
        ("https://b.example/", make_non_semantic_page(0, f"<p>Story {page_id}"))
        for page_id in range(5)
    ]
    *actual, other_host_text, null_page_text = extract_texts(
        spark,
        [
            *large_site,
            *small_site,
            ("https://c.example/", make_page(0)),
            (large_site[0][0], None),
        ],
    )
    assert sum("Notice" in text for text in actual) == 0
    assert actual == [f"Story {page_id}" for page_id in [*range(11_000), 0, *range(5)]]
    assert other_host_text.count("Notice") == 10 and null_page_text == ""


def test_removes_only_site_wide_boilerplate_inside_article_tags(spark):
    def make_page(host: str, *paragraphs: str) -> tuple[str, str]:
        return f"https://{host}/", f"<article><p>{'<p>'.join(paragraphs)}</article>"

    news_pages = [
        make_page(
            "news", generate_text(i, 30), *["Quoted often"] * (i < 6), "Follow us"
        )
        for i in range(10)
    ]
    near_duplicates = [
        make_page("mirror", generate_text(99, 30), f"Edit {i}") for i in range(10)
    ]
    actual = extract_texts(spark, news_pages + near_duplicates)
    assert actual[:10] == [
        generate_text(i, 30) + "\nQuoted often" * (i < 6) for i in range(10)
    ]
    assert actual[10:] == [f"{generate_text(99, 30)}\nEdit {i}" for i in range(10)]


def test_handles_boilerplate_edge_case_rows_and_long_page(spark):
    boilerplate = (
        "<header>Masthead</header><nav>Menu</nav><div id='cookieNotice'>Cookies</div><aside>More</aside>"
        "<div role=search>Find</div><form>Sign up</form><ol class='comment-list'><li><article>First!</article></ol>"
        "<div><a href=/a>Home</a> | <a href=/b>About</a></div><footer>Imprint</footer>"
    )
    paragraphs = [generate_text(seed, 40) for seed in range(4000)]
    expected = {
        (None, None): "",
        ("https://a/", ""): "",
        (None, f"{boilerplate}<p>Plain story"): "Plain story",
        (
            "no host",
            f"{boilerplate}<p>Teaser<article><header><h1>Top</h1></header><h2 id=ads>On <a>it</a>",
        ): "Top\nOn it",
        (
            "https://b/",
            f"<form><nav>Menu</nav><div class=has-sidebar><h1>Top</h1>{paragraphs[0]}",
        ): f"Top\n{paragraphs[0]}",
        ("https://c/", boilerplate): "",
        ("https://d/", f"<main><p>{'<p>'.join(paragraphs)}"): "\n".join(paragraphs),
    }
    assert extract_texts(spark, list(expected) * 3) == list(expected.values()) * 3


def test_handles_empty_input(spark):
    assert extract_texts(spark, []) == []
