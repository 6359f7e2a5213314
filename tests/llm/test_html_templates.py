"""Test template inference and main text extraction on synthetic sites."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.html_templates import infer_templates, extract_main_text
from shelfcast.llm.html_tokens import CLOSES, OPENS, tokenize_page
from tests.comparison import collect_sorted_rows
from tests.llm.failures import unreliable
from tests.llm.made_up import prose

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a <!-- --> <script> </script> ' = > x &am <nav/>".split()


@pytest.fixture(scope="module")
def pages(table):
    schema = "n int, url string, html string"
    return lambda *rows: table(schema, *((n, *row) for n, row in enumerate(rows)))


def extract_texts(df, *templates):
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(df, *templates), "n", "text"
        )
    ]


def make_unlabelled_page(n, article_words=60):
    """Return a page with no semantic hints in its markup, and its expected article text."""
    paragraphs = [prose(article_words, 10 * n + k) for k in range(1 + n % 3)]
    comments = "".join(
        f"<div class=r>{prose(12, 999 + n + k)}</div>" for k in range(n % 2)
    )
    page = (
        f"<div class=a>{prose(150, 1)}</div><div class=b><h1>Title {n}</h1><div id=c{n}>"
        f"<p>{'<p>'.join(paragraphs)}<div class=d>Tell your friends</div></div>{comments}"
        f"<div class=e>Today: {prose(10, 500 + n)}</div></div><div class=f>Small print</div>"
    )
    return page, " ".join([f"Title {n}", *paragraphs])


def get_token_role(text, page):
    return next(token.role for token in tokenize_page(page) if token.text == text)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_balanced_tokens(page):
    open_roles = []
    for token in tokenize_page(page):
        if token.flags & OPENS:
            open_roles.append(token.role)
        elif token.flags & CLOSES:
            assert open_roles.pop() == ~token.role
    assert not open_roles


def test_extracts_unlabelled_article_only_with_site_template(pages):
    site = [make_unlabelled_page(n) for n in range(2, 14)] + [
        make_unlabelled_page(15, article_words=2)
    ]
    df = pages(*(("http://site.test/", page) for page, _ in site))
    assert extract_texts(df) == [article for _, article in site]

    page, article = make_unlabelled_page(30)
    unseen_df = pages(("https://SITE.test/new", page), ("http://elsewhere.test/", page))
    known_host_text, unknown_host_text = extract_texts(unseen_df, infer_templates(df))
    assert known_host_text == article != unknown_host_text


def test_equivalence_classes_follow_occurrence_vectors_and_nest(pages):
    def make_page(n):
        entries = "".join(
            f"<li><p>Name</p>{n} {k}<p>Price</p>{k} of {n}</li>" for k in range(n)
        )
        return f"<p>Catalog</p><ul>{entries}</ul><p>End</p>"

    classes = infer_templates(
        pages(*(("x://a", make_page(n)) for n in range(1, 8)))
    ).collect()
    [outer] = [
        row for row in classes if get_token_role("Catalog", make_page(1)) in row.roles
    ]
    [entry] = [
        row for row in classes if get_token_role("Name", make_page(1)) in row.roles
    ]
    assert outer.parent is None and get_token_role("End", make_page(1)) in outer.roles
    assert entry.parent in outer.roles and entry.roles[2] == get_token_role(
        "Price", make_page(1)
    )


def test_template_excludes_class_with_inconsistent_order(pages):
    parts = ["<h2>Left</h2>", "<h3>Right</h3>"]
    rows = [
        ("x://a", f"{n}" + "".join(parts[:: (-1) ** n]) * (n > 1)) for n in range(12)
    ]
    assert [len(row.roles) for row in infer_templates(pages(*rows)).collect()] == [2]


def test_equivalence_class_tolerates_one_reordered_page(pages):
    rows = [("x://a", f"<h2>Left</h2><h3>Right</h3>text {n}") for n in range(40)]
    rows = pages(*rows, ("x://a", "<h3>Right</h3><h2>Left</h2>text 40"))
    assert extract_texts(rows) == [f"text {n}" for n in range(41)]


def test_keeps_article_duplicated_within_host(pages):
    article = f"<nav>Menu</nav><article><h1>Same</h1><p>{prose(30, 1)}</p></article>"
    assert (
        extract_texts(pages(*[("x://a", article)] * 9)) == [f"Same {prose(30, 1)}"] * 9
    )


@pytest.mark.parametrize("url", [None, "http://site.test/"])
def test_article_wrapper_is_not_treated_as_boilerplate(pages, url):
    layouts = [
        "<form><nav>Menu</nav><div>{}</div><form>Search</form><footer>Print</footer></form>",
        "<div class=content-sidebar-wrap><article>{}</article><div class=sidebar>More</div></div>",
        "<article class='post comments-open'>{}<div class=comments>A remark</div></article>",
    ]
    site = [
        layouts[n % 3].format(f"<h1>Title {n}</h1><p>{prose(60, n)}") for n in range(18)
    ]
    boilerplate_pages = [
        f"<div class=header><h1>Site</h1>{prose(60, 50)}</div>",
        f"<div class=comments>{prose(60, 51)}</div>",
        "<form><h1>Sign in</h1>Your name</form>",
    ]
    actual = extract_texts(pages(*((url, page) for page in site + boilerplate_pages)))
    assert actual == [f"Title {n} {prose(60, n)}" for n in range(18)] + [""] * 3


@pytest.mark.parametrize("hosted", [False, True])
def test_extracts_full_article_with_uneven_section_lengths(pages, hosted):
    layouts = [
        "<main><h1>{}</h1><section>{}</section><section>{}</section><section>{}</section></main>",
        "<main><h1>{}</h1><p>{}<div class=a>{}</div><aside>Ad</aside><div class=b>{}</div></main>",
        "<h1>{}</h1><section id=a>{}</section><section id=b>{}</section><section id=c>{}</section>",
        "<div><a>Home</a> | <a>News</a></div><h1>{}</h1><div>{}</div><div>{}</div><div>{}</div>",
        "<div><h1>{}</h1><p>{}<div>{}</div><nav>Up</nav><div>{}</div></div><div id=z>Print</div>",
        "<h1>{}</h1><div><div class=a>{}</div></div><div><h2>{}</h2><div class=a>{}</div></div>",
    ]
    sizes = [(200, 20, 40), (20, 200, 40), (30, 200, 5), (20, 40, 200)]
    rows, articles = [], []
    for site, layout in enumerate(layouts):
        for n in range(8):
            parts = [
                f"Title {n}",
                *(prose(size, 9 * n + k) for k, size in enumerate(sizes[n % 4])),
            ]
            rows.append(
                (f"http://site{site}.test/" if hosted else None, layout.format(*parts))
            )
            articles.append(" ".join(parts))
    assert extract_texts(pages(*rows)) == articles


def test_keeps_template_text_in_extra_sections_only_for_duplicated_articles(pages):
    layout = (
        "<main><h1>{}</h1><section>{}</section><section><p>{}<p>{}</section></main>"
    )
    site = [
        [f"Title {n}", prose(60, n), prose(10, 50 + n), prose(150, 99)]
        for n in range(8)
    ]
    rows = [("x://a", layout.format(*parts)) for parts in site]
    rows += [("x://b", layout.format(*site[0]))] * 8
    assert (
        extract_texts(pages(*rows))
        == [" ".join(parts[:3]) for parts in site] + [" ".join(site[0])] * 8
    )


def test_handles_edge_case_pages(pages):
    long_text = prose(300_000, 1)
    cases = {
        None: "",
        "": "",
        "plain  text, 1 < 2": "plain text, 1 < 2",
        "<p>a<b>b</b>\n c<br>d<p title='>'>&lt;e&gt; &amp;amp; &#233;": "ab c d <e> &amp; é",
        "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a<p": "a",
        "<header>h</header><main>a<form>f</form><span class=ad>x<span>y</span>z</span></main>": "a",
        "<article><header><h1>a</h1></header>b</article><div id=comments>long remark</div>": "a b",
        "<div class='has-sidebar'><p>a</p><aside>s</aside><p hidden>h</div><footer>f": "a",
        f"&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    assert extract_texts(pages(*((None, page) for page in cases))) == list(
        cases.values()
    )


def test_empty_tables_and_extra_columns(pages, assert_columns_pass):
    assert extract_texts(pages()) == []
    assert_columns_pass(extract_main_text, pages(("x://a", "b")), "text", "slots")


def test_report_returns_article_text_for_every_page(spark, sample_dir, sample_rows):
    expected = []
    for page in sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )


def test_task_retries_do_not_change_output(pages):
    site = [make_unlabelled_page(n) for n in range(2, 18)]
    df = unreliable(pages(*(("http://site.test/", page) for page, _ in site)))
    assert extract_texts(df) == [article for _, article in site]
