"""Test the glob automaton against regular expressions, and site rules against examples and SQL."""

from __future__ import annotations

import re
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries, queries_sql, url_filter
from shelfcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    judge_urls,
    normal_address,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

GLOBS = st.lists(
    st.sampled_from(["a", "é", "/", "?", "*", "**", r"\*"]), max_size=7
).map("".join)


def glob_to_regex(glob):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\*\*|\\.|.", glob)
    return "".join(wildcards.get(token, re.escape(token[-1])) for token in tokens)


@settings(deadline=None)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("aé/*😀", max_size=8), max_size=20)
)
def test_first_matching_glob_agrees_with_regex(globs, texts):
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            -1,
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_matches([t.encode() for t in texts]).tolist()
        == expected
    )


def test_handles_many_globs_and_globs_longer_than_machine_word():
    globs = [f"*.site{n}.test/**" for n in range(3000)] + ["x" * 150 + "*" + "y" * 150]
    texts = [f"www.site{n}.test/a/b".encode() for n in range(0, 3001, 20)]
    matches = GlobAutomaton(globs).first_matches(
        [*texts, b"x" * 170 + b"y" * 150, b"x" * 300]
    )
    assert matches.tolist() == [*range(0, 3000, 20), -1, 3000, -1]


def test_automaton_raises_when_max_states_exceeded(monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_STATES", 10)
    with pytest.raises(ValueError, match="11 states"):
        GlobAutomaton(["0123456789**"])


def test_site_rules_handle_edge_case_urls(table):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?a#b",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://a.test/b.com/de/", "a.test", "/b.com/de/", None, ALLOW),
        ("x://É.test:80/a\n://b", "É.test:80", "/a\n://b", None, ALLOW),
        (f"://{'a.' * 9000}com/de/", f"{'a.' * 9000}com", "/de/", "com/de/", BLOCK),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = table("n int, url string", *((n, case[0]) for n, case in enumerate(cases)))
    assert [
        row[1:] for row in collect_sorted_rows(judge_urls(pages, queries.SITE_RULES))
    ] == cases


def test_applies_first_rule_on_tie_and_default_when_unmatched(table):
    rules = [
        UrlRule("first", ALLOW, ["**.pdf"]),
        UrlRule("second", BLOCK, ["a.test/*"]),
    ]
    pages = table("url string", ("x://a.test/b.pdf",), ("x://b.test/",))
    verdicts = judge_urls(pages, rules, default=BLOCK)
    assert collect_sorted_rows(verdicts, "rule", "verdict") == [
        (None, BLOCK),
        ("first", ALLOW),
    ]
    assert collect_sorted_rows(judge_urls(pages, []), "verdict") == [(ALLOW,)] * 2


def test_handles_empty_input_and_preserves_extra_columns(table, assert_columns_pass):
    apply_rules = partial(judge_urls, rules=queries.SITE_RULES)
    assert apply_rules(table("url string")).count() == 0
    assert_columns_pass(
        apply_rules,
        table("url string", ("x://a/b",)),
        "host",
        "path",
        "rule",
        "verdict",
    )


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(report, queries_sql.URL_VERDICTS, sample_dir)


@pytest.mark.parametrize(
    ("written", "normal"),
    [
        ("", "/"),
        ("a.test", "a.test/"),
        ("guest@%41.test.:8080/B", "a.test/B"),
        ("[::1]:80/b/c/..", "[::1]/b/"),
        ("[::1]/../../b/.", "[::1]/b/"),
        ("a.test//b/./c/%2e%2E/%7ed%2f%zz", "a.test/b/~d%2F%zz"),
    ],
)
def test_address_normalization_is_canonical_and_idempotent(written, normal):
    assert (
        normal_address(written.encode())
        == normal.encode()
        == normal_address(normal.encode())
    )


def test_normalization_prevents_rule_bypass(table):
    equivalent_urls = [
        "x://a.test:80/es/",
        "x://a.test./es/",
        "x://a.test/%65s/",
        "x://a.test/b/../es/",
    ]
    allowed_urls = ["x://a.test@b.test/es/", "x://a.test/es%2F", None, ""]
    pages = table("url string", *zip(equivalent_urls + allowed_urls))

    def get_blocked_urls(normalize):
        verdicts = judge_urls(
            pages, [UrlRule.for_site(BLOCK, "a.test", "/es/")], normalize=normalize
        )
        return [row.url for row in verdicts.collect() if row.verdict == BLOCK]

    assert get_blocked_urls(True) == equivalent_urls and get_blocked_urls(False) == []


def test_splitting_rules_across_automata_preserves_verdicts(table, assert_columns_pass):
    hosts = ["example.org", "a.example.org", "example.com", "example.net"]
    paths = ["", "/", "/es/x", "/en/12", "/fr/", "/de/a"]
    urls = [None, *(f"http://{host}{path}" for host in hosts for path in paths)] * 2
    pages = table("url string, later int", *((url, 1) for url in urls))
    expected = judge_urls(pages, queries.SITE_RULES, default=BLOCK)
    apply_rule_blocks = partial(
        judge_urls, rules=queries.SITE_RULES, default=BLOCK, block_states=60
    )
    assert apply_rule_blocks(pages).columns == expected.columns
    assert collect_sorted_rows(apply_rule_blocks(pages)) == collect_sorted_rows(
        expected
    )
    assert (
        len(set(collect_sorted_rows(expected, "rule"))) == len(queries.SITE_RULES) + 1
    )
    assert_columns_pass(apply_rule_blocks, pages, "host", "path", "rule", "verdict")
