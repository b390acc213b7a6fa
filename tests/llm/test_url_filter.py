"""Tests for URL rules and their propagation through aliases. All sites are fictional."""

from urllib.parse import urljoin

from spendlake.llm import recipe
from spendlake.llm.url_filter import extract_aliases, apply_url_rules, create_rule_table
from spendlake.sources.tables import create_small_table

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
BLOCKED = "https://shop.com/de/x"
ALLOWED = "https://shop.com/fr/x"


def make_canonical_link(url):
    return f'<link href="{url}" rel="canonical">'


def create_pages_df(spark, pages):
    return create_small_table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )


def run_url_filter(spark, pages, rules=recipe.URL_RULES, redirects=None):
    pages_df = create_pages_df(spark, pages).selectExpr("*", "'x' AS host", "1 AS node")
    return (
        apply_url_rules(pages_df, create_rule_table(spark, rules), redirects)
        .orderBy("page_id")
        .collect()
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://É.com/de/\n://b.org/": ("É.com", "/de/\n://b.org/", "com/de/", "block"),
        "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [(url, None) for url in expected])
    assert [row[1:5] for row in rows] == list(expected.values())


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [("block", "A.net", "/"), ("allow", "a.net", "/"), ("block", None, "/x")]
    assert run_url_filter(spark, [("http://a.net/x", "")], rules)[0].verdict == "allow"


def test_block_propagates_to_all_aliases(spark, no_python_tasks):
    pages = [
        (f"http://a.net/{step}", make_canonical_link(f"/{step + 1}"))
        for step in range(12)
    ]
    pages += [
        (
            "http://a.net/12#top",
            f"<META http-equiv=Refresh content=\"0; URL='{BLOCKED}'\">",
        ),
        ("https://A.net/3", None),
        ("http://short.net/z", "x" * 1_000_000),
        ("http://a.net/3?other", f"<!-- {make_canonical_link(BLOCKED)} -->"),
        (None, make_canonical_link(BLOCKED)),
    ]
    redirects = create_small_table(
        spark,
        [
            ("http://short.net/z", "//a.net/0"),
            (None, BLOCKED),
            ("http://a.net/3?other", None),
        ],
        {"url": "string", "target": "string"},
    )
    verdicts = [row[3:] for row in run_url_filter(spark, pages, redirects=redirects)]
    assert (
        verdicts
        == [(None, "block", "shop.com/de/x")] * 15 + [(None, "allow", None)] * 2
    )


def test_allowed_alias_stops_propagation_without_overriding_direct_block(spark):
    pages = [
        (BLOCKED, make_canonical_link(ALLOWED)),
        (ALLOWED, ""),
        ("http://a.net/", make_canonical_link(BLOCKED)),
    ]
    assert [row.verdict for row in run_url_filter(spark, pages)] == [
        "block",
        "allow",
        "allow",
    ]


def test_block_propagates_from_url_with_many_duplicate_aliases(spark, many_partitions):
    pages = [
        (f"http://a.net/{number % 700}", make_canonical_link(BLOCKED))
        for number in range(2000)
    ]
    assert [row.verdict for row in run_url_filter(spark, pages)] == ["block"] * 2000


def test_relative_url_resolution_matches_urljoin(spark):
    bases = ["http://a.net/b/c/d?q=1", "https://a.net"]
    references = "g ./g g/ /g //h.net/g ?y #s g?y#s .. ../g ../../../g".split()
    pages = [
        (base, make_canonical_link(reference))
        for base in bases
        for reference in references
    ]
    expected = [
        (base, urljoin(base, reference)) for base in bases for reference in references
    ]
    assert sorted(extract_aliases(create_pages_df(spark, pages)).collect()) == sorted(
        expected
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, [(BLOCKED, "")], rules=[])[0].verdict == "allow"
