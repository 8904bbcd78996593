import pytest
from pyspark.errors import PySparkException

from ledgermart.llm.jobs import url_verdicts
from ledgermart.llm.url_filter import index_rules, apply_url_rules
from ledgermart.plain_sql import plain_sql
from tests.comparison import assert_matches_sql, final_plan
from tests.llm.made_up import table, with_clashing_columns, write_corpus

RULE_SCHEMA = "pattern string, verdict string"
# All hostnames here are fictitious.
RULES = [
    ("Shop.test", "block"),
    ("shop.test/help", "allow"),
    ("shop.test/help", "allow"),
    ("shop.test/a*/x", "allow"),
    ("shop.test/*b/x", "block"),
    ("*casino*", "block"),
    ("/*.exe$", "block"),
    ("wiki.test/c++/(a)", "allow"),
    ("", "block"),
    (None, "block"),
    ("wiki.test", None),
]
EXPECTED_RULE_BY_URL = {
    "http://SHOP.test": "Shop.test",
    "http://a.b.shop.test/cart": "Shop.test",
    "http://myshop.test/": None,
    "http://shop.testing/": None,
    "http://other.test/shop.test/": None,
    "http://shop.test/helpdesk?q=1": "shop.test/help",
    "http://shop.test/Help": "Shop.test",
    "http://shop.test/ab/x": "shop.test/*b/x",
    "http://shop.test/a/c/x": "shop.test/a*/x",
    "http://bestcasinos.test/": "*casino*",
    "http://news.test/casino": None,
    "http://files.test/a/setup.exe#top": "/*.exe$",
    "http://files.test/setup.exec": None,
    "http://files.test/setupXexe": None,
    "http://wiki.test/c++/(a)/" + "long/" * 20_000: "wiki.test/c++/(a)",
    "shop.test/cart": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("carried", [500, 0])
def test_longest_matching_pattern_takes_precedence(spark, as_if_huge, carried):
    rows = [*enumerate(EXPECTED_RULE_BY_URL), *[(None, "http://SHOP.test")] * 30]
    pages = with_clashing_columns(table(spark, "pages", rows), "host", "token")
    result = apply_url_rules(
        pages, table(spark, RULE_SCHEMA, RULES), most_carried_rules=carried
    )
    actual = result.collect()
    assert ("Exchange" not in final_plan(result)) == bool(carried)
    assert (
        len(actual) == len(rows)
        and {row.url: row.rule for row in actual} == EXPECTED_RULE_BY_URL
    )
    assert all(
        row.verdict == (dict(RULES)[row.rule] if row.rule else "allow")
        for row in actual
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    url_tokens = table(
        spark, "token string", [("test",)] * 90 + [("shop",)] * 5 + [("en",)] * 2
    )
    expected = {
        "shop.test/en/": "en",
        "shop.test/en": "shop",
        "*shop.test": "test",
        "*shop*": "",
    }
    rules = table(spark, RULE_SCHEMA, [(pattern, "block") for pattern in expected])
    assert (
        dict(index_rules(rules, url_tokens).select("rule.pattern", "token").collect())
        == expected
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = table(spark, "pages", [(1, "x://y")])
    rules = table(spark, RULE_SCHEMA, RULES)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert apply_url_rules(pages, rules.limit(0), default="block").first()[-2:] == (
        None,
        "block",
    )
    with pytest.raises(PySparkException, match="unknown verdict"):
        apply_url_rules(pages, table(spark, RULE_SCHEMA, [("y", "deny")]))


def test_job_matches_reference_sql(spark, tmp_path):
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "a.www.example.com",
        "xexample.com",
        ".net",
    ]
    hosts += ["a.net:80", "u@É.net", "a\n.net", "internet", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/es/1?x=/fr/",
        "/fr/\n#top",
        "?to=http://a.net/es/",
    ]
    urls = [
        None,
        "",
        "a.net/es/",
        *(f"https://{host}{path}" for host in hosts for path in paths),
    ]
    corpus_dir = write_corpus(
        tmp_path, pages=[*enumerate(urls), (5, urls[5]), (None, urls[6])]
    )
    assert_matches_sql(
        url_verdicts(spark, corpus_dir), corpus_dir, plain_sql("url_verdicts")
    )
