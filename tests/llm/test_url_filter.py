import pytest
from pyspark.sql import functions as F

from cadence.llm import url_filter as uf


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = [
        None, "", "no address", "http://A.Example.ORG/en/12?x#y", "https://example.org/ES/", "http://example.org/es/a", "http://org", "http://org/",
        "x://notorg/", "http://shop.com/de/1", "http://com/fr/", "ftp://a.net/b://c.org/fr/", "http://a.com?u=http://b.org/", "http://ü.org/\n/z",
    ]
    urls += [f"http://good{i}.org/en/{i}" for i in range(60)] + [f"http://bad{i}.com/de/{i}" for i in range(60)]
    urls += ["http://good77.net/en/7", "http://bad77.net/de/7"] * 2
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    return {r.page_id: r for r in uf.filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}


@pytest.mark.parametrize(
    "page, host, path, rule, verdict",
    [
        (3, "a.example.org", "/en/12", "example.org/en/1", "block"), (4, "example.org", "/ES/", "org/", "allow"),
        (5, "example.org", "/es/a", "example.org/es/", "block"), (6, "org", "", None, None), (7, "org", "/", "org/", "allow"),
        (8, "notorg", "/", None, None), (9, "shop.com", "/de/1", "com/de/", "block"), (10, "com", "/fr/", "com/fr/", "allow"),
        (11, "a.net", "/b://c.org/fr/", None, None), (12, "a.com", "", None, None), (13, "ü.org", "/\n/z", "org/", "allow"),
        (0, "", "", None, None), (1, "", "", None, None), (2, "", "", None, None),
    ],
)
def test_rules(verdicts, page, host, path, rule, verdict):
    row = verdicts[page]
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict in ({verdict} if verdict else {"allow", "block"})


def test_models_judge_what_no_rule_fits(verdicts):
    last = max(verdicts)
    assert [verdicts[i].verdict for i in range(last - 3, last + 1)] == ["allow", "block"] * 2


def test_trigrams(spark):
    row = spark.range(1).select(uf.trigrams(F.lit("a9%")).alias("some"), uf.trigrams(F.lit("")).alias("none")).first()
    assert row.some == [31 * 1024 + 31 * 32 + 1, 31 * 1024 + 32 + 27, 1024 + 27 * 32, 27 * 1024 + 31]
    assert row.none == [31 * 1024 + 31 * 32 + 31]


def test_no_pages(spark):
    assert uf.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
