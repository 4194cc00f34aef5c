"""All hosts and their labels in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelsmith.llm import jobs, url_filter
from panelsmith.llm.url_filter import UrlRule, classify_urls
from panelsmith.runtime import create_local_df
from tests.llm.support import (
    sort_nulls_first,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import read_table, collect_sorted_rows

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "page_id long, url string, bad boolean"
        ).repartition(3)
    )


def reference_verdict_row(page_id, url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in jobs.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        rule and rule.host + rule.path,
        rule.verdict if rule else "allow",
    )


def test_job_applies_longest_matching_rule(spark, sample_study):
    expected = [
        reference_verdict_row(row["page_id"], row["url"])
        for row in read_table(sample_study, "pages").to_pylist()
    ]
    verdicts_df = jobs.url_verdicts(spark, sample_study)
    assert collect_sorted_rows(verdicts_df, *COLUMNS) == sorted(
        expected
    ) and not uses_python_udf(verdicts_df)


def test_job_blocks_hosts_based_on_document_labels(spark, tmp_path):
    hosts = ["junk.net", "rude.net", *(f"fine{i}.net" for i in range(8))]
    page_rows = [
        (page_id, f"http://{hosts[page_id % 10]}/en/{page_id}?page=2")
        for page_id in range(400)
    ]
    label_rows = [
        (doc_id, int(doc_id % 10 != 0), int(doc_id % 10 == 1)) for doc_id in range(300)
    ]
    create_local_df(spark, page_rows, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    create_local_df(
        spark, label_rows, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    blocked_df = jobs.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'")
    assert collect_sorted_rows(blocked_df, "page_id") == [
        (page_id,) for page_id in range(400) if page_id % 10 < 2
    ]


def test_job_supports_public_suffix_list_with_wildcards_exceptions_and_idns(
    spark, tmp_path
):
    suffix_list = "// a comment\n\nid\nCO.id  a remark\r\n*.ck\n!www.ck\n*.kobe.jp\n!city.kobe.jp\n公司.cn\nx.co.id\n"
    (tmp_path / "suffixes.dat").write_text(suffix_list, "utf-8")
    expected_domains = {
        **{
            "a.shop.co.id": "shop.co.id",
            "a.b.x.co.id": "b.x.co.id",
            "a.shop.id": "shop.id",
            "co.id": "co.id",
        },
        **{
            "a.b.any.ck": "b.any.ck",
            "a.www.ck": "www.ck",
            "a.b.c.kobe.jp": "b.c.kobe.jp",
            "kobe.jp": "kobe.jp",
        },
        **{
            "a.city.kobe.jp": "city.kobe.jp",
            "a.b.公司.cn": "b.公司.cn",
            "a.b.xn--55qx5d.cn": "b.xn--55qx5d.cn",
        },
        **{"a.b.unlisted": "b.unlisted", "10.0.0.1": "10.0.0.1"},
    }
    page_rows = [
        (page_id, f"http://{host}/") for page_id, host in enumerate(expected_domains)
    ]
    create_local_df(spark, page_rows, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    create_local_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path), f"{tmp_path}/suffixes.dat")
    assert dict(collect_sorted_rows(verdicts_df, "host", "domain")) == expected_domains


def test_rule_order_breaks_ties_between_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.org", "/x"), UrlRule("block", "org", "/xyz")]
    page_df = create_local_df(spark, [("a.org", "/xyz")], "host string, path string")
    verdicts_df = page_df.select(
        *(
            url_filter._longest_matching_rule(ordered_rules)["verdict"]
            for ordered_rules in (rules, rules[::-1])
        )
    )
    assert tuple(verdicts_df.first()) == ("allow", "block")


def test_classifies_unlabeled_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?/es/",
            "x://a.ORG/#/es/",
        ),
        *(
            "HTTP://Sub.Example.Org/es/x?y#z",
            "http://notexample.org/es/",
            "http://example.org/ES/",
            "http://org/",
        ),
        *(
            "http://example.org/en/12",
            "http://example.org/en/21",
            "http://u:p@a.com:80/de/",
            "http://É.com/de/\n",
        ),
        *(
            "a?b=c://d.com/fr/://e",
            "http://[::1]:8/",
            "http://x.com/de/" + "long/" * 50_000,
        ),
    ]
    rows = [*enumerate(urls), (None, urls[7]), (7, urls[7])]
    verdicts_df = classify_urls(
        make_pages_df(spark, [(*row, None) for row in rows]), jobs.URL_RULES
    )
    assert collect_sorted_rows(verdicts_df, *COLUMNS) == sort_nulls_first(
        reference_verdict_row(*row) for row in rows
    )


def test_hosts_with_few_labels_shrink_toward_domain_and_suffix_priors(
    spark, join_route
):
    rng, rows = random.Random(0), []

    def add_pages(host, count, bad_rate):
        rows.extend(
            (0, f"https://{host}/page", rng.random() < bad_rate) for _ in range(count)
        )

    for i in range(12):
        for host in "abc":
            add_pages(f"{host}.good{i}.{'co.uk' if i % 2 else 'com'}", 15, 0.05)
            add_pages(f"{host}.cheap{i}.spam", 15, 0.92)
        add_pages(f"h{i}.farm.co.uk", 15, 0.95)
    add_pages("honest.farm.co.uk", 400, 0.02)
    add_pages("hacked.good0.com", 400, 0.98)
    for host in ("small.farm.co.uk", "small.spam", "small.good1.co.uk"):
        add_pages(host, 3, 1)
    expected_verdicts = {
        **dict.fromkeys(
            [
                "small.farm.co.uk",
                "me@h1.farm.co.uk.:80",
                "small.spam",
                "hacked.good0.com",
            ],
            "block",
        ),
        **dict.fromkeys(
            ["small.good1.co.uk", "honest.farm.co.uk", "unseen.com"], "allow"
        ),
    }
    unseen_host_rates = {
        "new.farm.co.uk": 1,
        "unseen.spam": 1,
        "new.good1.co.uk": 0,
        "unseen.com": 0,
    }
    rows += [
        (page_id, f"https://{host}/", None)
        for page_id, hosts in ((1, expected_verdicts), (2, unseen_host_rates))
        for host in hosts
    ]
    rows.append((3, "https://hacked.good0.com/ok", None))
    verdicts = (
        classify_urls(
            make_pages_df(spark, rows), [UrlRule("allow", "good0.com", "/ok")]
        )
        .where("page_id > 0")
        .collect()
    )
    assert {
        row.host: row.verdict for row in verdicts if row.page_id == 1
    } == expected_verdicts
    assert {
        row.host: row.bad_share for row in verdicts if row.page_id == 2
    } == pytest.approx(unseen_host_rates, abs=0.25)
    assert [(row.domain, row.verdict) for row in verdicts if row.page_id == 3] == [
        ("good0.com", "allow")
    ]


def test_beta_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    groups = [
        (40, int(bad_count), 0.25)
        for bad_count in rng.binomial(40, rng.beta(5, 15, 4000))
    ]
    counts_df = create_local_df(spark, groups, "n long, k long, prior double")
    assert counts_df.select(url_filter._fit_beta_posterior(counts_df)[1]).first()[
        0
    ] - 40 == pytest.approx(20, rel=0.1)


@pytest.mark.parametrize(("alpha", "beta"), [(3, 3), (20, 5), (6, 60), (300, 250)])
def test_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    lower_bound = url_filter._beta_lower_bound(
        F.lit(alpha / (alpha + beta)), F.lit(alpha + beta), 0.95
    )
    expected = np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05)
    assert spark.range(1).select(lower_bound).first()[0] == pytest.approx(
        expected, abs=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark, [])).count() == 0
