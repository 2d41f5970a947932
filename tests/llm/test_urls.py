"""Test the range join of URLs and rules against brute-force matching. All hosts are fictitious."""

import random
import re
from collections import Counter

from barloom.llm.urls import filter_allowed_pages, apply_url_rules
from barloom.session import create_literal_dataframe
from tests.builders import setting, collect_sorted
from tests.llm.builders import with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def brute_force_verdict(page_id, url, rules):
    host, path = (re.findall(r"://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_nested_rules_across_many_ranges_match_brute_force(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "b", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices(["x", "/", "xy", "."], k=rng.randint(0, 4)))

    rules = [
        (
            random_host(),
            rng.choice([random_path(), random_path(), ""]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    urls = [f"https://{random_host()}{random_path()}" for _ in range(1500)] + [
        "http://b.a/x"
    ] * 700
    urls += [
        None,
        "",
        "a/x",
        "://",
        "HTTP://AB.A",
        "x://É.a/X?u=h://b/x",
        "x://a#/x",
        "x://u@a:80/x",
    ]
    urls += ["x://a/x\ny", "x://" + "a." * 5000 + "b/" + "x" * 100_000]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]

    pages_df = with_conflicting_columns(
        create_literal_dataframe(spark, pages, PAGES), "host", "stack", "rule"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        verdicts_df = apply_url_rules(
            pages_df, create_literal_dataframe(spark, rules, RULES)
        )
    actual = verdicts_df.select(*VERDICT_COLUMNS, "stack").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*brute_force_verdict(*page, rules), "mine") for page in pages
    )


def test_filter_handles_ports_userinfo_and_edge_case_rules(spark):
    rules = [
        ("Spam.test", None, "block"),
        ("spam.test", "/ok", "allow"),
        ("spam.test", "/tie", "allow"),
    ]
    rules += [
        ("spam.test", "/tie", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "", None),
    ]
    schemeless_urls = [
        "spam.test:8080/",
        "me@www.spam.test./",
        "spam.test/tie",
        "spam.test/ok/1",
        "nospam.test/",
    ]
    pages_df = create_literal_dataframe(
        spark, enumerate([*(f"http://{url}" for url in schemeless_urls), None]), PAGES
    )
    allowed_df = filter_allowed_pages(
        pages_df, create_literal_dataframe(spark, rules, RULES)
    )
    assert collect_sorted(allowed_df, "page_id") == [(3,), (4,), (5,)]


def test_empty_tables(spark):
    pages_df = create_literal_dataframe(spark, [(1, "x://a/")], PAGES)
    rules_df = create_literal_dataframe(spark, [("a", "", "allow")], RULES)
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert collect_sorted(
        apply_url_rules(pages_df, rules_df.limit(0), "block"), *VERDICT_COLUMNS
    ) == [(1, "a", "/", None, "block")]
