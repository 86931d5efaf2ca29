"""Test robots.txt rules against a line-by-line reference parser, on synthetic hosts and files."""

import re

from newsloom import schemas
from newsloom.jobs.crawl import plan_polite_fetches
from newsloom.operators.robots import parse_host_rules, apply_robots_rules
from newsloom.plans.archive import Archive
from newsloom.session import create_dataframe
from tests.support import brute_force as slow
from tests.support.frames import assert_same_rows, select_columns, read_table_rows
from tests.support.odd_archive import START


def parse_gazette_rules(body):
    groups = []
    for line in re.split("[\r\n]", body.removeprefix("\N{BOM}")):
        directive, colon, value = (
            part.strip(" \t") for part in line.split("#")[0].partition(":")
        )
        if colon and directive.lower() == "user-agent":
            if not groups or groups[-1][1]:
                groups.append((set(), []))
            groups[-1][0].add(value.lower())
        elif colon and directive.lower() in ("allow", "disallow") and groups:
            groups[-1][1].append((-len(value), directive.lower() == "disallow", value))
    agent = "gazette" if any("gazette" in agents for agents, _ in groups) else "*"
    return sorted(
        rule for agents, rules in groups if agent in agents for rule in rules if rule[2]
    )


def reference_robots_decision(url, rules):
    path = "/" + re.sub("^[^/]*//[^/?#]*/?", "", url).split("#")[0]
    for _, is_disallow, pattern in rules:
        escaped_parts = map(re.escape, pattern.removesuffix("$").split("*"))
        if re.match(
            ".*".join(escaped_parts) + r"\Z" * pattern.endswith("$"), path, re.DOTALL
        ):
            return dict(allowed=not is_disallow, pattern=pattern)
    return dict(allowed=True, pattern=None)


def test_evaluates_all_candidates_and_schedules_allowed_unfetched_urls(spark, data_dir):
    rules = {}
    attempts = read_table_rows(data_dir, "robots_files")
    for row in sorted(attempts, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        if row["status"] in (200, *range(400, 500)):
            rules[row["host"]] = parse_gazette_rules(
                (row["body"] or "") * (row["status"] == 200)
            )
    reference = slow.ReferenceCrawl(data_dir)
    unknown_decision = dict(allowed=None, pattern=None)
    urls_by_level = {
        "start": reference.start_urls,
        "month": reference.listings,
        "article": [url for url in reference.listed if re.match("https?://.", url)],
    }
    expected = []
    for level, urls in urls_by_level.items():
        for url in set(urls):
            host = slow.extract_host(url)
            decision = (
                reference_robots_decision(url, rules[host])
                if host in rules
                else unknown_decision
            )
            expected.append(dict(level=level, url=url, host=host, **decision))

    archive = Archive(spark, data_dir)
    next_run = archive.output("next-run", schemas.URL_TO_FETCH_SCHEMA)
    decisions_df = plan_polite_fetches(
        archive.crawl(), archive.read("robots_files"), next_run
    )
    assert_same_rows(decisions_df, expected)
    pending = [
        row for row in expected if row["allowed"] and row["url"] not in reference.pages
    ]
    assert pending and {row["allowed"] for row in expected} == {True, False, None}
    assert_same_rows(next_run.read(spark), select_columns(pending, "level", "url"))


def test_longest_match_in_user_agent_groups_takes_precedence(spark, little_fits):
    body = (
        "Disallow: /early\nUser-agent: *\nDisallow: /\n"
        "user-agent: other\r\n\r\nSitemap: x\r\nUSER-AGENT : Digger # us\rDisallow: /a\rAllow: /a\n"
        "User-agent: digger-pictures\nDisallow: /b\n"
        "User-agent: digger\nDisallow: /a*.pdf$\nDisallow: /?\nDisallow: /c.$d\nDisallow:"
    )
    expected = {
        "/a/x": (True, "/a"),
        "/a.pdf.pdf#page": (False, "/a*.pdf$"),
        "/a.pdf?x": (True, "/a"),
        ":80?q": (False, "/?"),
        "/c.$d": (False, "/c.$d"),
        **dict.fromkeys(["", "/early", "/b", "/A", "/cx$d", "/x/a"], (True, None)),
    }
    robots_df = create_dataframe(
        spark, [(1, "h.example", START, 200, body)], schemas.ROBOTS_FILE_SCHEMA
    )
    urls = [(suffix, f"http://H.example{suffix}") for suffix in expected]
    urls = create_dataframe(spark, urls, "rest string, url string")
    decisions = apply_robots_rules(
        urls, parse_host_rules(robots_df, "DIGGER")
    ).collect()
    assert {row.rest: (row.allowed, row.pattern) for row in decisions} == expected
