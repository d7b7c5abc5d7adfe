import random
import re
from collections import Counter
from itertools import compress

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm.globs import GlobAutomaton, escape
from reelfit.llm.jobs import SITE_RULES, filter_urls
from reelfit.llm.tables import read_table
from reelfit.llm.url_filter import SiteRule, apply_url_rules
from reelfit.runtime.session import create_small_dataframe
from tests.compare import tuples
from tests.llm import corpus

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "?": ".",
    "\\?": r"\?",
    "[a-b]": "[ab]",
    "[!a]": "[^a]",
    "*a": "[^/]*a",
    "**b": ".*b",
}
GLOB_SUFFIX_TO_REGEX = {"": "", "*": "[^/]*", "**": ".*"}

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/1": ("", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/1?a#b": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/15": ("example.org", "/en/15", "example.org/en/1", "block"),
    "http://example.org/EN/15": ("example.org", "/EN/15", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.test/b.com/de/": ("a.test", "/b.com/de/", None, "allow"),
    "a#b://É.COM/de/\n://x": ("É.com", "/de/\n://x", "com/de/", "block"),
    "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
    "http://a.test/casino/": ("a.test", "/casino/", None, "allow"),
    "http://roads.test/": ("roads.test", "/", None, "allow"),
    "http://me@ADS.test.:8080": ("me@ads.test.:8080", "", None, "block"),
    "http://a.test//x/Setup.%45XE#top": ("a.test", "//x/Setup.%45XE", None, "block"),
    "http://a.test/100%": ("a.test", "/100%", None, "allow"),
    f"http://a.test/{'a' * 50_000}.exe": (
        "a.test",
        f"/{'a' * 50_000}.exe",
        None,
        "block",
    ),
}

_PARTS = st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6)
_GLOBS = st.tuples(_PARTS, st.sampled_from(list(GLOB_SUFFIX_TO_REGEX)))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(_GLOBS, max_size=60), st.lists(st.text("ab/?", max_size=8)))
def test_automaton_matches_equivalent_regexes(globs, texts):
    automaton = GlobAutomaton(["".join(parts) + suffix for parts, suffix in globs])
    regexes = [
        "".join(map(GLOB_TO_REGEX.get, parts)) + GLOB_SUFFIX_TO_REGEX[suffix]
        for parts, suffix in globs
    ]
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]


def test_automaton_handles_patterns_spanning_many_machine_words():
    literals = [f"site{i}[*?].test/{'x' * (i % 150)}" for i in range(2000)]
    automaton = GlobAutomaton([f"*{escape(literal)}" for literal in literals])
    texts = pa.array([f"www.{literal}" for literal in literals[::7]] + ["site1.test/x"])
    assert automaton.first_match(texts).tolist() == [*range(0, 2000, 7), -1]


def test_url_rules_return_expected_verdicts(spark):
    pages_df = create_small_dataframe(
        spark, [(url,) for url in CASES] * 2, "url string"
    )
    result_df = apply_url_rules(
        corpus.with_conflicting_columns(pages_df, "host", "verdict"), SITE_RULES
    )
    assert (
        result_df.select("host", "path", "rule", "verdict").collect()
        == list(CASES.values()) * 2
    )
    assert corpus.conflicting_columns_preserved(result_df)
    assert {row.verdict for row in apply_url_rules(pages_df, (), ()).collect()} == {
        "allow"
    }
    assert apply_url_rules(pages_df.limit(0)).collect() == []


def test_multi_pass_filtering_matches_brute_force(spark, written_plans):
    rng = random.Random(0)

    def generate_site() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, 3)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(0, 3)))

    rules = [
        SiteRule(rng.choice(["allow", "block"]), *generate_site()) for _ in range(150)
    ]
    suffixes = [
        f"{host}{path}?" for host, path in (generate_site() for _ in range(200))
    ]
    globs = [f"*{escape(suffix)}" for suffix in suffixes]
    sites = [generate_site() for _ in range(500)]
    expected = []
    for host, path in sites:
        matching_rules = [
            rule
            for rule in rules
            if host.endswith(rule.host) and path.startswith(rule.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        glob = next(compress(globs, map(f"{host}{path}?".endswith, suffixes)), None)
        verdict = longest_rule.verdict if longest_rule else "block" if glob else "allow"
        expected.append((host, path, longest_rule and longest_rule.name, glob, verdict))
    pages_df = create_small_dataframe(
        spark, [(f"http://{host}{path}",) for host, path in sites], "url string"
    )
    result_df = apply_url_rules(
        corpus.with_conflicting_columns(pages_df), rules, globs, pass_bytes=700
    )
    assert tuples(
        result_df.select("host", "path", "rule", "glob", "verdict")
    ) == Counter(expected)
    assert len(written_plans) >= 2


def test_site_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        SiteRule("deny", "example.org")


def test_job_applies_longest_matching_rule(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = corpus.collect_sorted(
        read_table(spark, data_dir, "pages").drop("html"), "page_id"
    )
    for row, page in zip(
        corpus.collect_sorted(filter_urls(spark, data_dir), "page_id"),
        pages,
        strict=True,
    ):
        host, slash, rest = re.split("[?#]", page.url.partition("://")[2])[0].partition(
            "/"
        )
        host, path = corpus.lowercase_ascii(host), slash + rest
        host_rules = [
            rule for rule in SITE_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        verdict = (
            longest_rule.verdict if longest_rule else "block" if row.glob else "allow"
        )
        assert row[:5] == (
            page.page_id,
            host,
            path,
            longest_rule and longest_rule.name,
            verdict,
        )
