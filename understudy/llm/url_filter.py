"""Allow or block pages using URL rules, and propagate the verdicts over the host link graph.

Trust propagates from allowed hosts along outgoing links (Gyöngyi et al., 2004). Distrust
propagates in reverse, from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006),
so an attacker cannot penalize a host by linking to it.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from understudy.concurrency import run_concurrently
from understudy.functions.expressions import Sql, literal
from understudy.llm.frames import stored
from understudy.llm.link_graph import personalised_pagerank
from understudy.operators.frames import lookup_join, summarize
from understudy.sources.workspace import Scratch

RULE_COLUMNS = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*+=\s*+[\"']?(?:https?:)?//([^/?#\"'\s<>]+)"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, and thresholds for blocking a host.

    A host's initial trust is the fraction of its pages allowed by rules, and its initial distrust
    is the fraction blocked. A fully allowed or blocked host with no links therefore scores 1.

    Attributes:
        damping: Fraction of a host's score propagated to its neighbors.
        tolerance: Maximum amount by which a score may be underestimated, regardless of graph size.
            Keep it well below ``least_distrust``.
        least_distrust: Minimum distrust score required to block a host.
        least_odds: Minimum ratio of distrust to trust, also required to block a host.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    least_distrust: float = 0.1
    least_odds: float = 3.0

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("damping must be from 0 to below 1, and tolerance above 0")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    The host is parsed after the first ``://`` and ASCII-lowercased. A rule matches its host and all
    subdomains when its path is a prefix of the URL path. The longest matching rule determines the
    verdict, with ties going to the longer host and then to ``block``. If no rule matches, the
    verdict comes from the host's scores.

    A URL that is null or lacks ``://`` gets an empty host and path and zero scores, and is allowed.
    Null HTML has no links, and long pages are not truncated. Links are deduplicated per source and
    target host, and ``nofollow`` links are ignored. Each input row produces one output row. Extra
    columns are ignored, and empty input produces an empty result.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``. Scanned once.
        rules: DataFrame of any size with schema ``RULE_COLUMNS``. ``verdict`` is ``allow`` or
            ``block``.
        propagation: Settings for propagating rule verdicts to other hosts.
        scratch: Storage for the tables backing the result; see ``frames.stored``.

    Returns:
        A DataFrame with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
        ``distrust``.
    """
    with Scratch(pages.sparkSession) as staging:
        parsed_pages = staging.stage(_parse_pages(pages))
        urls = parsed_pages.drop("linked_hosts")
        urls_with_rules = staging.stage(
            lookup_join(urls, _match_rules(urls, rules), ["host", "path"], "left")
        )
        scores = _compute_host_scores(
            urls_with_rules,
            staging.stage(_build_host_links(parsed_pages)),
            propagation,
            staging,
        )
        is_distrusted = f"distrust >= greatest({propagation.least_distrust}, {propagation.least_odds} * trust)"
        classified = lookup_join(urls_with_rules, scores, ["host"], "left").selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            f"coalesce(verdict, if({is_distrusted}, 'block', 'allow')) AS verdict",
            "coalesce(trust, 0) AS trust",
            "coalesce(distrust, 0) AS distrust",
        )
        return stored(classified, "url-verdicts", scratch)


def _ascii_lower(host: Sql) -> Sql:
    return f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _count_host_labels(host: Sql) -> Sql:
    return f"length({host}) - length(replace({host}, '.')) + 1"


def _parse_pages(pages: DataFrame) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), {literal(_HOST_AND_PATH)}, {group})"
        for group in (1, 2)
    )
    links = f"regexp_extract_all(html, {literal(_LINKED_HOST)}, 1)"
    return pages.selectExpr(
        "page_id",
        f"{_ascii_lower(host)} AS host",
        f"{path} AS path",
        f"array_distinct(transform({links}, _host -> {_ascii_lower('_host')})) AS linked_hosts",
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best matching rule per distinct URL using equi-joins on domain and path prefix."""
    rules = rules.filter("host != '' AND verdict IN ('allow', 'block')").selectExpr(
        f"{_ascii_lower('host')} AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    prefix_lengths = rules.selectExpr(
        "domain", "length(prefix) AS prefix_length"
    ).distinct()
    max_labels = (
        rules.selectExpr(f"max({_count_host_labels('domain')})").first()[0] or 1
    )
    n_labels = f"least({_count_host_labels('host')}, {max_labels})"
    domains = urls.selectExpr(
        "host", "path", f"explode(sequence(1, {n_labels})) AS n"
    ).selectExpr("host", "path", "substring_index(host, '.', -n) AS domain")
    prefixes = lookup_join(domains, prefix_lengths, ["domain"], "inner").selectExpr(
        "host", "path", "domain", "left(path, prefix_length) AS prefix"
    )
    matches = lookup_join(prefixes, rules.distinct(), ["domain", "prefix"], "inner")
    precedence = "length(domain || prefix), length(domain), verdict"
    best_matches = summarize(
        matches,
        ["host", "path"],
        best=f"max(struct({precedence}, domain || prefix AS rule))",
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _build_host_links(parsed_pages: DataFrame) -> DataFrame:
    links = parsed_pages.selectExpr("host AS source", "explode(linked_hosts) AS target")
    return links.filter("source != '' AND source != target").distinct()


def _compute_host_scores(
    urls_with_rules: DataFrame,
    links: DataFrame,
    propagation: PropagationConfig,
    scratch: Scratch,
) -> DataFrame:
    def propagate(verdict: str, edges: DataFrame) -> DataFrame:
        fractions = summarize(
            urls_with_rules,
            ["host"],
            mass=f"count_if(verdict = '{verdict}') / count(*)",
        )
        seeds = fractions.filter("mass > 0").toDF("node", "mass")
        return personalised_pagerank(
            edges, seeds, propagation.damping, propagation.tolerance, scratch
        )

    trust, distrust = run_concurrently(
        urls_with_rules.sparkSession,
        lambda: propagate("allow", links),
        lambda: propagate("block", links.toDF("target", "source")),
    )
    scores = trust.selectExpr("node AS host", "score AS trust", "0D AS distrust").union(
        distrust.selectExpr("node", "0D", "score")
    )
    return summarize(scores, ["host"], trust="sum(trust)", distrust="sum(distrust)")
