"""URL filtering using site rules and a blocklist of any size.

A Bloom filter built from the blocklist rules out most pages map-side. Only candidate matches are
shuffled into a hash join with the blocklist, which removes false positives, so the results are exact.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.expressions import literal
from tradeloom.functions.text import ascii_lower
from tradeloom.llm import bloom
from tradeloom.operators.frames import project_once, project
from tradeloom.operators.joins import join_dimension
from tradeloom.sources.workspace import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Removed during canonicalization: credentials, `www.` or `m.`, a trailing dot and default ports (host);
# repeated slashes, trailing slashes and index files (path); and tracking parameters (query).
_HOST_STRIP_PATTERN = (
    r"\A(?:[^@]*@)?(?:(?:www|m)\.(?=[^.]+\.[^.:]))?|\.?(?::80|:443)?\z"
)
_PATH_STRIP_PATTERN = r"/(?=/)|/(?:index\.(?:html?|php))?\z"
_TRACKING_PARAM_PATTERN = r"\A(?:utm_\w+|fbclid|gclid|msclkid|ref)(?:=|\z)"


class SiteRule(NamedTuple):
    """An allow or block rule for paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> str:
        return f"endswith('.' || host, {literal(f'.{self.host}')}) AND startswith(path, {literal(self.path)})"


def parse_urls(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return `passthrough_columns` followed by the `host`, `path` and `canonical_url` parsed from `url`.

    The host follows the first `://` and is ASCII-lowercased. The canonical URL also drops the scheme
    and fragment and sorts the query parameters. If `url` is null or lacks `://`, host and path are empty
    and the canonical URL is null.
    """
    host, path, query = (
        f"coalesce(regexp_extract(url, {literal(_URL_PARTS_PATTERN)}, {group}), '')"
        for group in (1, 2, 3)
    )
    url_parts = project_once(
        df, *passthrough_columns, host=ascii_lower(host), path=path, query=query
    )
    query_params = f"sort_array(filter(split(query, '&'), part -> part != '' AND part NOT RLIKE {literal(_TRACKING_PARAM_PATTERN)}))"
    host_and_path = f"regexp_replace(host, {literal(_HOST_STRIP_PATTERN)}, '') || regexp_replace(path, {literal(_PATH_STRIP_PATTERN)}, '')"
    canonical_url = (
        f"concat_ws('?', {host_and_path}, nullif(array_join({query_params}, '&'), ''))"
    )
    return project_once(
        url_parts,
        *passthrough_columns,
        "host",
        "path",
        canonical_url=f"if(host = '', NULL, {canonical_url})",
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` for each row of `pages`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is
    blocked when a `url` in `blocklist` has the same canonical form. Null and malformed page URLs are allowed,
    and such blocklist entries match nothing. Duplicate pages each get a verdict, the blocklist is
    deduplicated, extra columns are ignored, and either table may be empty.
    """
    blocked_urls = materialize_as_parquet(
        parse_urls(blocklist.select("url")).select("canonical_url").dropna().distinct()
    )
    bloom_filter = bloom.build_filter(
        blocked_urls, "canonical_url", max_bytes=max_filter_bytes
    )
    parsed = parse_urls(pages.select("page_id", "url"), "page_id")
    is_candidate = bloom_filter.might_contain(F.col("canonical_url"))

    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    joined_candidates = join_dimension(
        materialize_as_parquet(parsed.where(is_candidate)),
        blocklist_lookup,
        "canonical_url",
        spread_by="page_id",
        how="left",
    )
    flagged = (
        parsed.where(~is_candidate)
        .unionByName(joined_candidates, allowMissingColumns=True)
        .fillna(False, ["listed"])
    )

    blocklist_decision = (
        f"struct(string(NULL) AS rule, if(listed, '{BLOCK}', '{ALLOW}') AS verdict)"
    )
    rule_decisions = [
        f"if({rule.fits()}, struct({literal(str(rule))} AS rule, {literal(rule.verdict)} AS verdict), NULL)"
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    classified = project(
        flagged,
        "*",
        decision=f"coalesce({', '.join([*rule_decisions, blocklist_decision])})",
    )
    return classified.select(
        "page_id", "host", "path", "decision.*", "canonical_url", "listed"
    )
