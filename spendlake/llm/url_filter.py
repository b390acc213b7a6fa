"""URL allowlist and blocklist filtering, including aliases of blocked URLs.

Redirects and canonical links form edges between URLs for the same page. Each connected component
is a group of aliases, and blocks propagate within it. Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.components import connected_components
from spendlake.operators.keyed import lookup_join, with_columns_evaluated_once
from spendlake.sources.scratch import materialize
from spendlake.sources.tables import conform_to_schema, create_small_table

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = {"verdict": "string", "host": "string", "path": "string"}

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3
_COMMENT_OR_SCRIPT = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rule table for :func:`apply_url_rules` from ``(verdict, host, path)`` rows."""
    return create_small_table(spark, rules, RULE_COLUMNS)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_via`` per page.

    A rule matches by path prefix on its host and all subdomains. The longest match takes
    precedence, and ties resolve to allow. A matched page gets its rule's verdict. An unmatched page
    is blocked if an alias, reported in ``blocked_via``, has a block rule and no alias has an allow
    rule; otherwise it is allowed. Aliases come from :func:`extract_aliases` and from ``redirects``
    (``url``, ``target``), and need not appear in ``pages``. URL comparison ignores the scheme and
    fragment.

    A URL that is null or has no ``://`` has an empty host and path, and no aliases. Each row of
    ``pages`` produces one output row, so duplicates are preserved and empty input gives empty
    output. Rules containing nulls and any extra columns are ignored.
    """
    pages = conform_to_schema(
        pages, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    edges = extract_aliases(pages)
    if redirects is not None:
        edges = edges.union(
            redirects.select("url", _resolve_url(F.col("url"), F.col("target")))
        )
    parsed_edges = edges.select(
        _parse_url(F.col("url")).alias("a"), _parse_url(F.col("target")).alias("b")
    )
    parsed_edges = with_columns_evaluated_once(
        parsed_edges, has_hosts=(F.col("a.host") != "") & (F.col("b.host") != "")
    )
    components = connected_components(parsed_edges.filter("has_hosts").select("a", "b"))

    page_nodes = pages.select("page_id", _parse_url(F.col("url")).alias("node"))
    nodes = page_nodes.select("node").union(components.select("node"))
    rule_matches = materialize(
        _match_best_rules(nodes, conform_to_schema(rules, RULE_COLUMNS).dropna()),
        "url-rules",
    )
    blocked_components = (
        components.join(rule_matches, "node")
        .groupBy("component")
        .agg(
            F.every(F.col("verdict") == BLOCK).alias("is_blocked"),
            F.min("node").alias("cause"),
        )
        .filter("is_blocked")
    )
    blocked_nodes = lookup_join(components, blocked_components, ["component"]).select(
        "node", "cause"
    )

    is_inherited = F.col("rule").isNull() & F.col("cause").isNotNull()
    return lookup_join(
        page_nodes, rule_matches.join(blocked_nodes, "node", "full"), ["node"], "left"
    ).select(
        "page_id",
        "node.host",
        "node.path",
        "rule",
        F.coalesce("verdict", F.when(is_inherited, BLOCK), F.lit(ALLOW)).alias(
            "verdict"
        ),
        F.when(is_inherited, F.concat("cause.host", "cause.path", "cause.query")).alias(
            "blocked_via"
        ),
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and the absolute ``target`` of each canonical link and meta refresh tag.

    Tags are read from ``html``, ignoring those inside comments and scripts.
    """
    markup = F.regexp_replace("html", _COMMENT_OR_SCRIPT, "")
    tags = F.regexp_extract_all(markup, F.lit(r"(?i)<(?:link|meta)\s[^<>]*>"), 0)
    refresh_target = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    reference = F.when(
        _extract_attribute("rel").rlike(r"(?i)\bcanonical\b"),
        _extract_attribute("href"),
    ).when(F.lower(_extract_attribute("http-equiv")) == "refresh", refresh_target)
    unescaped = F.replace(F.trim(reference), F.lit("&amp;"), F.lit("&"))
    references = with_columns_evaluated_once(
        pages.select("url", F.explode(tags).alias("tag")), reference=unescaped
    )
    resolved = _resolve_url(F.col("url"), F.col("reference"))
    return with_columns_evaluated_once(
        references.filter("reference != ''"), target=resolved
    ).select("url", "target")


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract(
        "tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
    )
    return F.btrim(value, F.lit("\"'"))


def _part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group_index), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _parse_url(url: Column) -> Column:
    return F.struct(
        _ascii_lower(_part(url, _HOST)).alias("host"),
        _part(url, _PATH).alias("path"),
        _part(url, _QUERY).alias("query"),
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""
    scheme = F.substring_index(base, "://", 1)
    base_path = _part(base, _PATH)
    path = F.regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = F.coalesce(F.regexp_substr(base_path, F.lit("(?s)^.*/")), F.lit("/"))
    full_path = (
        F.when(path == "", base_path)
        .when(path.startswith("/"), _remove_dot_segments(path))
        .otherwise(_remove_dot_segments(F.concat(base_dir, path)))
    )
    query_and_fragment = F.substr(reference, F.length(path) + 1)
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("#"),
            F.concat(F.substring_index(base, "#", 1), reference),
        )
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .otherwise(
            F.concat(
                scheme, F.lit("://"), _part(base, _HOST), full_path, query_and_fragment
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _match_best_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each matched ``node``.

    Host suffixes are used as the join key, so this scales to millions of rules.
    """
    rules = rules.withColumn("host", _ascii_lower(F.col("host")))
    max_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    suffixes = (
        F.substring_index("node.host", ".", -count)
        for count in range(1, max_labels + 1)
    )
    matches = (
        nodes.withColumn("host", F.explode(F.array_distinct(F.array(*suffixes))))
        .join(rules, "host")
        .filter(F.col("node.path").startswith(F.col("path")))
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("node").agg(F.max(priority).alias("best"))
    return best_matches.select("node", "best.rule", "best.verdict")
