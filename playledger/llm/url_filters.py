"""Filter URLs against allowlists and blocklists of any size using only native Spark expressions.

Each rule is compiled to a regex and the tokens (alphanumeric runs) that a URL must contain to match
it. The rule is indexed by whichever of its tokens is rarest among the input URLs. A join on token
then finds the few candidate rules for each URL, and only those regexes are evaluated. A rule with
no complete token is indexed by the empty token, which is added to every URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import literal_table
from playledger.llm.texts import ascii_lower, empty_if_null
from playledger.scratch import materialize

# Host and path patterns that rarely yield useful training text.
BLOCKED_HOST_PATTERNS = (
    "ads adserver adult bets betting casino pills poker porn spam viagra xxx".split()
)
BLOCKED_PATH_PATTERNS = """
    /cart /checkout /login /signup /wp-admin /search?*q= replytocom= sessionid= .apk .exe .torrent
""".split()

_URL_PARTS = r"(?s)://([^/?#]*)(([^?#]*).*)"
_TOKEN = "[a-z0-9]+"
# Skip rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = f"(?<![a-z0-9*]){_TOKEN}+(?![*])"
_TOKEN_BOUNDARY = "(?!(?<=[a-z0-9])[a-z0-9])"


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, lowercasing A-Z; empty if none."""
    return ascii_lower(F.regexp_extract(empty_if_null(url), _URL_PARTS, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return F.regexp_extract(empty_if_null(url), _URL_PARTS, 3)


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of `verdict`, `host` and `path`.

    A rule matches its host and all subdomains when the rule's path is a prefix of the URL's path.
    The rule's path must be empty, null or start with `/`. Rules without a host are dropped.
    """
    host = ascii_lower("host")
    path = empty_if_null("path")
    regex = F.format_string(
        r"\A(?:[^/?#]*\.)?%s(?![^/?#])%s", _escape_regex(host), _escape_regex(path)
    )
    token_source = F.format_string("%s %s*", host, path)
    return _normalize_rules(
        rules.filter(host != ""), "site", F.concat(host, path), regex, token_source
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile wildcard rules from rows of `verdict`, `part` and `pattern`.

    A pattern is literal text in which `*` matches any sequence of characters. `part` selects where
    to search: `host`, `path` (including the query and fragment), or both for any other value.
    Matching is ASCII case-insensitive, and a match cannot start or end inside a token. Rules
    without a pattern are dropped.
    """
    skip_host = F.when(F.col("part") == "path", "[^/?#]*+").otherwise("")
    wildcard = F.when(F.col("part") == "host", "(?>[^/?#]*?").otherwise("(?>.*?")
    # Atomic groups commit to the first match of each literal segment, so wildcards never backtrack.
    pattern_regex = F.replace(
        _escape_regex("pattern"), F.lit(r"\*"), F.concat(F.lit(")"), wildcard)
    )
    regex = F.format_string(
        rf"(?is)\A%s%s{_TOKEN_BOUNDARY}%s{_TOKEN_BOUNDARY})",
        skip_host,
        wildcard,
        pattern_regex,
    )
    pattern = F.col("pattern")
    return _normalize_rules(
        rules.filter(pattern != ""), "pattern", pattern, regex, pattern
    )


def default_blocklist_rules(spark: SparkSession) -> DataFrame:
    """Return compiled rules that block `BLOCKED_HOST_PATTERNS` and `BLOCKED_PATH_PATTERNS`."""
    blocklists = {"host": BLOCKED_HOST_PATTERNS, "path": BLOCKED_PATH_PATTERNS}
    rows = [
        ("block", part, pattern)
        for part, patterns in blocklists.items()
        for pattern in patterns
    ]
    return compile_pattern_rules(
        literal_table(spark, rows, "verdict string, part string, pattern string")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `rule_kind` and `verdict` to each page based on its `url`.

    `rules` is a union of compiled rules. Site rules take precedence over patterns, then the longest
    rule wins, then `block`. If no rule matches, `rule` and `rule_kind` are null and the verdict is
    `default`, or `block` if the URL is null or has no host. Duplicate rows are preserved, and
    existing columns with any of the five output names are overwritten.
    """
    addresses = materialize(
        pages.select(_strip_scheme("url").alias("address")).distinct()
    )
    tokens = F.array_append(_extract_tokens("address", _TOKEN), "")
    url_tokens = addresses.select("address", F.explode(tokens).alias("token"))
    precedence = F.struct(
        F.col("rule_kind") == "site", F.length("rule"), "verdict", "rule"
    )
    best_matches = materialize(
        url_tokens.join(index_rules(rules, url_tokens), "token")
        .filter(F.regexp_like("address", "expression"))
        .groupBy("address")
        .agg(
            F.max_by(F.struct("rule", "rule_kind", "verdict"), precedence).alias("won")
        )
    )

    keyed_pages = pages.select(
        F.struct("*").alias("row"), _strip_scheme("url").alias("address")
    )
    host = extract_host("row.url")
    fallback_verdict = F.when(host == "", "block").otherwise(default)
    annotated_row = (
        F.col("row")
        .withField("host", host)
        .withField("path", extract_path("row.url"))
        .withField("rule", F.col("won.rule"))
        .withField("rule_kind", F.col("won.rule_kind"))
        .withField("verdict", F.coalesce("won.verdict", fallback_verdict))
    )
    return (
        keyed_pages.join(best_matches, "address", "left")
        .select(annotated_row.alias("row"))
        .select("row.*")
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Key each distinct rule by whichever `token` of that rule is least frequent in `url_tokens`."""
    rule_columns = [name for name in rules.columns if name != "tokens"]
    rule_tokens = rules.select(
        *rule_columns, F.explode_outer("tokens").alias("token")
    ).fillna("", "token")
    with_counts = rule_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
    sort_key = F.struct(F.zeroifnull("count"), "token")
    return materialize(
        with_counts.groupBy(rule_columns).agg(
            F.min_by("token", sort_key).alias("token")
        )
    )


def _normalize_rules(
    rules: DataFrame, kind: str, name: Column, regex: Column, token_source: Column
) -> DataFrame:
    """Project rules to the common schema, dropping verdicts other than `allow` and `block`."""
    return rules.filter(F.col("verdict").isin("allow", "block")).select(
        name.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        "verdict",
        regex.alias("expression"),
        _extract_tokens(token_source, _WHOLE_TOKEN).alias("tokens"),
    )


def _strip_scheme(url: Column | str) -> Column:
    """Return the host and everything after it, which is what rules are matched against."""
    return F.concat(
        extract_host(url), F.regexp_extract(empty_if_null(url), _URL_PARTS, 2)
    )


def _extract_tokens(text: Column | str, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit(pattern), 0))


def _escape_regex(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
