"""Parse robots.txt files and apply their rules to URLs, following RFC 9309."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind
from newsloom.functions.text import lower_case
from newsloom.functions.urls import url_host
from newsloom.operators.joins import lookup_join
from newsloom.operators.pages import FETCH_ORDER
from newsloom.operators.ranking import get_latest_per_key

_DIRECTIVE_PATTERN = r"(?i)\A[ \t]*(user-agent|allow|disallow)[ \t]*:([^#]*)"
# End-of-path sentinel. "#" starts fragments and comments, so no path or pattern contains it.
_END_MARKER = "#"


def parse_host_rules(robots_files: DataFrame, crawler_name: str) -> DataFrame:
    """Return `(host, rules)` for every host that has responded, with rules sorted by precedence.

    Uses each host's latest response with status 200 or 4xx; only a 200 response yields rules.
    User-agent groups that name the crawler apply, falling back to the `*` groups if there are none.
    """
    status = F.col("status")
    responses = robots_files.filter((status == 200) | status.between(400, 499))
    latest = get_latest_per_key(responses, ["host"], FETCH_ORDER)
    lines = F.split(
        F.when(status == 200, F.regexp_replace("body", r"\A\uFEFF", "")), "[\r\n]"
    )
    exploded_lines = F.posexplode_outer(
        F.filter(lines, lambda line: line.rlike(_DIRECTIVE_PATTERN))
    )
    directives = latest.select("host", exploded_lines.alias("line_no", "line")).select(
        "host",
        "line_no",
        lower_case(F.regexp_extract("line", _DIRECTIVE_PATTERN, 1)).alias("field"),
        F.btrim(F.regexp_extract("line", _DIRECTIVE_PATTERN, 2), F.lit(" \t")).alias(
            "value"
        ),
    )

    host_window = Window.partitionBy("host")
    group_window = Window.partitionBy("host", "group_no")
    line_window = host_window.orderBy("line_no")
    is_agent = F.col("field") == "user-agent"
    value = F.col("value")
    agent_priority = F.when(lower_case(value) == crawler_name.lower(), 2).when(
        value == "*", 1
    )
    grouped = (
        directives.withColumn(
            "opens", is_agent & ~F.lag(is_agent, default=False).over(line_window)
        )
        .withColumn("group_no", F.count_if("opens").over(line_window))
        .withColumn("fit", F.max(F.when(is_agent, agent_priority)).over(group_window))
        .withColumn("applies", F.col("fit") == F.max("fit").over(host_window))
    )
    rule = F.struct(
        (-F.length(value)).alias("shortness"),
        (F.col("field") == "disallow").alias("forbids"),
        value.alias("pattern"),
        F.split(F.regexp_replace(value, r"\$\z", _END_MARKER), r"\*").alias("pieces"),
    )
    rules = F.collect_set(F.when(F.col("applies") & ~is_agent & (value != ""), rule))
    return grouped.groupBy("host").agg(F.sort_array(rules).alias("rules"))


def apply_robots_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each `url`'s `host`, an `allowed` flag, and the deciding rule's `pattern`, if any.

    `allowed` and `pattern` are null for a host that has not responded. The join tolerates skew,
    so a host with most of the URLs does not become a hot key.
    """
    path_and_query = F.regexp_extract("url", r"\A[^/]*//[^/?#]*/?([^#]*)", 1)
    matched_rule = bind(
        F.concat(F.lit("/"), path_and_query, F.lit(_END_MARKER)),
        lambda path: F.get(
            F.filter("rules", lambda rule: _matches(path, rule["pieces"])), 0
        ),
    )
    urls_with_rules = lookup_join(
        urls.withColumn("host", url_host("url")), rules, "host", "left"
    )
    allowed = F.when(F.isnotnull("rules"), ~F.col("rule.forbids").eqNullSafe(True))
    return urls_with_rules.withColumn("rule", matched_rule).select(
        *urls.columns, "host", allowed.alias("allowed"), "rule.pattern"
    )


def _matches(path: Column, segments: Column) -> Column:
    """Check that the path starts with the first pattern segment and contains the rest in order.

    Each segment matches at its earliest occurrence, so no pattern can cause backtracking.
    """

    def advance_past(start: Column, segment: Column) -> Column:
        match_pos = F.nullifzero(F.position(segment, path, start))
        return F.when(segment == "", start).otherwise(match_pos + F.length(segment))

    return (
        path.startswith(segments[0])
        & F.aggregate(segments, F.lit(1), advance_past).isNotNull()
    )
