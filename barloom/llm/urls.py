"""URL allow and block rules, applied as a sort-merge range join that scales to any rule count.

In sorted order, the strings with a given prefix form an interval, and such intervals nest. A
reversed host is a prefix of all its reversed subdomains. One sweep over reversed hosts therefore
finds the rule hosts matching each URL, and a second finds the matching rule paths for each host.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.frames import (
    ROW,
    nest_input_columns,
    broadcast_if_small,
    unnest_input_columns,
)
from barloom.llm.ranges import PLACE, RANGE, sort_into_ranges

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USERINFO_PORT_AND_TRAILING_DOT = r"(?s)^.*@|\.?(?::\d*)?\z"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (or null) and the ``verdict`` for each ``url``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule wins; ties go to the longer
    host, then to the block rule. Unmatched URLs get the ``default`` verdict. Hosts are compared in
    ASCII lowercase, and ``bare_hosts`` strips the URL's userinfo, port and trailing dot.

    A URL that is null or lacks '://' has an empty host and path. A null rule path is treated as
    empty, and rules without a host or a valid verdict are ignored. Duplicate pages are preserved,
    and either input may be empty. Other columns pass through every shuffle, so drop wide ones
    first. The output columns overwrite any with the same name.
    """
    url = F.ifnull(F.col("url"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    host = (
        F.regexp_replace(host, _USERINFO_PORT_AND_TRAILING_DOT, "")
        if bare_hosts
        else host
    )
    parsed = nest_input_columns(
        pages, host=host, path=F.regexp_extract(url, _HOST_AND_PATH, 2)
    )
    points = parsed.select(
        _reverse_host(F.col("host")).alias("key"),
        F.xxhash64(F.col(ROW).cast("string")).alias("id"),
        F.struct("*").alias("page"),
    )
    ranked = _rank_rules(rules)

    by_host = _sweep_intervals(
        points, ranked.select(F.col("host_key").alias("prefix")).distinct()
    )
    probes = by_host.select(
        "page", F.col(PLACE).alias("id"), F.explode("stack.prefix").alias("at")
    )
    probes = probes.select(
        F.concat_ws("/", "at", "page.path").alias("key"), "id", "page"
    )
    by_path = _sweep_intervals(probes, ranked.select("prefix", "rule"))
    best_matches = by_path.groupBy("id").agg(
        F.first("page").alias("page"), F.max(F.array_max("stack.rule")).alias("rule")
    )

    unmatched = by_host.filter(F.size("stack") == 0).select("page")
    return unnest_input_columns(
        best_matches.unionByName(unmatched, allowMissingColumns=True).select(
            "page.*", "rule"
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.text"),
        verdict=F.ifnull(F.col("rule.verdict"), F.lit(default)),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages allowed by ``apply_url_rules`` with ``bare_hosts=True``.

    Only the distinct URLs go through the range join.
    """
    keyed = nest_input_columns(pages, url=F.ifnull(F.col("url"), F.lit("")))
    verdicts = apply_url_rules(
        keyed.select("url").distinct(), rules, default, bare_hosts=True
    )
    blocked = broadcast_if_small(
        verdicts.filter(F.col("verdict") != ALLOW).select("url")
    )
    return unnest_input_columns(keyed.join(blocked, "url", "anti"))


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Keep the highest-precedence rule per host and path. Greater ``rule`` structs rank higher."""
    host = _ascii_lower(F.col("host"))
    path = F.ifnull(F.col("path"), F.lit(""))
    text = F.concat(host, path)
    rule = F.struct(
        F.length(text), F.length(host), F.col("verdict"), text.alias("text")
    )
    return (
        rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _reverse_host(host).alias("host_key"),
            path.alias("path"),
            rule.alias("rule"),
        )
        .groupBy("host_key", F.concat_ws("/", "host_key", "path").alias("prefix"))
        .agg(F.max("rule").alias("rule"))
    )


def _sweep_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add to each point the ``stack`` of intervals whose ``prefix`` its ``key`` starts with.

    Points and interval starts are sorted together. A start sets the stack to the intervals open at
    that key, and a point pops those that have since ended. Events are range-partitioned, which may
    split a hot key by ``id``; each range inherits the last stack from the preceding ranges.
    """
    starts = _build_interval_stacks(intervals).withColumn("is_point", F.lit(False))
    events = points.withColumn("is_point", F.lit(True)).unionByName(starts, True)
    events = sort_into_ranges(events, "key", "is_point", "id")

    last_stack = F.max_by("stack", F.when(~F.col("is_point"), F.col(PLACE)))
    preceding_ranges = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    inherited = (
        events.groupBy(RANGE)
        .agg(last_stack.alias("stack"))
        .select(
            RANGE,
            F.last("stack", ignorenulls=True).over(preceding_ranges).alias("inherited"),
        )
    )

    ffill_window = (
        Window.partitionBy(RANGE)
        .orderBy(PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    active = F.coalesce("stack", "inherited", F.array())
    return (
        events.withColumn("stack", F.last("stack", ignorenulls=True).over(ffill_window))
        .filter("is_point")
        .join(F.broadcast(inherited), RANGE)
        .withColumn(
            "stack",
            F.filter(active, lambda entry: F.col("key").startswith(entry.prefix)),
        )
    )


def _build_interval_stacks(intervals: DataFrame) -> DataFrame:
    """Return each interval's ``key`` and a ``stack`` of itself and all enclosing intervals."""
    prefix_lookup = broadcast_if_small(
        intervals.select("prefix", F.struct("*").alias("entry"))
    )
    key = F.col("key")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length(key)), lambda size: F.left(key, size)
    )
    return (
        intervals.select(F.col("prefix").alias("key"))
        .withColumn("prefix", F.explode(prefixes))
        .join(prefix_lookup, "prefix")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("entry")).alias("stack"))
    )


def _reverse_host(host: Column) -> Column:
    """Reverse a host for prefix matching: 'example.org' becomes 'gro.elpmaxe.'.

    The trailing dot prevents it from matching 'badexample.org'.
    """
    return F.concat(F.reverse(host), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
