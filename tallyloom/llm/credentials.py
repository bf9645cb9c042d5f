"""Detect secrets, along with weak credential matches that only count in context.

A short password, username or server address is harmless on its own. Such a match is reported only if a
complementary match is nearby in the same scope: a secret near an identifier or endpoint, or vice versa.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import let
from tallyloom.llm.rows import doc_id, row_key, text
from tallyloom.llm.spans import (
    SPAN_FIELDS,
    RegexMatcher,
    drop_overlapping,
    find_all,
    interval_join,
    sort_spans,
)
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

MAX_LINK_DISTANCE = 256

SECRET_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
ASSIGNMENT_HINT = "[:=]"
URL_USER_PATTERN = r"://[^\s:/@]*+:"
HOST_PATTERN = r"[a-z0-9](?:[a-z0-9.-]{0,251}[a-z0-9])?(?::[0-9]{1,5})?"


def _assigns_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, SECRET_ASSIGNMENT_PATTERN, 2)) >= 12


def _has_mixed_case_and_digit(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


STRONG_MATCHERS = (
    RegexMatcher(
        "assign", SECRET_ASSIGNMENT_PATTERN, _assigns_long_value, hint=ASSIGNMENT_HINT
    ),
    RegexMatcher("access", "AKIA[A-Z0-9]{14,}"),
    RegexMatcher("hex", "[0-9a-f]{16,}"),
)
WEAK_MATCHERS = (
    RegexMatcher(
        "identifier",
        rf"(?i)(?<![a-z])(?:user_?(?:name|id)?|uid|login|(?:client|account|app|key)_?s?id){ASSIGNMENT_OPERATOR_PATTERN}[\w.@+-]{{2,}}+"
        r"|(?<=://)[^\s:/@]++(?=:[^\s/@]++@)",
        hint=ASSIGNMENT_HINT,
    ),
    RegexMatcher(
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api)?key){ASSIGNMENT_OPERATOR_PATTERN}[^\s"',;]{{4,}}+""",
        hint=ASSIGNMENT_HINT,
    ),
    RegexMatcher(
        "secret", rf"{URL_USER_PATTERN}[^\s/@]++(?=@)", hint="@", lead=URL_USER_PATTERN
    ),
    RegexMatcher(
        "opaque",
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{24,}+={0,2}",
        _has_mixed_case_and_digit,
        hint="[0-9]",
    ),
    RegexMatcher(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){ASSIGNMENT_OPERATOR_PATTERN}(?![a-z0-9+]{{2,16}}://){HOST_PATTERN}"
        rf"|(?<![a-z0-9+])[a-z][a-z0-9+]{{1,15}}://(?![^\s/@]*+@){HOST_PATTERN}",
        hint=ASSIGNMENT_HINT,
    ),
    RegexMatcher(
        "endpoint",
        rf"(?i)(?:://|\G(?!\A))[^\s/]*?@{HOST_PATTERN}",
        hint="://",
        lead="(?s).*@",
    ),
)
# A scope ends at an empty line, a line of dashes, or a section heading such as [default].
SCOPE_END_MATCHER = RegexMatcher(
    "scope", r"\n[\x20\t\r]*+(?:---++|\[[^\]\n]{1,80}\])?[\x20\t\r]*+(?=\n)"
)
KINDS = tuple(
    dict.fromkeys(matcher.kind for matcher in (*STRONG_MATCHERS, *WEAK_MATCHERS))
)
SECRET_KINDS = ("assign", "hex", "secret", "opaque")


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and credential ``spans`` for each input row, with spans sorted by start, then ``KINDS`` order.

    Spans from ``STRONG_MATCHERS`` are always reported, with a null ``linked_to``. A span from ``WEAK_MATCHERS`` is
    reported if it overlaps no strong span and a complementary match is less than ``max_distance`` characters away in
    the same scope. Its ``linked_to`` is the start of the nearest such match, with ties going to the earlier one.
    Null and empty texts have no spans. Duplicate rows and null IDs get no special treatment. Other columns are
    ignored, and empty input produces empty output.

    Secrets and identifiers may be of any length. Texts are read once and never shuffled, and secret values are never
    stored.
    """
    parts = docs.select(
        row_key(), doc_id(), _find_credential_parts(text()).alias("parts")
    )
    matches = materialize(parts.select("row", "doc_id", "parts.*"))
    linked = _link_weak_parts(
        matches.filter(F.size("weak") > 0).dropDuplicates(["row"]), max_distance
    )
    linked = linked.groupBy("row").agg(
        F.collect_list(F.struct(*SPAN_FIELDS, "linked_to")).alias("linked")
    )
    strong = F.transform(
        "strong", lambda span: span.withField("linked_to", F.lit(None).cast("int"))
    )
    spans = sort_spans(
        F.concat(strong, F.coalesce("linked", F.array())), KINDS, by_kind_first=False
    )
    return lookup(matches, materialize(linked), "row").select(
        "doc_id", spans.alias("spans")
    )


def _find_credential_parts(value: Column) -> Column:
    def find_spans(*matchers: RegexMatcher) -> Column:
        return F.transform(
            find_all(value, matchers),
            lambda span: F.struct(*(span[name].alias(name) for name in SPAN_FIELDS)),
        )

    def build_parts(weak: Column) -> Column:
        scope_ends = F.when(F.size(weak) > 0, find_spans(SCOPE_END_MATCHER))
        return F.struct(
            find_spans(*STRONG_MATCHERS).alias("strong"),
            weak.alias("weak"),
            scope_ends.alias("scope_ends"),
        )

    return let(find_spans(*WEAK_MATCHERS), build_parts)


def _link_weak_parts(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches that have a complementary match nearby, each with the start offset of the nearest one.

    Matches contained in another match of the same kind are dropped.
    """
    row_window = Window.partitionBy("row").orderBy("start")
    kind_window = Window.partitionBy("row", "kind").orderBy("start", F.desc("end"))
    is_contained = F.max("end").over(
        kind_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= F.col("end")
    parts = matches.select("row", F.inline(F.concat("strong", "weak", "scope_ends")))
    parts = parts.withColumn(
        "scope", F.count_if(F.col("kind") == SCOPE_END_MATCHER.kind).over(row_window)
    )
    parts = materialize(
        parts.withColumn("covered", is_contained)
        .filter("covered IS NOT TRUE")
        .drop("covered")
    )
    strong, weak = (
        parts.filter(F.col("kind").isin([matcher.kind for matcher in group]))
        for group in (STRONG_MATCHERS, WEAK_MATCHERS)
    )
    weak = drop_overlapping(weak, strong, ["row"])

    pairs = interval_join(
        weak, strong.unionByName(weak), max_distance, ["row", "scope"]
    )
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_complementary = F.col("kind").isin(*SECRET_KINDS) != F.col("other.kind").isin(
        *SECRET_KINDS
    )
    nearest_start = F.min_by("other.start", F.struct(gap, "other.start")).alias(
        "linked_to"
    )
    return (
        pairs.filter(is_complementary & (gap >= 0))
        .groupBy("row", *SPAN_FIELDS)
        .agg(nearest_start)
    )
