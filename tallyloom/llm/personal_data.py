"""Finding personal data, and learning from its surroundings where more of it hides, in built-in functions only.

Well-formed addresses and numbers are the seeds. The words around each identifier-like token are its patterns, and
patterns and instances form a graph. A pattern is trusted if most of its instances are known to be of one kind; its
other instances then become known, and vouch for further patterns (after Agichtein and Gravano's Snowball, 2000).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import array_sum, let
from tallyloom.llm.rows import doc_id, row_key, text
from tallyloom.llm.spans import (
    SPAN_FIELDS,
    RegexMatcher,
    drop_overlapping,
    find_all,
    sort_spans,
)
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize, scratch_scope


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        return F.length(digits).between(13, 19) & (array_sum(terms) % 10 == 0)

    return let(_digits(match), passes)


def _is_phone_number(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


# Look-behinds and possessive repeats change no match. They keep time linear and the stack flat on very long runs.
SEED_MATCHERS = (
    RegexMatcher(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    RegexMatcher("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    RegexMatcher("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    RegexMatcher("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
SHORTEST_INSTANCE, LONGEST_INSTANCE = 5, 96
# Groups of digits, or one token with a digit, an underscore or a written-out or real at sign in it.
CANDIDATE_MATCHER = RegexMatcher(
    "contextual",
    r"(?<![\p{L}\w@.+-])"
    r"(?:[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])++|[\p{L}.+-]*+(?:[0-9_@]|[(\[]at[)\]]))"
    r"(?:[.+:-]{0,2}[\p{L}\w@]|[(\[](?:at|dot)[)\]])*+",
    lambda match: F.length(match).between(SHORTEST_INSTANCE, LONGEST_INSTANCE),
)
PREFILTER_PATTERN = r"[0-9_@(\[]"
KINDS = tuple(finder.kind for finder in (*SEED_MATCHERS, CANDIDATE_MATCHER))
FINDING_FIELDS = (*SPAN_FIELDS, "resembles", "confidence")


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily patterns and instances vouch for each other.

    Attributes:
        iterations: The most times that patterns are scored; it stops early once nothing new is found.
        min_support: A trusted pattern has at least this many distinct known instances of one kind, and
        min_confidence: their confidences add up to at least this share of its distinct instances plus one.
        min_trusted_share: A new instance has a trusted pattern in at least this share of its mentions, which keeps
            out numbers that turn up everywhere. Mentions with the same patterns count once, those with none not at all.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    min_trusted_share: float = 0.1


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its ``spans``, ordered as in ``KINDS``, then by start.

    A span also has the seed kind it ``resembles`` and a ``confidence``, 1 for seeds. A discovered identifier is of
    kind ``contextual``; it is reported wherever it occurs, unless it overlaps a seed. Null and empty texts have no
    spans. Repeated rows and null ids are treated like any others, and as instances count once, copies sway no score.
    Other columns are ignored; no rows give no rows. Texts are read once and never shuffled.
    """
    matches = F.when(
        text().rlike(PREFILTER_PATTERN),
        find_all(text(), (*SEED_MATCHERS, CANDIDATE_MATCHER)),
    ).otherwise(F.array())
    with scratch_scope() as keep:
        found = materialize(docs.select(row_key(), doc_id(), matches.alias("matches")))
        mentions = found.select("row", F.inline("matches")).withColumn(
            "instance", F.lower("value")
        )
        seeds, candidates = (
            mentions.filter((F.col("kind") == CANDIDATE_MATCHER.kind) == side)
            for side in (False, True)
        )
        candidates = materialize(
            drop_overlapping(candidates.distinct(), seeds.distinct(), ["row"])
        )
        contexts = seeds.unionByName(candidates).select(
            "instance", _context_patterns().alias("patterns")
        )
        known = seeds.groupBy("instance").agg(
            F.min("kind").alias("resembles"), F.lit(1.0).alias("confidence")
        )
        known = _expand_known_instances(
            materialize(contexts.distinct()), materialize(known), bootstrap
        )

        discovered = lookup(candidates, known, "instance", "inner").groupBy("row")
        discovered = discovered.agg(
            F.collect_list(F.struct(*FINDING_FIELDS)).alias("discovered")
        )
        certain = F.transform(
            F.filter("matches", lambda span: span["kind"] != CANDIDATE_MATCHER.kind),
            _to_seed_finding,
        )
        spans = sort_spans(
            F.concat(certain, F.coalesce("discovered", F.array())),
            KINDS,
            by_kind_first=True,
        )
        return keep(
            lookup(found, discovered, "row").select("doc_id", spans.alias("spans"))
        )


def _to_seed_finding(span: Column) -> Column:
    where = (span[name].alias(name) for name in SPAN_FIELDS)
    return F.struct(
        *where, span["kind"].alias("resembles"), F.lit(1.0).alias("confidence")
    )


def _context_patterns() -> Column:
    """A mention's contexts on its line: the word before, the two before, the two after, and one on each side."""
    before, after = (
        F.regexp_extract_all(
            F.lower(F.substring_index(side, "\n", end)), F.lit(r"\p{L}+"), 0
        )
        for side, end in (("before", -1), ("after", 1))
    )
    slots = {
        place: F.try_element_at(before if place < 0 else after, F.lit(place))
        for place in (-2, -1, 1, 2)
    }
    slots[0] = F.lit("_")
    shapes = ((-1, 0), (-2, -1, 0), (0, 1, 2), (-1, 0, 1))
    filled = (
        F.concat(*(F.concat(slots[place], F.lit(" ")) for place in shape))
        for shape in shapes
    )
    return F.array_compact(F.array(*filled))


def _expand_known_instances(
    contexts: DataFrame, known: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """``known`` (instance, resembles, confidence) with what the distinct mentions (instance, patterns) add to it."""
    edges = contexts.select(
        "instance",
        F.xxhash64("patterns").alias("mention"),
        F.explode("patterns").alias("pattern"),
    )
    graph = materialize(edges.select("instance", "pattern").distinct())
    for _ in range(bootstrap.iterations):
        trusted = materialize(_find_trusted_patterns(graph, known, bootstrap))
        unknown = lookup(edges, known.select("instance"), "instance", "left_anti")
        mentions = (
            lookup(unknown, trusted, "pattern")
            .groupBy("instance", "mention")
            .agg(F.max("best").alias("best"))
        )
        scored = mentions.groupBy("instance")
        scored = scored.agg(
            F.max("best").alias("best"),
            (F.count("best") / F.count("*")).alias("trusted_share"),
        )
        accepted = F.col("best").isNotNull() & (
            F.col("trusted_share") >= bootstrap.min_trusted_share
        )
        new = materialize(
            scored.filter(accepted).select(
                "instance", "best.resembles", "best.confidence"
            )
        )
        if new.isEmpty():
            break
        known = known.unionByName(new)
    return known


def _find_trusted_patterns(
    graph: DataFrame, known: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Each trusted ``pattern`` with its ``best`` (confidence, resembles). Decimal sums do not depend on their order."""
    votes = lookup(graph, known, "instance").groupBy("pattern", "resembles")
    votes = votes.agg(
        F.count("*").alias("support"),
        F.sum(F.col("confidence").cast("decimal(7,6)")).alias("weight"),
    )
    supported = F.col("resembles").isNotNull() & (
        F.col("support") >= bootstrap.min_support
    )
    patterns = votes.groupBy("pattern").agg(
        F.sum("support").alias("instances"),
        F.max(F.when(supported, F.struct("weight", "resembles"))).alias("top"),
    )
    confidence = F.col("top.weight").cast("double") / (F.col("instances") + 1)
    best = F.struct(confidence.alias("confidence"), "top.resembles").alias("best")
    return patterns.filter(confidence >= bootstrap.min_confidence).select(
        "pattern", best
    )
