"""Extract text spans with regexes and join them by position, using only built-in Spark functions.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are in code points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import let, running_sums

SPAN_FIELDS = ("kind", "start", "end")
CONTEXT_CHARACTERS = 48
BIN_CHARACTERS = 256


@dataclass(frozen=True)
class RegexMatcher:
    """Finds the leftmost non-overlapping matches of a Java regex, which must never match the empty string.

    Attributes:
        accept: Predicate that validates the matched text. Rejected matches are dropped without trying a shorter one.
        hint: Cheaper prefilter regex used to skip texts. It must match every text that ``pattern`` matches.
        lead: Regex for a match prefix to exclude from the span, acting as a variable-length lookbehind.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    hint: str | None = None
    lead: str | None = None

    def matches(self, text: Column) -> Column:
        """Return the spans in a non-null text, each with its ``value`` and unmatched context ``before`` and ``after``.

        Spark does not expose match offsets, so they are computed as running sums of match and gap lengths.
        """

        def build_spans(parts: Column) -> Column:
            values, gaps = parts["values"], parts["gaps"]

            def to_span(end: Column, index: Column) -> Column:
                value = (
                    F.regexp_replace(values[index], f"^(?:{self.lead})", "")
                    if self.lead
                    else values[index]
                )
                return F.struct(
                    F.lit(self.kind).alias("kind"),
                    (end - F.length(value)).alias("start"),
                    end.alias("end"),
                    value.alias("value"),
                    F.right(gaps[index], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                    F.left(gaps[index + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
                )

            segment_lengths = F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
            return F.transform(running_sums(segment_lengths), to_span)

        def locate_matches(values: Column) -> Column:
            parts = F.struct(
                values.alias("values"), F.split(text, self.pattern).alias("gaps")
            )
            return F.when(F.size(values) > 0, let(parts, build_spans))

        spans = let(F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches)
        if self.accept:
            spans = F.filter(spans, lambda span: self.accept(span["value"]))
        return F.coalesce(
            F.when(text.rlike(self.hint), spans) if self.hint else spans, F.array()
        )


def find_all(text: Column, matchers: Sequence[RegexMatcher]) -> Column:
    """Concatenate the spans from each matcher in order. Spans from different matchers may overlap."""
    return F.concat(*(matcher.matches(text) for matcher in matchers))


def interval_join(
    spans: DataFrame, other_spans: DataFrame, distance: int, join_keys: Sequence[str]
) -> DataFrame:
    """Join spans of any length to the ``other`` spans that are fewer than ``distance`` characters away.

    A distance of 0 requires an overlap. This is a binned range join: each span is exploded to the bins it covers, and
    each other span to all bins within ``distance``. A pair is emitted only in its first shared bin, so it appears
    once. Binning prevents texts with many spans from skewing the join.
    """

    def bin_index(position: Column) -> Column:
        return F.floor(position / (BIN_CHARACTERS + distance))

    def explode_bins(margin: int) -> Column:
        return F.explode(
            F.sequence(
                bin_index(F.col("start") - margin), bin_index(F.col("end") + margin)
            )
        )

    binned_others = other_spans.select(
        F.struct("*").alias("other"), explode_bins(distance).alias("other_bin")
    )
    range_conditions = [
        F.col("other.start") < F.col("end") + distance,
        F.col("start") < F.col("other.end") + distance,
    ]
    key_conditions = [
        F.col("bin") == F.col("other_bin"),
        *(F.col(key) == F.col(f"other.{key}") for key in join_keys),
    ]
    is_first_shared_bin = F.col("bin") == bin_index(
        F.greatest("start", F.col("other.start") - distance)
    )
    return (
        spans.withColumn("bin", explode_bins(0))
        .join(binned_others, [*key_conditions, *range_conditions, is_first_shared_bin])
        .drop("bin", "other_bin")
    )


def drop_overlapping(
    spans: DataFrame, other_spans: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop spans that overlap any of ``other_spans`` with the same join keys."""
    span_keys = [*join_keys, "start", "end"]
    overlapping = interval_join(
        spans.select(span_keys), other_spans.select(span_keys), 0, join_keys
    )
    return spans.join(overlapping.select(span_keys), span_keys, "left_anti")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in SPAN_FIELDS))
        ),
        ",",
    )


def sort_spans(spans: Column, kinds: Sequence[str], by_kind_first: bool) -> Column:
    """Sort spans by start and by their kind's index in ``kinds``. Kind takes precedence if ``by_kind_first``."""

    def with_sort_keys(span: Column) -> Column:
        sort_keys = [
            F.array_position(F.lit(list(kinds)), span["kind"]).alias("rank"),
            span["start"].alias("start"),
        ]
        return F.struct(
            *(sort_keys if by_kind_first else reversed(sort_keys)), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]
