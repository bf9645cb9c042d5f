"""Removing the lines that a host repeats across its documents, such as menus, in built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import array_sum, let, lines
from tallyloom.llm.rows import row_key, text
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class BoilerplateThresholds:
    """When a line is boilerplate, and when a document that lost such lines is depleted.

    Attributes:
        max_documents: A line goes if it is in more than this many documents of a host, however large the host.
        max_host_share: If given, spares the lines in at most this share of the host's documents that have any words.
            On a large host that can be very many documents, so by default nothing is spared.
        min_words_left: A document that lost lines is rejected with fewer words left than this, or
        min_share_left: with less than this share of its words left.
    """

    max_documents: int = 5
    max_host_share: float | None = None
    min_words_left: int = 10
    min_share_left: float = 0.25


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Every row of ``docs`` with ``clean_text``, ``lines_removed``, ``words_removed`` and ``kept``.

    Lines are compared in lower case, with each run of digits as 0 and white space collapsed. Blank lines never go. A
    document that loses nothing is kept as it is, so null and empty texts stay null and empty. A null host is a host
    of its own. Rows with the same host, id and text are one document and get the same result. Columns of ``docs``
    named like the new ones are replaced; no rows give no rows.

    Only hashes are counted and joined. Texts meet the result once, and only if ``clean_text`` is read.
    """
    host_key = F.xxhash64(F.col(host).cast("string"))
    page = F.concat_ws(":", row_key(), F.hex(host_key)).alias("page")
    with scratch_scope() as keep:
        pages = materialize(
            docs.select(
                page, host_key.alias("host"), _hashed_lines(text()).alias("lines")
            )
        )
        removals = keep(
            _find_lines_to_remove(pages.filter(F.size("lines") > 0), limits)
        )

    judged = lookup(
        docs.select(page, F.struct("*").alias("document")), removals, "page"
    )
    added = {
        "clean_text": _remove_lines(F.col("document.text"), F.col("places")),
        "lines_removed": F.coalesce(F.array_size("places"), F.lit(0)).cast("long"),
        "words_removed": F.coalesce("words_removed", F.lit(0)),
        "kept": ~F.coalesce("depleted", F.lit(False)),
    }
    own = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added
    ]
    return judged.select(*own, *(value.alias(name) for name, value in added.items()))


def _hashed_lines(value: Column) -> Column:
    """The ``place``, ``line`` hash and number of ``words`` of each line that has any."""
    # A lone blank is left alone, which spares a replacement per word.
    spaced = F.regexp_replace(
        F.lower(value),
        r"[\x09\x0B-\x0D][\x20\x09\x0B-\x0D]*|\x20[\x20\x09\x0B-\x0D]+",
        " ",
    )
    normal = F.transform(
        lines(F.regexp_replace(spaced, "[0-9]+", "0")), lambda line: F.trim(line)
    )

    def describe(line: Column, place: Column) -> Column:
        blanks = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        count = F.when(line != "", blanks + 1).otherwise(0)
        return F.struct(
            place.alias("place"), F.xxhash64(line).alias("line"), count.alias("words")
        )

    return F.filter(F.transform(normal, describe), lambda line: line["words"] > 0)


def _find_lines_to_remove(pages: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """For each page that loses lines: their ``places``, ``words_removed`` and whether it is ``depleted``."""
    pages = materialize(pages.dropDuplicates(["page"]))
    counts = pages.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    ).groupBy("host", "line")
    frequent = counts.agg(F.count("*").alias("documents")).filter(
        F.col("documents") > limits.max_documents
    )
    if limits.max_host_share is not None:
        host_sizes = pages.groupBy("host").agg(F.count("*").alias("host_documents"))
        frequent = lookup(frequent, host_sizes, "host")
        frequent = frequent.filter(
            F.col("documents") > limits.max_host_share * F.col("host_documents")
        )

    all_lines = pages.withColumn("page_words", array_sum(F.col("lines.words")))
    all_lines = all_lines.select("page", "host", "page_words", F.inline("lines"))
    removed = lookup(
        all_lines,
        materialize(frequent.select("host", "line")),
        ["host", "line"],
        "left_semi",
    )
    removed = removed.groupBy("page", "page_words").agg(
        F.collect_list("place").alias("places"), F.sum("words").alias("words_removed")
    )
    left = F.col("page_words") - F.col("words_removed")
    depleted = (left < limits.min_words_left) | (
        left < limits.min_share_left * F.col("page_words")
    )
    return removed.select("page", "places", "words_removed", depleted.alias("depleted"))


def _remove_lines(value: Column, places: Column) -> Column:
    def remaining(all_lines: Column) -> Column:
        others = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), places)
        return F.array_join(
            F.transform(others, lambda place: F.get(all_lines, place)), "\n"
        )

    return F.when(places.isNull(), value).otherwise(let(lines(value), remaining))
