"""Per-document text statistics for quality filtering, implemented as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.columns import WORD_PATTERN, array_sum, let, lines, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def text_statistics(text: Column) -> Column:
    """Compute statistics over the full text as a struct of longs, all 0 for null or empty text.

    ``n_words`` and ``word_chars`` count words and their code points; ``n_symbols`` counts ``SYMBOL_PATTERN`` matches.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by a repeated n-gram of ``WINDOW_WORDS`` words, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(all_words: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words(text), compute_counts)


def is_short_or_repetitive(statistics: Column) -> Column:
    """Check if a text has under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them in repeated n-grams."""
    word_count = statistics["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes and skip the sort and exact comparison.
    """
    starts = F.sequence(F.lit(0), F.size(all_words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(all_words, start + offset) for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        return array_sum(
            F.transform(
                duplicate_starts,
                lambda start, i: F.least(
                    start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS)
                ),
            )
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        F.when(F.size(all_words) <= WINDOW_WORDS, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
