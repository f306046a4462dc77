"""Rule-based quality filtering: remove non-prose lines, then apply document-level filters.

All rules are array expressions evaluated within a document's row. No shuffle is needed, and a
text of n words costs at most O(n log n).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.columns import (
    WORD_PATTERN,
    document_text,
    let,
    pack_rows,
    unpack_rows,
    with_struct_fields,
    words,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Terminal punctuation and any closing quotes before whitespace or end of text, or a full-width mark.
SENTENCE_END_PATTERN = r"""[.!?…।؟]["'”’»)\]]*+(?:\s|\z)|[。！？]"""
# Consecutive punctuation, as used for decoration or emphasis. Does not match ellipses.
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>=~^_]{2,}"
# Separator between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•/]\s"
# Navigation link text, matched against the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)
# Common website notices that surround the main content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Attributes:
        min_words: Documents with fewer words are rejected.
        repeat_window: N-gram size. Words count as repeated if they are in a duplicated n-gram.
        max_repeat_percent: Documents with a higher percentage of repeated words are rejected.
        menu_entry_chars: A line with three or more entries is *navigation* if it averages at most
            this many characters per entry.
        notice_chars: A line up to this length that contains a boilerplate phrase is *boilerplate*.
            Longer lines are assumed to be prose about the topic.
        chars_per_mark_run: A line fails the *punctuation* rule if it has multiple punctuation runs
            and fewer than this many characters per run, or if it has no sentence terminator.
        max_lost_share: Documents that lose a larger fraction of their characters are rejected.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    menu_entry_chars: int = 30
    notice_chars: int = 200
    chars_per_mark_run: int = 40
    max_lost_share: float = 0.5
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag.

    Computed on the raw text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, the lines
    that contain a word and duplicate an earlier line; ``n_repeat_words``; and ``base_failed``, true
    if the text is too short or too repetitive. From the line rules: ``n_<rule>_lines``, counting
    each line under the first rule it fails; ``clean_text``, with those lines removed; and
    ``lost_share``. Blank lines are preserved. ``kept`` is the pass/fail flag, and is false for null
    or empty text.

    Returns one row per input row, including duplicates and rows with nulls; empty input gives empty
    output. Existing columns with the same names as the added ones are overwritten.
    """
    return with_struct_fields(docs, _evaluate_rules(rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass, with cleaned text. Updates ``n_chars`` if present."""
    passed_df = pack_rows(
        docs, judgement=F.explode(F.array(_evaluate_rules(rules)))
    ).filter("judgement.kept")
    text = F.col("judgement.clean_text")
    doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return unpack_rows(passed_df.select(doc.alias("doc")))


def _evaluate_rules(rules: QualityRules) -> Column:
    def parse_text(text: Column) -> Column:
        lines = F.transform(
            F.split(text, "\n"),
            lambda line: F.struct(
                line.alias("text"), _first_failed_rule(line, rules).alias("rule")
            ),
        )
        return F.struct(
            text.alias("text"), words(text).alias("words"), lines.alias("lines")
        )

    def add_quality_flags(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        passed = ~base_failed & (metrics.lost_share <= rules.max_lost_share)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    metrics = let(
        let(document_text(), parse_text), lambda parsed: _compute_metrics(parsed, rules)
    )
    return let(metrics, add_quality_flags)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it fails none."""
    length = F.length(line)
    is_menu = let(
        F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)).cast("long") + 1,
        lambda entry_count: (entry_count >= 3)
        & (length <= entry_count * rules.menu_entry_chars),
    )
    is_link = line.rlike(
        rf"(?iU)\A\W*+{_build_phrase_pattern(rules.navigation_phrases)}\W*+\z"
    )
    has_boilerplate = line.rlike(
        rf"(?iu){_build_phrase_pattern(rules.boilerplate_phrases)}"
    )
    is_noisy = let(
        F.regexp_count(line, F.lit(PUNCTUATION_RUN_PATTERN)).cast("long"),
        lambda run_count: (run_count > 1)
        & (length < run_count * rules.chars_per_mark_run),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | is_link, "navigation")
        .when((length <= rules.notice_chars) & has_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _compute_metrics(parsed: Column, rules: QualityRules) -> Column:
    def filter_lines_by_rule(rule: str | None) -> Column:
        return F.filter(parsed.lines, lambda line: line.rule.eqNullSafe(rule)).text

    def count_chars(texts: Column) -> Column:
        return F.length(F.array_join(texts, ""))

    counts = {
        "n_words": F.size(parsed.words),
        "word_chars": count_chars(parsed.words),
        "n_symbols": F.regexp_count(parsed.text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            F.filter(parsed.lines.text, lambda line: line.rlike(WORD_PATTERN)),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(parsed.words, rules.repeat_window),
        **{
            f"n_{rule}_lines": F.size(filter_lines_by_rule(rule)) for rule in LINE_RULES
        },
    }
    removed_chars = count_chars(
        F.filter(parsed.lines, lambda line: line.rule.isNotNull()).text
    )
    line_chars = F.length(parsed.text) - F.size(parsed.lines) + 1
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        (removed_chars / F.greatest(line_chars, F.lit(1))).alias("lost_share"),
        F.array_join(filter_lines_by_rule(None), "\n").alias("clean_text"),
    )


def _count_repeated_words(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                F.get(sorted_ngrams, i - 1).window, F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        repeated_count = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        # Most texts have no duplicate n-grams, so check with a hash set first to skip the sort.
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), repeated_count
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - ngram_size),
        lambda start: F.concat_ws(
            " ", *(all_words[start + offset] for offset in range(ngram_size))
        ),
    )
    return F.when(F.size(all_words) > ngram_size, let(ngrams, count_repeats)).otherwise(
        0
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex that matches any of the phrases literally, or nothing if there are none."""
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"
