"""Detect credentials and use owner counts to distinguish live secrets from copied examples.

A tutorial key appears under many owners. A real key appears under a single owner, even if it leaks
into many of that owner's repositories. The scan outputs only hashes of the candidate values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchledger.llm.columns import document_text, let
from pitchledger.operators.skew import skew_aware_join
from pitchledger.workspace import materialize


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of secret, using the leftmost non-overlapping matches of ``pattern``.

    The candidate value is capture group ``group``, which must extend to the end of the match.
    Values shorter than ``min_chars`` are dropped. A ``speculative`` detector reports only findings
    classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    speculative: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # Tokens that begin with the published prefix of a well-known service.
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abpr]-|[rs]k_live_|AIza)[\w-]{16,}",
    ),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]+)(?<=\S)",
        1,
        min_chars=32,
    ),
    # Any long token that mixes digits, uppercase and lowercase letters.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]++",
        speculative=True,
    ),
)

# Substrings that indicate a placeholder rather than a real secret.
PLACEHOLDER_PATTERN = "(?i)changeme|dummy|example|placeholder|redacted|sample|xxxx|your"
MIN_DISTINCT_CHARS = 6


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then by detector.

    A finding has the ``start`` and ``end`` of its match (zero-based code points, end exclusive),
    the ``value_start`` to redact from, its ``kind``, the value's SHA-256 ``digest``, the number of
    distinct ``owners`` and ``repositories`` with this value across ``docs``, and a ``verdict``:

    * 'example' if the value has at least ``min_example_owners`` owners, or has multiple owners and
      appears in at least ``min_example_repositories`` repositories;
    * otherwise 'weak' if the value looks like a word or a placeholder;
    * otherwise 'shared' if it has multiple owners, or 'live' if it has one.

    ``owner`` and ``repository`` are column names; null counts as a distinct value in both.
    Repositories are scoped by owner. Documents without candidates get an empty array.

    Returns one row per input row, including duplicates and rows with nulls; empty input gives empty
    output. Null text is treated as empty, and other columns are ignored.
    """
    matches_df = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        let(document_text(), lambda text: _find_all_matches(text, detectors)).alias(
            "matches"
        ),
    )
    matches_df = materialize(matches_df, "secret-matches")
    candidates = materialize(_explode_with_offsets(matches_df), "secret-candidates")
    with_counts = skew_aware_join(
        candidates,
        _count_owners_and_repositories(candidates),
        "digest",
        spread_by="row_id",
    )

    is_shared = F.col("owners") > 1
    is_example = (F.col("owners") >= min_example_owners) | (
        is_shared & (F.col("repositories") >= min_example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_random"), "weak")
        .when(is_shared, "shared")
        .otherwise("live")
    )
    kind = F.lit([detector.kind for detector in detectors])[F.col("detector")]
    is_speculative = F.lit([detector.speculative for detector in detectors])[
        F.col("detector")
    ]
    span_cols = ("start", "end", "value_start")
    finding = F.struct(
        *span_cols, "kind", "digest", "owners", "repositories", "verdict"
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "detector", finding.alias("finding")))
    )
    findings_df = (
        with_counts.withColumns({"kind": kind, "verdict": verdict})
        .filter(~is_speculative | (F.col("verdict") == "live"))
        .groupBy("row_id")
        .agg(sorted_findings.finding.alias("findings"))
    )
    return matches_df.join(findings_df, "row_id", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _find_all_matches(text: Column, detectors: Sequence[Detector]) -> Column:
    return F.concat(
        *(_find_matches(text, detector, i) for i, detector in enumerate(detectors))
    )


def _find_matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return a detector's matches. ``advance`` is the distance between consecutive match ends."""
    pattern = F.lit(detector.pattern)

    def build_match_struct(
        match: Column, value: Column, gap: Column, ordinal: Column
    ) -> Column:
        has_varied_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS
        )
        is_word = value.rlike(r"\A[A-Z]?[a-z_.-]*+\z")
        return F.struct(
            F.lit(detector_index).alias("detector"),
            ordinal.alias("ordinal"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("match_chars"),
            F.length(value).alias("value_chars"),
            (F.length(value) >= detector.min_chars).alias("is_long_enough"),
            F.sha2(value, 256).alias("digest"),
            (has_varied_chars & ~is_word & ~value.rlike(PLACEHOLDER_PATTERN)).alias(
                "looks_random"
            ),
        )

    def annotate_matches(matches: Column) -> Column:
        parts = F.arrays_zip(
            matches.alias("match"),
            F.regexp_extract_all(text, pattern, detector.group).alias("value"),
            F.slice(F.split(text, pattern), 1, F.size(matches)).alias("gap"),
        )
        annotated = F.transform(
            parts,
            lambda part, i: build_match_struct(part.match, part.value, part.gap, i),
        )
        return F.when(F.size(matches) > 0, annotated).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), annotate_matches)


def _explode_with_offsets(matches_df: DataFrame) -> DataFrame:
    """Return one row per candidate, with offsets. Each window partition covers only one document."""
    cumulative_window = Window.partitionBy("row_id", "detector").orderBy("ordinal")
    return (
        matches_df.select("row_id", "owner", "repository", F.inline("matches"))
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", F.col("end") - F.col("match_chars"))
        .withColumn("value_start", F.col("end") - F.col("value_chars"))
        .filter("is_long_enough")
        .drop("ordinal", "advance", "match_chars", "value_chars", "is_long_enough")
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per digest, with map-side aggregation at each step."""
    repositories = candidates.select("digest", "owner", "repository").distinct()
    repository_counts = repositories.groupBy("digest", "owner").count()
    return repository_counts.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
