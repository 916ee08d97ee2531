"""Detect and redact credentials without Python UDFs and without shuffling text.

Three patterns match known secret formats. In addition, every long run of key characters is tested
for randomness. A candidate is dismissed only if the tests reject randomness, and is otherwise
reported with the kind ``random``. A first pass over the corpus calibrates the p-value cutoffs so
that real keys make up a small, known fraction of the dismissed candidates.
"""

from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.binding import let
from listenlake.llm.documents import sanitized_text
from listenlake.llm.expressions import find_all, prefix_scan
from listenlake.llm.randomness import run_randomness_tests, rejection_cutoffs


class SecretPattern(NamedTuple):
    """A regex, the capture group that holds the secret, and that group's minimum length."""

    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM = "random"
KINDS = (*KNOWN_PATTERNS, RANDOM)

_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Positions are zero-based code point offsets with exclusive ends. The array is sorted by start,
    then in ``KINDS`` order, and is empty for null text. Spans of different kinds may overlap, but
    a ``random`` span is never contained in a known-pattern span. Spans cover the full match, so an
    assignment's span starts at the variable name.
    """
    cutoffs = calibrate_cutoffs(docs, false_discovery_rate)
    secrets = let(
        sanitized_text(),
        lambda text: _find_secret_spans(text, cutoffs, with_names=True),
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``marker``.

    Assignments keep their variable name. Text without secrets, including null, is left unchanged.
    """
    cutoffs = calibrate_cutoffs(docs, false_discovery_rate)

    def redact(text: Column) -> Column:
        return let(
            _find_secret_spans(text, cutoffs, with_names=False),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans(text, spans, marker)
            ),
        )

    return docs.withColumn("text", F.coalesce(let(sanitized_text(), redact), "text"))


def calibrate_cutoffs(docs: DataFrame, false_discovery_rate: float) -> dict[str, float]:
    """Return the maximum p-value at which a candidate is dismissed, per encoding and length bucket.

    Candidates are deduplicated, so each counts once however often it occurs in the corpus.
    """
    matches = F.regexp_extract_all(sanitized_text(), F.lit(_CANDIDATE_PATTERN), 0)
    candidates = docs.select(F.explode(matches).alias("value"))
    results = candidates.select(
        F.xxhash64("value"), run_randomness_tests(F.col("value")).alias("result")
    )
    return rejection_cutoffs(
        results.distinct().select("result.*"), false_discovery_rate
    )


def _find_secret_spans(
    text: Column, cutoffs: Mapping[str, float], with_names: bool
) -> Column:
    cutoff_map = F.create_map(*map(F.lit, chain(*cutoffs.items()))).cast(
        "map<string, double>"
    )

    def is_non_random(result: Column) -> Column:
        cutoff = F.try_element_at(cutoff_map, result["stratum"])
        return F.coalesce(result["p_value"] <= cutoff, F.lit(False))

    def match_pattern(rule: SecretPattern) -> Column:
        matches = find_all(text, rule.pattern, rule.group, whole=with_names)
        return F.filter(
            matches, lambda match: F.length(match["value"]) >= rule.min_length
        )

    candidates = find_all(text, _CANDIDATE_PATTERN)
    random_matches = F.filter(
        candidates, lambda m: ~let(run_randomness_tests(m["value"]), is_non_random)
    )
    matches_by_kind = [*map(match_pattern, KNOWN_PATTERNS.values()), random_matches]
    spans = F.sort_array(F.concat(*map(_label_matches, matches_by_kind, KINDS)))
    return let(spans, _drop_covered_candidates)


def _label_matches(matches: Column, kind: str) -> Column:
    labels = F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind")
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"), *labels, match["end"].alias("end")
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_covered_candidates(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != RANDOM) | (span["end"] > max_ends[i]),
        )

    return F.transform(
        let(_running_max_end(spans), filter_spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans with ``marker``, slicing fixed-width UTF-32 to avoid scanning to each offset."""

    def rebuild_text(utf32: Column) -> Column:
        def build_segment(start: Column, prev_end: Column) -> Column:
            size = F.greatest(
                F.coalesce(4 * (start - prev_end), F.length(utf32)), F.lit(0)
            )
            gap = F.concat(
                F.lit(_UTF32_BOM), F.substring(utf32, 4 * prev_end + 1, size)
            )
            return F.concat(
                F.decode(gap, "UTF-32"), F.when(start >= prev_end, marker).otherwise("")
            )

        return F.array_join(
            F.zip_with(spans["start"], _running_max_end(spans), build_segment), ""
        )

    return let(F.encode(text, "UTF-32"), rebuild_text)
