"""Secret detection with regex patterns and statistical randomness tests, using only built-in Spark functions.

Keys resemble uniform samples from their encoding's alphabet, while words, paths and identifiers do not. Each long
token is tested against the narrowest encoding that can represent it:

- chi-squared tests for uniformity of its symbols and character classes (digit, uppercase, lowercase);
- a runs test on whether the symbols fall in the lower or upper half of the alphabet;
- a serial correlation test on adjacent symbols.

The p-values are combined with Fisher's method. The Benjamini-Hochberg procedure then rejects non-random tokens,
stratified by encoding and length bucket because statistical power increases with length. All remaining tokens are
reported. The procedure runs on a histogram of all p-values, so neither texts nor tokens are shuffled, and no secret
is ever written to intermediate storage.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    element_at,
    exp,
    explode,
    factorial,
    floor,
    least,
    lit,
    log,
    log10,
    log2,
    map_from_arrays,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from civiclake.functions import bind
from civiclake.llm.columns import array_sum
from civiclake.storage import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for detecting one kind of secret.

    In each leftmost non-overlapping match of `regex`, capture group `group` is a secret if it has at least
    `min_length` characters. The group must end where the match ends.
    """

    kind: str
    regex: str
    min_length: int = 0
    group: int = 0


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM = SecretPattern("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KINDS = [pattern.kind for pattern in (*PATTERNS, RANDOM)]

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Alphabet and detection regex for each encoding, narrowest first. Single-case tokens without digits are far more
# likely to be words than base32 or base36, so they are tested against base62.
ENCODINGS = {
    "decimal": (_DIGITS, r"^[0-9]+$"),
    "hex": (_DIGITS + _LOWER[:6], r"^[0-9a-f]+$"),
    "upper_hex": (_DIGITS + _UPPER[:6], r"^[0-9A-F]+$"),
    "base32": (_DIGITS[2:8] + _UPPER, r"^(?=.*[0-9])[2-7A-Z]+$"),
    "base36": (_DIGITS + _LOWER, r"^(?=.*[0-9])[0-9a-z]+$"),
    "upper_base36": (_DIGITS + _UPPER, r"^(?=.*[0-9])[0-9A-Z]+$"),
    "base62": (_DIGITS + _UPPER + _LOWER, r"^[0-9A-Za-z]+$"),
    "base64": ("+/" + _DIGITS + _UPPER + _LOWER, r"^[0-9A-Za-z+/]+$"),
    "base64url": ("-_" + _DIGITS + _UPPER + _LOWER, r"^[0-9A-Za-z_-]+$"),
}

# P-values are rounded up to steps on a logarithmic grid, which keeps the procedure valid and its histogram small.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20

# Field order determines the sort order of spans.
_SPAN_SCHEMA = (
    "struct<start: int, kind: int, end: int, encoding: string, p_value: double>"
)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    *,
    key: str = "doc_id",
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return one row per document with its `key` and a `secrets` array of detected spans.

    Each span has `kind`, `start`, `end`, `encoding` and `p_value`. Offsets are zero-based code points with an exclusive
    end. Spans are sorted by start, then in `KINDS` order. Pattern spans are always kept, even if they overlap. A
    `random` span is included unless a pattern span covers it; only `random` spans have an encoding and a p-value.
    `false_discovery_rate` bounds the expected fraction of rejected tokens that are actually random.

    By default, a pattern span covers only the secret, which suits `redact`. With `whole_matches` it covers the full
    regex match, so an assignment starts at its keyword.

    Null or empty text has no secrets. Null keys and duplicate rows are preserved, and empty input yields empty output.
    """
    text_or_empty = coalesce(col(text), lit(""))
    scanned = materialize(
        docs.select(
            col(key).alias("id"),
            concat(
                *(
                    _find_spans(
                        text_or_empty, pattern, _null_test_result, whole_matches
                    )
                    for pattern in PATTERNS
                )
            ).alias("matched"),
            _find_spans(text_or_empty, RANDOM, randomness, whole_matches).alias(
                "tested"
            ),
        )
    )
    cutoffs = _benjamini_hochberg_cutoffs(scanned, false_discovery_rate)

    def is_random(span: Column) -> Column:
        return _p_value_step(span.p_value) < coalesce(
            try_element_at(cutoffs, _stratum(span)), lit(2**31 - 1)
        )

    spans = sort_array(concat("matched", F.filter("tested", is_random)))
    return scanned.select(
        col("id").alias(key), bind(spans, _drop_covered_spans).alias("secrets")
    )


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """Replace each contiguous range of `text` covered by `secrets` with `mask`. Null text stays null."""

    def apply_mask(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = max_ends[index]
            segment = concat(
                text.substr(prev_end + 1, span.start - prev_end), lit(mask)
            )
            return when((span.start > prev_end) | (index == 0), segment)

        redacted_prefix = array_join(transform(secrets, build_segment), "")
        return concat(
            redacted_prefix, text.substr(element_at(max_ends, -1) + 1, F.length(text))
        )

    return bind(_prefix_scan(secrets.end, array_max), apply_mask)


def randomness(token: Column) -> Column:
    """Return a token's `encoding` and combined randomness test `p_value`. Both are null if no encoding matches."""
    encoding = coalesce(
        *(when(token.rlike(regex), name) for name, (_, regex) in ENCODINGS.items())
    )
    alphabets = map_from_arrays(
        lit(list(ENCODINGS)), lit([alphabet for alphabet, _ in ENCODINGS.values()])
    )

    def run_tests(alphabet: Column) -> Column:
        size = F.length(alphabet)
        return bind(
            transform(
                split(token, ""), lambda character: position(character, alphabet) - 1
            ),
            lambda symbols: _fisher_combined_p_value(
                _symbol_uniformity_test(symbols, size),
                _class_uniformity_test(token, alphabet),
                _runs_test(symbols, size),
                _serial_correlation_test(symbols, size),
            ),
        )

    def build_result(encoding_name: Column) -> Column:
        p_value = when(
            encoding_name.isNotNull(), bind(alphabets[encoding_name], run_tests)
        )
        return struct(encoding_name.alias("encoding"), p_value.alias("p_value"))

    return bind(encoding, build_result)


def _null_test_result(_: Column) -> Column:
    return lit(None).cast("struct<encoding: string, p_value: double>")


def _find_spans(
    text: Column,
    pattern: SecretPattern,
    test_fn: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    """Find a pattern's secret spans, deriving offsets from the lengths of the matches and the gaps between them."""
    regex = lit(pattern.regex)

    def build_span(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, pattern.regex, pattern.group)
        start = end - F.length(match if whole_matches else secret)
        kind = lit(KINDS.index(pattern.kind))
        fields = bind(
            test_fn(secret),
            lambda result: struct(start, kind, end, result.encoding, result.p_value),
        )
        return when(F.length(secret) >= pattern.min_length, fields.cast(_SPAN_SCHEMA))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, F.size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = _prefix_scan(
            segment_lengths, lambda lengths: array_sum(lengths, "int")
        )
        spans = bind(
            end_offsets,
            lambda ends: transform(
                matches, lambda match, index: build_span(match, ends[index + 1])
            ),
        )
        return when(F.size(matches) > 0, array_compact(spans)).otherwise(array())

    return bind(regexp_extract_all(text, regex, 0), locate_matches)


def _prefix_scan(numbers: Column, agg_fn: Callable[[Column], Column]) -> Column:
    """Return the running sum or maximum of `numbers`, starting with a leading 0.

    Spark copies an array on every append, so the scan works in blocks to avoid O(n^2) time on a text with n matches.
    """

    def scan_blocks(values: Column) -> Column:
        block_size = sqrt(F.size(values)).cast("int")
        block_starts = sequence(lit(1), F.size(values), block_size)
        block_totals = transform(
            block_starts, lambda start: agg_fn(F.slice(values, start, block_size))
        )

        def aggregate_prefix(totals: Column, index: Column) -> Column:
            offset = index % block_size
            preceding_totals = F.slice(
                totals, 1, ((index - offset) / block_size).cast("int")
            )
            return agg_fn(
                concat(
                    preceding_totals, F.slice(values, index - offset + 1, offset + 1)
                )
            )

        return bind(
            block_totals,
            lambda totals: transform(
                values, lambda _, index: aggregate_prefix(totals, index)
            ),
        )

    return bind(concat(array(lit(0)), numbers), scan_blocks)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop random spans contained in an earlier span and map kind indices to names. `spans` must be sorted."""

    def format_span(span: Column, prev_end: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "encoding", "p_value")
        )
        should_keep = span.p_value.isNull() | (span.end > prev_end)
        return when(should_keep, struct(lit(KINDS)[span.kind].alias("kind"), *fields))

    return bind(
        _prefix_scan(spans.end, array_max),
        lambda max_ends: array_compact(
            transform(spans, lambda span, index: format_span(span, max_ends[index]))
        ),
    )


def _stratum(span: Column) -> Column:
    """Build a stratum key from a token's encoding and length bucket, with two buckets per doubling of length."""
    return concat_ws(
        ":", span.encoding, floor(2 * log2(span.end - span.start) + 1e-9).cast("string")
    )


def _p_value_step(p_value: Column) -> Column:
    return floor(-_STEPS_PER_DECADE * log10(p_value + _MIN_P_VALUE))


def _benjamini_hochberg_cutoffs(
    scanned: DataFrame, false_discovery_rate: float
) -> Column:
    """Map each stratum to the grid step of the largest p-value that Benjamini-Hochberg rejects in it.

    The map has at most one entry per combination of the 9 encodings and 54 length buckets.
    """
    span = col("span")
    stratum_window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(stratum_window.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(stratum_window)
    cutoffs = (
        scanned.select(explode("tested").alias("span"))
        .where(span.p_value.isNotNull())
        .groupBy(
            _stratum(span).alias("stratum"), _p_value_step(span.p_value).alias("step")
        )
        .count()
        .withColumn("allowed", false_discovery_rate * rank_fraction)
        .where(F.pow(10, -col("step") / _STEPS_PER_DECADE) <= col("allowed"))
        .groupBy("stratum")
        .agg(F.min("step"))
        .collect()
    )
    return create_map(*(lit(value) for row in sorted(cutoffs) for value in row)).cast(
        "map<string, bigint>"
    )


def _normal_upper_tail(z: Column) -> Column:
    """Approximate P(Z > `z`) for a standard normal Z to within 0.3%, following Börjesson and Sundberg (1979)."""

    def compute_upper_tail(value: Column) -> Column:
        density = exp(-value * value / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (
            0.661 * F.abs(value) + 0.339 * sqrt(value * value + 5.51)
        )
        return when(value >= 0, tail_prob).otherwise(1 - tail_prob)

    return bind(z, compute_upper_tail)


def _two_sided_p_value(z: Column) -> Column:
    return least(2 * _normal_upper_tail(F.abs(z)), lit(1.0))


def _symbol_uniformity_test(symbols: Column, size: Column) -> Column:
    """Return Pearson's chi-squared p-value over the full alphabet, using the Wilson-Hilferty normal approximation."""
    length, dof = F.size(symbols), size - 1
    counts = transform(
        array_distinct(symbols),
        lambda symbol: length - F.size(array_remove(symbols, symbol)),
    )
    statistic = (
        size * array_sum(transform(counts, lambda count: F.pow(count, 2))) / length
        - length
    )
    variance = 2 / (9 * dof)
    return _normal_upper_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared p-value over the uppercase, lowercase and non-letter character classes.

    The result is null if the alphabet contains only one class.
    """

    def compute_fraction(characters: Column, class_regex: str) -> Column:
        return regexp_count(characters, lit(class_regex)) / F.length(characters)

    def compute_p_value(terms: Column) -> Column:
        statistic = F.length(token) * array_sum(terms)
        n_classes = F.size(terms)
        return when(n_classes == 3, exp(-statistic / 2)).when(
            n_classes == 2, _two_sided_p_value(sqrt(statistic))
        )

    def compute_term(class_regex: str) -> Column:
        return bind(
            compute_fraction(alphabet, class_regex),
            lambda expected: try_divide(
                F.pow(compute_fraction(token, class_regex) - expected, 2), expected
            ),
        )

    return bind(
        array_compact(
            array(
                compute_term("[A-Z]"), compute_term("[a-z]"), compute_term("[^A-Za-z]")
            )
        ),
        compute_p_value,
    )


def _neighbour_sum(
    symbols: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term_fn` over all adjacent symbol pairs and scale to a z-score. Each term must have unit variance."""
    n_pairs = F.size(symbols) - 1
    return array_sum(
        zip_with(F.slice(symbols, 1, n_pairs), F.slice(symbols, 2, n_pairs), term_fn)
    ) / sqrt(n_pairs)


def _runs_test(symbols: Column, size: Column) -> Column:
    def score_transition(left: Column, right: Column) -> Column:
        return when((2 * left < size) == (2 * right < size), -1).otherwise(1)

    return _two_sided_p_value(_neighbour_sum(symbols, score_transition))


def _serial_correlation_test(symbols: Column, size: Column) -> Column:
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    return _two_sided_p_value(
        _neighbour_sum(
            symbols, lambda left, right: (left - mean) * (right - mean) / variance
        )
    )


def _fisher_combined_p_value(*p_values: Column) -> Column:
    """Combine the non-null `p_values` using Fisher's method."""

    def compute_upper_tail(neg_log_p_values: Column) -> Column:
        total = array_sum(neg_log_p_values)
        terms = transform(
            neg_log_p_values, lambda _, power: F.pow(total, power) / factorial(power)
        )
        return exp(-total) * array_sum(terms)

    return bind(
        array_compact(array(*(-log(p_value + 1e-300) for p_value in p_values))),
        compute_upper_tail,
    )
