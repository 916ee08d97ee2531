"""Statistical randomness tests for strings, implemented as Spark expressions.

The null hypothesis is that a string's characters are drawn independently and uniformly from its
encoding's alphabet, as in a generated key. Words, identifiers and paths are rejected because of
non-uniform character frequencies, long runs of one character class, or serial correlation.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.binding import let

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase

# Alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "_-",
    "mixed": _ALPHANUMERIC + "+/_-",
}
_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/_-")

# P-values are bucketed on a log2 scale with this many levels per bit, down to 2^-50.
_LEVELS_PER_BIT = 8
_MAX_LEVEL = 50 * _LEVELS_PER_BIT

# Normal tail approximation (Abramowitz and Stegun 26.2.17): scale and coefficients b1 to b5.
_TAIL_SCALE = 0.2316419
_TAIL_SERIES = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def run_randomness_tests(value: Column) -> Column:
    """Return a struct of the string's ``stratum`` (encoding and length bucket) and ``p_value``.

    The three tests are combined using Simes' method, which allows for their dependence.
    """

    def run_tests(encoding: Column) -> Column:
        tests = (_uniformity_test, _runs_test, _serial_correlation_test)
        p_values = F.sort_array(F.array(*(test(value, encoding) for test in tests)))
        combined_p = F.array_min(
            F.transform(p_values, lambda p, rank: p * len(tests) / (rank + 1))
        )
        stratum = F.concat_ws("/", encoding["name"], F.floor(F.log2(F.length(value))))
        return F.struct(stratum.alias("stratum"), combined_p.alias("p_value"))

    return let(_infer_encoding(value), run_tests)


def rejection_cutoffs(results: DataFrame, fdr: float) -> dict[str, float]:
    """Return the largest rejected ``p_value`` per ``stratum`` at false discovery rate ``fdr``.

    Applies the Benjamini-Hochberg procedure to all rows. Statistical power grows with length, so
    each stratum is a separate family of tests. Strata with no rejections are omitted.
    """
    raw_level = -F.log2(F.greatest("p_value", F.lit(1e-300))) * _LEVELS_PER_BIT
    level = F.least(F.floor(raw_level), F.lit(_MAX_LEVEL))
    counts = results.groupBy(
        "stratum", F.pow(0.5, level / _LEVELS_PER_BIT).alias("bound")
    ).count()
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy("bound")) / F.sum(
        "count"
    ).over(window)
    significant = counts.withColumn("allowed", cumulative_fraction * fdr).where(
        "bound <= allowed"
    )
    return dict(significant.groupBy("stratum").agg(F.max("bound")).collect())


def _infer_encoding(value: Column) -> Column:
    """Return the narrowest matching encoding. Single-case ones require a digit and a letter."""
    candidates = []
    for name, alphabet in ENCODINGS.items():
        lookaheads = "" if _ALPHANUMERIC in alphabet else "(?=.*[0-9])(?=.*[A-Za-z])"
        class_probs = [
            len(set(alphabet) & set(chars)) / len(alphabet) for chars in _CHAR_CLASSES
        ]
        encoding = F.expr(f"""struct('{name}' AS name, '{alphabet}' AS alphabet,
                {sum(prob**2 for prob in class_probs)}D AS two_alike,
                {sum(prob**3 for prob in class_probs)}D AS three_alike)""")
        candidates.append(F.when(value.rlike(f"^{lookaheads}[{alphabet}]+$"), encoding))
    return F.coalesce(*candidates)


def _uniformity_test(value: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared p-value for symbol counts (Wilson-Hilferty approximation)."""
    length = F.length(value).cast("double")
    n_symbols = F.length(encoding["alphabet"])
    sum_of_squares = F.aggregate(
        F.split(encoding["alphabet"], ""),
        F.lit(0.0),
        lambda acc, symbol: acc + F.pow(length - F.length(F.replace(value, symbol)), 2),
    )
    chi2 = n_symbols * sum_of_squares / length - length
    variance = 2 * (1 - 1 / length) / (9 * (n_symbols - 1))
    return _normal_upper_tail(
        (F.cbrt(chi2 / (n_symbols - 1)) - 1 + variance) / F.sqrt(variance)
    )


def _runs_test(value: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the count of class changes (digit, upper, lower, symbol)."""
    n_changes = (
        F.regexp_count(value, F.lit("|".join(f"[{chars}]+" for chars in _CHAR_CLASSES)))
        - 1
    )
    n_pairs = F.length(value) - 1
    p_same_class = encoding["two_alike"]
    covariance = encoding["three_alike"] - p_same_class * p_same_class
    variance = (
        n_pairs * p_same_class * (1 - p_same_class) + 2 * (n_pairs - 1) * covariance
    )
    return 2 * _normal_upper_tail(
        F.abs(n_changes - n_pairs * (1 - p_same_class)) / F.sqrt(variance)
    )


def _serial_correlation_test(value: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of alphabet positions."""
    n_symbols = F.length(encoding["alphabet"])
    n_pairs = F.length(value) - 1
    mean = (n_symbols + 1) / 2
    stddev = F.sqrt((n_symbols * n_symbols - 1) / 12)
    z_scores = F.transform(
        F.split(value, ""),
        lambda symbol: (F.position(symbol, encoding["alphabet"]) - mean) / stddev,
    )

    def sum_lagged_products(z_scores: Column) -> Column:
        previous = F.slice(z_scores, 1, n_pairs)
        current = F.slice(z_scores, 2, n_pairs)
        products = F.zip_with(previous, current, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    return 2 * _normal_upper_tail(
        F.abs(let(z_scores, sum_lagged_products)) / F.sqrt(n_pairs)
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = F.lit(0.0)
        for coefficient in reversed(_TAIL_SERIES):
            series = (series + coefficient) * t
        tail_prob = series * F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, approximate_tail)
