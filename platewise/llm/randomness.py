"""Statistical tests for whether a token was drawn at random from its alphabet, as column expressions.

Each test returns a p-value that is uniform for random tokens and small for words and identifiers:
chi-squared tests of uniformity between and within character classes, a runs test, and a
serial correlation test (Knuth, The Art of Computer Programming, section 3.3.2).
"""

import math
import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.llm.expressions import let, total

# Order is irrelevant for random letters. Frequency order puts most of a word in one half, giving it too few runs.
_LETTERS_BY_FREQUENCY = "ETAOINSHRDLCUMWFGYPBVKJXQZ"

# Alphabets of common key encodings, smallest first. Single-case encodings are normalized to upper case.
ALPHABETS = {
    "hex": digits + "ABCDEF",
    "base26": _LETTERS_BY_FREQUENCY,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
}

_CHAR_CLASSES = "[0-9]", "[A-Z]", "[a-z]", "[+/]"

# A letters-only alphabet would have a single class, so split it into vowels, common consonants and the rest.
_LETTER_CLASSES = "[AEIOU]", "[DHLNRST]", "[BCFGJKMPQV-Z]"

# Scale and coefficients of the erfc approximation 7.1.25 in Abramowitz and Stegun.
_ERFC_SCALE = 0.47047
_ERFC_TERMS = (0.3480242, -0.0958798, 0.7478556)


def normalize_token(token: Column) -> Column:
    """Map a token to ``ALPHABETS`` characters: replace URL-safe symbols and upper-case single-case alphanumerics."""
    upper = F.translate(token, ascii_lowercase, ascii_uppercase)
    return F.when(token.rlike(r"\A[a-z0-9]*\z"), upper).otherwise(
        F.translate(token, "-_", "+/")
    )


def infer_alphabet(normalized: Column) -> Column:
    """Return the smallest alphabet that covers a token from ``normalize_token``, or null if none does."""
    return F.coalesce(
        *(
            F.when(F.btrim(normalized, F.lit(chars)) == "", chars)
            for chars in ALPHABETS.values()
        )
    )


def _two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal z-score."""

    def erfc(x: Column) -> Column:
        terms = (
            coeff * F.pow(1 + _ERFC_SCALE * x, -power)
            for power, coeff in enumerate(_ERFC_TERMS, 1)
        )
        return reduce(operator.add, terms) * F.exp(-x * x)

    return let(F.abs(z) / math.sqrt(2), erfc)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    z_score = (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    return let(z_score, lambda z: 0.5 - F.signum(z) * (1 - _two_sided_p_value(z)) / 2)


def _uniformity_p_values(token: Column, alphabet: Column) -> Column:
    """Return p-values for the independent between-class and within-class components of the chi-squared statistic."""
    n, k = F.length(token), F.length(alphabet)

    def squared_count(char: Column) -> Column:
        return F.pow(n - F.length(F.replace(token, char)), 2).cast("bigint")

    def class_term(pattern: Column) -> Column:
        return F.pow(F.regexp_count(token, pattern), 2) / F.greatest(
            F.regexp_count(alphabet, pattern), F.lit(1)
        )

    def class_p_values(patterns: tuple[str, ...]) -> Column:
        between_chi2 = (
            reduce(operator.add, (class_term(F.lit(pattern)) for pattern in patterns))
            / n
            * k
            - n
        )
        n_classes = reduce(
            operator.add, (alphabet.rlike(pattern).cast("int") for pattern in patterns)
        )
        return let(
            between_chi2,
            lambda chi2: F.array(
                _chi_squared_tail(chi2, n_classes - 1),
                _chi_squared_tail(total_chi2 - chi2, k - n_classes),
            ),
        )

    total_chi2 = total(F.transform(F.split(alphabet, ""), squared_count)) / n * k - n
    return F.when(
        alphabet == _LETTERS_BY_FREQUENCY, class_p_values(_LETTER_CLASSES)
    ).otherwise(class_p_values(_CHAR_CLASSES))


def _independence_p_values(token: Column, alphabet: Column) -> Column:
    """Return p-values for the runs test (above and below the alphabet's midpoint) and lag-1 serial correlation."""
    k = F.length(alphabet)
    n_pairs = F.length(token) - 1

    def standardize(char: Column) -> Column:
        return (F.instr(alphabet, char) - (k + 1) / 2) / F.sqrt((k * k - 1) / 12)

    def to_p_values(products: Column) -> Column:
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        covariance = F.aggregate(
            products, F.lit(0.0), lambda acc, product: acc + product
        )
        return F.transform(
            F.array(2.0 * sign_changes - n_pairs, covariance),
            lambda x: _two_sided_p_value(x / F.sqrt(n_pairs)),
        )

    def adjacent_products(values: Column) -> Column:
        return F.zip_with(
            F.slice(values, 1, n_pairs),
            F.slice(values, 2, n_pairs),
            lambda left, right: left * right,
        )

    return let(
        let(F.transform(F.split(token, ""), standardize), adjacent_products),
        to_p_values,
    )


def p_values(token: Column, alphabet: Column) -> Column:
    """Return p-values for between-class uniformity, within-class uniformity, runs and serial correlation.

    The token must have at least two characters.
    """
    return F.concat(
        _uniformity_p_values(token, alphabet), _independence_p_values(token, alphabet)
    )


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Combine the four ``p_values`` with Fisher's method. Small values indicate a non-random token."""
    neg_log_sum = F.aggregate(
        p_values(token, alphabet),
        F.lit(0.0),
        lambda acc, p: acc - F.log(F.greatest(p, F.lit(1e-300))),
    )
    return let(neg_log_sum, lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))
