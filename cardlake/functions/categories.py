"""Labelling rules: bands, groups and standardised codes, as ``Column -> Column``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.rules import Rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_gender(gender: Column | str, rules: Rules) -> Column:
    """``Male`` to ``M`` and ``Female`` to ``F``.

    As written only the exact words match and anything else is NULL. The
    corrected rules trim, ignore case, accept ``M``/``F`` and map other
    non-empty values to ``Other``.
    """
    g = _col(gender)
    if not rules.lenient_gender:
        return F.when(g == "Male", "M").when(g == "Female", "F")
    t = F.lower(F.trim(g))
    return (
        F.when(t.isin("male", "m"), "M")
        .when(t.isin("female", "f"), "F")
        .when(t != "", "Other")
    )


def credit_score_band(score: Column | str, rules: Rules) -> Column:
    """Credit score band, first match wins.

    As written: 670-739 ``Fair``, 740-7999 ``Good``, above 800 ``Excellent``
    (unreachable once ``Good`` has matched), otherwise, NULL included,
    ``Poor``. The corrected rules give 740-800 ``Good``, 801-850
    ``Excellent``, and NULL outside 300-850.
    """
    s = _col(score)
    if not rules.strict_credit_band:
        return (
            F.when(s.between(670, 739), "Fair")
            .when((s >= 740) & (s < 8000), "Good")
            .when(s > 800, "Excellent")
            .otherwise("Poor")
        )
    return (
        F.when(s.isNull() | ~s.between(300, 850), F.lit(None).cast("string"))
        .when(s < 670, "Poor")
        .when(s <= 739, "Fair")
        .when(s <= 800, "Good")
        .otherwise("Excellent")
    )


def card_type_category(card_type: Column | str) -> Column:
    """``Credit`` to ``Credit Card``, text starting ``Debit`` to ``Debit Card``, else ``Other``."""
    t = _col(card_type)
    return F.when(t == "Credit", "Credit Card").when(t.startswith("Debit"), "Debit Card").otherwise("Other")


# The four card brands kept as their own group; every other brand is 'Other Brand'.
KNOWN_BRANDS = ("Visa", "Mastercard", "Discover", "Amex")


def card_brand_category(brand: Column | str) -> Column:
    """The brand itself when it is exactly one of the known four, else ``Other Brand``."""
    b = _col(brand)
    return F.when(b.isin(*KNOWN_BRANDS), b).otherwise("Other Brand")


# Merchant category code groups: inclusive mcc ranges and their labels, first match wins.
MCC_GROUPS = (
    (5400, 5499, "Retail"),
    (5812, 5814, "Food"),
    (3000, 3299, "Travel"),
    (4814, 4899, "Telecom"),
)


def mcc_category(mcc: Column | str) -> Column:
    """Merchant category group of an mcc code; ``Other`` when no range holds it."""
    m = _col(mcc)
    expr = None
    for lo, hi, label in MCC_GROUPS:
        expr = F.when(m.between(lo, hi), label) if expr is None else expr.when(m.between(lo, hi), label)
    return expr.otherwise("Other")


# Error texts that mean "no error".
NO_ERROR_TOKENS = ("NULL", "N/A", "NA", "null")


def normalize_errors(errors: Column | str, rules: Rules) -> Column:
    """Standardised error reason, first match wins.

    NULL or a null token gives ``No Error``; text containing ``timeout``,
    ``decline`` or ``invalid`` gives ``Timeout Error``, ``Transaction Declined``
    or ``Invalid Entry``; any other text is kept. Matching is case-sensitive as
    written and ignores case under the corrected rules.
    """
    e = _col(errors)
    match = (lambda c, p: c.ilike(p)) if rules.ignore_error_case else (lambda c, p: c.like(p))
    return (
        F.when(e.isNull(), "No Error")
        .when(e.isin(*NO_ERROR_TOKENS), "No Error")
        .when(match(e, "%timeout%"), "Timeout Error")
        .when(match(e, "%decline%"), "Transaction Declined")
        .when(match(e, "%invalid%"), "Invalid Entry")
        .otherwise(e)
    )


def channel(use_card: Column | str, use_online: Column | str) -> Column:
    """Payment channel from the two channel flags: ``swipe``, ``online`` or ``other``."""
    return F.when(_col(use_card), "swipe").when(_col(use_online), "online").otherwise("other")


def age_band(age: Column | str) -> Column:
    """Age band of a user: ``<18``, ``18-29``, decades up to ``60-69``, then ``70+``."""
    a = _col(age)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 18, "<18")
        .when(a < 30, "18-29")
        .when(a < 40, "30-39")
        .when(a < 50, "40-49")
        .when(a < 60, "50-59")
        .when(a < 70, "60-69")
        .otherwise("70+")
    )


def debt_to_income_band(ratio: Column | str) -> Column:
    """Band of a debt-to-income ratio: ``<0.5``, ``0.5-1``, ``1-2`` or ``2+``."""
    r = _col(ratio)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r < 0.5, "<0.5")
        .when(r < 1, "0.5-1")
        .when(r < 2, "1-2")
        .otherwise("2+")
    )


# The three labelled date buckets of the range report, each label stating its own test.
RANGE_BUCKETS = (
    (">2010-01-01 to <2010-12-31", "2010-01-01", "2010-12-31"),
    (">2011-01-01 to <2011-12-31", "2011-01-01", "2011-12-31"),
)
EXACT_BUCKET = ("==2012-01-01", "2012-01-01")


def date_range_bucket(day: Column | str) -> Column:
    """Label of the date bucket holding ``day`` (ends excluded), NULL for any other day."""
    d = _col(day)
    expr = None
    for label, lo, hi in RANGE_BUCKETS:
        cond = (d > F.lit(lo).cast("date")) & (d < F.lit(hi).cast("date"))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    label, exact = EXACT_BUCKET
    return expr.when(d == F.lit(exact).cast("date"), label)
