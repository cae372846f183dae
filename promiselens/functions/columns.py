"""Reusable Column expressions.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation and never call
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # a cast alone would take a line break at the end, too


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with surrounding spaces removed (null stays null)."""
    return F.trim(_col(c))


def clean_date(c) -> Column:
    """Parse text as a strict ``yyyy-MM-dd`` calendar date after trimming spaces.

    Anything else (other layouts, a time part, "TBD", impossible days such as
    2026-02-31, empty text) becomes null instead of failing the job.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def digits_only(c, n: int) -> Column:
    """True when the trimmed text is exactly ``n`` ASCII digits (null -> false)."""
    return F.coalesce(F.trim(_col(c)).rlike(f"^[0-9]{{{n}}}$"), F.lit(False))


def sha256_hex(*parts) -> Column:
    """Lower-case SHA-256 hex of the parts joined with '|' (parts must be non-null)."""
    cols = [_col(p).cast("string") for p in parts]
    joined = cols[0] if len(cols) == 1 else F.concat_ws("|", *cols)
    return F.sha2(joined, 256)


def stable_hash_int(*parts) -> Column:
    """Deterministic 48-bit integer: the first 12 hex digits of SHA-256 of 'a|b|...'.

    Unlike ``hash()``/``xxhash64`` it is a documented, engine-independent value,
    so identifiers derived from it match on any cluster and in any other tool.
    """
    return F.conv(F.substring(sha256_hex(*parts), 1, 12), 16, 10).cast("bigint")


def title_case(c) -> Column:
    """Capitalise the first letter after every non-letter and lower-case the rest.

    ``k.v.rangareddy`` -> ``K.V.Rangareddy`` (``initcap`` alone only looks at spaces).
    ``initcap`` does for letters and spaces. Any other text is split into runs of letters and single non-letters; each
    piece is capitalised and the pieces are joined again.
    """
    text = F.lower(_col(c))
    pieces = F.split(text, r"(?<=[^\p{L}])|(?=[^\p{L}])")
    joined = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.when(text.rlike(r"^[\p{L} ]*\z"), F.initcap(text)).otherwise(joined)


def round_half_even(c, scale: int) -> Column:
    """Banker's rounding on a double (matches Python's ``round`` and DuckDB ``round_even``)."""
    return F.bround(_col(c).cast("double"), scale)


def ratio(num, den) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def pct(num, den, scale: int = 1) -> Column:
    """100 * num / den rounded half-even; null when the denominator is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, F.bround(F.lit(100.0) * n.cast("double") / d.cast("double"), scale))


def norm_two_sided_p(z) -> Column:
    """Two-sided standard-normal tail probability P(|Z| >= |z|).

    Uses the Abramowitz-Stegun 7.1.26 approximation of erf (absolute error
    below 1.5e-7): P = erfc(|z|/sqrt(2)) = poly(t) * exp(-x^2).
    """
    # Abramowitz & Stegun 7.1.26 coefficients: p, then a1..a5.
    p, a1, a2, a3, a4, a5 = 0.3275911, 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    x = F.abs(_col(z)) / F.lit(2.0 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * x)
    poly = t * (F.lit(a1) + t * (F.lit(a2) + t * (F.lit(a3) + t * (F.lit(a4) + t * F.lit(a5)))))
    return poly * F.exp(-x * x)


def text_list(*items: tuple) -> Column:
    """Array of the labels whose condition holds, in the given order.

    ``items`` are ``(condition, label)`` pairs; a null condition counts as false.
    """
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for cond, label in items]),
        lambda x: x.isNotNull(),
    )


def mean_half_even(units_sum, n, scale: int) -> Column:
    """Exact mean of values that carry ``scale`` decimals, rounded half-even to ``scale``.

    ``units_sum`` is the sum of the values in units of 10^-scale (an integer),
    so the division and the tie-break happen in integer arithmetic and do not
    depend on the order in which partial sums were combined.
    """
    s, d = _col(units_sum).cast("bigint"), _col(n).cast("bigint")
    q = F.floor(s / d).cast("bigint")
    r = s - q * d
    rounded = F.when(r * 2 > d, q + 1).when(r * 2 < d, q).otherwise(F.when(q % 2 == 0, q).otherwise(q + 1))
    return F.when(d > 0, rounded.cast("double") / F.lit(10.0 ** scale))


def figures(**values: Column) -> Column:
    """The known values with their names, such as "days left 2, risk pct 71.5"."""
    return F.concat_ws(", ", *(F.concat(F.lit(name.replace("_", " ") + " "), value.cast("string")) for name, value in values.items()))
