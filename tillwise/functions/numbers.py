"""Exact rounding of money and ratios.

Reports round half away from zero from the exact value.  Doubles cannot do
that (23/160*100 is 14.374999... in binary), and decimal division rounds
once at its own scale before the final rounding.  ``round_ratio`` therefore
works on whole numbers: it scales numerator and denominator to integers
(cents for money) and rounds with one integer division, so the answer is
the exactly rounded ratio in any engine and at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_whole(c: Column, scale: int) -> Column:
    """``c`` times 10**scale as an integer-valued decimal(38,0), exact."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(_WHOLE)


def round_ratio(
    num: Column | str,
    den: Column | str,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    times: int = 1,
    places: int = 2,
    as_double: bool = True,
) -> Column:
    """``times * num / den`` rounded half away from zero to ``places``, as double.

    ``num_scale``/``den_scale`` are the decimal places the inputs carry (2 for
    money), so that ``num * 10**num_scale`` is a whole number.  NULL when
    either input is NULL or ``den`` is 0.  With ``as_double=False`` the
    result stays an exact ``decimal(38, places)`` for further exact work.
    """
    n = _as_whole(_col(num), num_scale)
    d = _as_whole(_col(den), den_scale)
    # value = times * n * 10**den_scale / (d * 10**num_scale)
    p = n * F.lit(times * 10 ** (den_scale + places)).cast(_WHOLE)
    q = d * F.lit(10**num_scale).cast(_WHOLE)
    top = F.abs(p) * 2 + F.abs(q)
    bottom = F.abs(q) * 2
    # exact floor(top / bottom): subtract the remainder, then divide evenly
    # (decimal(38,0) throughout, so no long overflow); the sign is a factor
    # rather than two branches, so the expression is not written twice
    whole = ((top - F.pmod(top, bottom)) / bottom).cast(_WHOLE)
    sign = F.when((p < 0) != (q < 0), F.lit(-1)).otherwise(F.lit(1)).cast(_WHOLE)
    exact = (whole * sign / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(q != 0, exact.cast("double") if as_double else exact)


def money(c: Column | str) -> Column:
    """A two-place decimal amount as double (already exact, so no rounding)."""
    return F.round(_col(c), 2).cast("double")


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero, then return it as double."""
    return F.round(_col(c), places).cast("double")


def ratio_sql(num: str, den: str, *, num_scale: int = 0, den_scale: int = 0, times: int = 1, places: int = 2) -> str:
    """DuckDB SQL text for ``round_ratio``: the same integer rounding on HUGEINT."""
    p = f"((({num}) * {10**num_scale})::HUGEINT * {times * 10 ** (den_scale + places)})"
    q = f"((({den}) * {10**den_scale})::HUGEINT * {10**num_scale})"
    mag = f"((2 * abs({p}) + abs({q})) // (2 * abs({q})))"
    return (
        f"(CASE WHEN {q} = 0 THEN NULL "
        f"ELSE (sign({p}) * sign({q}) * {mag})::DOUBLE / {10**places} END)"
    )
