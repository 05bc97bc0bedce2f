"""Rule flags, currency conversion, the risk score and the fraud label.

All are Column expressions, so they stay inside whole-stage code generation
and serve batch jobs and streaming micro-batches alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_map(rates: Mapping[str, float]) -> Column:
    """A literal currency -> rate map; tiny and folded into the plan as a constant."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in rates.items()))


def usd_rate(currency: Column | str, rates: Mapping[str, float]) -> Column:
    """The known rate of an exact currency code, NULL when unknown or NULL."""
    return F.try_element_at(rate_map(rates), _col(currency))


def to_usd(amount: Column | str, currency: Column | str, rates: Mapping[str, float]) -> Column:
    """Amount in USD; an unknown or NULL currency passes the amount unchanged."""
    return _col(amount) * F.coalesce(usd_rate(currency, rates), F.lit(1.0))


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def is_high_value(amount: Column | str, limit: float) -> Column:
    """Strictly above the limit; NULL and NaN amounts give 0."""
    a = _col(amount)
    return flag((a > F.lit(limit)) & ~F.isnan(a))


def is_foreign(currency: Column | str, country: Column | str,
               home: str = "USD", domestic: Iterable[str] = ("USA", "UK")) -> Column:
    """Non-home currency and non-domestic country; a NULL in either gives 0."""
    return flag((_col(currency) != F.lit(home)) & ~_col(country).isin(*domestic))


def is_rapid(count: Column | str, limit: int) -> Column:
    """Window count strictly above the limit; NULL count stays NULL."""
    c = _col(count)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(flag(c > F.lit(limit)))


def is_new_merchant(count: Column | str) -> Column:
    """The user-merchant pair occurs at most once in scope; NULL count gives 0."""
    return flag(_col(count) <= F.lit(1))


def is_amount_anomaly(amount: Column | str, mean: Column | str, std: Column | str,
                      k: float = 3.0) -> Column:
    """One-sided: amount above mean + k * std; a NULL statistic gives 0, and so do equal amounts,
    whose mean may be a rounding error below them."""
    return flag((_col(std) > 0) & (_col(amount) > _col(mean) + F.lit(k) * _col(std)))


def risk_score(flags: Iterable[Column | str]) -> Column:
    """Unweighted sum of 0/1 flags; NULL when any flag is NULL."""
    cols = [_col(f) for f in flags]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("int")


def fraud_label(score: Column | str, min_score: int) -> Column:
    """1 when the score reaches ``min_score``, NULL for a NULL score."""
    return (_col(score) >= F.lit(min_score)).cast("int")


def indicator(col: Column | str, value: str) -> Column:
    """1 when the text equals ``value`` exactly, else 0."""
    return flag(_col(col) == F.lit(value))


def apply_threshold(prob: Column | str, threshold: float) -> Column:
    """Predicted class: 1 when the probability reaches the threshold."""
    return (_col(prob) >= F.lit(threshold)).cast("int")
