"""Filter predicates as boolean columns.

Every predicate returns a ``Column`` so callers combine them with ``&``, ``|``
and ``~`` and Catalyst can reorder, push down and prune. Rules shared by all
of them: a missing value never matches, and a multi-valued field matches when
any of its values does.

Scalar comparisons are left bare (no ``coalesce``) so Spark pushes them into
the Parquet scan; a null comparison is already "no match" inside ``where``.
Array predicates use higher-order functions, which may return null, so they
are wrapped in ``coalesce(..., false)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term(c: Column | str, value) -> Column:
    """Exact equality on a keyword, number or boolean field."""
    return _col(c) == F.lit(value)


def terms(c: Column | str, values: Iterable) -> Column:
    """The value is one of ``values``, compared exactly."""
    return _col(c).isin(list(values))


def terms_any(arr: Column | str, values: Iterable) -> Column:
    """Some element of a multi-valued field is one of ``values``."""
    lit = F.array(*[F.lit(v) for v in values])
    return F.coalesce(F.arrays_overlap(_col(arr), lit), F.lit(False))


def value_range(
    c: Column | str, *, gt=None, gte=None, lt=None, lte=None
) -> Column:
    """Open, closed or one-sided range; bounds left as ``None`` are open."""
    col = _col(c)
    cond = col.isNotNull()
    if gt is not None:
        cond = cond & (col > F.lit(gt))
    if gte is not None:
        cond = cond & (col >= F.lit(gte))
    if lt is not None:
        cond = cond & (col < F.lit(lt))
    if lte is not None:
        cond = cond & (col <= F.lit(lte))
    return cond


def between(c: Column | str, low, high) -> Column:
    """Inclusive range, pushed down to the scan for plain columns."""
    return _col(c).between(F.lit(low), F.lit(high))


def keyword_range(c: Column | str, low: str, high: str) -> Column:
    """Inclusive range on a keyword in code-point text order.

    Spark compares UTF-8 bytes, which orders like Unicode code points.
    """
    return _col(c).between(F.lit(str(low)), F.lit(str(high)))


def exists(c: Column | str) -> Column:
    """The field has a value: ``""`` counts, null does not."""
    return _col(c).isNotNull()


def exists_in_array(arr: Column | str) -> Column:
    """A multi-valued field has at least one non-null value."""
    return F.coalesce(F.exists(_col(arr), lambda x: x.isNotNull()), F.lit(False))


def compare_fields(a: Column | str, b: Column | str) -> Column:
    """Two fields of the same row differ; a null on either side fails."""
    return _col(a) != _col(b)


def single_valued(arr: Column | str) -> Column:
    """All non-null values of an array are equal (also for none or one).

    A null array counts as empty.
    """
    a = F.coalesce(_col(arr), F.array())
    return F.size(F.array_distinct(F.array_compact(a))) <= 1


def any_element(arr: Column | str, pred: Callable[[Column], Column]) -> Column:
    """Some element of an array satisfies ``pred``; null or empty never does."""
    return F.coalesce(F.exists(_col(arr), pred), F.lit(False))


def nested(arr: Column | str, pred: Callable[[Column], Column]) -> Column:
    """A parent matches when **one** child satisfies the whole ``pred``.

    Unlike :func:`object_path`, every condition inside ``pred`` is tested on
    the same element, so conditions met by two different children do not
    match. The parent is kept once, with no explode.
    """
    return any_element(arr, pred)


def count_elements(arr: Column | str, pred: Callable[[Column], Column]) -> Column:
    """How many elements of an array satisfy ``pred`` (0 for null)."""
    return F.size(F.filter(F.coalesce(_col(arr), F.array()), lambda x: F.coalesce(pred(x), F.lit(False))))


def object_path(arr: Column | str, field: str, pred: Callable[[Column], Column]) -> Column:
    """A dotted path through an array of structs matches when any value does.

    Each call stands alone, so two clauses on one path may be met by different
    elements.
    """
    return any_element(arr, lambda x: pred(x[field]))


# Dotted IPv4 address: four decimal numbers 0..255, no leading zeros, no spaces.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = r"\A" + _OCTET + r"(?:\." + _OCTET + r"){3}\z"


def ipv4_number(c: Column | str) -> Column:
    """The 32-bit number of a dotted IPv4 address, or null if malformed."""
    col = _col(c)
    parts = F.split(col, r"\.")
    number = (
        parts.getItem(0).cast("long") * F.lit(16777216)
        + parts.getItem(1).cast("long") * F.lit(65536)
        + parts.getItem(2).cast("long") * F.lit(256)
        + parts.getItem(3).cast("long")
    )
    return F.when(col.rlike(IPV4_PATTERN), number)


def ipv4_literal(address: str) -> int:
    """Number of an IPv4 address given as a Python string."""
    a, b, c, d = (int(x) for x in address.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def ip_range(c: Column | str, low: str, high: str) -> Column:
    """The address lies in the inclusive range, compared as numbers."""
    return ipv4_number(c).between(F.lit(ipv4_literal(low)), F.lit(ipv4_literal(high)))
