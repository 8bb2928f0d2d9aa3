"""Column expressions that read export text into typed values.

Every function maps a ``Column`` to a ``Column`` built from Spark's own SQL
functions, so the parsing runs inside whole-stage code generation and never
leaves the JVM.  Unreadable text becomes NULL (or the documented default) via
``try_*`` functions and regular-expression guards; nothing raises under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export date styles, tried in this order; the first that reads the whole text wins.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

# A plain decimal number: optional minus sign, digits, optional fraction.
_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?$"
# A staff code that is a number: optional sign, digits, optional fraction.
_NUMERIC_CODE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Leading and trailing white space, including no-break spaces.
_EDGE_SPACE = r"^[\s\u00a0]+|[\s\u00a0]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of every kind (``trim`` removes only blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_US_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def sale_timestamp(c: Column | str) -> Column:
    """Sale time from export text in one of ``DATE_FORMATS``; bad text is NULL.

    Date-only values fall at midnight.  The text's shape picks the format and a
    single cast reads it (an impossible day or hour gives NULL), instead of
    trying each format in turn: a failed format parse costs an exception per row.
    """
    t = F.trim(_col(c))
    us = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2))
    return (F.when(t.rlike(_ISO_SHAPE), t.try_cast("timestamp_ntz"))
            .when(t.rlike(_US_SHAPE), us.try_cast("timestamp_ntz")))


def decimal_or_null(c: Column | str, strip_commas: bool = True) -> Column:
    """A decimal(18,4) when the text is a plain decimal number, else NULL.

    With ``strip_commas`` thousands separators are removed first, so
    ``'1,250.00'`` reads as 1250 while ``'1.234.50'`` stays unreadable.
    """
    t = _col(c)
    if strip_commas:
        t = F.regexp_replace(t, ",", "")
    t = F.trim(t)
    return F.when(t.rlike(_AMOUNT), t.try_cast("decimal(18,4)"))


def line_price(c: Column | str) -> Column:
    """Line total: unreadable or missing text scores as 0; returns stay negative."""
    return F.coalesce(decimal_or_null(c), F.lit(0).cast("decimal(18,4)"))


def line_qty(c: Column | str) -> Column:
    """Units on the line: unreadable or missing text counts as 1."""
    return F.coalesce(decimal_or_null(c), F.lit(1).cast("decimal(18,4)"))


def sheet_number(c: Column | str) -> Column:
    """A side-sheet number read as double; commas are not removed, so '1,200' is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_AMOUNT), t.try_cast("double"))


def canonical_code(c: Column | str, null_as: str | None = "N/A") -> Column:
    """One spelling per staff code: numeric text becomes its truncated integer.

    ``0101``, ``101.0`` and ``101.9`` all give ``101``; other text is kept as is.
    NULL gives ``null_as`` (``N/A`` for sales lines, NULL for sheet codes).
    """
    raw = _col(c)
    t = F.trim(raw)
    digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9]+)", 1), "^0+", "")
    whole = F.when(digits == "", F.lit("0")).otherwise(digits)
    signed = F.when(t.startswith("-") & (whole != "0"), F.concat(F.lit("-"), whole)).otherwise(whole)
    code = F.when(t.rlike(_NUMERIC_CODE), signed).otherwise(raw)
    if null_as is None:
        return code
    return F.coalesce(code, F.lit(null_as))


# Job names by title keyword, in match order: the first rule whose keyword the
# stripped title contains decides.  English keywords ignore case; Arabic ones
# match exactly.
JOB_RULES = (
    (("مساعد صيدلي",), (), "Pharmacy Assistant"),
    (("صيدلي",), (), "Pharmacist"),
    (("مدير فتر",), ("shift manager",), "Shift Manager"),
    (("مدير",), ("branch manager",), "Branch Manager"),
    (("كاشير",), (), "Cashier"),
    (("تجميل",), (), "Cosmetics Specialist"),
    (("دليفري",), ("delivery",), "Delivery"),
    (("عامل",), (), "Worker"),
    (("محاسب",), (), "Accountant"),
)


def normalize_job(c: Column | str, rules=JOB_RULES) -> Column:
    """The chain's job name for a free-text title; NULL is ``Unknown``, no match keeps the text."""
    raw = _col(c)
    t = strip_space(raw)
    low = F.lower(t)
    expr = None
    for arabic, english, job in rules:
        cond = None
        for k in arabic:
            term = t.contains(k)
            cond = term if cond is None else cond | term
        for k in english:
            term = low.contains(k)
            cond = term if cond is None else cond | term
        expr = F.when(cond, job) if expr is None else expr.when(cond, job)
    return F.when(raw.isNull(), F.lit("Unknown")).otherwise(expr.otherwise(t))


SHIFTS = ("Evening Shift", "Morning Shift", "Night Shift", "Random")


def sale_hour(c: Column | str) -> Column:
    """Integer hour of a time-of-sale text, or NULL when it cannot be read.

    Text with a colon gives the whole integer before the first colon (``3:00 PM``
    is 3); other text is read as a number and truncated toward zero (``7.99`` is 7).
    """
    t = strip_space(_col(c))
    head = F.trim(F.substring_index(t, ":", 1))
    from_colon = F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("bigint"))
    from_number = F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"),
                         F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
    return F.when(t.contains(":"), from_colon).otherwise(from_number)


def shift_of_hour(h: Column) -> Column:
    """Work shift of an integer hour: 0-7 Night, 8-15 Morning, any other hour Evening."""
    return (F.when(h.isNull(), F.lit("Random"))
            .when((h >= 0) & (h <= 7), F.lit("Night Shift"))
            .when((h >= 8) & (h <= 15), F.lit("Morning Shift"))
            .otherwise(F.lit("Evening Shift")))


def classify_shift(c: Column | str) -> Column:
    """Work shift of a time-of-sale text; unreadable text is ``Random``."""
    return shift_of_hour(sale_hour(c))


def customer_group_key(c: Column | str) -> Column:
    """Upper-cased customer group; a missing group is a regular sale."""
    return F.coalesce(F.upper(_col(c)), F.lit("REGULAR"))


def channel_flags(grp: Column) -> dict[str, Column]:
    """Overlapping channel membership of an upper-cased group label.

    A label can name several channels (``INSURANCE DELIVERY`` is both); a line in
    none of delivery, digital and insurance is regular.
    """
    delivery = grp.contains("DELIVERY")
    digital = grp.contains("DIGITAL") | grp.contains("MARKET")
    insurance = grp.contains("INSURANCE")
    regular = ~(delivery | digital | insurance)
    return {"REGULAR": regular, "DELIVERY": delivery, "DIGITAL": digital, "INSURANCE": insurance}


def is_real_item(desc: Column | str) -> Column:
    """A line that is not a delivery fee; a missing description counts as a real item."""
    d = _col(desc)
    return d.isNull() | ~F.upper(d).contains("DELIVERY FEES")


def growth_pct(p1: Column, p2: Column) -> Column:
    """Percentage change from p1 to p2; 100 when only p2 is positive, 0 when neither is."""
    return (F.when(p1 > 0, (p2 - p1).cast("double") / p1 * 100.0)
            .when(p2 > 0, F.lit(100.0))
            .otherwise(F.lit(0.0)))
