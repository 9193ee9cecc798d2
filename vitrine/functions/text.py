"""Column expressions for cleaning catalog, customer and purchase text.

Every function takes and returns a ``Column`` so it stays inside Spark's
generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's ``str.strip`` sees it: Unicode
# white space plus the four information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_ANY_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def strip(col: Column | str) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.regexp_replace(_as_col(col), _EDGE_SPACE, "")


def clean_text(col: Column | str) -> Column:
    """Strip surrounding white space; an empty result becomes null."""
    return F.nullif(strip(col), F.lit(""))


def collapse_whitespace(col: Column | str) -> Column:
    """Collapse every run of white space to one space and strip the ends."""
    return strip(F.regexp_replace(_as_col(col), _ANY_SPACE_RUN, " "))


def canonical_product_id(col: Column | str) -> Column:
    """Canonical 10-digit product id of a raw article id.

    Strip, delete every literal ``.0``, delete every non-digit, map empty to
    null and left-pad with zeros to 10 characters when shorter (longer ids
    are kept whole, never truncated).
    """
    digits = F.regexp_replace(F.replace(strip(col), F.lit(".0"), F.lit("")), r"(?U)\D", "")
    digits = F.nullif(digits, F.lit(""))
    return F.when(F.length(digits) < 10, F.lpad(digits, 10, "0")).otherwise(digits)


def normalize_category(col: Column | str, unknown: str = "UNKNOWN") -> Column:
    """Stripped, upper-cased category; null or empty becomes ``unknown``."""
    return F.coalesce(F.upper(clean_text(col)), F.lit(unknown))


def clean_age(col: Column | str, low: float = 13.0, high: float = 100.0) -> Column:
    """Numeric age kept only when ``low <= age <= high``; else null."""
    age = F.when(strip(col).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), _try_double(strip(col)))
    return F.when(age.between(low, high), age)


def parse_day(col: Column | str) -> Column:
    """Zone-less midnight timestamp of a strict ``YYYY-MM-DD`` string, else null."""
    text = _as_col(col)
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    day = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.when(valid, day.cast("timestamp_ntz"))


def parse_price(col: Column | str) -> Column:
    """Decimal number with ``.`` as separator, stored as float; else null."""
    text = strip(col)
    ok = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, _try_double(text).cast("float"))


def parse_channel(col: Column | str) -> Column:
    """Integer sales channel as tinyint, else null."""
    text = strip(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), _try_cast(text, "tinyint"))


def dedup_join(cols: list[Column], sep: str = " | ") -> Column:
    """Join stripped non-empty values, skipping case-insensitive repeats.

    The first spelling of a value wins; null when nothing remains. Written as
    one left fold (no nested lambdas) so plans stay cheap to optimise.
    """
    values = F.array(*[clean_text(c) for c in cols])
    empty = F.array().cast("array<string>")
    folded = F.aggregate(
        values,
        F.struct(empty.alias("seen"), empty.alias("kept")),
        lambda acc, v: F.when(
            v.isNull() | F.array_contains(acc["seen"], F.lower(v)), acc
        ).otherwise(
            F.struct(
                F.array_append(acc["seen"], F.lower(v)).alias("seen"),
                F.array_append(acc["kept"], v).alias("kept"),
            )
        ),
    )
    return F.nullif(F.array_join(folded["kept"], sep), F.lit(""))


def _try_double(col: Column) -> Column:
    return _try_cast(col, "double")


def _try_cast(col: Column, to: str) -> Column:
    return col.try_cast(to)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
