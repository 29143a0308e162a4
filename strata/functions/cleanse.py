"""Cleansing and conforming rules for the Silver layer.

Every rule is a ``Column -> Column`` function built from Spark built-ins, so it
runs inside whole-stage code generation with no Python on the data path.
``norm(x)`` is ``upper(trim(x))``; ``trim`` removes U+0020 spaces only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Marital status codes and their published labels.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes; full words are not accepted.
CRM_GENDER = {"F": "Female", "M": "Male"}
# ERP gender codes and words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes that are standardised; other values pass through untouched.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

NOT_AVAILABLE = "N/A"
UNKNOWN = "UNKNOWN"
KEY_PREFIX = "NAS"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnOrName) -> Column:
    """Trimmed of outer spaces and upper-cased."""
    return F.upper(F.trim(col(c)))


def decode(c: ColumnOrName, codes: Mapping[str, str], default: str | Column | None = NOT_AVAILABLE) -> Column:
    """Map ``norm(c)`` through a code table; anything else (NULL too) gets ``default``."""
    n = norm(c)
    out = None
    for code, label in codes.items():
        out = (F.when if out is None else out.when)(n == F.lit(code), F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def decode_marital_status(c: ColumnOrName) -> Column:
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c: ColumnOrName) -> Column:
    return decode(c, CRM_GENDER)


def decode_erp_gender(c: ColumnOrName) -> Column:
    return decode(c, ERP_GENDER)


def decode_product_line(c: ColumnOrName) -> Column:
    return decode(c, PRODUCT_LINE)


def standardize_country(c: ColumnOrName) -> Column:
    """Codes become names, blank or NULL becomes N/A, and any other value is
    returned exactly as it came (untrimmed, case kept)."""
    c = col(c)
    n = norm(c)
    out = None
    for code, label in COUNTRY_CODES.items():
        out = (F.when if out is None else out.when)(n == F.lit(code), F.lit(label))
    return out.when(n.isNull() | (n == F.lit("")), F.lit(NOT_AVAILABLE)).otherwise(c)


def category_id(prd_key: ColumnOrName) -> Column:
    """Characters 1-5 of the full product key, with '-' changed to '_'."""
    return F.replace(F.substring(col(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def short_product_key(prd_key: ColumnOrName) -> Column:
    """The full product key from its seventh character on ('' when shorter)."""
    return F.substr(col(prd_key), F.lit(7))


def default_cost(cost_text: ColumnOrName, strict: bool = True) -> Column:
    """Cost text as DECIMAL(18,4); NULL becomes 0, negatives stay.

    Strict mode fails the job on non-numeric text; lenient mode reads it as NULL
    (and so as 0).
    """
    return F.coalesce(to_decimal(cost_text, strict), F.lit(0).cast("decimal(18,4)"))


def to_decimal(text: ColumnOrName, strict: bool = True) -> Column:
    c = col(text)
    return c.cast("decimal(18,4)") if strict else c.try_cast("decimal(18,4)")


def strip_key_prefix(c: ColumnOrName, prefix: str = KEY_PREFIX) -> Column:
    """Remove one leading prefix, case-sensitive, nothing trimmed."""
    c = col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_key_separators(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every separator character; nothing trimmed."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def default_unknown(c: ColumnOrName) -> Column:
    return F.coalesce(col(c), F.lit(UNKNOWN))


def resolve_gender(crm: ColumnOrName, erp: ColumnOrName) -> Column:
    """The CRM value unless it is N/A; then the ERP value; then N/A."""
    crm, erp = col(crm), col(erp)
    return F.when(crm != F.lit(NOT_AVAILABLE), crm).otherwise(F.coalesce(erp, F.lit(NOT_AVAILABLE)))


def as_of_date(as_of: dt.date | str | Column | None) -> Column:
    """A reference date as a Column; ``None`` means the run date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def null_future_date(d: ColumnOrName, as_of: dt.date | str | Column | None = None) -> Column:
    """NULL when the date is after ``as_of``; ``as_of`` itself and old dates stay."""
    d = col(d)
    return F.when(d <= as_of_date(as_of), d)


def repair_sales(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales becomes quantity * |price| when it is NULL, not positive, or differs
    from that product. A comparison with NULL does not trigger. Exact, 64-bit."""
    s, q, p = (col(x).cast("bigint") for x in (sales, quantity, price))
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s).cast("decimal(18,4)")


def repair_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Price becomes raw sales div quantity (truncated toward zero) when it is
    NULL or not positive; NULL when quantity is 0 or NULL."""
    s, q, p = (col(x).cast("bigint") for x in (sales, quantity, price))
    derived = int_div(s, F.nullif(q, F.lit(0).cast("bigint")))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p).cast("decimal(18,4)")


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact on 64 bits."""
    return F.call_function("div", a, b)
