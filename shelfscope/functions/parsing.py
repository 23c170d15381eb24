"""Parse scraped display text into typed values.

All functions map Columns to Columns with Spark built-ins only, so they stay
inside whole-stage code generation. A pattern that does not match yields
null (``regexp_extract`` gives '' and ``try_cast`` turns that into null).
Digits are ASCII; white space is Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns shared with the listing source (first match wins):
NUMBER_PATTERN = r"[\d,]+\.?\d*"          # prices, percent change
RATING_PATTERN = r"(\d+\.\d+|\d+)"        # "4.5 out of 5 stars"
COUNT_PATTERN = r"[\d,]+"                 # "1,234"
STRICT_PRICE_PATTERN = r"[\d,]+\.\d+"     # "$25" has no match
PRODUCT_ID_PATTERN = r"/dp/([A-Z0-9]{10})(?:/|$|\?)"
SESSION_ID_NAME_PATTERN = r"(?U)^[0-9]+\s+[0-9]+\s+[0-9]+"

SITE_ORIGIN = "https://www.shop.example"

WS_TRIM_PATTERN = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col_of(c), WS_TRIM_PATTERN, "")


def non_empty(c) -> Column:
    """Null for null or empty text."""
    c = col_of(c)
    return F.when(c != "", c)


def parse_number(c) -> Column:
    """First number in the text, commas dropped: '$1,299.99' -> 1299.99."""
    m = F.regexp_extract(col_of(c), NUMBER_PATTERN, 0)
    return F.regexp_replace(m, ",", "").try_cast("double")


def parse_rating(c) -> Column:
    """First decimal or integer: '4.5 out of 5 stars' -> 4.5."""
    return F.regexp_extract(col_of(c), RATING_PATTERN, 1).try_cast("double")


def parse_count(c) -> Column:
    """First run of digits and commas: '1,234' -> 1234, '1.2K' -> 1."""
    m = F.regexp_extract(col_of(c), COUNT_PATTERN, 0)
    return F.regexp_replace(m, ",", "").try_cast("long")


def parse_price_strict(c) -> Column:
    """Like parse_number but a decimal part is required: '$25' -> null."""
    m = F.regexp_extract(col_of(c), STRICT_PRICE_PATTERN, 0)
    return F.regexp_replace(m, ",", "").try_cast("double")


def parse_review_stars(c) -> Column:
    """'4.0 out of 5 stars' -> 4.0; text without 'out of 5' -> null."""
    c = col_of(c)
    head = strip_ws(F.substring_index(c, "out of", 1))
    return F.when(c.contains("out of 5"), head.try_cast("double"))


def normalize_product_id(c) -> Column:
    """The 10-character id after '/dp/' (followed by '/', '?' or the end), else the text."""
    c = col_of(c)
    return F.coalesce(non_empty(F.regexp_extract(c, PRODUCT_ID_PATTERN, 1)), non_empty(c))


def product_id_from_url(c) -> Column:
    """The 10 [A-Z0-9] characters right after the first '/dp/', else null."""
    c = col_of(c)
    at = F.instr(c, "/dp/")
    after = F.when(at > 0, F.substring(c, at + 4, 10))
    return F.when(after.rlike("^[A-Z0-9]{10}$"), after)


def product_id_from_path(c) -> Column:
    """The path segment after the first 'dp' segment, else 'Unknown'."""
    parts = F.split(col_of(c), "/")
    idx = F.array_position(parts, "dp")
    return F.coalesce(F.when(idx > 0, F.try_element_at(parts, (idx + 1).cast("int"))), F.lit("Unknown"))


def absolute_url(c, origin: str = SITE_ORIGIN) -> Column:
    """Prefix the site origin to links that start with '/'; empty is null."""
    c = non_empty(col_of(c))
    return F.when(c.startswith("/"), F.concat(F.lit(origin), c)).otherwise(c)


def python_title(c) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the others."""
    pieces = F.split(col_of(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                               F.lower(F.substring(p, 2, 1 << 30)))), "")


def name_from_url(c) -> Column:
    """Product name from a link: last path part (or the one before a 'ref=' part),
    query cut, hyphens to spaces, title-cased; null unless the link has more than 3 parts."""
    parts = F.split(col_of(c), "/")
    n = F.size(parts)
    last = F.element_at(parts, -1)
    part = F.when(last.startswith("ref="), F.element_at(parts, -2)).otherwise(last)
    part = F.substring_index(part, "?", 1)
    return F.when(n > 3, python_title(F.translate(part, "-", " ")))


def discount_percent(price, original) -> Column:
    """(original - price) / original * 100, rounded half-even to 2 places."""
    price, original = col_of(price), col_of(original)
    raw = (original - price) / original * 100
    return F.when(original > 0, F.rint(raw * 100) / 100)


def round_half_even(c, places: int = 2) -> Column:
    scale = 10 ** places
    return F.rint(col_of(c) * scale) / scale


def is_session_id_name(c) -> Column:
    """Names that start with three digit runs, e.g. '123 4567890 1234567'."""
    return col_of(c).rlike(SESSION_ID_NAME_PATTERN)


def search_query(name, category) -> Column:
    """Search text of the first three name words plus the category, joined by '+'."""
    words = F.slice(F.split(strip_ws(col_of(name)), r"(?U)\s+"), 1, 3)
    return F.replace(F.concat_ws(" ", F.array_join(words, " "), col_of(category)), F.lit(" "), F.lit("+"))


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(c)) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(3_600_000_000.0)


def review_page_url(product_id, origin: str = SITE_ORIGIN) -> Column:
    """Review-page address of a product."""
    return F.concat(F.lit(origin + "/product-reviews/"), col_of(product_id))


def category_product_key(category, product_id) -> Column:
    """'{category}_{product_id}': the key reviews and competitor samples are stored under."""
    return F.concat_ws("_", col_of(category), col_of(product_id))
