"""Column expressions for cleaning and modelling retail records.

Every function takes and returns a ``Column`` built from Spark's own
functions, so it runs inside whole-stage code generation; none is a Python
UDF. Inputs are text columns as they land, and all functions are safe under
ANSI mode (bad text gives null or a default, never an error).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marigold.functions import rules

ColumnOrName = Column | str

_DIGITS_ONLY = r"^[0-9]+\z"
# A plain decimal or exponent number, with optional sign and outer white space.
_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
# Optional minus, digits, optionally a dot and more digits.
_PLAIN_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits; null stays null."""
    return _col(c).rlike(_DIGITS_ONLY)


def parse_quantity(c: ColumnOrName) -> Column:
    """Quantity text as a double: outer white space ignored, decimal or
    exponent notation accepted; anything else (NaN, words, empty) is null."""
    c = _col(c)
    # Spark's cast from text trims outer white space itself.
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def is_positive_finite(c: ColumnOrName) -> Column:
    """True for a number above zero that is neither NaN nor infinite; false
    for null. Written with a single reference to ``c`` (1/c is positive only
    for positive finite c; 1/inf is 0, 1/NaN is NaN), so a parsed column
    inlined by the optimizer is evaluated once."""
    inverse = F.try_divide(F.lit(1.0), _col(c))
    return F.coalesce((inverse > F.lit(0.0)) & (inverse < F.lit(float("inf"))), F.lit(False))


def strip_weekday_prefix(c: ColumnOrName) -> Column:
    """Remove a leading weekday such as 'Tuesday, ' or 'Tue. '."""
    return F.regexp_replace(_col(c), rules.WEEKDAY_PREFIX, "")


def parse_date(c: ColumnOrName, formats: Sequence[tuple[str, str]]) -> Column:
    """First layout that matches the whole text as a real date; null when none
    does. ``formats`` pairs a Spark pattern with a regex the text must also
    match; consecutive layouts sharing a regex test it once."""
    c = _col(c)
    groups: list[tuple[str, list[Column]]] = []
    for pattern, shape in formats:
        if not groups or groups[-1][0] != shape:
            groups.append((shape, []))
        groups[-1][1].append(F.try_to_date(c, pattern))
    tries = [
        F.when(c.rlike(shape), parsed[0] if len(parsed) == 1 else F.coalesce(*parsed))
        for shape, parsed in groups
    ]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def parse_order_date(c: ColumnOrName, formats: Sequence[tuple[str, str]] = rules.ORDER_DATE_FORMATS) -> Column:
    """Order date text (optionally led by a weekday) as a date."""
    return parse_date(strip_weekday_prefix(c), formats)


def order_date_differs(c: ColumnOrName, old: Sequence[tuple[str, str]], new: Sequence[tuple[str, str]]) -> Column:
    """Whether order date text gives another date under the ``new`` formats than under
    the ``old``. Leading formats that both share can't tell them apart, so they are only
    tried on text for which the remaining ones differ."""
    shared = 0
    while shared < min(len(old), len(new)) and old[shared] == new[shared]:
        shared += 1

    def date(formats: Sequence[tuple[str, str]]) -> Column:
        return parse_order_date(c, formats) if formats else F.lit(None).cast("date")

    return ~date(old[shared:]).eqNullSafe(date(new[shared:])) & date(old[:shared]).isNull()


def parse_price_month(c: ColumnOrName) -> Column:
    """Price month text as a date; the day is kept as written."""
    return parse_date(c, rules.PRICE_MONTH_FORMATS)


def sanitize_price(c: ColumnOrName) -> Column:
    """A plain decimal becomes its absolute value; anything else, null
    included, becomes 0.0."""
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), F.abs(c.try_cast("double"))).otherwise(F.lit(0.0))


def normalize_name(c: ColumnOrName) -> Column:
    """Trim ASCII spaces at both ends and title-case words split on spaces."""
    return F.initcap(F.trim(_col(c)))


def replace_exact(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive replacement of whole values."""
    c = _col(c)
    out = None
    by_target: dict[str, list[str]] = {}
    for wrong, right in mapping.items():
        by_target.setdefault(right, []).append(wrong)
    for right, wrongs in by_target.items():
        out = (F.when if out is None else out.when)(c.isin(wrongs), F.lit(right))
    return c if out is None else out.otherwise(c)


def keep_allowed(c: ColumnOrName, allowed: Iterable[str]) -> Column:
    """The value if it is one of ``allowed``, else null."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c)


def clean_city(c: ColumnOrName) -> Column:
    """Correct known misspellings, then null every city the business does not serve."""
    return keep_allowed(replace_exact(c, rules.CITY_SPELLING_FIXES), rules.ALLOWED_CITIES)


def customer_label(name: ColumnOrName, city: ColumnOrName) -> Column:
    """'name-city', with 'Unknown' for a missing city; a null name leaves the city."""
    return F.concat_ws("-", _col(name), F.coalesce(_col(city), F.lit(rules.UNKNOWN_TEXT)))


def fix_protein(c: ColumnOrName) -> Column:
    """Replace the 'protien' misspelling, in any case, with 'Protein'."""
    return F.regexp_replace(_col(c), rules.PROTEIN_MISSPELLING, rules.PROTEIN)


def clean_category(c: ColumnOrName) -> Column:
    """Title-case the category (no trimming), then fix the protein spelling."""
    return fix_protein(F.initcap(_col(c)))


def map_division(category: ColumnOrName) -> Column:
    """Division of a cleaned category; unknown or null categories are 'Other'."""
    cat = _col(category)
    out = None
    by_division: dict[str, list[str]] = {}
    for name, division in rules.CATEGORY_DIVISIONS.items():
        by_division.setdefault(division, []).append(name)
    for division, names in by_division.items():
        out = (F.when if out is None else out.when)(cat.isin(names), F.lit(division))
    return out.otherwise(F.lit(rules.OTHER_DIVISION))


def extract_variant(c: ColumnOrName) -> Column:
    """Text between the first '(' and the next ')'; '' if none; null stays null."""
    return F.regexp_extract(_col(c), r"\(([^)]*)\)", 1)


def hash_code(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes; null stays null."""
    return F.sha2(_col(c), 256)


def year_text(c: ColumnOrName) -> Column:
    """Calendar year of a date as decimal digits."""
    return F.year(_col(c)).cast("string")


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def line_id(order_id: ColumnOrName, product_id: ColumnOrName) -> Column:
    """'order-product'; null when either part is null."""
    return F.concat(_col(order_id), F.lit("-"), _col(product_id))


def days_between_midnight(ts: ColumnOrName, d: ColumnOrName) -> Column:
    """Microseconds from 00:00 UTC of date ``d`` to timestamp ``ts``."""
    return F.unix_micros(_col(ts)) - F.unix_date(_col(d)).cast("long") * F.lit(86_400_000_000)
