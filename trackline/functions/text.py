"""Typing of exported text: missing tokens, strict integer and decimal rules, dates.

Sheet exports and route files arrive as text. Values are typed by name with these rules, and
every value that is present but fails its rule is counted as a violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole values that mean "missing" in the exports (case as written).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>")

# Integer text, optionally followed by '.0' ('180' and '180.0' are 180; '180.7' is not).
BIGINT_TEXT = r"^[+-]?[0-9]+(\.0)?$"
# A decimal number written with a point, optional sign and exponent ('67.5', '-0.5e3').
DECIMAL_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Any decimal or integer number ('12', '12.5', '1e3').
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

RULE_PATTERNS = {"bigint": BIGINT_TEXT, "decimal": DECIMAL_TEXT, "number": NUMBER_TEXT}
RULE_TYPES = {"bigint": "bigint", "decimal": "double", "number": "double", "text": "string"}

def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_sql(column: str, rule: str) -> str:
    """SQL text of ``typed_value`` for a named column: one expression, parsed once by Spark."""
    name = "`" + column.replace("`", "``") + "`"
    tokens = ", ".join(_sql_string(t) for t in MISSING_TOKENS)
    present = f"CASE WHEN {name} IN ({tokens}) THEN NULL ELSE {name} END"
    if rule == "text":
        return present
    pattern = _sql_string(RULE_PATTERNS[rule])
    if rule == "bigint":
        value = f"try_cast(regexp_replace({name}, '\\\\.0$', '') AS BIGINT)"
    else:
        value = f"try_cast({name} AS DOUBLE)"
    return f"CASE WHEN {name} IN ({tokens}) THEN NULL WHEN {name} RLIKE {pattern} THEN {value} END"


def typed_column(column: str, rule: str) -> Column:
    """A named text column typed by ``rule`` (same result as ``typed_value``)."""
    return F.expr(typed_sql(column, rule))


def missing_to_null(c) -> Column:
    """NULL for the missing tokens, otherwise the text unchanged."""
    col = _c(c)
    return F.when(~col.isin(*MISSING_TOKENS), col)


def typed_value(c, rule: str) -> Column:
    """The value of a text column typed by ``rule``; NULL when missing or invalid."""
    text = missing_to_null(c)
    if rule == "text":
        return text
    ok = text.rlike(RULE_PATTERNS[rule])
    if rule == "bigint":
        return F.when(ok, F.regexp_replace(text, r"\.0$", "").try_cast("bigint"))
    return F.when(ok, text.try_cast("double"))


def is_violation(c, rule: str) -> Column:
    """True when the text is present (not a missing token) but fails its rule."""
    if rule == "text":
        return F.lit(False)
    text = missing_to_null(c)
    return text.isNotNull() & typed_value(c, rule).isNull()


def parse_birthday(c) -> Column:
    """Date from 'yyyy-MM-dd', 'dd/MM/yyyy' or 'd MMMM yyyy' (English months, any case).

    Surrounding spaces are trimmed; other text and impossible dates give NULL.
    """
    text = F.trim(_c(c))
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    dmy = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
    words = F.when(
        text.rlike(r"^[0-9]{1,2} +[A-Za-z]+ +[0-9]{4}$"),
        F.try_to_date(F.initcap(F.lower(F.regexp_replace(text, " +", " "))), "d MMMM yyyy"),
    )
    return F.coalesce(iso, dmy, words)
