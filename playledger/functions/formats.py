"""Display formatting for amounts, levels, countries and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored and displayed when the platform omits a nickname or country ("unknown" in Russian).
UNKNOWN_LABEL = "Неизвестно"
# Displayed in place of null in labels and reports.
NULL_TEXT = "None"


def format_money(amount: Column | str, decimals: int = 2) -> Column:
    """Format an amount as `$1,234.50` or `$-5.00`, rounding half to even. Null stays null."""
    return F.concat(F.lit("$"), F.format_number(amount, decimals))


def level_text(level: Column) -> Column:
    """Format a mean level to one decimal, rounding as a double: 13.25 -> 13.2, 13.65 -> 13.7."""
    return F.translate(F.format_number(level.cast("double"), 1), ",", "")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def country_label(country: Column | str = "country") -> Column:
    """Return the country for display, replacing null or empty values with `UNKNOWN_LABEL`."""
    return F.coalesce(null_if_empty(country), F.lit(UNKNOWN_LABEL))


def fill_template(template: str, *cols: Column | str) -> Column:
    """Substitute `cols` into the `{}` placeholders of `template`, rendering nulls as `NULL_TEXT`."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for col, suffix in zip(cols, suffixes, strict=True):
        value = F.col(col) if isinstance(col, str) else col
        parts += [F.coalesce(value.cast("string"), F.lit(NULL_TEXT)), F.lit(suffix)]
    return F.concat(*parts)
