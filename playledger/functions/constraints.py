"""Column constraints of the store, expressed as named validation rules.

Each rule is a condition that is true when a row violates it. As in SQL, a condition that evaluates
to null is not a violation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.measures import total_value
from playledger.schemas import STATUSES

# Maximum length of each string column, in code points.
MAX_LENGTHS = {
    "account_id": 50,
    "nickname": 255,
    "country": 10,
    "game_name": 500,
    "parse_time_display": 50,
    "timestamp_str": 20,
}
# The smallest amount that overflows decimal(10,2).
AMOUNT_LIMIT = 100_000_000

Rules = Mapping[str, Column]


def exceeds_max_length(col_name: str) -> Column:
    """Check whether the column's value exceeds its maximum length."""
    return F.length(col_name) > MAX_LENGTHS[col_name]


def length_rules(*col_names: str) -> Rules:
    """Return maximum-length rules for the given string columns."""
    return {f"{name}_length": exceeds_max_length(name) for name in col_names}


def required_rules(*col_names: str) -> Rules:
    """Return not-null rules for the given columns."""
    return {f"missing_{name}": F.col(name).isNull() for name in col_names}


def amount_rules() -> Rules:
    """Return range rules for the library value, the inventory value and their sum."""
    return {
        "library_range": F.abs("library_value") >= AMOUNT_LIMIT,
        "inventory_range": F.abs("inventory_value") >= AMOUNT_LIMIT,
        "total_range": F.abs(total_value()) >= AMOUNT_LIMIT,
    }


def status_rules() -> Rules:
    """Return the rule that `status` must exactly match one of `STATUSES`."""
    return {"bad_status": ~F.col("status").isin(STATUSES)}


def profile_rules() -> Rules:
    """Return the validation rules for an account's id and attributes."""
    return {
        **required_rules("account_id"),
        **length_rules("account_id", "nickname", "country"),
    }


def observation_rules() -> Rules:
    """Return the rules an observation must pass to be stored as a profile and a snapshot."""
    return {**profile_rules(), **amount_rules()}


def violated_rules(rules: Rules) -> Column:
    """Return an array with the names of all rules a row violates."""
    return F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if there is none."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
