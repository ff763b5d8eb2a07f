"""Column expressions derived from the fields of a single call."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsieve.rules import DEFAULT_RULES, EnrichmentRules


def to_yes_no(condition: Column) -> Column:
    """Return ``yes`` if the condition is true, or ``no`` if it is false or null."""
    return F.when(condition, "yes").otherwise("no")


def flag_to_int(flag: Column) -> Column:
    """Return 1 if the flag is exactly ``yes``, otherwise 0."""
    return flag.eqNullSafe("yes").cast("int")


def duration_category(
    duration: Column, rules: EnrichmentRules = DEFAULT_RULES
) -> Column:
    """Return the first category whose upper bound the duration does not exceed."""
    category_cases = [
        F.when(duration <= upper_bound, name)
        for upper_bound, name in rules.duration_categories
    ]
    return F.coalesce(*category_cases, F.lit(rules.longest_category))


def area_code(number: Column, rules: EnrichmentRules = DEFAULT_RULES) -> Column:
    """Extract the first three consecutive ASCII digits, including dialling prefixes, or an empty string if none."""
    return F.regexp_extract(number, rules.area_code_pattern, 1)


def is_odd_hour(hour: Column, rules: EnrichmentRules = DEFAULT_RULES) -> Column:
    """Check whether a local hour falls within the overnight range ``rules.odd_hours``."""
    return hour.between(*rules.odd_hours)


def phone_number(number: Column) -> Column:
    """Normalize a free-form phone number to its ten national digits, or null if it does not match that format.

    Strips punctuation, an ``x`` extension and the country prefixes ``1`` and ``001``.
    """
    digits = F.regexp_replace(F.substring_index(number, "x", 1), "[^0-9]", "")
    return F.nullif(F.regexp_extract(digits, r"^(?:001|1)?([0-9]{10})$", 1), F.lit(""))


def town(location: Column) -> Column:
    """Trim and lowercase a location, replacing null with an empty string."""
    return F.coalesce(F.lower(F.trim(location)), F.lit(""))
