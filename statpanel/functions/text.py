"""Name cleaning that makes sources agree on municipality names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code lookup and the school files call the city 'Utrecht'; the statistical
# reports call the municipality 'Utrecht (gemeente)'. Callers may extend this.
MUNICIPALITY_ALIASES = {"Utrecht": "Utrecht (gemeente)"}


def capitalize_name(name: Column) -> Column:
    """First character upper-cased, every other character lower-cased.

    Unlike ``initcap`` this lower-cases letters after spaces too, so
    'DEN HELDER' becomes 'Den helder'.
    """
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substring(name, 2, 1 << 30)))


def alias_values(name: Column, aliases: Mapping[str, str] = MUNICIPALITY_ALIASES) -> Column:
    """Replace names that equal an alias key exactly; others pass unchanged."""
    result = name
    for old, new in aliases.items():
        result = F.when(name == F.lit(old), F.lit(new)).otherwise(result)
    return result


def municipality_from_place(place: Column, aliases: Mapping[str, str] = MUNICIPALITY_ALIASES) -> Column:
    """The municipality name the secondary-school jobs derive from a town name."""
    return alias_values(capitalize_name(place), aliases)
