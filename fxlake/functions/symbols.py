"""Symbol spellings.

Instruments are written ``USD_JPY`` by the REST feed and ``USDJPY`` by the
trading terminal; logs also carry lower case, padding and ``USD/JPY``.  The
library keys everything on the ``BASE_QUOTE`` form and keeps the six-letter
form in the instrument dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_instrument(raw: Column) -> Column:
    """Trim, upper-case, '/' to '_', and split a six-letter name as ABC_DEF."""
    s = F.regexp_replace(F.upper(F.regexp_replace(raw, r"^\s+|\s+$", "")), "/", "_")
    return F.when(s.rlike("^[A-Z]{6}$"), F.concat(F.substring(s, 1, 3), F.lit("_"), F.substring(s, 4, 3))) \
        .otherwise(s)


def wildcard_regex(pattern: str) -> str:
    """A terminal symbol-group pattern as an anchored, case-blind regex:
    '*' matches any run, every other character matches itself."""
    import re
    parts = [re.escape(p) for p in pattern.split("*")]
    return "(?i)^" + ".*".join(parts) + "$"


def group_predicate(name: Column, group: str) -> Column:
    """True when ``name`` matches one inclusion of a comma-separated group
    such as ``*JPY,!TRY*`` and none of its '!' exclusions."""
    includes, excludes = [], []
    for raw in group.split(","):
        item = raw.strip()
        if not item:
            continue
        if item.startswith("!"):
            excludes.append(item[1:])
        else:
            includes.append(item)
    inc = F.lit(False)
    for p in includes:
        inc = inc | name.rlike(wildcard_regex(p))
    exc = F.lit(False)
    for p in excludes:
        exc = exc | name.rlike(wildcard_regex(p))
    return F.coalesce(inc & ~exc, F.lit(False))
