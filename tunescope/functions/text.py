"""Text rules: column-name normalisation and case-insensitive artist search patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = re.compile(r"\s+")
_NOT_WORD = re.compile(r"[^a-z0-9_]")


def normalize_name(name: str) -> str:
    """Trim, lower-case, turn white-space runs into '_', drop characters outside [a-z0-9_].

    camelCase is not split: 'streamCount' gives 'streamcount'.
    """
    return _NOT_WORD.sub("", _WS.sub("_", name.strip().lower()))


def normalize_name_col(c: Column | str) -> Column:
    """The same rule as :func:`normalize_name`, as a column expression."""
    space = r"(?U)[\s\x1c-\x1f]+"  # the white space that Python knows
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(F.regexp_replace(c, f"{space}$", ""), space.replace("[", "^[", 1), "")
    return F.regexp_replace(F.regexp_replace(F.lower(trimmed), space, "_"), r"[^a-z0-9_]", "")


def like_pattern(term: Column | str) -> Column:
    """SQL LIKE pattern '%' + lower(term) + '%' in which '%' and '_' stay wildcards and a
    backslash is an ordinary character (it is doubled, since LIKE escapes with it)."""
    term = F.col(term) if isinstance(term, str) else term
    escaped = F.replace(F.lower(term), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def contains_pattern(text: Column | str, term: Column | str) -> Column:
    """True when lower(text) matches '%term%' case-insensitively (Unicode lower-casing)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.like(F.lower(text), like_pattern(term))
