"""Plain versions of the rules for words, for tests to compare with."""

from __future__ import annotations

import re

_LOWER = {i: i + 32 for i in range(65, 91)}


def lowered(text: str) -> str:
    return text.translate(_LOWER)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)
