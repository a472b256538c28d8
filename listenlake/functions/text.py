"""Text helpers: labels, prompts and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around text: the Unicode White_Space set plus the four
# ASCII separator controls U+001C..U+001F, matching Python's str.strip().
_SPACE = r"[\s\x{1C}-\x{1F}]"
_SURROUNDING_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"

PROMPT_HEADER = "Tracks I played recently:"
PROMPT_REQUEST = "Suggest 3 more songs I might like, and say why each fits."


def strip_space(text: Column) -> Column:
    """Remove all leading and trailing white space; inner text is unchanged."""
    return F.regexp_replace(text, _SURROUNDING_SPACE, "")


def track_label(title: Column, artist: Column, sep: str = " by ", missing: str = "None") -> Column:
    """'<title><sep><artist>', each missing side written as ``missing``."""
    return F.concat(F.coalesce(title, F.lit(missing)), F.lit(sep), F.coalesce(artist, F.lit(missing)))


def numbered_prompt(history: Column, header: str = PROMPT_HEADER, request: str = PROMPT_REQUEST) -> Column:
    """Header, blank line, '1. <label>' .. 'n. <label>', blank line, request."""
    lines = F.transform(history, lambda label, i: F.concat((i + 1).cast("string"), F.lit(". "), label))
    return F.concat(F.lit(header + "\n\n"), F.array_join(lines, "\n"), F.lit("\n\n" + request))
