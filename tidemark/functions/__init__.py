"""Column expressions used by the jobs: text and strict parsing."""

from tidemark.functions.parse import strict_int, strict_long, strip_one_cr, utf8_or_null
from tidemark.functions.text import space_tokens

__all__ = [
    "strict_int",
    "strict_long",
    "strip_one_cr",
    "utf8_or_null",
    "space_tokens",
]
