"""Words of whole texts."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

# Digits, ASCII letters and the bytes of every other character make up words; the rest parts them.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b) in string.digits + string.ascii_letters else 0x20 for b in range(256))


def text_words(text: bytes | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, with A-Z as a-z; none for a null text."""
    return text.translate(_WORD_BYTES).lower().split() if text else []


def spacer(apart: str) -> Callable[[str], str]:
    """A function that puts spaces where a text matches ``apart``, a pattern for runs of characters.

    In ASCII texts each such character becomes a space, by a table: much faster than a pattern.
    """
    pattern = re.compile(apart)
    table = {code: " " for code in range(128) if pattern.fullmatch(chr(code))}
    return lambda text: text.translate(table) if text.isascii() else pattern.sub(" ", text)
