"""Words of a text without letter case, white space and ASCII signs."""

from __future__ import annotations

import re
import unicodedata

_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS_ONLY = bytes.maketrans(_SIGNS + bytes(range(65, 91)), b" " * len(_SIGNS) + bytes(range(97, 123)))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text; ASCII letters are lower-cased, other letters stay as they are."""
    return text.translate(_WORDS_ONLY).split()


_OTHER_SIGNS = re.compile(r"[^\x00-\x7f\w]")


def _sign(match: re.Match) -> str:
    """A space for a sign, nothing for an invisible character; accents and vowel signs belong to their word."""
    kind = unicodedata.category(match[0])
    return match[0] if kind[0] == "M" else "" if kind == "Cf" else " "


def folded_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text without the letter case and signs of any script, in one Unicode form."""
    if not text.isascii():
        folded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        text = _OTHER_SIGNS.sub(_sign, unicodedata.normalize("NFKC", folded)).encode()
    return plain_words(text)
