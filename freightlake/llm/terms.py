"""Words of a text by the bytes that they may hold.

A table maps every other byte to a blank and capitals to small letters, so one
pass over the UTF-8 text folds and splits it. Bytes of characters outside ASCII
always belong to words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def letter_table(others: bytes = b"") -> bytes:
    """A translation table that keeps letters, characters outside ASCII and ``others``."""
    kept = set(ascii_lowercase.encode() + others)
    folded = dict(zip(ascii_uppercase.encode(), ascii_lowercase.encode(), strict=True))
    return bytes(folded.get(b, b if b >= 0x80 or b in kept else 0x20) for b in range(256))


def split(text: bytes | None, table: bytes) -> list[bytes]:
    """The words of a UTF-8 text; a null text has none."""
    return text.translate(table).split() if text else []
