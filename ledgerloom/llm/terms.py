"""Splitting texts into lower-case terms, as bytes.

A term is a longest run of ASCII letters, characters outside ASCII and, where asked for,
ASCII digits.  Only A-Z are lower-cased.  All bytes of a character outside ASCII are
above 127, so terms of a UTF-8 text can be cut without decoding it.
"""

from __future__ import annotations


def _separators_blanked(kept: bytes) -> bytes:
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for byte in kept:
        table[byte] = byte
        table[ord(chr(byte).upper())] = byte
    return bytes(table)


_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
WORDS = _separators_blanked(_LETTERS)
WORDS_AND_NUMBERS = _separators_blanked(_LETTERS + b"0123456789")


def split_terms(text: bytes, kind: bytes = WORDS_AND_NUMBERS) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(kind).split()
