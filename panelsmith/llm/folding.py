"""Normalise obfuscated words to a canonical spelling."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and extended Latin homoglyphs of each ASCII letter. ``l`` is folded to ``i`` because ``1`` and a
# capital ``I`` can represent either.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвЬьΒβ",
    "c": "СсϹϲ¢",
    "d": "ԀԁĐđ",
    "e": "ЕеΕε€",
    "g": "ɡ",
    "h": "НнҺһΗĦħ",
    "i": "ІіӀӏΙιıLlŁł",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "пΝη",
    "o": "ОоΟοσØø",
    "p": "РрΡρ",
    "q": "Ԛԛ",
    "r": "г",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υμ",
    "v": "Ѵѵν",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they represent.
LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_DIGITS_AND_SIGNS = re.compile("[0-9@$!]+")
_SIGNS_AS_SPACES = str.maketrans("@$!", "   ")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        decomposed = _HOMOGLYPH_TO_LETTER.get(chr(code)) or unicodedata.normalize(
            "NFKD", chr(code)
        )
        self[code] = "".join(map(_fold_character, decomposed))
        return self[code]


_TRANSLATION_TABLE = _LazyTranslationTable()


def folded_words(text: str) -> list[str]:
    """Tokenise a text, folding case, homoglyphs and leetspeak and stripping accents and invisible characters."""
    return _DIGITS_AND_SIGNS.sub(
        _decode_leetspeak, text.translate(_TRANSLATION_TABLE)
    ).split()


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    if (
        character in _HOMOGLYPH_TO_LETTER
        or character in "@$!"
        or unicodedata.category(character)[0] in "LMN"
    ):
        return _HOMOGLYPH_TO_LETTER.get(character) or "".join(
            _HOMOGLYPH_TO_LETTER.get(letter, letter) for letter in character.casefold()
        )
    return " "


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of leetspeak digits and symbols to letters.

    Standalone numbers are preserved. Symbols at the end of a word, and ``!`` before one, are treated as punctuation.
    """
    text, (start, end) = run.string, run.span()
    follows_letter = text[start - 1 : start].isalpha()
    if text[end : end + 1].isalpha():
        return (run[0] if follows_letter else run[0].lstrip("!")).translate(
            LEETSPEAK_TABLE
        )
    without_symbols = run[0].translate(_SIGNS_AS_SPACES)
    return (
        without_symbols.translate(LEETSPEAK_TABLE)
        if follows_letter
        else without_symbols
    )
