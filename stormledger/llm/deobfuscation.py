"""Transducers that deobfuscate identifiers while tracking offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

from stormledger.workspace import register_pickle_by_value

# (start, end, replacement), where end is exclusive.
Edit = tuple[int, int, str]

# Cyrillic, Greek and punctuation homoglyphs, each listed above its ASCII equivalent.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ" "‐‑‒–—−。",
    "ABEKMHOPCTXaeopcyxijsd" "ABEZHIKMNOPTYXaivop" "------.",
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    word: str(digit) for row in _DIGIT_WORDS for digit, word in enumerate(row.split())
}

_NON_LATIN = re.compile(r"[^\x00-\x7f\xc0-\u012f]")
_INVISIBLE = re.compile(r"[\xad\u200b-\u200f\u2060-\u2064\ufeff]+")

_DOT = r" ?[\[({<] ?(?:dot|punkt|point|punto|\.) ?[\])}>] ?| (?:dot|punkt|punto) "
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}+"
_OBFUSCATED_DOT = re.compile(_DOT)
_BRACKET = re.compile(r"[\[({<]")
_OBFUSCATED_AT = re.compile(
    r" ?[\[({<] ?(?:at|arroba|@) ?[\])}>] ?| @ "
    rf"| (?:at|arroba) (?={_DOMAIN_LABEL}(?:(?:\.{_DOMAIN_LABEL}){{0,4}}(?:{_DOT})|(?P<plain_domain>\.))[a-z])"
)
_LOCAL_PART_END = re.compile(r"[a-z0-9][._+][a-z0-9]+$")
_MAX_LOCAL_PART_LENGTH = 64

_SPELLED_DIGIT = re.compile(rf"(?:{'|'.join(_DIGITS)})(?![^\W\d])")
_NUMBER = rf"(?:{_SPELLED_DIGIT.pattern}|[0-9]++)"
_NUMBER_RUN = re.compile(rf"(?<!\w){_NUMBER}(?:[ ,().-]{{0,3}}{_NUMBER})++")
_NUMBER_IN_PROSE = re.compile(r"(?:[^\W\d]++[,.]? )?[ ,().0-9-]++(?:(?<= )[^\W\d]++)?")
_PLUS = "plus "

register_pickle_by_value(__name__)


class EditedText:
    """Edited text with a mapping back to source offsets. Edits must be in ascending order."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        parts, read_pos, write_pos = [], 0, 0
        for start, end, replacement in edits:
            parts += [source[read_pos:start], replacement]
            self._starts.append(write_pos + start - read_pos)
            read_pos = end
            write_pos = self._starts[-1] + len(replacement)
            self._edits.append((start, end, write_pos))
        self.text = "".join([*parts, source[read_pos:]])

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the source span of the character at ``position``."""
        if edit_count := bisect_right(self._starts, position):
            start, end, replacement_end = self._edits[edit_count - 1]
            if position < replacement_end:
                return start, end
            position += end - replacement_end
        return position, position + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the edited text to source offsets."""
        return self._origin(start)[0], self._origin(end - 1)[1]


class _AsciiFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each ASCII mapping on first use."""

    def __missing__(self, code: int) -> int:
        digit = unicodedata.decimal(chr(code), None)
        normalised = (
            unicodedata.normalize("NFKC", chr(code)) if digit is None else str(digit)
        )
        self[code] = (
            ord(normalised) if len(normalised) == 1 and normalised.isascii() else code
        )
        return self[code]


# The dotted capital I is the only letter whose length increases when lowercased.
_ASCII_FOLDING_TABLE = _AsciiFoldingTable(_HOMOGLYPHS | {ord("İ"): ord("I")})


def fold_homoglyphs(text: str) -> str:
    """Replace homoglyphs with ASCII and lowercase the text, preserving character offsets."""
    return (
        text.translate(_ASCII_FOLDING_TABLE) if _NON_LATIN.search(text) else text
    ).lower()


def invisible_characters(text: str) -> Iterator[Edit]:
    """Yield edits that remove soft hyphens and zero-width characters."""
    return ((*match.span(), "") for match in _INVISIBLE.finditer(text))


def _find_matches(
    pattern: re.Pattern, text: str, bare_forms: tuple[str, ...]
) -> Iterable[re.Match]:
    """Find matches, skipping the slow scan if the text has no bracket or any of ``bare_forms``."""
    may_match = any(form in text for form in bare_forms) or _BRACKET.search(text)
    return pattern.finditer(text) if may_match else ()


def disguised_ats(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``[at]`` and similar forms with ``@``.

    A bare "at" is replaced only before an obfuscated dot or after a likely email local part.
    """
    for match in _find_matches(_OBFUSCATED_AT, text, (" at ", " arroba ", " @ ")):
        start, end = match.span()
        prefix = text[max(0, start - _MAX_LOCAL_PART_LENGTH) : start]
        if not match["plain_domain"] or _LOCAL_PART_END.search(prefix):
            yield start, end, "@"


def disguised_dots(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``(dot)``, ``[.]``, a bare "dot" and similar forms with ``.``."""
    matches = _find_matches(_OBFUSCATED_DOT, text, (" dot ", " punkt ", " punto "))
    return ((*match.span(), ".") for match in matches)


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits within a digit sequence to numerals.

    A single digit word before or after a number is treated as prose and left unchanged.
    """
    for run in _NUMBER_RUN.finditer(text):
        words = list(_SPELLED_DIGIT.finditer(text, *run.span()))
        if not words or _NUMBER_IN_PROSE.fullmatch(run[0]):
            continue
        if text.endswith(_PLUS, 0, run.start()):
            yield run.start() - len(_PLUS), run.start(), "+"
        last_end = words[0].start()
        for word in words:
            is_adjacent = text[last_end : word.start()] in (" ", ",", ", ")
            yield (last_end if is_adjacent else word.start()), word.end(), _DIGITS[
                word[0]
            ]
            last_end = word.end()


TRANSDUCERS = (invisible_characters, disguised_ats, disguised_dots, spelled_digits)


class DeobfuscatedText:
    """Text with homoglyph folding and all ``TRANSDUCERS`` applied."""

    def __init__(self, source: str):
        self.text = fold_homoglyphs(source)
        self._steps = []
        for transducer in TRANSDUCERS:
            self._steps.append(EditedText(self.text, transducer(self.text)))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text to source offsets."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end
