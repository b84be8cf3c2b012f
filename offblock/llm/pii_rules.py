"""Per-text PII extraction: rule-based matching, candidate identifiers and their context patterns."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import regex

# Listed in tie-breaking order. (*SKIP) does not affect the matches: it only prevents retrying inside a run
# that has just failed to match, which would take quadratic time on a very long word.
_PII_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(_PII_PATTERNS)

# Every rule match and candidate identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_NOT_DIGIT = re.compile("[^0-9]")
_TOKEN = regex.compile(
    r"\+?[\p{L}\p{N}]++(?:[-_./@+]++[\p{L}\p{N}]++|(?<=[0-9]) [0-9]{2,}+(?!\p{L}))*+"
)
_MIN_IDENTIFIER_CHARS = 7
_MIN_IDENTIFIER_DIGITS = 4
# Context window sizes, as (words before, words after) the identifier.
_CONTEXT_WINDOWS = ((2, 0), (1, 0), (1, 1), (0, 1), (0, 2))
_CONTEXT_CHARS = 48
_CONTEXT_WORD = re.compile(r"\w+|[^\w\s]")
_NUMBERED_WORD = re.compile(r"\w*\d\w*")


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in value.split(".")
        )
    digits = _NOT_DIGIT.sub("", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each rule's leftmost non-overlapping matches that pass validation."""
    matches = (
        (kind, match)
        for kind, pattern in _PII_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if _is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def find_identifier_spans(
    text: str, rule_spans: list[tuple[str, int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for long tokens that contain several digits or an at sign and do not overlap `rule_spans`."""
    starts = [start for _, start, _ in rule_spans]
    max_ends = [0, *accumulate((end for _, _, end in rule_spans), max)]
    for match in _TOKEN.finditer(text):
        token = match[0]
        if len(token) >= _MIN_IDENTIFIER_CHARS and not token.isalpha():
            is_candidate = (
                "@" in token or len(_NOT_DIGIT.sub("", token)) >= _MIN_IDENTIFIER_DIGITS
            )
            if (
                is_candidate
                and max_ends[bisect_left(starts, match.end())] <= match.start()
            ):
                yield match.span()


def context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns formed by one or two words adjacent to a span, such as ``call me <>``.

    Punctuation marks count as words, text is lowercased, and words containing a digit are normalized to ``0``.
    """
    before, after = (
        _CONTEXT_WORD.findall(_NUMBERED_WORD.sub("0", context.lower()))
        for context in (
            text[max(0, start - _CONTEXT_CHARS) : start],
            text[end : end + _CONTEXT_CHARS],
        )
    )
    windows = [
        [*before[max(len(before) - left, 0) :], "<>", *after[:right]]
        for left, right in _CONTEXT_WINDOWS
    ]
    return sorted(
        {" ".join(window) for window in windows if any(map(str.isalpha, window))}
    )
