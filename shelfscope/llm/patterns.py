"""Personal data with a fixed written form: email and IP addresses, card and phone numbers.

All offsets count code points; an end is exclusive. Every scan takes time in
proportion to the text, also on long runs of digits or letters.
"""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")


def matches(text: str) -> list[tuple[int, int, int, bool]]:
    """``(kind, start, end, valid)`` of every pattern match, by kind and start.

    Matches of a kind are leftmost and don't overlap. Invalid are IP addresses
    with a part over 255, numbers of 16 to 19 digits that fail the Luhn check
    of card numbers, and phone numbers without 8 to 15 digits. Numbers too
    short or too long for a card are not listed.
    """
    found = []
    if "@" in text:
        done = 0
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > done and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < m.start():
                done = m.end()
                found.append((0, start, done, True))
    if DIGIT.search(text):
        if "." in text:
            found += [(1, *m.span(), all(_at_most_255(part) for part in m[0].split("."))) for m in IP.finditer(text)]
        numbers = ((m.span(), NOT_DIGITS.sub("", m[0])) for m in CARD.finditer(text) if len(m[0]) >= 16)
        found += [(2, *span, _passes_luhn(number)) for span, number in numbers if len(number) in range(16, 20)]
        if "+" in text:
            found += [(3, *m.span(), 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15) for m in PHONE.finditer(text)]
    return found


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0
