"""Format-preserving pseudonyms for personal data, by a keyed Feistel permutation.

A value that passes the checks of its kind is read as a number within the set of all values of its
format, and moved to another number of that set by a keyed permutation. The result has the same
length, separators and check digits. The same key maps equal values to equal pseudonyms in every
document, different values to different ones, and no value to itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from hashlib import blake2b, shake_256
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LETTERS, CAPITALS, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "0123456789abcdef"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

MAIL_DOMAIN = re.compile(r"(?:[\w-]+\.)+[^\W\d_]{2,}")
SECRET = re.compile(r"""(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b["']?\s*[=:]\s*["']?(?P<secret>[\w+/.-]{8,})""")
NUMBERS = re.compile(
    r"(?P<phone>\+\d[\d ().-]{6,18}\d(?!\d)|(?<![\w.-])\(?\d{3}\)?[ -]\d{3}-\d{4}(?![\w-]))"
    r"|(?P<iban>\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b)"
    r"|(?P<address>(?<![\d.])(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}(?!\d|\.\d))"
    r"|(?P<day>(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])|(?<![\d./])\d\d?(?P<mark>[./])\d\d?(?P=mark)\d{4}(?![\d/]))"
    r"|(?P<social>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))"
    r"|(?P<card>(?<!\d)\d(?:[ -]?\d){12,36}(?!\d))")
# Digits of a whole phone number, by country code, where all or nearly all numbers have the same length.
PHONE_DIGITS = {"1": 11, "7": 11, "31": 11, "33": 11, "34": 11, "41": 11, "44": 12, "45": 10, "47": 10, "48": 11, "61": 11, "91": 12}
CARD_DIGITS = re.compile(r"(?P<d16>4|5[1-5]|2[2-7]|35|6011|65)|(?P<d15>3[47])|(?P<d14>3[0689])")


def permute(value: int, size: int, key: bytes, kind: str, accept: Callable[[int], bool] = lambda v: True) -> int:
    """Another accepted number below ``size`` (at most 2^1000), by a permutation of the accepted ones without fixed points.

    A Feistel network permutes the numbers of ``2 * half`` bits; results outside the range are
    permuted again. The value is taken to its permuted place, one step on, and back: so all
    values lie on one cycle, and none stays where it is if there are two.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mix(side: int, n: int) -> int:
        return int.from_bytes(blake2b(f"{kind} {size} {n} {side}".encode(), key=key, digest_size=64).digest()) & mask

    def feistel(x: int, rounds: range) -> int:
        while True:
            left, right = x >> half, x & mask
            for n in rounds:
                left, right = right, left ^ mix(right, n)
            x = right << half | left
            if x < size:
                return x

    while True:
        value = feistel((feistel(value, range(ROUNDS)) + 1) % size, range(ROUNDS - 1, -1, -1))
        if accept(value):
            return value


def permute_characters(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = (LETTERS, CAPITALS, DIGITS)) -> str:
    """``text`` with each character replaced by one of its own alphabet; others stay.

    A Feistel network on the two halves of the characters, each moved within its alphabet by a stream that depends
    on the other half: the time grows with the length. One step on at the permuted place, and back, as in ``permute``.
    """
    held = [(i, alphabet) for i, c in enumerate(text) for alphabet in alphabets if c in alphabet]
    if not held:
        return text
    middle = len(held) // 2
    sizes = [[len(alphabet) for _, alphabet in part] for part in (held[:middle], held[middle:])]
    sides = [bytes(alphabet.index(text[i]) for i, alphabet in part) for part in (held[:middle], held[middle:])]
    said = key + f"{kind} ".encode() + bytes(sizes[0]) + b" " + bytes(sizes[1])

    def turn(rounds: range, sign: int) -> None:
        for n in rounds:
            one = n % 2
            stream = memoryview(shake_256(said + bytes([n]) + sides[1 - one]).digest(2 * len(sides[one]))).cast("H")
            sides[one] = bytes((value + sign * move) % size for value, move, size in zip(sides[one], stream, sizes[one], strict=True))

    turn(range(ROUNDS), 1)
    sides[1] = bytes([(sides[1][0] + 1) % sizes[1][0]]) + sides[1][1:]
    turn(range(ROUNDS - 1, -1, -1), -1)
    out = list(text)
    for (i, alphabet), value in zip(held, sides[0] + sides[1], strict=True):
        out[i] = alphabet[value]
    return "".join(out)


def luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def in_places(text: str, digits: str) -> str:
    """``text`` with its digits replaced, in order, by ``digits``."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def valid_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0 and len(set(digits)) > 1


def card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if not valid_card(digits):
        return text
    body = permute_characters(digits[:-1], key, "card")
    return in_places(text, body + str(-luhn_sum(body + "0") % 10))


def phone(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    country = 0 if text[0] != "+" else 1 if digits[0] in "17" else 2
    if not 8 <= len(digits) <= 15:
        return text
    return in_places(text, digits[:country] + permute_characters(digits[country:], key, "phone"))


def address(text: str, key: bytes) -> str:
    """Each of the four numbers keeps its count of digits."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    ranges = [((0, 10), (10, 90), (100, 156))[len(p) - 1] for p in text.split(".")]
    value = 0
    for part, (least, count) in zip(parts, ranges, strict=True):
        value = value * count + part - least
    value = permute(value, prod(count for _, count in ranges), key, f"address {ranges}")
    out = []
    for least, count in reversed(ranges):
        value, place = divmod(value, count)
        out.append(str(least + place))
    return ".".join(reversed(out))


def social(text: str, key: bytes) -> str:
    def valid(n: int) -> bool:
        area, group, serial = n // 1_000_000, n // 10_000 % 100, n % 10_000
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(text.replace("-", ""))
    return in_places(text, f"{permute(number, 10**9, key, 'social', valid):09d}") if valid(number) else text


def iban_check(country: str, account: str) -> str:
    """The two check digits of an international bank account number (remainder by 97)."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def iban(text: str, key: bytes) -> str:
    bare = text.replace(" ", "")
    if not 15 <= len(bare) <= 34 or iban_check(bare[:2], bare[4:]) != bare[2:4]:
        return text
    account = permute_characters(bare[4:], key, "iban")
    new = iter(bare[:2] + iban_check(bare[:2], account) + account)
    return "".join(c if c == " " else next(new) for c in text)


def read_day(text: str) -> tuple[int | None, str]:
    """The day's ordinal and its format; a slashed date is day first unless only month first is valid."""
    a, b, c = (int(n) for n in re.split(r"[-./]", text))
    orders = {"-": [("ymd", a, b, c)], ".": [("dmy", c, b, a)], "/": [("dmy", c, b, a), ("mdy", c, a, b)]}
    for order, *ymd in orders[re.search(r"[-./]", text)[0]]:
        try:
            return date(*ymd).toordinal(), order
        except ValueError:
            continue
    return None, ""


def write_day(ordinal: int, order: str, like: str) -> str:
    mark, day = re.search(r"[-./]", like)[0], date.fromordinal(ordinal)
    parts = {"y": f"{day.year:04d}", "m": f"{day.month:02d}", "d": f"{day.day:02d}"}
    return mark.join(parts[p] for p in order)


def day(text: str, key: bytes) -> str:
    """Days from 1900 to 2099; one written without leading zeros gets a day that needs none."""
    ordinal, order = read_day(text)
    if ordinal is None or not FIRST_DAY <= ordinal <= LAST_DAY:
        return text
    widths = [len(p) for p in re.split(r"[-./]", text)]

    def written(value: int) -> str:
        parts = re.split(r"([-./])", write_day(FIRST_DAY + value, order, text))
        for i, width in enumerate(widths):
            parts[2 * i] = parts[2 * i].lstrip("0") if width == 1 else parts[2 * i]
        return "".join(parts)

    def same_format(value: int) -> bool:
        out = written(value)
        return [len(p) for p in re.split(r"[-./]", out)] == widths and read_day(out)[1] == order

    return written(permute(ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, f"day {order} {widths}", same_format))


def email(text: str, key: bytes) -> str:
    """The local part changes, the domain stays."""
    name, _, domain = text.rpartition("@")
    return f"{permute_characters(name, key, 'email')}@{domain}"


def secret(text: str, key: bytes) -> str:
    return permute_characters(text, key, "secret", (HEX,) if set(text) <= set(HEX) else (LETTERS, CAPITALS, DIGITS))


def card_ends(text: str) -> list[int]:
    """Where a card number that begins ``text`` ends; none if one that begins later has a better claim to its digits.

    A card may stand among other numbers, such as its security code. Of several valid readings, one as
    long as its issuer's cards are goes first, then the longest. Only a number that stands alone may
    have groups of one or two digits.
    """
    if not text[:3].isdigit() and len(text) - text.count(" ") - text.count("-") > 19:
        return []  # begins with a small group and is no number that stands alone
    groups = [m.span() for m in re.finditer(r"\d+", text)]
    fits = sum(end - start for start, end in groups) <= 19
    usual, other = [], []
    for i, (start, _) in enumerate(groups):
        if i and not usual and not other:
            return []
        digits, whole = "", True
        for n, (begin, end) in enumerate(groups[i:], i):
            digits += text[begin:end]
            whole &= end - begin > 2
            if len(digits) > 19 or not whole and not (fits and i == 0):
                break
            alone = i == 0 and n == len(groups) - 1
            if (whole or alone) and valid_card(digits):
                issuer = CARD_DIGITS.match(digits)
                (usual if issuer and issuer.lastgroup == f"d{len(digits)}" else other).append((start, end))
    first = [end for start, end in usual if start == 0]
    longest = max((end for start, end in other if start == 0), default=0)
    return first or [longest] * (longest > 0 and all(start >= longest for start, _ in usual))


def phone_ends(text: str) -> list[int]:
    """Where the phone number that begins ``text`` ends: a short number may follow it.

    Where the country's numbers vary in length, one to three digits after a space are another
    number if at least ten digits, the last four of them in one group, came before.
    """
    ends = [m.end() for m in re.finditer(r"\d+", text)]
    digits = re.sub(r"\D", "", text)
    size = next((PHONE_DIGITS[digits[:n]] for n in (1, 2) if digits[:n] in PHONE_DIGITS), 0) if text[0] == "+" else 0
    whole = [end for end in ends if sum(c.isdigit() for c in text[:end]) == size]
    if not whole and text[0] == "+" and (tail := re.search(r"(?<=\d{4}) \d{1,3}$", text)) and len(re.sub(r"\D", "", text[:tail.start()])) >= 10:
        return [tail.start()]
    return whole or [len(text)]


def iban_ends(text: str) -> list[int]:
    """Where an account number that begins ``text`` may end, the longest first: a short word may follow it."""
    return [m.end() for m in re.finditer(r"[A-Z\d]+", text)][::-1]


ENDS = {"card": card_ends, "phone": phone_ends, "iban": iban_ends}
KINDS = {f.__name__: f for f in (card, phone, address, social, iban, day, email, secret)}


@lru_cache(100_000)
def kept_pseudonym(kind: str, text: str, key: bytes) -> str:
    return KINDS[kind](text, key)


def pseudonym(kind: str, text: str, key: bytes) -> str:
    """What stands for ``text`` of this kind; ``text`` itself if it isn't valid. Long ones aren't kept for the next time."""
    return (kept_pseudonym if len(text) <= 200 else kept_pseudonym.__wrapped__)(kind, text, key)


def replace_numbers(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms for what ``NUMBERS`` finds, and how many; what isn't valid may contain or precede what is."""
    out, done, at, found = [], 0, 0, 0
    while match := NUMBERS.search(text, at):
        kind = next(k for k, v in match.groupdict().items() if v is not None and k != "mark")
        start, at = match.start(), match.start() + 1
        for end in ENDS[kind](match[0]) if kind in ENDS else [len(match[0])]:
            value = match[0][:end]
            new = pseudonym(kind, value, key)
            if new != value:
                out += text[done:start], new
                done = at = start + end
                found += 1
                break
    return "".join(out) + text[done:], found


def replace_emails(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms for e-mail names, and how many. Names are read from the ``@`` to the left."""
    out, done, found = [], 0, 0
    at = text.find("@")
    while at >= 0:
        start, domain = at, MAIL_DOMAIN.match(text, at + 1)
        while domain and start > done and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
            start -= 1
        if start < at:
            value = text[start: domain.end()]
            new = pseudonym("email", value, key)
            out += text[done:start], new
            done, found = domain.end(), found + (new != value)
        at = text.find("@", max(at + 1, done))
    return "".join(out) + text[done:], found


def replace_private(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with all pseudonyms in place, and how many values were replaced."""
    found = 0

    def replace(match: re.Match) -> str:
        nonlocal found
        kind = next(k for k, v in match.groupdict().items() if v is not None and k != "mark")
        value = match[kind]
        new = pseudonym(kind, value, key)
        found += new != value
        at = match.start(kind) - match.start()
        return match[0][:at] + new + match[0][at + len(value):]

    if "=" in text or ":" in text:
        text = SECRET.sub(replace, text)
    if "@" in text:
        text, names = replace_emails(text, key)
        found += names
    if re.search(r"\d", text):
        text, numbers = replace_numbers(text, key)
        found += numbers
    return text, found


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_column`` replaced; rows and other columns as they were.

    Replaced are valid card, bank account, social security and phone numbers, network addresses,
    dates, e-mail names, and what is assigned to a token, password or key. A null text stays
    null. ``count_column``: adds the number of replaced values under this name (0 for null).
    ``key`` must be kept secret: who has it can undo the replacement.
    """
    secret_key = blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, found long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if text is None else replace_private(text, secret_key) for text in texts],
                            columns=["text", "found"])

    new = "_".join([*docs.columns, "replaced"])  # no column has this name
    marked = docs.select(*(F.col(f"`{c}`") for c in docs.columns), replaced(F.col(f"`{text_column}`")).alias(new))
    counted = [] if count_column is None else [F.col(f"`{new}`.found").alias(count_column)]
    return marked.select(*(F.col(f"`{new}`.text").alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns), *counted)
