"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A value that passes its format's checks becomes an integer of the format's
range, a Feistel network keyed with a secret permutes that range, and the result
is written back in the same form.  Equal values get equal pseudonyms in every
document, different values different ones, and card numbers keep a valid check
digit.  Without the key the values can't be recovered.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table

KEY_SETTING = "spark.tillroll.pseudonym.key"
ROUNDS = 8
EMAIL = re.compile(r"(?<![\w.+-])([A-Za-z0-9][\w.+-]*)@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
NUMBERS = re.compile(
    r"(?:(?<![\w.])(?:"
    r"(?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?!\.?\d)"
    r"|(?P<date>\d{4}-\d\d-\d\d|\d{1,2}[./]\d{1,2}[./]\d{4})(?!\d)"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?!-?\d)"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!-?\d)"
    r"|(?P<abroad>\+[1-9]\d{0,2}(?=(?:[ ./()-]{0,2}\d){7,12}(?![ ./-]?\d))(?:[ ./-]?(?:\(\d{1,5}\)|\d++)){2,6})"
    r"|(?P<local>0\d{1,4}[ /-]\d{5,9})(?!-?\d)"
    r")|(?<!\d)(?<!\d[.,])(?P<card>(?=\d(?:[ -]?\d){12})\d++)"
    r")(?!\w)"
)
#: Letters and digits of an address that are permuted together.
ADDRESS_PIECE = 64
GROUP = re.compile(r"\d+")
#: The next group of digits after one that a card number may begin with.
MORE = re.compile(r"[ -]\d++(?!\w)")
#: How cards are usually numbered and written.
USUAL_CARD = re.compile(r"(?:[3-6]\d|2[2-7])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}|3\d{3}([ -]?)\d{6}\2\d{5}")
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY


def permute(key: bytes, kind: str, value: int, size: int, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid values in ``range(size)``.

    Results outside the range or not valid are permuted again until one fits,
    which keeps the mapping one to one.
    """
    side = max(2, math.isqrt(size - 1) + 1)
    while True:
        left, right = divmod(value, side)
        for turn in range(ROUNDS):
            seen = hashlib.blake2b(f"{kind}:{size}:{turn}:{right}".encode(), digest_size=16, key=key).digest()
            left, right = right, (left + int.from_bytes(seen)) % side
        value = left * side + right
        if value < size and valid(value):
            return value


def check_digit(digits: str) -> int:
    """The Luhn digit that completes a card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def card_at(text: str, start: int, end: int) -> tuple[bool, int]:
    """Whether the card number that begins with the group of digits from ``start`` to ``end`` is written as usual, and its end.

    Of several valid numbers a usual one is preferred, then the longest; without any the end is 0.
    """
    found, size = [(False, 0)], end - start
    while size <= 19:
        digits = re.sub(r"\D", "", text[start:end])
        if size >= 13 and check_digit(digits[:-1]) == int(digits[-1]):
            found.append((USUAL_CARD.fullmatch(text, start, end) is not None, end))
        more = MORE.match(text, end)
        if not more:
            break
        size, end = size + more.end() - end - 1, more.end()
    return max(found)


def refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced, one by one."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), form)


class Pseudonymiser:
    """Replaces the personal values of texts under one key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _numbers(self, text: str) -> tuple[str, int]:
        """The text with its numbers replaced, and how many were.

        Digits in groups may hold several numbers side by side, so a card is
        looked for from the start of every group to the end of every later one.
        """
        parts, done, count = [], 0, 0
        while found := NUMBERS.search(text, done):
            start, end = found.span()
            kind = found.lastgroup
            if kind == "card":
                usual, last = card_at(text, start, end)
                if not usual and any(card_at(text, *group.span())[0] for group in GROUP.finditer(text, end, max(end, last))):
                    last = 0  # a usual card begins within this one
                kind, end = ("card", last) if last else (None, end)
            new = getattr(self, "_" + kind)(text[start:end]) if kind else text[start:end]
            parts += text[done:start], new
            count += new != text[start:end]
            done = end
        return "".join(parts) + text[done:], count

    def _ip(self, text: str) -> str:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, permute(self.key, "ip", int.from_bytes(bytes(parts)), 1 << 32).to_bytes(4)))

    def _date(self, text: str) -> str:
        first, second, third = map(int, re.split(r"[-./]", text))
        order = "ymd" if "-" in text else "dmy" if "." in text or first > 12 else "mdy"
        part = dict(zip(order, (first, second, third)))
        try:
            day = datetime.date(part["y"], part["m"], part["d"]).toordinal() - FIRST_DAY
        except ValueError:
            return text
        if not 0 <= day < DAYS:
            return text

        def fits(number: int) -> bool:  # a day written first must still show that it is one
            return order != "dmy" or "/" not in text or datetime.date.fromordinal(FIRST_DAY + number).day > 12

        new = datetime.date.fromordinal(FIRST_DAY + permute(self.key, "date", day, DAYS, fits))
        written = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
        return re.search(r"[-./]", text)[0].join(written[x] for x in order)

    def _ssn(self, text: str) -> str:
        valid = lambda n: n // 1_000_000 not in (0, 666) and n < 900_000_000 and n // 10_000 % 100 and n % 10_000
        number = int(text.replace("-", ""))
        return refill(text, f"{permute(self.key, 'ssn', number, 10**9, valid):09}") if valid(number) else text

    def _phone(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        valid = lambda n: n >= 1_000_000_000
        if not valid(int(digits[-10:])):
            return text
        return refill(text, digits[:-10] + str(permute(self.key, "phone", int(digits[-10:]), 10**10, valid)))

    def _digits(self, kind: str, text: str, start: int) -> str:
        """``text`` with the digits from ``start`` on replaced by as many."""
        digits = re.sub(r"\D", "", text[start:])
        return text[:start] + refill(text[start:], f"{permute(self.key, kind, int(digits), 10 ** len(digits)):0{len(digits)}}")

    def _abroad(self, text: str) -> str:
        return self._digits("abroad", text, re.match(r"\+\d+", text).end())

    def _local(self, text: str) -> str:
        return self._digits("local", text, re.search(r"[ /-]", text).end())

    def _card(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        body = digits[:-1]
        if check_digit(body) != int(digits[-1]):
            return text
        new = f"{permute(self.key, 'card', int(body), 10 ** len(body)):0{len(body)}}"
        return refill(text, new + str(check_digit(new)))

    def _email(self, found: re.Match) -> str:
        """The address with its letters and digits replaced, ``ADDRESS_PIECE`` at a time; longer names don't occur in real ones."""
        plain, written = [c for c in found[1] if c.isascii() and c.isalnum()], []
        for at in range(0, len(plain), ADDRESS_PIECE):
            piece, value, size = plain[at : at + ADDRESS_PIECE], 0, 1
            kinds = [(10, "0") if c.isdigit() else (26, "A") if c.isupper() else (26, "a") for c in piece]
            for (base, zero), c in zip(kinds, piece):
                value, size = value * base + ord(c) - ord(zero), size * base
            value, new = permute(self.key, "email", value, size), []
            for base, zero in reversed(kinds):
                value, digit = divmod(value, base)
                new.append(chr(ord(zero) + digit))
            written += reversed(new)
        left = iter(written)
        return "".join(next(left) if c.isascii() and c.isalnum() else c for c in found[1]) + "@" + found[2]

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with its personal values replaced, and how many were."""
        if not text:
            return text, 0

        def counted(found: re.Match) -> str:
            nonlocal count
            new = self._email(found)
            count += new != found[0]
            return new

        text, count = self._numbers(text)
        if "@" in text:
            text = EMAIL.sub(counted, text)
        return text, count


def pseudonymise(text: Column, key: bytes) -> Column:
    """A struct of the pseudonymised ``text`` and the number of values ``replaced``; null stays null."""

    @F.pandas_udf("text string, replaced int")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        worker = Pseudonymiser(key)
        for texts in batches:
            yield pd.DataFrame([worker.replace(t) for t in texts], columns=["text", "replaced"])

    return replace(text)


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal values replaced.

    The key is the setting ``spark.tillroll.pseudonym.key``.  Without it a key is
    drawn for this run alone: values stay linked within the result, but not with
    results of other runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", pseudonymise(F.col("text"), key.encode()).alias("found"))
    return found.select("doc_id", "found.text", "found.replaced")
