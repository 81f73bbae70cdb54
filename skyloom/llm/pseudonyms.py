"""Personal data replaced by pseudonyms of the same format.

Numbers, dates and addresses are found by pattern and checked (card and IBAN
check digits, calendar dates, octets of an IP address). Each value is then
permuted within its format by a keyed Feistel network: a card number becomes
another valid card number of the same length and spacing. The permutation is a
bijection, so equal values get equal pseudonyms in every document, whatever
their spacing; different values never share one, and the key's holder can
reverse it. No table of replacements exists, so tasks need not meet.

Other numbers may stand right beside a card number. Only the check digit tells
them apart, so in about one of ten such places where the number in front has a
card's grouping too, another stretch of the digits passes as the card.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .text import utf8

ROUNDS = 10
#: Each kind's pattern, in the order in which they are tried at a place in the text.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![A-Za-z0-9])(?=[0-9A-Fa-f]*[0-9])(?=[0-9A-Fa-f]*[A-Fa-f])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([./])\d{1,2}\1\d{4})(?![\d]|[./-]\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d]|-\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\d]|[.-]\d)",
}
_ANY = re.compile("|".join(f"(?P<{k}>{p.replace(chr(92) + '1', '(?P=dot)').replace('([./])', '(?P<dot>[./])')})" for k, p in PATTERNS.items()), re.ASCII)
_HINT = re.compile(r"[0-9@]")
_PHONE = re.compile(PATTERNS["phone"], re.ASCII)
_CARD = re.compile(PATTERNS["card"], re.ASCII)
_GROUP = re.compile(r"[A-Za-z0-9]+")
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049


def luhn(digits: str) -> int:
    """The digit that completes ``digits`` to a valid card number."""
    return -sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def card_end(text: str, start: int) -> int | None:
    """Where a valid card number that starts at ``start`` ends, though other numbers may stand beside it.

    It ends with a group of digits, and the shortest counts. Its groups have three
    digits or more, the first four. Digits in other groups are a card number if no
    number stands beside them, or none in groups of the same length.
    """
    match = _CARD.match(text, start)
    if not match:
        return None
    groups = [(m.start(), m.end()) for m in _GROUP.finditer(text, start, match.end())]
    sizes, digits = [b - a for a, b in groups], ""
    for i, (a, b) in enumerate(groups):
        digits += text[a:b]
        if len(digits) < 13 or luhn(digits[:-1]) != int(digits[-1]):
            continue
        if sizes[0] >= 4 and min(sizes[:i + 1]) >= 3:
            return b
        before, after = re.search(r"(?<!\d)(\d{1,19})[ -]\Z", text[max(0, start - 21):start]), re.match(r"[ -](\d+)", text[b:b + 21])
        beside = {len(m[1]) for m in (before, after) if m}
        if (not beside or set(sizes[:i + 1]).isdisjoint(beside) and len(set(sizes[:i + 1])) == 1) and not any(card_end(text, a) for a, _ in groups[1:i + 1]):
            return b
    return None


def _iban_check(country: str, rest: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02d}"


class Pseudonyms:
    """Replaces values by a permutation that ``key`` fixes, or back with ``inverse``."""

    def __init__(self, key: bytes, inverse: bool = False):
        self.key, self.step = hashlib.sha256(key).digest(), -1 if inverse else 1

    def permute(self, value: int, size: int, kind: str) -> int:
        """Another number below ``size``; the numbers of a kind and size are permuted among themselves.

        The network puts the numbers in a secret order, and each becomes the next one in it, so
        that even in a small format no number stays as it is.
        """
        if size < 2:
            return value
        return self._network((self._network(value, size, kind) + self.step) % size, size, kind, back=True)

    def _network(self, value: int, size: int, kind: str, back: bool = False) -> int:
        half = ((size - 1).bit_length() + 1) // 2
        mask, tweak = (1 << half) - 1, f"{kind}:{size}:".encode()
        while True:  # the network permutes a few more numbers than there are; those beyond go round again
            left, right = value >> half, value & mask
            for i in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
                turn = lambda x: int.from_bytes(hashlib.blake2b(tweak + b"%d:%d" % (i, x), key=self.key).digest(), "big") & mask
                left, right = (right ^ turn(left), left) if back else (right, left ^ turn(right))
            value = left << half | right
            if value < size:
                return value

    def _characters(self, text: str, kind: str) -> str:
        """Digits become digits and ASCII letters letters of the same case; all else stays."""
        sizes = [10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 1 for c in text]
        value = size = 0
        for c, n in zip(text, sizes):
            value, size = value * n + (int(c) if n == 10 else ord(c.lower()) - 97 if n == 26 else 0), max(size, 1) * n
        shape = re.sub(r"[a-zA-Z]", "a", re.sub(r"\d", "0", text))
        value, out = self.permute(value, size, f"{kind}:{shape}"), []
        for c, n in zip(reversed(text), reversed(sizes)):
            value, digit = divmod(value, n)
            out.append(str(digit) if n == 10 else chr((65 if c.isupper() else 97) + digit) if n == 26 else c)
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        name, _, host = text.partition("@")
        return f"{self._characters(name, 'email')}@{host}"

    def secret(self, text: str) -> str:
        new = f"{self.permute(int(text, 16), 16 ** len(text), 'secret'):0{len(text)}x}"
        return new.upper() if text.upper() == text else new

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        rest = self._characters(plain[4:], f"iban{plain[:2]}")
        return _refill(text, plain[:2] + _iban_check(plain[:2], rest) + rest)

    def ip(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
            return None
        return ".".join(map(str, self.permute(int.from_bytes(bytes(parts), "big"), 2**32, "ip").to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        parts = re.split(r"[./-]", text)
        day = None
        for order in (("ymd",) if "-" in text else ("mdy", "dmy") if "/" in text else ("dmy",)):
            y, m, d = (int(parts[order.index(c)]) for c in "ymd")
            try:
                day = datetime.date(y, m, d).toordinal() - _FIRST_DAY
                break
            except ValueError:
                continue
        if day is None or not 0 <= day < _DAYS:
            return None
        new, sign = datetime.date.fromordinal(self.permute(day, _DAYS, "date") + _FIRST_DAY), re.search(r"[./-]", text)[0]
        wide = lambda i, n: f"{n:02d}" if len(parts[i]) == 2 else str(n)
        return sign.join(str(new.year) if c == "y" else wide(i, {"m": new.month, "d": new.day}[c]) for i, c in enumerate(order))

    def ssn(self, text: str) -> str:
        return self._digits(text, "ssn", 0)

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn(digits[:-1]) != int(digits[-1]):
            return None
        body = f"{self.permute(int(digits[:-1]), 10 ** (len(digits) - 1), 'card'):0{len(digits) - 1}d}"
        return _refill(text, f"{body}{luhn(body)}")

    def phone(self, text: str) -> str:
        country = re.match(r"\+\d{1,3}(?=\D)", text)
        return self._digits(text, "phone", len(country[0]) - 1 if country else 0)

    def _digits(self, text: str, kind: str, fixed: int) -> str:
        """Permutes the digits after the first ``fixed``, as one number."""
        digits = re.sub(r"\D", "", text)
        size = len(digits) - fixed
        return _refill(text, digits[:fixed] + f"{self.permute(int(digits[fixed:]), 10 ** size, kind):0{size}d}")

    def replace(self, text: str) -> tuple[str, int]:
        """``text`` with every valid value replaced, and how many there were."""
        if not _HINT.search(text):
            return text, 0
        parts, done, at = [], 0, 0
        while match := _ANY.search(text, at):
            start, kind = match.start(), match.lastgroup if match.lastgroup != "dot" else "date"
            for end in self._ends(text, match, kind):
                value = getattr(self, kind)(text[start:end])
                if value is not None:
                    parts += text[done:start], value
                    done = at = end
                    break
            else:  # what follows the first group may still be a value
                at = _GROUP.search(text, start).end()
        return "".join([*parts, text[done:]]), len(parts) // 2

    @staticmethod
    def _ends(text: str, match: re.Match, kind: str) -> list[int]:
        """Where the value that ``match`` found may end, as words and numbers beside it can match too."""
        start, end = match.span()
        if kind == "card":
            return [e for e in [card_end(text, start)] if e]
        if kind == "iban":
            return [m.end() for m in _GROUP.finditer(text, start, end) if len(text[start:m.end()].replace(" ", "")) >= 12][::-1]
        if kind == "phone":  # a card number that starts inside and ends behind it is not part of it
            for m in reversed([*_GROUP.finditer(text, start + 1, end)]):
                if (card_end(text, m.start()) or 0) > end:
                    shorter = _PHONE.match(text, start, m.start())
                    return [shorter.end()] if shorter else []
        return [end]


def _refill(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in order; spacing stays."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in text)


def pseudonymise(docs: DataFrame, key: bytes, count: str | None = None, make: Callable[[bytes], Pseudonyms] = Pseudonyms) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; a null text stays null. ``count`` names a column for their number."""
    at = docs.columns.index("text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *([f"`{count}` long"] if count else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = make(key)
        for batch in batches:
            found = [(None, 0) if null else names.replace(t.decode()) for t, null in zip(utf8(batch.column(at)), batch.column(at).is_null().to_pylist())]
            columns = batch.columns
            columns[at] = pa.array([t for t, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array([n for _, n in found], pa.int64())] if count else [])], [*batch.schema.names, *([count] if count else [])])

    return docs.mapInArrow(run, schema)


def secret_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.skyloom.pseudonymKey``, which keeps pseudonyms equal between runs; else a new random one."""
    return spark.conf.get("spark.skyloom.pseudonymKey", secrets.token_hex(32)).encode()


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and how many were set."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), secret_key(spark), "n_replaced")
