"""Replace PII with keyed, format-preserving pseudonyms.

Candidates are validated first: card numbers by their Luhn check digit, IBANs by their mod-97
checksum, and dates against the calendar. Each valid value is mapped to an index within its format's
domain and permuted with a Feistel network. Pseudonyms are therefore consistent across documents and
notations, never collide, and need no lookup table to be built, shuffled or secured.

Anyone with the key can reverse the mapping. Names and street addresses have no fixed format and
are not detected.
"""

import calendar
import ipaddress
import math
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName, to_column
from ladderlog.llm.columns import map_texts
from ladderlog.llm.permutation import Permutation

RESULT_TYPE = (
    "struct<text string, spans array<struct<kind string, start bigint, end bigint>>>"
)
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = list(calendar.month_name)[1:]
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH_PATTERN = "|".join([*_MONTHS, *_SHORT_MONTHS])
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_ORDINAL_ENDINGS = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Card network prefixes. These exclude 19 and 20, so years do not match.
_CARD_PREFIX = r"(?:2[2-7]|[3-6]\d)"
# Regex for each PII kind. The Pseudonymizer method of the same name validates and replaces matches.
_NUMBER_FORMATS = {
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{0,2}\d)?",
    "card": _CARD_PREFIX + r"\d\d(?:\d{9,15}|(?:[ .-]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "ipv6": r"(?i:[23f][\da-f]{3}(?:::?[\da-f]{1,4}){1,7})",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]?|\d{3}[.-]\d{3}[ .-]|[2-9]\d\d [2-9]\d\d[ -])"
        r"\d{4}|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .-]?(?:\(\d{1,4}\)|\d)){6,14}"
    ),
    "date": (
        r"\d{4}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-)\d{4}"
        rf"|{_DAY_PATTERN} (?:{_MONTH_PATTERN}),? \d{{4}}|(?:{_MONTH_PATTERN}) {_DAY_PATTERN},? \d{{4}}"
    ),
}
# Accented Latin letters. Other scripts are excluded because some put no space before an address.
_ACCENTED = "À-ÖØ-öø-ɏ"
_MAILBOX = rf"\w{_ACCENTED}.%+-"
_HOST = rf"A-Za-z\d{_ACCENTED}-"
_EMAIL_PATTERN = rf"(?<![{_MAILBOX}])[{_MAILBOX}]['{_MAILBOX}]{{0,253}}+@[{_HOST}]++(?:\.[{_HOST}]+)+"
# Each character in an email's local part is replaced with one from the same alphabet.
_MAILBOX_ALPHABETS = {
    char: alphabet
    for lower_case in (digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
    for alphabet in (lower_case, lower_case.upper())
    for char in alphabet
}
_NUMBER_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBER_FORMATS.items()
)
# A number must not be part of a longer word or number, but a time or an extension may follow it.
_NUMBER_END = r"(?:(?=T\d\d:|x\d)|(?![^\W_]|[.-]\d))"
_CANDIDATE_PATTERN = re.compile(
    rf"(?P<email>{_EMAIL_PATTERN})|(?<![^\W_])(?<!\d[.-])(?:{_NUMBER_PATTERN}){_NUMBER_END}",
    re.ASCII,
)
_LINE_WITH_CANDIDATES = re.compile(r"^[^\n\d@]*+[\d@].*", re.ASCII | re.MULTILINE)
_ISSUED_SSN = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")
_OCTETS = {
    width: [str(n) for n in range(256) if len(str(n)) == width] for width in (1, 2, 3)
}
_HEX_DIGITS = digits + "abcdef"


def pseudonymize(text: ColumnOrName, key: bytes) -> Column:
    """Return the pseudonymized `text` and its replacement `spans` (`kind`, `start`, `end`).

    Kinds are email, iban, card, ssn, ip, ipv6, phone and date. Spans use 0-based, end-exclusive
    code point offsets into the output text. No value maps to itself. All other text is unchanged,
    and null text stays null.
    """
    result = map_texts(text, Pseudonymizer(key).rewrite, RESULT_TYPE)
    new_text = F.when(to_column(text).isNotNull(), result["text"])
    return F.struct(new_text.alias("text"), result["spans"].alias("spans"))


def restore(text: ColumnOrName, key: bytes) -> Column:
    """Reverse `pseudonymize` to recover the original text.

    Numeric dates are restored zero-padded and in their default field order. An abbreviated month is
    restored in full if its pseudonym fell in May, which has no abbreviation. A value next to other
    digits is misparsed if its pseudonym happens to form a valid value together with them.
    """
    result = map_texts(text, Pseudonymizer(key, step=-1).rewrite, RESULT_TYPE)
    return F.when(to_column(text).isNotNull(), result["text"])


class Pseudonymizer:
    """Replaces PII in a single text.

    The key defines a cyclic order over each format's values; each is shifted by `step` positions.
    """

    def __init__(self, key: bytes, step: int = 1):
        if not key:
            raise ValueError("the key must not be empty")
        self._key, self._step = key, step

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        parts, spans = [], []
        input_pos = output_pos = 0
        for match, pseudonym in self._valid_matches(text):
            start = output_pos + match.start() - input_pos
            parts += [text[input_pos : match.start()], pseudonym]
            input_pos = match.end()
            output_pos = start + len(pseudonym)
            spans.append((match.lastgroup, start, output_pos))
        return "".join([*parts, text[input_pos:]]), spans

    def _valid_matches(self, text: str) -> Iterator[tuple[re.Match, str]]:
        """Yield each valid match with its pseudonym.

        A match may be invalid only because it includes an adjacent word or number, so its
        substrings are retried.
        """
        for line in _LINE_WITH_CANDIDATES.finditer(text):
            pos, end = line.span()
            while match := _CANDIDATE_PATTERN.search(text, pos, end):
                start = match.start()
                while match and not (
                    pseudonym := getattr(self, match.lastgroup)(match[0])
                ):
                    last_space = max(text.rfind(" ", start, match.end()), start)
                    match = _CANDIDATE_PATTERN.match(text, start, last_space)
                if match:
                    yield match, pseudonym
                pos = match.end() if match else start + 1

    def email(self, value: str) -> str | None:
        """Pseudonymize an email, preserving the domain, punctuation, case and character classes."""
        local_part, domain = value.split("@")
        alphabets = [_MAILBOX_ALPHABETS.get(char, char) for char in local_part]
        permuted = "".join(
            self._respell(local_part, alphabets, f"email {domain.lower()}")
        )
        return f"{permuted}@{domain}" if permuted != local_part else None

    def iban(self, value: str) -> str | None:
        """Pseudonymize an IBAN, preserving the country code and any letters in the bank code."""
        compact = value.replace(" ", "")
        country = compact[:2]
        checksum = compact[2:4]
        account = compact[4:]
        if (
            checksum != _compute_iban_check_digits(country, account)
            or len(account) < 11
            or account.isalpha()
        ):
            return None
        alphabets = [digits if char.isdigit() else char for char in account]
        permuted = "".join(self._respell(account, alphabets, f"iban {country}"))
        return _replace_digits(
            value,
            _compute_iban_check_digits(country, permuted) + _extract_digits(permuted),
        )

    def card(self, value: str) -> str | None:
        """Pseudonymize a card number, preserving the first digit, which identifies the network."""
        number = _extract_digits(value)
        network, account = number[0], number[1:-1]
        if number[-1] != _compute_luhn_check_digit(number[:-1]):
            return None
        permuted = network + self._renumber(
            account,
            f"card {network}",
            lambda candidate: re.match(_CARD_PREFIX, network + candidate),
        )
        return _replace_digits(value, permuted + _compute_luhn_check_digit(permuted))

    def ssn(self, value: str) -> str | None:
        number = _extract_digits(value)
        if not _ISSUED_SSN.match(number):
            return None
        return _replace_digits(value, self._renumber(number, "ssn", _ISSUED_SSN.match))

    def ip(self, value: str) -> str | None:
        """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
        octets = value.split(".")
        alphabets = [_OCTETS[len(octet)] for octet in octets]
        if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
            return None
        return ".".join(self._respell(octets, alphabets, "ip"))

    def ipv6(self, value: str) -> str | None:
        """Pseudonymize an IPv6 address, preserving the first group.

        Leading zeros are also preserved, so compressed and expanded notations map consistently.
        """
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return None
        address = value.lower()
        alphabets = list(address)
        for group in re.finditer(r":0*([1-9a-f])(\w*)", address):
            alphabets[group.start(1)] = _HEX_DIGITS[1:]
            alphabets[group.start(2) : group.end()] = [_HEX_DIGITS] * len(group[2])
        permuted = "".join(self._respell(address, alphabets, "ipv6"))
        if permuted == address:
            return None
        return permuted if value == address else permuted.upper()

    def phone(self, value: str) -> str | None:
        """Pseudonymize a phone number, preserving the country code (assumed to be +1 if absent)."""
        number = _extract_digits(value)
        if value.startswith("+") and not value.startswith("+1"):
            if not 8 <= len(number) <= 15:
                return None
            # Country codes have at most three digits.
            prefix, rest = number[:3], number[3:]
            return _replace_digits(
                value, prefix + self._renumber(rest, f"phone {prefix}")
            )

        def check_nanp(national_number: str) -> tuple[bool, bool]:
            return national_number[0] >= "2", national_number[3] >= "2"

        prefix, rest = number[:-10], number[-10:]
        permuted = self._renumber(
            rest, "phone 1", lambda x: check_nanp(x) == check_nanp(rest)
        )
        return _replace_digits(value, prefix + permuted)

    def date(self, value: str) -> str | None:
        """Pseudonymize a date, preserving its format.

        Numeric dates that end in a year default to month-first with slashes and day-first with
        other separators. A date that is valid only with day and month swapped is parsed that way,
        but written in the default order.
        """
        fields = re.findall(r"\w+", value)
        is_month_first = "/" in value or fields[0].isalpha()
        order = "ymd" if len(fields[2]) < 4 else "mdy" if is_month_first else "dmy"
        year, month, day = (fields[order.index(unit)] for unit in "ymd")
        month_no = _SHORT_MONTHS.index(month[:3]) + 1 if month.isalpha() else int(month)
        day_no = int(_extract_digits(day))
        if month_no > 12 and order != "ymd":
            month_no, day_no = day_no, month_no
        try:
            parsed = date(int(year), month_no, day_no)
        except ValueError:
            return None
        if not FIRST_DATE <= parsed <= LAST_DATE:
            return None

        days = self._move(
            (parsed - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
        )
        permuted = FIRST_DATE + timedelta(days)
        formatted = {
            "y": str(permuted.year),
            "m": f"{permuted.month:02}",
            "d": f"{permuted.day:02}",
        }
        if month.isalpha():
            month_names = _MONTHS if month in _MONTHS else _SHORT_MONTHS
            suffix = "" if day.isdigit() else _ORDINAL_ENDINGS.get(permuted.day, "th")
            formatted |= {
                "m": month_names[permuted.month - 1],
                "d": f"{permuted.day}{suffix}",
            }
        units = iter(order)
        return re.sub(r"\w+", lambda _: formatted[next(units)], value)

    def _renumber(
        self, number: str, tweak: str, is_valid: Callable[[str], object] = bool
    ) -> str:
        """Permute a digit string, cycle walking past invalid values to stay one-to-one."""
        while True:
            number = str(self._move(int(number), 10 ** len(number), tweak)).zfill(
                len(number)
            )
            if is_valid(number):
                return number

    def _respell(
        self, symbols: Sequence[str], alphabets: list[Sequence[str]], tweak: str
    ) -> list[str]:
        """Permute `symbols` as a mixed-radix number with one alphabet per position."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self._move(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, symbol_idx = divmod(number, len(alphabet))
            permuted.append(alphabet[symbol_idx])
        return permuted[::-1]

    def _move(self, number: int, size: int, tweak: str) -> int:
        permutation = Permutation(size, self._key, tweak)
        return permutation.backward((permutation.forward(number) + self._step) % size)


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, replacements: str) -> str:
    digit_iter = iter(replacements)
    return re.sub(r"\d", lambda _: next(digit_iter), value)


def _compute_luhn_check_digit(number: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(number)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"
