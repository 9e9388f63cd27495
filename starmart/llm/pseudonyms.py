"""Format-preserving pseudonyms for personal data in text.

Found values keep their shape. Card numbers (Luhn-checked), phone numbers,
social security numbers, IPv4 addresses and calendar dates are permuted by a
keyed Feistel network within the valid values of their own format, so equal
values get equal pseudonyms in every document and different values stay
different. Dates with slashes are the exception: 03/25/2024 can only be read
month first, and may share its pseudonym with a date that is read day first. Mail
addresses, passwords and access keys have no numeric domain; they get keyed
hashes of the same length. Everything is column expressions, so the work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shapes that are looked for, in order of preference.
SHAPES = {
    "mail": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<![\w+])\+\d{8,15}(?!\w)|(?<![\w+.-])(?:\+\d{1,3}[ .-])?\d{3}[.-]\d{3}[.-]\d{4}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\w/])\d{2}/\d{2}/\d{4}(?![\w/])",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "card": r"(?<!\w)\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\w)|(?<!\w)3\d{3}[ -]?\d{6}[ -]?\d{5}(?!\w)",
    "key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
    # What is assigned to a name of secrets, if it has a digit.
    r"|(?<=[=: \"'])(?<=(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?)(?=[^\s\"',;]{0,127}\d)[^\s\"',;=:]{6,128}"
    r"|(?<=token = \")[0-9a-f]{16,64}(?=\")|(?<=password=)[0-9a-f]{8,64}(?!\w)",
}
PATTERN = "|".join(SHAPES.values())

#: Rounds of the Feistel network; an even number puts both halves back in place.
ROUNDS = 8

#: Days of 28 years, after which the calendar repeats, as a product of two numbers.
CYCLE = (21, 487)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Permute the pairs (left, right) with 0 <= left < sizes[0] and 0 <= right < sizes[1].

    Each round adds a keyed hash of one half to the other, modulo its size,
    which can be undone; so the whole is a permutation.
    """
    def turn(pair: Column, turn_no: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), sizes[0], sizes[1], turn_no, pair["b"]), 256)
        size = F.when(turn_no % 2 == 0, sizes[0]).otherwise(sizes[1])
        moved = F.pmod(pair["a"] + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)
        return F.struct(pair["b"].alias("a"), moved.alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute the digit strings of each length (2 to 36 digits)."""
    first = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - first
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    left, right = F.substring(digits, F.lit(1), first), F.substring(digits, first + 1, rest)
    return let(feistel(left, right, (power(first), power(rest)), key, kind), lambda pair: F.concat(
        F.lpad(pair["a"].cast("string"), first, "0"), F.lpad(pair["b"].cast("string"), rest, "0")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by those of ``digits``."""
    gaps = F.split(value, "[0-9]")
    return let(digits, lambda new: F.array_join(F.transform(
        gaps, lambda gap, i: F.concat(F.when(i > 0, F.substring(new, i, F.lit(1))).otherwise(""), gap)), ""))


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string; every second digit from the right counts double."""
    def worth(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), worth)
    return F.aggregate(places, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """Keep the first digit, permute the rest and set the check digit anew."""
    def moved(digits: Column) -> Column:
        inner = F.substring(digits, F.lit(2), F.length(digits) - 2)
        body = F.concat(F.substring(digits, 1, 1), permuted_digits(inner, key, "card"))
        checked = let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, _refilled(value, checked)).otherwise(value)

    return let(_digits(value), moved)


def _phone(value: Column, key: str) -> Column:
    """Keep the country code, permute the last ten digits (or all but one of a shorter number)."""
    def moved(digits: Column) -> Column:
        tail = F.least(F.lit(10), F.length(digits) - 1)
        head = F.substring(digits, F.lit(1), F.length(digits) - tail)
        own = F.substring(digits, F.length(digits) - tail + 1, tail)
        return _refilled(value, F.concat(head, permuted_digits(own, key, "phone")))

    return let(_digits(value), moved)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, "\\."), lambda x: x.cast("int"))
    size = F.lit(65536).cast("long")
    moved = let(
        feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (size, size), key, "address"),
        lambda pair: F.concat_ws(".", F.shiftright(pair["a"], 8), pair["a"] % 256, F.shiftright(pair["b"], 8), pair["b"] % 256),
    )
    return F.when(F.array_max(octets) < 256, moved).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Move a real date within its 28 years; a day such as 30 February stays as it is."""
    cycle = CYCLE[0] * CYCLE[1]
    sizes = (F.lit(CYCLE[0]).cast("long"), F.lit(CYCLE[1]).cast("long"))

    def moved(number: Column) -> Column:
        place = F.pmod(number, F.lit(cycle))
        return let(
            feistel(F.floor(place / CYCLE[1]), place % CYCLE[1], sizes, key, "date"),
            lambda pair: F.date_from_unix_date((number - place + pair["a"] * CYCLE[1] + pair["b"]).cast("int")),
        )

    def shown(layout: str) -> Column:
        return F.date_format(let(F.unix_date(F.try_to_date(value, layout)), moved), layout)

    return F.coalesce(shown("yyyy-MM-dd"), shown("dd/MM/yyyy"), shown("MM/dd/yyyy"), value)


def _mail(value: Column, key: str) -> Column:
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256)
    domain = F.sha2(F.concat_ws("|", F.lit(key), F.lit("domain"), F.lower(F.split_part(value, F.lit("@"), F.lit(-1)))), 256)
    return F.concat(F.substring(name, 1, 12), F.lit("@"), F.substring(domain, 1, 8), F.lit(".example"))


def _social(value: Column, key: str) -> Column:
    """Permute the valid social security numbers: areas 001 to 899 but 666, groups from 01 and serials from 0001."""
    area, group, serial = (part.cast("long") for part in (F.substring(value, 1, 3), F.substring(value, 5, 2), F.substring(value, 8, 4)))
    place = (area - 1 - (area > 666).cast("long")) * 99 + group - 1

    def shown(pair: Column) -> Column:
        first = F.floor(pair["a"] / 99) + 1
        return F.format_string("%03d-%02d-%04d", first + (first >= 666).cast("long"), pair["a"] % 99 + 1, pair["b"] + 1)

    moved = let(feistel(place, serial - 1, (F.lit(898 * 99).cast("long"), F.lit(9999).cast("long")), key, "social"), shown)
    return F.when(value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"), moved).otherwise(value)


def _key(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("key"), value), 256)
    return F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 1, 16)))).otherwise(
        F.substring(F.repeat(digest, 2), F.lit(1), F.length(value)))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one found value; values that fail their check stay as they are."""
    fits = lambda kind: value.rlike(f"^(?:{SHAPES[kind]})$")
    return (
        F.when(value.contains("@"), _mail(value, key)).when(value.rlike("^(?:AKIA|[0-9]*[a-f])|^[0-9]{20}"), _key(value, key))
        .when(fits("social"), _social(value, key)).when(fits("date"), _date(value, key)).when(fits("address"), _address(value, key))
        .when(fits("phone"), _phone(value, key)).when(fits("card"), _card(value, key)).otherwise(_key(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in a text column; other columns stay.

    NULL and empty texts stay. Repeated rows get equal results. Pseudonyms
    depend only on ``key`` and the value, never on the row.
    """
    column = F.col(text)
    gaps, found = F.split(column, PATTERN, -1), F.regexp_extract_all(column, F.lit(PATTERN), F.lit(0))
    new = F.transform(found, lambda value: pseudonym(value, key))
    rebuilt = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), "")
    # Every shape holds a digit, an @ or a key's prefix; most texts have none, and this test is far cheaper.
    possible = column.rlike("[0-9@]") | column.contains("AKIA") | column.contains("password=") | column.contains('token = "')
    return docs.withColumn(text, F.when(possible & column.rlike(PATTERN), rebuilt).otherwise(column))
