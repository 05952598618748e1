"""Personal data replaced by format-preserving pseudonyms, with Spark's own functions only.

Values that pass a check of their kind are put through a keyed Feistel permutation of all values
of the same format. A card number becomes another valid card number, an address another address,
and different values never meet. The same value gets the same pseudonym in every document, so
what belonged together stays together, while only the key leads back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import table

ROUNDS = 6  #: of the Feistel network; each changes one half by a keyed hash of the other

_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9_.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![0-9A-Z])"
_SECRET = r"(?<![A-Za-z])(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?[\"']?[A-Za-z0-9_+/-]{8,}"
_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
_DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![/.-]?\d)"
_CARD = r"(?<![\d+])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
_PHONE = (
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\d+.-])(?:\+?1[ .-])?\d{3}([.-])\d{3}\2\d{4}(?![.-]?\d)"
    r"|\+\d{8,15}(?!\d)|\+\d{1,3}(?: \d{2,4}){2,4}(?![\d.])|(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
)
_ANY = "|".join((_EMAIL, _KEY, _SECRET, _ADDRESS, _DATE, _CARD, _PHONE))
#: Without any of these a text has none of the above.
_HINT = r"[0-9@]|AKIA|[=:]"
#: Dates in the 146,097 days from the first one repeat their weekdays and leap years; 189 x 773 is their number.
_FIRST_DAY, _HIGH, _LOW = "1800-01-01", 189, 773


def _stream(key: str, turn: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), other.cast("string")), 256)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def _rounds(left: Column, right: Column, step) -> Column:
    """The halves after all rounds: odd ones change the left half, even ones the right."""

    def turn(halves: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, step(halves["l"], halves["r"], i, True)).otherwise(halves["l"]).alias("l"),
            F.when(odd, halves["r"]).otherwise(step(halves["r"], halves["l"], i, False)).alias("r"),
        )

    return F.aggregate(F.array(*(F.lit(i) for i in range(1, ROUNDS + 1))), F.struct(left.alias("l"), right.alias("r")), turn)


def _permuted_text(value: Column, key: str) -> Column:
    """Another text of the same length; digits stay digits, letters letters of their case, the rest stays."""

    def moved(text: Column, other: Column, i: Column, _: bool) -> Column:
        stream = _stream(key, i, other)

        def move(c: Column, at: Column) -> Column:
            by = _number(F.substring(stream, (at % 16) * 4 + F.lit(1), F.lit(4)))
            out = c
            for first, size in (("0", 10), ("A", 26), ("a", 26)):
                start = ord(first)
                inside = (F.ascii(c) >= start) & (F.ascii(c) < start + size)
                out = F.when(inside, F.char(F.pmod(F.ascii(c) - start + by, F.lit(size)) + start)).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(text, ""), move), "")

    half = F.floor(F.length(value) / 2).cast("int")
    halves = _rounds(F.substring(value, F.lit(1), half), F.substring(value, half + 1, F.length(value)), moved)
    return F.concat(halves["l"], halves["r"])


def _permuted_number(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """Both parts of a number after the rounds, each below its size."""

    def moved(part: Column, other: Column, i: Column, first: bool) -> Column:
        return F.pmod(part + _number(F.substring(_stream(key, i, other), 1, 12)), F.lit(sizes[0 if first else 1]))

    return _rounds(left.cast("long"), right.cast("long"), moved)


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number of the digits before it valid."""

    def worth(c: Column, at: Column) -> Column:
        n = F.coalesce(c.try_cast("int"), F.lit(0))
        return F.when(at % 2 == 1, n).otherwise(n * 2 - F.when(n > 4, 9).otherwise(0))

    return F.pmod(-F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b), F.lit(10))


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails the check of its kind stays."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    at = F.instr(value, "@")
    email = F.concat(_permuted_text(F.substring(value, F.lit(1), at - 1), f"{key}/name"), F.substring(value, at, F.length(value)))
    named = F.regexp_extract(value, r"^(?:AKIA|\w+(?:-key)?\s?[=:]\s?[\"']?)", 0)
    secret = F.concat(named, _permuted_text(F.substring(value, F.length(named) + 1, F.length(value)), f"{key}/secret"))

    part = [F.split(value, r"\.")[i].try_cast("int") for i in range(4)]
    halves = _permuted_number(part[0] * 256 + part[1], part[2] * 256 + part[3], (1 << 16, 1 << 16), f"{key}/address")
    numbers = [F.floor(halves["l"] / 256), halves["l"] % 256, F.floor(halves["r"] / 256), halves["r"] % 256]
    address = F.when(F.greatest(*part) < 256, F.concat_ws(".", *(n.cast("string") for n in numbers))).otherwise(value)

    date = value
    for mark, form in (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy")):
        texts = F.split(value, f"[{mark}]")
        order = {"-": (0, 1, 2), ".": (2, 1, 0), "/": (2, 0, 1)}[mark]
        day = F.datediff(F.concat_ws("-", *(texts[i] for i in order)).try_cast("date"), F.lit(_FIRST_DAY).cast("date"))
        halves = _permuted_number(F.floor(day / _LOW), day % _LOW, (_HIGH, _LOW), f"{key}/date")
        other = F.date_add(F.lit(_FIRST_DAY).cast("date"), (halves["l"] * _LOW + halves["r"]).cast("int"))
        date = F.when(F.contains(value, F.lit(mark)) & day.between(0, _HIGH * _LOW - 1), F.date_format(other, form)).otherwise(date)

    digits = F.regexp_replace(value, "[^0-9]", "")
    body = _permuted_text(F.substring(value, F.lit(1), F.length(value) - 1), f"{key}/card")
    valid = _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(value, -1, 1).try_cast("int")
    card = F.when(valid, F.concat(body, _check_digit(F.regexp_replace(body, "[^0-9]", "")).cast("string"))).otherwise(value)

    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, _permuted_text(F.substring(value, F.length(country) + 1, F.length(value)), f"{key}/phone"))
    found = F.when(at > 0, email).when(value.rlike("^AKIA|[=:]"), secret).when(whole(r"(?:\d{1,3}\.){3}\d{1,3}"), address)
    return found.when(whole(_DATE), date).when(whole(_CARD), card).otherwise(phone)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all else stays as it is.

    Replaced are the names in e-mail addresses, card numbers with a right check digit, phone and
    social security numbers, IPv4 addresses, dates from 1800 to 2199 (as 2024-12-31, 31.12.2024 or
    12/31/2024), cloud access keys, and what follows ``password=``, ``token:`` and the like. Numbers
    that fail their check are not personal data and stay. A null text stays null. Rows are treated
    one by one: ties, repeated rows and other columns play no part.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    between = F.split(text, _ANY, -1)
    new = F.transform(found, lambda value: _pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn("text", F.when(text.rlike(_HINT), joined).otherwise(text))


def secret_key(spark: SparkSession) -> str:
    """The key in ``spark.encore.pseudonym.key``, or a new one that nobody keeps."""
    return spark.conf.get("spark.encore.pseudonym.key", None) or secrets.token_hex(16)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymize(table(spark, folder, "documents"), secret_key(spark))
