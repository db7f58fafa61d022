"""Keyed pseudonyms for personal data that keep each value's format.

Card numbers, phone numbers, bank account numbers, IP addresses and dates are
recognised, validated and replaced by another value of the same format: a
Feistel network permutes the numbers of that format under a secret key, so equal
values stay equal across documents, different ones stay different, and checksums
still hold.  Mail addresses and secrets, which are not numbers, get keyed digests.
Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
SECRET = r"\bAKIA[0-9A-Z]{16}\b|\b(?:password|passwd|token|secret|api_key)\s*[=:]\s*[\"']?[^\s\"',;]{8,}"
# Characters of account numbers by country; groups of four may stand apart.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"\b(?:" + "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, countries in IBAN_LENGTHS.items()
) + r"|[A-Z]{2}[0-9]{2}(?: ?[0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"
DATE = r"\b(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\b|\b[0-9]{2}[/.][0-9]{2}[/.](?:19|20)[0-9]{2}\b"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
# Thirteen digits or more with single spaces or hyphens: a card, or several numbers side by side.
DIGIT_RUN = (r"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?:[ -](?!" + MAIL + "|" + DATE + r"|[0-9]+\.[0-9])[0-9]++)*+")
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .-]?(?:\(0\) ?)?"
# Without a country code, brackets or a leading zero only fixed groupings count: others are
# amounts, coordinates, years or lists of numbers.
PHONE = r"(?<![0-9A-Za-z])(?<![0-9][.,])(?:" + "|".join((
    r"\+[0-9]{8,15}",
    f"(?:{COUNTRY})?" + r"\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    COUNTRY + r"[0-9]{2,4}[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"0[1-9][0-9]{0,2}[ -][0-9]{3,4}[ -]?[0-9]{3,4}",
    r"[2-9][0-9]{2}(?: [0-9]{3} |-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}",  # 415 555 2671
    r"[67][0-9]{2}(?: [0-9]{3} |-[0-9]{3}-)[0-9]{3}",  # 612 345 678
    f"(?:{COUNTRY}|0)" + r"[1-9](?:[ .-]?[0-9]{2}){4}",  # 06 12 34 56 78
    f"(?:{COUNTRY}|0)" + r"[0-9]{1,3}[ .-][0-9]{2,3}(?:[ .-][0-9]{2}){2}",  # 044 123 45 67
    r"0[0-9]{1,4}[ -][0-9]{5,8}",
    r"0[1-9][0-9]{8,9}(?![A-Za-z])",
    r"[2-9][0-9]{2}[2-9][0-9]{6}(?![A-Za-z])",
)) + ")(?![0-9])"
PATTERN = "|".join((MAIL, SECRET, IBAN, DATE, ADDRESS, DIGIT_RUN, PHONE))
# Every match holds an @ sign, a digit or one of the words before a secret.
HINT = r"[@0-9]|password|passwd|token|secret|api_key"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _replace_each(text: Column, pattern: str, use: Callable[[Column], Column]) -> Column:
    """``text`` with ``use(match)`` in place of every match of ``pattern``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(
        F.split(text, pattern, -1), F.transform(found, use),
        lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")


def _keyed(key: str, *parts: Column) -> Column:
    """A non-negative number that only holders of ``key`` can compute."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(part.cast("string") for part in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _feistel(pair: Column, left: Column, right: Column, key: str, name: Column) -> Column:
    """Permutes pairs of ``l`` below ``left`` and ``r`` below ``right``: each
    round shifts one part by a keyed function of the other."""
    def round_of(turn: int) -> Callable[[Column], Column]:
        def shift_left(s: Column) -> Column:
            return F.struct(F.pmod(s["l"] + _keyed(key, name, F.lit(turn), s["r"]), left).alias("l"), s["r"].alias("r"))

        def shift_right(s: Column) -> Column:
            return F.struct(s["l"].alias("l"), F.pmod(s["r"] + _keyed(key, name, F.lit(turn), s["l"]), right).alias("r"))
        return shift_right if turn % 2 else shift_left

    for turn in range(ROUNDS):
        pair = _let(pair, round_of(turn))
    return pair


def permute(number: Column, side: int, key: str, name: str) -> Column:
    """Permutes the numbers from 0 to ``side * side`` - 1."""
    low = F.pmod(number, F.lit(side).cast("long"))
    pair = F.struct(((number - low) / side).cast("long").alias("l"), low.alias("r"))
    size = F.lit(side).cast("long")
    return _let(_feistel(pair, size, size, key, F.lit(name)), lambda s: s["l"] * side + s["r"])


def permute_digits(digits: Column, key: str, name: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def power(places: Column) -> Column:
        return F.rpad(F.lit("1"), places + 1, "0").cast("long")

    pair = F.struct(F.substr(digits, F.lit(1), half).cast("long").alias("l"),
                    F.substr(digits, half + 1).cast("long").alias("r"))
    pair = _feistel(pair, power(half), power(rest), key, F.concat(F.lit(name), F.length(digits).cast("string")))
    return _let(pair, lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"),
                                         F.lpad(s["r"].cast("string"), rest, "0")))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose check digit comes last."""
    def weighed(k: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - k, F.lit(1)).cast("int")
        return F.when(k % 2 == 0, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, k: total + weighed(k))


def _iban_rest(code: Column) -> Column:
    """Remainder by 97 of an account number, its first four characters moved to
    the end and letters written as numbers from 10 on."""
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
    number = F.array_join(F.transform(F.split(moved, ""), lambda c: F.when(c == "", "").otherwise(F.conv(c, 36, 10))), "")
    return F.aggregate(F.split(number, ""), F.lit(0),
                       lambda rest, c: F.when(c == "", rest).otherwise((rest * 10 + c.cast("int")) % 97))


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by those of ``digits``."""
    gaps = F.split(shape, "[0-9]", -1)
    return F.array_join(F.transform(gaps, lambda gap, k: F.concat(gap, F.coalesce(F.substr(digits, k + 1, F.lit(1)), F.lit("")))), "")


def _card(value: Column, digits: Column, key: str) -> Column:
    """The first digit names the issuer's network and stays; the last one is
    the check digit."""
    def checked(body: Column) -> Column:
        return _fill(value, F.concat(body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))
    inner = F.substr(digits, F.lit(2), F.length(digits) - 2)
    return _let(F.concat(F.substr(digits, F.lit(1), F.lit(1)), permute_digits(inner, key, "card")), checked)


def _iban(value: Column, key: str) -> Column:
    """Country and letters (bank codes, mostly) stay."""
    code = F.replace(value, F.lit(" "))
    shape = F.substr(code, F.lit(5))

    def checked(digits: Column) -> Column:
        rest = _iban_rest(F.concat(F.substr(code, F.lit(1), F.lit(2)), F.lit("00"), _fill(shape, digits)))
        return _fill(value, F.concat(F.lpad((98 - rest).cast("string"), 2, "0"), digits))
    return _let(permute_digits(F.regexp_replace(shape, "[^0-9]", ""), key, "iban"), checked)


# Dates are permuted within blocks of 270 * 270 days (almost 200 years) from 1900 on.
DATE_BLOCK = 270


def _date(value: Column, key: str) -> Column:
    iso = value.rlike("^[0-9]{4}-")
    separator = F.substr(value, F.lit(3), F.lit(1))
    plain = F.when(iso, value).otherwise(F.concat_ws(
        "-", F.substr(value, F.lit(7), F.lit(4)), F.substr(value, F.lit(4), F.lit(2)), F.substr(value, F.lit(1), F.lit(2))))
    first = F.lit("1900-01-01").cast("date")

    def moved(day: Column) -> Column:
        number = F.datediff(day, first).cast("long")
        inside = F.pmod(number, F.lit(DATE_BLOCK ** 2).cast("long"))
        new = F.date_add(first, (number - inside + permute(inside, DATE_BLOCK, key, "date")).cast("int"))
        return F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(
            F.concat(F.date_format(new, "dd"), separator, F.date_format(new, "MM"), separator, F.date_format(new, "yyyy")))
    return F.coalesce(_let(F.try_to_date(plain, "yyyy-MM-dd"), moved), value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))

    def moved(parts: Column) -> Column:
        number = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
        new = permute(number, 65536, key, "address")
        written = _let(new, lambda n: F.concat_ws(".", *(F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0))))
        return F.when(F.array_max(parts) < 256, written).otherwise(value)
    return _let(parts, moved)


def pseudonym(value: Column, key: str) -> Column:
    """The replacement for one string that ``PATTERN`` matched.

    Digits that fail their format's check (account remainder, calendar, octets)
    are no personal data and stay as they are.  A run of digits that is no card
    number as a whole is searched for cards and phone numbers side by side.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    digest = F.sha2(F.concat(F.lit(key), F.lower(value)), 256)
    name = F.concat(F.lit("user-"), F.substring(digest, 1, 12), F.lit("@example.com"))
    secret = F.regexp_extract(value, "^((?:password|passwd|token|secret|api_key)\\s*[=:]\\s*[\"']?)?", 1)
    account = (F.length(digits) >= 4) & (_iban_rest(F.replace(value, F.lit(" "))) == 1)
    return (F.when(value.contains("@"), name)
            .when(value.rlike(f"^(?:{SECRET})$"), F.concat(secret, F.substring(digest, 1, 16)))
            .when(value.rlike("^[A-Z]{2}"), F.when(account, _iban(value, key)).otherwise(value))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), _address(value, key))
            .when(value.rlike("^[0-9][0-9 -]*$"), _card_or(value, key, lambda run: _replace_each(
                run, f"{CARD}|{PHONE}", lambda part: _card_or(part, key, lambda rest: _phones(rest, key)))))
            .otherwise(_phone(value, key)))


def _card_or(value: Column, key: str, other: Callable[[Column], Column]) -> Column:
    """The pseudonym of a card number, ``other(value)`` where it is none."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    # Issuers' numbers start with 22 to 69; book numbers with 978 or 979, and lists of years do not.
    card = F.length(digits).between(13, 19) & digits.rlike("^(?:2[2-7]|[3-6])") & (_luhn_sum(digits) % 10 == 0)
    return F.when(card, _card(value, digits, key)).otherwise(other(value))


def _phones(text: Column, key: str) -> Column:
    return _replace_each(text, PHONE, lambda value: _phone(value, key))


def _phone(value: Column, key: str) -> Column:
    """The country code stays, as do the number's spaces and brackets."""
    country = F.regexp_extract(value, f"^((?:{COUNTRY})?)", 1)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, _fill(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns stay.

    Whoever knows ``key`` can undo the permutations, so treat it as a secret.
    Null texts stay null and texts without personal data are untouched; nothing
    is shuffled, and other columns, repeated rows and their order play no part.
    """
    text = F.col("text").cast("string")
    replaced = _replace_each(text, PATTERN, lambda value: pseudonym(value, key))
    return docs.withColumn("text", F.when(text.rlike(HINT), replaced).otherwise(text))
