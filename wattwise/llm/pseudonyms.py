"""Keyed pseudonyms that keep the format of personal data.

E-mail addresses, card, account, telephone and social security numbers, IPv4
addresses and dates are found by pattern and checked (card and account numbers by
their check digits, dates by the calendar).  Each is replaced by another valid value of
the same form through a Feistel network: one half of the value's digits or letters is
shifted by a keyed hash of the other half, in turns.  That is a permutation for each key,
so equal values stay equal across documents, different ones stay different, and who
has the key can turn them back.  Only the bare digits are permuted, and the
separators are put back, so a value keeps its pseudonym in every spelling.

Everything is a column expression.  Values are arrays of whole numbers, each
with the size of its alphabet (its radix); a radix of 1 marks what stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_YEAR, YEARS = 1900, 200

EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"{OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
YEAR, MONTH, DAY = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
DATES = {
    "yyyy-MM-dd": f"{YEAR}-{MONTH}-{DAY}",
    "yyyy/MM/dd": f"{YEAR}/{MONTH}/{DAY}",
    "dd.MM.yyyy": rf"{DAY}\.{MONTH}\.{YEAR}",
    "MM/dd/yyyy": f"{MONTH}/{DAY}/{YEAR}",
    "dd/MM/yyyy": f"(?:1[3-9]|2[0-9]|3[01])/{MONTH}/{YEAR}",
}
# Days that exist in all of the given months: months, first day, number of days.  A date moves
# within its class, so a day above 12 stays one, which tells day/month from month/day.
DAY_CLASSES = [
    (range(1, 13), 1, 12),
    (range(1, 13), 13, 16),
    ((1, 3, 5, 7, 8, 10, 12), 29, 3),
    ((4, 6, 9, 11), 29, 2),
]
LEAP_YEARS = (7, 7)  # 1904 to 2096, for 29 February
PHONE = "|".join(
    [
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        r"(?:1[.-])?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"\+[2-9]\d(?:[ .-]?\d{2,4}){2,5}",
        # Country codes and area codes of any length: +33 1 23 45 67 89, +44 (0)20 7946 0958
        r"\+(?=[2-9](?:[ ().-]{0,2}\d){7})\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,6}",
    ]
)
CARD = "|".join(
    [
        r"[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}",
        r"[3-6]\d{3}[ -]\d{6}[ -]\d{4,5}",
        r"2\d{3}(?:[ -]?\d{4}){3}",
    ]
)
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
NUMBERS = "|".join([ADDRESS, *DATES.values(), PHONE, SOCIAL, CARD, ACCOUNT])
# A date may be followed by a time of day.
PERSONAL = rf"(?<![A-Za-z0-9._%+@-])(?:{EMAIL}|(?:{NUMBERS})(?:(?![\w@])|(?=T\d{{2}}:\d{{2}})))"


def bound(value: Column, use) -> Column:
    """`use(value)`, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted(values: Column, radices: Column, kind: str, key: str, back: bool = False) -> Column:
    """Feistel permutation of up to 64 numbers, each below its radix."""
    return bound(values, lambda numbers: _permuted(numbers, radices, kind, key, back))


def _permuted(values: Column, radices: Column, kind: str, key: str, back: bool) -> Column:
    half = F.floor(F.size(values) / 2).cast("int")

    def turn(state: Column, number: Column) -> Column:
        left_moves = number % 2 == 0
        fixed = F.when(left_moves, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, 1, half))
        text = F.concat_ws(",", F.lit(key), F.lit(kind), number.cast("string"), fixed.cast("array<string>"))

        def moved(digest: Column) -> Column:
            def step(value: Column, place: Column) -> Column:
                index = F.when(left_moves, place).otherwise(place - half)
                drawn = F.conv(F.substring(digest, index * 4 + 1, F.lit(4)), 16, 10).cast("int")
                shifted = F.pmod(value - drawn if back else value + drawn, F.get(radices, place))
                return F.when((place < half) == left_moves, shifted).otherwise(value)

            return F.transform(state, step)

        return bound(F.sha2(text, 512), moved)

    rounds = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    return F.aggregate(F.array(*map(F.lit, rounds)), values, turn)


def bare(text: Column) -> Column:
    """The letters and digits of a value."""
    return F.regexp_replace(text, "[^A-Za-z0-9]", "")


def spelled(new: Column, text: Column) -> Column:
    """The characters of `new` in the places of the letters and digits of `text`."""

    def character(old: Column, place: Column) -> Column:
        before = F.length(bare(F.substring(text, F.lit(1), place)))
        return F.when(old.rlike("[A-Za-z0-9]"), F.substring(new, before + 1, F.lit(1))).otherwise(old)

    return F.array_join(F.transform(F.split(text, ""), character), "")


def check_sum(number: Column) -> Column:
    """Luhn sum of a string of digits; valid numbers give a multiple of 10."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(number), ""),
            lambda digit, place: F.when(
                place % 2 == 1, F.floor(digit.cast("int") * 2 / 10) + digit.cast("int") * 2 % 10
            ).otherwise(digit.cast("int")),
        ),
        F.lit(0).cast("bigint"),
        lambda total, digit: total + digit,
    )


def check_digit(body: Column) -> Column:
    return F.pmod(-check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")


def replaced_characters(text: Column, alphabet, kind: str, key: str, back: bool) -> Column:
    """Permute characters; `alphabet(char, place)` gives the first one's code and the radix."""
    characters = F.split(text, "")
    plan = F.transform(characters, alphabet)

    def rebuilt(plan: Column) -> Column:
        values = F.zip_with(characters, plan, lambda char, a: F.when(a["radix"] > 1, F.ascii(char) - a["first"]).otherwise(0))
        moved = permuted(values, plan["radix"], kind, key, back)
        letters = F.zip_with(
            moved, plan, lambda value, a: F.when(a["radix"] > 1, F.char(value + a["first"]))
        )
        return F.array_join(F.zip_with(letters, characters, lambda new, old: F.coalesce(new, old)), "")

    return bound(plan, rebuilt)


def letters_from(first: str, radix: int | Column) -> Column:
    return F.struct(F.lit(ord(first)).alias("first"), F.lit(radix).alias("radix"))


def any_character(char: Column, place: Column) -> Column:
    return (
        F.when(char.rlike("[a-z]"), letters_from("a", 26))
        .when(char.rlike("[A-Z]"), letters_from("A", 26))
        .when(char.rlike("[0-9]"), letters_from("0", 10))
        .otherwise(letters_from("0", 1))
    )


def replaced_email(text: Column, key: str, back: bool) -> Column:
    """The name changes; the domain stays."""
    name = F.substring_index(text, "@", 1)
    return F.concat(replaced_characters(name, any_character, "email", key, back), F.lit("@"), F.substring_index(text, "@", -1))


def any_digit(char: Column, place: Column) -> Column:
    return letters_from("0", 10)


def replaced_phone(text: Column, key: str, back: bool) -> Column:
    """The country code stays: a leading 1, or else the first two digits after a plus sign.

    So does the 0 that is left out after a country code and written as (0).
    """
    code = F.when(text.startswith("+1"), 1).when(text.startswith("+"), 2).when(text.rlike("^1[.-]"), 1).otherwise(0)
    open_text = F.replace(text, F.lit("(0)"), F.lit("(*)"))

    def changed(number: Column) -> Column:
        own = F.substring(number, code + 1, F.length(number))
        return F.concat(F.substring(number, F.lit(1), code), replaced_characters(own, any_digit, "phone", key, back))

    return F.replace(spelled(bound(bare(open_text), changed), open_text), F.lit("(*)"), F.lit("(0)"))


def replaced_social(text: Column, key: str, back: bool) -> Column:
    return spelled(replaced_characters(bare(text), any_digit, "social", key, back), text)


def replaced_card(text: Column, key: str, back: bool) -> Column:
    """Valid numbers give valid numbers; others are no card numbers and stay.

    A first digit 2 stays, as only numbers of 16 digits can have it; 3 to 6 change among themselves.
    """

    def first_digit(char: Column, place: Column) -> Column:
        return F.when(place > 0, letters_from("0", 10)).otherwise(letters_from("3", F.when(char == "2", 1).otherwise(4)))

    def changed(number: Column) -> Column:
        body = F.substring(number, F.lit(1), F.length(number) - 1)
        moved = replaced_characters(body, first_digit, "card", key, back)
        new = bound(moved, lambda body: F.concat(body, check_digit(body)))
        return F.when(check_sum(number) % 10 == 0, spelled(new, text)).otherwise(text)

    return bound(bare(text), changed)


def remainder(text: Column) -> Column:
    """The number that letters (A is 10) and digits write in a row, modulo 97."""

    def step(value: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (value * 10 + code - 48) % 97).otherwise((value * 100 + code - 55) % 97)

    return F.aggregate(F.split(text, ""), F.lit(0), step)


def replaced_account(text: Column, key: str, back: bool) -> Column:
    """Valid account numbers of the same country; what fails the check stays."""

    def changed(number: Column) -> Column:
        country, body = F.substring(number, 1, 2), F.substring(number, F.lit(5), F.length(number))
        check = lambda body: F.lpad((98 - remainder(F.concat(body, country, F.lit("00")))).cast("string"), 2, "0")
        new = bound(
            replaced_characters(body, any_character, "account", key, back), lambda body: F.concat(country, check(body), body)
        )
        valid = remainder(F.concat(body, F.substring(number, 1, 4))) == 1
        return F.when(valid, spelled(new, text)).otherwise(text)

    return bound(bare(text), changed)


def replaced_address(text: Column, key: str, back: bool) -> Column:
    octets = F.split(text, r"\.").cast("array<int>")
    return F.array_join(permuted(octets, F.array(*[F.lit(256)] * 4), "address", key, back).cast("array<string>"), ".")


def replaced_date(text: Column, key: str, back: bool) -> Column:
    """Another day between 1900 and 2099; what is no day of the calendar stays."""

    def moved(day: Column) -> Column:
        year, month, date = F.year(day), F.month(day), F.dayofmonth(day)
        leap = F.floor(year / 4).cast("int") - (FIRST_YEAR // 4 + 1)
        high, low = LEAP_YEARS
        parts = F.array(F.floor(leap / low).cast("int"), leap % low)
        new = permuted(parts, F.array(F.lit(high), F.lit(low)), "leap day", key, back)
        choice = F.when(
            (month == 2) & (date == 29),
            bound(new, lambda m: F.make_date((m[0] * low + m[1] + FIRST_YEAR // 4 + 1) * 4, F.lit(2), F.lit(29))),
        )
        for number, (months, first, days) in enumerate(DAY_CLASSES):
            names = F.array(*map(F.lit, months))
            place = (F.array_position(names, month).cast("int") - 1) * days + date - first
            sizes = F.array(F.lit(YEARS), F.lit(len(months) * days))
            new = permuted(F.array(year - FIRST_YEAR, place), sizes, f"date {number}", key, back)
            made = lambda m: F.make_date(
                m[0] + FIRST_YEAR, F.get(names, F.floor(m[1] / days).cast("int")), m[1] % days + first
            )
            choice = choice.when(month.isin(*months) & date.between(first, first + days - 1), bound(new, made))
        return choice

    def in_form(use) -> Column:
        return F.coalesce(*[F.when(text.rlike(f"^{pattern}$"), use(F.lit(form))) for form, pattern in DATES.items()])

    day = in_form(lambda form: F.try_to_timestamp(text, form)).cast("date")
    new = bound(bound(day, moved), lambda day: in_form(lambda form: F.call_function("date_format", day, form)))
    return F.coalesce(new, text)


def pseudonym(text: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one value that PERSONAL matches."""
    choice = F.when(text.contains("@"), replaced_email(text, key, back))
    choice = choice.when(text.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), replaced_address(text, key, back))
    choice = choice.when(text.rlike(f"^(?:{'|'.join(DATES.values())})$"), replaced_date(text, key, back))
    choice = choice.when(text.rlike(f"^(?:{PHONE})$"), replaced_phone(text, key, back))
    choice = choice.when(text.rlike(f"^{SOCIAL}$"), replaced_social(text, key, back))
    choice = choice.when(text.rlike("^[A-Z]"), replaced_account(text, key, back))
    return choice.otherwise(replaced_card(text, key, back))


def pseudonymized(documents: DataFrame, key: str, text_column: str = "text", back: bool = False) -> DataFrame:
    """The documents with personal data in their texts replaced; all columns stay.

    `back` undoes it with the same key.  NULL and empty texts stay as they are.
    """
    text = documents[text_column]
    may_have = text.rlike("[0-9@]")
    found = F.when(may_have, F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    parts = F.split(text, PERSONAL, -1)
    new = F.concat(F.transform(found, lambda value: pseudonym(value, key, back)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(parts, new, lambda part, value: F.concat(part, value)), "")
    return documents.withColumn(text_column, F.when(F.size(found) > 0, joined).otherwise(text))
