"""Format-preserving pseudonyms for personal values in texts.

A Feistel network permutes the values of one format among themselves: each
round adds a keyed hash of one half to the other half. So a card number
becomes another valid card number and a date another date, and equal values
get equal pseudonyms in every document. Numbers are told apart by their
checks: card and account numbers by their check digits, social security
numbers and addresses by their ranges, dates by the calendar. All of it is
built-in functions within a row.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.tables import documents

ROUNDS = 10
#: Formats in the order in which they are tried at a place.
FORMATS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d/-]|\.\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "address6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4})(?: (?=[A-Z]*\d)[0-9A-Z]{4}){1,6}(?: \d{1,3})?)(?![0-9A-Za-z])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\d+.,-])[2-9]\d{2}[2-9]\d{6}(?![\d-]|[.,]\d)",
    "phone_abroad": r"(?<![\d+.,-])(?=[+(0])(?=(?:\D{0,3}\d){9,15}(?!\d))(?:\+\d{1,3}[ ./-]?(?:\(0\) ?)?[1-9]\d{1,4}|\(?0[1-9]\d{1,4}\)?)(?:[ /-]{1,3}\d{2,8}){1,4}(?![\d-]|[.,]\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    "access_key": r"(?<![0-9A-Za-z_-])(?=[0-9A-Za-z_-]{20})(?:(?:[a-z]{2,10}[_-]){0,3}(?=[A-Za-z]*\d)(?=[0-9a-z]*[A-Z])(?=[0-9A-Z]*[a-z])[0-9A-Za-z]{24,128}|A[KS]IA[0-9A-Z]{16})(?![0-9A-Za-z])",
}
ANY = "|".join(f"(?:{p})" for p in FORMATS.values())
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "d/M/yyyy", "d.M.yyyy")
MONTH_FIRST_FORMATS = ("MM/dd/yyyy", "M/d/yyyy")
#: 1900-01-01 to 2099-12-31 has 17 times 4297 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def keyed_number(*parts: Column) -> Column:
    """A number under 2^60 that only holders of the key, the first part, can tell."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 15), 16, 10).cast("long")


def permute_number(high: Column, low: Column, sizes: tuple[int, int], key: Column, use: Callable[[Column, Column], Column]) -> Column:
    """Permute the pairs (high, low), ``high`` under sizes[0] and ``low`` under sizes[1], and hand the new pair to ``use``."""

    def step(s: Column, k: Column) -> Column:
        a = F.pmod(s.a + F.pmod(keyed_number(key, k, s.b), F.lit(sizes[0])), F.lit(sizes[0]))
        return F.struct(a.alias("a"), F.pmod(s.b + F.pmod(keyed_number(key, -k, a), F.lit(sizes[1])), F.lit(sizes[1])).alias("b"))

    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda end: use(end.a, end.b))


def _shift(char: Column, by: Column, alphabets: tuple[str, ...]) -> Column:
    """Move a character along the alphabet that has it; others stay."""
    out = char
    for letters in alphabets:
        at = F.instr(F.lit(letters), char)
        place = F.pmod(at - 1 + by, F.lit(len(letters))).cast("int") + 1
        out = F.when(at > 0, F.lit(letters).substr(place, F.lit(1))).otherwise(out)
    return out


DIGITS, HEX, CAPITAL_HEX = ("0123456789",), ("0123456789abcdef",), ("0123456789ABCDEF",)
MIXED_HEX = (*DIGITS, "abcdef", "ABCDEF")
CAPITALS = (*DIGITS, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = (*CAPITALS, "abcdefghijklmnopqrstuvwxyz")
#: Latin letters with accents, Greek and Cyrillic letters, small and capital apart.
MORE_LETTERS = tuple(
    "".join(c for c in map(chr, range(first, last + 1)) if c.isalpha())
    for first, last in ((0xC0, 0xDE), (0xDF, 0xFF), (0x391, 0x3A9), (0x3B1, 0x3C9), (0x410, 0x42F), (0x430, 0x44F))
)


def permute_text(value: Column, key: Column, alphabets: tuple[str, ...]) -> Column:
    """Permute the strings that have a character of the same alphabet at each place."""
    half = (F.length(value) / 2).cast("int")

    def moved(one: Column, other: Column, k: Column) -> Column:
        # Each digest moves 32 characters, by four hexadecimal digits each.
        digests = F.transform(F.sequence(F.lit(0), (F.length(one) / 32).cast("int")), lambda j: F.sha2(F.concat_ws("|", key, k, j, other), 512))
        by = lambda all_, i: F.conv(all_.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("int")
        chars = bind(F.array_join(digests, ""), lambda all_: F.transform(F.split(one, ""), lambda c, i: _shift(c, by(all_, i), alphabets)))
        return F.when(one == "", one).otherwise(F.array_join(chars, ""))

    def step(s: Column, k: Column) -> Column:
        return F.struct(s.b.alias("a"), moved(s.a, s.b, k).alias("b"))

    start = F.struct(value.substr(F.lit(1), half).alias("a"), value.substr(half + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s.a, s.b))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(value: Column, digits: Column, places: str = "[0-9]") -> Column:
    """``value`` with its digits, or all characters of ``places``, replaced in order."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("k"))

    def step(s: Column, c: Column) -> Column:
        is_digit = c.rlike(places)
        return F.struct(F.concat(s.out, F.when(is_digit, digits.substr(s.k, F.lit(1))).otherwise(c)).alias("out"), (s.k + is_digit.cast("int")).alias("k"))

    return F.aggregate(F.split(value, ""), start, step, lambda s: s.out)


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled, the last not."""
    reversed_ = F.split(F.reverse(digits), "")
    doubled = F.transform(reversed_, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, x: s + x)


def _card(value: Column, key: Column) -> Column:
    digits = _digits(value)
    body = F.concat(digits.substr(1, 1), permute_text(digits.substr(F.lit(2), F.length(digits) - 2), key, DIGITS))
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(luhn_sum(digits) % 10 == 0, _refill(value, F.concat(body, check)))


def _address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    join = lambda high, low: F.concat_ws(".", *(F.pmod(F.shiftright(x, by), F.lit(256)).cast("string") for x in (high, low) for by in (8, 0)))
    new = permute_number(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (1 << 16, 1 << 16), key, join)
    return F.when(F.forall(parts, lambda x: x < 256), new)


def _date(value: Column, key: Column) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    read = lambda form: F.when(F.try_to_timestamp(value, F.lit(form)).isNotNull(), F.lit(form))

    def moved(form: Column) -> Column:
        day = F.datediff(F.try_to_timestamp(value, form).cast("date"), first)
        write = lambda a, b: F.call_function("date_format", F.date_add(first, (a * DAY_PARTS[1] + b).cast("int")), form)
        new = permute_number(F.floor(day / DAY_PARTS[1]), F.pmod(day, F.lit(DAY_PARTS[1])), DAY_PARTS, key, write)
        return F.when(day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), new)

    return F.coalesce(bind(F.coalesce(*map(read, DATE_FORMATS)), moved), *(_month_first_date(value, key, form) for form in MONTH_FIRST_FORMATS))


def _month_first_date(value: Column, key: Column, form: str) -> Column:
    """Permute the dates with the month first that cannot be read with the day first, those after a month's 12th day."""
    first, months = F.lit(FIRST_DAY).cast("date"), 200 * 12
    date = F.try_to_timestamp(value, F.lit(form)).cast("date")
    month = (F.year(date) - 1900) * 12 + F.month(date) - 1

    def step(s: Column, k: Column) -> Column:
        days = F.day(F.last_day(F.add_months(first, s.month))) - 12
        day = (F.pmod(s.day - 13 + F.pmod(keyed_number(key, k, s.month), days), days) + 13).cast("int")
        # Every month has the days up to the 28th; later ones stay in theirs until the next round.
        moved = F.pmod(s.month + F.pmod(keyed_number(key, -k, day), F.lit(months)), F.lit(months)).cast("int")
        return F.struct(F.when(day <= 28, moved).otherwise(s.month).alias("month"), day.alias("day"))

    start = F.struct(month.cast("int").alias("month"), F.day(date).cast("int").alias("day"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.date_add(F.add_months(first, s.month), s.day - 1))
    return F.when((F.day(date) > 12) & month.between(0, months - 1), F.date_format(end, form))


def _social(value: Column, key: Column) -> Column:
    """Permute the numbers that can be issued: area 001 to 899 but 666, group from 01, serial from 0001."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    areas = area - 1 - (area > 666).cast("int")

    def write(high: Column, low: Column) -> Column:
        new = F.floor(high / 99) + 1
        return F.format_string("%03d-%02d-%04d", new + (new >= 666).cast("int"), high % 99 + 1, low + 1)

    new = permute_number(areas * 99 + group - 1, serial - 1, (898 * 99, 9999), key, write)
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), new)


def remainder_97(text: Column) -> Column:
    """Remainder of the number that digits and capitals (A is 10, Z is 35) make up."""

    def step(r: Column, c: Column) -> Column:
        return F.when(c <= "9", r * 10 + c.try_cast("int")).otherwise(r * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), step)


def _account(value: Column, key: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, body = plain.substr(1, 2), plain.substr(F.lit(5), F.length(plain))
    check = lambda new: F.lpad((98 - remainder_97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    new = bind(permute_text(body, key, CAPITALS), lambda new: F.concat(country, check(new), new))
    return F.when(remainder_97(F.concat(body, plain.substr(1, 4))) == 1, _refill(value, new, "[0-9A-Z]"))


def _phone(value: Column, key: Column) -> Column:
    """Permute the last ten digits; a country code, if any, stays."""
    digits = _digits(value)
    number = F.right(digits, F.lit(10))
    area, exchange = number.substr(1, 3).cast("int") - 200, number.substr(4, 3).cast("int") - 200
    write = lambda high, low: F.format_string("%03d%03d%04d", F.floor(high / 800) + 200, high % 800 + 200, low)
    issued = permute_number(area * 800 + exchange, number.substr(7, 4), (800 * 800, 10_000), key, write)
    # Numbers that nobody can have keep their 0 or 1 in front, so that they meet no other's pseudonym.
    new = F.when((area >= 0) & (exchange >= 0), issued).otherwise(permute_text(number, key, ("01", "23456789")))
    return _refill(value, F.concat(digits.substr(F.lit(1), F.length(digits) - 10), new))


def _phone_abroad(value: Column, key: Column) -> Column:
    """Permute the last eight digits, which are the same with and without a country code."""
    digits = _digits(value)
    return _refill(value, F.concat(digits.substr(F.lit(1), F.length(digits) - 8), permute_text(F.right(digits, F.lit(8)), key, DIGITS)))


def _email(value: Column, key: Column) -> Column:
    """Permute the name; one with letters of other scripts than MORE_LETTERS becomes hexadecimal."""
    name = F.substring_index(value, "@", 1)
    other = name.rlike(rf"[^\x00-\x7F{''.join(MORE_LETTERS)}]")
    code = permute_text(F.lower(F.hex(F.encode(name, "UTF-8"))), key, HEX)
    new = F.when(other, code).otherwise(permute_text(name, key, (*LETTERS, *MORE_LETTERS)))
    return F.concat(new, F.lit("@"), F.substring_index(value, "@", -1))


def _access_key(value: Column, key: Column) -> Column:
    front = F.regexp_extract(value, "^(?:(?:[a-z]{2,10}[_-])+|A[KS]IA)?", 0)
    return F.concat(front, permute_text(value.substr(F.length(front) + 1, F.length(value)), key, LETTERS))


def _secret(value: Column, key: Column) -> Column:
    return (
        F.when(~value.rlike("[A-F]"), permute_text(value, key, HEX))
        .when(~value.rlike("[a-f]"), permute_text(value, key, CAPITAL_HEX))
        .otherwise(permute_text(value, key, MIXED_HEX))
    )


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a value in one of FORMATS; null if its check fails."""
    makers = {
        "email": _email, "date": _date, "address": _address, "address6": lambda v, k: permute_text(v, k, MIXED_HEX),
        "account": _account, "social": _social, "phone": _phone, "phone_abroad": _phone_abroad, "card": _card,
        "secret": _secret, "access_key": _access_key,
    }
    out = F.lit(None).cast("string")
    for name, pattern in reversed(FORMATS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), makers[name](value, key)).otherwise(out)
    return out


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal values in every text by pseudonyms that ``key`` determines.

    ``docs`` has ``text``; its other columns stay. Null and empty texts, and
    numbers that fail their check, stay as they are. An empty ``key`` is an error. Adds ``n_replaced`` (an
    input column of that name is replaced).
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = F.lit(key)
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    changed = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, secret).alias("new")))
    has_any = F.col("text").rlike(ANY)
    marked = docs.drop("n_replaced").withColumn("__values", F.when(has_any, changed))
    pieces = F.zip_with(
        F.split("text", ANY), "__values", lambda before, v: F.concat(before, F.coalesce(v.new, v.old, F.lit("")))
    )
    text = F.when(F.col("__values").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    n = F.coalesce(F.size(F.filter("__values", lambda v: v.new.isNotNull())), F.lit(0))
    n = F.when(F.col("__values").isNull(), 0).otherwise(n)
    return marked.withColumns({"text": text, "n_replaced": n}).drop("__values")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize all documents; the key is the session's ``spark.realgains.pseudonymKey``.

    Without that setting, each call draws a key and forgets it: values stay
    linked within the result, but not with another call's.
    """
    key = spark.conf.get("spark.realgains.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymize(documents(spark, data_dir), key)
