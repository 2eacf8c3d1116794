"""Replacement of personal data by pseudonyms of the same format.

Validated card, account, phone, social security and network numbers, dates and times are permuted within
their own format by a keyed Feistel network. Equal values get equal pseudonyms in every
document, and different values different ones. E-mail addresses, passwords and access
keys, which have no such number range, get a keyed hash instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import bound

ROUNDS = 8
#: 400 years, after which the calendar repeats, have 189 * 773 days.
FIRST_DAY, DAY_SPLIT = "1800-01-01", (189, 773)

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}"
ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
SECRET = r"(?i:\b(?:password|passwd|pwd|token|secret|api[_-]?key)\s*[=:]\s*[\"']?)[^\s\"']+"
TIMESTAMP = r"(?<![\w-])\d{4}-\d{2}-\d{2}[T ](?:[01]\d|2[0-3]):[0-5]\d(?!\d)"
ISO_DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
YEAR_DATE = r"(?<![\w/])\d{4}/\d{2}/\d{2}(?![\w/])"
DAY_DATE = r"(?<![\w./])\d{1,2}([./])\d{1,2}\1\d{4}(?!\w)"
DASHED_DATE = r"(?<![\w./-])\d{1,2}-\d{1,2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = (r"(?<!\w)(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
         r"|(?<![\w.,/-])(?:\+?1[ .-]?)?[2-9]\d{9}(?![\w-]|[.,]\d)")
WORLD_PHONE = r"(?<!\w)\+[2-9](?:[ ./-]?(?:\(\d{1,4}\)|\d)){6,14}(?!\w)"
#: Calling codes of one or two digits; all others have three.
CALLING_CODE = r"^(7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Countries by the length of their account numbers (IBAN).
ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNT = r"(?<!\w)(?:" + "|".join(
    rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in ACCOUNT_SIZES.items()) + r")(?!\w)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
PATTERN = "|".join((SECRET, ACCESS_KEY, EMAIL, ACCOUNT, TIMESTAMP, ISO_DATE, YEAR_DATE, DAY_DATE.replace(r"\1", "[./]"), DASHED_DATE,
                    ADDRESS, SOCIAL, WORLD_PHONE, PHONE, CARD))


def _keyed(key: str, *parts: Column | str) -> Column:
    """Hexadecimal SHA-256 of the key and the parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts)), 256)


def permute(key: str, kind: Column | str, left: Column, lefts: Column | int, right: Column, rights: Column | int) -> Column:
    """Keyed permutation of the pairs (0 to lefts - 1, 0 to rights - 1), as a struct ``x, y``."""
    start = F.struct(left.cast("bigint").alias("x"), F.lit(lefts).cast("bigint").alias("xs"),
                     right.cast("bigint").alias("y"), F.lit(rights).cast("bigint").alias("ys"))

    def turn(s: Column, i: Column) -> Column:
        draw = F.conv(F.substring(_keyed(key, kind, i, s["y"]), 1, 15), 16, 10).cast("bigint")
        return F.struct(s["y"].alias("x"), s["ys"].alias("xs"), F.pmod(s["x"] + draw, s["xs"]).alias("y"), s["xs"].alias("ys"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _permute_digits(key: str, kind: str, digits: Column, size: int) -> Column:
    """Another string of ``size`` digits."""
    half = size // 2
    mixed = permute(key, f"{kind}{size}", F.substring(digits, 1, half), 10**half,
                    F.substring(digits, half + 1, size), 10 ** (size - half))
    return bound(mixed, lambda m: F.concat(F.lpad(m["x"].cast("string"), half, "0"), F.lpad(m["y"].cast("string"), size - half, "0")))


def _permute_any_digits(key: str, kind: Column, digits: Column) -> Column:
    """Another string of as many digits, of which there may be 2 to 30."""
    def mix(d: Column) -> Column:
        size, half = F.length(d), F.floor(F.length(d) / 2).cast("int")
        left, right = F.substr(d, F.lit(1), half), F.substr(d, half + 1, size)
        mixed = permute(key, F.concat_ws("|", kind, size.cast("string")), left, F.rpad(F.lit("1"), half + 1, F.lit("0")),
                        right, F.rpad(F.lit("1"), size - half + 1, F.lit("0")))
        return bound(mixed, lambda m: F.concat(F.lpad(m["x"].cast("string"), half, F.lit("0")),
                                               F.lpad(m["y"].cast("string"), size - half, F.lit("0"))))

    return bound(digits, mix)


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(s: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), F.struct(
            F.concat(s["text"], F.substr(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"),
        )).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next")))

    return F.aggregate(F.split(shape, ""), start, put, lambda s: s["text"])


def _checks_out(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(key: str, value: Column) -> Column:
    """Another number of the same length with a right check digit; null unless the value has one."""
    def renumber(digits: Column) -> Column:
        by_size = F.coalesce(*(F.when(F.length(digits) == n, _permute_digits(key, "card", digits, n - 1)) for n in range(13, 20)))
        whole = bound(by_size, lambda body: F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), _checks_out)[0])
        return F.when(_checks_out(digits), _fill(value, whole))

    return bound(F.regexp_replace(value, "[^0-9]", ""), renumber)


def _date(key: str, value: Column, pattern: str) -> Column:
    """Another day in the same notation; null unless the value is a day within 400 years."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))

    def move(d: Column) -> Column:
        mixed = permute(key, "date", F.floor(d / DAY_SPLIT[1]), DAY_SPLIT[0], d % DAY_SPLIT[1], DAY_SPLIT[1])
        moved = bound(mixed, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m["x"] * DAY_SPLIT[1] + m["y"]).cast("int")))
        return F.when(d.between(0, DAY_SPLIT[0] * DAY_SPLIT[1] - 1), F.date_format(moved, pattern))

    return bound(day, move)


def _timestamp(key: str, value: Column) -> Column:
    """Another day and minute; null unless the day exists."""
    hour, minute = F.substring(value, 12, 2).cast("int"), F.substring(value, 15, 2).cast("int")
    time = bound(permute(key, "time", hour, 24, minute, 60), lambda m: F.concat(
        F.lpad(m["x"].cast("string"), 2, "0"), F.lit(":"), F.lpad(m["y"].cast("string"), 2, "0")))
    return F.concat(_date(key, F.substring(value, 1, 10), "yyyy-MM-dd"), F.substring(value, 11, 1), time)


def _world_phone(key: str, value: Column) -> Column:
    """Another number under the same calling code."""
    def move(digits: Column) -> Column:
        code = F.regexp_extract(digits, CALLING_CODE, 1)
        return _fill(value, F.concat(code, _permute_any_digits(
            key, F.concat(F.lit("phone+"), code), F.substr(digits, F.length(code) + 1, F.length(digits)))))

    return bound(F.regexp_replace(value, "[^0-9]", ""), move)


def _remainder(account: Column) -> Column:
    """Account number modulo 97, the first four characters last and letters counted from 10."""
    moved = F.concat(F.substr(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), (rest * 10 + c.cast("int")) % 97).when(c != "", (rest * 100 + F.ascii(c) - 55) % 97).otherwise(rest)

    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _account(key: str, value: Column) -> Column:
    """Another account number of the same country with right check digits; null unless the value has them."""
    def renumber(account: Column) -> Column:
        own = F.substr(account, F.lit(5), F.length(account))
        shape = F.concat(F.substring(account, 1, 2), F.regexp_replace(own, "[0-9]", "0"))
        new = _permute_any_digits(key, F.concat(F.lit("account"), shape), F.regexp_replace(own, "[^0-9]", ""))
        checked = bound(new, lambda digits: F.concat(F.lpad((98 - _remainder(F.concat(
            F.substring(account, 1, 2), F.lit("00"), _fill(own, digits)))).cast("string"), 2, "0"), digits))
        return F.when(_remainder(account) == 1, _fill(value, checked))

    return bound(F.regexp_replace(value, " ", ""), renumber)


def _address(key: str, value: Column) -> Column:
    """Another IPv4 address; null unless every part is below 256."""
    def move(p: Column) -> Column:
        mixed = permute(key, "address", p[0] * 256 + p[1], 65536, p[2] * 256 + p[3], 65536)
        return F.when(F.forall(p, lambda n: n < 256), bound(mixed, lambda m: F.concat_ws(
            ".", *(part.cast("bigint").cast("string") for half in ("x", "y") for part in (F.floor(m[half] / 256), m[half] % 256)))))

    return bound(F.transform(F.split(value, r"\."), lambda n: n.cast("int")), move)


def pseudonym(key: str, value: Column) -> Column:
    """Pseudonym of one match of ``PATTERN``; the value itself if it does not prove valid."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    digits = F.regexp_replace(value, "[^0-9]", "")
    label = F.regexp_extract(value, r"^(.*?[=:]\s*[\"']?)", 1)
    secret = F.substr(value, F.length(label) + 1)
    dated = [
        F.when(value.rlike(shape), _date(key, value, pattern.replace("/", sep)))
        for sep in ("/", ".", "-") for shape, pattern in (
            (rf"^\d\d[{sep}]\d\d[{sep}]", "dd/MM/yyyy"), (rf"^\d\d[{sep}]\d\d[{sep}]", "MM/dd/yyyy"),
            (rf"^\d+[{sep}]\d+[{sep}]", "d/M/yyyy"), (rf"^\d+[{sep}]\d+[{sep}]", "M/d/yyyy"))
    ]
    return F.coalesce(
        F.when(whole(SECRET), F.concat(label, F.substr(F.repeat(_keyed(key, "secret", secret), F.ceil(F.length(secret) / 64).cast("int")),
                                                       F.lit(1), F.length(secret)))),
        F.when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), F.upper(F.substring(_keyed(key, "access", value), 1, 16)))),
        F.when(whole(EMAIL), F.concat(F.lit("user."), F.substring(_keyed(key, "email", F.lower(value)), 1, 16), F.lit("@example.org"))),
        F.when(whole(ACCOUNT), _account(key, value)),
        F.when(whole(TIMESTAMP), _timestamp(key, value)),
        F.when(whole(ISO_DATE), _date(key, value, "yyyy-MM-dd")),
        F.when(whole(YEAR_DATE), _date(key, value, "yyyy/MM/dd")),
        F.when(whole(DAY_DATE) | whole(DASHED_DATE), F.coalesce(*dated)),
        F.when(whole(ADDRESS), _address(key, value)),
        F.when(whole(SOCIAL), _fill(value, _permute_digits(key, "social", digits, 9))),
        F.when(whole(WORLD_PHONE), _world_phone(key, value)),
        F.when(whole(PHONE), _fill(value, F.concat(
            F.substr(digits, F.lit(1), F.length(digits) - 10), _permute_digits(key, "phone", F.substr(digits, F.length(digits) - 9), 10)))),
        F.when(whole(CARD), _card(key, value)),
        value,
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (text and any other columns) with pseudonyms in ``text``, and ``values_replaced``.

    Numbers that fail their check (card and account check digits, address range, calendar) are left alone.
    Null texts stay null with 0 replaced; an existing ``values_replaced`` is overwritten; equal
    rows stay equal; an empty table gives an empty result. Whoever holds ``key`` can undo the
    numbers and dates, so keep it apart from the data.
    """
    def replace(text: Column) -> Column:
        def join(found: Column) -> Column:
            new = F.transform(found, lambda v: pseudonym(key, v))
            return bound(new, lambda n: F.struct(
                F.array_join(F.zip_with(F.split(text, PATTERN), n, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "").alias("text"),
                F.size(F.filter(F.zip_with(found, n, lambda a, b: a != b), lambda x: x)).alias("n")))

        return bound(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), join)

    # Every pattern needs a digit, an at sign, an assignment or the prefix of an access key.
    done = docs.withColumn("_new", F.when(F.col("text").rlike("[0-9@=:]|AKIA"), replace(F.col("text"))))
    return done.withColumn("text", F.coalesce("_new.text", "text")).withColumn(
        "values_replaced", F.coalesce("_new.n", F.lit(0))).drop("_new")
