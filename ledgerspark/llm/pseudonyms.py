"""Format-preserving pseudonyms for personal data in texts.

Card numbers, bank accounts (IBAN), phone numbers, e-mail and IP addresses and dates are found by one pattern, validated (check digits, octets, calendar), and replaced
by a keyed Feistel permutation within their own format. A permutation never maps two
values to one, and equal values get equal pseudonyms in every document, so links between
documents survive. Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![\w.+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
# Length of an account number (IBAN) by country, from the public registry.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
IBAN = r"(?<!\w)(?:%s)(?!\w)" % "|".join(
    rf"(?:{'|'.join(codes.split())})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    for n, codes in IBAN_LENGTHS.items())
IP = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
# Eight groups, or fewer around one double colon.
IPV6 = (r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}|(?:[0-9A-Fa-f]{1,4}:){2,7}:)(?![\w:])")
DATE = r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![/-]?\w)"
# Digits of a phone number after the country code, where all of a country's numbers have the same.
PHONE_DIGITS = {8: "45 47", 9: "31 33 34 41 48 351 353 380 420 421", 10: "1 7 30 44 90"}
FIXED = "|".join(rf"(?:{'|'.join(codes.split())})(?:[ .()-]{{0,2}}\d){{{n}}}" for n, codes in PHONE_DIGITS.items())
# Elsewhere a space ends a number whose last groups are joined by dots or hyphens. One with spaces throughout ends
# before an address or a date, but can't be told from a plain number that follows.
OTHER = (r"\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})"
         rf"(?:[ .-]?\d{{2,4}}(?:[.-]\d{{2,4}}){{1,3}}|(?:(?! (?:{IP}|{DATE}))[ .-]?\d{{2,4}}){{2,4}})")
NATIONAL = r"(?<![\w+])(?<!\w[.,-])(?:\(\d{3}\) ?\d{3}[ .-]?\d{4}|\d{3}-\d{3}-\d{4}|\d{3} \d{3} \d{3}|\d{3}-\d{3}-\d{3})(?![.,-]?\w)"
PHONE = rf"(?<![\w+])\+(?:{FIXED}|(?!(?:{'|'.join(' '.join(PHONE_DIGITS.values()).split())})){OTHER})(?!\w)"
# Three more digits after the usual four groups are part of the number or its security code; the check digit tells.
CARD = (r"(?<!\w)(?<!\w[.,-])(?:\d{13,19}|" + "|".join(
    rf"\d{{4}}(?:{x}\d{{4}}){{3}}(?:{x}\d{{3}}(?![ .-]?\d))?|\d{{4}}{x}\d{{6}}{x}\d{{5}}" for x in " -") + r")(?!\w)")
PERSONAL = "|".join([EMAIL, IBAN, PHONE, NATIONAL, IPV6, IP, DATE, CARD])
# Days are permuted within spans of a hundred years, 75 * 487 days; one of them begins on 1 January 1930.
SPAN, SPAN_START = (75, 487), -14_610
SYMBOL = "[0-9A-Za-z]"


def number(key: str, turn: Column, other: Column, place: Column | int = 0) -> Column:
    """A keyed pseudo-random number below 2**28 for a Feistel round."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), F.lit(place).cast("string"), other.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 7), 16, 10).cast("bigint")


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """Feistel permutation of the pairs below ``sizes``, as a struct ``left, right``."""

    def one_round(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (pair["left"] + number(key, turn, pair["right"])) % sizes[0]).otherwise(pair["left"]).alias("left"),
            F.when(even, pair["right"]).otherwise((pair["right"] + number(key, turn, pair["left"])) % sizes[1]).alias("right"))

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def permute_symbols(value: Column, key: str, letters: int = 26) -> Column:
    """Feistel permutation of a string that keeps each digit a digit and each of the first ``letters`` letters one of them, in its case.

    Either half's characters are turned by amounts that depend on the other half.
    """

    def turned(half: Column, other: Column, turn: Column) -> Column:
        def step(symbol: Column, place: Column) -> Column:
            def within(first: str, size: int) -> Column:
                return F.chr(F.lit(ord(first)) + (F.ascii(symbol) - ord(first) + number(key, turn, other, place)) % size)

            return (F.when(symbol.between("0", "9"), within("0", 10)).when(symbol.between("a", "z"), within("a", letters))
                    .when(symbol.between("A", "Z"), within("A", letters)).otherwise(symbol))

        return F.array_join(F.transform(F.split(half, ""), step), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    done = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start,
                       lambda s, turn: F.struct(s["b"].alias("a"), turned(s["a"], s["b"], turn).alias("b")))
    return F.concat(done["a"], done["b"])


def only_symbols(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def laid_over(value: Column, symbols: Column) -> Column:
    """``value`` with its letters and digits replaced one by one by ``symbols``, punctuation kept."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(SYMBOL), F.substr(symbols, F.length(only_symbols(F.substr(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""

    def weight(digit: Column, place: Column) -> Column:
        twice = 2 * digit.cast("int")
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weight), F.lit(0), lambda a, b: a + b)


def remainder_97(symbols: Column) -> Column:
    """Remainder by 97 of a string in which A-Z stand for 10 to 35."""
    return F.aggregate(F.split(symbols, ""), F.lit(0), lambda a, c: F.when(
        c.between("0", "9"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97)


def in_case_of(value: Column, new: Column) -> Column:
    """``new`` with capitals where ``value`` has them."""
    return F.array_join(F.zip_with(F.split(value, ""), F.split(new, ""), lambda a, b: F.when(a.between("A", "Z"), F.upper(b)).otherwise(b)), "")


def card(value: Column, key: str) -> Column:
    """The card number's pseudonym; a security code that follows stays."""
    found = only_symbols(value)
    short = F.substring(found, 1, 16)
    digits = F.when((F.length(found) == 19) & (F.length(value) > 19) & (luhn_sum(short) % 10 == 0), short).otherwise(found)
    body = permute_symbols(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, laid_over(value, F.concat(body, check.cast("string"), F.substr(found, F.length(digits) + 1))))


def account(value: Column, key: str) -> Column:
    symbols = only_symbols(value)
    country = F.substring(symbols, 1, 2)
    body = permute_symbols(F.substr(symbols, F.lit(5)), key)
    check = F.lpad((98 - remainder_97(F.concat(body, country, F.lit("00")))).cast("string"), 2, "0")
    valid = remainder_97(F.concat(F.substr(symbols, F.lit(5)), F.substring(symbols, 1, 4))) == 1
    return F.when(valid, laid_over(value, F.concat(country, check, body)))


def national_phone(value: Column, key: str) -> Column:
    return laid_over(value, permute_symbols(only_symbols(value), key))


def ipv6_address(value: Column, key: str) -> Column:
    """An address with the same groups; capitals don't matter for the link."""
    return in_case_of(value, laid_over(value, permute_symbols(only_symbols(F.lower(value)), key, letters=6)))


def phone(value: Column, key: str) -> Column:
    digits = only_symbols(value)
    return laid_over(value, F.concat(F.substring(digits, 1, 1), permute_symbols(F.substr(digits, F.lit(2)), key)))


def email(value: Column, key: str) -> Column:
    """An address with the same ending; capitals stay in place but don't matter for the link."""
    return in_case_of(value, lower_case_email(F.lower(value), key))


def lower_case_email(value: Column, key: str) -> Column:
    domain = F.substring_index(value, "@", -1)
    ending = F.substring_index(domain, ".", -1)
    name = F.substr(domain, F.lit(1), F.length(domain) - F.length(ending) - 1)
    return F.concat(permute_symbols(F.substring_index(value, "@", 1), key), F.lit("@"), permute_symbols(name, key),
                    F.lit("."), ending)


def ip_address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = permute_pair(F.get(octets, F.lit(0)) * 256 + F.get(octets, F.lit(1)),
                        F.get(octets, F.lit(2)) * 256 + F.get(octets, F.lit(3)), (65536, 65536), key)
    # One array element, so that the permutation runs once.
    new = F.get(F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *(x.cast("string") for h in ("left", "right") for x in (F.floor(p[h] / 256), p[h] % 256)))), F.lit(0))
    return F.when(F.array_max(octets) <= 255, new)


def date(value: Column, key: str) -> Column:
    """A date of the same span of a hundred years."""
    pattern = (F.when(F.substring(value, 5, 1) == "-", "yyyy-MM-dd").when(F.substring(value, 3, 1) == ".", "dd.MM.yyyy")
               .otherwise("dd/MM/yyyy"))
    days = SPAN[0] * SPAN[1]

    def written(form: str) -> Column:
        day = F.unix_date(F.try_to_timestamp(value, F.lit(form)).cast("date"))
        place = F.pmod(day - SPAN_START, F.lit(days))
        pair = permute_pair(F.floor(place / SPAN[1]), place % SPAN[1], SPAN, key)
        new = F.get(F.transform(F.array(pair), lambda p: p["left"] * SPAN[1] + p["right"]), F.lit(0))
        return F.date_format(F.date_from_unix_date((day - place + new).cast("int")), form)

    forms = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")
    return F.coalesce(*(F.when(pattern == f, written(f)) for f in forms))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one find, or the find itself if it isn't valid."""
    kinds = [(EMAIL, email), (IBAN, account), (PHONE, phone), (NATIONAL, national_phone), (IPV6, ipv6_address), (IP, ip_address),
             (DATE, date), (CARD, card)]
    chosen = F.lit(None).cast("string")
    for pattern, of in reversed(kinds):
        chosen = F.when(value.rlike(f"^(?:{pattern})$"), of(value, f"{key}|{of.__name__}")).otherwise(chosen)
    return F.coalesce(chosen, value)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, plus ``values_replaced``.

    Numbers and dates that don't validate stay as they are, and so do texts without
    finds. Null texts stay null with 0 replaced. Each row stands alone, so repeated
    documents get equal results and an empty table gives no rows. Whoever has ``key``
    can undo the permutation: keep it secret.
    """
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    marked = docs.drop("values_replaced").withColumn("_found", found).withColumn(
        "_new", F.when(F.size("_found") > 0, F.transform("_found", lambda v: pseudonym(v, key))))
    between = F.split("text", PERSONAL, -1)
    text = F.when(F.size("_found") > 0, F.array_join(F.zip_with(
        between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(F.col("text"))
    replaced = F.when(F.size("_found") > 0, F.size(F.filter(
        F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))).otherwise(0)
    return marked.withColumn("values_replaced", replaced).withColumn("text", text).drop("_found", "_new")
