"""String expressions over statement descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


# Upper-cased markers that decide the transaction type, tested in this order.
TYPE_MARKERS = [
    ("BLIK", None),  # needs both 'BLIK' and 'ZAKUP'
    ("CARD_PAYMENT", ["PLATNOSC KARTA", "PŁATNOŚĆ KARTĄ", "DOP. VISA"]),
    ("TRANSFER_IN", ["WYNAGRODZ", "ZWROT Z PODATKU", "ZFSS", "PREMIA"]),
    ("TRANSFER_OUT", ["TRANSFER TO", "PRZELEW"]),
    ("BANK_FEE", ["OPLATA", "OPŁATA"]),
]


def transaction_type(description: Column) -> Column:
    u = F.upper(description)
    expr = F.when(u.contains("BLIK") & u.contains("ZAKUP"), F.lit("BLIK"))
    for code, markers in TYPE_MARKERS[1:]:
        cond = None
        for m in markers:
            c = u.contains(m)
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit("UNKNOWN"))


def reference_number(description: Column) -> Column:
    """Digits right after the first ``ref:`` (any case); null if none."""
    return empty_to_null(F.regexp_extract(description, r"(?i)ref:([0-9]*)", 1))


_CARD = r"(?s)(?:PŁATNOŚĆ KARTĄ|DOP\. VISA).*?[0-9]+\.[0-9]{2} [A-Z]{3} (.*)$"
_BLIK = r"(?is)zakup blik(.*?)(?: ref:|$)"


def _bind(value: Column, fn):
    """Evaluate ``fn`` on ``value`` computed once per row (a one-element lambda).

    Spark shares common subexpressions only where they are always evaluated;
    binding keeps an expensive value (a regex over a long description) from
    being recomputed in every branch that uses it.
    """
    return F.transform(F.array(value), fn)[0]


def merchant_and_city_struct(description: Column) -> Column:
    """``struct(merchant, city)`` from card or BLIK text; both null for other text."""
    is_card = description.contains("PŁATNOŚĆ KARTĄ") | description.contains("DOP. VISA")
    is_blik = F.lower(description).contains("zakup blik")
    parts = F.struct(
        is_card.alias("card"),
        trim_ws(F.when(is_card, F.regexp_extract(description, _CARD, 1))).alias("rest"),
        trim_ws(F.when(~is_card & is_blik, F.regexp_extract(description, _BLIK, 1))).alias("blik"))

    def finish(p):
        def from_words(w):
            n = F.size(w)
            merchant = F.when(p["rest"] == "", None).when(n == 1, w[0]).otherwise(
                F.array_join(F.slice(w, 1, n - 1), " "))
            city = F.when((p["rest"] != "") & (n >= 2), F.element_at(w, -1))
            return F.struct(
                empty_to_null(F.when(p["card"], merchant).otherwise(p["blik"])).alias("merchant"),
                empty_to_null(F.when(p["card"], city)).alias("city"))
        return _bind(F.split(p["rest"], r"(?U)\s+"), from_words)

    return _bind(parts, finish)


def merchant_and_city(description: Column) -> tuple[Column, Column]:
    """Merchant and city from card or BLIK text; both null for other text."""
    s = merchant_and_city_struct(description)
    return s["merchant"], s["city"]
