"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

A value is permuted by a Feistel network whose rounds are keyed hashes: equal values get
equal pseudonyms in every document, different ones stay different, and a pseudonym is
again a value of its format (a card number passes its checksum, a date exists). A date with
slashes is read with the day first and, where there is no such date, with the month first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What is looked for, in this order where two could start at one place.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+)+"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
#: Country codes of telephone numbers: those of one digit, of two, and the rest, which have three.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d-])"
CARD = r"(?<![\d-])(?:\d{13,19}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{6} \d{5})(?![\d-])"
VALUE = "|".join((EMAIL, PHONE, ADDRESS, DATE, CARD))

#: The Gregorian calendar repeats after 146,097 days, which is 189 x 773.
FIRST_DAY, DAY_PARTS = "1800-01-01", (189, 773)


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> Column:
    """Permute the pairs of ``left`` below ``sizes[0]`` and ``right`` below ``sizes[1]``; returns a struct of both."""

    def turn(i: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, *sizes, i, other), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(pair: Column, i: Column) -> Column:
        l, r = pair["l"], pair["r"]
        return F.when(i % 2 == 0, F.struct(F.pmod(l + turn(i, r), sizes[0]).alias("l"), r.alias("r"))).otherwise(
            F.struct(l.alias("l"), F.pmod(r + turn(i, l), sizes[1]).alias("r"))
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(digits: Column, key: Column) -> Column:
    """Another string of as many digits (2 to 19)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), (power(half), power(size - half)), key)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), size - half, "0")))[0]


def in_layout(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one by ``digits``."""

    def sign(i: Column) -> Column:
        own = F.substr(value, i, F.lit(1))
        at = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9]", ""))
        return F.when(own.between("0", "9"), F.substr(digits, at, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), sign), "")


def luhn_sum(digits: Column, doubled_last: bool) -> Column:
    """Sum of the card checksum; every second digit counts double, the last one where ``doubled_last``."""

    def part(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == (0 if doubled_last else 1), F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + part(i))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one matched value; a value that does not pass the check of its format stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")

    # The country code stays, so a number has one pseudonym however its digits are grouped.
    country = F.regexp_extract(value, COUNTRY, 0)
    local = F.substr(value, F.length(country) + 1)
    phone = F.concat(country, in_layout(local, permute_digits(F.regexp_replace(local, "[^0-9]", ""), key)))

    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    checked = F.transform(F.array(permute_digits(body, key)), lambda b: F.concat(b, ((10 - luhn_sum(b, True) % 10) % 10).cast("string")))[0]
    card = F.when(luhn_sum(digits, False) % 10 == 0, in_layout(value, checked)).otherwise(value)

    octets = F.transform(F.split(value, "\\."), lambda o: o.cast("int"))
    mixed = permute(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (F.lit(65536), F.lit(65536)), key)
    dotted = F.transform(F.array(mixed), lambda p: F.concat_ws(".", *[(F.shiftright(p[s], b) % 256).cast("string") for s, b in (("l", 8), ("l", 0), ("r", 8), ("r", 0))]))[0]
    address = F.when(F.forall(octets, lambda o: o < 256), dotted).otherwise(value)

    def dated(layout: str) -> Column:
        day = F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY).cast("date"))
        pair = permute(F.floor(day / DAY_PARTS[1]), day % DAY_PARTS[1], tuple(map(F.lit, DAY_PARTS)), key)
        moved = F.transform(F.array(pair), lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * DAY_PARTS[1] + p["r"]).cast("int")), layout))[0]
        return F.when(F.coalesce(day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), F.lit(False)), moved).otherwise(value)

    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws(":", key, F.lower(value)), 256), 1, 12), F.lit("@"), F.substring_index(value, "@", -1))
    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(value.rlike(r"^[+(]"), phone)
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), dated("yyyy-MM-dd"))
        .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), dated("dd.MM.yyyy"))
        .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), F.when(F.try_to_date(value, "dd/MM/yyyy").isNotNull(), dated("dd/MM/yyyy")).otherwise(dated("MM/dd/yyyy")))
        .when(F.contains(value, F.lit(".")), address)
        .otherwise(card)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced; ``n_chars``, where there is one, is counted again.

    All other columns and rows stay as they are; a null text stays null, an empty one empty.
    The column ``n_values``, replaced if ``docs`` has one, counts the values that were changed.
    """
    text, secret = F.col("text"), F.lit(key)
    values = F.regexp_extract_all(text, F.lit(VALUE), F.lit(0))
    named = F.transform(values, lambda v: pseudonym(v, secret))
    changed = docs.withColumn("_values", F.when(text.rlike(VALUE), F.struct(values.alias("old"), named.alias("new"))))
    joined = F.array_join(F.zip_with(F.split(text, VALUE), F.col("_values.new"), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    out = changed.withColumns(
        {
            "text": F.when(F.col("_values").isNull(), text).otherwise(joined),
            "n_values": F.coalesce(F.size(F.filter(F.arrays_zip("_values.old", "_values.new"), lambda p: p["old"] != p["new"])), F.lit(0)).cast("long"),
        }
    ).drop("_values")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
