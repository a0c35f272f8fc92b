"""Format-preserving pseudonyms for personal data in texts.

Personal numbers, dates and addresses are found by form, checked (card check
digit, byte range, calendar) and replaced by others of the same form. A Feistel
network with a secret key permutes the values of each form, so equal values get
equal pseudonyms in every document and different values stay different.
"""

from __future__ import annotations

import os
import secrets
import warnings

from pyspark.sql import Column, DataFrame, functions as F

from crmscope.llm.words import let

ROUNDS = 8  # even, so that both halves are back in their places
BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Forms by name. Each match is checked further before it is replaced.
FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": r"(?<=[=:]\s?[\"']?)[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    # International bank account numbers, in one piece or in groups of four.
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
             r"|(?<![\d.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)",
    "ip": rf"(?<![\d.]){BYTE}(?:\.{BYTE}){{3}}(?!\.?\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])|(?<![\d.])[0-3]?\d\.[01]?\d\.(?:19|20)\d\d(?!\.?\d)"
            r"|(?<![\d/])[0-3]?\d/[0-3]?\d/(?:19|20)\d\d(?!/?\d)",
    # In one piece or grouped as printed on cards, so that a number beside a card is not taken for its end.
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
}
#: Any form. Few of them start with a letter, and none inside a word, so most places of a text are passed over at once.
ANY = (f"(?<![A-Za-z0-9])(?=[A-Za-z])(?:{'|'.join(FORMS[f] for f in ('email', 'secret', 'iban'))})"
       f"|(?=[0-9(+])(?:{'|'.join(form for name, form in FORMS.items() if name != 'iban')})")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"
#: First day, and two factors of the number of days, of each century; dates stay in theirs.
CENTURIES = (("1900-01-01", 92, 397), ("2000-01-01", 75, 487))
WALK = 64  # most steps to a day of the wanted kind; each step finds one with a chance of 0.39 or more


def _ints(values: Column) -> Column:
    return F.transform(values, lambda v: v.cast("int"))


def permuted(values: Column, sizes: Column, key: Column) -> Column:
    """A keyed permutation of mixed-radix numbers: digit i runs from 0 to ``sizes[i]`` - 1.

    Each round adds a keyed hash of one half, digit by digit, to the other half and swaps them.
    """
    def swap(state: Column, nth: Column) -> Column:
        seed = F.concat_ws(",", key, nth.cast("string"),
                           F.array_join(F.transform(state["right"], lambda d: d["value"].cast("string")), ","))
        moved = let(seed, lambda own: F.transform(state["left"], lambda d, i: F.struct(
            F.pmod(d["value"] + F.conv(F.substring(F.sha2(F.concat_ws(",", own, i.cast("string")), 256), 1, 12), 16, 10)
                   .cast("long"), d["size"]).cast("int").alias("value"), d["size"].alias("size"))))
        return F.struct(state["right"].alias("left"), moved.alias("right"))

    def shuffled(digits: Column) -> Column:
        half = F.floor(F.size(digits) / 2).cast("int")
        start = F.struct(F.slice(digits, 1, half).alias("left"),
                         F.slice(digits, half + 1, F.size(digits) - half).alias("right"))
        return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, swap,
                           lambda done: F.transform(F.concat(done["left"], done["right"]), lambda d: d["value"]))

    return let(F.zip_with(values, sizes, lambda v, size: F.struct(v.cast("int").alias("value"), size.cast("int").alias("size"))),
               shuffled)


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def _digits(text: Column) -> Column:
    return _ints(_characters(F.regexp_replace(text, r"\D", "")))


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its last digits replaced in order by ``digits``."""
    def refill(digits: Column) -> Column:
        kept = F.length(F.regexp_replace(text, r"\D", "")) - F.size(digits)
        before = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), r"\D", "")) - kept
        return F.array_join(F.transform(_characters(text), lambda c, i: F.when(
            c.rlike(r"\d") & (before(i) > 0), F.get(digits, before(i) - 1).cast("string")).otherwise(c)), "")

    return let(digits, refill)


def _check_sum(digits: Column) -> Column:
    """Luhn sum: every second digit from the right counts double, less 9 if that has two digits."""
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    return F.aggregate(F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d)),
                       F.lit(0), lambda total, d: total + d)


def _spelt(text: Column, alphabets: tuple[str, ...], key: Column) -> Column:
    """``text`` with its characters permuted within their alphabets; others stay."""
    def choose(c: Column, use, other) -> Column:
        out = F.when(F.lit(False), other)
        for a in alphabets:
            out = out.when(F.instr(F.lit(a), c) > 0, use(a))
        return out.otherwise(other)

    def spell(chars: Column) -> Column:
        values = F.transform(chars, lambda c: choose(c, lambda a: F.instr(F.lit(a), c) - 1, F.lit(0)))
        sizes = F.transform(chars, lambda c: choose(c, lambda a: F.lit(len(a)), F.lit(1)))
        return let(permuted(values, sizes, key), lambda new: F.array_join(F.transform(chars, lambda c, i: choose(
            c, lambda a: F.substring(F.lit(a), F.get(new, i) + 1, F.lit(1)), c)), ""))

    return let(_characters(text), spell)


def _email(text: Column, key: Column) -> Column:
    """Letters and digits change, but for the top-level domain; case is not kept."""
    name = F.regexp_extract(text, r"^(.*)\.", 1)
    return F.concat(_spelt(F.lower(name), (LETTERS, DIGITS), key), F.substring(text, F.length(name) + 1, F.length(text)))


def _secret(text: Column, key: Column) -> Column:
    new = _spelt(F.lower(text), (HEX,), key)
    return F.when(text == F.upper(text), F.upper(new)).otherwise(new)


def _phone(text: Column, key: Column) -> Column:
    """The last ten digits change, or all but the first; a country code stays."""
    return let(_digits(text), lambda d: let(
        F.slice(d, F.greatest(F.size(d) - 9, F.when(text.startswith("+"), 2).otherwise(1)), 10),
        lambda own: _refilled(text, permuted(own, F.transform(own, lambda _: F.lit(10)), key))))


def _remainder(number: Column) -> Column:
    """What is left of an account number divided by 97, where letters stand for 10 to 35."""
    return F.aggregate(_characters(number), F.lit(0), lambda rest, c: F.when(
        c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97)


def _iban(text: Column, key: Column) -> Column:
    """Bank account numbers with right check digits get another such number of their country; others stay."""
    def renumber(whole: Column) -> Column:
        country, account = F.substring(whole, 1, 2), F.substring(whole, F.lit(5), F.length(whole))

        def regrouped(new: Column) -> Column:
            check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
            number = F.concat(country, check, new)
            return F.when(text.contains(" "), F.rtrim(F.regexp_replace(number, "(.{4})", "$1 "))).otherwise(number)

        valid = _remainder(F.concat(account, F.substring(whole, 1, 4))) == 1
        return F.when(valid, let(_spelt(account, (CAPITALS, DIGITS), key), regrouped)).otherwise(text)

    return let(F.replace(text, F.lit(" "), F.lit("")), renumber)


def _social(text: Column, key: Column) -> Column:
    """Social security numbers that can be issued get another such number; others stay.

    Areas run from 001 to 899 without 666, groups from 01 and serials from 0001.
    """
    area, group, serial = (F.get(F.split(text, "-"), i).cast("int") for i in range(3))
    places = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    new = let(permuted(places, F.array(*map(F.lit, (898, 99, 9999))), key), lambda n: F.format_string(
        "%03d-%02d-%04d", F.get(n, 0) + F.when(F.get(n, 0) >= 665, 2).otherwise(1), F.get(n, 1) + 1, F.get(n, 2) + 1))
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), new).otherwise(text)


def _ip(text: Column, key: Column) -> Column:
    parts = _ints(F.split(text, r"\."))
    return F.array_join(F.transform(permuted(parts, F.array(*[F.lit(256)] * 4), key), lambda b: b.cast("string")), ".")


def _other_day(day: Column, key: Column) -> Column:
    """Another day of the same century."""
    first, a, b = (F.when(F.year(day) < 2000, F.lit(old)).otherwise(F.lit(new)) for old, new in zip(*CENTURIES))
    nth = F.datediff(day, first.cast("date"))
    new = permuted(F.array(F.floor(nth / b).cast("int"), (nth % b).cast("int")), F.array(a, b), key)
    return let(new, lambda n: F.date_add(first.cast("date"), F.get(n, 0) * b + F.get(n, 1)))


def _date(text: Column, key: Column) -> Column:
    """Another day of the same century in the same format; texts that are no calendar date stay.

    One day gets one pseudonym in all formats with a clear order. Slashed dates have the month first
    where that is possible. Those that could be read both ways get a date that can be, others one that can't.
    """
    parts, slashed = F.split(text, r"\D"), text.contains("/")
    a, b, c = (F.lpad(F.get(parts, i), 2, "0") if i < 2 else F.get(parts, i) for i in range(3))
    iso, month_first = text.rlike(r"^\d{4}"), slashed & (a <= "12")
    day = F.try_to_date(F.when(iso, text).when(month_first, F.concat_ws("-", c, a, b)).otherwise(F.concat_ws("-", c, b, a)),
                        "yyyy-MM-dd")
    short = text.rlike(r"^\d\D|\D\d\D")
    number = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))

    def walked(day: Column) -> Column:
        late = lambda d: F.dayofmonth(d) > 12
        return F.aggregate(F.sequence(F.lit(1), F.when(slashed, WALK).otherwise(1)), day, lambda d, i: F.when(
            (i == 1) | (late(d) != late(day)), _other_day(d, key)).otherwise(d))

    def spelt(new: Column) -> Column:
        d, m, y = number(F.dayofmonth(new)), number(F.month(new)), F.year(new).cast("string")
        return (F.when(iso, new.cast("string")).when(month_first, F.concat_ws("/", m, d, y))
                .when(slashed, F.concat_ws("/", d, m, y)).otherwise(F.concat_ws(".", d, m, y)))

    return let(day, lambda d: F.when(d.isNull(), text).otherwise(let(walked(d), spelt)))


def _card(text: Column, key: Column) -> Column:
    """Numbers whose check digit is right get another valid one; others stay."""
    def renumber(d: Column) -> Column:
        body = F.slice(d, 1, F.size(d) - 1)
        new = let(permuted(body, F.transform(body, lambda _: F.lit(10)), key), lambda b: F.concat(
            b, F.array((10 - _check_sum(F.concat(b, F.array(F.lit(0)))) % 10) % 10)))
        return F.when(_check_sum(d) % 10 == 0, _refilled(text, new)).otherwise(text)

    return let(_digits(text), renumber)


def pseudonym(text: Column, key: Column) -> Column:
    """The pseudonym of one match of ANY; matches that fail their form's check stay as they are."""
    own = lambda form: F.concat(key, F.lit(f",{form}"))
    return (
        F.when(text.contains("@"), _email(text, own("email")))
        .when(text.rlike(r"^[A-Z]{2}\d\d[ A-Z\d]+$"), _iban(text, own("iban")))
        .when(text.rlike("^[0-9A-Fa-f]{32,}$"), _secret(text, own("secret")))
        .when(text.rlike(r"^([+(]|\d{3}[ .-]\d{3}[ .-]\d{4}$)"), _phone(text, own("phone")))
        .when(text.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(text, own("social")))
        .when(text.rlike(r"^\d+(\.\d+){3}$"), _ip(text, own("ip")))
        .when(text.rlike(r"^(\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})$"), _date(text, own("date")))
        .otherwise(_card(text, own("card")))
    )


def secret_key() -> str:
    """The key in PSEUDONYM_KEY; where none is set, a new random one, with a warning."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set: this run's pseudonyms come from a random key and match no other run's")
    return key or secrets.token_hex(16)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all else in a text stays.

    Covers e-mail addresses, phone numbers, IPv4 addresses, dates from 1900 to 2099 (1984-12-31,
    31.12.1984, 12/31/1984 or 31/12/1984), payment card numbers, international bank account numbers, US
    social security numbers and assigned hexadecimal secrets. ``key`` is the secret that decides the
    pseudonyms: runs with one key agree. It comes from a one-row table, so that plans and event logs don't
    show it. ``count`` may name a column for the number of replacements. Null texts stay null, empty ones
    empty, and whole texts are searched, however long. Rows are handled alone, without a shuffle.
    """
    spare = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so it replaces none
    whole, secret = F.col(text), F.col(f"{spare}secret")
    keyed = docs.withColumn(f"{spare}secret", docs.sparkSession.createDataFrame([(key,)], "secret string").scalar())

    def replace(found: Column) -> Column:
        new = F.transform(found, lambda m: pseudonym(m, secret))
        pieces = let(new, lambda n: F.struct(
            F.array_join(F.transform(F.split(whole, ANY, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get(n, i), F.lit("")))),
                         "").alias("text"),
            F.size(F.filter(n, lambda m, i: m != F.get(found, i))).alias("n")))
        return F.when(F.size(found) > 0, pieces).otherwise(F.struct(whole.alias("text"), F.lit(0).alias("n")))

    replaced = let(F.regexp_extract_all(whole, F.lit(ANY), F.lit(0)), replace)
    kept = [c for c in docs.columns if c != count]
    # A generator's output is a column of its own, so its two parts are worked out together.
    out = keyed.withColumn(f"{spare}replaced", F.explode(F.array(replaced)))
    columns = [F.col(f"{spare}replaced.text").alias(text) if c == text else F.col(c) for c in kept]
    return out.select(*columns, *([F.coalesce(f"{spare}replaced.n", F.lit(0)).alias(count)] if count else []))
