"""Replace personal numbers, dates, addresses and secrets in texts by pseudonyms.

A pseudonym has the format of what it replaces: a card number stays a valid card
number, a date stays a date. It comes from a Feistel network keyed with a secret,
which is a permutation within the format: equal values get equal pseudonyms in
all documents, and different values stay different. All steps are column
expressions; a text without a match costs one search.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.columns import let

ROUNDS = 4
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of names beyond A-Z that are replaced among themselves: Latin with accents, and Cyrillic.
MORE_LETTERS = tuple("".join(c for c in map(chr, range(start, end)) if c.isalpha())
                     for start, end in ((0xC0, 0xDF), (0xDF, 0x100), (0x410, 0x430), (0x430, 0x450)))

HEX_KEY, ACCESS_KEY = r"(?=[A-Fa-f]*+\d)[0-9A-Fa-f]{32,}+(?!\w)", r"AKIA[0-9A-Z]{16}(?!\w)"
HEX_GROUP = "[0-9A-Fa-f]{1,4}"
#: What is looked for, first match wins. Repeats are bounded or possessive, so long texts stay linear.
PATTERNS = {
    "email": (r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"),
    "bank_account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?!\w)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "iso_date": r"(?<![\w.-])\d{4}-\d{2}-\d{2}(?=[Tt]\d{2}|(?![\w-]))",
    "dotted_date": r"(?<![\w.])\d{2}\.\d{2}\.\d{4}(?!\.?\w)",
    "slashed_date": r"(?<![\w/])\d{2}/\d{2}/\d{4}(?![\w/])",
    "short_date": r"(?<![\w/])\d{1,2}/\d{1,2}/\d{4}(?![\w/])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    # with blanks it looks like a row of numbers, unless its name stands before it
    "named_social": r"(?<=(?i:ssn|social security)[ :#]{1,3})\d{3} \d{2} \d{4}(?![\w-])",
    "address": r"(?<![\w.])(?<!(?i:version|release|build|firmware)[ :]{1,2})\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    # a long group first, or five groups at least, so that times of day and slices stay
    "long_address": (rf"(?<![\w:.])(?:(?=[0-9A-Fa-f]{{4}}:)|(?=(?:{HEX_GROUP}:{{1,2}}){{4}})){HEX_GROUP}"
                     rf"(?=[A-Fa-f:]*+\d)(?::{{1,2}}{HEX_GROUP}){{2,7}}(?![\w:])"
                     rf"|(?<![\w:.])(?i:fe80|f[cd][0-9a-f]{{2}}|2[0-9a-f]{{3}})::{HEX_GROUP}(?![\w:])"),
    # without a country code: three, three and four digits, with brackets or a last hyphen or point to tell them
    # from a row of numbers; or a leading 0 and 9 to 12 digits in all
    "local_phone": (r"(?<![\w.+/-])(?:(?:1[ .-])?(?:\(\d{3}\)[ .-]?\d{3}[ .-]|[2-9]\d{2}[ .-]\d{3}[.-])\d{4}(?![\w-])"
                    r"|(?=\(?0(?:[ ()/.-]{0,2}\d){8,11}(?![ .-]?\w))"
                    r"(?:\(0\d{1,4}\)[ /-]?|0\d{1,4}[ /-])\d{2,8}+(?:[ -]\d{2,8}+){0,4}+(?![\w-]))"),
}
#: Where a group of digits ends.
GROUP_END = r"(?!\w|-[A-Za-z_])"
PATTERNS |= {
    # a whole run of digit groups, up to where something else begins; _card finds the numbers in it
    "card": (rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}})\d{{1,19}}+{GROUP_END}"
             rf"(?:[ -](?!{'|'.join(PATTERNS.values())})\d{{1,19}}+{GROUP_END})*+"),
    "access_key": rf"(?<!\w){ACCESS_KEY}",
    "password": r"(?<!\w)(?i:password)=[^\s\"]++",
    # other names and ways to write it: the value has a digit, or else it may be prose; keys have kinds of their own
    "secret": (r"""(?<![A-Za-z0-9])(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?\x20?[:=]\x20?["']?"""
               rf"""(?!{HEX_KEY}|{ACCESS_KEY})(?=[^\s"',;\d]*+\d)[^\s"',;]{{6,}}+"""),
    "hex_key": rf"(?<!\w){HEX_KEY}",
}
#: How a match looks by itself, where its pattern depends on what stands before it.
FORMS = PATTERNS | {"named_social": r"\d{3} \d{2} \d{4}"}
#: Groups of digits that a printed card number has at most.
CARD_GROUPS = 6
DATE_FORMATS = {"iso_date": "yyyy-MM-dd", "dotted_date": "dd.MM.yyyy", "slashed_date": "MM/dd/yyyy",
                "short_date": "M/d/yyyy"}
#: One full cycle of the calendar, so that every number of days is a date of these 400 years.
FIRST_DAY, DAYS = "1800-01-01", (27, 5411)


def _noise(key: str, kind: str, step: Column, value: Column) -> Column:
    """60 keyed pseudo-random bits of ``value``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"),
                                value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_number(value: Column, a: Column, b: Column, key: str, kind: str) -> Column:
    """Keyed permutation of 0 .. a*b-1: the two halves are shifted by each other's noise in turn."""
    def turn(halves: Column, step: Column) -> Column:
        left = F.pmod(halves["left"] + _noise(key, kind, 2 * step, halves["right"]) % a, a)
        return let(left, lambda moved: F.struct(moved.alias("left"), F.pmod(
            halves["right"] + _noise(key, kind, 2 * step + 1, moved) % b, b).alias("right")))

    start = F.struct(F.floor(value / b).cast("long").alias("left"), F.pmod(value, b).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda halves: halves["left"] * b + halves["right"])


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permutation of the strings of up to 18 digits of one length."""
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    high, low = F.substring(digits, F.lit(1), n - half), F.substring(digits, n - half + 1, half)

    def turn(halves: Column, step: Column) -> Column:
        a, b = power(n - half), power(half)
        left = F.pmod(halves["left"] + _noise(key, kind, 2 * step, halves["right"]) % a, a)
        return let(left, lambda moved: F.struct(moved.alias("left"), F.pmod(
            halves["right"] + _noise(key, kind, 2 * step + 1, moved) % b, b).alias("right")))

    start = F.struct(high.cast("long").alias("left"), low.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda halves: F.concat(
        F.lpad(halves["left"].cast("string"), n - half, F.lit("0")),
        F.lpad(halves["right"].cast("string"), half, F.lit("0"))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; separators stay."""
    before = lambda i: F.length(_digits(F.substring(value, F.lit(1), i)))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, before(i) + 1, F.lit(1))).otherwise(c)), "")


def check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10: 0 for a valid number."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: let(
        c.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10


def _card_digits(digits: Column, key: str) -> Column:
    """Another valid card number for one of 13 to 19 digits, null for anything else."""
    def renumber(digits: Column) -> Column:
        body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return let(body, lambda own: F.concat(own, F.pmod(
            10 - check_sum(F.concat(own, F.lit("0"))), F.lit(10)).cast("string")))
    return let(digits, lambda d: F.when(F.length(d).between(13, 19), F.when(check_sum(d) == 0, renumber(d))))


def _card(value: Column, key: str) -> Column:
    """Replace the card numbers in a run of digit groups; a security code or date beside them stays.

    A number is one group, or up to six of three or more digits as cards are printed, else
    the whole run. Where valid numbers overlap, all their digits are replaced.
    """
    def joined(groups: Column, start: Column, n: Column) -> Column:
        return F.array_join(F.slice(groups, start + 1, n), "")

    def numbers(groups: Column, n: Column) -> Column:
        """For every group, what replaces the number of ``n`` groups that starts there."""
        def number(group: Column, i: Column) -> Column:
            printed = ~group.rlike("^(?:[01]|20)") & F.forall(F.slice(groups, i + 1, n), lambda g: F.length(g) > 2)
            fits = (i + n <= F.size(groups)) & ((n == 1) | printed)
            return F.when(fits, _card_digits(joined(groups, i, n), key))
        return F.transform(groups, number)

    def replaced(groups: Column, found: Column) -> Column:
        def own(group: Column, i: Column) -> Column:
            parts = [F.when(i >= back, F.substring(
                F.get(F.get(found, F.lit(n - 1)), i - back),
                F.length(joined(groups, F.greatest(i - back, F.lit(0)), F.lit(back))) + 1, F.length(group)))
                for n in range(1, CARD_GROUPS + 1) for back in range(n)]
            return F.coalesce(*parts, group)
        gaps = F.slice(F.split(value, r"\d+"), F.lit(2), F.size(groups))
        return F.array_join(F.zip_with(F.transform(groups, own), gaps, lambda a, b: F.concat(a, b)), "")

    def search(groups: Column) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.lit(CARD_GROUPS)), lambda n: numbers(groups, n))
        whole = let(_card_digits(_digits(value), key), lambda new: F.when(new.isNotNull(), _with_digits(value, new)))
        return let(found, lambda f: F.when(F.exists(F.flatten(f), lambda x: x.isNotNull()), replaced(groups, f))
                   .otherwise(F.coalesce(whole, value)))
    return let(F.split(value, "[ -]"), search)


def _american(digits: Column, key: str) -> Column:
    """1 and another number with valid area and exchange codes (200 to 999)."""
    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("long")

    number = (part(2, 3) - 200) * 8_000_000 + (part(5, 3) - 200) * 10_000 + part(8, 4)
    return let(permute_number(number, F.lit(800), F.lit(8_000_000), key, "phone"), lambda x: F.concat(
        F.lit("1"), (200 + F.floor(x / 8_000_000)).cast("string"),
        (200 + F.floor(x % 8_000_000 / 10_000)).cast("string"),
        F.lpad((x % 10_000).cast("string"), 4, "0")))


def _phone(value: Column, key: str) -> Column:
    """The country code, or the 0 in its place, stays; American numbers are the same with and without +1."""
    def renumber(d: Column) -> Column:
        code = F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+(\d{1,3})(?=\D)", 1))).otherwise(
            F.length(F.regexp_extract(d, "^[01]?", 0)))
        full = F.when(~value.startswith("+") & (F.length(d) == 10), F.concat(F.lit("1"), d)).otherwise(d)
        other = F.concat(F.substring(d, F.lit(1), code), _permute_digits(
            F.substring(d, code + 1, F.length(d) - code), key, "phone"))
        american = let(full, lambda f: F.when(f.rlike(r"^1[2-9]\d\d[2-9]\d{6}$"), F.right(
            _american(f, key), F.length(d))))
        return _with_digits(value, F.coalesce(american, F.when(F.length(d) - code <= 18, other), d))
    return let(_digits(value), renumber)


def _date(value: Column, pattern: str, key: str) -> Column:
    a, b = DAYS
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first).cast("long")
    moved = permute_number(day, F.lit(a), F.lit(b), key, "date")
    return let(day, lambda d: F.when((d >= 0) & (d < a * b), F.date_format(
        F.date_add(first, moved.cast("int")), pattern)).otherwise(value))


def _social(value: Column, key: str) -> Column:
    """Area 001-899 without 666, group 01-99, serial 0001-9999; other numbers are left alone."""
    area, group, serial = (F.substring(value, s, n).cast("long") for s, n in ((1, 3), (5, 2), (8, 4)))
    number = (area - 1 - (area > 666).cast("long")) * 989_901 + (group - 1) * 9_999 + serial - 1
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)

    def written(x: Column) -> Column:
        index = F.floor(x / 989_901)
        parts = [(index + 1 + (index >= 665).cast("long"), 3), (F.floor(x % 989_901 / 9_999) + 1, 2), (x % 989_901 % 9_999 + 1, 4)]
        first, second, third = (F.lpad(part.cast("string"), n, "0") for part, n in parts)
        gap = F.substring(value, 4, 1)
        return F.concat(first, gap, second, gap, third)
    return F.when(valid, let(permute_number(number, F.lit(898), F.lit(989_901), key, "social"), written)
                  ).otherwise(value)


def _address(value: Column, key: str) -> Column:
    def renumber(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
        octets = lambda x: F.array_join(F.array(*[
            (F.floor(x / 256 ** k) % 256).cast("string") for k in (3, 2, 1, 0)]), ".")
        return F.when(F.forall(parts, lambda x: x < 256), let(permute_number(
            number, F.lit(65_536), F.lit(65_536), key, "address"), octets)).otherwise(value)
    return let(F.split(value, r"\.").cast("array<long>"), renumber)


def _permute_text(value: Column, alphabets: tuple[str, ...], key: str, kind: str) -> Column:
    """Permute letters and digits within their alphabets: each half is shifted by the other's noise."""
    def shifted(own: Column, other: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), other), 256)

        def move(noise: Column) -> Column:
            def one(c: Column, i: Column) -> Column:
                by = F.conv(F.substring(noise, i % 60 + 1, F.lit(4)), 16, 10).cast("int")
                new = c
                for letters in alphabets:
                    place = F.instr(F.lit(letters), c)
                    new = F.when(place > 0, F.substring(
                        F.lit(letters), (place - 1 + by) % len(letters) + 1, F.lit(1))).otherwise(new)
                return new
            return F.array_join(F.transform(F.split(own, ""), one), "")
        return let(digest, move)

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("left"),
                     F.substring(value, half + 1, F.length(value)).alias("right"))

    def turn(halves: Column, step: Column) -> Column:
        return let(shifted(halves["left"], halves["right"], 2 * step), lambda moved: F.struct(
            moved.alias("left"), shifted(halves["right"], moved, 2 * step + 1).alias("right")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda halves: F.concat(halves["left"], halves["right"]))


def remainder_97(account: Column) -> Column:
    """What the account number, its country and check digits moved to the end, leaves modulo 97; 1 if it is valid."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    value = lambda c: F.instr(F.lit(DIGITS + UPPER), c) - 1
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda total, c: let(
        value(c), lambda v: (total * F.when(v > 9, 100).otherwise(10) + v) % 97))


def _bank_account(value: Column, key: str) -> Column:
    """Another valid account of the same country and form; a short word after the number stays."""
    def renumber(written: Column) -> Column:
        def checked(account: Column) -> Column:
            body = _permute_text(F.substring(account, F.lit(5), F.length(account)), (DIGITS, UPPER), key, "bank_account")
            return let(F.concat(F.substring(account, 1, 2), F.lit("00"), body), lambda new: F.concat(
                F.substring(new, 1, 2), F.lpad((98 - remainder_97(new)).cast("string"), 2, "0"),
                F.substring(new, F.lit(5), F.length(new))))

        def spaced(new: Column) -> Column:
            return F.when(written.contains(" "), F.btrim(F.regexp_replace(new, "(.{4})", "$1 "))).otherwise(new)
        return let(F.replace(written, F.lit(" "), F.lit("")), lambda account: F.when(
            remainder_97(account) == 1, let(checked(account), spaced)))

    number = F.regexp_extract(value, "^(.*) [^ ]+$", 1)
    return F.coalesce(renumber(value), F.when(number != "", F.concat(
        renumber(number), F.substring(value, F.length(number) + 1, F.length(value)))), value)


def _hex_key(value: Column, key: str) -> Column:
    """A key in capitals gets the pseudonym of the same key in small letters, in capitals."""
    small = _permute_text(F.lower(value), (DIGITS + LOWER[:6],), key, "hex_key")
    mixed = _permute_text(value, (DIGITS, LOWER[:6], UPPER[:6]), key, "hex_key")
    return F.when(value == F.lower(value), small).when(value == F.upper(value), F.upper(small)).otherwise(mixed)


def pseudonym(value: Column, key: str) -> Column:
    """What replaces one match of :data:`PATTERNS`; numbers and dates that are not valid stay."""
    plain = (DIGITS, LOWER, UPPER)
    name = F.substring_index(value, "@", 1)
    named = F.regexp_extract(value, r"""^[^:=]*[:=]\x20?["']?""", 0)
    after = F.substring(value, F.length(named) + 1, F.length(value))
    made = {
        "email": F.concat(_permute_text(name, (*plain, *MORE_LETTERS), key, "email"), F.lit("@"),
                          F.substring_index(value, "@", -1)),
        "bank_account": _bank_account(value, key),
        **{kind: _date(value, pattern, key) for kind, pattern in DATE_FORMATS.items()},
        "social": _social(value, key),
        "named_social": _social(value, key),
        "long_address": _hex_key(value, key),
        "address": _address(value, key),
        "phone": _phone(value, key),
        "access_key": F.concat(F.lit("AKIA"), _permute_text(
            F.substring(value, 5, 16), (DIGITS, UPPER), key, "access_key")),
        "password": F.concat(F.substring(value, 1, 9), _permute_text(
            F.substring(value, F.lit(10), F.length(value)), plain, key, "password")),
        "secret": F.concat(named, _permute_text(after, plain, key, "password")),
        "hex_key": _hex_key(value, key),
    }
    # what is left of digits, spaces and hyphens alone is a run that may hold card numbers
    out = F.when(value.rlike(r"^\d[\d -]+$"), _card(value, key)).otherwise(value)
    for kind in reversed(made):
        form = f"{FORMS[kind]}|{FORMS['local_phone']}" if kind == "phone" else FORMS[kind]
        out = F.when(value.rlike(f"^(?:{form})$"), made[kind]).otherwise(out)
    return out


def pseudonym_key() -> str:
    """The secret in the environment variable ``PSEUDONYM_KEY``; without it, one for this run alone."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def pseudonymise(docs: DataFrame, key: str, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Texts with every found value replaced.

    Returns ``document`` (a struct of the ``carry`` columns, by default all),
    ``safe_text`` and ``n_replaced``. A null text stays null, with 0 replaced. Keep
    ``key`` secret: who knows it can undo the pseudonyms. The same key links equal
    values across documents and runs.
    """
    anything = "|".join(PATTERNS.values())
    carried = F.struct(*[F.col(f"`{c}`") for c in (carry or docs.columns)])
    source = F.col(text).cast("string")
    found = F.when(source.rlike("[0-9@=]"), F.regexp_extract_all(source, F.lit(anything), F.lit(0)))

    def rebuilt(values: Column) -> Column:
        between = F.split(source, anything)
        new = F.transform(values, lambda v: pseudonym(v, key))
        joined = lambda new: F.array_join(F.zip_with(between, new, lambda gap, v: F.concat(
            gap, F.coalesce(v, F.lit("")))), "")
        return F.when(F.size(values) > 0, let(new, lambda n: F.struct(
            joined(n).alias("text"), F.size(F.filter(F.zip_with(values, n, lambda a, b: a != b),
                                                     lambda x: x)).cast("long").alias("n"))))

    return docs.select(carried.alias("document"), source.alias("source"),
                       let(found, rebuilt).alias("new")).select(
        "document", F.coalesce("new.text", "source").alias("safe_text"),
        F.coalesce("new.n", F.lit(0).cast("long")).alias("n_replaced"))


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in their texts, columns as they came."""
    safe = pseudonymise(docs, key)
    return safe.select(*[(F.col("safe_text") if c == "text" else F.col(f"document.`{c}`")).alias(c)
                         for c in docs.columns])
