"""Keyed pseudonyms for personal data, in the format of what they replace.

Finds account numbers (13 to 19 digits that pass the Luhn check, also in groups
of four), phone numbers, IPv4 addresses, calendar dates and e-mail addresses,
and replaces each by another value of its kind. The replacement is a Feistel permutation under a
secret key: equal values get equal pseudonyms in every document, different
values different ones, and whoever holds the key can reverse it. Separators,
lengths and letter case stay; an account number still passes the Luhn check; an
address stays an address and a date a date between 1900 and 2100. Other long
numbers, such as timestamps and order numbers, stay as they are.

The key is a column, so that it need not stand in a query plan: ``secret_key``
gives one.

Only built-in column functions are used. A null text stays null, and text
without such values stays as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.columns import let

ROUNDS = 6
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MONTH, DAY = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
# Possessive, as Java matches other repeated groups by recursion, which long texts overflow.
MAILBOX = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Patterns of the kinds of values, tried in this order at each place. Accounts are whole runs of digit groups, in
#: which ``accounts`` looks for the numbers.
KINDS = {
    "email": rf"(?<![A-Za-z0-9._%+-]){MAILBOX}",
    "address": rf"(?<!\w|\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
    "date": rf"(?<![\w-])(?:19|20)\d\d-{MONTH}-{DAY}(?![\w]|-\d)",
    "phone": r"(?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
             r"|(?<![\w+])\+(?!1[ .(-])\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\w|[.-]\d)"
             r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])",
    "account": rf"(?<!\w|\d[.-])(?:\d{{4}}(?:[ -]\d{{4}}){{2,}}[ -](?!{MAILBOX})\d{{1,7}}|\d{{13,19}})(?!\w|[.-]\d)",
}
#: Shapes of account numbers by the mark that ``accounts`` puts before them; the first that passes the check counts.
SHAPES = {"a": r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7})", "b": r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}"}
MARKED = "|".join(mark + shape.replace("[ -]", "[ -][ab]?") for mark, shape in SHAPES.items())
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Days of the date domain, a product of two nearly equal numbers, and its first day.
DATE_SIDES, FIRST_DATE = (270, 271), "1900-01-01"


def secret_key(spark: SparkSession, key: str) -> Column:
    """The key, read from a table of one row when a query runs; plans and logs only name the table's column."""
    return spark.createDataFrame([(key,)], "secret string").scalar()


def _number(key: Column, tweak: str, round_: int, seen: Column) -> Column:
    """A number below 2^52 that depends on the key, the round and the other half."""
    text = F.concat(key, F.lit(f"|{tweak}|{round_}|"), seen.cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("bigint")


def permute_pair(left: Column, right: Column, sides: tuple[int, int], key: Column, tweak: str) -> tuple[Column, Column]:
    """Permute a number pair within ``0 <= left < sides[0]``, ``0 <= right < sides[1]``."""
    halves = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    for i in range(0, ROUNDS, 2):
        halves = let(halves, lambda h: F.struct(
            ((h["l"] + _number(key, tweak, i, h["r"])) % sides[0]).alias("l"), h["r"].alias("r")))
        halves = let(halves, lambda h: F.struct(
            h["l"].alias("l"), ((h["r"] + _number(key, tweak, i + 1, h["l"])) % sides[1]).alias("r")))
    return halves["l"], halves["r"]


def _shift(chars: Column, seen: Column, key: Column, tweak: str, round_: int) -> Column:
    """Move each digit and letter along its alphabet by an amount drawn from the other half."""
    def amount(i: Column) -> Column:
        text = F.concat(key, F.lit(f"|{tweak}|{round_}|"), F.floor(i / 16).cast("string"), F.lit("|"), seen)
        return F.conv(F.substring(F.sha2(text, 256), (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")

    def move(c: Column, i: Column) -> Column:
        out = c
        for alphabet in (DIGITS, LOWER, UPPER):
            place = F.instr(F.lit(alphabet), c)
            moved = F.substring(F.lit(alphabet), (place - 1 + amount(i)) % len(alphabet) + 1, F.lit(1))
            out = F.when((c != "") & (place > 0), moved).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(chars, ""), move), "")


def permute_text(value: Column, key: Column, tweak: str) -> Column:
    """Permute the digits and letters of short texts of equal shape; other characters stay."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("l"),
                      F.substring(value, middle + 1, F.length(value)).alias("r"))
    for i in range(0, ROUNDS, 2):
        halves = let(halves, lambda h: F.struct(
            _shift(h["l"], h["r"], key, tweak, i).alias("l"), h["r"].alias("r")))
        halves = let(halves, lambda h: F.struct(
            h["l"].alias("l"), _shift(h["r"], h["l"], key, tweak, i + 1).alias("r")))
    return F.concat(halves["l"], halves["r"])


def luhn_sum(digits: Column) -> Column:
    """Sum of the Luhn check, every second digit from the right but one doubled."""
    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, b: a + b)


def _into(shape: Column, digits: Column) -> Column:
    """Put digits, in order, in the places of the digits of ``shape``."""
    def place(state: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct((state["at"] + digit.cast("int")).alias("at"), F.concat(
            state["text"], F.when(digit, F.substring(digits, state["at"], F.lit(1))).otherwise(c)).alias("text"))

    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))
    return F.aggregate(F.split(shape, ""), start, place, lambda s: s["text"])


def account(value: Column, key: Column) -> Column:
    """Another account number of the same length and Luhn remainder."""
    def renumber(digits: Column) -> Column:
        size = F.length(digits)
        front = permute_text(F.substring(digits, F.lit(1), size - 1), key, "account")
        check = F.substring(digits, size, F.lit(1)).cast("int")
        return let(front, lambda new: F.concat(new, F.pmod(
            luhn_sum(digits) - luhn_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")))

    return _into(value, let(F.regexp_replace(value, "[^0-9]", ""), renumber))


def _weave(gaps: Column, names: Column) -> Column:
    """The gaps with a name between every two."""
    return F.concat(gaps[0], F.array_join(F.transform(names, lambda name, i: F.concat(name, gaps[i + 1])), ""))


def accounts(run: Column, key: Column) -> Column:
    """A run of digit groups with its account numbers replaced, and how many there were.

    A number may start at any group after a space. Each start of a number that
    passes the Luhn check gets a mark, and of marked numbers that overlap the
    first is taken.
    """
    def mark(groups: Column) -> Column:
        def start(group: Column, i: Column) -> Column:
            ahead = F.concat_ws("", *(F.get(groups, i + k) for k in range(6)))
            marks = F.lit("")
            for name, shape in reversed(SHAPES.items()):
                digits = F.regexp_replace(F.regexp_extract(ahead, rf"^{shape}(?!\d|-\d)", 0), "[^0-9]", "")
                marks = F.when(let(digits, lambda d: (d != "") & (luhn_sum(d) % 10 == 0)), F.lit(name)).otherwise(marks)
            return F.concat(marks, group)

        return F.array_join(F.transform(groups, start), "")

    def replace(marked: Column) -> Column:
        found = F.regexp_extract_all(marked, F.lit(MARKED), F.lit(0))
        names = F.transform(found, lambda value: account(F.translate(value, "ab", ""), key))
        gaps = F.transform(F.split(marked, MARKED, -1), lambda gap: F.translate(gap, "ab", ""))
        return F.struct(let(gaps, lambda g: _weave(g, names)).alias("text"), F.size(found).alias("replaced"))

    return let(let(F.split(run, "(?<= )"), mark), replace)


def phone(value: Column, key: Column) -> Column:
    """Another number behind the same country code."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    digits = F.regexp_replace(rest, "[^0-9]", "")
    return F.concat(code, _into(rest, permute_text(digits, key, "phone")))


def address(value: Column, key: Column) -> Column:
    """Another IPv4 address."""
    def renumber(part: Column) -> Column:
        n = [part[i].cast("int") for i in range(4)]
        left, right = permute_pair(n[0] * 256 + n[1], n[2] * 256 + n[3], (65536, 65536), key, "address")
        return F.transform(F.array(F.struct(left.alias("l"), right.alias("r"))), lambda h: F.concat_ws(
            ".", *(x.cast("string") for half in (h["l"], h["r"]) for x in (F.floor(half / 256), half % 256))))[0]

    return let(F.split(value, r"\."), renumber)


def date(value: Column, key: Column) -> Column:
    """Another date; text that names no day of the calendar stays."""
    def renumber(day: Column) -> Column:
        side = DATE_SIDES[1]
        left, right = permute_pair(F.floor(day / side), day % side, DATE_SIDES, key, "date")
        return F.date_format(F.date_add(F.lit(FIRST_DATE).cast("date"), (left * side + right).cast("int")), "yyyy-MM-dd")

    day = F.datediff(value.try_cast("date"), F.lit(FIRST_DATE).cast("date"))
    return F.coalesce(let(day, renumber), value)


def email(value: Column, key: Column) -> Column:
    """The same domain behind another name of the same shape."""
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_text(name, key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: Column) -> Column:
    """One found value with its pseudonym, by the kind that it matches, and how many values that replaced."""
    def one(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(1).alias("replaced"))

    kinds = {"email": one(email(value, key)), "address": one(address(value, key)), "date": one(date(value, key)),
             "phone": one(phone(value, key)), "account": accounts(value, key)}
    return reduce(lambda rest, kind: F.when(value.rlike(f"^(?:{KINDS[kind]})$"), kinds[kind]).otherwise(rest),
                  reversed(kinds), one(value))


def pseudonymize(text: Column, key: Column) -> Column:
    """The text with its personal values replaced, and ``replaced``, how many there were."""
    def replace(new: Column) -> Column:
        whole = let(F.split(text, ANY, -1), lambda gaps: _weave(gaps, F.transform(new, lambda n: n["text"])))
        return F.struct(F.when(F.size(new) > 0, whole).otherwise(text).alias("text"),
                        F.aggregate(new, F.lit(0), lambda total, n: total + n["replaced"]).alias("replaced"))

    untouched = F.struct(text.alias("text"), F.lit(0).alias("replaced"))
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    return F.when(text.rlike("[0-9@]"), let(F.transform(values, lambda value: pseudonym(value, key)), replace)
                  ).otherwise(untouched)
