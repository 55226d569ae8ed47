"""Format-preserving pseudonyms for personal data in texts.

Values are found by their format and checked: card numbers by their check
digit, addresses and social security numbers by their ranges, dates by the
calendar.  A keyed Feistel
permutation then maps each value to another of the same format.  Being a
permutation, it keeps different values apart and equal values equal, within a
document and across documents, and can be undone with the key.

Each Feistel round shifts one half of the value by a keyed hash of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text import let

ROUNDS = 8
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
PHONE = "|".join(
    [
        r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        r"\+[0-9]{1,3}[ -]?(?:\(0\)[ -]?)?[0-9](?:(?:[ -][0-9]{2}){4}|(?:[ -][0-9]{3,4}){2})(?![0-9])",
        r"\+[0-9]{1,3}[ -]?\(0\)(?:[ -]?[0-9]{2,4}){3,4}(?![0-9])",
        r"\+[0-9]{1,3}(?:\.[0-9]{1,4}){2,4}\.[0-9]{2}(?:[0-9]{2})?(?![0-9])",
        r"\+[0-9]{1,3}(?:[ -]?[0-9]{2,4}){3,4}(?![0-9])",
    ]
)
DATE = r"(?<![0-9-])(?:18|19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
CARD = r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])"
LONG_GROUP_CARD = r"(?<![0-9A-Za-z])[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}(?![0-9A-Za-z])"

#: Not within a longer number, word or code.
_ALONE, _ENDS = r"(?<![0-9A-Za-z])(?<![0-9A-Za-z][./+-])", r"(?![0-9A-Za-z]|[./-][0-9A-Za-z])"
SOCIAL = rf"{_ALONE}(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_ENDS}"
DAY_DATE = rf"{_ALONE}[0-9]{{1,2}}(?:/[0-9]{{1,2}}/|\.[0-9]{{1,2}}\.|-[0-9]{{1,2}}-)(?:18|19|20|21)[0-9]{{2}}{_ENDS}"
#: Numbers parted by spaces alone must have valid area and exchange codes, or begin with the 0 of a trunk call.
NATIONAL_PHONE = (
    rf"{_ALONE}(?:(?:1[ .-])?(?:\([0-9]{{3}}\)[ .-]?[0-9]{{3}}[ .-]?|[0-9]{{3}}-[0-9]{{3}}-|[0-9]{{3}}\.[0-9]{{3}}\.|[2-9][0-9]{{2}} [2-9][0-9]{{2}}[ -])[0-9]{{4}}"
    rf"|0[1-9](?:[ .-][0-9]{{2}}){{4}}|\(?0[1-9][0-9]{{1,3}}\)?[ /-][0-9]{{3,4}}[ -]?[0-9]{{3,4}}){_ENDS}"
)
ANY = "|".join([EMAIL, SECRET, ADDRESS, PHONE, DATE, CARD, LONG_GROUP_CARD, SOCIAL, DAY_DATE, NATIONAL_PHONE])

#: The calendar repeats after 400 years, 146,097 = 189 x 773 days.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)

#: Valid social security numbers: 898 areas (001 to 899 without 666) of 99 groups, with 9,999 numbers each.
SOCIAL_NUMBERS = (898 * 99, 9999)


def _hash(key: str, *parts: Column) -> Column:
    """The first 60 bits of a keyed SHA-256 as a number."""
    digest = F.sha2(F.concat_ws("/", F.lit(key), *[part.cast("string") for part in parts]).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the whole numbers from 0 to ``sizes[0] * sizes[1] - 1``."""
    high, low = (F.lit(size).cast("long") for size in sizes)
    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).cast("long").alias("b"))

    def step(state: Column, turn: Column) -> Column:
        a = F.pmod(state["a"] + _hash(key, turn, state["b"]), high)
        b = F.pmod(state["b"] + _hash(key, turn, state["a"]), low)
        odd = turn % 2 == 1
        return F.struct(F.when(odd, a).otherwise(state["a"]).alias("a"), F.when(odd, state["b"]).otherwise(b).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: state["a"] * low + state["b"])


def permute_text(value: Column, alphabets: list[str], key: str) -> Column:
    """Permute the texts with the same kinds of characters: each character moves within its own alphabet.

    Characters of no alphabet stay as they are.  A single character has
    nothing to be mixed with and is shifted by the key alone.
    """

    def shifted(part: Column, other: Column, turn: Column) -> Column:
        def move(char: Column, i: Column) -> Column:
            moved = char
            for alphabet in alphabets:
                at = F.call_function("instr", F.lit(alphabet), char)
                to = F.pmod(at - 1 + _hash(key, turn, i, other), F.lit(len(alphabet))).cast("int") + 1
                moved = F.when((at > 0) & (char != ""), F.substring(F.lit(alphabet), to, F.lit(1))).otherwise(moved)
            return moved

        return F.array_join(F.transform(F.split(part, ""), move), "")

    half = F.ceil(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))

    def step(state: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        return F.struct(
            F.when(odd, shifted(state["a"], state["b"], turn)).otherwise(state["a"]).alias("a"),
            F.when(odd, state["b"]).otherwise(shifted(state["b"], state["a"], turn)).alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.concat(state["a"], state["b"]))


def _refill(pattern: Column, digits: Column) -> Column:
    """Write ``digits`` over the digits of ``pattern``, keeping its other characters."""
    between = F.split(F.regexp_replace(pattern, "[0-9]", "#"), "#", -1)
    return F.array_join(F.zip_with(between, F.split(digits, ""), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _card(value: Column, key: str) -> Column:
    def permuted(digits: Column) -> Column:
        def checked(body: Column) -> Column:
            ends = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string")))
            return F.filter(ends, lambda number: F.call_function("luhn_check", number))[0]

        body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), [DIGITS], key + "/card")
        return F.when(F.call_function("luhn_check", digits), _refill(value, let(body, checked))).otherwise(value)

    return let(F.regexp_replace(value, "[^0-9]", ""), permuted)


def _phone(value: Column, key: str) -> Column:
    def permuted(digits: Column) -> Column:
        own = F.greatest(F.length(digits) - 9, F.lit(0))
        return F.concat(F.substring(digits, F.lit(1), own), permute_text(F.substring(digits, own + 1, F.lit(9)), [DIGITS], key + "/phone"))

    return _refill(value, let(F.regexp_replace(value, "[^0-9]", ""), permuted))


def _address(value: Column, key: str) -> Column:
    def permuted(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
        octets = let(
            permute_number(number, (65536, 65536), key + "/address"),
            lambda n: F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda bits: F.call_function("shiftright", n, bits).bitwiseAND(F.lit(255))),
        )
        return F.when(F.forall(parts, lambda part: part < 256), F.array_join(octets.cast("array<string>"), ".")).otherwise(value)

    return let(F.split(value, r"\.").cast("array<long>"), permuted)


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.call_function("try_to_date", value, F.lit("yyyy-MM-dd")), F.lit(FIRST_DAY).cast("date")).cast("long")
    other = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, DAYS, key + "/date").cast("int"))
    return F.coalesce(other.cast("string"), value)


def _day_date(value: Column, key: str) -> Column:
    """Dates that end with the year: with dots the day is read first, else the month; the other way round if only that is a date.

    Such a date has a day after the 12th.  So has its pseudonym, or it would be read as another date.
    """
    parts = F.translate(value, ".-", "//")
    usual, other = (F.when(F.contains(value, F.lit(".")), F.lit(a)).otherwise(F.lit(b)) for a, b in (("d/M/yyyy", "M/d/yyyy"), ("M/d/yyyy", "d/M/yyyy")))
    first_day = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        return permute_number(day, DAYS, key + "/date")

    def written(read: Column) -> Column:
        def late(day: Column) -> Column:
            again = F.dayofmonth(F.date_add(first_day, day.cast("int"))) <= 12
            return F.when(again, moved(day)).otherwise(day)

        day = moved(F.datediff(read["date"], first_day).cast("long"))
        day = F.when(read["usual"], day).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(64)), day, lambda at, _: late(at)))
        return let(F.date_add(first_day, day.cast("int")), lambda new: spelled(new, read["usual"]))

    def spelled(new: Column, is_usual: Column) -> Column:
        day_first = F.contains(value, F.lit(".")) == is_usual
        padded = value.rlike("^[0-9]{2}.[0-9]{2}.")
        day, month = (F.when(padded, F.lpad(part.cast("string"), 2, "0")).otherwise(part.cast("string")) for part in (F.dayofmonth(new), F.month(new)))
        sign = F.regexp_extract(value, "[^0-9]", 0)
        return F.concat_ws("", F.when(day_first, day).otherwise(month), sign, F.when(day_first, month).otherwise(day), sign, F.year(new).cast("string"))

    by_usual = F.call_function("try_to_date", parts, usual)
    by_other = F.call_function("try_to_date", parts, other)
    read = F.struct(F.coalesce(by_usual, by_other).alias("date"), by_usual.isNotNull().alias("usual"))
    return let(read, lambda found: F.when(found["date"].isNull(), value).otherwise(written(found)))


def _social(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    row = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1

    def written(number: Column) -> Column:
        row = F.floor(number / SOCIAL_NUMBERS[1])
        area = F.floor(row / 99) + 1
        return F.format_string("%03d-%02d-%04d", area + F.when(area >= 666, 1).otherwise(0), F.pmod(row, F.lit(99)) + 1, F.pmod(number, F.lit(SOCIAL_NUMBERS[1])) + 1)

    return let(permute_number(row * SOCIAL_NUMBERS[1] + serial - 1, SOCIAL_NUMBERS, key + "/social"), written)


def _secret(value: Column, key: str) -> Column:
    """Upper-case secrets get the pseudonym of their lower-case form in upper case; mixed ones keep the case of each letter."""
    whole = permute_text(F.lower(value), [HEX], key + "/secret")
    mixed = permute_text(value, [DIGITS, HEX[10:], HEX[10:].upper()], key + "/secret")
    return F.when(value == F.lower(value), whole).when(value == F.upper(value), F.upper(whole)).otherwise(mixed)


def _email(value: Column, key: str) -> Column:
    name = permute_text(F.substring_index(value, "@", 1), [DIGITS, LETTERS, LETTERS.upper()], key + "/email")
    return F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value found by ``ANY``; values that fail their check stay as they are."""
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(F.startswith(value, F.lit("+")), _phone(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^(?:{CARD}|{LONG_GROUP_CARD})$"), _card(value, key))
        .when(value.rlike(f"^{SOCIAL}$"), _social(value, key))
        .when(value.rlike(f"^{DAY_DATE}$"), _day_date(value, key))
        .when(value.rlike(f"^{NATIONAL_PHONE}$"), _phone(value, key))
        .otherwise(_secret(value, key))
    )


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` and add ``n_replaced``, the number of values replaced.

    Null texts stay null with 0 replaced.  Keep ``key`` secret: it links
    pseudonyms to their values.
    """
    keep = [c for c in documents.columns if c != "n_replaced"]
    found = F.when(F.col(text).rlike("[0-9]|@"), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    searched = documents.select(*keep, found.alias("__found")).withColumn(
        "__new", F.when(F.size("__found") > 0, F.transform("__found", lambda value: pseudonym(value, key)))
    )
    between = F.split(F.col(text), ANY, -1)
    rewritten = F.array_join(F.zip_with(between, F.col("__new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda differs: differs))
    return searched.select(
        *[F.when(F.col("__new").isNull(), F.col(c)).otherwise(rewritten).alias(c) if c == text else c for c in keep],
        F.when(F.col("__new").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"),
    )


def pseudonymised_documents(documents: DataFrame, key: str) -> DataFrame:
    return pseudonymise(documents.select("doc_id", "text"), key)
