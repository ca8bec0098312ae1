"""Replace personal data in texts by pseudonyms of the same format.

Card and account numbers (IBAN), telephone numbers, IPv4 addresses, social security
numbers, dates and the names in e-mail addresses are found by pattern and checked for
validity.  A keyed Feistel network then permutes each kind of value within its
valid values: equal values get equal pseudonyms in every document, different
ones differ, and card and account numbers keep valid check digits.  All of it is built
from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What may be personal data; the later checks decide.
# A domain name has 127 labels at most; without a bound, endless ones would exhaust the stack.
EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,126}[A-Za-z]{2,24}"
# A country code or brackets mark a telephone number, whatever digits it has.
PHONE = (r"(?:\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
         r"|\([0-9]{3}\)[ .-]?[0-9]{3}[ .-][0-9]{4}"
         r"|\(?[2-9][0-9]{2}\)?[ .-]?[2-9][0-9]{2}[ .-][0-9]{4})")
IPV4 = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
DATE = r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
CARD = (r"[0-9]{13,19}|[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}|[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}"
        r"|[0-9]{4} [0-9]{6} [0-9]{5}|[0-9]{4}-[0-9]{6}-[0-9]{5}")
# Numbers of other countries than +1 have 8 to 15 digits with the country code.
FOREIGN_PHONE = r"\+[2-9](?:[ .()-]{0,2}[0-9]){7,14}"
NUMERIC_DATE = r"[0-9]{2}([/.])[0-9]{2}\1(?:19|20)[0-9]{2}"
WRITTEN_DATE = (r"(?:January|February|March|April|May|June|July|August|September|October|November|December)"
                r" [1-9][0-9]?, (?:19|20)[0-9]{2}")
# Groups after the first hold a digit, unlike a word that follows the number.
IBAN = r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?"
CANDIDATE = (rf"(?<![A-Za-z0-9._%+-]){EMAIL}"
             rf"|(?<![A-Za-z0-9+]|[0-9][.-])(?:{DATE}(?=T[0-9]{{2}}:)"
             rf"|(?:{PHONE}|{FOREIGN_PHONE}|{IPV4}|{DATE}|(?<![0-9]/){NUMERIC_DATE}(?!/[0-9])|{WRITTEN_DATE}"
             rf"|{SSN}|{IBAN}|{CARD})"
             r"(?![A-Za-z0-9]|[.-][0-9]))")

# Dates run from 1900 to 2099.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def keyed_hash(key: str, *parts: Column) -> Column:
    """SHA-256 of the key and the parts, in hex."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permuted(high: Column, low: Column, sizes: tuple, key: str) -> Column:
    """A keyed permutation of the pairs ``(high, low)`` below ``sizes``.

    Rounds of a Feistel network add a hash of one half to the other, each within
    its own range.  Returns the fields ``high`` and ``low``.
    """
    tops = [F.lit(s).cast("long") if isinstance(s, int) else s for s in sizes]

    def number(i: Column, half: Column) -> Column:
        return F.conv(F.substring(keyed_hash(key, i, half), 1, 15), 16, 10).cast("long")

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(high.cast("long").alias("high"), low.cast("long").alias("low")),
        lambda s, i: F.when(i % 2 == 1, F.struct(
            ((s["high"] + number(i, s["low"])) % tops[0]).alias("high"), s["low"].alias("low"))
        ).otherwise(F.struct(
            s["high"].alias("high"), ((s["low"] + number(i, s["high"])) % tops[1]).alias("low"))))


def padded(number: Column, width: int | Column) -> Column:
    width = F.lit(width) if isinstance(width, int) else width
    return F.lpad(number.cast("string"), width, F.lit("0"))


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its last digits replaced by ``digits``, in order; everything
    else stays in its place."""
    chars = F.reverse(F.split(value, ""))
    return bound(F.reverse(digits), lambda backwards: F.reverse(F.aggregate(
        chars, F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: F.when(
            c.between("0", "9") & (s["next"] <= F.length(backwards)),
            F.struct(F.concat(s["text"], F.substr(backwards, s["next"], F.lit(1))).alias("text"),
                     (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
        lambda s: s["text"])))


def part(digits: Column, start: int | Column, length: int | Column) -> Column:
    start, length = (F.lit(x) if isinstance(x, int) else x for x in (start, length))
    return F.substr(digits, start, length).cast("long")


def check_digit(payload: Column) -> Column:
    """The Luhn digit that makes ``payload`` valid when appended."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(payload)), F.lit(0).cast("long"),
        lambda sum_, i: sum_ + F.when(
            (F.length(payload) - i) % 2 == 0,
            part(payload, i, 1) * 2 - F.when(part(payload, i, 1) > 4, 9).otherwise(0)
        ).otherwise(part(payload, i, 1)))
    return ((10 - total % 10) % 10).cast("string")


def card_pseudonym(value: Column, key: str) -> Column:
    """Keeps the first digit and the length; the last digit checks the new number."""
    def payload(digits: Column) -> Column:
        low = ((F.length(digits) - 2) / 2).cast("int")
        high = F.length(digits) - 2 - low
        sizes = F.pow(F.lit(10), high).cast("long"), F.pow(F.lit(10), low).cast("long")
        return bound(
            permuted(part(digits, F.lit(2), high), part(digits, high + 2, low), sizes, key + "card"),
            lambda new: F.concat(F.substring(digits, 1, 1), padded(new["high"], high),
                                 padded(new["low"], low)))

    new = bound(F.regexp_replace(value, "[^0-9]", ""), payload)
    return refilled(value, bound(new, lambda p: F.concat(p, check_digit(p))))


def permuted_digits(digits: Column, key: str) -> Column:
    """A keyed permutation of the digit strings of one length, from 2 to 36."""
    low = (F.length(digits) / 2).cast("int")
    high = F.length(digits) - low
    sizes = F.pow(F.lit(10), high).cast("long"), F.pow(F.lit(10), low).cast("long")
    return bound(permuted(part(digits, 1, high), part(digits, high + 1, low), sizes, key),
                 lambda new: F.concat(padded(new["high"], high), padded(new["low"], low)))


def foreign_phone_pseudonym(value: Column, key: str) -> Column:
    """Permutes all digits after the first three, which hold the country code."""
    return refilled(value, bound(F.substring(F.regexp_replace(value, "[^0-9]", ""), 4, 12),
                                 lambda digits: permuted_digits(digits, key + "foreign phone")))


def account_remainder(account: Column) -> Column:
    """An account number modulo 97, with its country and check digits moved to the end
    and letters counting from A = 10.  Valid numbers give 1."""
    chars = F.split(F.concat(F.substring(account, 5, 30), F.substring(account, 1, 4)), "")
    return F.aggregate(chars, F.lit(0), lambda sum_, c: F.when(
        c.between("0", "9"), (sum_ * 10 + c.cast("int")) % 97).otherwise((sum_ * 100 + F.ascii(c) - 55) % 97))


def account_pseudonym(value: Column, key: str) -> Column:
    """Permutes the digits after the check digits, which are set anew; letters stay."""
    def checked(account: Column, digits: Column) -> Column:
        blank = F.concat(F.substring(account, 1, 2), F.lit("00"), refilled(F.substring(account, 5, 30), digits))
        return F.concat(padded(98 - account_remainder(blank), 2), digits)

    account = F.regexp_replace(value, " ", "")
    digits = F.regexp_replace(F.substring(account, 5, 30), "[^0-9]", "")
    return refilled(value, bound(
        bound(digits, lambda d: permuted_digits(d, key + "account")), lambda new: checked(account, new)))


def phone_pseudonym(value: Column, key: str) -> Column:
    """Permutes area, exchange and line number; the country code stays.

    Area and exchange codes from 200 on stay in that range and lower ones below it,
    so a number has the same pseudonym with and without its country code.
    """
    def half(digits: Column, code: int, line: int) -> Column:
        number = part(digits, code, 3) * 100 + part(digits, line, 2)
        return F.struct(number.alias("number"), F.when(number < 20_000, 0).otherwise(20_000).alias("from"),
                        F.when(number < 20_000, 20_000).otherwise(80_000).alias("size"))

    def replaced(halves: Column) -> Column:
        a, b = halves["a"], halves["b"]
        new = permuted(a["number"] - a["from"], b["number"] - b["from"], (a["size"], b["size"]), key + "phone")
        return bound(new, lambda new: ordered(padded(new["high"] + a["from"], 5), padded(new["low"] + b["from"], 5)))

    def ordered(high: Column, low: Column) -> Column:
        return F.concat(F.substring(high, 1, 3), F.substring(low, 1, 3),
                        F.substring(high, 4, 2), F.substring(low, 4, 2))

    digits = F.right(F.regexp_replace(value, "[^0-9]", ""), F.lit(10))
    return refilled(value, bound(F.struct(half(digits, 1, 7).alias("a"), half(digits, 4, 9).alias("b")), replaced))


def address_pseudonym(value: Column, key: str) -> Column:
    """Permutes the 32-bit address."""
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    new = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65_536, 65_536),
                   key + "ipv4")
    return bound(new, lambda new: F.concat_ws(".", *(
        x.cast("string") for half in (new["high"], new["low"])
        for x in (F.shiftright(half, 8), half % 256))))


def ssn_pseudonym(value: Column, key: str) -> Column:
    """Permutes the numbers with areas 001 to 899 but 666, and no part all zero."""
    area, group, serial = part(value, 1, 3), part(value, 5, 2), part(value, 8, 4)
    new = permuted(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9_999 + serial - 1,
                   (898, 99 * 9_999), key + "ssn")
    return bound(new, lambda new: F.concat_ws(
        "-", padded(new["high"] + F.when(new["high"] >= 665, 2).otherwise(1), 3),
        padded(F.floor(new["low"] / 9_999) + 1, 2), padded(new["low"] % 9_999 + 1, 4)))


def permuted_day(date: Column, key: str) -> Column:
    """Permutes the days of two centuries."""
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    new = permuted(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key + "date")
    return bound(new, lambda new: F.date_add(
        F.lit(FIRST_DAY).cast("date"), (new["high"] * DAYS[1] + new["low"]).cast("int")))


def date_pseudonym(value: Column, key: str) -> Column:
    return permuted_day(F.try_to_date(value, "yyyy-MM-dd"), key).cast("string")


def written_date_pseudonym(value: Column, key: str) -> Column:
    """Gives a date the same pseudonym as in digits."""
    return F.date_format(permuted_day(F.try_to_date(value, "MMMM d, yyyy"), key), "MMMM d, yyyy")


def numeric_date(value: Column) -> Column:
    """The date of ``dd/MM/yyyy``, or else of ``MM/dd/yyyy``; null if neither is one."""
    value = F.translate(value, ".", "/")
    return F.coalesce(F.try_to_date(value, "dd/MM/yyyy"), F.try_to_date(value, "MM/dd/yyyy"))


def numeric_date_pseudonym(value: Column, key: str) -> Column:
    """Permutes dates with the day or the month first.

    Days up to 12 stay among such days and later ones among later ones, since only
    the latter tell which number is the day.  The permutation is repeated until it
    arrives there, which keeps it a permutation.
    """
    def arrived(date: Column) -> Column:
        late = F.dayofmonth(date) > 12
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(99)), F.struct(date.alias("date"), F.lit(False).alias("done")),
            lambda s, _: F.when(s["done"], s).otherwise(bound(permuted_day(s["date"], key), lambda new: F.struct(
                new.alias("date"), ((F.dayofmonth(new) > 12) == late).alias("done")))),
            lambda s: s["date"])

    month_first = part(value, 4, 2) > 12
    return bound(bound(numeric_date(value), arrived), lambda new: refilled(value, F.when(
        month_first, F.date_format(new, "MMddyyyy")).otherwise(F.date_format(new, "ddMMyyyy"))))


def name_pseudonym(value: Column, key: str) -> Column:
    """Permutes letters among letters and digits among digits before the @ sign."""
    def shifted(text: Column, digest: Column) -> Column:
        def char(c: Column, i: Column, digest: Column) -> Column:
            by = F.conv(F.substr(digest, i % 31 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            code = F.ascii(c)
            return (F.when(c.between("a", "z"), F.char((code - 97 + by) % 26 + 97))
                    .when(c.between("A", "Z"), F.char((code - 65 + by) % 26 + 65))
                    .when(c.between("0", "9"), F.char((code - 48 + by) % 10 + 48)).otherwise(c))
        return bound(F.struct(digest.alias("digest"), text.alias("text")), lambda both: F.array_join(
            F.transform(F.split(both["text"], ""), lambda c, i: char(c, i, both["digest"])), ""))

    name = F.substring_index(value, "@", 1)
    half = (F.length(name) / 2).cast("int")
    new = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.substr(name, F.lit(1), half).alias("a"), F.substr(name, half + 1).alias("b")),
        lambda s, i: F.when(i % 2 == 1, F.struct(
            s["a"].alias("a"), shifted(s["b"], keyed_hash(key + "name", i, s["a"])).alias("b"))
        ).otherwise(F.struct(
            shifted(s["a"], keyed_hash(key + "name", i, s["b"])).alias("a"), s["b"].alias("b"))),
        lambda s: F.concat(s["a"], s["b"]))
    return F.concat(new, F.lit("@"), F.substring_index(value, "@", -1))


def kind_of(value: Column) -> Column:
    """What a candidate is, or null where it is not valid."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(f"^{IPV4}$"), F.when(
            F.forall(F.split(value, r"\."), lambda o: o.cast("int") <= 255), "ipv4"))
        .when(value.rlike(f"^{DATE}$"), F.when(F.try_to_date(value, "yyyy-MM-dd").isNotNull(), "date"))
        .when(value.rlike(f"^{SSN}$"), F.when(
            ~value.rlike("^(000|666|9)|-00-|0000$"), "ssn"))
        .when(value.rlike(f"^{NUMERIC_DATE}$"), F.when(numeric_date(value).isNotNull(), "numeric date"))
        .when(value.rlike("^[A-Z][a-z]"), F.when(
            F.try_to_date(value, "MMMM d, yyyy").isNotNull(), "written date"))
        .when(value.rlike("^[A-Z]"), F.when(
            (account_remainder(F.regexp_replace(value, " ", "")) == 1) & (F.length(digits) >= 8), "account"))
        .when(value.rlike(f"^(?:{PHONE})$"), "phone")
        .when(value.startswith("+"), "foreign phone")
        .when(F.call_function("luhn_check", digits) & ~digits.rlike("^0+$"), "card")
    )


def pseudonymize(docs: DataFrame, key: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with personal data replaced by keyed pseudonyms.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` and ``n_replaced``.
    Texts without personal data stay as they are, null included; a null id stays
    null.  Numbers that fail their check (an impossible date, a wrong check
    digit) are not personal data and stay.  IPv6 addresses and e-mail addresses with
    letters beyond A to Z are not looked for.  Who holds ``key`` can undo the
    permutations, so keep it as a secret.
    """
    def pseudonym(value: Column) -> Column:
        return bound(kind_of(value), lambda kind: F.struct(
            F.when(kind == "email", name_pseudonym(value, key))
            .when(kind == "ipv4", address_pseudonym(value, key))
            .when(kind == "date", date_pseudonym(value, key))
            .when(kind == "numeric date", numeric_date_pseudonym(value, key))
            .when(kind == "written date", written_date_pseudonym(value, key))
            .when(kind == "account", account_pseudonym(value, key))
            .when(kind == "foreign phone", foreign_phone_pseudonym(value, key))
            .when(kind == "ssn", ssn_pseudonym(value, key))
            .when(kind == "phone", phone_pseudonym(value, key))
            .when(kind == "card", card_pseudonym(value, key))
            .otherwise(value).alias("text"),
            kind.isNotNull().cast("int").alias("valid")))

    source = F.col("source_text")
    found = docs.select(F.col(id).cast("long").alias("doc_id"),
                        F.col(text).cast("string").alias("source_text"))
    found = found.withColumn("new", F.when(source.rlike(CANDIDATE), F.transform(
        F.regexp_extract_all(source, F.lit(CANDIDATE), F.lit(0)), pseudonym)))
    joined = F.array_join(F.zip_with(
        F.split(source, CANDIDATE, -1), F.col("new.text"),
        lambda between, new: F.concat(between, F.coalesce(new, F.lit("")))), "")
    return found.select(
        "doc_id", F.when(F.col("new").isNull(), source).otherwise(joined).alias("text"),
        F.coalesce(F.aggregate("new.valid", F.lit(0), lambda a, b: a + b), F.lit(0)).alias("n_replaced"))
