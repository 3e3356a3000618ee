"""Pseudonyms for personal data that keep each value's format and link equal values.

Card and phone numbers, network addresses and dates are checked and then permuted
inside their own format by a keyed Feistel network: the result is again a valid
value of that format, two values never share a pseudonym, and one value has the
same pseudonym in every document.  E-mail addresses and credentials are no numbers;
they get a keyed digest of their own, equal for equal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.words import let, read_rows

EMAIL = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
ISO_DATE = r"(?<!\d)\d{4}-\d{2}-\d{2}(?!\d)"
DOTTED_DATE = r"(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\d)"
OTHER = f"{ISO_DATE}|{DOTTED_DATE}|{ADDRESS}"
#: American and French numbers have a known length, which keeps a number behind them apart; others have 8 to 15 digits.
PHONE = (
    r"(?<![\w+])\+(?:1[ \-.]?(?:\(\d{3}\)|\d{3})[ \-.]?\d{3}[ \-.]?\d{4}(?!\d)|33[ \-.]?(?:\(0\)[ \-.]?)?[1-9](?:[ \-.]?\d{2}){4}(?!\d)"
    rf"|\d(?:(?:[ \-.](?!{OTHER})|[ \-.]?\(|\)[ \-.]?)?\d){{7,14}}(?!\d))"
)
#: A whole run of digit groups with 13 digits at least; the cards in it are found by their check digits.
CARD = rf"(?<!\w)(?=\d(?:[ \-]?\d){{12}})\d++(?!\w)(?:[ \-](?!{OTHER})\d++(?!\w))*+"
#: How cards are usually grouped, and any grouping without short numbers, which are rather dates or codes beside a card.
CARD_LAYOUTS = [r"^[ \-]?(?:\d{13,19}|\d{4}(?:[ \-]\d{4}){3}(?:[ \-]\d{3})?|\d{4}[ \-]\d{6}[ \-]\d{4,5})$", r"^[ \-]?\d{3,}(?:[ \-]\d{3,})*$"]
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{12,20}(?![A-Za-z0-9])"
#: What introduces a secret; the secret goes on to its closing quote, or to white space without the punctuation before it.
SECRET_NAME = r"(?i:(?<![a-z])(?:password|passwd|pwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3})"
CREDENTIAL = SECRET_NAME + r"""(?:"[^"\r\n]{8,}(?=")|'[^'\r\n]{8,}(?=')|["'][^\s"']{8,}|[^\s"']\S{6,}[^\s"'.,;:)\]}>])"""
ANY = "|".join([CREDENTIAL, ACCESS_KEY, EMAIL, ISO_DATE, DOTTED_DATE, ADDRESS, PHONE, CARD])

#: The Gregorian calendar repeats after this many days; 189 * 773 lets a network permute one whole cycle.
CYCLE_DAYS, CYCLE_LEFT, CYCLE_RIGHT = 146097, 189, 773
CYCLE_START = "1700-01-01"


def _digest(key: str, value: Column) -> Column:
    return F.sha2(F.concat(F.lit(key + "\x00"), value, F.lit("\x00" + key)), 256)


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, rounds: int = 8) -> Column:
    """A keyed permutation of the pairs (left, right) below the two sizes: an alternating Feistel network."""

    def step(state: Column, i: Column) -> Column:
        mix = lambda half: F.conv(F.substring(_digest(key, F.concat_ws(":", i, half, left_size, right_size)), 1, 14), 16, 10).cast("long")
        even = i % 2 == 0
        return F.struct(
            F.when(even, (state["l"] + mix(state["r"])) % left_size).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise((state["r"] + mix(state["l"])) % right_size).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), start, step)


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits, two at least and 36 at most; no two share one."""
    half = (F.length(digits) / 2).cast("int")
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    rest = F.length(digits) - half
    done = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest), key)
    return let(done, lambda d: F.concat(F.lpad(d["l"].cast("string"), half, "0"), F.lpad(d["r"].cast("string"), rest, "0")))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in order, everything between them kept."""
    return F.array_join(F.zip_with(F.split(value, "[0-9]"), F.split(digits, "(?<=.)(?=.)"), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


def _card(value: Column, key: str) -> Column:
    """``value``, a run of digit groups, with every card in it renumbered and its other numbers kept."""

    def renumber(card: Column) -> Column:
        digits = _digits(card)
        body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key + "card")
        ending = lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), lambda n: F.call_function("luhn_check", n))[0]
        return _refill(card, let(body, ending))

    def inside(groups: Column, layout: str) -> Column:
        """The longest card of this layout from each group on, or else the group itself."""

        def step(state: Column, i: Column) -> Column:
            # No card has more than 19 digits, so none has more groups.
            spans = F.transform(F.sequence(F.least(F.lit(19), F.size(groups) - i), F.lit(1), F.lit(-1)), lambda n: F.struct(n.alias("n"), F.array_join(F.slice(groups, i + 1, n), "").alias("card")))
            cards = F.filter(spans, lambda s: s["card"].rlike(layout) & _is_card(s["card"]))
            place = lambda found: F.when(
                found.isNull(), F.struct(F.concat(state["text"], F.get(groups, i)).alias("text"), (i + 1).alias("next"))
            ).otherwise(F.struct(F.concat(state["text"], renumber(found["card"])).alias("text"), (i + found["n"]).alias("next")))
            return F.when(i < state["next"], state).otherwise(let(F.get(cards, F.lit(0)), place))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, lambda state: state["text"])

    groups = F.regexp_extract_all(value, F.lit("[ \\-]?[0-9]+"), F.lit(0))
    changed = [let(groups, lambda g: F.nullif(inside(g, layout), value)) for layout in CARD_LAYOUTS]
    return F.coalesce(*changed, F.when(_is_card(value), renumber(value)), value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ \-.(])|^\+\d", 0)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _refill(local, permute_digits(F.regexp_replace(local, "[^0-9]", ""), key + "phone")))


def _address(value: Column, key: str) -> Column:
    def renumber(parts: Column) -> Column:
        done = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key + "address")
        octets = lambda d: F.concat_ws(".", *[x.cast("string") for x in (F.shiftright(d["l"], 8), d["l"] % 256, F.shiftright(d["r"], 8), d["r"] % 256)])
        return F.when(F.forall(parts, lambda p: p < 256), let(done, octets)).otherwise(value)

    return let(F.transform(F.split(value, r"\."), lambda p: p.cast("int")), renumber)


def _date(value: Column, pattern: str, key: str) -> Column:
    def shifted(day: Column) -> Column:
        n = F.datediff(day, F.lit(CYCLE_START).cast("date"))
        cycle = F.floor(n / CYCLE_DAYS).cast("int")
        within = n - cycle * CYCLE_DAYS
        done = permute((within / CYCLE_RIGHT).cast("int"), within % CYCLE_RIGHT, F.lit(CYCLE_LEFT), F.lit(CYCLE_RIGHT), key + "date")
        moved = let(done, lambda d: F.date_add(F.lit(CYCLE_START).cast("date"), (cycle * CYCLE_DAYS + d["l"] * CYCLE_RIGHT + d["r"]).cast("int")))
        return F.when(day.isNotNull(), F.date_format(moved, pattern)).otherwise(value)

    return let(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), shifted)


def _email(value: Column, key: str) -> Column:
    return let(_digest(key + "email", F.lower(value)), lambda d: F.concat(F.lit("user-"), F.substring(d, 1, 16), F.lit("@mail.invalid")))


def _credential(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, f"^(?:{SECRET_NAME}[\"']?)?", 0)
    fresh = lambda s: F.substring(F.repeat(_digest(key + "credential", s), F.ceil(F.length(s) / 64).cast("int")), F.lit(1), F.length(s))
    return F.concat(name, let(F.substring(value, F.length(name) + 1, F.length(value)), fresh))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a number that is not valid in its format stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.rlike(f"^{SECRET_NAME}"), _credential(value, key))
        .when(value.contains("@"), _email(value, key))
        .when(whole(ISO_DATE), _date(value, "yyyy-MM-dd", key))
        .when(whole(DOTTED_DATE), _date(value, "dd.MM.yyyy", key))
        .when(whole(ADDRESS), _address(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike(r"^[\d \-]+$"), _card(value, key))
        .otherwise(_credential(value, key))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text) with personal data in ``text`` replaced; all other columns stay.

    Adds ``n_replaced``, how many values changed (a later column of that name
    replaces an earlier one).  Null texts stay null with 0.  Equal values get equal
    pseudonyms wherever they occur, as long as ``key`` is the same; whoever holds
    the key can invert the numbers and dates.  Repeated rows are treated alike.
    """
    text = F.col("text")
    replaced = let(
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
        lambda values: let(
            F.transform(values, lambda v: pseudonym(v, key)),
            lambda fresh: F.struct(
                F.array_join(F.zip_with(F.split(text, ANY), fresh, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "").alias("text"),
                F.size(F.filter(F.zip_with(values, fresh, lambda a, b: a != b), lambda changed: changed)).cast("long").alias("n_replaced"),
            ),
        ),
    )
    # Every format has two digits or an @ sign, or a key of capitals, so most texts need no closer look.
    likely = text.rlike(r"[0-9][0-9.\-]|@|[=:]|AKIA")
    kept = [c for c in docs.columns if c != "n_replaced"]
    done = F.when(likely, replaced).otherwise(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced")))
    return docs.select(*kept, done.alias("_done")).select(*[F.col("_done.text").alias(c) if c == "text" else c for c in kept], "_done.n_replaced")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with pseudonyms in place of personal data.

    The key comes from the session setting ``spark.tourlake.pseudonymKey``; without
    it a public default links values but protects none.
    """
    key = spark.conf.get("spark.tourlake.pseudonymKey", "public-default-key")
    return pseudonymize(read_rows(spark, tables_dir, "documents").select("doc_id", "text"), key)
