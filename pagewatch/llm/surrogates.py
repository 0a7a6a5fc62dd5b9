"""Replace personal data by surrogates of the same type and format.

Detected entities (e-mail and IP addresses, phone, card, account and social
security numbers, keys, tokens and passwords, names after a form of address and
wherever else they stand in the same text) get keyed replacements. The same
entity gets the same surrogate everywhere, so references between documents
survive; different entities get different ones. Every kind is permuted within
its own format by a keyed Feistel network, so two surrogates cannot meet,
however many entities there are. Names become syllables, at least six and at
least one for each letter; they keep their script and the gender of the form of
address. Secrets and mailboxes keep their punctuation, card numbers their check
digit.

Whoever knows the key can undo the surrogates, so it comes from the session's
setting `spark.pagewatch.surrogate.key`. Without one each run draws its own.

Everything is built from SQL functions. Defined results: a null text stays
null; a text without entities is unchanged, however long it is; repeated rows
get equal texts; an empty table stays empty; `n_chars`, where the table has it,
follows the new text; all other columns are kept.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.llm.text import fresh_name, let

KEY_SETTING = "spark.pagewatch.surrogate.key"

MEN = r"Mr|Sir|Herr|Señor|Sr|Monsieur|господин"
WOMEN = r"Mrs|Ms|Miss(?! (?:America|Earth|International|Universe|World)\b)|Frau|Señora|Sra|Madame|Mme|госпожа"
ANYONE = r"Dr|Prof|Professor"
# A name ends before a possessive 's.
_NAME = r"\p{Lu}(?:\p{L}++(?:['’-]\p{L}{2,}+)*+|(?:['’-]\p{L}{2,}+)++)"
# What stands before the value of a secret that is known by its form.
_MARK = r"AKIA|gh[pousr]_|(?i:bearer) |-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s?"
_HEX = "[0-9A-Fa-f]{1,4}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# What names a secret, up to its value: the word may be part of a longer key (`aws_secret_access_key`, `accessToken2`)
# in quotes.
_LABEL = r"(?i:passw(?:or)?d|pwd|token|secret|api[_-]?key)(?:(?:[0-9_.-]|(?<=[a-z])(?=[A-Z]))[A-Za-z0-9_.-]*+)?" \
         r"[\"']?[ ]*+[=:][ ]*+"

# One pattern for each kind, in the order in which they are tried. Repeated groups are bounded or possessive: Java
# needs stack space for each turn of any other.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    "ipv6": rf"(?<![0-9A-Za-z:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![0-9A-Za-z:])",
    "secret": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
              r"|(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{20,}+|(?<![A-Za-z0-9])(?i:bearer) [A-Za-z0-9._~+/=-]{16,}+"
              r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s?[A-Za-z0-9+/=\s]++"
              rf"|{_LABEL}(?:\"[^\"\n]{{6,}}+(?=\")|'[^'\n]{{6,}}+(?=')|[\"']?[^\s\"']{{6,}})",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+?[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|(?<![0-9A-Za-z])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?![0-9])"
             r"|(?<![0-9A-Za-z+.-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
             r"|(?<![0-9A-Za-z+.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[ /-][0-9]{5,8})(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
    "name": rf"(?<!\p{{L}})(?:{MEN}|{WOMEN}|{ANYONE})\.? {_NAME}(?: {_NAME})?",
}
ENTITY = "|".join(PATTERNS.values())

CONSONANTS = {"latin": "bdfgklmnprstvz", "cyrillic": "бдзклмнпрствгж", "greek": "βγδζκλμνπρστφχ"}
VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу", "greek": "αειου"}
# Characters of a name that take one syllable each; any other takes four.
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz'’-äöüßáéíóúñàèìòùâêîôûçãõåøæëïýčšžćłńőű",
           "cyrillic": "абвгдеёжзийклмнопрстуфхцчшщъыьэюяіїєґў'’-",
           "greek": "αβγδεζηθικλμνξοπρσςτυφχψωάέήίόύώϊϋΐΰ'’-"}
# Ranges of letters and digits that are replaced within their range.
RANGES = ["09", "AZ", "az", "ÀÖ", "ØÞ", "ßö", "øÿ", "Āſ", "ΑΡ", "ΣΩ", "αω", "АЯ", "ая", "את", "ءغ", "في", "अह", "กฮ", "ぁゖ",
          "ァヺ", "一鿿", "가힣"]


class Keyed:
    """Pseudo-random draws for a secret key and a salt."""

    def __init__(self, key: str, salt: int) -> None:
        self.key = f"{key}/{salt}"

    def hex(self, use: str, value: Column) -> Column:
        return F.sha2(F.concat(F.lit(f"{self.key}/{use}/"), value.cast("string")), 256)

    def number(self, use: str, value: Column, below: Column) -> Column:
        return F.conv(F.substring(self.hex(use, value), 1, 14), 16, 10).cast("long") % below

    def permute(self, digits: Column) -> Column:
        """A permutation of the digit strings of each length: halves take turns
        in adding a keyed number that depends on the other half."""
        def power(n: Column) -> Column:
            return F.pow(F.lit(10.0), n).cast("long")

        def rounds(s: Column) -> Column:
            left, right = s["left"], s["right"]
            for i in range(3):
                left = (left + self.number(f"left{i}", F.concat_ws("/", s["n"], right), power(s["p"]))) % power(s["p"])
                right = (right + self.number(f"right{i}", F.concat_ws("/", s["n"], left), power(s["q"]))) % power(s["q"])
            return F.concat(F.lpad(left.cast("string"), s["p"], "0"), F.lpad(right.cast("string"), s["q"], "0"))

        n, p = F.length(digits), F.floor(F.length(digits) / 2).cast("int")
        halves = F.struct(n.alias("n"), p.alias("p"), (n - p).alias("q"),
                          F.substring(digits, F.lit(1), p).cast("long").alias("left"),
                          F.substring(digits, p + 1, n).cast("long").alias("right"))
        return F.when(n < 2, digits).otherwise(let(halves, rounds))

    def permute_symbols(self, symbols: Column) -> Column:
        """A permutation of the arrays that agree in `low` and `size`: each
        symbol's `code`, below its `size`, changes; every second symbol takes
        turns in adding keyed numbers that depend on the others."""
        def turn(i: int):
            def moved(s: Column) -> Column:
                others = F.array_join(F.transform(s, lambda x, at: (
                    x["low"] + F.when(at % 2 == i % 2, 0).otherwise(x["code"])).cast("string")), ",")
                return let(self.hex(f"symbols{i}", others), lambda h: F.transform(s, lambda x, at: F.when(
                    at % 2 == i % 2, x.withField("code", (x["code"] + self.number(
                        "symbol", F.concat_ws("/", h, at), x["size"])) % x["size"])).otherwise(x)))
            return moved

        for i in range(4):
            symbols = let(symbols, turn(i))
        return symbols


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _in_format(value: Column, digits: Column, kind: str = "0-9") -> Column:
    """`value` with its digits (characters of `kind`) replaced in turn by `digits`."""
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), f"[^{kind}]", ""))
    return let(digits, lambda d: F.array_join(F.transform(
        F.sequence(F.lit(1), F.length(value)),
        lambda i: F.when(F.substring(value, i, F.lit(1)).rlike(f"[{kind}]"), F.substring(d, place(i), F.lit(1)))
        .otherwise(F.substring(value, i, F.lit(1)))), ""))


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes `digits`."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + let(
        F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1),
        lambda x: x - F.when(x > 9, 9).otherwise(0)))
    return (10 - total % 10) % 10


def _card(value: Column, k: Keyed) -> Column:
    """First digit kept, the rest permuted, the check digit as right or wrong as it was."""
    def made(d: Column) -> Column:
        body = F.concat(F.substring(d, 1, 1), k.permute(F.substring(d, F.lit(2), F.length(d) - 2)))
        off = F.right(d, F.lit(1)).cast("int") - luhn_digit(F.substring(d, F.lit(1), F.length(d) - 1))
        return let(body, lambda b: F.concat(b, ((luhn_digit(b) + off + 10) % 10).cast("string")))

    return _in_format(value, let(_digits(value), made))


def _phone(value: Column, k: Keyed) -> Column:
    """The country code stays, the other digits are permuted."""
    code = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[^0-9]))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _in_format(rest, k.permute(_digits(rest))))


def _ip(value: Column, k: Keyed) -> Column:
    """A permutation of all IPv4 addresses, by 16-bit halves."""
    def rounds(o: Column) -> Column:
        part = lambda i: F.get(o, F.lit(i)).cast("long")
        left, right = part(0) * 256 + part(1), part(2) * 256 + part(3)
        for i in range(3):
            left = (left + k.number(f"ip-left{i}", right, F.lit(65536))) % 65536
            right = (right + k.number(f"ip-right{i}", left, F.lit(65536))) % 65536
        return F.concat_ws(".", F.floor(left / 256), left % 256, F.floor(right / 256), right % 256)

    return let(F.split(value, r"\."), rounds)


def _symbol(at: Column, low: Column, size: Column, code: Column) -> Column:
    return F.struct(at.cast("long").alias("at"), low.cast("long").alias("low"), size.cast("long").alias("size"),
                    code.cast("long").alias("code"))


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))


def _letters(value: Column, k: Keyed) -> Column:
    """Letters and digits permuted within their ranges, the rest kept. Up to the
    first character that no hex string has, a to f and g to z are ranges of their
    own: hex strings stay hex, and no other string becomes one."""
    hex_part = F.length(F.regexp_extract(value, "^[0-9a-f]*", 0))

    def symbol(c: Column, at: Column) -> Column:
        n = F.ascii(c)
        part = lambda low, high: _symbol(at, F.lit(ord(low)), F.lit(ord(high) - ord(low) + 1), n - ord(low))
        found = F.when((at <= hex_part) & n.between(ord("a"), ord("f")), part("a", "f")) \
            .when((at <= hex_part) & n.between(ord("g"), ord("z")), part("g", "z"))
        for low, high in RANGES:
            found = found.when(n.between(ord(low), ord(high)), part(low, high))
        return found.otherwise(_symbol(at, n, F.lit(1), F.lit(0)))

    def made(s: Column) -> Column:
        drawn = k.permute_symbols(F.filter(s, lambda x: x["size"] > 1))
        whole = F.array_sort(F.concat(drawn, F.filter(s, lambda x: x["size"] == 1)))
        code = lambda x: F.lpad(F.hex(x["low"] + x["code"]), 8, "0")
        return F.decode(F.unhex(F.array_join(F.transform(whole, code), "")), "UTF-32")

    return let(F.transform(_characters(value), symbol), made)


def _name(value: Column, kind: Column, k: Keyed) -> Column:
    """A name of syllables in the script of `value`; given names end by gender,
    and a name in capitals stays so."""
    in_capitals = (F.upper(value) == value) & (F.upper(F.lower(value)) == value)
    rest = F.substring(value, F.lit(2), F.length(value))
    written = F.when(in_capitals, F.concat(F.substring(value, 1, 1), F.lower(rest))).otherwise(value)

    def in_script(script: str) -> Column:
        syllables = [c + v for c in CONSONANTS[script] for v in VOWELS[script]]
        base, small = len(syllables), LETTERS[script]
        first = "".join(c.upper() if len(c.upper()) == 1 else c for c in small)
        escape, end = F.lit(base - 2), F.lit(base - 1)

        def codes(c: Column, at: Column) -> Column:
            n = F.ascii(c)
            return let(F.when(at == 0, F.instr(F.lit(first), c)).otherwise(F.instr(F.lit(small), c)), lambda place: F.when(
                place > 0, F.array(place - 1)).otherwise(F.array(
                    escape, F.floor(n / base ** 2).cast("int"), F.floor(n / base).cast("int") % base, n % base)))

        def made(c: Column) -> Column:
            padded = F.concat(c, F.array_repeat(end, F.greatest(F.lit(0), 6 - F.size(c))))
            drawn = k.permute_symbols(F.transform(padded, lambda x, at: _symbol(at, F.lit(0), F.lit(base), x)))
            return F.array_join(F.transform(drawn, lambda x: F.get(
                F.array(*[F.lit(p) for p in syllables]), x["code"].cast("int"))), "")

        gender = F.when(kind == "woman", VOWELS[script][0]).when(kind == "man", CONSONANTS[script][7]).otherwise("")
        return F.initcap(F.concat(let(F.flatten(F.transform(_characters(written), codes)), made), gender))

    name = F.when(value.rlike(r"\p{IsCyrillic}"), in_script("cyrillic")) \
        .when(value.rlike(r"\p{IsGreek}"), in_script("greek")).otherwise(in_script("latin"))
    return let(name, lambda n: F.when(in_capitals, F.upper(n)).otherwise(n))


def _ipv6(value: Column, k: Keyed) -> Column:
    digits = F.regexp_replace(F.lower(value), ":", "")
    return _in_format(value, _letters(digits, k), "0-9A-Fa-f")


def surrogate(kind: Column, value: Column, key: str, salt: int = 0) -> Column:
    k = Keyed(key, salt)
    return F.when(kind == "email", F.concat(_letters(value, k), F.lit(".example"))) \
        .when(kind == "ip", _ip(value, k)).when(kind == "ipv6", _ipv6(value, k)).when(kind == "phone", _phone(value, k)) \
        .when(kind == "card", _card(value, k)).when(kind == "secret", _letters(value, k)) \
        .otherwise(_name(value, kind, k))


def _entity(match: Column) -> Column:
    """Split a match into what stays (`lead`) and what is replaced: one or two
    `parts` with kind and value, joined by a space."""
    whole = lambda kind, value: F.array(F.struct(F.lit(kind).alias("kind"), value.alias("value")))
    plain = lambda kind: F.struct(F.lit("").alias("lead"), whole(kind, match).alias("parts"))
    label = F.regexp_extract(match, rf"^(?:{_LABEL}[\"']?|{_MARK})", 0)
    title = F.regexp_extract(match, r"^\S+ ", 0)
    gender = F.when(title.rlike(rf"^(?:{MEN})\.? $"), "man").when(title.rlike(rf"^(?:{ANYONE})\.? $"), "person") \
        .otherwise("woman")
    names = F.split(F.substring(match, F.length(title) + 1, F.length(match)), " ")
    parts = F.transform(names, lambda n, i: F.struct(
        F.when((i == 0) & (F.size(names) == 2), gender).otherwise("surname").alias("kind"), n.alias("value")))
    is_a = lambda kind: match.rlike(f"^(?:{PATTERNS[kind]})$")
    return F.when(is_a("email"), plain("email")).when(is_a("ip"), plain("ip")) \
        .when(is_a("ipv6"), plain("ipv6")) \
        .when(label != "", F.struct(label.alias("lead"), whole(
            "secret", F.substring(match, F.length(label) + 1, F.length(match))).alias("parts"))) \
        .when(is_a("account"), F.struct(F.substring(match, 1, 2).alias("lead"), whole(
            "secret", F.substring(match, F.lit(3), F.length(match))).alias("parts"))) \
        .when(is_a("phone"), plain("phone")).when(is_a("card"), plain("card")) \
        .otherwise(F.struct(title.alias("lead"), parts.alias("parts")))


def _may_match(text: Column) -> Column:
    """A quick necessary condition for any entity: every pattern needs a digit,
    one of `@=:`, a form of address or a mark of its own."""
    might = text.rlike("[0-9@=:]") | text.rlike(_MARK)
    for title in [*MEN.split("|"), "Mrs", "Ms", "Miss", *WOMEN.rpartition(")|")[2].split("|"), *ANYONE.split("|")]:
        might = might | text.contains(f"{title} ") | text.contains(f"{title}. ")
    return might


def find_entities(text: Column) -> Column:
    """The matches of a text in order, each split by `_entity`."""
    matches = F.when(_may_match(text), F.regexp_extract_all(text, F.lit(f"(?:{ENTITY})"), F.lit(0)))
    return F.transform(F.coalesce(matches, F.array().cast("array<string>")), _entity)


def _replace_mentions(text: Column, names: Column) -> Column:
    """`text` with each whole word among `names` (pairs of value and surrogate) replaced."""
    values = F.transform(names, lambda n: n["value"])
    longest_first = F.transform(F.array_sort(F.transform(values, lambda v: F.struct(-F.length(v), v.alias("v")))),
                                lambda x: x["v"])
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(longest_first, "|"), F.lit(r")(?!\p{L})"))
    made = lambda p: F.transform(F.regexp_extract_all(text, p, F.lit(0)), lambda v: F.get(
        names, (F.array_position(values, v) - 1).cast("int"))["made"])
    replaced = let(pattern, lambda p: F.array_join(F.zip_with(
        F.split(text, p), made(p), lambda piece, s: F.concat(piece, F.coalesce(s, F.lit("")))), ""))
    return F.when(F.size(names) > 0, replaced).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The secret key of the session, or a new one for this run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_entities(documents: DataFrame, key: str | None = None, salt: int = 0) -> DataFrame:
    """`documents` with surrogates in `text`, and `n_chars` to match. The key is
    the session's unless one is given."""
    key = key or session_key(documents.sparkSession)
    found, old = fresh_name(documents, "found"), F.col("text")
    drawn = F.transform(find_entities(old), lambda e: F.struct(e["lead"], F.transform(e["parts"], lambda p: F.struct(
        p["kind"], p["value"], surrogate(p["kind"], p["value"], key, salt).alias("made"))).alias("parts")))
    made = F.transform(F.col(found), lambda e: F.concat(e["lead"], F.array_join(F.transform(
        e["parts"], lambda p: p["made"]), " ")))
    # A name seen as given name and as surname keeps one surrogate outside its forms of address.
    parts = F.filter(F.flatten(F.transform(F.col(found), lambda e: e["parts"])),
                     lambda p: p["kind"].isin("man", "woman", "person", "surname"))
    text = F.when(F.size(found) > 0, let(F.array_distinct(parts), lambda names: F.array_join(F.zip_with(
        F.split(old, f"(?:{ENTITY})"), made,
        lambda piece, s: F.concat(_replace_mentions(piece, names), F.coalesce(s, F.lit("")))), ""))) \
        .otherwise(old)
    out = documents.withColumn(found, drawn).withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.drop(found)
