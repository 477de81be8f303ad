"""Scalar column expressions: number and date coercion, payload parsing,
repeatable random draws and clipping."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event names of the log, exactly as logged.
EVENT_NAMES = ("offer received", "offer viewed", "offer completed", "transaction")

# Payload schema: the offer key has two spellings ('offer id' on received and
# viewed events, 'offer_id' on completed ones); other keys such as 'note' are ignored.
PAYLOAD_SCHEMA = "`offer id` STRING, `offer_id` STRING, `amount` DOUBLE, `reward` INT"


# Decimal numbers. A cast alone would also take Java's own forms, such as 47d or 0x1p3.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# Unicode's white space, and the separators U+001C to U+001F, which also count as such around a number.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c) -> Column:
    """Text to double: white space around it is ignored, and anything that is not a finite number becomes null."""
    text = F.trim(_col(c), F.lit(WHITE_SPACE))
    x = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def date_to_epoch(c, fmt: str = "yyyyMMdd") -> Column:
    """Days since 1970-01-01 of a date written as ``fmt``; null stays null.

    An impossible date fails the job, as silent nulls would hide bad input.
    """
    text = _col(c).cast("string")
    day = F.unix_date(F.try_to_date(text, fmt))
    return F.when(text.isNotNull() & day.isNull(), F.raise_error(F.concat(F.lit("not a date: "), text)).cast("int")).otherwise(day)


# Text before a bare word, with quoted text taken as a whole. {0} is the word's first letter, {1} the rest of it.
BARE_WORD = r"""(?s)\G([^'"{0}]*+(?:(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|{0}(?!{1}\b))[^'"{0}]*+)*+){0}{1}\b"""


def _literal_as_json(text: Column) -> Column:
    """A dict literal with its bare None, True and False as JSON writes them; quoted text stays as it is."""
    named = text
    for word, json_word in (("None", "null"), ("True", "true"), ("False", "false")):
        named = F.regexp_replace(named, BARE_WORD.format(word[0], word[1:]), f"$1{json_word}")
    return F.when(text.rlike("None|True|False"), named).otherwise(text)


def parse_payload(c, strict: bool = True) -> Column:
    """Parse a dict-literal payload (single or double quotes) into a struct.

    With ``strict`` a payload that is not a dict literal fails the job, and so
    does one with text after it; otherwise such a payload gives a null struct
    or one whose ``_malformed`` field is set, so callers can quarantine it.
    A null payload gives null.
    """
    text = _col(c)
    braced = text.rlike(r"(?s)^\s*\{.*\}\s*$")
    options = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
    if strict:
        refused = F.raise_error(F.concat(F.lit("not a dict literal: "), text)).cast("string")
        return F.from_json(F.when(braced | text.isNull(), _literal_as_json(text)).otherwise(refused), PAYLOAD_SCHEMA,
                           {"mode": "FAILFAST", **options})
    return F.from_json(F.when(braced, _literal_as_json(text)), PAYLOAD_SCHEMA + ", `_malformed` STRING",
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", **options})


def list_literal_elements(c) -> Column:
    """Elements of a list literal such as ``['web', 'email']``, trimmed, any spacing."""
    inner = F.regexp_replace(_col(c), r"^\s*\[|\]\s*$", "")
    parts = F.split(inner, ",")
    return F.filter(F.transform(parts, lambda p: F.regexp_replace(F.trim(p), "^['\"]|['\"]$", "")),
                    lambda p: p != "")


def keyed_uniform(seed: int, purpose: str, key) -> Column:
    """A uniform draw in (0, 1) that depends only on seed, purpose and key.

    The first 13 hex digits of md5('seed:purpose:key') give a 52-bit integer k,
    and u = (k + 0.5) / 2^52. Partitioning and task order cannot change it.
    """
    text = F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string"))
    k = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (k + F.lit(0.5)) / F.lit(float(2 ** 52))


def keyed_normal(seed: int, purpose: str, key) -> Column:
    """A standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, f"{purpose}:u1", key)
    u2 = keyed_uniform(seed, f"{purpose}:u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def clip(c, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike ``least``/``greatest``)."""
    x = _col(c)
    out = x
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(x < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(x > hi_c, hi_c).otherwise(out)
    return out


def name_labels(c, names=("not completed", "completed")) -> Column:
    """Map class 0/1 to its name."""
    return F.element_at(F.create_map(F.lit(0.0), F.lit(names[0]), F.lit(1.0), F.lit(names[1])),
                        _col(c).cast("double"))
