"""Text column expressions shared by the corpus and stream jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's default \s: space, tab, newline, vertical tab, form
# feed, carriage return.  Word characters are ASCII letters, digits and _.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"
WORD_CHAR = r"[A-Za-z0-9_]"


def words(line: Column) -> Column:
    """Words of a line, cut at every single space.

    Trailing spaces (U+0020 only) are removed first; an empty line gives one
    empty word and a line of only spaces gives none.  Two spaces in a row
    give an empty word between them and a leading space a leading empty
    word.  Case, punctuation, tabs and accents stay part of words.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def ascii_word(word: str) -> str:
    """A regex for ``word`` between ASCII word boundaries."""
    return f"(?<!{WORD_CHAR}){word}(?!{WORD_CHAR})"


def normalize_spacing(text: Column, fill: str = "\t") -> Column:
    """Remove white space between a word character and a following ``.`` or
    ``,``; then turn every remaining white-space run into ``fill``."""
    step1 = F.regexp_replace(text, f"(?<={WORD_CHAR}){WHITE_SPACE}+(?=[.,])", "")
    return F.regexp_replace(step1, f"{WHITE_SPACE}+", fill.replace("\\", "\\\\").replace("$", "\\$"))


def utf8(binary: Column) -> Column:
    """Bytes decoded as UTF-8 text (null stays null)."""
    return binary.cast("string")


def plain_number(value: Column) -> Column:
    """The digits of a double without an exponent: ``5.0E-4`` is ``0.0005``."""
    text = value.cast("string")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*\z", ""), r"[-.]", "")
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."),
                     F.when(F.length(whole) > exponent + 1, F.substring(whole, exponent + 2, F.length(whole))).otherwise("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), F.regexp_replace(digits, r"(?<=.)0\z", ""))
    plain = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(exponent.isNull(), text).otherwise(plain)
