"""Plate text: recogniser label encoding, greedy CTC decoding and the plate format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recogniser alphabet: class c (1-based) is character c-1; class 0 is the CTC blank.
PLATE_ALPHABET = "0123456789ABCEHKMOPTXY"
# Plate letters: upper-case Latin letters that also exist in Cyrillic plates.
PLATE_LETTERS = "ABEKMHOPCTYX"
PLATE_FORMAT = f"^[{PLATE_LETTERS}][0-9]{{3}}[{PLATE_LETTERS}]{{2}}[0-9]{{2,3}}\\z"


def characters(text: Column) -> Column:
    """The text's characters (code points) as an array; empty for ''."""
    n = F.char_length(text)
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(text, i, 1))) \
        .otherwise(F.array().cast("array<string>"))


def label_encode(text: Column, alphabet: str = PLATE_ALPHABET) -> Column:
    """1-based alphabet position per character, 0 when the character is not in it."""
    alpha = F.array(*[F.lit(ch) for ch in alphabet])
    return F.transform(characters(text), lambda ch: F.array_position(alpha, ch).cast("int"))


def matches_plate_format(text: Column) -> Column:
    """Letter, three digits, two letters, two or three digits; whole text, no folding."""
    return text.rlike(PLATE_FORMAT)


def argmax_classes(logits: Column) -> Column:
    """Per step the index of the largest value, the first on ties (0-based class)."""
    return F.transform(logits, lambda step: (F.array_position(step, F.array_max(step)) - 1).cast("int"))


def ctc_greedy_decode(logits: Column, alphabet: str = PLATE_ALPHABET) -> Column:
    """Greedy CTC: argmax per step, collapse adjacent repeats, drop blanks, map c to alphabet[c-1]."""
    cls = argmax_classes(logits)
    kept = F.filter(cls, lambda c, i: (c != 0) & ((i == 0) | (c != F.get(cls, i - 1))))
    alpha = F.array(*[F.lit(ch) for ch in alphabet])
    return F.array_join(F.transform(kept, lambda c: F.element_at(alpha, c)), "")


def add_logits(a: Column, b: Column) -> Column:
    """Element-wise sum of two step x class logit matrices, in double precision."""
    return F.zip_with(a, b, lambda ra, rb: F.zip_with(ra, rb, lambda x, y: x.cast("double") + y.cast("double")))


def as_double_logits(a: Column) -> Column:
    return F.transform(a, lambda r: F.transform(r, lambda x: x.cast("double")))
