"""Text expressions: name masking, ASCII cleaning, tax-id padding, digit codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case name particles dropped before masking (case-sensitive).
NAME_PARTICLES = ["da", "de", "do", "dos"]

# Runs of any Unicode white space, no-break spaces included.
UNICODE_SPACE = r"(?U)\s+"


def _initial(token: Column) -> Column:
    return F.concat(F.substring(token, 1, 1), F.lit("."))


def mask_name(name: Column) -> Column:
    """Mask a person's name to a first name and initials.

    Tokens are split on Unicode white space and the particles above dropped.
    Under three tokens: every token's initial with a period.  Otherwise: the
    first token, then the initials of the second and third.  NULL stays NULL.
    """
    particles = F.array(*[F.lit(p) for p in NAME_PARTICLES])
    tokens = F.filter(
        F.split(name, UNICODE_SPACE),
        lambda t: (t != F.lit("")) & ~F.array_contains(particles, t),
    )
    short = F.array_join(F.transform(tokens, _initial), " ")
    long = F.concat_ws(
        " ", F.element_at(tokens, 1), _initial(F.element_at(tokens, 2)), _initial(F.element_at(tokens, 3))
    )
    return F.when(name.isNull(), F.lit(None).cast("string")).when(F.size(tokens) < 3, short).otherwise(long)


def clean_text(text: Column) -> Column:
    """Keep only ASCII letters, digits and the ASCII space; empty becomes NULL."""
    cleaned = F.regexp_replace(text, "[^A-Za-z0-9 ]", "")
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def pad_tax_id(tax_id: Column, width: int = 11) -> Column:
    """Left-pad with zeros to ``width``; longer values are never shortened."""
    return F.when(F.length(tax_id) >= width, tax_id).otherwise(F.lpad(tax_id, width, "0"))


def digits(text: Column) -> Column:
    """The ASCII digits of a text, in order; NULL when there are none."""
    only = F.regexp_replace(text, "[^0-9]", "")
    return F.when(only == "", F.lit(None).cast("string")).otherwise(only)


def digits_number(text: Column) -> Column:
    """The ASCII digits of a text read as a number (``T72`` gives 72)."""
    return digits(text).try_cast("bigint")


def clip(text: Column, length: int = 255) -> Column:
    return F.substring(text, 1, length)
