"""Type inference for text columns, and casts that never hide a bad value.

Each non-NULL value gets a bit mask of the types it fits. ``bit_and`` over a
column's masks then says which types every value fits, in one aggregate that
Spark combines map-side. The inferred type is the first that fits, in the
order bigint, double, boolean, date, timestamp, else string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT, DOUBLE, BOOLEAN, DATE, TIMESTAMP = 1, 2, 4, 8, 16
ALL_TYPES = BIGINT | DOUBLE | BOOLEAN | DATE | TIMESTAMP

# Inference order and the Spark type each name casts to.
TYPE_ORDER = (
    ("bigint", BIGINT),
    ("double", DOUBLE),
    ("boolean", BOOLEAN),
    ("date", DATE),
    ("timestamp", TIMESTAMP),
)

BIGINT_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of a boolean, compared without regard to case.
TRUE_WORDS = ("true", "t", "yes", "y")
FALSE_WORDS = ("false", "f", "no", "n")
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _bool_word(value: Column) -> Column:
    return F.lower(value).isin(*TRUE_WORDS, *FALSE_WORDS)


def fits(value: Column, type_name: str) -> Column:
    """True when the text ``value`` is a valid ``type_name`` literal."""
    if type_name == "string":
        return F.lit(True)
    if type_name == "bigint":
        short = F.octet_length(value) <= 18  # so few digits always fit
        return value.rlike(BIGINT_TEXT) & (short | value.try_cast("bigint").isNotNull())
    if type_name == "double":
        return value.rlike(DOUBLE_TEXT)
    if type_name == "boolean":
        return _bool_word(value)
    if type_name == "date":
        return value.rlike(DATE_TEXT) & value.try_cast("date").isNotNull()
    if type_name == "timestamp":
        return value.rlike(TIMESTAMP_TEXT) & value.try_cast("timestamp").isNotNull()
    raise ValueError(f"unknown type {type_name!r}")


def type_mask(value: Column) -> Column:
    """Bit mask of the types the text ``value`` fits; NULL for a NULL value."""
    # Text that does not begin like a number can only be a boolean; most of it is too long for one.
    first = F.ascii(value)
    word = ~(first.between(ord("0"), ord("9")) | first.isin(*map(ord, "+-.")))
    boolean = (F.octet_length(value) <= max(map(len, TRUE_WORDS + FALSE_WORDS))) & fits(value, "boolean")
    mask = F.when(value.isNull(), F.lit(None).cast("int")).when(word, F.when(boolean, F.lit(BOOLEAN)).otherwise(F.lit(0)))
    # Whole numbers are doubles too; no other text fits two types, so the first match decides.
    mask = mask.when(fits(value, "bigint"), F.lit(BIGINT | DOUBLE))
    for name, bit in (("double", DOUBLE), ("date", DATE), ("timestamp", TIMESTAMP)):
        mask = mask.when(fits(value, name), F.lit(bit))
    return mask.otherwise(F.lit(0))


def type_bit(type_name: Column) -> Column:
    """Mask bit of a type's name; 0 for string, which every value fits."""
    return F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in TYPE_ORDER for x in pair]), type_name), F.lit(0))


def type_from_mask(mask: Column, non_null: Column) -> Column:
    """Inferred type name from ``bit_and`` of the masks and the non-NULL count."""
    out = F.when((non_null == 0) | mask.isNull(), F.lit("string"))
    for name, bit in TYPE_ORDER:
        out = out.when((mask.bitwiseAND(F.lit(bit))) != 0, F.lit(name))
    return out.otherwise(F.lit("string"))


def cast_text(value: Column, type_name: str) -> Column:
    """Casts text known to fit ``type_name``."""
    if type_name == "string":
        return value
    if type_name == "boolean":
        low = F.lower(value)
        return (
            F.when(low.isin(*TRUE_WORDS), F.lit(True))
            .when(low.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean"))
        )
    return value.try_cast(type_name)


def guarded_cast(value: Column, type_name: str, label: str) -> Column:
    """Casts text to ``type_name``, failing the job on a value that does not fit.

    A bad value raises an error instead of turning into NULL, whatever the
    session's ANSI setting, so a load either succeeds whole or not at all.
    """
    if type_name == "string":
        return value
    bad = value.isNotNull() & ~fits(value, type_name)
    return F.when(
        bad,
        F.raise_error(
            F.concat(F.lit(f"value does not fit {type_name} column {label}: "), value)
        ).cast(type_name),
    ).otherwise(cast_text(value, type_name))
