"""Strict, JVM-side checks of JSON payload fields.

A payload is parsed once into Spark's VARIANT type with ``try_parse_json``
(broken JSON becomes null). Each required field is then looked up in the
variant and its JSON kind read with ``schema_of_variant``. That tells a JSON
string ``"5"`` from a number ``5``, a JSON ``null`` (kind ``VOID``) from a
missing field (SQL null), and an integer from a fraction, which plain
``from_json`` cannot do. Everything stays inside Catalyst expressions, so a
decoder is a single projection with no Python in the data path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local date-time text accepted in payloads: date, 'T', hours and minutes,
# optional seconds and an optional fraction of 1 to 9 digits.
LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"

TEXT = "text"      # JSON string
INT = "int"        # JSON integer within 32 bits
LONG = "long"      # JSON integer within 64 bits
DEC = "dec"        # any JSON number, stored as a fixed-scale decimal
BOOL = "bool"      # JSON true / false
TIME = "time"      # JSON string holding a local date-time


@dataclass(frozen=True)
class Field:
    """A required payload field: its JSON name, kind and Spark type."""

    name: str
    kind: str
    spark_type: str

    @property
    def path(self) -> str:
        return f"$.{self.name}"


def text(name: str) -> Field:
    return Field(name, TEXT, "string")


def int32(name: str) -> Field:
    return Field(name, INT, "int")


def int64(name: str) -> Field:
    return Field(name, LONG, "bigint")


def decimal(name: str, precision: int, scale: int) -> Field:
    return Field(name, DEC, f"decimal({precision},{scale})")


def boolean(name: str) -> Field:
    return Field(name, BOOL, "boolean")


def local_datetime(name: str) -> Field:
    return Field(name, TIME, "timestamp_ntz")


def _tag(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def tagged_json(text: Column) -> Column:
    """VARIANT of an array: the text's value, then a tag made from the text.

    The parser ignores whatever follows a complete value. The text therefore
    holds exactly one value only if the tag comes second; see :func:`is_whole`.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _tag(text), F.lit('"]')))


def is_whole(tagged: Column, text: Column) -> Column:
    """Whether a :func:`tagged_json` array holds the whole text; not true for broken JSON."""
    return F.try_variant_get(tagged, "$[1]", "string") == _tag(text)


def parse_json(text: Column) -> Column:
    """Parse text into a VARIANT; null for null or malformed text, and for
    text that goes on after its first value."""
    tagged = tagged_json(text)
    return F.when(is_whole(tagged, text), F.try_variant_get(tagged, "$[0]", "variant"))


def object_fields(tagged: Column, names: list[str]) -> Column:
    """One pass over the JSON object in a :func:`tagged_json` array: a struct
    with a VARIANT per named field (SQL null when the field is absent). Null
    when the value is not an object. Reading all fields at once is much
    cheaper than one path lookup per field."""
    shape = "struct<" + ",".join(f"`{n}`: variant" for n in names) + ">"
    return F.try_variant_get(tagged, "$[0]", shape)


def json_kind(variant: Column, path: str | None = None) -> Column:
    """JSON kind of a variant (or of the value at ``path`` in it): STRING,
    BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<...>,
    ARRAY<...>; SQL null when absent."""
    target = variant if path is None else F.variant_get(variant, path, "variant")
    return F.schema_of_variant(target)


def local_datetime_value(text_col: Column) -> Column:
    """TIMESTAMP_NTZ from a local date-time text, null unless the text has the
    accepted shape and names a real calendar instant. Fractions beyond
    microseconds are cut."""
    return F.when(text_col.rlike(LOCAL_DATETIME_PATTERN),
                  text_col.try_cast("timestamp_ntz"))


def field_value(field_variant: Column, field: Field) -> Column:
    """A field's variant converted to its Spark type, null when it does not
    fit the type."""
    if field.kind == TIME:
        return local_datetime_value(F.try_variant_get(field_variant, "$", "string"))
    return F.try_variant_get(field_variant, "$", field.spark_type)


def field_fits(kind: Column, value: Column, field: Field) -> Column:
    """Whether a field is acceptable; never null.

    ``kind`` is the field's JSON kind and ``value`` its converted value.
    """
    if field.kind == TEXT:
        return kind.eqNullSafe("STRING")
    if field.kind in (INT, LONG):
        return kind.eqNullSafe("BIGINT") & value.isNotNull()
    if field.kind == DEC:
        is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
        return F.coalesce(is_number, F.lit(False)) & value.isNotNull()
    if field.kind == BOOL:
        return kind.eqNullSafe("BOOLEAN")
    if field.kind == TIME:
        return kind.eqNullSafe("STRING") & value.isNotNull()
    raise ValueError(f"unknown field kind {field.kind!r}")


def _misfit(field: Field) -> str:
    expected = {TEXT: "a string", INT: "an integer within 32 bits", LONG: "an integer within 64 bits",
                DEC: f"a number that fits {field.spark_type}", BOOL: "a boolean", TIME: "a local date-time string"}
    return f"{field.name} is not {expected[field.kind]}"


def first_misfit(kinds: list[Column], values: list[Column], fields: list[Field]) -> Column:
    """Number, from 1, of the first unacceptable field; null when all are fine."""
    return F.coalesce(*[F.when(~field_fits(kind, value, field), F.lit(number))
                        for number, (kind, value, field) in enumerate(zip(kinds, values, fields), 1)])


def problem_text(number: Column, kind: Column, fields: list[Field]) -> Column:
    """Short text naming why field ``number``, of JSON kind ``kind``, is unacceptable; null for a null number."""
    names, misfits = (F.array(*map(F.lit, texts)) for texts in ([f.name for f in fields], map(_misfit, fields)))
    return (F.when(number.isNull(), F.lit(None))
            .when(kind.isNull(), F.concat(F.lit("missing "), F.try_element_at(names, number)))
            .when(kind == "VOID", F.concat(F.lit("null "), F.try_element_at(names, number)))
            .otherwise(F.try_element_at(misfits, number)))
