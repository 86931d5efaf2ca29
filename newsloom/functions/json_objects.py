"""JSON serialisation and strict parsing of items."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind, has_text, unpack
from newsloom.schemas import ITEM_FIELDS, wire_name

# Read `article` as a variant to distinguish an array from a string that only looks like one.
ITEM_JSON_SCHEMA = "link string, category string, title string, author string, date string, article variant"
_END_MARKER = "_end_of_input"
_CORRUPT_RECORD_COLUMN = "_failed"
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Match a JSON number with a fraction or exponent, and everything up to the next such number.
_FLOAT_PATTERN = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"
_NEXT_FLOAT_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_FLOAT_PATTERN})(?:[0-9]++|[^"]))*+)({_FLOAT_PATTERN})'
# Every float that Spark has reformatted contains a match for this pattern.
_REFORMATTED_FLOAT_PATTERN = r"[0-9]\.[0-9]|Infinity"


def item_json(*extra_fields: Column) -> Column:
    """Serialise the row's item fields and any extra fields as a JSON object, omitting nulls."""
    fields = [F.col(field).alias(wire_name(field)) for field in ITEM_FIELDS]
    return F.to_json(F.struct(*fields, *extra_fields), {"ignoreNullFields": "true"})


def parse_object(text: Column, fields: str) -> Column:
    """Return a struct of `fields` if the text is exactly one standard JSON object, else null.

    `from_json` ignores anything after the first value, so the text is parsed as the middle element
    of an array between two sentinels. These are hashed from the text so it cannot contain them.

    `from_json` also continues after a type or syntax error inside a field. The few affected texts
    are parsed again with no data fields, which can only fail on a syntax error.
    """
    marker = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_END_MARKER}":"'), marker, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"entries":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
    )
    schema = f"entries array<struct<{fields}, {_END_MARKER} string>>, {_CORRUPT_RECORD_COLUMN} string"
    is_well_formed = F.from_json(
        wrapped, f"{_CORRUPT_RECORD_COLUMN} string", _STANDARD_JSON
    )[_CORRUPT_RECORD_COLUMN].isNull()

    def extract_if_valid(parsed: Column) -> Column:
        before, record, after = (F.get(parsed["entries"], i) for i in range(3))
        is_single_value = (before[_END_MARKER] == marker) & (
            after[_END_MARKER] == marker
        )
        return F.when(
            is_single_value
            & (parsed[_CORRUPT_RECORD_COLUMN].isNull() | is_well_formed),
            record,
        )

    return bind(F.from_json(wrapped, schema, _STANDARD_JSON), extract_if_valid)


def parse_items(
    df: DataFrame, column: str, extra_fields: Mapping[str, str]
) -> DataFrame:
    """Parse a JSON column, adding its item fields, `extra_fields` (name to type) and a `reason`.

    The text must be one standard JSON object whose article is absent, null or an array; otherwise
    the reason is `empty`, `not_object` or `bad_article`. Unknown fields are ignored, and duplicate
    keys take the last value. A non-string value in a string field becomes its JSON text, with
    the original number formatting preserved.
    """
    text = F.col(column)
    # Only evaluated for the rare article that is not an array of strings.
    raw_article = F.from_json(text, "article string")["article"]
    # Spark reformats floats, so the few texts that contain any are re-parsed with them quoted.
    marker = F.concat(F.lit("~"), F.hex(F.xxhash64(text)))
    quoted = F.regexp_replace(
        text, _NEXT_FLOAT_PATTERN, F.format_string('$1"%s<$2>%s"', marker, marker)
    )

    def get_quoted_field(name: str) -> Column:
        return F.from_json(quoted, f"{name} string")[name]

    def unquote_floats(value: Column) -> Column:
        return F.regexp_replace(
            value, F.format_string('"?%s<|>%s"?', marker, marker), ""
        )

    def restore_float_format(value: Column, name: str) -> Column:
        return F.when(
            value.rlike(_REFORMATTED_FLOAT_PATTERN),
            unquote_floats(get_quoted_field(name)),
        ).otherwise(value)

    def parse_paragraphs(article: Column) -> Column:
        variant_type = F.schema_of_variant(article)
        is_other_array = ~variant_type.eqNullSafe("STRING") & raw_article.startswith(
            "["
        )
        strings = F.when(
            variant_type == "ARRAY<STRING>", article.try_cast("array<string>")
        )
        elements = F.from_json(get_quoted_field("article"), "array<string>")
        return strings.when(is_other_array, F.transform(elements, unquote_floats))

    def build_item(parsed: Column, article: Column) -> Column:
        values = {
            name: parsed[wire_name(name)] for name in (*ITEM_FIELDS, *extra_fields)
        }
        for name in values.keys() - {"article"}:
            if extra_fields.get(name, "string") == "string":
                values[name] = restore_float_format(values[name], wire_name(name))
        values["article"] = article
        values["reason"] = (
            F.when(~has_text(text), "empty")
            .when(parsed.isNull(), "not_object")
            .when(article.isNull() & raw_article.isNotNull(), "bad_article")
        )
        return F.struct(*[value.alias(name) for name, value in values.items()])

    schema = ", ".join(
        [ITEM_JSON_SCHEMA, *(f"{name} {dtype}" for name, dtype in extra_fields.items())]
    )
    item = bind(
        parse_object(text, schema),
        lambda parsed: bind(
            parse_paragraphs(parsed["article"]),
            lambda article: build_item(parsed, article),
        ),
    )
    return df.select("*", unpack(item))
