"""Strict JSON parsing.

Spark's JSON functions are permissive: they accept single quotes, ignore trailing text, return
partial results for truncated input and coerce types. Repairs are based on these documents, so
here the input must be exactly one complete JSON object; anything else parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lotmend.functions.columns import ColumnOrName, let
from lotmend.schemas import LONG, TEXT, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_END_SENTINEL = "end of frame"

# Maps the SQL types that Spark infers for parsed JSON values to their JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
}


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session of ``df`` to allow duplicate keys in variants, as JSON permits.

    Spark only exposes this as a session setting, so every plan that reads variants calls this.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse the fields in ``schema``. Return null unless the text is one matching JSON object.

    Other fields are checked for syntax and skipped. The text is parsed as the middle element of
    an array, between two sentinels. Input that closes the array early cuts off the last sentinel,
    and cannot forge a replacement because the sentinels contain the hash of the input.
    """
    element_schema = StructType([*schema, StructField(_END_SENTINEL, LONG)])
    wrapper_schema = struct_of(body=ArrayType(element_schema), corrupt=TEXT)

    def parse_with_sentinels(text_hash: Column) -> Column:
        def extract_object(parsed: Column) -> Column:
            first, middle, last = (get(parsed["body"], i) for i in range(3))
            sentinels_match = (first[_END_SENTINEL] == text_hash) & (
                last[_END_SENTINEL] == text_hash
            )
            fields = struct(*(middle[name].alias(name) for name in schema.names))
            return when(
                parsed["corrupt"].isNull() & sentinels_match & middle.isNotNull(),
                fields,
            )

        prefix = lit(f'{{"body":[{{"{_END_SENTINEL}":')
        suffix = lit(f',{{"{_END_SENTINEL}":')
        wrapped_json = concat(
            prefix, text_hash, lit("},"), text, suffix, text_hash, lit("}]}")
        )
        return let(
            from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
            extract_object,
        )

    return let(xxhash64(text), parse_with_sentinels)


def is_present(value: Column) -> Column:
    """Return true if a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    sql_to_json_type = create_map(
        *(lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    # Check for arrays first: inferring an array's schema would merge the types of all its elements.
    is_array = try_variant_get(value, "$", "array<variant>").isNotNull()
    return when(is_array, "array").otherwise(
        sql_to_json_type[_variant_type_name(value)]
    )


def _variant_type_name(value: Column) -> Column:
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def typed(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Missing values and JSON type mismatches become null."""
    if isinstance(data_type, StructType):
        fields = [
            typed(
                try_variant_get(value, f"$.{field.name}", "variant"), field.dataType
            ).alias(field.name)
            for field in data_type
        ]
        return when(is_present(value), struct(*fields))
    if isinstance(data_type, ArrayType):
        elements = try_variant_get(value, "$", "array<variant>")
        return transform(
            elements, lambda element: typed(element, data_type.elementType)
        )
    if isinstance(data_type, VariantType):
        return when(is_present(value), value)
    return when(
        _matches_type(value, data_type),
        try_variant_get(value, "$", data_type.simpleString()),
    )


def _matches_type(value: Column, data_type: DataType) -> Column:
    actual_type = schema_of_variant(value)
    if isinstance(data_type, StringType):
        return actual_type == "STRING"
    if isinstance(data_type, IntegralType):
        return actual_type == "BIGINT"
    if isinstance(data_type, FractionalType):
        return _variant_type_name(value).isin("BIGINT", "DECIMAL", "DOUBLE")
    if isinstance(data_type, BooleanType):
        return actual_type == "BOOLEAN"
    raise TypeError(f"JSON has no value of type {data_type.simpleString()}")


def get_string_at_path(document: ColumnOrName, path: str) -> Column:
    """Extract the field at a dotted path as a string. Strings are decoded; the rest stay JSON."""
    field_names = path.split(".")
    schema: DataType = TEXT
    for name in reversed(field_names):
        schema = struct_of(**{name: schema})
    value = parse_object(document, schema)
    for name in field_names:
        value = value[name]
    return value


def get_integer_at_path(
    document: ColumnOrName, path: str, data_type: str = "int"
) -> Column:
    """Extract the integer at a dotted path, quoted or unquoted. Return null for any other value."""
    return regexp_extract(
        get_string_at_path(document, path), r"\A-?[0-9]+\z", 0
    ).try_cast(data_type)
