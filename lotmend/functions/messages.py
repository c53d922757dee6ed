"""Parse, fill defaults in, patch and serialize the nested result message."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exists,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lotmend import exchange
from lotmend.functions.columns import ColumnOrName, any_of, is_true, let, coalesce_zero
from lotmend.functions.documents import link_language
from lotmend.functions.json import is_present, parse_object, typed
from lotmend.schemas import VARIANT, OPTIONAL_NUMERIC_FIELDS, RESULT_MESSAGE, struct_of

_DataTypeClasses = tuple[type[DataType], ...]

# Spark's parser coerces any value to a string, and quoted digits to a decimal. Where that matters,
# fields of these types are parsed as variants, which preserve their JSON type.
_QUANTITY_TYPES: _DataTypeClasses = (DecimalType,)
_CONVERTED_TYPES: _DataTypeClasses = (DecimalType, StringType, VariantType)


def _contains_type(data_type: DataType, target_types: _DataTypeClasses) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_type(field.dataType, target_types) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_type(data_type.elementType, target_types)
    return isinstance(data_type, target_types)


def _replace_types_with_variant(
    data_type: DataType, target_types: _DataTypeClasses
) -> DataType:
    if isinstance(data_type, StructType):
        return struct_of(
            **{
                f.name: _replace_types_with_variant(f.dataType, target_types)
                for f in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _replace_types_with_variant(data_type.elementType, target_types)
        )
    return VARIANT if isinstance(data_type, target_types) else data_type


def _transform_nested_fields(
    value: Column,
    data_type: StructType | ArrayType,
    target_types: _DataTypeClasses,
    func: Callable[[Column, StructField], Column],
) -> Column:
    """Recursively apply ``func`` to each field of ``value`` whose type is in ``target_types``."""
    if not _contains_type(data_type, target_types):
        return value
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return transform(
            value,
            lambda item: _transform_nested_fields(
                item, element_type, target_types, func
            ),
        )

    def transform_field(field: StructField) -> Column:
        if isinstance(field.dataType, target_types):
            return func(value[field.name], field)
        return _transform_nested_fields(
            value[field.name], field.dataType, target_types, func
        )

    return when(
        value.isNotNull(),
        struct(*(transform_field(f).alias(f.name) for f in data_type)),
    )


def parse_payload_fields(request: ColumnOrName, schema: StructType) -> Column:
    """Parse the PAYLOAD fields in ``schema``. Missing or mistyped fields become null.

    The result is null unless the request is valid JSON with a PAYLOAD object. Other fields are
    skipped without being materialized or validated. Nearly all requests match the schema and are
    parsed directly; only the rest fall back to the slower variant parsing.
    """

    def cast_field(value: Column, field: StructField) -> Column:
        return typed(value, field.dataType)

    def parse_and_cast(
        read_schema: StructType, types_to_cast: _DataTypeClasses
    ) -> Column:
        payload = parse_object(request, struct_of(PAYLOAD=read_schema))["PAYLOAD"]
        return let(
            payload,
            lambda parsed: _transform_nested_fields(
                parsed, schema, types_to_cast, cast_field
            ),
        )

    return coalesce(
        parse_and_cast(
            _replace_types_with_variant(schema, _CONVERTED_TYPES), _CONVERTED_TYPES
        ),
        parse_and_cast(struct_of(**dict.fromkeys(schema.names, VARIANT)), (DataType,)),
    )


def parse_payload_map(request: ColumnOrName, value_type: DataType = VARIANT) -> Column:
    """Parse all top-level PAYLOAD fields into a map, including those not in the schema."""
    return parse_object(request, struct_of(PAYLOAD=MapType(StringType(), value_type)))[
        "PAYLOAD"
    ]


def parse_message(request: ColumnOrName, verbatim: bool = False) -> Column:
    """Parse the message as it was sent. Return null if it violates the schema.

    A valid message is a single JSON object in which every numeric, array and object field matches
    its type. Unknown fields are dropped. With ``verbatim``, a string field that holds another
    JSON type keeps that type, so values survive a serialization round trip.
    """
    read_schema = _replace_types_with_variant(
        RESULT_MESSAGE, _CONVERTED_TYPES if verbatim else _QUANTITY_TYPES
    )
    parsed = parse_object(request, read_schema)
    return let(
        parsed,
        lambda message: when(~_has_invalid_quantity(message, RESULT_MESSAGE), message),
    )


def _has_invalid_quantity(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            field
            for field in data_type
            if _contains_type(field.dataType, _QUANTITY_TYPES)
        ]
        return any_of(_has_invalid_quantity(value[f.name], f.dataType) for f in fields)
    if isinstance(data_type, ArrayType):
        return is_true(
            exists(
                value, lambda item: _has_invalid_quantity(item, data_type.elementType)
            )
        )
    return is_present(value) & typed(value, data_type).isNull()


def fill_message_defaults(message: Column, verbatim: bool = False) -> Column:
    """Fill the missing non-optional numeric fields of a parsed message with 0.

    Quantities are cast to decimals, or keep their original digits if ``verbatim`` is set.
    """

    def fill_default(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, _QUANTITY_TYPES):
            quantity = when(is_present(value), value).otherwise(lit(0).cast(VARIANT))
            return quantity if verbatim else quantity.cast(field.dataType)
        return value if field.name in OPTIONAL_NUMERIC_FIELDS else coalesce_zero(value)

    return _transform_nested_fields(
        message, RESULT_MESSAGE, (NumericType,), fill_default
    )


def get_last_link(payload: Column) -> Column:
    """Return the payload's last download link, which points to the contract."""
    return try_element_at(payload["LINKS"], lit(-1))["LINK"].cast("string")


def get_unpatchable_reason(message: Column) -> Column:
    """Return the reason a parsed message cannot be patched, or null if it can."""
    payload = message["PAYLOAD"]
    return (
        when(message.isNull(), "the request breaks the result schema")
        .when(payload.isNull(), "the request has no PAYLOAD")
        .when(get(payload["GRAFICS"], 0).isNull(), "GRAFICS has no first object")
        .when(
            get(payload["SPECIFICATIONS"], 0).isNull(),
            "SPECIFICATIONS has no first object",
        )
        .when(
            link_language(get_last_link(payload)).isNull(),
            "LINKS has no last link with a language",
        )
    )


def patch_message(
    message: Column, advance: Column, vat: Column, register_id: Column, link: Column
) -> Column:
    """Overwrite the seven fields that a repair sets. Funding sources are left unchanged.

    The advance is written to the header and the first scheduled payment, ``link`` replaces the
    last link, and the first line item gets the standard unit code.
    """
    payload = message["PAYLOAD"]
    first_index = lit(0)
    last_index = size(payload["LINKS"]) - 1
    unit_code = lit(exchange.REPAIRED_UNIT_CODE)
    patched_payload = (
        payload.withField("AVANS", advance)
        .withField("SUMNDS", vat)
        .withField("PROC_ID", lit(exchange.REPAIRED_PROCEDURE_ID))
        .withField("REESTR_ID", register_id.cast(VARIANT))
        .withField(
            "GRAFICS",
            _set_field_at_index(payload["GRAFICS"], first_index, "AVANS", advance),
        )
        .withField(
            "LINKS", _set_field_at_index(payload["LINKS"], last_index, "LINK", link)
        )
        .withField(
            "SPECIFICATIONS",
            _set_field_at_index(
                payload["SPECIFICATIONS"], first_index, "TOVAREDIZM", unit_code
            ),
        )
    )
    return message.withField("PAYLOAD", patched_payload)


def _set_field_at_index(
    items: Column, index: Column, field_name: str, value: Column
) -> Column:
    return transform(
        items,
        lambda item, i: when(i == index, item.withField(field_name, value)).otherwise(
            item
        ),
    )


def serialize_message(message: Column) -> Column:
    """Serialize a message parsed with ``verbatim`` to JSON, with defaults filled and nulls kept."""
    with_defaults = let(
        message, lambda parsed: fill_message_defaults(parsed, verbatim=True)
    )
    return to_json(with_defaults, {"ignoreNullFields": "false"})
