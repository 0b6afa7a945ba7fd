"""In-memory size estimates for values, since their compressed size on disk is not a reliable guide."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Every value takes one fixed-width slot. Strings, binaries and nested values add their payload size.
SLOT_BYTES = 8


def fixed_size_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        sizes = [fixed_size_bytes(field.dataType) for field in data_type]
        return None if None in sizes else SLOT_BYTES + sum(sizes)
    return (
        None
        if isinstance(data_type, StringType | BinaryType | ArrayType | MapType)
        else SLOT_BYTES
    )


def _estimate_array_bytes(elements: Column, element_type: DataType) -> Column:
    if size := fixed_size_bytes(element_type):
        return array_size(elements).cast("bigint") * size
    return aggregate(
        elements,
        lit(0).cast("bigint"),
        lambda acc, x: acc + estimate_value_bytes(x, element_type),
    )


def estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size in bytes of each value in a column. The result is never null."""
    if size := fixed_size_bytes(data_type):
        return lit(size).cast("bigint")
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = _estimate_array_bytes(value, data_type.elementType)
    elif isinstance(data_type, MapType):
        payload_bytes = _estimate_array_bytes(
            map_keys(value), data_type.keyType
        ) + _estimate_array_bytes(map_values(value), data_type.valueType)
    else:
        payload_bytes = octet_length(value)
    return SLOT_BYTES + coalesce(payload_bytes, lit(0)).cast("bigint")
