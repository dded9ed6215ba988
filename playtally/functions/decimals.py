"""Convert floats to exact decimals for data stores that do not support floating-point types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)


def floats_to_decimals(df: DataFrame, scale: int = 18) -> DataFrame:
    """Convert every float, including those nested in arrays, maps and structs, to its shortest decimal form.

    Values are rounded to `scale` decimal places. NaN, infinity and values that overflow fail the job,
    because a silent null would be published as a missing metric.
    """
    decimal_type = DecimalType(38, scale)
    return df.select(
        [
            _convert_floats(_quoted_col(f.name), f.dataType, decimal_type).alias(f.name)
            for f in df.schema
        ]
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _convert_floats(value: Column, data_type: DataType, target: DecimalType) -> Column:
    if isinstance(data_type, (DoubleType, FloatType)):
        decimal_value = _shortest_decimal(value, data_type, target)
        message = concat(
            value.cast("string"), lit(f" does not fit {target.simpleString()}")
        )
        return when(value.isNotNull(), coalesce(decimal_value, raise_error(message)))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _convert_floats(item, data_type.elementType, target)
        )
    if isinstance(data_type, MapType):
        rekeyed_map = transform_keys(
            value, lambda key, _: _convert_floats(key, data_type.keyType, target)
        )
        return transform_values(
            rekeyed_map,
            lambda _, item: _convert_floats(item, data_type.valueType, target),
        )
    if isinstance(data_type, StructType):
        fields = [
            _convert_floats(value[f.name], f.dataType, target).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def _shortest_decimal(
    value: Column, data_type: DataType, target: DecimalType
) -> Column:
    """Return the shortest decimal that round-trips to the same float, cast to `target`.

    Java before version 19 prints large integral floats with extra digits, so their exact value
    is rounded to the coarsest power of ten that still round-trips.
    """
    integral_threshold = 2**53 if isinstance(data_type, DoubleType) else 2**24
    is_large = (F.abs(value) >= integral_threshold) & (
        F.abs(value) < 10.0 ** (target.precision - target.scale)
    )
    high_bits = (value / 2.0**62).cast("long")
    exact = (
        high_bits.cast("decimal(19,0)") * 2**62
        + (value - high_bits * 2.0**62).cast("long")
    ).cast("decimal(38,0)")

    def round_to_power_of_ten(exponent: Column) -> Column:
        unit = concat(lit("1e"), exponent.cast("string")).cast("decimal(38,0)")
        remainder = pmod(exact, unit)
        return exact - remainder + when(remainder > unit - remainder, unit).otherwise(0)

    candidates = transform(
        sequence(lit(target.precision - 2), lit(0)), round_to_power_of_ten
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast(data_type) == value), 0
    )
    return when(is_large, shortest.try_cast(target)).otherwise(
        value.cast("string").try_cast(target)
    )
