"""Split comma-separated lines into fields and validate each field against its column type.

Parsing and validation are column expressions over the raw lines, so they run on the
executors inside whole-stage code generation, one pass over the input:

- a trailing carriage return is dropped;
- fields are split on commas outside double quotes, read from the left; quotes are removed
  wherever they stand, and a doubled quote inside quotes reads as one;
- an empty unquoted field is NULL; a quoted empty field is the empty string, or NULL too, as the source has it;
- each non-empty field must parse as its column type: integers are an optional minus
  and digits within the column's range, money is an optional minus,
  digits and an optional fraction, rounded half away from zero and within its decimal
  type, dates are real `yyyy-MM-dd` dates, timestamps are `yyyy-MM-dd HH:mm:ss` with an
  optional fraction of up to six digits, and text is within its declared length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType, StringType, TimestampNTZType

# One field from the comma before it: plain characters, and quoted parts in which commas don't
# count; a quote that is never closed takes in the rest of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_QUOTED = r'"((?:[^"]|"")*+)(?:"|\z)'
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def split_fields(line: Column) -> Column:
    """Raw fields of a line (quotes still on), trailing carriage return dropped.

    Lines without a double quote are split on every comma; only quoted lines need the
    quote-aware pattern.
    """
    text = F.regexp_replace(line, "\r\\z", "")
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def field_value(raw: Column, quoted_empty: bool = True) -> Column:
    """The text of a raw field without its quotes: NULL when empty, unless quoted and `quoted_empty`."""
    unquoted = F.replace(F.regexp_replace(raw, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    value = F.when(raw.contains('"'), unquoted).otherwise(raw)
    return F.when(raw != "", value) if quoted_empty else F.nullif(value, F.lit(""))


def typed_value(text: Column, dtype: DataType) -> Column:
    """The field parsed as its column type; NULL for NULL text or an unparsable value."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (LongType, IntegerType)):
        return F.when(text.rlike(_INTEGER), text.try_cast(dtype))
    if isinstance(dtype, DecimalType):
        return F.when(text.rlike(_DECIMAL), text.try_cast(dtype))
    if isinstance(dtype, DateType):
        return F.when(text.rlike(_DATE), text.try_cast(dtype))
    if isinstance(dtype, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP), text.try_cast(dtype))
    raise TypeError(f"no parser for {dtype}")


def field_ok(text: Column, typed: Column, dtype: DataType, max_len: int | None, flag: bool) -> Column:
    """Whether a field is valid: NULL, or parsed, within range and length, and 0 or 1 for a flag."""
    ok = text.isNull() | typed.isNotNull()
    if isinstance(dtype, StringType) and max_len is not None:
        ok = text.isNull() | (F.char_length(text) <= max_len)
    if flag:
        ok = text.isNull() | text.isin("0", "1")
    return ok


def parse_lines(
    lines: DataFrame,
    columns: list[tuple[str, DataType, int | None]],
    line_col: str = "line",
    flags: tuple[str, ...] = (),
    quoted_empty: bool = True,
) -> DataFrame:
    """Add `_field_count`, one typed column per declared column, `_bad_column` and `_valid`.

    Columns in `flags` may only hold 0 or 1. With `quoted_empty`, `""` is an empty text and not NULL. `_bad_column` is NULL when the field count is wrong or every field is valid, else the
    first column (in declared order) whose field is invalid.
    """
    n = len(columns)
    # The split is produced by a one-row generator, so filters on validity stay above
    # it and each line is split once, instead of once per field in every predicate.
    raw = lines.select("*", F.inline(F.array(F.struct(split_fields(F.col(line_col)).alias("_fields")))))
    raw = raw.withColumn("_field_count", F.size("_fields"))
    texts = {f"_t_{name}": field_value(F.get(F.col("_fields"), i), quoted_empty) for i, (name, _, _) in enumerate(columns)}
    raw = raw.withColumns(texts)
    typed = {name: typed_value(F.col(f"_t_{name}"), dtype) for name, dtype, _ in columns}
    raw = raw.withColumns(typed)
    oks = {
        f"_ok_{name}": field_ok(F.col(f"_t_{name}"), F.col(name), dtype, max_len, name in flags)
        for name, dtype, max_len in columns
    }
    raw = raw.withColumns(oks)
    first_bad = F.coalesce(*[F.when(~F.col(f"_ok_{name}"), F.lit(name)) for name, _, _ in columns])
    count_ok = F.col("_field_count") == n
    raw = raw.withColumn("_bad_column", F.when(count_ok, first_bad))
    raw = raw.withColumn("_valid", count_ok & F.col("_bad_column").isNull())
    return raw.drop("_fields", *texts, *oks)
