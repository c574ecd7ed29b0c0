"""Row-level column operators, all built from Spark's own expressions.

Each function maps a DataFrame (or Column) to another without a shuffle, so a
chain of them fuses into one projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The honorific of a name: the first run of ASCII letters directly followed by a dot.
TITLE_PATTERN = r"([A-Za-z]+)\."

# Title recoding dictionaries, applied one after another to whole values.
TITLE_RECODINGS: tuple[dict[str, str], ...] = (
    {"Mlle": "Miss", "Mme": "Miss", "Ms": "Miss"},
    {"Countess": "Mrs", "Dona": "Mrs", "Lady": "Mrs"},
    {"Capt": "Mr", "Don": "Mr", "Dr": "Mr", "Major": "Mr", "Master": "Mr", "Sir": "Mr"},
    {"Col": "Other", "Jonkheer": "Other", "Rev": "Other"},
)

# A decimal or exponent number with an optional sign, and nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names absent from ``df`` are skipped."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*columns)


def presence_flag(col: str | Column) -> Column:
    """True where the value is not null; never null itself ('' counts as present)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull()


def regex_extract(col: str | Column, pattern: str, group: int = 1) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, pattern, group)


def extract_title(col: str | Column = "Name") -> Column:
    """Raw honorific of a name: '' when there is none, null for a null name."""
    return regex_extract(col, TITLE_PATTERN, 1)


def compose_recodings(dictionaries: Sequence[Mapping[str, str]]) -> dict[str, str]:
    """One mapping equal to applying ``dictionaries`` one after another (later ones see
    earlier results); values that are no key of any dictionary stay unchanged."""
    keys = dict.fromkeys(k for mapping in dictionaries for k in mapping)
    composed = {}
    for k in keys:
        v = k
        for mapping in dictionaries:
            v = mapping.get(v, v)
        if v != k:
            composed[k] = v
    return composed


def recode_column(col: str | Column, dictionaries: Sequence[Mapping[str, str]]) -> Column:
    """Recode whole values through dictionaries applied in order (later ones see earlier results).

    The dictionaries are composed into one map that each value is looked up in once, so a costly
    ``col``, such as a pattern match, isn't computed again for every entry.
    """
    c = F.col(col) if isinstance(col, str) else col
    composed = compose_recodings(dictionaries)
    if not composed:
        return c
    entries = F.create_map(*[F.lit(text) for entry in composed.items() for text in entry])
    return F.coalesce(F.element_at(entries, c), c)


def replace_values(
    df: DataFrame,
    dictionaries: Sequence[Mapping[str, str]],
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Recode whole values in ``subset`` (default: every string column), dictionaries in order."""
    if subset is None:
        subset = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    exprs = {name: recode_column(name, dictionaries) for name in subset}
    return df.withColumns(exprs) if exprs else df


def sum_columns(*cols: str) -> Column:
    """Row-wise sum; null when any input is null."""
    total = F.col(cols[0])
    for name in cols[1:]:
        total = total + F.col(name)
    return total


def coerce_numeric(col: str | Column) -> Column:
    """Text to double: surrounding white space ignored, decimal or exponent numbers and
    ``inf``/``infinity`` (any case, signed) parse; everything else, NaN included, is null."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    lowered = F.lower(text)
    negative = F.startswith(text, F.lit("-"))
    return (
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .when(lowered.rlike(INFINITY_PATTERN),
              F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )


def nan_to_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace each column's nulls with its own value; a None value leaves the column as is."""
    exprs = {
        name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
        for name, value in values.items()
        if value is not None
    }
    return df.withColumns(exprs) if exprs else df


def pack_struct(df: DataFrame, name: str = "row", beside: tuple[str, ...] = ()) -> DataFrame:
    """Pack all columns of each row into one struct column, but for those kept ``beside`` it."""
    return df.select(*beside, F.struct(*[c for c in df.columns if c not in beside]).alias(name))


def value_text(col: str | Column, data_type: T.DataType) -> Column:
    """Text form of a value: plain decimal for numbers, 'true'/'false', text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        plain = c.try_cast("decimal(38,18)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
        special = F.isnan(c) | (F.abs(c) == float("inf")) | (F.abs(c) >= 1e20)
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            special, c.cast("string")).otherwise(trimmed)
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")
