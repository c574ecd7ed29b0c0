"""Folders of headered CSV files read as one typed table.

Files may differ in which columns they have and in their order: every field goes to the
column that its own file's header names. Fields may hold separators, quotes, backslashes and
line breaks; an empty field is null, a quoted empty field is the empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.joins import join_bounded
from tabforge.sources.csv_lines import (DECIMAL_TEXT, INTEGER_TEXT, SPECIAL_DOUBLE_TEXT, line_text,
                                        raw_fields, unquote)

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
FILE = "_metadata.file_path"


def file_headers(spark: SparkSession, uri: str) -> DataFrame:
    """(file, header) for every file under ``uri`` that isn't empty.

    A file's first line is the one with the lowest row id in the part that starts at byte 0.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(uri)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col(FILE).alias("file"), "value", F.monotonically_increasing_id().alias("row")))
    first = lines.groupBy("file").agg(F.min_by("value", "row").alias("line"))
    text = F.regexp_replace(line_text("line"), "^﻿", "")
    return first.select("file", F.transform(raw_fields(text), unquote).alias("header"))


def text_rows(spark: SparkSession, uri: str, headers: DataFrame) -> DataFrame:
    """(header, fields) for every record under ``uri``, all fields as text."""
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    columns = [f"c{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in columns))
            .option("recursiveFileLookup", True).option("header", True).option("multiLine", True)
            .option("escape", '"').option("emptyValue", "")
            # Empty fields become this text and then null; it differs from any text in the files.
            .option("nullValue", uuid.uuid4().hex)
            .csv(uri).select(F.col(FILE).alias("file"), F.array(*columns).alias("fields")))
    return join_bounded(rows, headers, ["file"])


def named_field(name: str) -> Column:
    """The field that the record's own header calls ``name``, null if it has none."""
    place = F.array_position("header", F.lit(name)).cast("int")
    return F.when(place > 0, F.get("fields", place - 1))


def inferred_schema(rows: DataFrame, names: list[str]) -> T.StructType:
    """The narrowest type that every value of a column fits: int, bigint, double, timestamp
    without time zone, or string. A column without values is a string."""
    checks = {
        "int": lambda v: v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull(),
        "bigint": lambda v: v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull(),
        "double": lambda v: v.rlike(DECIMAL_TEXT) | v.rlike(SPECIAL_DOUBLE_TEXT),
        "timestamp_ntz": lambda v: v.rlike(TIMESTAMP_TEXT) & v.try_cast("timestamp_ntz").isNotNull(),
    }
    wide = rows.select(*[named_field(n).alias(f"v{i}") for i, n in enumerate(names)])
    found = wide.agg(*[F.bool_and(F.when(F.col(f"v{i}").isNotNull(), check(F.col(f"v{i}"))))
                       .alias(f"{i} {kind}")
                       for i in range(len(names)) for kind, check in checks.items()]).first()
    kinds = [next((kind for kind in checks if found[f"{i} {kind}"]), "string") for i in range(len(names))]
    return T.StructType([T.StructField(n, T._parse_datatype_string(k)) for n, k in zip(names, kinds)])


def read_csv_folder(spark: SparkSession, uri: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All records of the CSV files at any depth under ``uri``, one row each.

    With a ``schema``, these are the columns; a file that lacks one gives null, and so does a
    text that doesn't fit its type. Without one, the columns are those of all headers, in
    alphabetical order, with types that fit all values of all files. The result doesn't depend
    on how the records are spread over files. A file is read by one task, because a line break
    may belong to a field. Of repeated header names the first one counts.
    """
    headers = file_headers(spark, uri)
    rows = text_rows(spark, uri, headers)
    if schema is None:
        names = headers.select(F.explode("header").alias("name")).where("name is not null").distinct()
        schema = inferred_schema(rows, sorted(r["name"] for r in names.collect()))
    elif isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return rows.select(*[named_field(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
