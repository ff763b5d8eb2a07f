"""Schema inference for landing files, with no prior knowledge of field names.

Every string and number in a file is first masked with its type name. Elements with the same
structure then become identical strings, so a file reduces to a few rows before any shuffle or
flattening. The remaining values are flattened one level at a time, to any depth.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions import strict_json
from callsieve.operators.landing import name_date
from callsieve.sources.scratch import materialize_measured

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Must be applied in this order. Each pattern consumes valid JSON up to the next value of its type.
_VALUE_PATTERNS = {
    "string": rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:)*+){_JSON_STRING_PATTERN}',
    "number": rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN}|-?\d++(?![.eE]))*+)[-+.\deE]++',
    "integer": rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)-?\d++',
}

_LEVELS_PER_PASS = 4
_GROUP_COLUMNS = ("ingest_date", "file_name", "path", "json_type", "unopened")


def _mask_json_values(text: Column) -> Column:
    for json_type, pattern in _VALUE_PATTERNS.items():
        text = F.regexp_replace(text, pattern, f'$1"{json_type}"')
    return text


def _build_value_struct(path: Column, masked_json: Column) -> Column:
    """Build a struct of a value's ``path``, ``json_type`` and, for objects and arrays, masked JSON (``unopened``)."""
    container_type = F.when(masked_json.startswith("{"), "object").when(
        masked_json.startswith("["), "array"
    )
    json_type = F.coalesce(
        container_type,
        F.when(masked_json.isin("true", "false"), "boolean"),
        masked_json,
        F.lit("null"),
    )
    nested_json = F.when(container_type.isNotNull(), masked_json)
    return F.struct(
        path.alias("path"), json_type.alias("json_type"), nested_json.alias("unopened")
    )


def _parse_object_members(masked_json: Column) -> Column:
    """Parse a JSON object into ``key`` and ``value`` entries, keeping the last occurrence of a duplicate key."""
    members = F.map_entries(F.from_json(masked_json, "map<string, string>"))
    indexed_members = F.transform(
        members,
        lambda member, i: F.struct(
            member["key"].alias("key"), i, member["value"].alias("value")
        ),
    )

    def keep_last_per_key(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda member, i: ~F.get(sorted_members, i + 1)["key"].eqNullSafe(
                member["key"]
            ),
        )

    return F.transform(F.array(F.sort_array(indexed_members)), keep_last_per_key)[0]


def _flatten_one_level(values: DataFrame) -> DataFrame:
    path = F.col("path")
    json_type = F.col("json_type")
    nested_json = F.col("unopened")
    members = F.transform(
        _parse_object_members(nested_json),
        lambda member: _build_value_struct(
            F.concat(path, F.lit("."), member["key"]), member["value"]
        ),
    )
    items = F.transform(
        F.from_json(nested_json, "array<string>"),
        lambda item: _build_value_struct(F.concat(path, F.lit("[]")), item),
    )
    children = (
        F.when(nested_json.isNull(), F.array())
        .when(json_type == "object", members)
        .otherwise(items)
    )
    parent = F.struct(path, json_type, F.lit(None).cast("string").alias("unopened"))
    return values.select(
        "ingest_date",
        "file_name",
        F.inline(F.array_append(children, parent)),
        "n_values",
    )


def _sum_value_counts(values: DataFrame) -> DataFrame:
    return values.groupBy(*_GROUP_COLUMNS).agg(F.sum("n_values").alias("n_values"))


def discover_schema(files: DataFrame) -> DataFrame:
    """Count values (``n_values``) and files (``n_files``) per ingest date, ``path`` and ``json_type``.

    ``first_date`` is the earliest ingest date on which that path and type occurred.

    Covers every landing file that is a single JSON array. All elements and their nested values are
    counted, including elements that a load would reject. An element's path is ``$``; an object member
    appends a dot and its name, and an array item appends ``[]``. The types are object, array, string,
    boolean, null, integer (a number with no fraction or exponent) and number (any other number).
    """
    # Truncate very long numbers: the parser rejects them, and the extra digits do not affect their type.
    truncated_body = F.regexp_replace("body", r"(\d{32})\d++", "$1")
    is_array = F.col("body").rlike(
        r"^[ \t\r\n]*+\["
    ) & strict_json.is_single_json_value(F.col("body"))
    dated_files = files.select(
        name_date().alias("ingest_date"), "file_name", "body"
    ).dropna(subset=["ingest_date"])
    # Pass the body through a generator so that Spark does not re-evaluate the expression at each use.
    truncated_files = dated_files.withColumn("body", F.explode(F.array(truncated_body)))
    masked_elements = F.from_json(
        F.when(is_array, _mask_json_values(F.col("body"))), "array<string>"
    )
    elements = F.inline(
        F.transform(
            masked_elements, lambda element: _build_value_struct(F.lit("$"), element)
        )
    )
    pending = _sum_value_counts(
        truncated_files.select(
            "ingest_date", "file_name", elements, F.lit(1).alias("n_values")
        )
    )
    flattened_dfs = []
    while pending is not None:
        for _ in range(_LEVELS_PER_PASS):
            pending = _flatten_one_level(pending)
        values, metrics = materialize_measured(
            _sum_value_counts(pending), unopened=F.count("unopened")
        )
        flattened_dfs.append(values.filter("unopened IS NULL"))
        pending = values.filter("unopened IS NOT NULL") if metrics["unopened"] else None
    daily_groups = reduce(DataFrame.unionByName, flattened_dfs).groupBy(
        "ingest_date", "path", "json_type"
    )
    counts = daily_groups.agg(
        F.sum("n_values").alias("n_values"),
        F.count_distinct("file_name").alias("n_files"),
    )
    return counts.withColumn(
        "first_date", F.min("ingest_date").over(Window.partitionBy("path", "json_type"))
    )
