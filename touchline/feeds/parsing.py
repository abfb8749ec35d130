"""Parse and validate response bodies against a declared schema.

A response's verdict is the first error below that applies, or `sound` if it is valid for the feed.

- `empty_body`: the body is null or only whitespace.
- `malformed_json`: the body is not exactly one JSON value.
- `missing_array`: the feed's array is missing, null or not an array.
- `missing_field`: a required field is missing or null in a record.
- `bad_value`: a value cannot be parsed as its declared type. Quoted numbers are accepted, but
  `"1,5"` is not, nor is an object or array in a string field.
- `repeated_key`: two records share a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from touchline.feeds.payloads import Feed
from touchline.operators.joins import split_by_bloom_filter
from touchline.schemas import DECIMAL, to_ddl

VALID_VERDICT = "sound"

# Sort order for record versions; later versions supersede earlier ones.
FETCH_ORDER = ("fetched_at", "response_id")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add each response's `verdict` and its typed `records`, without a shuffle.

    `records` is null if the body lacks the feed's array. Unparseable values become null.
    Each body is parsed in up to three ways, each a fallback for the previous one:

    1. `_direct` parses directly into the field types. This handles nearly all bodies.
    2. `_objects` parses all values as strings, to accept quoted integers and distinguish errors.
    3. Per-item parsing handles arrays that contain non-object items.

    `_texts` holds the result of step 2 or 3. An additional pass over only the string fields
    produces `_checked`.
    """
    target_type = f"array<{_struct_type(feed.fields)}>"
    # Always cast decimals from strings, because the JSON reader would parse "1,5" as 15.
    json_types = {
        name: "string" if dtype == DECIMAL else dtype
        for name, dtype in feed.fields.items()
    }
    string_schema = _struct_type(dict.fromkeys(feed.fields, "string"))
    parsed_items = transform(
        parse_array(feed, "string"),
        lambda item: from_json(item, string_schema, _STRICT_JSON_OPTIONS),
    )
    needs_fallback = col("_direct").isNull()
    parsed = (
        responses.withColumn(
            "_direct", parse_array(feed, _struct_type(json_types)).try_cast(target_type)
        )
        .withColumn(
            "_direct", when(~_has_missing_field("_direct", feed), col("_direct"))
        )
        .withColumn("_objects", when(needs_fallback, parse_array(feed, string_schema)))
        .withColumn("_texts", when(needs_fallback, coalesce("_objects", parsed_items)))
        .withColumn("records", coalesce("_direct", col("_texts").try_cast(target_type)))
        .withColumn(
            "_checked",
            _parse_as_member(
                _body_type(feed, _variant_struct_type(_text_fields(feed)))
            ),
        )
    )
    # Emit the result through a generator to block predicate pushdown. Spark would push a filter
    # on a plain column down to the scan and repeat the whole parse for each reference to it.
    result = struct(_classify_response(feed).alias("verdict"), "records")
    return parsed.select(*responses.columns, inline(array(result)))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses. This shuffles, so select only the required columns first."""
    return responses.dropDuplicates(list(FETCH_ORDER))


def deduplicate_stored_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate stored responses with full bodies, shuffling only the likely duplicates."""
    duplicate_keys = responses.groupBy(*FETCH_ORDER).count().where(col("count") > 1)
    likely_duplicates, unique = split_by_bloom_filter(
        responses, duplicate_keys, "response_id"
    )
    return deduplicate_responses(likely_duplicates).unionByName(unique)


def extract_valid_records(
    responses: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Explode valid, deduplicated responses into one row per record.

    Each row has the selected `fields`, its array `position`, and the response's ids and timestamps.
    """
    selected_fields = arrays_zip(*[col("records")[name].alias(name) for name in fields])
    metadata_cols = ["response_id", "pull_id", "league_id", "fetched_at", "landed_at"]
    projected = parse_responses(responses, feed).select(
        *metadata_cols,
        when(col("verdict") == VALID_VERDICT, selected_fields).alias("records"),
    )
    return (
        deduplicate_responses(projected)
        .select(*metadata_cols, posexplode("records").alias("position", "record"))
        .select(*metadata_cols, "position", "record.*")
    )


def parse_array(feed: Feed, item_type: str) -> Column:
    """Parse the feed's array, returning null unless every item matches `item_type`.

    Assumes that `body` satisfies `is_json`.
    """
    schema = (
        f"values array<{_body_type(feed, item_type)}>, closed boolean, misfit string"
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}

    def is_valid(wrapper: Column) -> Column:
        return (
            wrapper["closed"]
            & wrapper["misfit"].isNull()
            & (size(wrapper["values"]) == 1)
        )

    # Filter a single-element array so the predicate can inspect the wrapper without reparsing it.
    wrapper = get(
        F.filter(array(from_json(_wrap_body(), schema, options)), is_valid), 0
    )
    return wrapper["values"][0] if feed.top_level else wrapper["values"][0][feed.name]


def is_json() -> Column:
    """Check whether `body` is exactly one JSON value.

    It must parse both as an array item and as an object member. Trailing content that escapes
    one wrapper is a syntax error in the other.
    """
    as_item = from_json(_wrap_body(), "closed boolean", _STRICT_JSON_OPTIONS)
    return (as_item["closed"] & _parse_as_member()["closed"]).eqNullSafe(True)


def _parse_as_member(body_type: str | None = None) -> Column:
    """Parse the body as the `value` of a wrapper object; `closed` is true if it parsed fully."""
    document = concat(lit('{"value":'), "body", lit(',"closed":true}'))
    schema = "closed boolean" + (f", value {body_type}" if body_type else "")
    return from_json(document, schema, _STRICT_JSON_OPTIONS)


def _body_type(feed: Feed, item_type: str) -> str:
    array_type = f"array<{item_type}>"
    return array_type if feed.top_level else _struct_type({feed.name: array_type})


def _text_fields(feed: Feed) -> list[str]:
    return [name for name, dtype in feed.fields.items() if dtype == "string"]


def _variant_struct_type(names: Sequence[str]) -> str:
    return _struct_type(dict.fromkeys(names, "variant"))


def _has_nested_text(feed: Feed) -> Column:
    """Check for objects or arrays in string fields, which the other passes coerce to strings."""
    checks = [
        f"schema_of_variant(item.`{name}`) LIKE '%<%'" for name in _text_fields(feed)
    ]
    items = "_checked.value" if feed.top_level else f"_checked.value.`{feed.name}`"
    return (
        expr(f"exists({items}, item -> {' OR '.join(checks)})")
        if checks
        else lit(False)
    )


def _wrap_body() -> Column:
    """Wrap the body in a JSON document that terminates correctly only without trailing content.

    Spark's parser stops after the first value, so it would otherwise ignore trailing content.
    """
    return concat(lit('{"values":['), "body", lit('],"closed":true}'))


def _struct_type(fields: Mapping[str, str]) -> str:
    return f"struct<{to_ddl(fields)}>"


def _has_missing_field(records_col: str, feed: Feed) -> Column:
    is_missing = " OR ".join(f"record.`{name}` IS NULL" for name in feed.required)
    return expr(f"exists({records_col}, record -> {is_missing})")


def _has_invalid_value(feed: Feed) -> Column:
    is_invalid = " OR ".join(
        (
            f"text.`{name}` NOT IN ('true', 'false')"
            if dtype == "boolean"
            else f"(text.`{name}` IS NOT NULL AND typed.`{name}` IS NULL)"
        )
        for name, dtype in feed.fields.items()
    )
    return expr(
        f"array_contains(zip_with(_texts, records, (text, typed) -> {is_invalid}), true)"
    )


def _has_duplicate_key(feed: Feed) -> Column:
    # Compare keys as strings, since `array_distinct` takes quadratic time on structs.
    keys = transform(
        "records", lambda record: concat_ws(":", *[record[k] for k in feed.key])
    )
    return size(array_distinct(keys)) < size("records")


def _classify_response(feed: Feed) -> Column:
    no_array_verdict = (
        when(~coalesce("body", lit("")).rlike(r"(?U)\S"), "empty_body")
        .when(is_json(), "missing_array")
        .otherwise("malformed_json")
    )
    has_non_object = col("_direct").isNull() & col("_objects").isNull()
    return (
        when(col("records").isNull(), no_array_verdict)
        .when(col("_checked.closed").isNull() & ~is_json(), "malformed_json")
        .when(has_non_object | _has_missing_field("_texts", feed), "missing_field")
        .when(_has_invalid_value(feed) | _has_nested_text(feed), "bad_value")
        .when(_has_duplicate_key(feed), "repeated_key")
        .otherwise(VALID_VERDICT)
    )
