"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.llm.texts import SLICE_BYTES, iter_slices
from touchline.operators.joins import attach, broadcast_if_small
from touchline.session import staged

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchFunction = Callable[[pa.Array], Sequence[Iterable]]


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_key(column: str = "text") -> Column:
    """Return a 64-bit hash of the text, used to distinguish rows that share a `doc_id`."""
    return xxhash64(sanitize_text(column))


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes for the whole session. Does not affect results."""
    df.sparkSession.conf.set(_BATCH_BYTES_CONF, str(2 * SLICE_BYTES))
    return df


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns declared in `schema_ddl`, computed from `input_col` by an Arrow UDF.

    `make_batch_fn` is called once per task. It returns a function that maps each Arrow slice to one
    sequence per field. Only `input_col` is sent to Python, and a new column replaces an existing
    one of the same name.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            slice_results = [
                [
                    pa.array(values, field.type)
                    for values, field in zip(batch_fn(batch[batch_slice]), arrow_fields)
                ]
                for batch_slice in iter_slices(batch)
            ]
            columns = [pa.concat_arrays(chunks) for chunks in zip(*slice_results)]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    passthrough_cols = [
        _quoted_col(name) for name in df.columns if name.lower() not in schema.names
    ]
    # Wrapping the UDF in a generator stops Spark from duplicating it into each downstream filter
    # on its fields.
    return limit_arrow_batch_size(df).select(
        *passthrough_cols, inline(array(compute_columns(input_col)))
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Stage `df` in the shared directory and immediately clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a narrow, materialized lookup table using null-safe key equality.

    The lookup table is broadcast if its row count allows. Otherwise both sides are shuffled in a
    way that lets adaptive query execution split skewed keys.
    """
    return attach(df, broadcast_if_small(lookup_df, lookup_df.count()), on, how)


def with_document_keys(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text_key`, nesting all input columns in `row` to avoid name collisions."""
    return docs.select("doc_id", text_key().alias("text_key"), struct("*").alias("row"))
