"""Document keys, and helpers for adding result columns without affecting other columns.

* A document is identified by its id and text. Rows that match on both are the same document and
  get the same result. Rows that share only the id are different documents.
* "Earlier" means the smaller id. Null ids sort first, and a hash of the text breaks ties.
* Input columns pass through regardless of their names, but any with the name of a result column
  is overwritten by that result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_col: str, text_col: str) -> Column:
    """Return a non-null key that identifies a document and sorts in corpus order."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would have collisions in a large corpus."""
    return F.unhex(F.md5(text))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    working_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_rows(packed: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Restore the original columns from the ``row`` struct and add the result columns."""
    temp_col = _unique_column_name(packed.schema["row"].dataType.names)
    result_struct = F.struct(*(column.alias(name) for name, column in results.items()))
    return _flatten_struct(
        packed.select("row.*", result_struct.alias(temp_col)), temp_col
    )


def with_struct_fields(df: DataFrame, results: Column) -> DataFrame:
    """Add each field of a struct as a column. The struct is computed once."""
    temp_col = _unique_column_name(df.columns)
    return _flatten_struct(df.withColumn(temp_col, results), temp_col)


def join_findings(
    docs: DataFrame, findings: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Pack the documents and left-join ``findings``, which has one row per join key ``doc``.

    Findings grow with the corpus, so they are never broadcast. If a heavily duplicated document
    skews the join, adaptive query execution splits its partition.
    """
    packed = pack_rows(docs, doc=document_key(id_col, text_col))
    return packed.join(findings.hint("merge"), "doc", "left")


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def _unique_column_name(existing_names: list[str]) -> str:
    return "_" * max(map(len, existing_names)) + "results"
