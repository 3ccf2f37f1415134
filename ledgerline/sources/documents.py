"""Reading the document stores: the search index and the document collection.

Both hold one JSON document per row. Every document is read (no first page),
parsed once with ``try_parse_json`` and typed with ``variant_get``; text stays
exactly as stored and a missing or null field is null. Documents that do not
parse as a JSON object are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA


# The rows of a document store: the document's id and its twelve typed fields.
STORE_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), *DOCUMENT_SCHEMA.fields])


class ConnectorStore:
    """A document collection or search index that a Spark connector reaches.

    ``connector`` is the name of an installed Spark data source and ``address`` its
    options: server, database, collection or index, and the options that make ``_id``
    the document's key where writes should replace documents. Rows have an ``_id`` and
    typed fields.
    """

    def __init__(self, spark: SparkSession, connector: str, address: dict[str, str], schema: T.StructType = STORE_SCHEMA):
        self.spark = spark
        self.connector = connector
        self.address = address
        self.schema = schema

    def read(self) -> DataFrame:
        return self.spark.read.format(self.connector).schema(self.schema).options(**self.address).load()

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Send ``rows``; documents that they don't replace stay."""
        rows.write.format(self.connector).options(**self.address).mode("append").save()


def json_fields(json_col: str) -> Column:
    """The fields of a JSON object by name; null if the text is not one whole object.

    The text is parsed in an array before a hash of itself, so text after the object shows.
    """
    parsed = f"try_parse_json(concat('[', `{json_col}`, ',', xxhash64(`{json_col}`), ']'))"
    whole = F.expr(f"try_variant_get({parsed}, '$[1]', 'long') <=> xxhash64(`{json_col}`)")
    return F.when(whole, F.expr(f"try_variant_get({parsed}, '$[0]', 'map<string,variant>')"))


def parse_documents(rows: DataFrame, json_col: str, keep: list[str]) -> DataFrame:
    """Typed document fields of ``json_col`` plus the ``keep`` columns.

    Each text is parsed in an array before a hash of itself, so text after the
    document shows. The typed row leaves through a generator, which keeps filters
    on it from repeating the parse.
    """
    parsed = rows.select(
        *keep,
        F.xxhash64(json_col).alias("_hash"),
        F.expr(f"try_parse_json(concat('[', `{json_col}`, ',', xxhash64(`{json_col}`), ']'))").alias("_v"),
    )
    typed = []
    for field in DOCUMENT_SCHEMA.fields:
        sql_type = field.dataType.simpleString()
        get = "variant_get" if sql_type == "string" else "try_variant_get"
        typed.append(F.expr(f"{get}(_v, '$[0].{field.name}', '{sql_type}')").alias(field.name))
    whole = F.expr("try_variant_get(_v, '$[1]', 'long') <=> _hash")
    is_object = F.expr("try_variant_get(_v, '$[0]', 'map<string,variant>') is not null")
    row = F.struct(*keep, *typed, (whole & is_object).alias("_whole"))
    return parsed.select(F.inline(F.array(row))).where("_whole").drop("_whole")


def read_index_documents(index_rows: DataFrame) -> DataFrame:
    """``_id`` and the twelve typed fields of each search-index document."""
    return parse_documents(index_rows, "_source", ["_id"])


def read_collection_documents(collection_rows: DataFrame) -> DataFrame:
    """``_id`` and the twelve typed fields of each collection document,
    repeated documents included."""
    return parse_documents(collection_rows, "document", ["_id"])


def find_documents(docs: DataFrame, **equals) -> DataFrame:
    """Documents whose fields equal all given values exactly (a null field
    never equals a value), as a collection ``find`` does."""
    cond = F.lit(True)
    for field, value in equals.items():
        cond = cond & (F.col(field) == F.lit(value))
    return docs.where(cond)


DOCUMENT_OUTPUT = ["_id", *DOCUMENT_COLUMNS]
