"""A second, tolerant reading of records that the admission rule rejected.

Some senders write field names in the wrong case, or numbers as text. Both can be
read without guessing; all other faults stay rejected.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from freightlake.functions import columns as C
from freightlake.operators.clean import distinct_records
from freightlake.operators.messages import payload_texts
from freightlake.schema import PAYLOAD_SCHEMA


def _other_spelling(name: str) -> Column:
    """The entry (key, value) of the first name, in code point order, that differs in ASCII case only and isn't null."""
    folded = lambda key: F.translate(key, ascii_uppercase, ascii_lowercase)
    entries = F.filter(F.map_entries("texts"), lambda e: (folded(e["key"]) == name) & (e["key"] != name) & e["value"].isNotNull())
    return F.get(F.array_sort(entries), 0)


def _tolerant(name: str, type) -> Column:
    other = _other_spelling(name)
    exact = F.col("texts")[name]
    if isinstance(type, StringType):
        return F.coalesce(exact, other["value"])
    if isinstance(type, IntegerType):
        text = F.coalesce(exact, other["value"])
        return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(type))
    quoted = F.regexp_like("raw_json", F.concat(F.lit('"'), other["key"], F.lit(r'"\s*:\s*"')))
    return F.when(exact.isNotNull(), F.col(name)).otherwise(F.when(~quoted, F.btrim(other["value"], F.lit('"')).try_cast(type)))


def read_tolerantly(records: DataFrame) -> DataFrame:
    """Raw rows whose payload is a JSON object, with their fields read again.

    A field that is missing or null takes the value of a name that differs only
    in case, and whole numbers may be written as text.
    """
    texts = records.withColumn("texts", payload_texts("raw_json")).where(F.col("texts").isNotNull())
    return texts.select(*[_tolerant(c, PAYLOAD_SCHEMA[c].dataType).alias(c) if c in PAYLOAD_SCHEMA.names else F.col(c) for c in records.columns])


def repaired_events(bronze: DataFrame) -> DataFrame:
    """Rejected records that pass the admission rule once they are read tolerantly, with the ``reason`` of their rejection.

    A record that was landed twice counts once, by its first landing.
    """
    rejected = distinct_records(bronze).withColumn("reason", C.rejection_reason()).where(F.col("reason").isNotNull())
    return read_tolerantly(rejected).where(C.is_valid_event())
