"""Fields of XML review logs, read with first-match semantics.

A log is ``<ROOT><log>...</log></ROOT>`` with any root name.  Each field is the
text that the first ``ROOT/log/NAME`` element holds before any child element,
entities decoded and CDATA included, white space and case kept; NULL when the
element is missing or empty.  A document that is not well-formed is reported
as ``malformed`` instead of failing the job, and a NULL payload as
``null_payload``.

Almost every log is a plain document: one root without attributes, one ``log``
element, and flat text elements without entities, CDATA or carriage returns.
Those are recognised and read by JVM regular expressions inside whole-stage
code generation.  Only the irregular remainder (namespaces, entities, CDATA,
nested or repeated ``log`` elements, truncated or otherwise broken text) is
handed, in Arrow batches, to the standard-library XML parser; plain rows reach
that Python step as NULL, so they cost nothing there.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Element names under <log> and the column each one becomes.
LOG_FIELDS = [
    ("logDate", "log_date_text"),
    ("device", "device"),
    ("os", "os"),
    ("location", "location"),
    ("ipAddress", "ip"),
    ("phoneNumber", "phone_number"),
]

OK, NULL_PAYLOAD, MALFORMED = "ok", "null_payload", "malformed"

_NAME = "[A-Za-z_][A-Za-z0-9_.-]*"
# Character data that needs no decoding or normalisation and is legal XML: no < & ] and no control characters but
# tab and line feed.  A few ranges of what is allowed, letters first, match several times faster than what is not.
_PLAIN_TEXT = "[\\x5E-\\uFFFD\\x3D-\\x5C\\x27-\\x3B\\x20-\\x25\\t\\n\\x{10000}-\\x{10FFFF}]*"
_WS = "[ \\t\\n]*"
# The repeated group is possessive: it never backs up, so a document of any length needs no stack.
PLAIN_DOCUMENT = (
    "^<(" + _NAME + ")>" + _WS + "<log>"
    "(?:" + _WS + "<(" + _NAME + ")(?:/>|>" + _PLAIN_TEXT + "</\\2>))*+"
    + _WS + "</log>" + _WS + "</\\1>\\z"
)

PARSED_SCHEMA = StructType(
    [StructField("status", StringType())]
    + [StructField(column, StringType()) for _, column in LOG_FIELDS]
)


def _document_reader():
    # Built as a closure so it is serialised by value: executors need only the
    # standard library, not this package, to run it.
    element_names = [element_name for element_name, _ in LOG_FIELDS]
    empty = (None,) * len(element_names)

    def read_log_document(payload):
        """Status and field texts of one XML payload, using the standard-library parser."""
        if payload is None:
            return (NULL_PAYLOAD,) + empty
        try:
            root = ET.fromstring(payload)
        except Exception:
            return (MALFORMED,) + empty
        values = []
        for element_name in element_names:
            element = root.find("log/" + element_name)
            text = element.text if element is not None else None
            values.append(text if text else None)
        return (OK,) + tuple(values)

    return read_log_document


read_log_document = _document_reader()


def _irregular_documents_udf():
    reader = _document_reader()
    columns = PARSED_SCHEMA.fieldNames()

    def read_batch(payloads: pd.Series) -> pd.DataFrame:
        # Nearly all rows are NULL, so only the others are touched one by one.
        texts = {column: [None] * len(payloads) for column in columns}
        for i in payloads.notna().to_numpy().nonzero()[0]:
            for column, text in zip(columns, reader(payloads.iloc[i]), strict=True):
                texts[column][i] = text
        return pd.DataFrame(texts, columns=columns, dtype=object)

    # Marked nondeterministic only so Catalyst never copies the call into a
    # pushed-down filter, which would run the Python step twice per row.
    return F.pandas_udf(read_batch, PARSED_SCHEMA).asNondeterministic()


_read_irregular_documents = _irregular_documents_udf()


def _plain_field(log: Column, element_name: str) -> Column:
    pattern = "<" + element_name + "(?:/>|>([^<]*)</" + element_name + ">)"
    return F.nullif(F.regexp_extract(log, pattern, 1), F.lit(""))


def with_log_fields(df: DataFrame, log: str = "log", into: str = "parsed") -> DataFrame:
    """``df`` plus a struct column ``into``: ``status`` and the six field texts of ``log``.

    Each row is matched against the plain form once, and handed to the Python
    step once, in projections of their own; the fields are then taken from its
    result or from the JVM fast path.
    """
    payload = F.col(log)
    plain_column, irregular_column = f"_{into}_plain", f"_{into}_irregular"
    plain = F.col(plain_column)
    matched = df.withColumn(plain_column, payload.rlike(PLAIN_DOCUMENT))
    staged = matched.withColumn(irregular_column, _read_irregular_documents(F.when(~plain, payload)))
    irregular = F.col(irregular_column)
    status = (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(plain, F.lit(OK))
        .otherwise(irregular["status"])
    )
    fields = [
        F.when(plain, _plain_field(payload, element_name)).otherwise(irregular[column]).alias(column)
        for element_name, column in LOG_FIELDS
    ]
    return staged.withColumn(into, F.struct(status.alias("status"), *fields)).drop(plain_column, irregular_column)
