"""Decoders that parse binary document content into pages.

A decoder maps a binary column to a column of type ``schemas.DOCUMENT_PAGES``, returning null for
unreadable documents.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from io import BytesIO
from itertools import groupby
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.arrays import let

Decoder = Callable[[Column], Column]

# Parse text and tables as VARIANT, because a STRING field would accept any JSON value.
_ENVELOPE_SCHEMA = """
    document STRUCT<pages: ARRAY<STRUCT<text: VARIANT, tables: VARIANT>>>,
    _malformed STRING
"""
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
_TEXT_TYPE_PATTERN = r"\A(VOID|STRING)\z"
_TABLES_TYPE_PATTERN = r"\A((ARRAY<){0,3}VOID|(ARRAY<){3}STRING)>*\z"


def decode_page_dump(content: Column) -> Column:
    """Decode UTF-8 JSON of the form ``{"pages": [{"text": ..., "tables": ...}]}`` in the JVM."""
    text = content.cast("string")

    def has_type(value: Column, pattern: str) -> Column:
        return F.isnull(value) | F.schema_of_variant(value).rlike(pattern)

    def is_valid_page(page: Column) -> Column:
        has_valid_text = has_type(page["text"], _TEXT_TYPE_PATTERN)
        return (
            F.isnotnull(page)
            & has_valid_text
            & has_type(page["tables"], _TABLES_TYPE_PATTERN)
        )

    def extract_pages(parsed: Column) -> Column:
        pages = parsed["document"]["pages"]
        is_valid = F.isnull(parsed["_malformed"]) & F.forall(pages, is_valid_page)
        return F.when(is_valid, pages.cast(schemas.DOCUMENT_PAGES))

    envelope = F.concat(F.lit('{"document":'), text, F.lit("}"))
    parsed = F.from_json(envelope, _ENVELOPE_SCHEMA, _JSON_OPTIONS)
    return F.when(
        F.is_valid_utf8(text) & _is_single_json_value(text), let(parsed, extract_pages)
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that nothing follows the first JSON value, since the parser ignores trailing content.

    The text is wrapped in an array, followed by a sentinel holding its MD5 hash. The text cannot
    feasibly contain its own hash, so the sentinel is the second element only if the text is
    exactly one JSON value.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), digest, F.lit('"}]'))
    items = F.from_json(
        wrapped, "ARRAY<STRUCT<_seal: STRING>>", {"allowSingleQuotes": "false"}
    )
    return F.get(items, 1)["_seal"] == digest


def python_decoder(
    read_pages: Callable[[bytes], Iterable[Mapping[str, Any]]],
) -> Decoder:
    """Create a decoder that calls ``read_pages`` on each document in an Arrow-optimized UDF.

    ``read_pages`` yields ``{"text": ..., "tables": ...}`` per page and raises ``ValueError`` for
    unreadable documents. Any other exception fails the job, so that a broken installation is not
    mistaken for corrupt input files.
    """

    def decode(content: bytes | None) -> list[Mapping[str, Any]] | None:
        try:
            return None if content is None else list(read_pages(bytes(content)))
        except ValueError:
            return None

    return F.udf(decode, schemas.DOCUMENT_PAGES, useArrow=True)


def pdf_decoder(headings: Sequence[str] = ()) -> Decoder:
    """Create a PDF decoder. Requires ``pdfplumber`` and this package on the executors.

    Table detection is by far the most expensive step. If ``headings`` is given, it is skipped on
    pages that match none of them.
    """
    if find_spec("pdfplumber") is None:
        raise TallyhouseError(
            "reading PDF files needs pdfplumber: install tallyhouse[pdf]"
        )
    return python_decoder(partial(read_pdf_pages, headings=tuple(headings)))


def read_pdf_pages(
    content: bytes, headings: Sequence[str] = ()
) -> Iterator[dict[str, Any]]:
    """Yield the text and tables of each page in a PDF file."""
    pdfplumber = import_module("pdfplumber")
    try:
        with pdfplumber.open(BytesIO(content)) as document:
            for page in document.pages:
                text = page.extract_text() or ""
                normalized = _normalize_for_matching(text)
                is_candidate = not headings or any(
                    _normalize_for_matching(h) in normalized for h in headings
                )
                yield {
                    "text": text,
                    "tables": page.extract_tables() if is_candidate else [],
                }
    except MemoryError:
        raise
    except Exception as error:
        raise ValueError("not a readable PDF file") from error


def _normalize_for_matching(text: str) -> str:
    """Case-fold and collapse repeated characters, so matching ignores case and duplicate glyphs."""
    return "".join(char for char, _ in groupby(text.casefold()))
