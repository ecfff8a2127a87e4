"""Derived WARC records: link metadata and plain text for every archived response."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_HIDDEN = re.compile(r"<(?:(!--)|(script|style|template|noscript)\b)", re.I)
_BREAK = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|article|section|header|footer|nav|main|aside|title|blockquote|pre|form|figure)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_ANCHOR = re.compile(r"<a\s([^>]*)>", re.I)
_HREF = re.compile(r"""(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def shown(page: str) -> str:
    """The page without comments, scripts, styles and templates; one that never ends is left as it is."""
    parts, start, at, endless = [], 0, 0, set()
    while opened := _HIDDEN.search(page, at):
        name, at = (opened[1] or opened[2]).lower(), opened.end()
        if name in endless:
            continue
        closed = re.compile("-->" if name == "!--" else rf"</{name}\s*>", re.I).search(page, at)
        if closed:
            parts += [page[start : opened.start()], " "]
            start = at = closed.end()
        else:  # looked for once, or a page of open tags would be read once for each
            endless.add(name)
    return "".join([*parts, page[start:]])


def read_page(page: str | None) -> tuple[str, list[str]]:
    """The readable text of an HTML page, one block element per line, and the targets of its links."""
    page = shown(page or "")
    # Beyond the last ">" no tag ends, and looking for its end from every "<" would take long.
    last = page.rfind(">") + 1
    tags, rest = page[:last], page[last:]
    found = (_HREF.search(anchor[1]) for anchor in _ANCHOR.finditer(tags))
    links = [html.unescape(next(filter(None, link.groups()), "")).strip() for link in found if link]
    text = _TAG.sub("", _BREAK.sub("\n", tags)) + rest
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line), list(dict.fromkeys(filter(None, links)))


@F.pandas_udf(StructType().add("text", StringType()).add("links", ArrayType(StringType())))
def _read_page(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_page(page) for page in pages], columns=["text", "links"])


def record_id(*parts: Column | str) -> Column:
    """A ``urn:uuid`` that follows from ``parts``, so a repeated run names its records alike."""
    name = F.sha1(F.concat_ws("\n", *parts))
    pick = lambda start, length: F.substring(name, start, length)
    return F.concat(
        F.lit("<urn:uuid:"), pick(1, 8), F.lit("-"), pick(9, 4), F.lit("-5"), pick(14, 3), F.lit("-8"), pick(18, 3), F.lit("-"), pick(21, 12), F.lit(">")
    )


def sha256_digest(text: Column | str) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(text, 256))


def _fields(**values: Column | str) -> Column:
    """Lines ``name: value``; fields that are null are left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in values.items()))


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response: ``metadata`` about it, and its text as ``conversion``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_headers`` (status line and
    fields), ``payload`` (HTML) and ``payload_digest``; other columns are ignored.  Both records
    carry the response's id as ``refers_to``, its URI and its date.  The metadata block holds the
    source's HTTP headers and payload digest, the id and digest of the conversion record, and the
    page's links.  Columns: ``record_id``, ``warc_type``, ``refers_to``, ``target_uri``, ``date``,
    ``content_type``, ``block``, ``content_length`` (bytes) and ``block_digest``.

    A null or empty payload gives an empty text.  Fields whose source is null are left out.
    Repeated responses give repeated records with the same ids.
    """
    read = responses.select(
        "record_id", "target_uri", "date", "http_headers", "payload_digest", _read_page("payload").alias("page")
    ).select("*", "page.text", "page.links").drop("page").withColumns({"text_id": record_id("record_id", F.lit("conversion")), "text_digest": sha256_digest("text")})
    about = F.concat_ws(
        "\r\n",
        _fields(source_payload_digest="payload_digest", conversion_record="text_id", conversion_digest="text_digest"),
        F.transform(F.split("http_headers", "\r?\n"), lambda x: F.concat(F.lit("source-header: "), x)),
        F.transform("links", lambda x: F.concat(F.lit("outlink: "), x)),
        F.lit(""),
    )
    records = F.array(
        F.struct(
            record_id("record_id", F.lit("metadata")).alias("record_id"), F.lit("metadata").alias("warc_type"),
            F.lit("application/warc-fields").alias("content_type"), about.alias("block"), sha256_digest(about).alias("block_digest"),
        ),
        F.struct(
            F.col("text_id").alias("record_id"), F.lit("conversion").alias("warc_type"),
            F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("text").alias("block"), F.col("text_digest").alias("block_digest"),
        ),
    )
    each = read.select(F.col("record_id").alias("refers_to"), "target_uri", "date", F.explode(records).alias("made"))
    return each.select(
        "made.record_id", "made.warc_type", "refers_to", "target_uri", "date", "made.content_type", "made.block",
        F.octet_length("made.block").cast("long").alias("content_length"), "made.block_digest",
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC 1.1 files, one per partition, to a new folder."""
    head = _fields(
        WARC_Type="warc_type", WARC_Record_ID="record_id", WARC_Refers_To="refers_to", WARC_Target_URI="target_uri",
        WARC_Date="date", WARC_Block_Digest="block_digest", Content_Type="content_type", Content_Length=F.col("content_length").cast("string"),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n\r\n"), "block")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
