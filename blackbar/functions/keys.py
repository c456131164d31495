"""Object keys, file names and format signatures as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INBOX_BUCKET = "scan-inbox"
INBOX_PREFIX = "s3://scan-inbox/"

# Leading bytes of each supported format, as hex.
PDF_MAGIC = "255044462D"  # %PDF-
TIFF_LE_MAGIC = "49492A00"  # II*\0
TIFF_BE_MAGIC = "4D4D002A"  # MM\0*
PNG_MAGIC = "89504E470D0A1A0A"  # \x89PNG\r\n\x1a\n


def unquote(key: Column, plus: bool) -> Column:
    """Percent-decode `key` the way Python's `unquote_plus` (plus=True) or `unquote`
    (plus=False) does: valid %XX escapes become bytes, byte runs are read as UTF-8
    with U+FFFD for bad bytes, and a '%' not followed by two hex digits is kept.
    With plus=True a '+' becomes a space.

    Java's URL decoder rejects a stray '%', so those are escaped as %25 first; it
    always turns '+' into a space, so a literal '+' is escaped as %2B when plus=False.
    """
    fixed = F.regexp_replace(key, r"%(?![0-9A-Fa-f]{2})", "%25")
    if not plus:
        fixed = F.replace(fixed, F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(fixed)


def strip_prefix(path: Column, prefix: str = INBOX_PREFIX) -> Column:
    """`path` without a leading `prefix`; unchanged when it does not start with it."""
    return F.when(
        F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)
    ).otherwise(path)


def doc_key_from_path(path: Column, prefix: str = INBOX_PREFIX) -> Column:
    """Document key of a stored file: its path minus the inbox prefix, percent-decoded."""
    return unquote(strip_prefix(path, prefix), plus=False)


def extension(name: Column) -> Column:
    """Text after the last '.' of the last '/'-segment, lower-cased; null if none."""
    last = F.substring_index(name, "/", -1)
    return F.when(F.instr(last, ".") > 0, F.lower(F.substring_index(last, ".", -1)))


def extension_of_key(key: Column) -> Column:
    """Text after the last '.' of the whole key, lower-cased; null if none."""
    return F.when(F.instr(key, ".") > 0, F.lower(F.substring_index(key, ".", -1)))


def basename(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def folder(key: Column) -> Column:
    """Text before the first '/' of the key (the whole key when it has none)."""
    return F.substring_index(key, "/", 1)


def is_pdf_name(key: Column) -> Column:
    return F.lower(key).endswith(".pdf")


def is_image_name(key: Column) -> Column:
    low = F.lower(key)
    return low.endswith(".tif") | low.endswith(".tiff") | low.endswith(".png")


def magic(content: Column) -> Column:
    """Format signature of file bytes: pdf, tiff, png, empty or other."""
    head = F.hex(F.substring(content, 1, 8))
    return (
        F.when(F.length(content) == 0, F.lit("empty"))
        .when(head.startswith(PDF_MAGIC), F.lit("pdf"))
        .when(head.startswith(TIFF_LE_MAGIC) | head.startswith(TIFF_BE_MAGIC), F.lit("tiff"))
        .when(head.startswith(PNG_MAGIC), F.lit("png"))
        .otherwise(F.lit("other"))
    )
