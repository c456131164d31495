"""Files and images read from a folder give the rows of the tables `doc_files` and `page_rasters`."""

from __future__ import annotations

import json
import os
import struct
import zlib

from blackbar.operators.files import files_with_keys
from blackbar.schemas import DOC_FILES
from blackbar.sources import files as source
from tests.conftest import rows_of

NAMES = ["a.pdf", "two words/b+c%20 #ü.PDF", "deep/er/notes.txt"]


def _write(folder, contents):
    for name, content in contents.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)


def _png(width, height):
    """A grey image of the given size."""

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    pixels = zlib.compress((b"\0" + b"\x80" * width) * height)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">2I5B", width, height, 8, 0, 0, 0, 0)) + chunk(b"IDAT", pixels) + chunk(b"IEND", b"")


def _bmp(width, height):
    body = (b"\x10\x20\x30" * width + b"\0" * (-3 * width % 4)) * height
    return b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54) + struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 0, 0, 0, 0) + body


def _tiff(width, height):
    tags = [(256, width), (257, height), (258, 8), (259, 1), (262, 1), (273, 8), (277, 1), (278, height), (279, width * height)]
    entries = b"".join(struct.pack("<HHII", tag, 4 if tag in (273, 279) else 3, 1, value) for tag, value in tags)
    pixels = b"\x40" * (width * height)
    pixels += b"\0" * (len(pixels) % 2)
    return b"II*\0" + struct.pack("<I", 8 + len(pixels)) + pixels + struct.pack("<H", len(tags)) + entries + struct.pack("<I", 0)


def test_files_in_batch_and_as_a_stream(spark, tmp_path):
    folder, out = str(tmp_path / "in box"), str(tmp_path / "out")
    _write(folder, {n: b"%PDF-" + n.encode() for n in NAMES})
    files = source.stored_files(spark, folder)
    assert files.schema == DOC_FILES
    assert {(r.doc_key, r.magic) for r in files_with_keys(files).collect()} == {(n, "pdf") for n in NAMES}
    assert all(r.path.startswith("s3://scan-inbox/") and " " not in r.path for r in files.collect())
    assert rows_of(source.stored_files(spark, f"file://{folder}/")) == rows_of(files)

    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        stream = source.stored_file_stream(spark, folder, max_files_per_trigger=1).writeStream.format("parquet")
        stream.option("checkpointLocation", out + "-state").trigger(availableNow=True).start(out).awaitTermination()
    assert rows_of(spark.read.parquet(out)) == rows_of(files)
