"""Artwork file sources: listing, header profile, copies and decoding.

A listing has the columns of Spark's ``binaryFile`` source: ``path``,
``modified_at``, ``length`` and ``content``. :func:`folder_images` reads a folder of files instead.

Header profiling and copy detection are plain SQL over the bytes. Only decoding
runs Python (an Arrow batch UDF per file), and it runs after the file filter, so
pushdown and pruning still reach the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphmill.functions import png
from glyphmill.operators import resize
from glyphmill.sources.folders import folder_files

PNG_SIGNATURE_HEX = "89504E470D0A1A0A"
IHDR_PREFIX_HEX = "0000000D49484452"


def glob_regex(pattern: str) -> str:
    """A Java regular expression matching a whole base name against a glob."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            close = pattern.find("]", i + 1)
            if close < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : close]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = close
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "\\z"


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def relative_id(path: Column, root: str) -> Column:
    """The path below ``root``; folders stay in it, so equal base names stay distinct."""
    root = root if root.endswith("/") else root + "/"
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def folder_images(spark: SparkSession, root: str, suffix: str = ".png") -> DataFrame:
    """``image_id, content`` of every file below ``root`` whose name ends in ``suffix``, at any depth.

    ``image_id`` is the path below ``root``. Spark's own file source skips names that start with
    ``.`` or ``_``; here they count like others. The folders of each depth are listed by the
    tasks of one job, so a large tree is not listed on the driver. Links to folders are not followed.
    """
    def wanted(name: bytes, is_folder: bool) -> bool:
        return is_folder or name.endswith(suffix.encode())

    return folder_files(spark, root, wanted).select(F.col("name").alias("image_id"), "content")


def select_images(listing: DataFrame, glob: str = "*.png", root: str = "/landing/artwork/") -> DataFrame:
    """``image_id, content`` for the listed files whose base name matches ``glob``."""
    matched = listing.filter(base_name(F.col("path")).rlike(glob_regex(glob)))
    return matched.select(relative_id(F.col("path"), root).alias("image_id"), "content")


def png_headers(listing: DataFrame) -> DataFrame:
    """IHDR fields of every file that starts with a PNG signature and a whole IHDR chunk."""
    content = F.col("content")

    def number(offset: int, size: int) -> Column:
        return F.conv(F.hex(F.substring(content, offset, size)), 16, 10).cast("long")

    is_png = (
        (F.octet_length(content) >= 33)
        & (F.hex(F.substring(content, 1, 8)) == PNG_SIGNATURE_HEX)
        & (F.hex(F.substring(content, 9, 8)) == IHDR_PREFIX_HEX)
    )
    return listing.filter(is_png).select(
        "path",
        number(17, 4).alias("width"),
        number(21, 4).alias("height"),
        number(25, 1).cast("int").alias("bit_depth"),
        number(26, 1).cast("int").alias("colour_type"),
        number(29, 1).cast("int").alias("interlace"),
    )


def duplicate_source_files(listing: DataFrame) -> DataFrame:
    """Files whose bytes occur more than once, with the group's smallest path and size.

    Only a 256-bit digest and the length travel through the shuffle, never the
    bytes; a group is keyed by both. The per-group aggregate is partial, so a group
    holding a large share of all files is combined map-side, and the join back is
    left to adaptive execution, which splits a skewed key.
    """
    keyed = listing.filter(F.col("length") > 0).select(
        "path", "length", F.sha2(F.col("content"), 256).alias("digest")
    )
    groups = (
        keyed.groupBy("length", "digest")
        .agg(F.min("path").alias("group_path"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return keyed.join(groups, ["length", "digest"]).select("path", "group_path", F.col("copies").cast("long"))


@F.pandas_udf(T.StringType())
def png_failure_reason(content: pd.Series) -> pd.Series:
    return pd.Series([getattr(found, "reason", None) for found in png.decoded(content)], dtype="object")


def cursor_files(images: DataFrame) -> DataFrame:
    """Every selected file decoded and at the cursor size: the columns of :func:`resize.cursor_images`, and ``reason``.

    Undecodable files get a ``reason`` and nothing else. Pixels take far more room than files, so each
    image is brought to the cursor size as soon as it is decoded, and its pixels never leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            alpha, reasons = [], []
            for found in png.decoded(content.as_py() for content in rows.column("content")):
                failed = isinstance(found, png.PngError)
                reasons.append(found.reason if failed else None)
                alpha.append(None if failed else resize.resized(resize.alpha_of(*found)))
            columns = [rows.column("image_id"), pa.array(reasons, pa.string()), *resize.cursor_columns(alpha)]
            yield pa.RecordBatch.from_arrays(columns, ["image_id", "reason", "alpha", "free", "strong"])

    schema = "image_id string, reason string, alpha binary, free array<bigint>, strong array<bigint>"
    size = F.lit(resize.SIZE)
    found = images.select("image_id", "content").mapInArrow(run, schema)
    return found.select("image_id", size.alias("width"), size.alias("height"), "alpha", "free", "strong", "reason")


def decode_images(images: DataFrame) -> DataFrame:
    """Decode every selected file to RGBA; the job fails on the first undecodable file, naming it.

    The rows come out of the decoding step itself, so that no column choice skips it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for image_id, found in zip(batch["image_id"], png.decoded(batch["content"])):
                if isinstance(found, png.PngError):
                    raise png.PngError(found.reason, f"cannot decode {image_id}")
                yield pd.DataFrame([(image_id, *found)], columns=["image_id", "width", "height", "rgba"])

    return images.select("image_id", "content").mapInPandas(run, "image_id string, width int, height int, rgba binary")


def undecodable_files(images: DataFrame) -> DataFrame:
    """Selected files that cannot be decoded, with the first reason that applies."""
    reasons = images.select("image_id", png_failure_reason("content").alias("reason"))
    return reasons.filter(F.col("reason").isNotNull())
