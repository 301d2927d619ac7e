"""PNG decoding: colour types, depths, filters, interlacing, transparency and bad files."""

import struct
import zlib

import numpy as np
import pytest

from glyphmill.functions import png
from pngmaker import make_png

RNG = np.random.default_rng(5)


def rgba(data):
    w, h, buf = png.decode(data)
    return np.frombuffer(buf, dtype=np.uint8).reshape(h, w, 4)


@pytest.mark.parametrize("interlace", [False, True])
@pytest.mark.parametrize("depth", [8, 16])
def test_rgba_and_grey_alpha(depth, interlace):
    top = (1 << depth) - 1
    s = RNG.integers(0, top + 1, size=(13, 11, 4))
    out = rgba(make_png(s, 6, depth, interlace))
    assert np.array_equal(out, (s >> (depth - 8)).astype(np.uint8))
    ga = RNG.integers(0, top + 1, size=(9, 17, 2))
    out = rgba(make_png(ga, 4, depth, interlace))
    assert np.array_equal(out[:, :, 3], (ga[:, :, 1] >> (depth - 8)).astype(np.uint8))
    assert np.array_equal(out[:, :, 0], out[:, :, 2])


@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_palette_with_trns(depth):
    entries = 1 << depth
    palette = RNG.integers(0, 256, size=(entries, 3))
    idx = RNG.integers(0, entries, size=(7, 10, 1))
    trns = bytes([0, 128])
    out = rgba(make_png(idx, 3, depth, palette=palette, trns=trns))
    alpha = np.full(entries, 255)
    alpha[: len(trns)] = list(trns)
    assert np.array_equal(out[:, :, 3], alpha[idx[:, :, 0]])
    assert np.array_equal(out[:, :, :3], palette[idx[:, :, 0]])


@pytest.mark.parametrize("depth", [1, 2, 4, 8, 16])
def test_grey_colour_key(depth):
    top = (1 << depth) - 1
    s = RNG.integers(0, top + 1, size=(6, 9, 1))
    key = int(s[0, 0, 0])
    out = rgba(make_png(s, 0, depth, trns=struct.pack(">H", key), interlace=depth == 4))
    assert np.array_equal(out[:, :, 3], np.where(s[:, :, 0] == key, 0, 255))


def test_rgb_colour_key_and_no_trns():
    s = RNG.integers(0, 4, size=(5, 8, 3))
    key = s[1, 1]
    out = rgba(make_png(s, 2, 8, trns=struct.pack(">3H", *key)))
    assert np.array_equal(out[:, :, 3], np.where(np.all(s == key, axis=2), 0, 255))
    assert np.all(rgba(make_png(s, 2, 8))[:, :, 3] == 255)


def test_reasons():
    good = make_png(RNG.integers(0, 256, size=(4, 4, 4)), 6, 8)
    assert png.failure_reason(good) is None
    assert png.failure_reason(b"") == "empty"
    # Made-up bytes for the test: a JPEG header followed by noise.
    assert png.failure_reason(b"\xff\xd8\xff\xe0" + bytes(40)) == "not_png"
    assert png.failure_reason(good[: len(good) - 20]) == "truncated"
    broken = bytearray(good)
    broken[29] ^= 0xFF
    assert png.failure_reason(bytes(broken)) == "bad_crc"
    header = struct.pack(">IIBBBBB", 4, 4, 8, 6, 0, 0, 0)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    short = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"\x00" * 5)) + chunk(b"IEND", b"")
    assert png.failure_reason(short) == "bad_data"


def test_files_decoded_together_come_out_as_alone():
    # Made-up files for the test: several sizes, colour types and row filters, with broken ones in between.
    files = []
    for k in range(60):
        size, (ctype, channels) = ((9, 7), (16, 16), (5, 1), (1, 6))[k % 4], ((6, 4), (2, 3), (0, 1))[k % 3]
        filters = ((0,), (1, 2), (3,), (4,), (0, 1, 2, 3, 4))[k % 5]
        samples = RNG.integers(0, 256, size=(*size, channels))
        files.append((make_png(samples, ctype, 8, interlace=k % 7 == 0, filters=filters), samples))
    broken = [b"", files[0][0][:-20]]
    together = list(png.decoded([*(data for data, _ in files[:30]), *broken, *(data for data, _ in files[30:])]))
    assert [found.reason for found in together[30:32]] == ["empty", "truncated"]
    for found, (_, samples) in zip(together[:30] + together[32:], files):
        pixels = np.frombuffer(found[2], np.uint8).reshape(*samples.shape[:2], 4)
        assert np.array_equal(pixels[:, :, : samples.shape[2]] if samples.shape[2] > 1 else pixels[:, :, :1], samples)


def test_encoder_round_trip():
    buf = RNG.integers(0, 256, size=(32 * 20 * 4,), dtype=np.uint8).tobytes()
    assert png.decode(png.encode_rgba(32, 20, buf)) == (32, 20, buf)


def test_spark_image_source_agrees(spark, scratch):
    # Spark's own reader returns B G R A for 8-bit RGBA files; use it as an independent check.
    s = RNG.integers(0, 256, size=(12, 10, 4))
    path = f"{scratch}/check.png"
    with open(path, "wb") as fh:
        fh.write(make_png(s, 6, 8))
    row = spark.read.format("image").load(path).collect()[0]["image"]
    bgra = np.frombuffer(bytes(row["data"]), dtype=np.uint8).reshape(row["height"], row["width"], 4)
    assert np.array_equal(bgra[:, :, [2, 1, 0, 3]], rgba(open(path, "rb").read()))
