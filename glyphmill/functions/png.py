"""PNG decoding to 8-bit RGBA and encoding of RGBA scanlines, per file.

These are per-file helpers called inside Arrow batch UDFs; Spark distributes the
files. Decoding follows the PNG specification (ISO/IEC 15948): chunk walk with
CRC checks, zlib inflate, the five row filters, Adam7 interlacing, bit depths
1 to 16, colour types 0, 2, 3, 4 and 6, and ``tRNS`` transparency. 16-bit
samples keep their high byte; grey at low depths is scaled to 0..255.

Undecodable files raise :class:`PngError` whose ``reason`` is the first that
applies of ``empty``, ``not_png``, ``bad_crc``, ``truncated`` and ``bad_data``.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

REASONS = ("empty", "not_png", "bad_crc", "truncated", "bad_data")

# Allowed bit depths per colour type, and the channels each colour type carries.
BIT_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))

#: Pixels that are decoded at a time, as RGBA.
GROUP_BYTES = 1 << 24


class PngError(ValueError):
    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def chunks(data: bytes) -> list[tuple[bytes, bytes]]:
    """The complete chunks up to IEND, after the signature and CRC checks."""
    if not data:
        raise PngError("empty")
    if data[:8] != SIGNATURE:
        raise PngError("not_png")
    out = []
    pos = 8
    bad_crc = None
    ended = False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        end = pos + 12 + length
        if end > len(data):
            break
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : end])
        if zlib.crc32(kind + body) != crc and bad_crc is None:
            bad_crc = kind.decode("latin-1")
        out.append((kind, body))
        pos = end
        if kind == b"IEND":
            ended = True
            break
    if bad_crc is not None:
        raise PngError("bad_crc", bad_crc)
    if not ended:
        raise PngError("truncated")
    return out


def unfiltered(lines: list[np.ndarray], bpp: int) -> np.ndarray:
    """The rows of images of one size without their filters; each image is height x (filter byte and row bytes).

    A pixel depends on those to the left, above and above left. So the pixels of a diagonal are done
    at once, for all images.
    """
    stack = np.stack(lines)
    kinds, data = stack[:, :, 0], stack[:, :, 1:]
    count, height, row_bytes = data.shape
    if not kinds.any():
        return data
    width = max(2, -(-row_bytes // bpp))
    padded = np.zeros((count, height, width * bpp), np.uint8)
    padded[:, :, :row_bytes] = data
    cells = padded.reshape(count, height, width, bpp).transpose(1, 2, 0, 3).reshape(height * width, count * bpp)
    kind = np.repeat(kinds.T, bpp, axis=1)
    # With the neighbours that a filter ignores set to 0, the Paeth rule gives the others' guesses too.
    left, up, corner = (-np.isin(kind, used).astype(np.int16) for used in ((1, 4), (2, 4), (4,)))
    average, averaged = kind == 3, (kinds == 3).any()
    now, last, before = np.zeros((3, height + 1, count * bpp), np.int16)
    for step in range(width + height - 1):
        low, high = max(0, step - width + 1), min(height, step + 1)
        a, b = last[low + 1 : high + 1], last[low:high]
        guess = _paeth(a & left[low:high], b & up[low:high], before[low:high] & corner[low:high])
        if averaged:
            guess = np.where(average[low:high], (a + b) >> 1, guess)
        diagonal = slice(low * (width - 1) + step, (high - 1) * (width - 1) + step + 1, width - 1)
        cells[diagonal] = now[low + 1 : high + 1] = (cells[diagonal] + guess) & 255
        now, last, before = before, now, last
    return cells.reshape(height, width, count, bpp).transpose(2, 0, 1, 3).reshape(count, height, -1)[:, :, :row_bytes]


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    pa, pb, pc = abs(b - c), abs(a - c), abs(a + b - 2 * c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _samples(rows: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """Rows of unfiltered bytes to an array (height, width, channels) of full-depth samples."""
    height = rows.shape[0]
    if depth == 8:
        flat = rows[:, : width * channels].astype(np.uint16)
    elif depth == 16:
        pairs = rows[:, : width * channels * 2].reshape(height, -1, 2).astype(np.uint16)
        flat = (pairs[:, :, 0] << 8) | pairs[:, :, 1]
    else:
        per_byte = 8 // depth
        shifts = np.arange(8 - depth, -1, -depth, dtype=np.uint8)
        unpacked = (rows[:, :, None] >> shifts) & ((1 << depth) - 1)
        flat = unpacked.reshape(height, rows.shape[1] * per_byte)[:, : width * channels].astype(np.uint16)
    return flat.reshape(height, width, channels)


def _to8(samples: np.ndarray, depth: int) -> np.ndarray:
    if depth == 16:
        return (samples >> 8).astype(np.uint8)
    if depth < 8:
        return (samples * (255 // ((1 << depth) - 1))).astype(np.uint8)
    return samples.astype(np.uint8)


def _rgba(samples: np.ndarray, ctype: int, depth: int, palette, trns) -> np.ndarray:
    h, w, _ = samples.shape
    out = np.empty((h, w, 4), dtype=np.uint8)
    if ctype == 3:
        if palette is None:
            raise PngError("bad_data", "palette missing")
        idx = samples[:, :, 0].astype(np.int64)
        if idx.size and int(idx.max()) >= len(palette):
            raise PngError("bad_data", "palette index out of range")
        alpha_table = np.full(len(palette), 255, dtype=np.uint8)
        if trns:
            n = min(len(trns), len(palette))
            alpha_table[:n] = np.frombuffer(trns[:n], dtype=np.uint8)
        out[:, :, :3] = palette[idx]
        out[:, :, 3] = alpha_table[idx]
        return out
    if ctype in (0, 4):
        grey = _to8(samples[:, :, 0], depth)
        out[:, :, 0] = out[:, :, 1] = out[:, :, 2] = grey
        if ctype == 4:
            out[:, :, 3] = _to8(samples[:, :, 1], depth)
        else:
            out[:, :, 3] = 255
            if trns is not None and len(trns) >= 2:
                (key,) = struct.unpack(">H", trns[:2])
                out[:, :, 3][samples[:, :, 0] == key] = 0
        return out
    rgb = samples[:, :, :3]
    out[:, :, :3] = _to8(rgb, depth)
    if ctype == 6:
        out[:, :, 3] = _to8(samples[:, :, 3], depth)
    else:
        out[:, :, 3] = 255
        if trns is not None and len(trns) >= 6:
            key = np.array(struct.unpack(">3H", trns[:6]), dtype=np.uint16)
            out[:, :, 3][np.all(rgb == key, axis=2)] = 0
    return out


class Scanlines(NamedTuple):
    """An inflated image: its header fields and, per interlace pass, the place in the image and the filtered rows."""

    width: int
    height: int
    depth: int
    colour_type: int
    palette: np.ndarray | None
    trns: bytes | None
    passes: list[tuple[tuple[int, int, int, int], int, np.ndarray]]

    @property
    def pixel_bytes(self) -> int:
        return max(1, self.depth * CHANNELS[self.colour_type] // 8)


def decoded(files: Iterable[bytes]) -> Iterator[tuple[int, int, bytes] | PngError]:
    """Each PNG file as (width, height, RGBA bytes, top row first), or the error that it fails with.

    Files are decoded in groups of about ``GROUP_BYTES`` of pixels, which bounds the memory in use.
    """
    group: list[Scanlines | PngError] = []
    size = 0
    for data in files:
        try:
            group.append(_guarded(_inflated, chunks(bytes(data))))
            size += 4 * group[-1].width * group[-1].height
        except PngError as exc:
            group.append(exc)
        if size >= GROUP_BYTES:
            yield from _images(group)
            group, size = [], 0
    yield from _images(group)


def decode(data: bytes) -> tuple[int, int, bytes]:
    """Decode a PNG file to (width, height, RGBA bytes, top row first)."""
    (found,) = decoded([data])
    if isinstance(found, PngError):
        raise found
    return found


def _guarded(step: Callable, *args):
    """What ``step`` returns; whatever else it fails with is bad data."""
    try:
        return step(*args)
    except PngError:
        raise
    except Exception as exc:
        raise PngError("bad_data", str(exc)) from exc


def _images(group: list[Scanlines | PngError]) -> Iterator[tuple[int, int, bytes] | PngError]:
    alike = defaultdict(list)
    for number, image in enumerate(group):
        if not isinstance(image, PngError):
            for part, (_, _, lines) in enumerate(image.passes):
                alike[lines.shape, image.pixel_bytes].append((number, part))
    rows = {}
    for (_, bpp), places in alike.items():
        rows.update(zip(places, unfiltered([group[number].passes[part][2] for number, part in places], bpp)))
    for number, image in enumerate(group):
        try:
            yield image if isinstance(image, PngError) else _guarded(_painted, image, [rows[number, part] for part in range(len(image.passes))])
        except PngError as exc:
            yield exc


def _painted(image: Scanlines, rows: list[np.ndarray]) -> tuple[int, int, bytes]:
    out = np.zeros((image.height, image.width, 4), dtype=np.uint8)
    for ((x0, y0, dx, dy), width, _), part in zip(image.passes, rows):
        samples = _samples(part, width, image.depth, CHANNELS[image.colour_type])
        out[y0::dy, x0::dx] = _rgba(samples, image.colour_type, image.depth, image.palette, image.trns)
    return image.width, image.height, out.tobytes()


def _inflated(found: list[tuple[bytes, bytes]]) -> Scanlines:
    if not found or found[0][0] != b"IHDR" or len(found[0][1]) != 13:
        raise PngError("bad_data", "IHDR is not the first chunk")
    width, height, depth, ctype, comp, filt, interlace = struct.unpack(">IIBBBBB", found[0][1])
    if width == 0 or height == 0 or comp != 0 or filt != 0 or interlace not in (0, 1):
        raise PngError("bad_data", "bad IHDR")
    if depth not in BIT_DEPTHS.get(ctype, ()):
        raise PngError("bad_data", f"bit depth {depth} with colour type {ctype}")
    palette = None
    trns = None
    idat = []
    for kind, body in found[1:]:
        if kind == b"PLTE":
            if len(body) % 3 or not body:
                raise PngError("bad_data", "bad PLTE")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            trns = body
        elif kind == b"IDAT":
            idat.append(body)
    if not idat:
        raise PngError("bad_data", "no IDAT")
    channels = CHANNELS[ctype]
    passes = []
    pos = 0
    for x0, y0, dx, dy in ADAM7 if interlace else ((0, 0, 1, 1),):
        pw = (width - x0 + dx - 1) // dx if width > x0 else 0
        ph = (height - y0 + dy - 1) // dy if height > y0 else 0
        if pw and ph:
            passes.append(((x0, y0, dx, dy), pw, ph, 1 + (pw * depth * channels + 7) // 8))
            pos += ph * passes[-1][3]
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError("bad_data", f"inflate: {exc}") from exc
    if len(raw) != pos:
        raise PngError("bad_data", f"image data is {len(raw)} bytes, expected {pos}")
    lines, pos = [], 0
    for place, pw, ph, line_bytes in passes:
        part = np.frombuffer(raw, np.uint8, ph * line_bytes, pos).reshape(ph, line_bytes)
        if part[:, 0].max() > 4:
            raise PngError("bad_data", f"filter type {part[:, 0].max()}")
        lines.append((place, pw, part))
        pos += ph * line_bytes
    return Scanlines(width, height, depth, ctype, palette, trns, lines)


def failure_reason(data: bytes) -> str | None:
    """None when ``data`` decodes, else the first reason that applies."""
    try:
        decode(data)
    except PngError as exc:
        return exc.reason
    return None


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def encode_rgba_scanlines(width: int, height: int, scanlines: bytes, level: int = 6) -> bytes:
    """An 8-bit RGBA PNG from raw scanlines (a filter byte, then width * 4 bytes, per row)."""
    header = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(bytes(scanlines), level)) + _chunk(b"IEND", b"")


def encode_rgba(width: int, height: int, rgba: bytes, level: int = 6) -> bytes:
    """An 8-bit RGBA PNG from RGBA bytes, top row first."""
    rows = np.frombuffer(bytes(rgba), dtype=np.uint8).reshape(height, width * 4)
    lines = np.concatenate([np.zeros((height, 1), np.uint8), rows], axis=1)
    return encode_rgba_scanlines(width, height, lines.tobytes(), level)
