"""Per-file PNG decoding helper used inside Arrow tasks.

Handles complete, non-interlaced 8-bit PNGs: gray, gray with alpha, RGB, RGBA
and palette. Colour samples are returned in blue, green, red (then alpha)
order, row by row from the top left. Anything else - empty, truncated, a bad
checksum, text saved as .png - is reported as undecodable rather than raised.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type (0 gray, 2 RGB, 3 palette,
# 4 gray + alpha, 6 RGBA).
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _paeth_row(line: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    # Sequential along the row (each byte predicts from the decoded byte to
    # its left); plain Python ints on bytearrays keep the loop cheap.
    raw = line.tobytes()
    up = prev.tobytes()
    out = bytearray(len(raw))
    for i in range(len(raw)):
        a = out[i - bpp] if i >= bpp else 0
        b = up[i]
        c = up[i - bpp] if i >= bpp else 0
        pa = abs(b - c)
        pb = abs(a - c)
        pc = abs(a + b - 2 * c)
        pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
        out[i] = (raw[i] + pred) & 0xFF
    return np.frombuffer(bytes(out), dtype=np.uint8)


def _average_row(line: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    raw = line.tobytes()
    up = prev.tobytes()
    out = bytearray(len(raw))
    for i in range(len(raw)):
        a = out[i - bpp] if i >= bpp else 0
        out[i] = (raw[i] + ((a + up[i]) >> 1)) & 0xFF
    return np.frombuffer(bytes(out), dtype=np.uint8)


def _unfilter_rows(kinds: np.ndarray, lines: np.ndarray, bpp: int) -> np.ndarray:
    """Each row needs only the decoded row above. Rows of None and Sub need
    none, so they are decoded together; Up rows that follow each other are a
    running sum down the columns. Sums of bytes wrap around as they should."""
    height, stride = lines.shape
    out = lines.copy()
    sub = kinds == 1
    if sub.any():
        out[sub] = np.cumsum(lines[sub].reshape(-1, stride // bpp, bpp), axis=1, dtype=np.uint8).reshape(-1, stride)
    r = 0
    while r < height:
        end = r + 1
        if kinds[r] == 2:
            while end < height and kinds[end] == 2:
                end += 1
            above = max(0, r - 1)
            out[above:end] = np.cumsum(out[above:end], axis=0, dtype=np.uint8)
        elif kinds[r] >= 3:
            prev = out[r - 1] if r else np.zeros(stride, dtype=np.uint8)
            out[r] = (_average_row if kinds[r] == 3 else _paeth_row)(lines[r], prev, bpp)
        r = end
    return out


def _unfilter_wavefront(kinds: np.ndarray, lines: np.ndarray, bpp: int) -> np.ndarray:
    """All five filters at once, one anti-diagonal of pixels per step: a
    pixel depends only on its left, upper and upper-left neighbours, which
    all lie on earlier diagonals, so every row advances together."""
    height, stride = lines.shape
    width = stride // bpp
    raw = lines.reshape(height, width, bpp).astype(np.int32)
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int32)   # row 0 / column 0: outside, zero
    k = kinds.astype(np.int32)[:, None]
    is_none, is_sub, is_up, is_avg = (k == 0), (k == 1), (k == 2), (k == 3)
    rows = np.arange(height)
    for d in range(height + width - 1):
        lo, hi = max(0, d - width + 1), min(height - 1, d) + 1
        r = rows[lo:hi]
        j = d - r
        a = out[r + 1, j]          # left
        b = out[r, j + 1]          # up
        c = out[r, j]              # upper left
        pa, pb, pc = np.abs(b - c), np.abs(a - c), np.abs(a + b - 2 * c)
        pred = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))     # Paeth
        pred = np.where(is_avg[lo:hi], (a + b) >> 1, pred)
        pred = np.where(is_up[lo:hi], b, pred)
        pred = np.where(is_sub[lo:hi], a, pred)
        pred = np.where(is_none[lo:hi], 0, pred)
        out[r + 1, j + 1] = (raw[r, j] + pred) & 0xFF
    return out[1:, 1:].astype(np.uint8).reshape(height, stride)


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    data = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds = data[:, 0]
    if int(kinds.max()) > 4:
        raise ValueError("bad filter type")
    lines = data[:, 1:]
    if int(kinds.max()) >= 3 and height > 1 and width > 1:
        return _unfilter_wavefront(kinds, lines, bpp)
    return _unfilter_rows(kinds, lines, bpp)


def decode_png(content: bytes | None, pixels: bool = True):
    """Decode PNG bytes.

    With pixels=False the file is fully checked (chunks, checksums,
    decompressed size, filter types) but rows are not unfiltered, and the
    pixel bytes come back as None.

    Returns (height, width, channels, pixel bytes) with colour in B, G, R(, A)
    order, or None when the bytes are not a complete 8-bit PNG.
    """
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        pos = 8
        header = None
        palette = None
        idat = []
        ended = False
        n = len(content)
        while pos + 8 <= n:
            (length,) = struct.unpack(">I", content[pos:pos + 4])
            kind = content[pos + 4:pos + 8]
            end = pos + 8 + length
            if end + 4 > n:
                return None
            body = content[pos + 8:end]
            (crc,) = struct.unpack(">I", content[end:end + 4])
            if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
                return None
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                ended = True
                break
            pos = end + 4
        if header is None or not idat or not ended:
            return None
        width, height, depth, ctype, _comp, _filt, interlace = header
        if depth != 8 or interlace != 0 or ctype not in _SAMPLES or width == 0 or height == 0:
            return None
        bpp = _SAMPLES[ctype]
        raw = zlib.decompress(b"".join(idat))
        if len(raw) != height * (width * bpp + 1):
            return None
        if not pixels:
            kinds = np.frombuffer(raw, dtype=np.uint8)[::width * bpp + 1]
            if int(kinds.max()) > 4:
                return None
            channels = {0: 1, 2: 3, 3: 3, 4: 1, 6: 4}[ctype]
            if ctype == 3 and palette is None:
                return None
            return height, width, channels, None
        pix = _unfilter(raw, height, width, bpp).reshape(height, width, bpp)
        if ctype == 0:
            out = pix
        elif ctype == 4:
            # gray + alpha: keep the gray sample
            out = pix[:, :, :1]
        elif ctype == 2:
            out = pix[:, :, ::-1]
        elif ctype == 6:
            out = pix[:, :, [2, 1, 0, 3]]
        else:
            if palette is None:
                return None
            idx = pix[:, :, 0]
            if int(idx.max()) >= len(palette):
                return None
            out = palette[idx][:, :, ::-1]
        out = np.ascontiguousarray(out)
        return height, width, out.shape[2], out.tobytes()
    except (zlib.error, ValueError, struct.error):
        return None


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode an h x w (gray), h x w x 3 (B, G, R) or h x w x 4 (B, G, R, A) uint8 array as PNG."""
    arr = np.asarray(pixels, dtype=np.uint8)
    if arr.ndim == 2:
        ctype, rgb = 0, arr[:, :, None]
    elif arr.shape[2] == 3:
        ctype, rgb = 2, arr[:, :, ::-1]
    elif arr.shape[2] == 4:
        ctype, rgb = 6, arr[:, :, [2, 1, 0, 3]]
    else:
        raise ValueError("expected 1, 3 or 4 channels")
    h, w = arr.shape[:2]
    rows = np.concatenate([np.zeros((h, 1), np.uint8), rgb.reshape(h, -1)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows.tobytes())) + chunk(b"IEND", b""))
