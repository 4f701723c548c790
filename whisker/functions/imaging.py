"""Per-image pixel helpers used inside Arrow tasks: colour to gray, area and
bilinear resizing, alignment warps, oriented-gradient descriptors and edge
maps. Images are NumPy arrays indexed [y, x] (gray) or [y, x, channel] with
colour channels in B, G, R order; every public step returns uint8 pixels.
"""

from __future__ import annotations

import math

import numpy as np

# Gray weights for B, G and R.
GRAY_WEIGHTS = (0.114, 0.587, 0.299)


def as_image(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    arr = np.frombuffer(data, dtype=np.uint8)
    if channels == 1:
        return arr.reshape(height, width)
    return arr.reshape(height, width, channels)


def to_gray(img: np.ndarray) -> np.ndarray:
    """0.114 B + 0.587 G + 0.299 R, rounded; alpha ignored; gray unchanged."""
    if img.ndim == 2:
        return img
    if img.shape[2] == 1:
        return img[:, :, 0]
    b, g, r = (img[:, :, i].astype(np.float64) for i in range(3))
    return np.clip(np.rint(GRAY_WEIGHTS[0] * b + GRAY_WEIGHTS[1] * g + GRAY_WEIGHTS[2] * r), 0, 255).astype(np.uint8)


def _area_matrix(n_out: int, n_in: int, first: int, count: int) -> np.ndarray:
    """Rows `first`.. of the resize matrix: row j averages the source interval
    [j*s, (j+1)*s), s = n_in/n_out, weighting each source pixel by the length
    it covers."""
    s = n_in / n_out
    starts = np.arange(first, first + count)[:, None] * s
    ends = starts + s
    k = np.arange(n_in)[None, :]
    overlap = np.clip(np.minimum(ends, k + 1) - np.maximum(starts, k), 0.0, None)
    return overlap / s


def _average_rows(src: np.ndarray, n_out: int) -> np.ndarray:
    """The same average over the first axis, adding up only the source rows
    that each interval touches."""
    s = len(src) / n_out
    starts = np.arange(n_out) * s
    ends = starts + s
    out = np.zeros((n_out,) + src.shape[1:])
    for step in range(math.ceil(s) + 1):
        k = np.floor(starts).astype(np.int64) + step
        share = np.clip(np.minimum(ends, k + 1) - np.maximum(starts, k), 0.0, None) / s
        out += share.reshape((-1,) + (1,) * (src.ndim - 1)) * src[np.minimum(k, len(src) - 1)]
    return out


def resize_area(img: np.ndarray, new_w: int, new_h: int) -> np.ndarray:
    """Area-weighted resize (the same rule for shrinking and enlarging)."""
    rows = _average_rows(img, new_h)
    out = _average_rows(np.ascontiguousarray(rows.swapaxes(0, 1)), new_w).swapaxes(0, 1)
    return np.ascontiguousarray(np.clip(np.rint(out), 0, 255).astype(np.uint8))


def _bilinear_sample(src: np.ndarray, sx: np.ndarray, sy: np.ndarray) -> np.ndarray:
    """Sample src at float coordinates; outside the image counts as black."""
    h, w = src.shape[:2]
    x0 = np.floor(sx).astype(np.int64)
    y0 = np.floor(sy).astype(np.int64)
    fx = sx - x0
    fy = sy - y0
    img = src.astype(np.float64)
    out = np.zeros(sx.shape + img.shape[2:], dtype=np.float64)
    for dy, wy in ((0, 1.0 - fy), (1, fy)):
        for dx, wx in ((0, 1.0 - fx), (1, fx)):
            xi, yi = x0 + dx, y0 + dy
            inside = (xi >= 0) & (xi < w) & (yi >= 0) & (yi < h)
            vals = np.zeros_like(out)
            vals[inside] = img[yi[inside], xi[inside]]
            weight = wx * wy
            if img.ndim == 3:
                weight = weight[..., None]
            out += weight * vals
    return out


def resize_bilinear(img: np.ndarray, new_w: int, new_h: int) -> np.ndarray:
    """Bilinear resize with pixel centres aligned; edges are clamped."""
    h, w = img.shape[:2]
    sx = np.clip((np.arange(new_w) + 0.5) * (w / new_w) - 0.5, 0, w - 1)
    sy = np.clip((np.arange(new_h) + 0.5) * (h / new_h) - 0.5, 0, h - 1)
    x0, y0 = np.floor(sx).astype(np.int64), np.floor(sy).astype(np.int64)
    fx, fy = sx - x0, sy - y0
    # the samples of a pixel are columns of their own
    flat = img.reshape(h, -1)
    n = flat.shape[1] // w
    out = np.zeros((new_h, new_w * n))
    # past the last row or column the weight is 0
    for yi, wy in ((y0, 1.0 - fy), (np.minimum(y0 + 1, h - 1), fy)):
        rows = flat[yi]
        for xi, wx in ((x0, 1.0 - fx), (np.minimum(x0 + 1, w - 1), fx)):
            part = wy[:, None] * np.repeat(wx, n)
            part *= rows.take((xi[:, None] * n + np.arange(n)).ravel(), axis=1)
            out += part
    return np.clip(np.rint(out), 0, 255).astype(np.uint8).reshape((new_h, new_w) + img.shape[2:])


def pad_black(img: np.ndarray, b: int) -> np.ndarray:
    if b == 0:
        return img
    widths = ((b, b), (b, b)) + (((0, 0),) if img.ndim == 3 else ())
    return np.pad(img, widths, mode="constant")


def translate(img: np.ndarray, dx: int, dy: int) -> np.ndarray:
    """Move content by (dx, dy); pixels leaving the canvas are lost and
    uncovered ones are black."""
    h, w = img.shape[:2]
    out = np.zeros_like(img)
    xs, xd = (0, dx) if dx >= 0 else (-dx, 0)
    ys, yd = (0, dy) if dy >= 0 else (-dy, 0)
    cw, ch = w - abs(dx), h - abs(dy)
    if cw > 0 and ch > 0:
        out[yd:yd + ch, xd:xd + cw] = img[ys:ys + ch, xs:xs + cw]
    return out


def rotate(img: np.ndarray, theta: float, cx: float, cy: float) -> np.ndarray:
    """Rotate content about (cx, cy) so that a point p moves to
    (cx + u cos t + v sin t, cy + v cos t - u sin t), (u, v) = p - c; each
    output pixel samples its source bilinearly, black outside."""
    h, w = img.shape[:2]
    gx, gy = np.meshgrid(np.arange(w, dtype=np.float64), np.arange(h, dtype=np.float64))
    u, v = gx - cx, gy - cy
    c, s = math.cos(theta), math.sin(theta)
    sx = cx + u * c - v * s
    sy = cy + u * s + v * c
    return np.clip(np.rint(_bilinear_sample(img, sx, sy)), 0, 255).astype(np.uint8)


def _band(weights: np.ndarray) -> tuple[int, int]:
    cols = np.nonzero(weights.any(axis=0))[0]
    return (int(cols[0]), int(cols[-1]) + 1) if len(cols) else (0, 0)


def aligned_patch(gray: np.ndarray, border: int, shift_x: int, shift_y: int, theta: float,
                  scale: float, crop_x: int, crop_y: int, size: int = 48) -> np.ndarray | None:
    """Pad, move, rotate about the canvas centre, resize by area and crop a
    size x size patch, warping only the canvas band that the crop's area
    resize reads: the rows and columns of the canvas with non-zero weight in
    the crop's rows of the resize matrices. Work per
    image is bounded by the crop, not by the image size."""
    h, w = gray.shape[:2]
    H, W = h + 2 * border, w + 2 * border
    cx, cy = round(W / 2), round(H / 2)
    new_w, new_h = round(W * scale), round(H * scale)
    if new_w <= 0 or new_h <= 0:
        return None
    if crop_x < 0 or crop_y < 0 or crop_x + size > new_w or crop_y + size > new_h:
        return None
    ay = _area_matrix(new_h, H, crop_y, size)
    ax = _area_matrix(new_w, W, crop_x, size)
    r0, r1 = _band(ay)
    c0, c1 = _band(ax)
    gx, gy = np.meshgrid(np.arange(c0, c1, dtype=np.float64), np.arange(r0, r1, dtype=np.float64))
    u, v = gx - cx, gy - cy
    c, s = math.cos(theta), math.sin(theta)
    sx = cx + u * c - v * s
    sy = cy + u * s + v * c
    x0 = np.floor(sx).astype(np.int64)
    y0 = np.floor(sy).astype(np.int64)
    fx, fy = sx - x0, sy - y0
    src = gray.astype(np.float64)
    turned = np.zeros(sx.shape)
    for dy, wy in ((0, 1.0 - fy), (1, fy)):
        for dx, wx in ((0, 1.0 - fx), (1, fx)):
            xi, yi = x0 + dx, y0 + dy                       # moved-canvas pixel
            ox, oy = xi - shift_x - border, yi - shift_y - border   # original pixel
            inside = ((xi >= 0) & (xi < W) & (yi >= 0) & (yi < H)
                      & (ox >= 0) & (ox < w) & (oy >= 0) & (oy < h))
            vals = np.zeros(sx.shape)
            vals[inside] = src[oy[inside], ox[inside]]
            turned += wx * wy * vals
    turned = np.clip(np.rint(turned), 0, 255)
    out = ay[:, r0:r1] @ turned @ ax[:, c0:c1].T
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def negative_patch(gray: np.ndarray, offset: int = -48, size: int = 48) -> np.ndarray | None:
    """Background patch [c + offset - 24, c + offset + 24) on both axes,
    c = (round(w/2), round(h/2)); outside the image counts as 0."""
    h, w = gray.shape[:2]
    cx, cy = round(w / 2), round(h / 2)
    if cx < size // 2 or cy < size // 2:
        return None
    x0, y0 = cx + offset - size // 2, cy + offset - size // 2
    out = np.zeros((size, size), dtype=np.uint8)
    xs, ys = max(0, x0), max(0, y0)
    xe, ye = min(w, x0 + size), min(h, y0 + size)
    if xe > xs and ye > ys:
        out[ys - y0:ye - y0, xs - x0:xe - x0] = gray[ys:ye, xs:xe]
    return out


# ---- oriented-gradient descriptors ---------------------------------------

class HogConfig:
    """48-pixel window, 8-pixel blocks on a 4-pixel stride, 4-pixel cells,
    6 unsigned orientation bins, Gaussian block weighting, L2-Hys blocks."""

    def __init__(self, sigma: float, clip: float, gamma: bool,
                 window: int = 48, block: int = 8, stride: int = 4, cell: int = 4, bins: int = 6):
        self.sigma, self.clip, self.gamma = sigma, clip, gamma
        self.window, self.block, self.stride, self.cell, self.bins = window, block, stride, cell, bins
        self.blocks_per_window = (window - block) // stride + 1
        self.cells_per_block = block // cell
        self.block_len = self.cells_per_block ** 2 * bins
        self.length = self.blocks_per_window ** 2 * self.block_len
        self.kernel = self._block_kernel()

    def _block_kernel(self) -> np.ndarray:
        """Weight of each block pixel for each cell: Gaussian times the
        bilinear share between neighbouring cell centres. [py, px, cx, cy]."""
        n, c, k = self.block, self.cell, self.cells_per_block
        pos = np.arange(n) + 0.5
        centre = n / 2.0
        gauss = np.exp(-((pos[:, None] - centre) ** 2 + (pos[None, :] - centre) ** 2) / (2 * self.sigma ** 2))
        share = np.zeros((n, k))
        f = pos / c - 0.5
        i0 = np.floor(f).astype(int)
        t = f - i0
        for p in range(n):
            if 0 <= i0[p] < k:
                share[p, i0[p]] += 1 - t[p]
            if 0 <= i0[p] + 1 < k:
                share[p, i0[p] + 1] += t[p]
        return np.einsum("yx,xa,yb->yxab", gauss, share, share)


# Training preset: sigma (block + block) / 8 = 2, clip 0.2, no gamma, gray input.
TRAINING_HOG = HogConfig(sigma=2.0, clip=0.2, gamma=False)
# Detection preset: sigma 4, clip 0.3, gamma on, colour input.
DETECTION_HOG = HogConfig(sigma=4.0, clip=0.3, gamma=True)


def _gradients(img: np.ndarray, gamma: bool):
    """[-1, 0, 1] gradients, mirrored at the border without repeating the
    edge pixel; for colour, the channel with the largest magnitude."""
    best = None
    for src in (img[:, :, None] if img.ndim == 2 else img).transpose(2, 0, 1):
        src = src.astype(np.float64)
        if gamma:
            src = np.sqrt(src)
        p = np.pad(src, 1, mode="reflect")
        gx = p[1:-1, 2:] - p[1:-1, :-2]
        gy = p[2:, 1:-1] - p[:-2, 1:-1]
        found = gx, gy, np.sqrt(gx * gx + gy * gy)
        if best is None:
            best = found
        else:
            larger = found[2] > best[2]
            for kept, values in zip(best, found):
                np.copyto(kept, values, where=larger)
    return best


def _orientation_votes(gx, gy, mag, bins: int) -> np.ndarray:
    """Per-pixel histogram: magnitude shared linearly between the two
    nearest bin centres of [0, 180), wrapping around."""
    ang = np.degrees(np.arctan2(gy, gx))
    ang[ang == 180.0] = 0.0
    ang[ang < 0] += 180.0
    f = ang / (180.0 / bins) - 0.5
    b0 = np.floor(f)
    t = f - b0
    # one more bin at either end, for votes that wrap around
    votes = np.zeros(mag.shape + (bins + 2,))
    place = np.arange(0, votes.size, bins + 2) + (b0.astype(np.int64).ravel() + 1)
    share = mag * t
    votes.ravel()[place] = (mag * (1 - t)).ravel()
    votes.ravel()[place + 1] = share.ravel()
    votes[..., 1] += votes[..., -1]
    votes[..., -2] += votes[..., 0]
    return votes[..., 1:-1]


def _block_histograms(votes: np.ndarray, cfg: HogConfig) -> np.ndarray:
    """Votes of every block weighted for each of its cells: [block row, block col, block_len].

    Blocks overlap, so the image is cut into tiles of a stride's size: each
    tile is weighted once for every place that it can have in a block.
    """
    s, bins, cells = cfg.stride, cfg.bins, cfg.cells_per_block ** 2
    across = cfg.block // s
    ny, nx = votes.shape[0] // s, votes.shape[1] // s
    tiles = votes[:ny * s, :nx * s].reshape(ny, s, nx, s, bins).transpose(1, 3, 0, 2, 4).reshape(s * s, -1)
    kernel = cfg.kernel.reshape(across, s, across, s, cells).transpose(0, 2, 4, 1, 3).reshape(-1, s * s)
    shares = (kernel @ tiles).reshape(across, across, cells, ny, nx, bins)
    by, bx = max(0, ny - across + 1), max(0, nx - across + 1)
    hist = sum(shares[y, x, :, y:y + by, x:x + bx] for y in range(across) for x in range(across))
    return hist.transpose(1, 2, 0, 3).reshape(by, bx, cfg.block_len)


def hog_block_grid(img: np.ndarray, cfg: HogConfig) -> np.ndarray:
    """Normalized block descriptors on the block-stride grid:
    [block row, block col, block_len], values ordered cell x, cell y, bin."""
    gx, gy, mag = _gradients(img, cfg.gamma)
    blocks = _block_histograms(_orientation_votes(gx, gy, mag, cfg.bins), cfg)
    norm = np.sqrt(np.einsum("abk,abk->ab", blocks, blocks))[..., None]
    v = np.minimum(blocks / (norm + 0.1 * cfg.block_len), cfg.clip)
    norm2 = np.sqrt(np.einsum("abk,abk->ab", v, v))[..., None]
    return v / (norm2 + 1e-3)


def hog_descriptor(patch: np.ndarray, cfg: HogConfig = TRAINING_HOG) -> np.ndarray:
    """Descriptor of one window-sized patch, blocks ordered block x then
    block y (slowest first): cfg.length values, each in [0, 1]."""
    grid = hog_block_grid(patch, cfg)
    n = cfg.blocks_per_window
    return grid[:n, :n, :].transpose(1, 0, 2).reshape(-1)


def window_grid(level_img: np.ndarray, cfg: HogConfig = DETECTION_HOG, pad: int = 4) -> np.ndarray:
    """The blocks of all windows of a pyramid level, windows on the block stride starting at -pad."""
    widths = ((pad, pad), (pad, pad)) + (((0, 0),) if level_img.ndim == 3 else ())
    return hog_block_grid(np.pad(level_img, widths, mode="reflect"), cfg)


def grid_scores(grid: np.ndarray, weights: np.ndarray, intercept: float, cfg: HogConfig = DETECTION_HOG) -> np.ndarray:
    """Margin of every window of a window_grid: the grid correlated with the
    weights laid out as [block x, block y, block_len]."""
    n = cfg.blocks_per_window
    ny, nx = grid.shape[0] - n + 1, grid.shape[1] - n + 1
    if ny <= 0 or nx <= 0:
        return np.zeros((0, 0))
    # what each block adds to the window in which it has a given place
    parts = (weights.reshape(n * n, cfg.block_len) @ grid.reshape(-1, cfg.block_len).T).reshape(n, n, *grid.shape[:2])
    scores = np.full((ny, nx), float(intercept))
    for bx in range(n):
        for by in range(n):
            scores += parts[bx, by, by:by + ny, bx:bx + nx]
    return scores


def window_scores(level_img: np.ndarray, weights: np.ndarray, intercept: float,
                  cfg: HogConfig = DETECTION_HOG, pad: int = 4) -> np.ndarray:
    """Margin of every window of a pyramid level under one model."""
    return grid_scores(window_grid(level_img, cfg, pad), weights, intercept, cfg)


def hog_simple(gray: np.ndarray, bins: int = 6, cell: int = 4, block: int = 2) -> np.ndarray:
    """Simple descriptor: central differences (0 on the outer column / row),
    hard orientation bins of 180/bins degrees, cell sums divided by
    cell*cell, blocks of block x block cells at every cell offset, each
    divided by its L1 norm + 1e-5; blocks by row then column, cells by row
    then column, then bins."""
    img = gray.astype(np.float64)
    h, w = img.shape
    gx = np.zeros_like(img)
    gy = np.zeros_like(img)
    gx[:, 1:-1] = img[:, 2:] - img[:, :-2]
    gy[1:-1, :] = img[2:, :] - img[:-2, :]
    mag = np.sqrt(gx * gx + gy * gy)
    ang = np.degrees(np.arctan2(gy, gx)) % 180.0
    b = np.minimum(bins - 1, np.floor(ang / (180.0 / bins)).astype(int))
    ch, cw = h // cell, w // cell
    mag = mag[:ch * cell, :cw * cell]
    b = b[:ch * cell, :cw * cell]
    onehot = np.zeros(mag.shape + (bins,))
    rows, cols = np.indices(mag.shape)
    onehot[rows, cols, b] = mag
    cells = onehot.reshape(ch, cell, cw, cell, bins).sum(axis=(1, 3)) / (cell * cell)
    if ch < block or cw < block:
        return np.zeros(0)
    blocks = np.lib.stride_tricks.sliding_window_view(cells, (block, block), axis=(0, 1))
    blocks = blocks.transpose(0, 1, 3, 4, 2).reshape(-1, block * block * bins)
    return (blocks / (np.abs(blocks).sum(axis=1, keepdims=True) + 1e-5)).reshape(-1)


# ---- edges ----------------------------------------------------------------

def canny(gray: np.ndarray, low: float = 100.0, high: float = 200.0) -> np.ndarray:
    """Edge map (0/255): 3x3 Sobel without blur, magnitude |gx| + |gy|,
    thinning along four directions, then pixels above `high` and pixels
    above `low` 8-connected to them."""
    img = gray.astype(np.float64)
    p = np.pad(img, 1, mode="reflect")
    gx = (p[:-2, 2:] + 2 * p[1:-1, 2:] + p[2:, 2:]) - (p[:-2, :-2] + 2 * p[1:-1, :-2] + p[2:, :-2])
    gy = (p[2:, :-2] + 2 * p[2:, 1:-1] + p[2:, 2:]) - (p[:-2, :-2] + 2 * p[:-2, 1:-1] + p[:-2, 2:])
    mag = np.abs(gx) + np.abs(gy)
    ang = (np.degrees(np.arctan2(gy, gx)) + 180.0) % 180.0
    m = np.pad(mag, 1, mode="constant")
    h, w = mag.shape
    c = m[1:-1, 1:-1]
    left, right = m[1:-1, :-2], m[1:-1, 2:]
    up, down = m[:-2, 1:-1], m[2:, 1:-1]
    ul, dr = m[:-2, :-2], m[2:, 2:]
    ur, dl = m[:-2, 2:], m[2:, :-2]
    horiz = (ang < 22.5) | (ang >= 157.5)
    diag1 = (ang >= 22.5) & (ang < 67.5)
    vert = (ang >= 67.5) & (ang < 112.5)
    diag2 = (ang >= 112.5) & (ang < 157.5)
    keep = ((horiz & (c > left) & (c >= right)) | (vert & (c > up) & (c >= down))
            | (diag1 & (c > ul) & (c >= dr)) | (diag2 & (c > ur) & (c >= dl)))
    thin = np.where(keep, mag, 0.0)
    strong = thin > high
    weak = thin > low
    edges = strong.copy()
    while True:
        grown = np.pad(edges, 1, mode="constant")
        neigh = np.zeros_like(edges)
        for dy in (0, 1, 2):
            for dx in (0, 1, 2):
                neigh |= grown[dy:dy + h, dx:dx + w]
        new = weak & neigh
        if np.array_equal(new, edges):
            break
        edges = new
    return (edges * 255).astype(np.uint8)
