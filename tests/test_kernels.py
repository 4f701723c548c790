"""Per-row helpers: PNG codec, pixel steps, descriptors, the SVM recurrence
and hit grouping, checked on small arrays built here."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from whisker.functions import imaging as I
from whisker.functions import png
from whisker.functions.png import decode_png, encode_png
from whisker.functions.arrow import emit_bounded, iter_rows
from whisker.operators.boxes import group_boxes
from whisker.operators.detection import scan_image


def aligned_patch_full(gray: np.ndarray, border: int, shift_x: int, shift_y: int, theta: float,
                       scale: float, crop_x: int, crop_y: int, size: int = 48) -> np.ndarray | None:
    """Pad, move, rotate about the canvas centre, resize by area and crop a
    size x size patch, warping the whole canvas."""
    canvas = I.pad_black(gray, border)
    H, W = canvas.shape[:2]
    cx, cy = round(W / 2), round(H / 2)
    moved = I.translate(canvas, shift_x, shift_y)
    turned = I.rotate(moved, theta, cx, cy)
    new_w, new_h = round(W * scale), round(H * scale)
    if new_w <= 0 or new_h <= 0:
        return None
    scaled = I.resize_area(turned, new_w, new_h)
    if crop_x < 0 or crop_y < 0 or crop_x + size > new_w or crop_y + size > new_h:
        return None
    return np.ascontiguousarray(scaled[crop_y:crop_y + size, crop_x:crop_x + size])


def test_png_round_trip_gray_colour_alpha():
    rng = np.random.default_rng(0)
    for shape in [(5, 7), (6, 4, 3), (3, 9, 4)]:
        arr = rng.integers(0, 256, shape).astype(np.uint8)
        h, w, c, data = decode_png(encode_png(arr))
        assert (h, w) == shape[:2]
        assert c == (1 if len(shape) == 2 else shape[2])
        assert np.frombuffer(data, np.uint8).reshape(shape).tolist() == arr.tolist()


def test_png_rejects_broken_inputs():
    good = encode_png(np.zeros((4, 4), np.uint8))
    assert decode_png(b"") is None
    assert decode_png(good[: len(good) // 2]) is None          # truncated
    assert decode_png(b"just some text saved as png") is None  # not a PNG
    flipped = bytearray(good)
    flipped[40] ^= 0xFF                                        # checksum mismatch
    assert decode_png(bytes(flipped)) is None


def test_png_filters_decode_identically():
    # Hand-built scanlines with each filter type must decode to the same pixels.
    import struct
    import zlib
    arr = np.arange(4 * 6 * 3, dtype=np.uint8).reshape(4, 6, 3) * 7
    rgb = arr[:, :, ::-1].reshape(4, -1).astype(np.int32)
    bpp = 3
    rows = []
    prev = np.zeros(rgb.shape[1], np.int32)
    for r, kind in enumerate([1, 2, 3, 4]):
        line = rgb[r]
        left = np.concatenate([np.zeros(bpp, np.int32), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, np.int32), prev[:-bpp]])
        if kind == 1:
            f = line - left
        elif kind == 2:
            f = line - prev
        elif kind == 3:
            f = line - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            f = line - pred
        rows.append(bytes([kind]) + (f & 0xFF).astype(np.uint8).tobytes())
        prev = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    png = (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 6, 4, 8, 2, 0, 0, 0))
           + chunk(b"IDAT", zlib.compress(b"".join(rows))) + chunk(b"IEND", b""))
    h, w, c, data = decode_png(png)
    assert np.frombuffer(data, np.uint8).reshape(4, 6, 3).tolist() == arr.tolist()


def test_gray_weights_and_passthrough():
    px = np.array([[[10, 20, 30]]], np.uint8)
    assert I.to_gray(px)[0, 0] == round(0.114 * 10 + 0.587 * 20 + 0.299 * 30)
    g = np.array([[1, 2], [3, 4]], np.uint8)
    assert I.to_gray(g) is g


def test_area_resize_keeps_constant_and_means():
    img = np.full((10, 13, 3), 77, np.uint8)
    assert set(np.unique(I.resize_area(img, 5, 7))) == {77}
    two = np.array([[0, 100]], np.uint8)
    assert I.resize_area(two, 1, 1)[0, 0] == 50
    assert I.resize_area(two, 4, 1).tolist() == [[0, 0, 100, 100]]


def test_training_descriptor_laws():
    flat = I.hog_descriptor(np.full((48, 48), 90, np.uint8))
    assert flat.shape == (2904,) and not flat.any()
    noisy = I.hog_descriptor(np.random.default_rng(3).integers(0, 256, (48, 48)).astype(np.uint8))
    assert noisy.shape == (2904,) and noisy.min() >= 0 and noisy.max() <= 1


def test_window_scores_grid_matches_window_count():
    img = np.random.default_rng(4).integers(0, 256, (216, 288, 3)).astype(np.uint8)
    scores = I.window_scores(img, np.zeros(2904), 0.5)
    assert scores.shape == (45, 63)          # 63 * 45 = 2,835 windows at level 0
    assert np.allclose(scores, 0.5)


def test_window_score_equals_descriptor_dot_product():
    rng = np.random.default_rng(5)
    img = rng.integers(0, 256, (60, 64)).astype(np.uint8)
    w = rng.normal(size=2904)
    scores = I.window_scores(img, w, 0.25, I.DETECTION_HOG, pad=4)
    padded = np.pad(img, 4, mode="reflect")
    grid = I.hog_block_grid(padded, I.DETECTION_HOG)
    desc = grid[2:13, 3:14, :].transpose(1, 0, 2).reshape(-1)    # window at block (row 2, col 3)
    assert math.isclose(scores[2, 3], float(desc @ w) + 0.25, rel_tol=1e-9, abs_tol=1e-9)


def test_blocks_weigh_their_own_pixels():
    votes = np.random.default_rng(6).random((21, 18, 6))
    found = I._block_histograms(votes, I.TRAINING_HOG)
    assert found.shape == (4, 3, 24)
    for y, x in np.ndindex(4, 3):
        own = np.einsum("ijk,ijcd->cdk", votes[4 * y:4 * y + 8, 4 * x:4 * x + 8], I.TRAINING_HOG.kernel)
        assert np.allclose(found[y, x], own.ravel())


def test_a_level_is_described_once_for_all_models(monkeypatch):
    described = []
    monkeypatch.setattr(I, "hog_block_grid", lambda img, cfg, describe=I.hog_block_grid: described.append(img.shape) or describe(img, cfg))
    img = np.random.default_rng(7).integers(0, 256, (216, 288, 3)).astype(np.uint8)
    hits = list(scan_image(img, {name: (np.zeros(2904), 1.0) for name in "abc"}))
    assert len(described) == len({level for _, level, *_ in hits}) == len(hits) / 3


def test_enlarging_samples_between_the_nearest_pixels():
    img = np.array([[0, 100], [200, 40]], np.uint8)
    assert I.resize_bilinear(img, 4, 4).tolist() == [[0, 25, 75, 100], [50, 59, 76, 85], [150, 126, 79, 55], [200, 160, 80, 40]]
    colour = np.stack([img, img.T, 255 - img], axis=2)
    assert all(np.array_equal(I.resize_bilinear(colour, 3, 5)[:, :, i], I.resize_bilinear(colour[:, :, i], 3, 5)) for i in range(3))


def test_rows_of_all_filters_follow_their_definition():
    rng = np.random.default_rng(8)
    for bpp in (1, 3, 4):
        kinds, lines = rng.choice([0, 1, 2, 2, 2], 30).astype(np.uint8), rng.integers(0, 256, (30, 7 * bpp), dtype=np.uint8)
        found = png._unfilter_rows(kinds, lines, bpp).astype(int)
        for r, c in np.ndindex(found.shape):
            before = (0, found[r, c - bpp] if c >= bpp else 0, found[r - 1, c] if r else 0)[kinds[r]]
            assert found[r, c] == (int(lines[r, c]) + before) % 256


def test_simple_descriptor_laws():
    assert I.hog_simple(np.full((48, 48), 5, np.uint8)).shape == (2904,)
    assert not I.hog_simple(np.full((48, 48), 5, np.uint8)).any()
    assert I.hog_simple(np.zeros((13, 9), np.uint8)).shape == ((3 - 1) * (2 - 1) * 24,)


def test_aligned_patch_of_constant_image():
    gray = np.full((160, 200), 90, np.uint8)
    patch = I.aligned_patch(gray, 40, 18, -14, math.atan2(60, 80), 0.5, 46, 35)
    assert patch.shape == (48, 48) and set(np.unique(patch)) == {90}


def test_negative_patch_window():
    gray = np.arange(160 * 200, dtype=np.int64).reshape(160, 200) % 251
    patch = I.negative_patch(gray.astype(np.uint8))
    assert patch.tolist() == gray[8:56, 28:76].astype(np.uint8).tolist()
    assert I.negative_patch(np.zeros((40, 100), np.uint8)) is None


def test_edges_of_a_square():
    img = np.zeros((40, 40), np.uint8)
    img[10:30, 10:30] = 255
    e = I.canny(img)
    assert e[20, 20] == 0 and e[0, 0] == 0 and (e > 0).sum() > 40


def test_group_boxes_chain_and_lone_hit():
    got = group_boxes([0, 8, 16, 100], [0, 0, 0, 100], [48] * 4, [48] * 4, [1.0, 2.0, 3.0, 4.0])
    assert got == [(8, 0, 48, 48, 3, 3.0)]


def test_group_boxes_drops_small_nested_group():
    # Made-up hits: a pair nested inside a group of five larger boxes.
    big = [(100 + d, 100, 100, 100) for d in range(0, 10, 2)]
    small = [(140, 140, 20, 20), (141, 140, 20, 20)]
    xs, ys, ws, hs = zip(*(big + small))
    got = group_boxes(xs, ys, ws, hs, [1.0] * 7)
    assert len(got) == 1 and got[0][4] == 5


def test_similar_pairs_match_all_pairs():
    from whisker.operators.boxes import _similar_pairs
    rng = np.random.default_rng(8)
    for _ in range(20):
        n = int(rng.integers(1, 200))
        side = rng.choice([48, 50, 72, 108, 20, 21, 100], n).astype(float)
        x, y = rng.integers(-20, 250, n).astype(float), rng.integers(-20, 250, n).astype(float)
        w, h = side, side + rng.choice([0, 0, 1, 5], n)
        ii, jj = _similar_pairs(x, y, w, h, 0.2)
        want = set()
        for i in range(n):
            for j in range(i + 1, n):
                d = 0.2 * (min(w[i], w[j]) + min(h[i], h[j])) / 2
                if (abs(x[i] - x[j]) <= d and abs(y[i] - y[j]) <= d
                        and abs(x[i] + w[i] - x[j] - w[j]) <= d and abs(y[i] + h[i] - y[j] - h[j]) <= d):
                    want.add((i, j))
        assert set(zip(ii.tolist(), jj.tolist())) == want and len(ii) == len(want)


def test_png_check_without_pixels_agrees():
    rng = np.random.default_rng(1)
    for arr in (rng.integers(0, 256, (9, 5)).astype(np.uint8), rng.integers(0, 256, (4, 6, 3)).astype(np.uint8)):
        png = encode_png(arr)
        full = decode_png(png)
        assert decode_png(png, pixels=False) == full[:3] + (None,)
        assert decode_png(png[:-20], pixels=False) is None


def _brute_groups(x, y, w, h, s, eps=0.2):
    n = len(x)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i + 1, n):
            d = eps * (min(w[i], w[j]) + min(h[i], h[j])) / 2
            if (abs(x[i] - x[j]) <= d and abs(y[i] - y[j]) <= d
                    and abs(x[i] + w[i] - x[j] - w[j]) <= d and abs(y[i] + h[i] - y[j] - h[j]) <= d):
                parent[find(j)] = find(i)
    comps = {}
    for i in range(n):
        comps.setdefault(find(i), []).append(i)
    groups = []
    for members in comps.values():
        if len(members) < 2:
            continue
        k = len(members)
        mean = [round(sum(v[i] for i in members) / k) for v in (x, y, w, h)]
        groups.append((*mean, k, max(s[i] for i in members)))
    kept = []
    for i, (a, b, c, d, n1, sc) in enumerate(groups):
        inside = False
        for j, (e, f, g, hh, n2, _) in enumerate(groups):
            dx, dy = round(g * eps), round(hh * eps)
            if i != j and a >= e - dx and b >= f - dy and a + c <= e + g + dx and b + d <= f + hh + dy \
                    and (n2 > max(3, n1) or n1 < 3):
                inside = True
                break
        if not inside:
            kept.append((a, b, c, d, n1, sc))
    return sorted(kept)


def test_group_boxes_matches_brute_force():
    rng = np.random.default_rng(12)
    for _ in range(25):
        n = int(rng.integers(1, 80))
        side = rng.choice([48, 72, 108], n)
        x = (rng.integers(0, 30, n) * 4).tolist()
        y = (rng.integers(0, 30, n) * 4).tolist()
        s = np.round(rng.random(n), 3).tolist()
        got = sorted(group_boxes(x, y, side.tolist(), side.tolist(), s))
        assert got == _brute_groups(x, y, side.tolist(), side.tolist(), s)


def test_banded_alignment_equals_full_warp():
    rng = np.random.default_rng(21)
    for _ in range(15):
        h, w = (int(v) for v in rng.integers(60, 300, 2))
        gray = rng.integers(0, 256, (h, w)).astype(np.uint8)
        b = abs(h - w)
        scale = float(rng.uniform(0.3, 1.8))
        nw, nh = round((w + 2 * b) * scale), round((h + 2 * b) * scale)
        cx, cy = int(rng.integers(0, max(1, nw - 48))), int(rng.integers(0, max(1, nh - 48)))
        args = (gray, b, int(rng.integers(-30, 30)), int(rng.integers(-30, 30)), float(rng.uniform(-0.6, 0.6)),
                scale, cx, cy)
        full, band = aligned_patch_full(*args), I.aligned_patch(*args)
        assert (full is None) == (band is None)
        if full is not None:
            assert np.abs(full.astype(int) - band.astype(int)).max() <= 1


def _planted(size=48):
    # A made-up object: a bright diamond with a dark core, on mid-gray noise.
    yy, xx = np.mgrid[0:48, 0:48]
    d = abs(xx - 24) + abs(yy - 24)
    pattern = np.where(d < 6, 40, np.where(d < 16, 220, 40)).astype(np.uint8)
    return pattern if size == 48 else I.resize_area(pattern, size, size)


def test_png_unfilter_strategies_agree():
    from whisker.functions import png
    rng = np.random.default_rng(31)
    for _ in range(25):
        h, w, bpp = int(rng.integers(1, 30)), int(rng.integers(1, 30)), int(rng.choice([1, 2, 3, 4]))
        data = rng.integers(0, 256, (h, w * bpp + 1)).astype(np.uint8)
        data[:, 0] = rng.integers(0, 5, h)          # made-up scanlines with every filter type
        assert np.array_equal(png._unfilter_rows(data[:, 0], data[:, 1:], bpp),
                              png._unfilter_wavefront(data[:, 0], data[:, 1:], bpp))


def test_sorted_groups_rejoin_groups_cut_by_batches():
    import pyarrow as pa

    from whisker.functions.arrow import sorted_groups
    rng = np.random.default_rng(41)
    for _ in range(20):
        keys = sorted(rng.integers(0, 6, int(rng.integers(1, 60))).tolist())
        paths = [None if k == 0 else f"p{k % 3}" for k in keys]
        order = sorted(range(len(keys)), key=lambda i: (keys[i], paths[i] is not None, paths[i] or ""))
        table = pa.table({"run_id": [keys[i] for i in order], "image_path": [paths[i] for i in order],
                          "v": list(range(len(keys)))})
        cuts = sorted(set(rng.integers(0, len(keys), 4).tolist()) | {0, len(keys)})
        batches = [table.slice(a, b - a).to_batches()[0] for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
        got = [g.column("v").to_pylist() for g in sorted_groups(batches, ["run_id", "image_path"])]
        want = []
        for i, row in enumerate(zip(table.column("run_id").to_pylist(), table.column("image_path").to_pylist())):
            if i and row == prev:
                want[-1].append(i)
            else:
                want.append([i])
            prev = row
        assert got == want


def test_png_round_trip_property():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=60, deadline=None)
    @given(h=st.integers(1, 12), w=st.integers(1, 12), channels=st.sampled_from([1, 3, 4]),
           seed=st.integers(0, 2 ** 32 - 1))
    def round_trip(h, w, channels, seed):
        shape = (h, w) if channels == 1 else (h, w, channels)
        arr = np.random.default_rng(seed).integers(0, 256, shape).astype(np.uint8)
        got = decode_png(encode_png(arr))
        assert got[:3] == (h, w, channels)
        assert np.frombuffer(got[3], np.uint8).reshape(shape).tolist() == arr.tolist()
        assert decode_png(encode_png(arr), pixels=False) == (h, w, channels, None)

    round_trip()


def test_images_leave_in_small_batches():
    rows = ({"data": bytes(1_000_000)} for _ in range(40))
    sizes = [b.nbytes for b in emit_bounded(rows, pa.schema([("data", pa.binary())]), lambda r: len(r["data"]))]
    assert sum(sizes) >= 40_000_000 and max(sizes) < 10_000_000


def test_rows_of_a_batch_are_not_all_copied_at_once():
    batch = pa.RecordBatch.from_pydict({"i": range(64), "content": [bytes(1_000_000)] * 64})
    tracemalloc.start()
    try:
        seen = [(i, len(content)) for content, i in iter_rows([batch], ["content", "i"])]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert seen == [(i, 1_000_000) for i in range(64)] and peak < 40_000_000

