"""Pixel kernels for image tables, applied on Arrow batches.

Images are rows ``(height, width, channels, data)`` with ``data`` the
row-major height x width x channels bytes.  Geometry (scale factors, margins,
random draws, quadrilaterals) is computed with Spark column expressions first;
these NumPy kernels only move pixels, one image at a time inside
``mapInPandas``, so the work is spread over partitions.

Resampling is separable: ``out = R_h @ img @ R_w^T`` per channel, with
area-overlap weights for shrinking and cubic-convolution weights for
enlarging.  The results follow these mathematical definitions; they are not
bit-identical to any particular imaging library.
"""

from __future__ import annotations

import numpy as np


def decode(data: bytes, height: int, width: int, channels: int, bgr: bool) -> np.ndarray:
    img = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    return img[:, :, ::-1] if bgr and channels == 3 else img


def area_matrix(src: int, dst: int) -> np.ndarray:
    """dst x src weights: output cell i averages the input interval it covers."""
    scale = src / dst
    m = np.zeros((dst, src))
    for i in range(dst):
        lo, hi = i * scale, (i + 1) * scale
        j0, j1 = int(np.floor(lo)), int(np.ceil(hi))
        for j in range(j0, min(j1, src)):
            m[i, j] = max(0.0, min(hi, j + 1) - max(lo, j))
        m[i] /= m[i].sum()
    return m


def cubic_matrix(src: int, dst: int, a: float = -0.75) -> np.ndarray:
    """dst x src cubic-convolution weights with pixel-centre alignment and edge clamping."""
    def kernel(x):
        x = abs(x)
        if x <= 1:
            return (a + 2) * x ** 3 - (a + 3) * x ** 2 + 1
        if x < 2:
            return a * x ** 3 - 5 * a * x ** 2 + 8 * a * x - 4 * a
        return 0.0

    m = np.zeros((dst, src))
    scale = src / dst
    for i in range(dst):
        c = (i + 0.5) * scale - 0.5
        base = int(np.floor(c))
        for k in range(base - 1, base + 3):
            m[i, min(max(k, 0), src - 1)] += kernel(c - k)
    return m


def resample_matrix(src: int, dst: int) -> np.ndarray:
    return area_matrix(src, dst) if dst <= src else cubic_matrix(src, dst)


def resize(img: np.ndarray, new_h: int, new_w: int) -> np.ndarray:
    """Separable resize of an H x W x C image to new_h x new_w (float result)."""
    rh = resample_matrix(img.shape[0], new_h)
    rw = resample_matrix(img.shape[1], new_w)
    x = img.astype(np.float64)
    rows = np.tensordot(rh, x, axes=(1, 0))           # new_h x W x C
    return np.tensordot(rows, rw, axes=(1, 1)).transpose(0, 2, 1)


def bilinear_sample(img: np.ndarray, xs: np.ndarray, ys: np.ndarray, border: float) -> np.ndarray:
    """Sample an H x W x C float image at (xs, ys); points outside take ``border``."""
    h, w, c = img.shape
    x0 = np.floor(xs).astype(int)
    y0 = np.floor(ys).astype(int)
    fx, fy = xs - x0, ys - y0
    out = np.zeros(xs.shape + (c,))
    for dy, wy in ((0, 1 - fy), (1, fy)):
        for dx, wx in ((0, 1 - fx), (1, fx)):
            yy, xx = y0 + dy, x0 + dx
            inside = (yy >= 0) & (yy < h) & (xx >= 0) & (xx < w)
            vals = np.where(inside[..., None], img[np.clip(yy, 0, h - 1), np.clip(xx, 0, w - 1)], border)
            out += (wy * wx)[..., None] * vals
    return out


def affine_warp(img: np.ndarray, angle_deg: float, scale: float, tx: float, ty: float,
                flip: bool, border: float) -> np.ndarray:
    """Optional horizontal mirror, then rotation/scale about the centre and a shift.

    Uses the same forward map as the landmark points, inverted per output pixel.
    """
    h, w, _ = img.shape
    if flip:
        img = img[:, ::-1]
    cx, cy = w / 2.0, h / 2.0
    t = np.radians(angle_deg)
    a, b = scale * np.cos(t), scale * np.sin(t)
    fwd = np.array([[a, b, (1 - a) * cx - b * cy + tx], [-b, a, b * cx + (1 - a) * cy + ty], [0, 0, 1]])
    inv = np.linalg.inv(fwd)
    ys, xs = np.mgrid[0:h, 0:w].astype(float)
    sx = inv[0, 0] * xs + inv[0, 1] * ys + inv[0, 2]
    sy = inv[1, 0] * xs + inv[1, 1] * ys + inv[1, 2]
    return bilinear_sample(img.astype(float), sx, sy, border)


def perspective_matrix(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """3 x 3 homography mapping four ``src`` points onto four ``dst`` points."""
    rows, rhs = [], []
    for (x, y), (u, v) in zip(src, dst):
        rows.append([x, y, 1, 0, 0, 0, -u * x, -u * y])
        rows.append([0, 0, 0, x, y, 1, -v * x, -v * y])
        rhs += [u, v]
    sol = np.linalg.solve(np.array(rows, float), np.array(rhs, float))
    return np.append(sol, 1.0).reshape(3, 3)


def perspective_crop(img: np.ndarray, corners: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Warp the quadrilateral [tl, tr, br, bl] onto an out_w x out_h rectangle."""
    dst = np.array([[0, 0], [out_w - 1, 0], [out_w - 1, out_h - 1], [0, out_h - 1]], float)
    inv = np.linalg.inv(perspective_matrix(np.asarray(corners, float), dst))
    ys, xs = np.mgrid[0:out_h, 0:out_w].astype(float)
    den = inv[2, 0] * xs + inv[2, 1] * ys + inv[2, 2]
    sx = (inv[0, 0] * xs + inv[0, 1] * ys + inv[0, 2]) / den
    sy = (inv[1, 0] * xs + inv[1, 1] * ys + inv[1, 2]) / den
    return bilinear_sample(img.astype(float), sx, sy, 0.0)


def normalise_chw(img: np.ndarray) -> np.ndarray:
    """H x W x C values 0..255 to C x H x W float32 ``(v/255 - 0.5)/0.5``."""
    return ((img.astype(np.float32) / 255.0 - 0.5) / 0.5).transpose(2, 0, 1).copy()
