"""Exact overlap area of two polygons with holes, as a small per-pair helper.

Used only on candidate pairs of shapes whose bounding boxes share a grid cell,
so each call sees two shapes and never a whole table.
"""

import numpy as np


def _open_ccw(xs, ys):
    pts = np.column_stack([np.asarray(xs, dtype=float), np.asarray(ys, dtype=float)])
    if len(pts) > 1 and np.array_equal(pts[0], pts[-1]):
        pts = pts[:-1]
    if len(pts) > 1:
        keep = np.any(pts != np.roll(pts, 1, axis=0), axis=1)
        pts = pts[keep]
    if len(pts) < 3:
        return None
    if _twice_area(pts) < 0:
        pts = pts[::-1]
    return pts


def _twice_area(pts):
    x, y = pts[:, 0], pts[:, 1]
    return float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def _cross(u, v):
    return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]


def _inside(m, c, d):
    cond = (c[:, 1] > m[1]) != (d[:, 1] > m[1])
    dy = d[:, 1] - c[:, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = c[:, 0] + (m[1] - c[:, 1]) * (d[:, 0] - c[:, 0]) / np.where(dy == 0, 1.0, dy)
    return np.count_nonzero(cond & (m[0] < xint)) % 2 == 1


def _boundary_part(A, B, keep_shared, eps):
    """Boundary integral of the parts of A's boundary that bound the intersection."""
    a = A
    r = np.roll(A, -1, axis=0) - A
    c = B
    d = np.roll(B, -1, axis=0)
    s = d - c
    slen = np.sqrt(np.sum(s * s, axis=1))
    total = 0.0
    for i in range(len(a)):
        ai, ri = a[i], r[i]
        rlen = float(np.sqrt(ri @ ri))
        if rlen == 0.0:
            continue
        ca = c - ai
        denom = _cross(ri, s)
        proper = np.abs(denom) > 1e-12 * rlen * slen
        safe = np.where(proper, denom, 1.0)
        t = _cross(ca, s) / safe
        u = _cross(ca, ri) / safe
        hit = proper & (t >= -1e-12) & (t <= 1 + 1e-12) & (u >= -1e-12) & (u <= 1 + 1e-12)
        ts = [0.0, 1.0, *np.clip(t[hit], 0.0, 1.0)]
        collinear = ~proper & (np.abs(_cross(ca, ri)) / rlen < eps)
        if collinear.any():
            tc = (ca[collinear] @ ri) / (rlen * rlen)
            td = ((d[collinear] - ai) @ ri) / (rlen * rlen)
            ts.extend(np.clip(np.concatenate([tc, td]), 0.0, 1.0))
        ts = np.unique(np.asarray(ts))
        for t0, t1 in zip(ts[:-1], ts[1:]):
            if t1 - t0 <= 1e-12:
                continue
            p0 = ai + t0 * ri
            p1 = ai + t1 * ri
            m = (p0 + p1) / 2
            mc = m - c
            w = np.sum(mc * s, axis=1) / np.where(slen == 0, 1.0, slen * slen)
            dist = np.abs(_cross(mc, s)) / np.where(slen == 0, 1.0, slen)
            on = (slen > 0) & (w >= 0) & (w <= 1) & (dist < eps)
            if on.any():
                if keep_shared and np.any(s[on] @ ri > 0):
                    total += 0.5 * float(_cross(p0, p1))
                continue
            if _inside(m, c, d):
                total += 0.5 * float(_cross(p0, p1))
    return total


def simple_overlap_area(P, Q, eps):
    """Area of the intersection of two simple counter-clockwise polygons."""
    if P is None or Q is None:
        return 0.0
    return _boundary_part(P, Q, True, eps) + _boundary_part(Q, P, False, eps)


def polygon_overlap_fraction(a_xs, a_ys, b_xs, b_ys) -> float:
    """Overlap area of two polygons (outer ring first, then holes) over the smaller area.

    The indicator of a polygon is its outer ring's minus its holes', so the
    intersection area is the signed sum of ring-by-ring intersection areas.
    """
    origin = np.array([float(np.min(a_xs[0])), float(np.min(a_ys[0]))])
    A = [_open_ccw(np.asarray(x) - origin[0], np.asarray(y) - origin[1]) for x, y in zip(a_xs, a_ys)]
    B = [_open_ccw(np.asarray(x) - origin[0], np.asarray(y) - origin[1]) for x, y in zip(b_xs, b_ys)]
    if not A or not B or A[0] is None or B[0] is None:
        return 0.0
    extent = max(float(np.ptp(A[0], axis=0).max()), float(np.ptp(B[0], axis=0).max()), 1e-300)
    eps = 1e-9 * extent

    def area(rings):
        return abs(_twice_area(rings[0])) / 2 - sum(abs(_twice_area(h)) / 2 for h in rings[1:] if h is not None)

    total = 0.0
    for i, ra in enumerate(A):
        for j, rb in enumerate(B):
            if ra is None or rb is None:
                continue
            sign = (1 if i == 0 else -1) * (1 if j == 0 else -1)
            total += sign * simple_overlap_area(ra, rb, eps)
    smaller = min(area(A), area(B))
    if smaller <= 0:
        return 0.0
    return max(0.0, total) / smaller


def _segments(parts, origin):
    """Non-vertical edges of all rings as x0, y0, x1, y1 (x0 < x1), with the number of each edge's ring."""
    rows, numbers, rings = [], [], []
    for part, polygon in enumerate(parts):
        for place, ring in enumerate(polygon):
            pts = np.asarray(ring, dtype=float).reshape(-1, 2) - origin
            nxt = np.roll(pts, -1, axis=0)
            edges = np.hstack([pts, nxt])
            back = edges[:, 0] > edges[:, 2]
            edges[back] = edges[back][:, [2, 3, 0, 1]]
            edges = edges[edges[:, 0] < edges[:, 2]]
            rows.append(edges)
            numbers.append(np.full(len(edges), len(rings)))
            rings.append((part, place > 0))
    return np.concatenate(rows or [np.zeros((0, 4))]), np.concatenate(numbers or [np.zeros(0, int)]), rings


def _crossings(edges):
    """The x at which two edges cross between their ends."""
    slope = (edges[:, 3] - edges[:, 1]) / (edges[:, 2] - edges[:, 0])
    level = edges[:, 1] - slope * edges[:, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        x = (level[None, :] - level[:, None]) / (slope[:, None] - slope[None, :])
    first = np.maximum(edges[:, None, 0], edges[None, :, 0])
    last = np.minimum(edges[:, None, 2], edges[None, :, 2])
    return x[(x > first) & (x < last)]


def _covered(crossed, rings):
    """Whether each gap lies in any polygon: within its outer ring, but in none of its holes."""
    found = np.zeros(crossed.shape[0], bool)
    for part in {p for p, _ in rings}:
        own = [(i, hole) for i, (p, hole) in enumerate(rings) if p == part]
        outer = np.any([crossed[:, i] for i, hole in own if not hole], axis=0)
        holes = [crossed[:, i] for i, hole in own if hole]
        found |= outer & ~np.any(holes, axis=0) if holes else outer
    return found


def region_overlap_area(a_parts, b_parts) -> float:
    """Area that two regions share, each the union of polygons (outer ring first, then holes).

    A ring is a list of (x, y); its direction doesn't matter, and parts of one region may overlap.
    The plane is cut into upright strips at every corner and crossing. Within a strip no edges
    cross, so the shared area is a sum of trapezoids between neighbouring edges.
    """
    corners = [p for part in (*a_parts, *b_parts) for ring in part for p in ring]
    if not corners:
        return 0.0
    origin = np.min(np.asarray(corners, dtype=float), axis=0)
    (a, a_number, a_rings), (b, b_number, b_rings) = _segments(a_parts, origin), _segments(b_parts, origin)
    if not len(a) or not len(b):
        return 0.0
    edges = np.concatenate([a, b])
    number = np.concatenate([a_number, b_number + len(a_rings)])
    cuts = np.unique(np.concatenate([edges[:, 0], edges[:, 2], _crossings(edges)]))
    first, last = max(a[:, 0].min(), b[:, 0].min()), min(a[:, 2].max(), b[:, 2].max())
    total = 0.0
    for left, right in zip(cuts[:-1], cuts[1:]):
        middle = (left + right) / 2
        if not first < middle < last:
            continue
        here = np.flatnonzero((edges[:, 0] < middle) & (edges[:, 2] > middle))
        part = edges[here]
        height = part[:, 1] + (middle - part[:, 0]) * (part[:, 3] - part[:, 1]) / (part[:, 2] - part[:, 0])
        order = np.argsort(height)
        passed = np.zeros((len(here), len(a_rings) + len(b_rings)), int)
        passed[np.arange(len(here)), number[here[order]]] = 1
        crossed = np.cumsum(passed, axis=0)[:-1] % 2 == 1
        shared = _covered(crossed[:, :len(a_rings)], a_rings) & _covered(crossed[:, len(a_rings):], b_rings)
        total += (right - left) * float(np.diff(height[order])[shared].sum())
    return total
