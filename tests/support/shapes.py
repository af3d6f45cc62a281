"""Brute-force geometry helpers for validating results that have more than one correct form."""

import math

import numpy as np


def get_rings(geom):
    return (
        [
            [tuple(vertex) for vertex in ring]
            for part in geom["coordinates"]
            for ring in part
        ]
        if geom
        else []
    )


def count_vertices(geom):
    return sum(map(len, get_rings(geom)))


def distance_to_segment(point, start, end):
    dx = end[0] - start[0]
    dy = end[1] - start[1]
    px = point[0] - start[0]
    py = point[1] - start[1]
    t = min(max((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
    return math.hypot(px - t * dx, py - t * dy)


def is_span_within_tolerance(ring, first, last, tolerance):
    return all(
        distance_to_segment(vertex, ring[first], ring[last]) <= tolerance
        for vertex in ring[first + 1 : last]
    )


def find_retained_indices(original, simplified, tolerance):
    """Where the vertices of ``thinned`` stand in ``original``, such that all others are within the tolerance."""
    assert len(simplified) >= 4 and simplified[0] == original[0]
    paths = {0: [0]}
    for vertex in simplified[1:]:
        paths = {
            index: [*path, index]
            for last, path in paths.items()
            for index in range(last + 1, len(original))
            if original[index] == vertex
            and is_span_within_tolerance(original, last, index, tolerance)
        }
    assert len(original) - 1 in paths, "not a subsequence within the tolerance"
    return paths[len(original) - 1]


def assert_same_structure(original, transformed):
    assert (original is None) == (transformed is None)
    if original:
        assert transformed["type"] == original["type"]
        assert list(map(len, transformed["coordinates"])) == list(
            map(len, original["coordinates"])
        )


def recursive_simplify(line, tolerance):
    distances = [
        distance_to_segment(vertex, line[0], line[-1]) for vertex in line[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return [line[0], line[-1]]
    split = distances.index(max(distances)) + 1
    return recursive_simplify(line[: split + 1], tolerance)[:-1] + recursive_simplify(
        line[split:], tolerance
    )


def has_crossing_edges(rings):
    starts, ends = (
        np.array([vertex for ring in rings for vertex in ring[vertex_slice]])
        for vertex_slice in (slice(-1), slice(1, None))
    )

    def orientation(points):
        edge_vectors = (ends - starts)[:, None]
        offsets = points[None] - starts[:, None]
        return np.sign(
            edge_vectors[..., 0] * offsets[..., 1]
            - edge_vectors[..., 1] * offsets[..., 0]
        )

    straddles = orientation(starts) * orientation(ends) < 0
    return bool((straddles & straddles.T).any())


def ring_area(ring):
    x, y = ring[0]
    return (
        abs(
            sum(
                (a[0] - x) * (b[1] - y) - (b[0] - x) * (a[1] - y)
                for a, b in zip(ring, ring[1:])
            )
        )
        / 2
    )


def haversine_meters(point_a, point_b):
    (x1, y1), (x2, y2) = map(math.radians, point_a), map(math.radians, point_b)
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6371008.8 * math.asin(math.sqrt(haversine))


def connected_components(nodes, edges):
    """Return the connected components as a set of frozensets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))
