"""Vector codes against plain Python integers."""

import hashlib
import random

import numpy as np

from tillroll.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def plain_codes(vectors):
    """Codes, errors and final codebooks of ``{vec_id: floats}``, all distances compared."""
    width = len(next(iter(vectors.values()))) // 8
    parts = {v: [[int(4096 * x // 1) for x in vector[p * width : (p + 1) * width]] for p in range(8)] for v, vector in vectors.items()}
    books = [[parts[v][p] for v in sorted(parts)[:16]] for p in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, entry), i) for i, entry in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for v in parts:
                held[nearest(parts[v][p], book)[1]].append(parts[v][p])
            books[p] = [[sum(x) // len(rows) for x in zip(*rows)] if rows else entry for rows, entry in zip(held, book)]
    found = {v: [nearest(parts[v][p], books[p]) for p in range(8)] for v in parts}
    return {v: ("".join(f"{i:02x}" for _, i in x), sum(d for d, _ in x)) for v, x in found.items()}, books


def test_search_equals_comparing_all():
    rng = np.random.default_rng(2)
    for spread in (3, 50):  # the small spread makes many ties and equal entries
        points, entries = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (40, 3))
        distances = ((points[:, None] - entries[None]) ** 2).sum(2)
        best, nearest = vector_codes.orchard_search(points, entries)
        assert (best == distances.argmin(1)).all() and (nearest == distances.min(1)).all()
