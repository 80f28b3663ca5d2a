"""Small hand-built graphs with their known answers.

Columns: edges, F1 (rows kept by the 50000 bound), J1 (walks), J2 (paths),
T1 (reduce-side counter), T2 (replicated counter), T3 (directed triangles).
"""

HUB = (
    [(i, 0) for i in range(1, 101)]
    + [(0, j) for j in range(101, 201)]
    + [(101, 1)]
)

TINY = {
    "empty": ([], 0, 0, 0, 0, 0, 0),
    "cycle": ([(1, 2), (2, 3), (3, 1)], 3, 3, 3, 3, 3, 1),
    "transitive": ([(1, 2), (2, 3), (1, 3)], 3, 1, 1, 0, 0, 0),
    "mutual": ([(1, 2), (2, 1)], 2, 2, 0, 0, 0, 0),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 4, 4, 4, 0, 0, 0),
    "both_orientations": ([(1, 2), (2, 3), (3, 1), (2, 1), (3, 2), (1, 3)], 6, 12, 6, 6, 6, 2),
    "shared_edge": ([(1, 2), (2, 3), (3, 1), (2, 4), (4, 1)], 5, 6, 6, 6, 6, 2),
    "duplicate_edge": ([(1, 2), (1, 2), (2, 3), (3, 1)], 4, 5, 5, 6, 5, 1),
    "self_loop": ([(1, 1)], 1, 1, 0, 0, 1, 0),
    "loop_and_mutual": ([(1, 1), (1, 2), (2, 1)], 3, 5, 2, 2, 4, 0),
    "filter_boundary": ([(1, 2), (2, 50000), (50000, 1), (2, 50001), (50001, 1)], 3, 3, 3, 3, 3, 1),
    "negative_ids": ([(-1, 0), (0, 1), (1, -1)], 3, 3, 3, 3, 3, 1),
    "complete": ([(a, b) for a in range(1, 5) for b in range(1, 5) if a != b], 12, 36, 24, 24, 24, 8),
    "hub": (HUB, 201, 10002, 10002, 3, 3, 1),
}
