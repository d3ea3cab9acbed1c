"""Small example graphs with hand-computed results. All people are fictional."""

# Maximum value propagation: (id, value) vertices and (src, dst, weight) edges.
VALUES = [(1, 9), (2, 1), (3, 6), (4, 8)]
VALUE_EDGES = [(1, 2, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (3, 1, 1)]

# A road network where the first paths found to D and F are not the lowest-cost ones.
TOWNS = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
ROADS = [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3), (5, 4, 4), (4, 6, 11)]
ROAD_TREE = {
    1: (0, 0, None),
    2: (4, 1, 1),
    3: (2, 1, 1),
    4: (9, 3, 5),
    5: (5, 2, 3),
    6: (20, 4, 4),
}

# A social graph where g is an isolated vertex.
PERSONS = [
    ("a", "Alice", 34),
    ("b", "Bob", 36),
    ("c", "Charlie", 30),
    ("d", "David", 29),
    ("e", "Esther", 32),
    ("f", "Fanny", 36),
    ("g", "Gabby", 60),
]
TIES = [
    ("a", "b", "friend"),
    ("b", "c", "follow"),
    ("c", "b", "follow"),
    ("f", "c", "follow"),
    ("e", "f", "follow"),
    ("e", "d", "friend"),
    ("d", "a", "friend"),
    ("a", "e", "friend"),
]

# Article files with parallel links, a self-loop, a sink, an isolated article and a dangling link.
ARTICLES_TSV = '1\tAlpha\n2\tBeta\twith tab\n3\t"Quoted" title\n4\t\n5\tÉpsilon\n'
LINKS_TSV = "1\t2\n1\t2\n1\t3\n2\t3\n3\t1\n3\t3\n3\t4\n1\t99\n"
ARTICLE_RANKS = {
    "3": 2.002464,
    "1": 0.917175,
    "4": 0.917175,
    "2": 0.865055,
    "5": 0.298130,
}
