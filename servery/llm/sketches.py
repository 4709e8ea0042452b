"""Parity sketches for detecting in constant time that two sets have a large symmetric difference.

Each element flips the sketch bit selected by its hash. Shared elements cancel out, so the Hamming distance between
two sketches is a lower bound on the size of the sets' symmetric difference.
"""

PARITY_COLUMNS = tuple(f"parity_{word_index}" for word_index in range(8))


def parity_aggregates(hash_expr: str) -> list[str]:
    """Return SQL aggregates that compute `PARITY_COLUMNS` from the hashes (`hash_expr`) of a set's distinct elements."""
    bit_expr = f"shiftleft(1L, int({hash_expr} & 63))"
    word_expr = f"shiftright({hash_expr}, 6) & {len(PARITY_COLUMNS) - 1}"
    return [
        f"bit_xor(IF(({word_expr}) = {n}, {bit_expr}, 0L)) AS {name}"
        for n, name in enumerate(PARITY_COLUMNS)
    ]


def intersection_upper_bound(a_size: str, b_size: str) -> str:
    """Return a SQL expression for an upper bound on the intersection size of the sets sketched in rows `a` and `b`."""
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in PARITY_COLUMNS
    )
    return f"shiftright(bigint({a_size}) + {b_size} - ({hamming_distance}), 1)"
