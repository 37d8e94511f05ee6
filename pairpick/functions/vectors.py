"""SQL expression builders for arithmetic on short, fixed-length arrays.

Expressions are unrolled element by element so that they benefit from code generation, whereas
Spark interprets its higher-order array functions.
"""

from collections.abc import Callable


def array_expr(element_fn: Callable[[int], str], length: int) -> str:
    return f"array({', '.join(element_fn(i) for i in range(length))})"


def dot_product_expr(left: str, right: str, length: int) -> str:
    return f"({' + '.join(f'{left}[{i}] * {right}[{i}]' for i in range(length))})"
