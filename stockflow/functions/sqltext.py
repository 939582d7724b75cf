"""Small builders for the DuckDB statements that restate queries in SQL.

The statements serve as independent checks of the Spark jobs: they are
written set-at-a-time in plain SQL over views named like the raw tables.
"""

from __future__ import annotations


def exact_quotient(num: str, den: str, num_scale: int, den_scale: int, scale: int = 6) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, in exact integers.

    DuckDB divides decimals in floating point; this keeps the division in
    HUGEINT so ties round exactly. Null when ``den`` is 0.
    """
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    shift = scale + den_scale - num_scale
    if shift < 0:
        raise ValueError("scale too small for exact division")
    q = f"(sign({n}) * sign({d}) * ((abs({n}) * CAST({10 ** shift} AS HUGEINT) * 2 + abs({d})) // (2 * abs({d}))))"
    unit = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))" if scale > 0 else "1"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{scale})) END)"
