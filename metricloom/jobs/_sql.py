"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

from __future__ import annotations


def money_sql(expr: str) -> str:
    """Round half up to cents and type as DECIMAL(38,2)."""
    return f"CAST(ROUND({expr}, 2) AS DECIMAL(38,2))"


def exact_mean_sql(total: str, count: str) -> str:
    """Mean of a cents-valued total rounded half up to cents, by integer arithmetic."""
    cents = f"CAST(ABS({total}) * 100 AS HUGEINT)"
    q = f"((2 * {cents} + {count}) // (2 * {count}))"
    return (
        f"CASE WHEN {count} > 0 AND {total} IS NOT NULL THEN "
        f"CAST((CASE WHEN {total} < 0 THEN -{q} ELSE {q} END) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) END"
    )


NET = "l.l_extendedprice * (1 - l.l_discount)"
DISC = "l.l_extendedprice * l.l_discount"
