"""Hand-worked 32 x 32 rasters with their expected class counts.

Each case is an alpha expression over x and y (valid in Spark SQL and DuckDB)
and the expected (outside, enclosed, black, opaque) counts, worked out by hand
from the fill and classification rules.
"""

SQUARE = "greatest(abs(2*x-31), abs(2*y-31))"

CASES = {
    "blank": ("0", 1024, 0, 0, 0),
    "full": ("255", 0, 0, 1024, 1024),
    "ring": (f"if({SQUARE} = 15, 255, 0)", 768, 196, 60, 256),
    "leaky": (f"if({SQUARE} = 15 AND NOT (x = 15 AND y = 8), 255, 0)", 965, 0, 59, 59),
    "corner_gap": (f"if({SQUARE} = 15 AND NOT (x = 8 AND y = 8), 255, 0)", 769, 196, 59, 255),
    "faint": (f"if({SQUARE} = 15, 1, 0)", 768, 196, 0, 256),
    "threshold": ("if(y = 10 AND x IN (10, 11), 85 + x, 0)", 1022, 0, 1, 2),
    "nested": (f"if({SQUARE} IN (7, 15), 255, 0)", 768, 168, 88, 256),
    "frame": ("if(x IN (0, 31) OR y IN (0, 31), 255, 0)", 0, 900, 124, 1024),
    "wall": ("if(x = 16, 255, 0)", 992, 0, 32, 32),
    "dot": ("if(x = 0 AND y = 0, 1, 0)", 1023, 0, 0, 1),
    "snake": (
        "if((x = 0 AND y = 1) OR (x BETWEEN 1 AND 30 AND y BETWEEN 1 AND 29 AND "
        "(y % 2 = 1 OR (y % 4 = 2 AND x = 30) OR (y % 4 = 0 AND x = 1))), 0, 255)",
        465,
        0,
        559,
        559,
    ),
}


def grid_sql(size: int = 32) -> str:
    """Spark SQL building every case as an alpha grid (icon set 'hand')."""
    parts = []
    for name, (expr, *_rest) in CASES.items():
        parts.append(
            f"SELECT '{name}' AS image_id, 'hand' AS icon_set, {size} AS width, {size} AS height, "
            f"CAST(x AS INT) AS x, CAST(y AS INT) AS y, CAST({expr} AS SMALLINT) AS alpha "
            f"FROM (SELECT explode(sequence(0, {size - 1})) AS x) LATERAL VIEW explode(sequence(0, {size - 1})) g AS y"
        )
    return " UNION ALL ".join(parts)


def hand_grid(spark):
    return spark.sql(grid_sql())


VARIANTS_SQL = "SELECT * FROM VALUES ('white-outline', false), ('white-solid', true) AS t(variant, silhouette)"
