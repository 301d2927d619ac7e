"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over views named after the input tables
(``alpha_grid``, ``style_variants``, ``artwork_files``, ``rgba_images``). The
outside fill is a recursive CTE here: slow, but a direct statement of the rule,
so the bit-word plan can be checked against it. Tests run these queries on
DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

# Distinct rows of the valid images of the alpha grid.
VALID_PIXELS_CTE = """
d AS (SELECT DISTINCT image_id, icon_set, width, height, x, y, alpha FROM alpha_grid),
valid AS (
  SELECT image_id FROM d GROUP BY image_id
  HAVING count(DISTINCT (width, height)) = 1
     AND bool_and(x >= 0 AND x < width AND y >= 0 AND y < height)
     AND bool_and(alpha IS NOT NULL AND alpha BETWEEN 0 AND 255)
     AND count(*) = count(DISTINCT (x, y))
     AND count(*) = max(width)::BIGINT * max(height)
),
pixels AS (SELECT d.* FROM d JOIN valid USING (image_id))
"""

# Valid pixels with the outside flag, by a recursive border fill.
MASKED_CTE = (
    VALID_PIXELS_CTE
    + """,
reach(image_id, x, y) AS (
  SELECT image_id, x, y FROM pixels
  WHERE alpha = 0 AND (x IN (0, width - 1) OR y IN (0, height - 1))
  UNION
  SELECT p.image_id, p.x, p.y
  FROM reach r
  CROSS JOIN (VALUES (1, 0), (-1, 0), (0, 1), (0, -1)) AS dd(dx, dy)
  JOIN pixels p ON p.image_id = r.image_id AND p.x = r.x + dd.dx AND p.y = r.y + dd.dy
  WHERE p.alpha = 0
),
masked AS (
  SELECT p.*, r.x IS NOT NULL AS outside
  FROM pixels p LEFT JOIN reach r ON p.image_id = r.image_id AND p.x = r.x AND p.y = r.y
),
totals AS (
  SELECT image_id, min(icon_set) AS icon_set, any_value(width) AS width, any_value(height) AS height,
         count(*)::BIGINT AS pixels,
         count(*) FILTER (WHERE outside)::BIGINT AS outside,
         count(*) FILTER (WHERE alpha = 0 AND NOT outside)::BIGINT AS enclosed,
         count(*) FILTER (WHERE alpha BETWEEN 1 AND 95)::BIGINT AS faint,
         count(*) FILTER (WHERE alpha >= 96)::BIGINT AS outline
  FROM masked GROUP BY image_id
)
"""
)

OUTSIDE_MASK_SQL = "WITH RECURSIVE " + MASKED_CTE + "SELECT image_id, width, height, x, y, alpha, outside FROM masked"

ENCLOSED_PIXELS_SQL = "WITH RECURSIVE " + MASKED_CTE + "SELECT image_id, x, y FROM masked WHERE alpha = 0 AND NOT outside"

PIXEL_CLASS_TOTALS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + "SELECT image_id, width, height, pixels, outside, enclosed, faint, outline, pixels - outside AS opaque FROM totals"
)

OPAQUE_COUNTS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """SELECT t.image_id, v.variant, t.pixels - t.outside AS opaque,
       v.variant || ': ' || (t.pixels - t.outside) || ' opaque pixels, hotspot (12, 2)' AS summary
FROM totals t CROSS JOIN style_variants v"""
)

VARIANT_COLOUR_COUNTS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """SELECT t.image_id, v.variant, t.outside AS transparent,
       t.pixels - t.outside - CASE WHEN v.silhouette THEN 0 ELSE t.outline END AS white,
       CASE WHEN v.silhouette THEN 0 ELSE t.outline END::BIGINT AS black
FROM totals t CROSS JOIN style_variants v"""
)

LEAKY_OUTLINES_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + "SELECT image_id, icon_set, outline, outside FROM totals WHERE outline > 0 AND outside > 0 AND enclosed = 0"
)

DEGENERATE_CURSORS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """SELECT image_id, CASE WHEN outside = pixels THEN 'blank' ELSE 'solid' END AS kind
FROM totals WHERE outside = pixels OR outside = 0"""
)

HOTSPOT_PIXELS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """SELECT m.image_id, v.variant, m.alpha,
       CASE WHEN m.outside THEN 'transparent' WHEN v.silhouette OR m.alpha < 96 THEN 'white' ELSE 'black' END AS kind
FROM masked m CROSS JOIN style_variants v
WHERE m.width = 32 AND m.height = 32 AND m.x = 12 AND m.y = 2"""
)

# Cursor images whose hotspot (12, 2) is outside, with the nearest kept pixel
# (smallest squared distance, then smaller y, then smaller x) and its colour per style.
HOTSPOT_TRANSPARENT_CURSORS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """, cursors AS (SELECT * FROM masked WHERE width = 32 AND height = 32),
flagged AS (SELECT image_id FROM cursors WHERE x = 12 AND y = 2 AND outside),
ranked AS (
  SELECT c.image_id, c.x, c.y, c.alpha, (c.x - 12) * (c.x - 12) + (c.y - 2) * (c.y - 2) AS d,
         row_number() OVER (PARTITION BY c.image_id ORDER BY (c.x - 12) * (c.x - 12) + (c.y - 2) * (c.y - 2), c.y, c.x) AS rn
  FROM cursors c JOIN flagged USING (image_id)
  WHERE NOT c.outside
),
nearest AS (
  SELECT f.image_id, r.x, r.y, r.alpha, r.d
  FROM flagged f LEFT JOIN ranked r ON r.image_id = f.image_id AND r.rn = 1
)
SELECT n.image_id, t.icon_set, v.variant, n.x::INT AS nearest_x, n.y::INT AS nearest_y,
       sqrt(n.d) AS distance,
       CASE WHEN n.x IS NULL THEN NULL WHEN v.silhouette OR n.alpha < 96 THEN 'white' ELSE 'black' END AS nearest_kind
FROM nearest n JOIN totals t USING (image_id) CROSS JOIN style_variants v"""
)

PACK_MASK_ROWS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """SELECT m.image_id, v.variant, m.y,
       sum(CASE WHEN m.outside THEN (1::BIGINT << (31 - m.x)) ELSE 0 END)::BIGINT AS bits
FROM masked m CROSS JOIN style_variants v
WHERE m.width = 32 AND m.height = 32
GROUP BY m.image_id, v.variant, m.y"""
)

IDENTICAL_CURSOR_GROUPS_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """, signed AS (
  SELECT m.image_id, v.variant,
         string_agg(CASE WHEN m.outside THEN 't' WHEN v.silhouette OR m.alpha < 96 THEN 'w' ELSE 'b' END, ''
                    ORDER BY m.y, m.x) AS signature
  FROM masked m CROSS JOIN style_variants v
  WHERE m.width = 32 AND m.height = 32
  GROUP BY m.image_id, v.variant
), grouped AS (
  SELECT variant, signature, min(image_id) AS group_id, count(*)::BIGINT AS copies
  FROM signed GROUP BY variant, signature HAVING count(*) >= 2
)
SELECT s.image_id, s.variant, g.group_id, g.copies FROM signed s JOIN grouped g USING (variant, signature)"""
)

ALPHA_HISTOGRAM_SQL = (
    "WITH " + VALID_PIXELS_CTE + "SELECT icon_set, alpha, count(*)::BIGINT AS pixels FROM pixels GROUP BY icon_set, alpha"
)

SET_FILL_SUMMARY_SQL = (
    "WITH RECURSIVE "
    + MASKED_CTE
    + """, sets AS (SELECT DISTINCT icon_set, image_id FROM alpha_grid)
SELECT s.icon_set, count(*)::BIGINT AS images,
       count(*) FILTER (WHERE t.image_id IS NULL)::BIGINT AS invalid_images,
       coalesce(sum(t.pixels), 0)::BIGINT AS pixels, coalesce(sum(t.outside), 0)::BIGINT AS outside,
       coalesce(sum(t.enclosed), 0)::BIGINT AS enclosed, coalesce(sum(t.faint), 0)::BIGINT AS faint,
       coalesce(sum(t.outline), 0)::BIGINT AS outline, coalesce(sum(t.pixels - t.outside), 0)::BIGINT AS opaque
FROM sets s LEFT JOIN totals t USING (image_id)
GROUP BY s.icon_set"""
)

VALIDATE_ALPHA_GRID_SQL = """
WITH d AS (SELECT image_id, icon_set, width, height, x, y, alpha, count(*) AS n FROM alpha_grid GROUP BY ALL),
pos AS (SELECT image_id, x, y, count(*) AS held FROM d GROUP BY ALL),
img AS (
  SELECT image_id, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeated_rows,
         count(*) FILTER (WHERE NOT (x >= 0 AND x < width AND y >= 0 AND y < height))::BIGINT AS out_of_grid,
         count(*) FILTER (WHERE alpha IS NULL OR alpha < 0 OR alpha > 255)::BIGINT AS bad_alpha,
         count(DISTINCT (width, height))::BIGINT AS sizes,
         max(width)::BIGINT * max(height) AS cells,
         count(DISTINCT (x, y)) FILTER (WHERE x >= 0 AND x < width AND y >= 0 AND y < height) AS held_in
  FROM d GROUP BY image_id
),
conf AS (SELECT image_id, count(*) FILTER (WHERE held > 1)::BIGINT AS conflicts FROM pos GROUP BY image_id)
SELECT image_id, rows, repeated_rows, conflicts, greatest(cells - held_in, 0)::BIGINT AS missing,
       out_of_grid, bad_alpha, sizes,
       conflicts = 0 AND greatest(cells - held_in, 0) = 0 AND out_of_grid = 0 AND bad_alpha = 0 AND sizes = 1 AS valid
FROM img JOIN conf USING (image_id)
"""

SCAN_IMAGES_SQL = r"""
SELECT substr(path, 18) AS image_id, content FROM artwork_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^[^/]*\.png$')
"""

PNG_HEADERS_SQL = """
WITH h AS (SELECT path, hex(content) AS hx, octet_length(content) AS n FROM artwork_files)
SELECT path,
       ('0x' || substr(hx, 33, 8))::BIGINT AS width,
       ('0x' || substr(hx, 41, 8))::BIGINT AS height,
       ('0x' || substr(hx, 49, 2))::INTEGER AS bit_depth,
       ('0x' || substr(hx, 51, 2))::INTEGER AS colour_type,
       ('0x' || substr(hx, 57, 2))::INTEGER AS interlace
FROM h WHERE n >= 33 AND substr(hx, 1, 16) = '89504E470D0A1A0A' AND substr(hx, 17, 16) = '0000000D49484452'
"""

DUPLICATE_SOURCE_FILES_SQL = """
WITH f AS (SELECT path, content FROM artwork_files WHERE length > 0),
g AS (SELECT content, min(path) AS group_path, count(*)::BIGINT AS copies FROM f GROUP BY content HAVING count(*) > 1)
SELECT f.path, g.group_path, g.copies FROM f JOIN g USING (content)
"""

VALIDATE_RGBA_IMAGES_SQL = """
WITH d AS (SELECT image_id, icon_set, width, height, rgba, count(*) AS n FROM rgba_images GROUP BY ALL)
SELECT image_id, min(icon_set) AS icon_set, sum(n)::BIGINT AS copies,
       CASE WHEN count(*) > 1 THEN 'conflict'
            WHEN any_value(rgba) IS NULL THEN 'no_data'
            WHEN any_value(width) <= 0 OR any_value(height) <= 0 THEN 'empty'
            WHEN octet_length(any_value(rgba)) <> any_value(width)::BIGINT * any_value(height) * 4 THEN 'bad_length'
            ELSE 'ok' END AS status
FROM d GROUP BY image_id
"""

ALPHA_PIXELS_SQL = (
    "WITH ok AS (SELECT image_id FROM ("
    + VALIDATE_RGBA_IMAGES_SQL
    + """) WHERE status = 'ok'),
img AS (SELECT DISTINCT r.image_id, r.width, r.height, r.rgba::BIT AS bits FROM rgba_images r JOIN ok USING (image_id))
SELECT image_id, width, height, (p % width)::INTEGER AS x, (p // width)::INTEGER AS y,
       (get_bit(bits, ((4 * p + 3) * 8)::INTEGER) * 128 + get_bit(bits, ((4 * p + 3) * 8 + 1)::INTEGER) * 64
        + get_bit(bits, ((4 * p + 3) * 8 + 2)::INTEGER) * 32 + get_bit(bits, ((4 * p + 3) * 8 + 3)::INTEGER) * 16
        + get_bit(bits, ((4 * p + 3) * 8 + 4)::INTEGER) * 8 + get_bit(bits, ((4 * p + 3) * 8 + 5)::INTEGER) * 4
        + get_bit(bits, ((4 * p + 3) * 8 + 6)::INTEGER) * 2 + get_bit(bits, ((4 * p + 3) * 8 + 7)::INTEGER))::SMALLINT AS alpha
FROM img, generate_series(0, width * height - 1) AS g(p)"""
)
