"""Spark jobs against their reference SQL on DuckDB, on the small and the odd tables."""

import os

import duckdb
import pytest

from glyphmill.plans import builds, grid, oracles

CASES = {
    "validate_alpha_grid": (grid.validate_alpha_grid, oracles.VALIDATE_ALPHA_GRID_SQL),
    "outside_mask": (grid.outside_mask, oracles.OUTSIDE_MASK_SQL),
    "enclosed_pixels": (grid.enclosed_pixels, oracles.ENCLOSED_PIXELS_SQL),
    "opaque_counts": (grid.opaque_counts, oracles.OPAQUE_COUNTS_SQL),
    "pixel_class_totals": (grid.pixel_class_totals, oracles.PIXEL_CLASS_TOTALS_SQL),
    "variant_colour_counts": (grid.variant_colour_counts, oracles.VARIANT_COLOUR_COUNTS_SQL),
    "leaky_outlines": (grid.leaky_outlines, oracles.LEAKY_OUTLINES_SQL),
    "degenerate_cursors": (grid.degenerate_cursors, oracles.DEGENERATE_CURSORS_SQL),
    "hotspot_pixels": (grid.hotspot_pixels, oracles.HOTSPOT_PIXELS_SQL),
    "hotspot_transparent_cursors": (grid.hotspot_transparent_cursors, oracles.HOTSPOT_TRANSPARENT_CURSORS_SQL),
    "alpha_histogram": (grid.alpha_histogram, oracles.ALPHA_HISTOGRAM_SQL),
    "set_fill_summary": (grid.set_fill_summary, oracles.SET_FILL_SUMMARY_SQL),
    "pack_mask_rows": (grid.pack_mask_rows, oracles.PACK_MASK_ROWS_SQL),
    "identical_cursor_groups": (grid.identical_cursor_groups, oracles.IDENTICAL_CURSOR_GROUPS_SQL),
    "scan_images": (builds.scan_images, oracles.SCAN_IMAGES_SQL),
    "png_headers": (builds.png_headers, oracles.PNG_HEADERS_SQL),
    "duplicate_source_files": (builds.duplicate_source_files, oracles.DUPLICATE_SOURCE_FILES_SQL),
    "validate_rgba_images": (builds.validate_rgba_images, oracles.VALIDATE_RGBA_IMAGES_SQL),
    "alpha_pixels": (builds.alpha_pixels, oracles.ALPHA_PIXELS_SQL),
}


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    return value


def _duck(folder):
    con = duckdb.connect()
    for table in ("alpha_grid", "style_variants", "artwork_files", "rgba_images"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    job, sql = CASES[name]
    df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    rel = _duck(folder).sql(sql)
    want = sorted((tuple(_norm(v) for v in row) for row in rel.select(*[f'"{c}"' for c in df.columns]).fetchall()), key=repr)
    assert got == want
