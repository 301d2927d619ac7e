"""The asset sink: one file per asset, distinct folders, byte-identical reruns."""

import os

import pandas as pd
import pytest

from glyphmill.plans import builds

SCHEMA = "image_id string, file_name string, content binary"


def listing(root):
    out = {}
    for folder, _dirs, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            out[os.path.relpath(path, root)] = open(path, "rb").read()
    return out


def test_builds_refuse_a_uri_before_any_work(spark, scratch):
    for job in (builds.build_cursor_assets, builds.build_cursor_assets_quarantined):
        with pytest.raises(ValueError, match="mounted folder"):
            job(spark, f"{scratch}/no-tables", out_dir="hdfs://host/out")
