"""The PNG reader against a per-byte encoder and Spark's own decoder, and hashing of listed paths."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from lumahash.runtime import checkpoint_root, materialize, temporary_tables
from lumahash.sources.sinks import path_exists


def test_temporary_tables_are_deleted(spark):
    kept = materialize(spark.range(3), "kept")
    with temporary_tables(spark):
        inner = materialize(spark.range(4), "inner").inputFiles()[0].rsplit("/", 1)[0]
        assert path_exists(spark, inner)
    assert not path_exists(spark, inner)
    assert kept.count() == 3 and path_exists(spark, checkpoint_root(spark))
