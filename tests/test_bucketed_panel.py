"""Tests for reassembling the feature table from co-bucketed sources."""

import shutil

import pyarrow.parquet as pq
import pytest
from terrapanel.bucketed_store import BucketedPanel
from terrapanel.errors import MissingInputError
from terrapanel.plans import assemble
from terrapanel.sources.folders import Folder
from tests.support import write_table


def test_reassemble_raises_on_empty_delivery_or_missing_sources(
    spark, tmp_path, out_dir
):
    with pytest.raises(MissingInputError, match="none of the raw"):
        assemble.reassemble_after_delivery(spark, str(tmp_path), out_dir)
    with pytest.raises(MissingInputError, match="Neither delivered nor stored"):
        assemble.reassemble_after_delivery(
            spark, write_table(tmp_path, "disaster_alerts", []), out_dir
        )


def test_assemble_raises_on_empty_panel(spark, out_dir):
    with pytest.raises(MissingInputError):
        BucketedPanel(Folder(spark, out_dir)).assemble()
