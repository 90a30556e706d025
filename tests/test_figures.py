"""Stored advisor figures stay equal to a full computation, whatever was loaded."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from advisorlake.operators import kpis
from advisorlake.plans import ingestion
from advisorlake.schemas import FACT_DATE_COLUMNS
from tests.conftest import data_dir, rows_of


def computed(wh):
    return rows_of(kpis.advisor_monthly(**{name: wh.table(name) for name in FACT_DATE_COLUMNS}).collect())


def test_figures_after_the_newest_reports(spark):
    wh, figures = ingestion.load_newest_with_figures(spark, data_dir("sf0.001"))
    assert rows_of(figures.table().collect()) == computed(wh)
