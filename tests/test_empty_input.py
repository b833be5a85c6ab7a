"""On empty input, reports keep their structure, tables are empty and forecasts raise an error."""

import pytest

from tests import made_up
from tillroll.errors import ValidationError
from tillroll.plans.catalog import QUERIES


def test_forecast_report_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValidationError):
        QUERIES["forecast_report"](spark, made_up.write_tables(tmp_path))
