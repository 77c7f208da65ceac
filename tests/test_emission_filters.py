"""Each filter of the emissions export keeps the rides it names; the rides are made up."""

from __future__ import annotations

import pytest

from ridepulse.operators import emissions

RIDES = [
    ("centre", "2026-03-16 00:00:00", "electric", "LOW", 40.41, -3.70),
    ("office", "2026-03-16 23:59:59", "gas", None, 40.44, -3.67),
    ("both", "2026-03-17 12:00:00", "hybrid", "HIGH", 40.43, -3.68),
    ("plane", "2026-03-18 12:00:00", "gas", "LOW", 40.50, -3.54),
    ("far", "2026-03-19 12:00:00", "electric", "HIGH", 40.60, -3.70),
    ("nowhere", "2026-03-20 12:00:00", "gas", "LOW", None, -3.70),
]
EVERY = {r[0] for r in RIDES}


@pytest.mark.parametrize("filters, kept", [
    ({}, EVERY),
    ({"date_range": ("2026-03-17", "All")}, EVERY - {"centre", "office"}),
    ({"date_range": ("All", "2026-03-16")}, {"centre", "office"}),
    ({"date_range": ("2026-03-17", "2026-03-18")}, {"both", "plane"}),
    ({"powertrain": "electric"}, {"centre", "far"}),
    ({"traffic_level": "HIGH"}, {"both", "far"}),
    ({"traffic_level": "Unknown"}, {"office"}),
    ({"area": "Downtown"}, {"centre", "both"}),
    ({"area": "Business District"}, {"office", "both"}),
    ({"area": "Airport"}, {"plane"}),
    ({"area": "Suburbs"}, {"far"}),
    ({"powertrain": "gas", "traffic_level": "LOW", "area": "Airport"}, {"plane"}),
])
def test_export_keeps_what_the_filters_name(spark, tmp_path, filters, kept):
    rows = spark.createDataFrame(RIDES, "ride_id string, t string, vehicle_emissions_type string, traffic_level string, pickup_latitude double, pickup_longitude double")
    em = rows.selectExpr("*", "cast(t as timestamp) as timestamp", "12.5D as total_emissions")
    back = emissions.export_emissions_csv(em, str(tmp_path / "export"), **filters)
    assert back.columns == emissions.EXPORT_COLUMNS
    assert {r.ride_id for r in back.collect()} == kept and back.count() == len(kept)
