"""Time zone lookup tests. All polygons are synthetic and do not represent real borders."""

import random
from datetime import datetime
from fractions import Fraction

import pytest

from cohortcast.operators.zones import (
    materialize_event_zones,
    with_containing_zones,
    build_zone_grid,
)
from cohortcast.plans.audits import zone_offset_audit
from cohortcast.plans.events import (
    MissingOffsetError,
    localize_events,
    localize_events_exact,
)
from cohortcast.plans.features import token_features_with_hours
from cohortcast.sources.tables import create_small_df
from tests.odd_tables import OFFSETS, POLYGONS, make_box, make_ring
from tests.support import assert_rows_equal, frame, write_tables

NOON = datetime(2021, 11, 1, 12)


def contains(rings, x, y):
    """Return whether the polygon contains the point, applying the even-odd rule to every edge in exact arithmetic."""
    crossings = 0
    for ring in rings:
        points = [(Fraction(vertex["lon"]), Fraction(vertex["lat"])) for vertex in ring]
        for (x1, y1), (x2, y2) in zip(points, points[1:] + points[:1]):
            crossings += (y1 > y) != (y2 > y) and x1 + (Fraction(y) - y1) * (
                x2 - x1
            ) / (y2 - y1) > x
    return crossings % 2 == 1


@pytest.mark.parametrize("centre", [(0, 0), (172, 84)])
def test_grid_lookup_matches_brute_force_point_in_polygon(spark, centre):
    rng = random.Random(3)

    def make_random_ring():
        return make_ring(
            *[
                [coord + rng.randint(-12, 12) for coord in centre]
                for _ in range(rng.randint(3, 9))
            ]
        )

    polygons = [
        (i, f"zone{i}", [make_random_ring() for _ in range(1 + i % 3)])
        for i in range(6)
    ]
    # Integer coordinates put many points exactly on vertices, edges and cell boundaries, and some out of lon/lat range.
    points = [
        (float(centre[0] + x), float(centre[1] + y))
        for x in range(-13, 14)
        for y in range(-13, 14)
    ]
    grid_df = build_zone_grid(frame(spark, "zone_polygons", polygons))
    rows = with_containing_zones(
        create_small_df(spark, points, "longitude double, latitude double"), grid_df
    ).collect()
    assert len(rows) == len(points)
    for x, y, zones in rows:
        assert sorted(zones) == [
            name for _, name, rings in polygons if contains(rings, x, y)
        ]


def test_grid_cell_excludes_edges_entirely_to_its_west(spark):
    grid_df = build_zone_grid(
        frame(spark, "zone_polygons", [(1, "wide", [make_box(1, 0, 39, 1)])])
    ).where("band = 0")
    assert_rows_equal(
        grid_df.selectExpr("strip", "size(outlines[0].edges)"),
        [(0, 2), (1, 1), (2, 1), (3, 1), (4, 1)],
    )


def test_events_without_location_do_not_skew_non_broadcast_grid_join(salting_spark):
    events_df = frame(
        salting_spark,
        "device_events",
        [(i, i, "a", NOON, 0.0, 0.0) for i in range(300)],
    )
    event_zones_df = materialize_event_zones(
        events_df,
        frame(
            salting_spark, "zone_polygons", [(1, "around", [make_box(-1, -1, 1, 1)])]
        ),
    )
    rows_per_task = [
        count
        for _, count in event_zones_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 300 and max(rows_per_task) < 180


def test_missing_zone_offset_fails_write_but_not_audit(spark, tmp_path):
    events = [
        (1, 1, "a", NOON, 70.0, -75.0),
        (2, 2, "a", NOON, 0.0, 0.0),
        (3, 3, "a", NOON, 116.0, 40.0),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        device_events=events,
        zone_polygons=POLYGONS,
        zone_offsets=OFFSETS,
    )
    with pytest.raises(MissingOffsetError, match="Antarctica/Davis"):
        localize_events(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    audit_df = zone_offset_audit(spark, data_dir)
    assert_rows_equal(
        audit_df.where("offset_hours IS NULL"), [("Antarctica/Davis", None, 2, 1, 1, 0)]
    )
    assert_rows_equal(
        token_features_with_hours(spark, data_dir, ["local_hour"]),
        [("a", "local_hour:12", 1)],
    )


def test_unselected_overlapping_zone_does_not_require_offset(spark, tmp_path):
    polygons = [
        (1, "Asia/Shanghai", [make_box(0, 0, 9, 9)]),
        (2, "Asia/Urumqi", [make_box(0, 0, 9, 9)]),
    ]
    events = [(1, 1, "a", NOON, 5.0, 5.0)]
    data_dir = write_tables(
        spark,
        tmp_path,
        device_events=events,
        zone_polygons=polygons,
        zone_offsets=OFFSETS,
    )
    assert_rows_equal(
        localize_events(spark, data_dir).select("timezone", "local_hour"),
        [("Asia/Shanghai", 12)],
    )


def test_exact_local_time_handles_half_hour_offsets_and_dst(spark, tmp_path):
    events = [
        (1, 1, "kolkata", NOON, 77.0, 28.0),
        (2, 2, "summer", datetime(2021, 11, 7, 13, 30), -74.0, 40.0),
        (3, 3, "winter", datetime(2021, 11, 7, 14, 30), -74.0, 40.0),
        (4, 4, "mars", NOON, -145.0, -35.0),
        (5, 5, "nowhere", NOON, 0.0, 0.0),
    ]
    data_dir = write_tables(
        spark, tmp_path, device_events=events, zone_polygons=POLYGONS
    )
    assert_rows_equal(
        localize_events_exact(spark, data_dir).select("device_id", "local_ts"),
        [
            ("kolkata", datetime(2021, 11, 1, 9, 30)),
            ("summer", datetime(2021, 11, 7, 1, 30)),
            ("winter", datetime(2021, 11, 7, 1, 30)),
            ("mars", None),
            ("nowhere", NOON),
        ],
    )
