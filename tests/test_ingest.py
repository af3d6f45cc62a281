"""Tests for raw file ingestion. The corrupt files are synthetic."""

import io
import json
import re
import zipfile
from pathlib import Path

import pytest
from tallymap.plans.ingest.map_files import deduplicate_sites, load_sites
from tallymap.sinks.versioned import read_current
from tallymap.sources.shapefiles import read_shapefiles
from tests.support import build
from tests.support.build import make_df
from tests.support.compare import collect_rows


def test_corrupt_shapefiles_do_not_fail_the_job(spark):
    shp = build.shp_bytes([[build.box(0, 0), build.box(2, 2)], None])
    dbf = build.dbf_bytes(["PRECINCT", "PLACE"], [("1", "Ash"), ("2", "Elm")])

    def make_corrupt_variants(content):
        flipped = [
            content[:i] + bytes([content[i] ^ 0xFF]) + content[i + 1 :]
            for i in range(len(content))
        ]
        return flipped + [content[:length] for length in range(len(content))]

    pairs = [(variant, dbf) for variant in make_corrupt_variants(shp)] + [
        (shp, variant) for variant in make_corrupt_variants(dbf)
    ]
    files = [
        (2 * county + index, county, f"precincts.{extension}", pair[index])
        for county, pair in enumerate(pairs)
        for index, extension in enumerate(("shp", "dbf"))
    ]
    shapes_df, errors_df = read_shapefiles(make_df(spark, "static_files", files))
    assert {row.county_id for row in shapes_df.collect() + errors_df.collect()} == set(
        range(len(pairs))
    )


def test_distinct_sites_with_shared_or_missing_ids_are_retained(spark, out):
    features = [
        build.site_feature(5, "HALL"),
        build.site_feature(5, "HALL"),
        build.site_feature(
            5.0, "BARN", geometry={"type": "Point", "coordinates": [1, 2, 30]}
        ),
        build.site_feature(None, "SHED", geometry={"type": "Point", "coordinates": []}),
    ]
    files_df = make_df(
        spark,
        "static_files",
        [(1, 1, "centers.geojson", build.collection_bytes(features))],
    )
    sites = {
        row["site_name"]: row
        for row in collect_rows(deduplicate_sites(load_sites(files_df, out)))
    }
    assert (
        sites["HALL"]["site_id"]
        == sites["BARN"]["site_id"]
        == 5
        < sites["SHED"]["site_id"]
    )
    assert (sites["BARN"]["geom"], sites["SHED"]["geom"]) == (build.point(1, 2), None)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda text: text + "}",
        lambda text: text.replace('"', "'"),
        lambda text: text[:-1],
    ],
)
def test_feature_collection_with_malformed_json_is_rejected(spark, out, spoil):
    text = json.dumps(
        {"features": [build.site_feature(1)], "type": "FeatureCollection"}
    )
    files = [
        (1, 1, "good.geojson", text.encode()),
        (2, 1, "bad.geojson", spoil(text).encode()),
    ]
    assert [
        row.file_id
        for row in load_sites(make_df(spark, "static_files", files), out).collect()
    ] == [1]


def test_only_valid_single_feature_lines_are_numbered(spark, out):
    first, skipped, second = (
        json.dumps(build.site_feature(site_id)) for site_id in (1, 9, 2)
    )
    collection = build.collection_bytes([build.site_feature(9)]).decode()
    lines = [
        first,
        f'{skipped},"x":1',
        collection,
        "",
        f"{skipped} {skipped}",
        f"[{skipped}]",
        "7",
        skipped.replace("9", "NaN"),
    ]
    files_df = make_df(
        spark,
        "static_files",
        [(1, 1, "centers.geojsonl", "\n".join([*lines, second]).encode())],
    )
    assert sorted(
        load_sites(files_df, out).select("feature_no", "site_id").collect()
    ) == [(1, 1), (2, 2)]
    assert sorted(
        row.line_no for row in read_current(spark, f"{out}/sites_skipped").collect()
    ) == [2, 3, 5, 6, 7, 8]
