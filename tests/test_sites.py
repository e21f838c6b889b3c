"""Test nearest competitors and shared sites on synthetic stations against brute-force pairwise distances."""

import random
from collections import defaultdict

import numpy as np
import pytest

from mastline.analytics.sites import find_nearest_competitors, cluster_shared_sites
from mastline.sources.storage import create_literal_df
from tests.brute_force import pairwise_distances, label_components
from tests.compare import assert_same_rows

DEGREES_PER_METRE = 1 / 111_194.93


def layout() -> list[tuple]:
    rng = random.Random(4)

    def make_cluster(
        lat: float,
        lon: float,
        max_offset_metres: float,
        count: int,
        carriers: str = "ABC",
    ) -> list[tuple]:
        def sample_offset() -> float:
            return (
                rng.uniform(-max_offset_metres, max_offset_metres) * DEGREES_PER_METRE
            )

        return [
            (
                rng.choice(carriers),
                lat + sample_offset(),
                (lon + sample_offset() + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    points = [
        *make_cluster(-23.5, -46.6, 1500, 500),
        *make_cluster(-23.5, -46.6, 30, 300),
        *make_cluster(-23.505, -46.6, 200, 200, carriers="A"),
        *make_cluster(-23.51, -46.61, 0, 600),
        *make_cluster(5, 180, 300, 60),
        *((f"one mast {number}", 10.0, 10.0) for number in range(40)),
        *(
            ("AB"[step % 2], 1 + step * 49.9 * DEGREES_PER_METRE, 1.0)
            for step in range(200)
        ),
        *(
            ("AB"[step % 2], 2 + step * 50.1 * DEGREES_PER_METRE, 1.0)
            for step in range(20)
        ),
        *(
            (carrier, 3 + metres * DEGREES_PER_METRE, 1.0)
            for carrier, metres in [("A", 0), ("B", 999.9995), ("C", -1000.0005)]
        ),
        *(
            (
                rng.choice("AB"),
                90 - rng.choice([0, 20, 400]) * DEGREES_PER_METRE,
                rng.uniform(-180, 180),
            )
            for _ in range(40)
        ),
    ]
    return [
        (carrier, str(number), lat, lon)
        for number, (carrier, lat, lon) in enumerate(points)
    ]


STATIONS = layout()
STATION_KEYS = [station[:2] for station in STATIONS]
DISTANCES_METRES = pairwise_distances([station[2:] for station in STATIONS])


@pytest.fixture
def licences(spark):
    invalid_rows = [
        ("A", "zero", 0.0, 0.0),
        ("A", "far", 91.0, 1.0),
        ("A", "none", None, 1.0),
        (None, "1", 1.0, 1.0),
    ]
    return create_literal_df(
        spark,
        STATIONS * 2 + invalid_rows,
        "prestadora string, numero_estacao string, latitude double, longitude double",
    )


@pytest.mark.parametrize("leaf_size", [16, 5000])
def test_nearest_competitors_match_brute_force(licences, leaf_size):
    expected = []
    for station_key, distances in zip(STATION_KEYS, DISTANCES_METRES):
        competitors = [
            (
                round(distances[index] * 1000),
                *STATION_KEYS[index],
                float(distances[index]),
            )
            for index in np.flatnonzero(distances <= 1000)
            if STATION_KEYS[index][0] != station_key[0]
        ]
        expected.append(
            (*station_key, len(competitors), *min(competitors, default=[None] * 4)[1:])
        )
    assert_same_rows(find_nearest_competitors(licences, leaf_size=leaf_size), expected)


@pytest.mark.parametrize("leaf_size", [8, 5000])
def test_shared_sites_match_brute_force(licences, leaf_size):
    stations_by_site = defaultdict(list)
    for station_key, site_key in label_components(
        (STATION_KEYS[a], STATION_KEYS[b])
        for a, b in np.argwhere(DISTANCES_METRES <= 50)
    ).items():
        stations_by_site[site_key].append(station_key)
    expected = [
        (
            *station_key,
            *site_key,
            len(station_keys),
            len({carrier for carrier, _ in station_keys}),
        )
        for site_key, station_keys in stations_by_site.items()
        for station_key in station_keys
    ]
    assert_same_rows(cluster_shared_sites(licences, leaf_size=leaf_size), expected)
