"""SGP4/SDP4 against published vectors, physical checks and batch independence."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from orbitkit.operators import sgp4_kernel as K

MU = 398600.8


def jd(yy: int, day: float) -> float:
    year = 1900 + yy if yy >= 57 else 2000 + yy
    unix = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    return unix / 86400 + 2440587.5 + day - 1


# Published test cases (Vallado et al. 2006): epoch, bstar, e, argp, i, M, n, raan; then minutes and r, v.
VECTORS = [
    ("00005", jd(0, 179.78495062), 0.28098e-4, 0.1859667, 331.7664, 34.2682, 19.3264, 10.82419157, 348.7242,
     [(0.0, [7022.46529266, -1400.08296755, 0.03995155], [1.893841015, 6.405893759, 4.534807250]),
      (360.0, [-7154.03120202, -3783.17682504, -3536.19412294], [4.741887409, -4.151817765, -2.093935425])]),
    ("88888", jd(80, 275.98708465), 0.66816e-4, 0.0086731, 52.6988, 72.8435, 110.5714, 16.05824518, 115.9689,
     [(0.0, [2328.96975262, -5995.22051338, 1719.97297192], [2.912073281, -0.983417956, -7.090816210])]),
    ("11801", jd(80, 230.29629788), 0.14311e-1, 0.7318036, 47.4722, 46.7916, 10.4117, 2.28537848, 230.4354,
     [(0.0, [7473.37102491, 428.94748312, 5828.74846783], [5.107155391, 6.444680305, -0.186133297])]),
]

# Published positions of resonant deep-space orbits: half a day and a day per revolution.
RESONANT = [
    ("08195", jd(6, 176.33215444), 0.11873e-3, 0.6877146, 264.7651, 64.1586, 20.2257, 2.00491383, 279.0717,
     [(0.0, [2349.89483350, -14785.93811562, 0.02119378]), (120.0, [15223.91713658, -17852.95881713, 25280.39558224])]),
    ("28626", jd(6, 176.46683397), 0.1e-3, 0.0000335, 13.7918, 0.0019, 55.6504, 1.00270176, 286.9433,
     [(0.0, [42080.71852213, -2646.86387436, 0.81851294])]),
]


def _run(elems, minutes):
    k = len(minutes)
    s = K.sgp4_init(*[[e] * k for e in elems])
    return K.sgp4_propagate(s, np.asarray(minutes, float))


@pytest.mark.parametrize("case", VECTORS, ids=[v[0] for v in VECTORS])
def test_published_vectors(case):
    _, *elems, checks = case
    r, v, err = _run(elems, [c[0] for c in checks])
    for i, (_, rr, vv) in enumerate(checks):
        assert err[i] == 0
        assert np.linalg.norm(r[i] - rr) < 1e-3  # 1 m
        assert np.linalg.norm(v[i] - vv) < 1e-6  # 1 mm/s


def _orbit(n_rev_day, e, incl, bstar=1e-5):
    return [jd(23, 365.0), bstar, e, 30.0, incl, 40.0, n_rev_day, 50.0]


@pytest.mark.parametrize(
    "elems",
    [_orbit(15.5, 0.001, 51.6), _orbit(1.0027, 0.0002, 0.05), _orbit(2.006, 0.72, 63.4), _orbit(2.0056, 0.01, 55.0), _orbit(14.2, 0.0, 98.0)],
    ids=["leo", "geo", "molniya", "gps", "circular-sso"],
)
def test_physics(elems):
    minutes = np.arange(0, 1440.0 * 3, 60.0)
    r, v, err = _run(elems, minutes)
    assert (err == 0).all()
    n = elems[6] * 2 * np.pi / 86400.0
    a = (MU / n**2) ** (1 / 3)
    e = elems[2]
    rad = np.linalg.norm(r, axis=1)
    assert (rad > a * (1 - e) - 50).all() and (rad < a * (1 + e) + 50).all()
    speed = np.linalg.norm(v, axis=1)
    vis_viva = np.sqrt(MU * (2 / rad - 1 / a))
    assert np.allclose(speed, vis_viva, rtol=0.01)
    # Velocity agrees with a central difference of positions.
    h = 1.0 / 60.0
    rp, _, _ = _run(elems, minutes + h)
    rm, _, _ = _run(elems, minutes - h)
    fd = (rp - rm) / (2 * h * 60.0)
    assert np.allclose(fd, v, atol=1e-3)


def test_rows_are_independent_of_batch_mates():
    deep = _orbit(1.0027, 0.0002, 0.05)
    near = _orbit(15.5, 0.001, 51.6)
    minutes = [10000.0]
    alone, _, _ = _run(deep, minutes)
    mixed_elems = [[d, n] for d, n in zip(deep, near)]
    s = K.sgp4_init(*mixed_elems)
    mixed, _, _ = K.sgp4_propagate(s, np.array([10000.0, 5.0]))
    assert np.array_equal(alone[0], mixed[0])


def test_time_before_epoch_is_allowed():
    r, _, err = _run(_orbit(15.5, 0.001, 51.6), [-2880.0])
    assert err[0] == 0 and 6500 < np.linalg.norm(r[0]) < 7000


def test_decayed_orbit_reports_error():
    r, _, err = _run(_orbit(16.4, 0.001, 51.6, bstar=0.5), [0.0, 20000.0])
    assert err[0] == 0
    assert err[1] != 0


@pytest.mark.parametrize("case", RESONANT, ids=[v[0] for v in RESONANT])
def test_published_resonant_positions(case):
    positions, _, errors = _run(case[1:9], [t for t, _ in case[9]])
    assert not errors.any()
    np.testing.assert_allclose(positions, [r for _, r in case[9]], atol=1e-6)


def test_closest_approach_finds_the_least_of_all_minima():
    """Against a dense scan with a parabola over squared distance, for fast crossings and slow companions."""
    import pyarrow as pa

    from orbitkit.operators import propagation as PR

    epoch = 1_704_067_200_000_000
    base = dict(bstar=0.0, eccentricity=0.001, arg_perigee_deg=30.0, inclination_deg=60.0, mean_anomaly_deg=10.0, mean_motion_rev_day=15.0, raan_deg=40.0)
    others = [dict(inclination_deg=98.0), dict(raan_deg=80.0, mean_anomaly_deg=350.0), dict(mean_anomaly_deg=10.05), dict(eccentricity=0.0012, mean_anomaly_deg=10.01)]
    columns = {"ts": pa.array([epoch] * len(others), pa.timestamp("us", tz="UTC"))}
    for side, rows in (("a_", [base] * len(others)), ("b_", [base | o for o in others])):
        columns[f"{side}epoch_ts"] = pa.array([epoch] * len(others), pa.timestamp("us", tz="UTC"))
        columns |= {f"{side}{k}": pa.array([r[k] for r in rows]) for k in base}
    batch = pa.RecordBatch.from_pydict(columns)
    found = PR.closest_approach_batch(batch, 3600.0, 10.0)
    offsets = np.arange(-3600, 3600.25, 0.5)
    for i in range(len(others)):
        sides = [PR._positions([e[i : i + 1] for e in PR._element_arrays(batch, side)], epoch + offsets * 1e6, len(offsets))[0] for side in ("a_", "b_")]
        squared = ((sides[0] - sides[1]) ** 2).sum(axis=1)
        k = int(squared[6:-6].argmin()) + 6
        fit = np.polynomial.Polynomial.fit(offsets[k - 6 : k + 7] - offsets[k], squared[k - 6 : k + 7], 4)
        roots = fit.deriv().roots()
        exact = offsets[k] + min(roots[abs(roots.imag) < 1e-9].real, key=abs)
        assert found["miss_km"][i].as_py() <= np.sqrt(squared.min()) + 1e-9
        if 6 < k < len(offsets) - 7:
            assert abs((found["tca_us"][i].as_py() - epoch) / 1e6 - exact) < 1e-3
