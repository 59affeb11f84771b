"""The per-store numeric helpers on synthetic series with known answers."""

from __future__ import annotations

import numpy as np

from tillbook.operators.spectral import adf_test, dominant_cycles, mackinnon_p


def test_mackinnon_p_at_textbook_critical_values():
    # Critical values of the constant-only Dickey-Fuller test at 1%, 5% and 10%.
    for tau, p in ((-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10)):
        assert abs(mackinnon_p(tau) - p) < 0.005
    assert mackinnon_p(-30.0) == 0.0 and mackinnon_p(5.0) == 1.0


def test_adf_separates_noise_from_a_random_walk():
    rng = np.random.default_rng(7)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    n, lag, tau, p = adf_test(noise)
    assert n == 400 and 0 <= lag <= int(12 * (400 / 100) ** 0.25)
    assert p < 0.01
    assert adf_test(walk)[3] > 0.05
    assert adf_test(np.arange(3.0)) is None


def test_dominant_cycle_of_a_weekly_pattern():
    days = np.arange(140)
    series = 100 + 10 * np.sin(2 * np.pi * days / 7)
    cycles = dominant_cycles(series)
    assert cycles
    k, period, power = cycles[0]
    assert abs(period - 7) < 0.2
    assert all(1 < p < (len(series) - 6) / 2 for _, p, _ in cycles)
