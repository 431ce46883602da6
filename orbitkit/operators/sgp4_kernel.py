"""Vectorised SGP4/SDP4 orbit propagation over NumPy arrays.

This follows the revised Spacetrack Report #3 model (Vallado, Crawford,
Hujsak and Kelso, AIAA 2006-6753) with WGS-72 constants and output in the
TEME frame.  Every function works on whole arrays: one element per row,
each row with its own element set and its own time, so a Spark task can
propagate an Arrow batch in a few NumPy passes.

Near-Earth rows (period under 225 minutes) use SGP4; the others use the
deep-space SDP4 terms with lunar-solar periodics and 12 h / 24 h
resonance.  Resonance is always integrated from the epoch, so the result
of a row never depends on which other rows share its batch.

Error codes follow the model: 0 ok, 1 mean eccentricity out of range,
2 mean motion not positive, 3 perturbed eccentricity out of range,
4 semi-latus rectum negative, 6 orbit decayed (radius under one Earth
radius).
"""

from __future__ import annotations

import numpy as np

# WGS-72 constants used by the model.
MU = 398600.8  # km^3/s^2
RADIUS_EARTH_KM = 6378.135
XKE = 60.0 / np.sqrt(RADIUS_EARTH_KM**3 / MU)
J2 = 0.001082616
J3 = -0.00000253881
J4 = -0.00000165597
J3OJ2 = J3 / J2
X2O3 = 2.0 / 3.0
TWOPI = 2.0 * np.pi
DEG2RAD = np.pi / 180.0
XPDOTP = 1440.0 / TWOPI  # rev/day per rad/min
VKMPERSEC = RADIUS_EARTH_KM * XKE / 60.0
DEEP_SPACE_PERIOD_MIN = 225.0
JD_1950 = 2433281.5  # Julian date of 1950 January 0.0 UTC


def _fmod(x, y=TWOPI):
    """Remainder with the sign of ``x`` (C ``fmod``)."""
    return np.fmod(x, y)


def gstime(jdut1):
    """Greenwich mean sidereal time (IAU 1982) in radians for a UT1 Julian date."""
    tut1 = (jdut1 - 2451545.0) / 36525.0
    temp = (
        -6.2e-6 * tut1 * tut1 * tut1
        + 0.093104 * tut1 * tut1
        + (876600.0 * 3600.0 + 8640184.812866) * tut1
        + 67310.54841
    )
    temp = np.fmod(temp * DEG2RAD / 240.0, TWOPI)
    return np.where(temp < 0.0, temp + TWOPI, temp)


def _dscom(epoch, ep, argpp, tc, inclp, nodep, np_):
    """Lunar and solar secular and periodic coefficients for deep-space rows."""
    zes, zel = 0.01675, 0.05490
    c1ss, c1l = 2.9864797e-6, 4.7968065e-7
    zsinis, zcosis = 0.39785416, 0.91744867
    zcosgs, zsings = 0.1945905, -0.98088458

    out = {}
    nm = np_
    em = ep
    snodm, cnodm = np.sin(nodep), np.cos(nodep)
    sinomm, cosomm = np.sin(argpp), np.cos(argpp)
    sinim, cosim = np.sin(inclp), np.cos(inclp)
    emsq = em * em
    betasq = 1.0 - emsq
    rtemsq = np.sqrt(betasq)

    day = epoch + 18261.5 + tc / 1440.0
    xnodce = _fmod(4.5236020 - 9.2422029e-4 * day)
    stem, ctem = np.sin(xnodce), np.cos(xnodce)
    zcosil = 0.91375164 - 0.03568096 * ctem
    zsinil = np.sqrt(1.0 - zcosil * zcosil)
    zsinhl = 0.089683511 * stem / zsinil
    zcoshl = np.sqrt(1.0 - zsinhl * zsinhl)
    gam = 5.8351514 + 0.0019443680 * day
    zx = 0.39785416 * stem / zsinil
    zy = zcoshl * ctem + 0.91744867 * zsinhl * stem
    zx = np.arctan2(zx, zy)
    zx = gam + zx - xnodce
    zcosgl, zsingl = np.cos(zx), np.sin(zx)

    zcosg, zsing = zcosgs, zsings
    zcosi, zsini = zcosis, zsinis
    zcosh, zsinh = cnodm, snodm
    cc = c1ss
    xnoi = 1.0 / nm

    sol = {}
    for lsflg in (1, 2):
        a1 = zcosg * zcosh + zsing * zcosi * zsinh
        a3 = -zsing * zcosh + zcosg * zcosi * zsinh
        a7 = -zcosg * zsinh + zsing * zcosi * zcosh
        a8 = zsing * zsini
        a9 = zsing * zsinh + zcosg * zcosi * zcosh
        a10 = zcosg * zsini
        a2 = cosim * a7 + sinim * a8
        a4 = cosim * a9 + sinim * a10
        a5 = -sinim * a7 + cosim * a8
        a6 = -sinim * a9 + cosim * a10

        x1 = a1 * cosomm + a2 * sinomm
        x2 = a3 * cosomm + a4 * sinomm
        x3 = -a1 * sinomm + a2 * cosomm
        x4 = -a3 * sinomm + a4 * cosomm
        x5 = a5 * sinomm
        x6 = a6 * sinomm
        x7 = a5 * cosomm
        x8 = a6 * cosomm

        z31 = 12.0 * x1 * x1 - 3.0 * x3 * x3
        z32 = 24.0 * x1 * x2 - 6.0 * x3 * x4
        z33 = 12.0 * x2 * x2 - 3.0 * x4 * x4
        z1 = 3.0 * (a1 * a1 + a2 * a2) + z31 * emsq
        z2 = 6.0 * (a1 * a3 + a2 * a4) + z32 * emsq
        z3 = 3.0 * (a3 * a3 + a4 * a4) + z33 * emsq
        z11 = -6.0 * a1 * a5 + emsq * (-24.0 * x1 * x7 - 6.0 * x3 * x5)
        z12 = -6.0 * (a1 * a6 + a3 * a5) + emsq * (-24.0 * (x2 * x7 + x1 * x8) - 6.0 * (x3 * x6 + x4 * x5))
        z13 = -6.0 * a3 * a6 + emsq * (-24.0 * x2 * x8 - 6.0 * x4 * x6)
        z21 = 6.0 * a2 * a5 + emsq * (24.0 * x1 * x5 - 6.0 * x3 * x7)
        z22 = 6.0 * (a4 * a5 + a2 * a6) + emsq * (24.0 * (x2 * x5 + x1 * x6) - 6.0 * (x4 * x7 + x3 * x8))
        z23 = 6.0 * a4 * a6 + emsq * (24.0 * x2 * x6 - 6.0 * x4 * x8)
        z1 = z1 + z1 + betasq * z31
        z2 = z2 + z2 + betasq * z32
        z3 = z3 + z3 + betasq * z33
        s3 = cc * xnoi
        s2 = -0.5 * s3 / rtemsq
        s4 = s3 * rtemsq
        s1 = -15.0 * em * s4
        s5 = x1 * x3 + x2 * x4
        s6 = x2 * x3 + x1 * x4
        s7 = x2 * x4 - x1 * x3

        if lsflg == 1:
            sol = dict(
                ss1=s1, ss2=s2, ss3=s3, ss4=s4, ss5=s5, ss6=s6, ss7=s7,
                sz1=z1, sz2=z2, sz3=z3, sz11=z11, sz12=z12, sz13=z13,
                sz21=z21, sz22=z22, sz23=z23, sz31=z31, sz32=z32, sz33=z33,
            )
            zcosg, zsing = zcosgl, zsingl
            zcosi, zsini = zcosil, zsinil
            zcosh = zcoshl * cnodm + zsinhl * snodm
            zsinh = snodm * zcoshl - cnodm * zsinhl
            cc = c1l

    out["zmol"] = _fmod(4.7199672 + 0.22997150 * day - gam)
    out["zmos"] = _fmod(6.2565837 + 0.017201977 * day)

    ss1, ss2, ss3, ss4 = sol["ss1"], sol["ss2"], sol["ss3"], sol["ss4"]
    out["se2"] = 2.0 * ss1 * sol["ss6"]
    out["se3"] = 2.0 * ss1 * sol["ss7"]
    out["si2"] = 2.0 * ss2 * sol["sz12"]
    out["si3"] = 2.0 * ss2 * (sol["sz13"] - sol["sz11"])
    out["sl2"] = -2.0 * ss3 * sol["sz2"]
    out["sl3"] = -2.0 * ss3 * (sol["sz3"] - sol["sz1"])
    out["sl4"] = -2.0 * ss3 * (-21.0 - 9.0 * emsq) * zes
    out["sgh2"] = 2.0 * ss4 * sol["sz32"]
    out["sgh3"] = 2.0 * ss4 * (sol["sz33"] - sol["sz31"])
    out["sgh4"] = -18.0 * ss4 * zes
    out["sh2"] = -2.0 * ss2 * sol["sz22"]
    out["sh3"] = -2.0 * ss2 * (sol["sz23"] - sol["sz21"])

    out["ee2"] = 2.0 * s1 * s6
    out["e3"] = 2.0 * s1 * s7
    out["xi2"] = 2.0 * s2 * z12
    out["xi3"] = 2.0 * s2 * (z13 - z11)
    out["xl2"] = -2.0 * s3 * z2
    out["xl3"] = -2.0 * s3 * (z3 - z1)
    out["xl4"] = -2.0 * s3 * (-21.0 - 9.0 * emsq) * zel
    out["xgh2"] = 2.0 * s4 * z32
    out["xgh3"] = 2.0 * s4 * (z33 - z31)
    out["xgh4"] = -18.0 * s4 * zel
    out["xh2"] = -2.0 * s2 * z22
    out["xh3"] = -2.0 * s2 * (z23 - z21)

    local = dict(
        sinim=sinim, cosim=cosim, emsq=emsq, em=em, nm=nm,
        s1=s1, s2=s2, s3=s3, s4=s4, s5=s5,
        z1=z1, z3=z3, z11=z11, z13=z13, z21=z21, z23=z23, z31=z31, z33=z33,
        **sol,
    )
    return out, local


def _dpper(d, t, ep, inclp, nodep, argpp, mp):
    """Apply lunar-solar periodics at ``t`` minutes (deep-space rows)."""
    zns, zes, znl, zel = 1.19459e-5, 0.01675, 1.5835218e-4, 0.05490

    zm = d["zmos"] + zns * t
    zf = zm + 2.0 * zes * np.sin(zm)
    sinzf = np.sin(zf)
    f2 = 0.5 * sinzf * sinzf - 0.25
    f3 = -0.5 * sinzf * np.cos(zf)
    ses = d["se2"] * f2 + d["se3"] * f3
    sis = d["si2"] * f2 + d["si3"] * f3
    sls = d["sl2"] * f2 + d["sl3"] * f3 + d["sl4"] * sinzf
    sghs = d["sgh2"] * f2 + d["sgh3"] * f3 + d["sgh4"] * sinzf
    shs = d["sh2"] * f2 + d["sh3"] * f3

    zm = d["zmol"] + znl * t
    zf = zm + 2.0 * zel * np.sin(zm)
    sinzf = np.sin(zf)
    f2 = 0.5 * sinzf * sinzf - 0.25
    f3 = -0.5 * sinzf * np.cos(zf)
    sel = d["ee2"] * f2 + d["e3"] * f3
    sil = d["xi2"] * f2 + d["xi3"] * f3
    sll = d["xl2"] * f2 + d["xl3"] * f3 + d["xl4"] * sinzf
    sghl = d["xgh2"] * f2 + d["xgh3"] * f3 + d["xgh4"] * sinzf
    shll = d["xh2"] * f2 + d["xh3"] * f3

    pe = ses + sel
    pinc = sis + sil
    pl = sls + sll
    pgh = sghs + sghl
    ph = shs + shll

    inclp = inclp + pinc
    ep = ep + pe
    sinip, cosip = np.sin(inclp), np.cos(inclp)

    # Direct application for inclinations of 0.2 rad and more.
    ph_d = ph / np.where(sinip == 0.0, 1.0, sinip)
    argp_direct = argpp + (pgh - cosip * ph_d)
    node_direct = nodep + ph_d
    mp_direct = mp + pl

    # Lyddane modification for low inclinations.
    sinop, cosop = np.sin(nodep), np.cos(nodep)
    alfdp = sinip * sinop + (ph * cosop + pinc * cosip * sinop)
    betdp = sinip * cosop + (-ph * sinop + pinc * cosip * cosop)
    node_l = _fmod(nodep)
    xls = mp + argpp + cosip * node_l
    dls = pl + pgh - pinc * node_l * sinip
    xls = xls + dls
    xnoh = node_l
    node_new = np.arctan2(alfdp, betdp)
    wrap = np.abs(xnoh - node_new) > np.pi
    node_new = np.where(wrap & (node_new < xnoh), node_new + TWOPI, np.where(wrap, node_new - TWOPI, node_new))
    mp_l = mp + pl
    argp_l = xls - mp_l - cosip * node_new

    direct = inclp >= 0.2
    return (
        ep,
        inclp,
        np.where(direct, node_direct, node_new),
        np.where(direct, argp_direct, argp_l),
        np.where(direct, mp_direct, mp_l),
    )


def _dsinit(s, loc, xpidot):
    """Deep-space secular rates and resonance coefficients, evaluated at the epoch."""
    q22, q31, q33 = 1.7891679e-6, 2.1460748e-6, 2.2123015e-7
    root22, root44, root54 = 1.7891679e-6, 7.3636953e-9, 2.1765803e-9
    rptim = 4.37526908801129966e-3
    root32, root52 = 3.7393792e-7, 1.1428639e-7
    znl, zns = 1.5835218e-4, 1.19459e-5

    nm = loc["nm"]
    em = loc["em"]
    emsq = loc["emsq"]
    sinim, cosim = loc["sinim"], loc["cosim"]
    inclm = s["inclo"]

    irez = np.zeros(nm.shape, dtype=np.int8)
    irez = np.where((nm > 0.0034906585) & (nm < 0.0052359877), 1, irez)
    irez = np.where((nm >= 8.26e-3) & (nm <= 9.24e-3) & (em >= 0.5), 2, irez)

    ss1, ss2, ss3, ss4, ss5 = loc["ss1"], loc["ss2"], loc["ss3"], loc["ss4"], loc["ss5"]
    ses = ss1 * zns * ss5
    sis = ss2 * zns * (loc["sz11"] + loc["sz13"])
    sls = -zns * ss3 * (loc["sz1"] + loc["sz3"] - 14.0 - 6.0 * emsq)
    sghs = ss4 * zns * (loc["sz31"] + loc["sz33"] - 6.0)
    shs = -zns * ss2 * (loc["sz21"] + loc["sz23"])
    polar = (inclm < 5.2359877e-2) | (inclm > np.pi - 5.2359877e-2)
    shs = np.where(polar, 0.0, shs)
    safe_sin = np.where(sinim != 0.0, sinim, 1.0)
    shs = np.where(sinim != 0.0, shs / safe_sin, shs)
    sgs = sghs - cosim * shs

    s1, s2, s3, s4, s5 = loc["s1"], loc["s2"], loc["s3"], loc["s4"], loc["s5"]
    dedt = ses + s1 * znl * s5
    didt = sis + s2 * znl * (loc["z11"] + loc["z13"])
    dmdt = sls - znl * s3 * (loc["z1"] + loc["z3"] - 14.0 - 6.0 * emsq)
    sghl = s4 * znl * (loc["z31"] + loc["z33"] - 6.0)
    shll = -znl * s2 * (loc["z21"] + loc["z23"])
    shll = np.where(polar, 0.0, shll)
    domdt = sgs + sghl
    dnodt = shs
    domdt = np.where(sinim != 0.0, domdt - cosim / safe_sin * shll, domdt)
    dnodt = np.where(sinim != 0.0, dnodt + shll / safe_sin, dnodt)

    theta = _fmod(s["gsto"])
    aonv = (nm / XKE) ** X2O3
    zero = np.zeros_like(nm)
    d = {k: zero.copy() for k in (
        "d2201", "d2211", "d3210", "d3222", "d4410", "d4422", "d5220", "d5232", "d5421", "d5433",
        "del1", "del2", "del3", "xfact", "xlamo",
    )}
    mo, nodeo, argpo = s["mo"], s["nodeo"], s["argpo"]
    mdot, nodedot, no = s["mdot"], s["nodedot"], s["no_unkozai"]

    # Half-day (12 h) resonance, evaluated with the epoch eccentricity.
    r2 = irez == 2
    if np.any(r2):
        ec = s["ecco"]
        esq = ec * ec
        eoc = ec * esq
        cosisq = cosim * cosim
        g201 = -0.306 - (ec - 0.64) * 0.440
        low = ec <= 0.65
        g211 = np.where(low, 3.616 - 13.2470 * ec + 16.2900 * esq, -72.099 + 331.819 * ec - 508.738 * esq + 266.724 * eoc)
        g310 = np.where(low, -19.302 + 117.3900 * ec - 228.4190 * esq + 156.5910 * eoc, -346.844 + 1582.851 * ec - 2415.925 * esq + 1246.113 * eoc)
        g322 = np.where(low, -18.9068 + 109.7927 * ec - 214.6334 * esq + 146.5816 * eoc, -342.585 + 1554.908 * ec - 2366.899 * esq + 1215.972 * eoc)
        g410 = np.where(low, -41.122 + 242.6940 * ec - 471.0940 * esq + 313.9530 * eoc, -1052.797 + 4758.686 * ec - 7193.992 * esq + 3651.957 * eoc)
        g422 = np.where(low, -146.407 + 841.8800 * ec - 1629.014 * esq + 1083.4350 * eoc, -3581.690 + 16178.110 * ec - 24462.770 * esq + 12422.520 * eoc)
        g520_high = np.where(ec > 0.715, -5149.66 + 29936.92 * ec - 54087.36 * esq + 31324.56 * eoc, 1464.74 - 4664.75 * ec + 3763.64 * esq)
        g520 = np.where(low, -532.114 + 3017.977 * ec - 5740.032 * esq + 3708.2760 * eoc, g520_high)
        below = ec < 0.7
        g533 = np.where(below, -919.22770 + 4988.6100 * ec - 9064.7700 * esq + 5542.21 * eoc, -37995.780 + 161616.52 * ec - 229838.20 * esq + 109377.94 * eoc)
        g521 = np.where(below, -822.71072 + 4568.6173 * ec - 8491.4146 * esq + 5337.524 * eoc, -51752.104 + 218913.95 * ec - 309468.16 * esq + 146349.42 * eoc)
        g532 = np.where(below, -853.66600 + 4690.2500 * ec - 8624.7700 * esq + 5341.4 * eoc, -40023.880 + 170470.89 * ec - 242699.48 * esq + 115605.82 * eoc)

        sini2 = sinim * sinim
        f220 = 0.75 * (1.0 + 2.0 * cosim + cosisq)
        f221 = 1.5 * sini2
        f321 = 1.875 * sinim * (1.0 - 2.0 * cosim - 3.0 * cosisq)
        f322 = -1.875 * sinim * (1.0 + 2.0 * cosim - 3.0 * cosisq)
        f441 = 35.0 * sini2 * f220
        f442 = 39.3750 * sini2 * sini2
        f522 = 9.84375 * sinim * (sini2 * (1.0 - 2.0 * cosim - 5.0 * cosisq) + 0.33333333 * (-2.0 + 4.0 * cosim + 6.0 * cosisq))
        f523 = sinim * (4.92187512 * sini2 * (-2.0 - 4.0 * cosim + 10.0 * cosisq) + 6.56250012 * (1.0 + 2.0 * cosim - 3.0 * cosisq))
        f542 = 29.53125 * sinim * (2.0 - 8.0 * cosim + cosisq * (-12.0 + 8.0 * cosim + 10.0 * cosisq))
        f543 = 29.53125 * sinim * (-2.0 - 8.0 * cosim + cosisq * (12.0 + 8.0 * cosim - 10.0 * cosisq))
        xno2 = nm * nm
        ainv2 = aonv * aonv
        temp1 = 3.0 * xno2 * ainv2
        temp = temp1 * root22
        v2201 = temp * f220 * g201
        v2211 = temp * f221 * g211
        temp1 = temp1 * aonv
        temp = temp1 * root32
        v3210 = temp * f321 * g310
        v3222 = temp * f322 * g322
        temp1 = temp1 * aonv
        temp = 2.0 * temp1 * root44
        v4410 = temp * f441 * g410
        v4422 = temp * f442 * g422
        temp1 = temp1 * aonv
        temp = temp1 * root52
        v5220 = temp * f522 * g520
        v5232 = temp * f523 * g532
        temp = 2.0 * temp1 * root54
        v5421 = temp * f542 * g521
        v5433 = temp * f543 * g533
        for k, v in (("d2201", v2201), ("d2211", v2211), ("d3210", v3210), ("d3222", v3222), ("d4410", v4410),
                     ("d4422", v4422), ("d5220", v5220), ("d5232", v5232), ("d5421", v5421), ("d5433", v5433)):
            d[k] = np.where(r2, v, d[k])
        d["xlamo"] = np.where(r2, _fmod(mo + nodeo + nodeo - theta - theta), d["xlamo"])
        d["xfact"] = np.where(r2, mdot + dmdt + 2.0 * (nodedot + dnodt - rptim) - no, d["xfact"])

    # Synchronous (24 h) resonance.
    r1 = irez == 1
    if np.any(r1):
        g200 = 1.0 + emsq * (-2.5 + 0.8125 * emsq)
        g310 = 1.0 + 2.0 * emsq
        g300 = 1.0 + emsq * (-6.0 + 6.60937 * emsq)
        f220 = 0.75 * (1.0 + cosim) * (1.0 + cosim)
        f311 = 0.9375 * sinim * sinim * (1.0 + 3.0 * cosim) - 0.75 * (1.0 + cosim)
        f330 = 1.0 + cosim
        f330 = 1.875 * f330 * f330 * f330
        del1 = 3.0 * nm * nm * aonv * aonv
        del2 = 2.0 * del1 * f220 * g200 * q22
        del3 = 3.0 * del1 * f330 * g300 * q33 * aonv
        del1 = del1 * f311 * g310 * q31 * aonv
        d["del1"] = np.where(r1, del1, d["del1"])
        d["del2"] = np.where(r1, del2, d["del2"])
        d["del3"] = np.where(r1, del3, d["del3"])
        d["xlamo"] = np.where(r1, _fmod(mo + nodeo + argpo - theta), d["xlamo"])
        d["xfact"] = np.where(r1, mdot + xpidot - rptim + dmdt + domdt + dnodt - no, d["xfact"])

    d.update(irez=irez, dedt=dedt, didt=didt, dmdt=dmdt, dnodt=dnodt, domdt=domdt)
    return d


def _dspace(s, d, t, em, argpm, inclm, mm, nodem):
    """Deep-space secular terms and resonance integration from the epoch to ``t``."""
    fasx2, fasx4, fasx6 = 0.13130908, 2.8843198, 0.37448087
    g22, g32, g44, g52, g54 = 5.7686396, 0.95240898, 1.8014998, 1.0508330, 4.4108898
    rptim = 4.37526908801129966e-3
    stepp, stepn, step2 = 720.0, -720.0, 259200.0

    no = s["no_unkozai"]
    theta = _fmod(s["gsto"] + t * rptim)
    em = em + d["dedt"] * t
    inclm = inclm + d["didt"] * t
    argpm = argpm + d["domdt"] * t
    nodem = nodem + d["dnodt"] * t
    mm = mm + d["dmdt"] * t
    nm = no.copy()

    irez = d["irez"]
    res = irez != 0
    if not np.any(res):
        return em, argpm, inclm, mm, nodem, nm

    idx = np.nonzero(res)[0]
    tt = t[idx]
    rz = irez[idx]
    argpo, argpdot = s["argpo"][idx], s["argpdot"][idx]
    dd = {k: d[k][idx] for k in (
        "d2201", "d2211", "d3210", "d3222", "d4410", "d4422", "d5220", "d5232", "d5421", "d5433",
        "del1", "del2", "del3", "xfact", "xlamo",
    )}
    no_r = no[idx]
    atime = np.zeros_like(tt)
    xni = no_r.copy()
    xli = dd["xlamo"].copy()
    delt = np.where(tt > 0.0, stepp, stepn)

    def rates(xli, xni, atime):
        sync_ndt = dd["del1"] * np.sin(xli - fasx2) + dd["del2"] * np.sin(2.0 * (xli - fasx4)) + dd["del3"] * np.sin(3.0 * (xli - fasx6))
        sync_nddt = dd["del1"] * np.cos(xli - fasx2) + 2.0 * dd["del2"] * np.cos(2.0 * (xli - fasx4)) + 3.0 * dd["del3"] * np.cos(3.0 * (xli - fasx6))
        xomi = argpo + argpdot * atime
        x2omi = xomi + xomi
        x2li = xli + xli
        half_ndt = (
            dd["d2201"] * np.sin(x2omi + xli - g22) + dd["d2211"] * np.sin(xli - g22)
            + dd["d3210"] * np.sin(xomi + xli - g32) + dd["d3222"] * np.sin(-xomi + xli - g32)
            + dd["d4410"] * np.sin(x2omi + x2li - g44) + dd["d4422"] * np.sin(x2li - g44)
            + dd["d5220"] * np.sin(xomi + xli - g52) + dd["d5232"] * np.sin(-xomi + xli - g52)
            + dd["d5421"] * np.sin(xomi + x2li - g54) + dd["d5433"] * np.sin(-xomi + x2li - g54)
        )
        half_nddt = (
            dd["d2201"] * np.cos(x2omi + xli - g22) + dd["d2211"] * np.cos(xli - g22)
            + dd["d3210"] * np.cos(xomi + xli - g32) + dd["d3222"] * np.cos(-xomi + xli - g32)
            + dd["d5220"] * np.cos(xomi + xli - g52) + dd["d5232"] * np.cos(-xomi + xli - g52)
            + 2.0 * (
                dd["d4410"] * np.cos(x2omi + x2li - g44) + dd["d4422"] * np.cos(x2li - g44)
                + dd["d5421"] * np.cos(xomi + x2li - g54) + dd["d5433"] * np.cos(-xomi + x2li - g54)
            )
        )
        xldot = xni + dd["xfact"]
        xndt = np.where(rz != 2, sync_ndt, half_ndt)
        xnddt = np.where(rz != 2, sync_nddt, half_nddt) * xldot
        return xndt, xldot, xnddt

    # Euler-Maclaurin integration in 720-minute steps, every row from the epoch.
    while True:
        xndt, xldot, xnddt = rates(xli, xni, atime)
        step = np.abs(tt - atime) >= stepp
        if not np.any(step):
            break
        xli = np.where(step, xli + xldot * delt + xndt * step2, xli)
        xni = np.where(step, xni + xndt * delt + xnddt * step2, xni)
        atime = np.where(step, atime + delt, atime)

    ft = tt - atime
    nm_r = xni + xndt * ft + xnddt * ft * ft * 0.5
    xl = xli + xldot * ft + xndt * ft * ft * 0.5
    theta_r = theta[idx]
    nodem_r = nodem[idx]
    argpm_r = argpm[idx]
    mm_r = np.where(rz != 1, xl - 2.0 * nodem_r + 2.0 * theta_r, xl - nodem_r - argpm_r + theta_r)
    dndt = nm_r - no_r
    nm[idx] = no_r + dndt
    mm = mm.copy()
    mm[idx] = mm_r
    return em, argpm, inclm, mm, nodem, nm


def sgp4_init(epoch_jd, bstar, ecco, argpo_deg, inclo_deg, mo_deg, no_rev_day, nodeo_deg):
    """Initialise model state for arrays of element sets.

    ``epoch_jd`` is the UTC Julian date of the epoch; angles are degrees and
    mean motion is revolutions per day, as in the element set.
    """
    f = lambda a: np.asarray(a, dtype=np.float64)
    epoch = f(epoch_jd) - JD_1950
    bstar, ecco = f(bstar), f(ecco)
    argpo, inclo, mo, nodeo = f(argpo_deg) * DEG2RAD, f(inclo_deg) * DEG2RAD, f(mo_deg) * DEG2RAD, f(nodeo_deg) * DEG2RAD
    no_kozai = f(no_rev_day) / XPDOTP

    temp4 = 1.5e-12
    ss = 78.0 / RADIUS_EARTH_KM + 1.0
    qzms2t = ((120.0 - 78.0) / RADIUS_EARTH_KM) ** 4

    with np.errstate(all="ignore"):
        eccsq = ecco * ecco
        omeosq = 1.0 - eccsq
        rteosq = np.sqrt(omeosq)
        cosio = np.cos(inclo)
        cosio2 = cosio * cosio
        ak = (XKE / no_kozai) ** X2O3
        d1 = 0.75 * J2 * (3.0 * cosio2 - 1.0) / (rteosq * omeosq)
        del_ = d1 / (ak * ak)
        adel = ak * (1.0 - del_ * del_ - del_ * (1.0 / 3.0 + 134.0 * del_ * del_ / 81.0))
        del_ = d1 / (adel * adel)
        no_unkozai = no_kozai / (1.0 + del_)
        ao = (XKE / no_unkozai) ** X2O3
        sinio = np.sin(inclo)
        po = ao * omeosq
        con42 = 1.0 - 5.0 * cosio2
        con41 = -con42 - cosio2 - cosio2
        posq = po * po
        rp = ao * (1.0 - ecco)
        gsto = gstime(epoch + JD_1950)

        isimp = rp < (220.0 / RADIUS_EARTH_KM + 1.0)
        perige = (rp - 1.0) * RADIUS_EARTH_KM
        sfour = np.where(perige < 156.0, np.where(perige < 98.0, 20.0, perige - 78.0), np.nan)
        qzms24 = np.where(perige < 156.0, ((120.0 - sfour) / RADIUS_EARTH_KM) ** 4.0, qzms2t)
        sfour = np.where(perige < 156.0, sfour / RADIUS_EARTH_KM + 1.0, ss)

        pinvsq = 1.0 / posq
        tsi = 1.0 / (ao - sfour)
        eta = ao * ecco * tsi
        etasq = eta * eta
        eeta = ecco * eta
        psisq = np.abs(1.0 - etasq)
        coef = qzms24 * tsi**4.0
        coef1 = coef / psisq**3.5
        cc2 = coef1 * no_unkozai * (
            ao * (1.0 + 1.5 * etasq + eeta * (4.0 + etasq))
            + 0.375 * J2 * tsi / psisq * con41 * (8.0 + 3.0 * etasq * (8.0 + etasq))
        )
        cc1 = bstar * cc2
        cc3 = np.where(ecco > 1.0e-4, -2.0 * coef * tsi * J3OJ2 * no_unkozai * sinio / ecco, 0.0)
        x1mth2 = 1.0 - cosio2
        cc4 = 2.0 * no_unkozai * coef1 * ao * omeosq * (
            eta * (2.0 + 0.5 * etasq)
            + ecco * (0.5 + 2.0 * etasq)
            - J2 * tsi / (ao * psisq) * (
                -3.0 * con41 * (1.0 - 2.0 * eeta + etasq * (1.5 - 0.5 * eeta))
                + 0.75 * x1mth2 * (2.0 * etasq - eeta * (1.0 + etasq)) * np.cos(2.0 * argpo)
            )
        )
        cc5 = 2.0 * coef1 * ao * omeosq * (1.0 + 2.75 * (etasq + eeta) + eeta * etasq)
        cosio4 = cosio2 * cosio2
        temp1 = 1.5 * J2 * pinvsq * no_unkozai
        temp2 = 0.5 * temp1 * J2 * pinvsq
        temp3 = -0.46875 * J4 * pinvsq * pinvsq * no_unkozai
        mdot = no_unkozai + 0.5 * temp1 * rteosq * con41 + 0.0625 * temp2 * rteosq * (13.0 - 78.0 * cosio2 + 137.0 * cosio4)
        argpdot = -0.5 * temp1 * con42 + 0.0625 * temp2 * (7.0 - 114.0 * cosio2 + 395.0 * cosio4) + temp3 * (3.0 - 36.0 * cosio2 + 49.0 * cosio4)
        xhdot1 = -temp1 * cosio
        nodedot = xhdot1 + (0.5 * temp2 * (4.0 - 19.0 * cosio2) + 2.0 * temp3 * (3.0 - 7.0 * cosio2)) * cosio
        xpidot = argpdot + nodedot
        omgcof = bstar * cc3 * np.cos(argpo)
        xmcof = np.where(ecco > 1.0e-4, -X2O3 * coef * bstar / eeta, 0.0)
        nodecf = 3.5 * omeosq * xhdot1 * cc1
        t2cof = 1.5 * cc1
        xlcof = np.where(
            np.abs(cosio + 1.0) > 1.5e-12,
            -0.25 * J3OJ2 * sinio * (3.0 + 5.0 * cosio) / (1.0 + cosio),
            -0.25 * J3OJ2 * sinio * (3.0 + 5.0 * cosio) / temp4,
        )
        aycof = -0.5 * J3OJ2 * sinio
        delmo = (1.0 + eta * np.cos(mo)) ** 3
        sinmao = np.sin(mo)
        x7thm1 = 7.0 * cosio2 - 1.0

        deep = (TWOPI / no_unkozai) >= DEEP_SPACE_PERIOD_MIN
        isimp = isimp | deep

        cc1sq = cc1 * cc1
        d2 = 4.0 * ao * tsi * cc1sq
        temp = d2 * tsi * cc1 / 3.0
        d3 = (17.0 * ao + sfour) * temp
        d4 = 0.5 * temp * ao * tsi * (221.0 * ao + 31.0 * sfour) * cc1
        t3cof = d2 + 2.0 * cc1sq
        t4cof = 0.25 * (3.0 * d3 + cc1 * (12.0 * d2 + 10.0 * cc1sq))
        t5cof = 0.2 * (3.0 * d4 + 12.0 * cc1 * d3 + 6.0 * d2 * d2 + 15.0 * cc1sq * (2.0 * d2 + cc1sq))

    s = dict(
        epoch=epoch, bstar=bstar, ecco=ecco, argpo=argpo, inclo=inclo, mo=mo, nodeo=nodeo,
        no_unkozai=no_unkozai, gsto=gsto, isimp=isimp, deep=deep, eta=eta, cc1=cc1, cc4=cc4, cc5=cc5,
        mdot=mdot, argpdot=argpdot, nodedot=nodedot, omgcof=omgcof, xmcof=xmcof, nodecf=nodecf,
        t2cof=t2cof, xlcof=xlcof, aycof=aycof, delmo=delmo, sinmao=sinmao, x7thm1=x7thm1,
        con41=con41, x1mth2=x1mth2, d2=d2, d3=d3, d4=d4, t3cof=t3cof, t4cof=t4cof, t5cof=t5cof,
        xpidot=xpidot,
    )
    if np.any(deep):
        idx = np.nonzero(deep)[0]
        sub = {k: v[idx] for k, v in s.items()}
        with np.errstate(all="ignore"):
            dcom, loc = _dscom(sub["epoch"], sub["ecco"], sub["argpo"], 0.0, sub["inclo"], sub["nodeo"], sub["no_unkozai"])
            dini = _dsinit(sub, loc, sub["xpidot"])
        s["deep_idx"] = idx
        s["deep_terms"] = {**dcom, **dini}
    return s


def repeated(s, rows):
    """The state of the orbits ``rows`` of a state, in that order; an orbit may come several times."""
    out = {k: v[rows] for k, v in s.items() if k not in ("deep_idx", "deep_terms")}
    if "deep_idx" in s:
        place = np.full(len(s["deep"]), -1)
        place[s["deep_idx"]] = np.arange(len(s["deep_idx"]))
        taken = place[rows][out["deep"]]
        if len(taken):
            out["deep_idx"] = np.nonzero(out["deep"])[0]
            out["deep_terms"] = {k: v[taken] if np.ndim(v) else v for k, v in s["deep_terms"].items()}
    return out


def sgp4_propagate(s, tsince):
    """Position (km) and velocity (km/s) in TEME at ``tsince`` minutes from each row's epoch.

    Returns ``(r, v, error)`` with ``r`` and ``v`` of shape (n, 3) and an
    integer error code per row (0 when the state is valid).
    """
    t = np.asarray(tsince, dtype=np.float64)
    n = t.shape[0]
    err = np.zeros(n, dtype=np.int8)
    with np.errstate(all="ignore"):
        xmdf = s["mo"] + s["mdot"] * t
        argpdf = s["argpo"] + s["argpdot"] * t
        nodedf = s["nodeo"] + s["nodedot"] * t
        t2 = t * t
        nodem = nodedf + s["nodecf"] * t2
        tempa = 1.0 - s["cc1"] * t
        tempe = s["bstar"] * s["cc4"] * t
        templ = s["t2cof"] * t2

        full = ~s["isimp"]
        delomg = s["omgcof"] * t
        delm = s["xmcof"] * ((1.0 + s["eta"] * np.cos(xmdf)) ** 3 - s["delmo"])
        temp = delomg + delm
        t3 = t2 * t
        t4 = t3 * t
        mm = np.where(full, xmdf + temp, xmdf)
        argpm = np.where(full, argpdf - temp, argpdf)
        tempa = np.where(full, tempa - s["d2"] * t2 - s["d3"] * t3 - s["d4"] * t4, tempa)
        tempe = np.where(full, tempe + s["bstar"] * s["cc5"] * (np.sin(mm) - s["sinmao"]), tempe)
        templ = np.where(full, templ + s["t3cof"] * t3 + t4 * (s["t4cof"] + t * s["t5cof"]), templ)

        nm = s["no_unkozai"].copy()
        em = s["ecco"].copy()
        inclm = s["inclo"].copy()
        deep_idx = s.get("deep_idx")
        if deep_idx is not None:
            sub = {k: v[deep_idx] for k, v in s.items() if isinstance(v, np.ndarray) and v.shape == (n,)}
            de, dargp, dincl, dmm, dnode, dnm = _dspace(
                sub, s["deep_terms"], t[deep_idx], em[deep_idx], argpm[deep_idx], inclm[deep_idx], mm[deep_idx], nodem[deep_idx]
            )
            em[deep_idx], argpm[deep_idx], inclm[deep_idx] = de, dargp, dincl
            mm[deep_idx], nodem[deep_idx], nm[deep_idx] = dmm, dnode, dnm

        err = np.where(nm <= 0.0, 2, err)
        am = (XKE / nm) ** X2O3 * tempa * tempa
        nm = XKE / am**1.5
        em = em - tempe
        err = np.where((err == 0) & ((em >= 1.0) | (em < -0.001)), 1, err)
        em = np.where(em < 1.0e-6, 1.0e-6, em)
        mm = mm + s["no_unkozai"] * templ
        xlm = mm + argpm + nodem
        nodem = _fmod(nodem)
        argpm = _fmod(argpm)
        xlm = _fmod(xlm)
        mm = _fmod(xlm - argpm - nodem)

        sinim, cosim = np.sin(inclm), np.cos(inclm)
        ep, xincp, argpp, nodep, mp = em, inclm, argpm, nodem, mm
        sinip, cosip = sinim, cosim
        aycof, xlcof = s["aycof"].copy(), s["xlcof"].copy()
        con41, x1mth2, x7thm1 = s["con41"].copy(), s["x1mth2"].copy(), s["x7thm1"].copy()
        if deep_idx is not None:
            di = deep_idx
            dep, dinc, dnode, dargp, dmp = _dpper(s["deep_terms"], t[di], ep[di], xincp[di], nodep[di], argpp[di], mp[di])
            neg = dinc < 0.0
            dinc = np.where(neg, -dinc, dinc)
            dnode = np.where(neg, dnode + np.pi, dnode)
            dargp = np.where(neg, dargp - np.pi, dargp)
            ep, xincp, nodep, argpp, mp = ep.copy(), xincp.copy(), nodep.copy(), argpp.copy(), mp.copy()
            ep[di], xincp[di], nodep[di], argpp[di], mp[di] = dep, dinc, dnode, dargp, dmp
            bad = (dep < 0.0) | (dep > 1.0)
            e_sub = err[di]
            err[di] = np.where((e_sub == 0) & bad, 3, e_sub)
            sinip, cosip = sinip.copy(), cosip.copy()
            sinip[di], cosip[di] = np.sin(dinc), np.cos(dinc)
            aycof[di] = -0.5 * J3OJ2 * sinip[di]
            xlcof[di] = np.where(
                np.abs(cosip[di] + 1.0) > 1.5e-12,
                -0.25 * J3OJ2 * sinip[di] * (3.0 + 5.0 * cosip[di]) / (1.0 + cosip[di]),
                -0.25 * J3OJ2 * sinip[di] * (3.0 + 5.0 * cosip[di]) / 1.5e-12,
            )
            cosisq = cosip[di] * cosip[di]
            con41[di] = 3.0 * cosisq - 1.0
            x1mth2[di] = 1.0 - cosisq
            x7thm1[di] = 7.0 * cosisq - 1.0

        axnl = ep * np.cos(argpp)
        temp = 1.0 / (am * (1.0 - ep * ep))
        aynl = ep * np.sin(argpp) + temp * aycof
        xl = mp + argpp + nodep + temp * xlcof * axnl

        # Kepler's equation in the (axnl, aynl) form, at most ten Newton steps.
        u = _fmod(xl - nodep)
        eo1 = u.copy()
        tem5 = np.full(n, 9999.9)
        for _ in range(10):
            active = np.abs(tem5) >= 1.0e-12
            if not np.any(active):
                break
            sineo1, coseo1 = np.sin(eo1), np.cos(eo1)
            step = (u - aynl * coseo1 + axnl * sineo1 - eo1) / (1.0 - coseo1 * axnl - sineo1 * aynl)
            step = np.clip(step, -0.95, 0.95)
            tem5 = np.where(active, step, tem5)
            eo1 = np.where(active, eo1 + step, eo1)
        sineo1, coseo1 = np.sin(eo1), np.cos(eo1)

        ecose = axnl * coseo1 + aynl * sineo1
        esine = axnl * sineo1 - aynl * coseo1
        el2 = axnl * axnl + aynl * aynl
        pl = am * (1.0 - el2)
        err = np.where((err == 0) & (pl < 0.0), 4, err)

        rl = am * (1.0 - ecose)
        rdotl = np.sqrt(am) * esine / rl
        rvdotl = np.sqrt(pl) / rl
        betal = np.sqrt(1.0 - el2)
        temp = esine / (1.0 + betal)
        sinu = am / rl * (sineo1 - aynl - axnl * temp)
        cosu = am / rl * (coseo1 - axnl + aynl * temp)
        su = np.arctan2(sinu, cosu)
        sin2u = (cosu + cosu) * sinu
        cos2u = 1.0 - 2.0 * sinu * sinu
        temp = 1.0 / pl
        temp1 = 0.5 * J2 * temp
        temp2 = temp1 * temp

        mrt = rl * (1.0 - 1.5 * temp2 * betal * con41) + 0.5 * temp1 * x1mth2 * cos2u
        su = su - 0.25 * temp2 * x7thm1 * sin2u
        xnode = nodep + 1.5 * temp2 * cosip * sin2u
        xinc = xincp + 1.5 * temp2 * cosip * sinip * cos2u
        mvt = rdotl - nm * temp1 * x1mth2 * sin2u / XKE
        rvdot = rvdotl + nm * temp1 * (x1mth2 * cos2u + 1.5 * con41) / XKE

        sinsu, cossu = np.sin(su), np.cos(su)
        snod, cnod = np.sin(xnode), np.cos(xnode)
        sini, cosi = np.sin(xinc), np.cos(xinc)
        xmx = -snod * cosi
        xmy = cnod * cosi
        ux = xmx * sinsu + cnod * cossu
        uy = xmy * sinsu + snod * cossu
        uz = sini * sinsu
        vx = xmx * cossu - cnod * sinsu
        vy = xmy * cossu - snod * sinsu
        vz = sini * cossu

        mr = mrt * RADIUS_EARTH_KM
        r = np.stack([mr * ux, mr * uy, mr * uz], axis=1)
        v = np.stack(
            [(mvt * ux + rvdot * vx) * VKMPERSEC, (mvt * uy + rvdot * vy) * VKMPERSEC, (mvt * uz + rvdot * vz) * VKMPERSEC],
            axis=1,
        )
        err = np.where((err == 0) & (mrt < 1.0), 6, err)
        err = np.where((err == 0) & ~np.all(np.isfinite(r), axis=1), 4, err)
    return r, v, err
