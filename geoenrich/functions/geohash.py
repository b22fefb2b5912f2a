"""Geohash as native Spark column expressions.

A geohash interleaves the bits of a quantized longitude and latitude and spells
every five bits with a base-32 alphabet.  Everything here is built from
arithmetic and bit operations that Catalyst folds and whole-stage codegen
compiles, so encoding a billion points never leaves the JVM.

Conventions (shared by every query in the package):

* null when lat or lng is null, NaN or infinite, or lat lies outside [-90, 90);
* longitudes wrap into [-180, 180);
* a point on a cell border belongs to the cell north or east of it.

The quantization multiplies by a power of two before dividing, with no offset
added first: ``floor(lat * 2**ny / 180) + 2**(ny-1)``.  Adding 90 before the
division rounds and misplaces points that sit just below a grid line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard geohash alphabet: digits and lower-case letters without a, i, l, o.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_PRECISION = 12


def bit_split(precision: int) -> tuple[int, int]:
    """Return (longitude bits, latitude bits) of a geohash of ``precision`` characters."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must lie in 1..{MAX_PRECISION}, got {precision}")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat: Column | str, lng: Column | str) -> Column:
    """True when the point can be encoded: finite values and lat in [-90, 90).

    Spark orders NaN above every number, including infinity, so the upper
    bounds reject NaN as well.
    """
    lat, lng = _col(lat), _col(lng)
    inf = F.lit(float("inf"))
    return (lat >= -90.0) & (lat < 90.0) & (F.abs(lng) < inf)


def cell_xy(lat: Column | str, lng: Column | str, precision: int) -> tuple[Column, Column]:
    """Integer cell coordinates (x from longitude, y from latitude) at ``precision``.

    Both are null for points that :func:`valid_point` rejects.
    """
    nx, ny = bit_split(precision)
    lat, lng = _col(lat), _col(lng)
    ok = valid_point(lat, lng)
    x = F.pmod(_grid_index(lng % 360.0, 360.0, nx) + 2 ** (nx - 1), F.lit(2**nx))
    y = _grid_index(lat, 180.0, ny) + 2 ** (ny - 1)
    return _known(ok, x, 0), _known(ok, y, 0)


def _known(ok: Column, value: Column, never: object) -> Column:
    """``value`` where ``ok``, else null, for a ``value`` that is not null where ``ok`` is true.

    The constant ``never`` shows so.  Spark pushes a test for null from every
    join down to the scan, where it then costs ``ok`` alone and not the value.
    """
    return F.when(ok, F.coalesce(value, F.lit(never)))


def _grid_index(v: Column, span: float, bits: int) -> Column:
    """``floor(v * 2**bits / span)`` as a long, exact for every double with ``|v| <= span``.

    Taking the remainder off first leaves a multiple of ``span``, so neither
    the remainder nor the division rounds.  The value is named only three
    times: Spark copies this expression into every filter on a geohash, and a
    longer one grows into code that Java does not compile.
    """
    scaled = v * float(2**bits)
    rest = scaled % span
    return ((scaled - rest) / span + F.least(F.signum(rest), F.lit(0.0))).cast("long")


def _char_layout(c: int, nx: int, ny: int) -> tuple[int, int, int, int, str]:
    """How character ``c`` draws its five bits from x and y.

    Returns (x shift, x bit count, y shift, y bit count, lookup).  The
    character's x bits and y bits are each a contiguous run; ``lookup`` maps
    ``xs * 2**ky + ys`` (the two runs as integers) to the alphabet letter of
    their interleaving, so a character costs one substring of a 32-letter
    string instead of five bit tests.
    """
    xs_bits = [nx - 1 - k // 2 for k in range(5 * c, 5 * c + 5) if k % 2 == 0]
    ys_bits = [ny - 1 - k // 2 for k in range(5 * c, 5 * c + 5) if k % 2 == 1]
    kx, ky = len(xs_bits), len(ys_bits)
    x_first = (5 * c) % 2 == 0
    letters = []
    for xs in range(2**kx):
        for ys in range(2**ky):
            xb = [(xs >> (kx - 1 - i)) & 1 for i in range(kx)]
            yb = [(ys >> (ky - 1 - i)) & 1 for i in range(ky)]
            order = []
            for j in range(5):
                from_x = (j % 2 == 0) == x_first
                order.append(xb.pop(0) if from_x else yb.pop(0))
            letters.append(BASE32[int("".join(map(str, order)), 2)])
    return min(xs_bits), kx, min(ys_bits), ky, "".join(letters)


def encode_xy(x: Column | str, y: Column | str, precision: int) -> Column:
    """Spell integer cell coordinates as a geohash string of ``precision`` characters.

    Bits are interleaved most significant first, starting with longitude.  The
    loop runs while the plan is built, so the result is one flat expression
    that reads each coordinate once per character.
    """
    nx, ny = bit_split(precision)
    x, y = _col(x), _col(y)
    chars = []
    for c in range(precision):
        sx, kx, sy, ky, lookup = _char_layout(c, nx, ny)
        xs = F.shiftright(x, sx).bitwiseAND(F.lit(2**kx - 1))
        ys = F.shiftright(y, sy).bitwiseAND(F.lit(2**ky - 1))
        index = (xs * (2**ky) + ys).cast("int")
        chars.append(F.lit(lookup).substr(index + 1, F.lit(1)))
    return _known(x.isNotNull() & y.isNotNull(), F.concat(*chars), "")


def with_geohash(df: DataFrame, name: str, lat: str = "lat", lng: str = "lng", precision: int = 4) -> DataFrame:
    """``df`` with a column ``name`` holding the geohash of (lat, lng).

    Same values as :func:`geohash`, but the cell coordinates are computed in
    their own projection first, so the quantisation runs once per row and the
    generated code stays small.
    """
    gx, gy = f"_{name}_gx", f"_{name}_gy"
    x, y = cell_xy(lat, lng, precision)
    return (
        df.withColumns({gx: x, gy: y})
        .withColumn(name, encode_xy(gx, gy, precision))
        .drop(gx, gy)
    )


def geohash(lat: Column | str, lng: Column | str, precision: int = 4) -> Column:
    """The geohash of (lat, lng) with ``precision`` characters, or null (see module doc)."""
    x, y = cell_xy(lat, lng, precision)
    return encode_xy(x, y, precision)


def decode_xy(cell: Column | str, precision: int) -> tuple[Column, Column]:
    """Integer cell coordinates of a geohash string of exactly ``precision`` characters."""
    nx, ny = bit_split(precision)
    cell = _col(cell)
    x = F.lit(0).cast("long")
    y = F.lit(0).cast("long")
    for c in range(precision):
        value = (F.instr(F.lit(BASE32), cell.substr(c + 1, 1)) - 1).cast("long")
        for j in range(5):
            k = 5 * c + j
            bit = F.shiftright(value, 4 - j).bitwiseAND(F.lit(1))
            if k % 2 == 0:
                x = x.bitwiseOR(F.shiftleft(bit, nx - 1 - k // 2))
            else:
                y = y.bitwiseOR(F.shiftleft(bit, ny - 1 - k // 2))
    ok = cell.isNotNull() & (F.length(cell) == precision)
    return _known(ok, x, 0), _known(ok, y, 0)


def neighbour_offsets() -> list[tuple[int, int]]:
    """The eight (dx, dy) steps to cells sharing an edge or a corner."""
    return [(dx, dy) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dx, dy) != (0, 0)]


def shifted_cell(x: Column, y: Column, dx: int, dy: int, precision: int) -> Column:
    """Geohash of the cell ``(dx, dy)`` steps away; longitude wraps, null beyond a pole."""
    nx, ny = bit_split(precision)
    nxc = F.pmod(x + dx, F.lit(2**nx))
    nyc = y + dy
    inside = (nyc >= 0) & (nyc < 2**ny)
    return F.when(inside, encode_xy(nxc, nyc, precision))


# ---------------------------------------------------------------------------
# The same encoding as SQL text, for DuckDB reference queries used in tests.
# ---------------------------------------------------------------------------


def geohash_sql(lat: str, lng: str, precision: int = 4) -> str:
    """A DuckDB SQL expression computing :func:`geohash` with the same formula."""
    nx, ny = bit_split(precision)
    ok = f"({lat} >= -90 AND {lat} < 90 AND isfinite({lng}))"
    r = f"fmod({lng}, 360.0)"
    wrapped = (
        f"(CASE WHEN {r} >= 180 THEN {r} - 360.0 WHEN {r} < -180 THEN {r} + 360.0 ELSE {r} END)"
    )
    x = f"(TRY_CAST({_grid_index_sql(wrapped, 360.0, nx)} AS BIGINT) + {2 ** (nx - 1)})"
    y = f"(TRY_CAST({_grid_index_sql(lat, 180.0, ny)} AS BIGINT) + {2 ** (ny - 1)})"
    chars = []
    for c in range(precision):
        bits = []
        for j in range(5):
            k = 5 * c + j
            src, width = (x, nx) if k % 2 == 0 else (y, ny)
            bits.append(f"((({src} >> {width - 1 - k // 2}) & 1) << {4 - j})")
        chars.append(f"substring('{BASE32}', CAST(({' | '.join(bits)}) AS INTEGER) + 1, 1)")
    return f"(CASE WHEN {ok} THEN ({' || '.join(chars)}) END)"


def _grid_index_sql(v: str, span: float, bits: int) -> str:
    scale = float(2**bits)
    q = f"floor({v} * {scale} / {span})"
    return (
        f"(CASE WHEN {v} < {q} * {span} / {scale} THEN {q} - 1 "
        f"WHEN {v} >= ({q} + 1) * {span} / {scale} THEN {q} + 1 ELSE {q} END)"
    )
