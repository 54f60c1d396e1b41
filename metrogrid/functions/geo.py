"""Spatial column expressions: the city box and the integer cell grid.

All grid arithmetic runs on integer micro-degrees, so cell borders do not depend
on floating point rounding and every engine that follows the same rules agrees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """A rectangular box cut into square cells.

    The default is the city box lon -74.30..-73.70, lat 40.45..40.95 (edges
    included) with cells of 2000 micro-degrees: 300 columns by 250 rows.
    """

    lon_min: float = -74.30
    lon_max: float = -73.70
    lat_min: float = 40.45
    lat_max: float = 40.95
    cell_side: int = 2000  # micro-degrees

    @property
    def origin_x(self) -> int:
        """West edge in micro-degrees."""
        return round(self.lon_min * 1_000_000)

    @property
    def origin_y(self) -> int:
        """South edge in micro-degrees."""
        return round(self.lat_min * 1_000_000)

    @property
    def width(self) -> int:
        return round((self.lon_max - self.lon_min) * 1_000_000)

    @property
    def height(self) -> int:
        return round((self.lat_max - self.lat_min) * 1_000_000)

    @property
    def n_cols(self) -> int:
        return self.width // self.cell_side

    @property
    def n_rows(self) -> int:
        return self.height // self.cell_side

    @property
    def n_cells(self) -> int:
        return self.n_cols * self.n_rows


CITY_GRID = GridSpec()


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def in_box(lon: str | Column, lat: str | Column, grid: GridSpec = CITY_GRID) -> Column:
    """The point lies in the box, edges included; NaN fails, NULL gives NULL.

    Plain range comparisons, so as a filter it reaches the Parquet scan and
    row groups outside the box are skipped. Use `in_box_flag` to negate.
    """
    lon, lat = _c(lon), _c(lat)
    return (lon.between(grid.lon_min, grid.lon_max)
            & lat.between(grid.lat_min, grid.lat_max))


def in_box_flag(lon: str | Column, lat: str | Column, grid: GridSpec = CITY_GRID) -> Column:
    """Like `in_box`, but never NULL (a NULL coordinate gives False)."""
    return F.coalesce(in_box(lon, lat, grid), F.lit(False))


def ride_in_box(grid: GridSpec = CITY_GRID) -> Column:
    """Filter: pickup and drop-off of a ride event both lie in the box."""
    return in_box("start_lon", "start_lat", grid) & in_box("end_lon", "end_lat", grid)


def grid_x(lon: str | Column, grid: GridSpec = CITY_GRID) -> Column:
    """Integer position east of the box's west edge, in micro-degrees."""
    return F.floor(_c(lon) * F.lit(1e6) + F.lit(0.5)) - F.lit(grid.origin_x)


def grid_y(lat: str | Column, grid: GridSpec = CITY_GRID) -> Column:
    """Integer position north of the box's south edge, in micro-degrees."""
    return F.floor(_c(lat) * F.lit(1e6) + F.lit(0.5)) - F.lit(grid.origin_y)


def idiv(a: Column, b: int | Column) -> Column:
    """Integral division of longs (truncates toward zero; callers pass non-negative values)."""
    b = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", a.cast("long"), b.cast("long"))


def col_of_x(x: Column, grid: GridSpec = CITY_GRID) -> Column:
    """Grid column of an in-box x; the east edge belongs to the last column."""
    return F.least(idiv(x, grid.cell_side), F.lit(grid.n_cols - 1).cast("long"))


def row_of_y(y: Column, grid: GridSpec = CITY_GRID) -> Column:
    """Grid row of an in-box y; the north edge belongs to the last row."""
    return F.least(idiv(y, grid.cell_side), F.lit(grid.n_rows - 1).cast("long"))


def cell_id(lon: str | Column, lat: str | Column, grid: GridSpec = CITY_GRID) -> Column:
    """Cell of a point, row * n_cols + col; NULL outside the box."""
    x, y = grid_x(lon, grid), grid_y(lat, grid)
    cell = row_of_y(y, grid) * grid.n_cols + col_of_x(x, grid)
    return F.when(in_box(lon, lat, grid), cell.cast("int"))


def cell_center_lon(cell: str | Column, grid: GridSpec = CITY_GRID) -> Column:
    col = _c(cell) % grid.n_cols
    return (col * grid.cell_side + grid.cell_side // 2 + grid.origin_x).cast("double") / F.lit(1e6)


def cell_center_lat(cell: str | Column, grid: GridSpec = CITY_GRID) -> Column:
    row = idiv(_c(cell), grid.n_cols)
    return (row * grid.cell_side + grid.cell_side // 2 + grid.origin_y).cast("double") / F.lit(1e6)
