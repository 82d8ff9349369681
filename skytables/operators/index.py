"""Assign HEALPix cells to catalog rows and convert between grid orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import healpix, sphere
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.plans.numbering import with_row_number
from skytables.plans.stages import add_columns, derive_columns

_DECLINATION_TOLERANCE_DEG = 1e-9


def filter_valid_positions(catalog: DataFrame) -> DataFrame:
    """Return rows with a valid sky position. The filter supports Parquet predicate pushdown."""
    return catalog.filter(sphere.is_valid_position())


def filter_invalid_positions(catalog: DataFrame) -> DataFrame:
    """Return rows whose position is null, NaN or out of range."""
    return catalog.filter(f"{sphere.is_valid_position()} IS NOT TRUE")


def with_angles(catalog: DataFrame) -> DataFrame:
    """Add longitude ``phi`` and colatitude ``theta`` in radians. Both are null for invalid positions."""
    return add_columns(
        catalog,
        phi=f"if({sphere.is_valid_position()}, {sphere.phi('ra_deg')}, NULL)",
        theta=f"if({sphere.is_valid_position()}, {sphere.theta('dec_deg')}, NULL)",
    )


def with_degrees(catalog: DataFrame) -> DataFrame:
    """Add ``ra_deg`` and ``dec_deg``, derived from ``phi`` and ``theta``."""
    return add_columns(
        catalog,
        ra_deg=sphere.right_ascension("phi"),
        dec_deg=sphere.declination("theta"),
    )


def with_pixel(
    catalog: DataFrame, order: int = INDEX_ORDER, name: str = "pix"
) -> DataFrame:
    """Drop rows with invalid positions and add each remaining row's cell at ``order``."""
    stages = healpix.cell_stages(sphere.phi("ra_deg"), sphere.theta("dec_deg"), order)
    return derive_columns(filter_valid_positions(catalog), stages, **{name: "_cell"})


def index_catalog(catalog: DataFrame, order: int = INDEX_ORDER) -> DataFrame:
    """Add ``phi``, ``theta`` and ``pix`` to every row. All three are null for invalid positions."""
    return derive_columns(
        with_angles(catalog),
        healpix.cell_stages("phi", "theta", order),
        pix="nvl2(phi, _cell, NULL)",
    )


def find_misindexed_rows(
    indexed: DataFrame, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Return rows whose stored ``pix`` differs from ``true_pix``, recomputed from ``phi`` and ``theta``."""
    return derive_columns(
        indexed, healpix.cell_stages("phi", "theta", from_order), true_pix="_cell"
    ).filter("pix != true_pix")


def degrade_catalog(
    indexed: DataFrame, to_order: int, from_order: int = INDEX_ORDER, name: str = "cell"
) -> DataFrame:
    """Add each row's cell at a coarser order."""
    return add_columns(indexed, **{name: ancestor("pix", from_order, to_order)})


def degrade_cells(cells: DataFrame, to_order: int) -> DataFrame:
    """Add ``coarse_order`` and ``coarse_cell`` to a cell set. Cells at ``to_order`` or coarser map to themselves."""
    healpix.check_orders(to_order)
    coarse_order = f"least(cell_order, {to_order})"
    return add_columns(
        cells,
        coarse_order=coarse_order,
        coarse_cell=ancestor("cell", "cell_order", coarse_order),
    )


def with_parent_quadrant(
    indexed: DataFrame, parent_order: int, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Add ``parent``, the row's cell at ``parent_order``, and ``quadrant``, the child (0-3) containing the row."""
    return add_columns(
        indexed,
        parent=ancestor("pix", from_order, parent_order),
        quadrant=f"int({ancestor('pix', from_order, parent_order + 1)} & 3)",
    )


def with_ancestors(
    indexed: DataFrame, orders: Sequence[int], from_order: int = INDEX_ORDER
) -> DataFrame:
    """Add each row's cells at ``orders`` as an array (``ancestors``) and a directory path (``cell_path``)."""
    ancestor_exprs = ", ".join(ancestor("pix", from_order, order) for order in orders)
    return add_columns(
        indexed,
        ancestors=f"array({ancestor_exprs})",
        cell_path=f"concat_ws('/', {ancestor_exprs})",
    )


def with_source_id(catalog: DataFrame, name: str = "source_id") -> DataFrame:
    """Add unique, non-consecutive ids without a shuffle. The ids depend on the input partitioning."""
    return add_columns(catalog, **{name: "monotonically_increasing_id()"})


def number_sources(
    indexed: DataFrame, then_by: Sequence[str], name: str = "source_no"
) -> DataFrame:
    """Add a 0-based row number ordered by ``pix`` and ``then_by``. Deterministic if they form a unique key."""
    return with_row_number(indexed, ["pix", *then_by], name)


def select_cell(
    catalog: DataFrame, cell: int, order: int, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Return the rows inside ``cell``, including their ``pix``.

    If ``pix`` already exists, a range filter on it allows Parquet data skipping. Otherwise, the cell's
    declination range is pushed down to the scan, and only the rows in that range are indexed.
    """
    healpix.check_orders(order, from_order)
    if not 0 <= cell < healpix.cell_count(order):
        raise ValueError(f"there is no cell {cell} at order {order}")
    if "pix" not in catalog.columns:
        min_dec, max_dec = healpix.declination_range(cell, order)
        in_dec_range = catalog.dec_deg.between(
            min_dec - _DECLINATION_TOLERANCE_DEG, max_dec + _DECLINATION_TOLERANCE_DEG
        )
        catalog = with_pixel(catalog.filter(in_dec_range), from_order)
    pixels_per_cell = 4 ** (from_order - order)
    return catalog.filter(
        f"pix >= {cell * pixels_per_cell} AND pix < {(cell + 1) * pixels_per_cell}"
    )
