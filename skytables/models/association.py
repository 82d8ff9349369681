"""Jointly cluster all sources and detections into moving objects.

The model is a Dirichlet-process mixture. An object has a position and a constant velocity, and each
measurement scatters about that track by its own error. Both unknowns integrate out in closed form, so
a group's evidence depends only on a few sufficient statistics, which are additive when groups merge.

The search starts from small seed cells, so the cost of a dense region is bounded by its occupied cells. It
merges neighbouring groups while the posterior improves, and then assigns each measurement to its most
probable object. A group's search radius depends on its error and possible motion, and the prior for a new
object depends on the local object density (crowding). Like any greedy search, it finds a local optimum.

Search radii are only arcseconds, so the measurements are shuffled once, into sky *patches*, and each patch is
searched within a single task. The search also returns its search circles, and the connected components of
overlapping circles are *islands*. An island that overlaps no other has the same result as in a full-sky
search. Islands that overlap across a patch boundary are merged and searched again. Rows in patches too large
or too dense for one task (the *crowd*) fall back to a join-based implementation of the same search.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from functools import partial, reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.functions import dates, healpix, sphere, zones
from skytables.functions.sphere import ARCSEC, ARCSEC_PER_DEG, double
from skytables.models.patch_search import (
    ARCSEC_PER_RADIAN,
    HOPELESS_GAIN,
    MARGIN,
    REACH_IN_SIGMAS,
    RESULT_TYPES,
    search_patches,
)
from skytables.operators.crowds import find_dense_keys
from skytables.operators.index import filter_valid_positions, with_pixel
from skytables.operators.proximity import pairs_in_circles, pairs_in_reach
from skytables.plans.components import connected_components
from skytables.plans.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_total,
)
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, derive_columns, aliased_columns

_AXES = "xyz"

# Initial patches are HEALPix cells of this order, 7 arcminutes wide. Those over the row limit fall back to joins.
_PATCH_ORDER = 9
MAX_ROWS_PER_PATCH = 100_000

# Target rows per task, small enough to group and sort in memory.
_ROWS_PER_TASK = 250_000

# Converts arcseconds to a search radius in degrees. The sqrt(2) factor makes the quadrature sum of two radii
# at least the sum of the unscaled distances.
_REACH_DEG = math.sqrt(2) * ARCSEC

# Density is estimated by counting occupied cells of this order, which are about as wide as one object's scatter.
_OBJECT_ORDER = 17

# Each measurement's contribution to its group's sufficient statistics.
# Positions are vectors in arcseconds and times are in years.
_SUMS = {
    "n": "1L",
    "log_crowding": "ln(crowding)",
    "w": "weight",
    "wt": "weight * t",
    "wtt": "weight * t * t",
    **{f"w{axis}": f"weight * {axis}" for axis in _AXES},
    **{f"wt{axis}": f"weight * t * {axis}" for axis in _AXES},
}

# Rows that match on all these columns are weighted by ``copies`` during merging, but count once as members.
_MEASUREMENT = [
    "source_id",
    "detection_id",
    "ra_deg",
    "dec_deg",
    "seed",
    "weight",
    "t",
    "crowding",
    "copies",
]
_CIRCLE = ["ra_deg", "dec_deg", "radius_deg"]
_MEMBERSHIP = [
    "object_id",
    "probability",
    "is_spurious",
    "n_members",
    "object_ra",
    "object_dec",
    "east_per_year",
    "north_per_year",
]


@dataclass(frozen=True)
class AssociationPrior:
    """Prior assumptions about the sky and the instruments. Angles are in arcseconds and times are in years.

    Object density is estimated in cells up to ``crowding_scale`` wide. Close companions add to it for measurements
    precise enough to resolve ``companion_scale``. The search starts from seed cells up to ``resolution`` wide.
    """

    moving_share: float = 0.1
    motion_per_year: float = 0.1
    error_floor: float = 0.02
    error_if_missing: float = 0.06
    crowding_scale: float = 240.0
    companions_per_arcsec2: float = 0.01
    companion_scale: float = 0.5
    resolution: float = 0.25


def joint_association(
    sources: DataFrame,
    detections: DataFrame,
    prior: AssociationPrior = AssociationPrior(),
) -> DataFrame:
    """Return one row per valid source and per distinct valid detection, with its assigned object.

    ``probability`` compares that object's leave-one-out fit against all other objects in range and against a new
    object. ``is_spurious`` flags a detection that no other measurement confirms. Each row also has the object's
    ``n_members``, its position at the mean time of all detections, and its motion in arcseconds per year.
    """
    detections = filter_valid_positions(detections).selectExpr(
        "detection_id",
        "ra_deg",
        "dec_deg",
        "err_deg",
        f"{dates.julian_years('observed_at')} AS years",
    )
    sources = filter_valid_positions(sources).selectExpr(
        "source_id", "ra_deg", "dec_deg", "err_deg", "true AS is_source"
    )
    df = sources.unionByName(detections, allowMissingColumns=True)
    return (
        _AssociationSearch(df, prior)
        .members()
        .select("source_id", "detection_id", *_MEMBERSHIP)
    )


class _AssociationSearch:
    """Search the valid rows of both catalogs patch by patch, falling back to joins for dense regions."""

    def __init__(self, df: DataFrame, prior: AssociationPrior) -> None:
        summary = df.selectExpr(
            "count(*)",
            "double(avg(cast(years AS decimal(12, 3))))",
            "min(years)",
            "max(years)",
        )
        n_rows, self._mean_years, *year_bounds = (
            value or 0 for value in summary.first()
        )
        self._max_years = max(abs(bound - self._mean_years) for bound in year_bounds)
        self._n_tasks = max(
            df.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK
        )
        self._seed_order = healpix.order_for_max_width(prior.resolution * ARCSEC)
        self._area_order = healpix.order_for_max_width(prior.crowding_scale * ARCSEC)
        self._patch_order = min(_PATCH_ORDER, self._area_order)
        self._rows = with_pixel(df, self._seed_order, "seed")
        self._prior = prior

    def members(self) -> DataFrame:
        """Return each measurement with its assigned object."""
        df, oversized = _split_oversized_patches(
            add_columns(self._rows, patch=self._cell(self._patch_order))
        )
        fallback_dfs = [
            self._with_crowding(materialize(self._measurements(part)))
            for part in oversized
        ]
        patches = self._with_crowding_in_place(
            self._measurements(df.repartition(self._n_tasks, "patch"))
        )
        solved, too_dense = self._in_patches(patches, bond="seed")
        fallback_dfs += too_dense
        edge_distance = healpix.min_edge_distance_deg(
            "seed", self._seed_order, self._patch_order
        )
        pending_circles = materialize(
            solved.filter(
                f"{zones.pad_radius('radius_deg')} >= {edge_distance}"
            ).select("island", *_CIRCLE)
        )
        while True:
            overlaps = self._overlaps(pending_circles, solved).filter(
                "a_island != b_island"
            )
            overlaps, n_overlaps = materialize_with_total(
                overlaps.selectExpr("a_island AS a", "b_island AS b")
            )
            if n_overlaps == 0:
                return (
                    self._with_crowd(solved, fallback_dfs) if fallback_dfs else solved
                )
            island_to_patch = materialize(
                connected_components(overlaps).selectExpr(
                    "node AS island", "component AS patch"
                )
            )
            df = materialize(
                lookup_join(solved, island_to_patch, ["island"]).select(
                    *_MEASUREMENT, "patch"
                )
            )
            df, oversized = _split_oversized_patches(df)
            # A merged patch remains a single island, so every iteration reduces the number of islands.
            recomputed, too_dense = self._in_patches(
                df.repartition("patch"), bond="patch"
            )
            fallback_dfs += [*oversized, *too_dense]
            solved = lookup_join(
                solved, island_to_patch, ["island"], "left_anti"
            ).unionByName(recomputed)
            pending_circles = recomputed.select("island", *_CIRCLE).dropna()

    def _cell(self, order: int) -> str:
        return healpix.ancestor("seed", self._seed_order, order)

    def _measurements(self, df: DataFrame) -> DataFrame:
        """Convert rows to deduplicated, weighted points in space and time. Missing times default to the mean time."""
        prior = self._prior
        error_arcsec = f"if(err_deg > 0D AND err_deg < 180D, err_deg * {ARCSEC_PER_DEG}D, {double(prior.error_if_missing)})"
        point_cols = aliased_columns(
            weight=f"1D / (pow({error_arcsec}, 2D) + {double(prior.error_floor**2)})",
            t=f"coalesce(years - {double(self._mean_years)}, 0D)",
        )
        deduplicated = df.groupBy(*df.columns).agg(
            *aliased_columns(copies="if(is_source, count(*), 1L)")
        )
        grouped = deduplicated.groupBy(
            "patch",
            "seed",
            "source_id",
            "detection_id",
            "ra_deg",
            "dec_deg",
            *point_cols,
        )
        return grouped.agg(*aliased_columns(copies="sum(copies)"))

    def _with_crowding(self, measurements: DataFrame) -> DataFrame:
        """Add ``crowding``, an estimate of the objects per square arcsecond around each measurement."""
        with_area = add_columns(measurements, area=self._cell(self._area_order))
        n_objects = (
            f"count(DISTINCT {self._cell(min(self._seed_order, _OBJECT_ORDER))})"
        )
        area_counts = materialize_if_large(
            with_area.groupBy("area").agg(*aliased_columns(n_objects=n_objects))
        )
        return add_columns(
            lookup_join(with_area, area_counts, ["area"]),
            crowding=self._crowding("n_objects"),
        )

    def _with_crowding_in_place(self, patches: DataFrame) -> DataFrame:
        """Shuffle-free :meth:`_with_crowding` for size-limited patches that each lie in one partition."""
        window = "PARTITION BY patch, area"
        cell = self._cell(min(self._seed_order, _OBJECT_ORDER))
        with_area = add_columns(patches, area=self._cell(self._area_order))
        ranked = add_columns(
            with_area, rank=f"dense_rank() OVER ({window} ORDER BY {cell})"
        )
        return add_columns(
            ranked, crowding=self._crowding(f"max(rank) OVER ({window})")
        )

    def _crowding(self, n_objects: str) -> str:
        prior = self._prior
        companion_density = f"{double(prior.companions_per_arcsec2)} * exp(-1D / weight / {double(prior.companion_scale**2)})"
        return f"{n_objects} / {healpix.cell_area_deg2(self._area_order)} / {ARCSEC_PER_DEG**2}D + {companion_density}"

    def _in_patches(
        self, patches: DataFrame, bond: str
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Search patches that each lie in one partition. Returns the solved rows, and any that were too dense."""
        df = _with_scaled_vector(
            patches.select(*_MEASUREMENT, "patch").sortWithinPartitions("patch")
        )
        search = partial(
            search_patches,
            prior=SimpleNamespace(**asdict(self._prior)),
            max_years=self._max_years,
        )
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in [*df.dtypes, *RESULT_TYPES.items()]
        )
        results = add_columns(df, bond=bond, **_SUMS).mapInArrow(search, schema)
        members = _with_report_columns(results, self._prior, "island", "radius_deg")
        members, n_unsolved = materialize_with_total(
            members, "count_if(island IS NULL)"
        )
        return members.filter("island IS NOT NULL"), (
            [members.filter("island IS NULL")] if n_unsolved else []
        )

    def _overlaps(self, circles: DataFrame, solved: DataFrame) -> DataFrame:
        """Spatially join ``circles`` (side a) to the overlapping search circles of solved islands."""
        prior = self._prior
        padded_radius = zones.pad_radius("1.5D * radius_deg")
        typical_spread = math.hypot(
            2 * prior.error_if_missing, prior.motion_per_year * min(self._max_years, 10)
        )
        islands = solved.select("island", *_CIRCLE).dropna()
        sides = (
            add_columns(side, reach_deg=padded_radius).drop("radius_deg")
            for side in (circles, islands)
        )
        pairs = pairs_in_reach(
            *sides, usual_reach_deg=3 * REACH_IN_SIGMAS * typical_spread * ARCSEC
        )
        return pairs.filter("1.5D * sep_deg < a_reach_deg + b_reach_deg")

    def _with_crowd(
        self, solved: DataFrame, fallback_dfs: list[DataFrame]
    ) -> DataFrame:
        """Run the join-based search on the fallback rows and on every island that their search circles overlap."""
        df = reduce(
            DataFrame.unionByName, (part.select(*_MEASUREMENT) for part in fallback_dfs)
        )
        # Including nearby islands up front usually avoids a second search.
        spread = (
            f"sqrt(1D / weight + pow({double(self._prior.motion_per_year)} * t, 2D))"
        )
        circles = add_columns(
            df, radius_deg=f"{double(MARGIN)} * {_search_radius(spread)}"
        ).select(*_CIRCLE)
        members = None
        while True:
            overlapping, n_overlapping = materialize_with_total(
                self._overlaps(circles, solved).select("island").distinct()
            )
            if n_overlapping == 0 and members is not None:
                return solved.drop("island", "radius_deg").unionByName(members)
            to_recompute, solved = (
                lookup_join(solved, overlapping, ["island"], how)
                for how in ("left_semi", "left_anti")
            )
            df = materialize(df.unionByName(to_recompute.select(*_MEASUREMENT)))
            members, circles = _search_by_joins(df, self._max_years, self._prior)


def _split_oversized_patches(df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Split rows into those whose ``patch`` fits in one task and those in oversized patches, if any."""
    oversized_keys, n_oversized = materialize_with_total(
        find_dense_keys(df, "patch", MAX_ROWS_PER_PATCH)
    )
    if n_oversized == 0:
        return df, []
    regular_df, oversized_df = (
        lookup_join(df, oversized_keys, ["patch"], how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df, [oversized_df]


def _search_by_joins(
    measurements: DataFrame, max_years: float, prior: AssociationPrior
) -> tuple[DataFrame, DataFrame]:
    """Cluster any number of materialized measurements using joins. Returns the members and all search circles."""
    seeded = _with_scaled_vector(measurements).withColumnRenamed("seed", "object_id")
    seeds = materialize(
        _sum_by_object(
            seeded, {name: f"{term} * copies" for name, term in _SUMS.items()}
        )
    )
    groups, circles = _merge_groups(seeds, prior)
    tracks = materialize(_with_track(groups, prior).drop(*_SUMS.keys() - {"n", "w"}))
    displacement = f"sqrt({' + '.join(f'pow(v_{axis}, 2D)' for axis in _AXES)}) * {double(max_years)}"
    tracks = add_columns(
        tracks,
        reach_deg=f"({REACH_IN_SIGMAS} / sqrt(w) + {displacement}) * {double(_REACH_DEG)}",
    )
    points = add_columns(
        measurements,
        reach_deg=f"{REACH_IN_SIGMAS} / sqrt(weight) * {double(_REACH_DEG)}",
    )
    circles += [
        side.withColumnRenamed("reach_deg", "radius_deg") for side in (tracks, points)
    ]
    members = _with_scaled_vector(
        materialize(_assign_memberships(points, tracks, prior))
    )
    objects = materialize(
        _sum_by_object(members, {f"total_{name}": term for name, term in _SUMS.items()})
    )
    members = _with_report_columns(
        lookup_join(members, objects, ["object_id"], "left"), prior
    )
    return members, reduce(
        DataFrame.unionByName, (part.select(*_CIRCLE) for part in circles)
    )


def _with_scaled_vector(df: DataFrame) -> DataFrame:
    scale = double(ARCSEC_PER_RADIAN)
    return add_columns(
        df,
        **{
            axis: f"{component} * {scale}"
            for axis, component in sphere.unit_vector().items()
        },
    )


def _sum_by_object(df: DataFrame, terms: dict[str, str]) -> DataFrame:
    return df.groupBy("object_id").agg(
        *aliased_columns(**{name: f"sum({term})" for name, term in terms.items()})
    )


def _motion_stages(group: str, prior: AssociationPrior) -> list[dict[str, str]]:
    """Build the stages that derive a group's drift and log odds of moving from the sums prefixed with ``group``."""
    variance = double(prior.motion_per_year**2)
    drift_squared = " + ".join(f"pow({group}drift_{axis}, 2D)" for axis in _AXES)
    prior_log_odds = double(math.log(prior.moving_share / (1 - prior.moving_share)))
    log_likelihood_ratio = (
        f"({drift_squared}) / (2D * {group}leverage) - ln({variance} * {group}leverage)"
    )
    return [
        {
            f"{group}leverage": f"greatest(0D, {group}wtt - pow({group}wt, 2D) / {group}w) + 1D / {variance}",
            **{
                f"{group}drift_{axis}": f"{group}wt{axis} - {group}wt * {group}w{axis} / {group}w"
                for axis in _AXES
            },
        },
        {f"{group}moves": f"{prior_log_odds} + {log_likelihood_ratio}"},
    ]


def _log_evidence(group: str, prior: AssociationPrior) -> str:
    """Return SQL for the terms of a group's log posterior that do not cancel in a merge, excluding its scatter."""
    size = f"{group}n"
    motion_log_odds = f"{group}moves"
    log_gamma_of_size = f"({size} - 0.5D) * ln({size}) - {size} + ln(2D * pi()) / 2D + 1D / (12D * {size})"
    motion_term = (
        f"greatest({motion_log_odds}, 0D) + log1p(exp(-abs({motion_log_odds})))"
    )
    constant = double(2 * math.pi * (1 - prior.moving_share))
    return f"(ln({constant} / {group}w) + {group}log_crowding / {size} + {log_gamma_of_size} + {motion_term})"


def _merge_groups(
    groups: DataFrame, prior: AssociationPrior
) -> tuple[DataFrame, list[DataFrame]]:
    """Merge groups until no merge improves the posterior. Returns the groups and each iteration's search circles.

    Groups with no merge candidate are finalised early, which keeps later iterations small.
    """
    converged, circles = [], []
    while True:
        centroids = derive_columns(
            groups, [], **sphere.vector_to_radec("wx", "wy", "wz")
        )
        centroids = add_columns(
            centroids,
            spread=f"sqrt(1D / w + pow({double(prior.motion_per_year)} * wt / w, 2D))",
        )
        circles.append(add_columns(centroids, radius_deg=_search_radius("spread")))
        merges, n_improving = materialize_with_total(
            _find_merge_candidates(circles[-1], prior), "count_if(gain > 0D)"
        )
        if n_improving == 0:
            return reduce(DataFrame.unionByName, converged, groups), circles
        candidate_ids = merges.selectExpr(
            "explode(array(object_id, target_id)) AS object_id"
        )
        converged.append(groups.join(candidate_ids, "object_id", "left_anti"))
        active_groups = groups.join(candidate_ids, "object_id", "left_semi").join(
            _select_merges(merges.filter("gain > 0D")), "object_id", "left"
        )
        active_groups = active_groups.withColumn(
            "object_id", F.coalesce("target_id", "object_id")
        )
        groups = materialize(
            _sum_by_object(active_groups, {name: name for name in _SUMS})
        )


def _search_radius(spread: str) -> str:
    return f"{REACH_IN_SIGMAS} * sqrt(2D) * {spread} / {ARCSEC_PER_DEG}D"


def _find_merge_candidates(circles: DataFrame, prior: AssociationPrior) -> DataFrame:
    """Find merges of a group into a higher-weight neighbour whose log-posterior ``gain`` exceeds ``HOPELESS_GAIN``."""
    # Keep each pair once, from the group with the larger positional uncertainty at time 0.
    pairs = pairs_in_circles(circles, circles.drop("radius_deg")).filter(
        _is_less("spread", "b", "a")
    )
    motion_stages = zip(
        *(_motion_stages(group, prior) for group in ("a_", "b_", "both_"))
    )
    stages = [
        {f"both_{name}": f"a_{name} + b_{name}" for name in _SUMS},
        *(a | b | both for a, b, both in motion_stages),
    ]
    added_scatter = f"a_w * b_w / both_w * pow(sep_deg * {ARCSEC_PER_DEG}D, 2D) / 2D"
    gain = " - ".join(
        [
            *(_log_evidence(group, prior) for group in ("both_", "a_", "b_")),
            added_scatter,
        ]
    )
    scored = derive_columns(pairs, stages, gain=gain)
    a_has_lower_weight = _is_less("w", "a", "b")
    return scored.filter(f"gain > {double(HOPELESS_GAIN)}").selectExpr(
        f"if({a_has_lower_weight}, a_object_id, b_object_id) AS object_id",
        f"if({a_has_lower_weight}, b_object_id, a_object_id) AS target_id",
        "gain",
    )


def _is_less(value: str, side: str, other: str) -> str:
    """Return a SQL predicate that orders the two groups of a pair by ``value``, breaking ties by id."""
    left_col = f"{side}_{value}"
    right_col = f"{other}_{value}"
    return f"({left_col} < {right_col} OR {left_col} = {right_col} AND {side}_object_id < {other}_object_id)"


def _select_merges(merges: DataFrame) -> DataFrame:
    """Select each group's best target among those that have no merge target of their own.

    The highest-weight group never has one, so every iteration makes progress.
    """
    eligible = merges.join(
        merges.selectExpr("object_id AS target_id"), "target_id", "left_anti"
    )
    return eligible.groupBy("object_id").agg(
        *aliased_columns(target_id="max_by(target_id, struct(gain, target_id))")
    )


def _with_track(groups: DataFrame, prior: AssociationPrior) -> DataFrame:
    """Add a group's expected velocity ``v_*`` and position ``p_*`` at time 0, also as ``ra_deg`` and ``dec_deg``."""
    velocity = {
        f"_v{axis}": f"drift_{axis} / leverage / (1D + exp(-moves))" for axis in _AXES
    }
    position = {f"_p{axis}": f"(w{axis} - _v{axis} * wt) / w" for axis in _AXES}
    output_cols = {
        f"{prefix}_{axis}": f"_{prefix}{axis}" for prefix in "pv" for axis in _AXES
    }
    return derive_columns(
        groups,
        [*_motion_stages("", prior), velocity, position],
        **output_cols,
        **sphere.vector_to_radec(*position),
    )


def _measurement_density() -> str:
    """Return SQL for a group's expected measurements per square arcsecond at a measurement's position and time."""
    squared_residual = " + ".join(
        f"pow({axis} - p_{axis} - v_{axis} * t, 2D)" for axis in _AXES
    )
    variance = "(1D / weight + 1D / w)"
    return (
        f"n * exp(-({squared_residual}) / (2D * {variance})) / (2D * pi() * {variance})"
    )


def _assign_memberships(
    points: DataFrame, tracks: DataFrame, prior: AssociationPrior
) -> DataFrame:
    """Assign each measurement its most probable ``object_id``, with the density of competing objects as ``rivals``.

    Measurements with no nearby track form one new object per seed cell.
    """
    candidates = pairs_in_reach(
        tracks,
        points,
        usual_reach_deg=REACH_IN_SIGMAS * 2 * prior.error_if_missing * _REACH_DEG,
    )
    candidates = _with_scaled_vector(
        candidates.withColumnsRenamed({"b_ra": "ra_deg", "b_dec": "dec_deg"})
    )
    scored = candidates.select(
        *_MEASUREMENT, "object_id", *aliased_columns(density=_measurement_density())
    )
    agg_exprs = aliased_columns(
        object_id=f"if(max(density) > weight * exp({double(HOPELESS_GAIN)}), max_by(object_id, density), -1 - seed)",
        rivals="coalesce(copies * sum(density) - max(density), 0D)",
    )
    return (
        scored.unionByName(points, allowMissingColumns=True)
        .groupBy(*_MEASUREMENT)
        .agg(*agg_exprs)
    )


def _with_report_columns(
    members: DataFrame, prior: AssociationPrior, *columns: str
) -> DataFrame:
    """Derive the output columns from each member's ``rivals`` and its object's ``total_*`` sums."""
    passthrough_cols = [*_MEASUREMENT, "object_id", *columns]
    packed = add_columns(members, kept=f"struct({', '.join(passthrough_cols)})").drop(
        "ra_deg", "dec_deg"
    )
    scored = _with_probability(packed, prior)
    objects = scored.select(
        "kept",
        "probability",
        *aliased_columns(**{name: f"total_{name}" for name in _SUMS}),
    )
    ra, dec = "radians(ra_deg)", "radians(dec_deg)"
    return _with_track(objects, prior).selectExpr(
        "kept.*",
        "probability",
        "n = 1 AND kept.source_id IS NULL AS is_spurious",
        "bigint(n) AS n_members",
        "ra_deg AS object_ra",
        "dec_deg AS object_dec",
        f"v_y * cos({ra}) - v_x * sin({ra}) AS east_per_year",
        f"v_z * cos({dec}) - (v_x * cos({ra}) + v_y * sin({ra})) * sin({dec}) AS north_per_year",
    )


def _with_probability(members: DataFrame, prior: AssociationPrior) -> DataFrame:
    """Score each member against its object's leave-one-out track. Singletons get the probability of a new object."""
    leave_one_out_sums = {
        name: f"if(total_n > 1 AND total_w > weight, total_{name} - {term}, NULL)"
        for name, term in _SUMS.items()
    }
    scored = add_columns(
        _with_track(derive_columns(members, [], **leave_one_out_sums), prior),
        own=f"coalesce({_measurement_density()}, 0D)",
    )
    return add_columns(
        scored, probability="if(total_n > 1, own, crowding) / (own + crowding + rivals)"
    )
