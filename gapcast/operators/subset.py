"""Filter typed pixels and validate that the data satisfies the request."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import DataError, SettingsError
from gapcast.functions.columns import all_of, any_of, first_match, alias_columns
from gapcast.functions.times import utc_timestamp_literal
from gapcast.operators.skew import join_by_group
from gapcast.session import materialize

_ID_COLUMNS = ("pixel_id", "site", "region", "sat_system", "datetime_utc")


@dataclass(frozen=True)
class PixelRequest:
    """Pixel filters and columns to select. An empty list applies no filter; ``start`` and ``end`` are inclusive."""

    regions: tuple[str, ...] = ()
    sites: tuple[str, ...] = ()
    systems: tuple[str, ...] = ()
    start: str | None = None
    end: str | None = None
    columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for timestamp in filter(None, (self.start, self.end)):
            try:
                datetime.fromisoformat(str(timestamp))
            except ValueError as error:
                raise SettingsError(f"{timestamp!r} is no ISO 8601 time") from error

    def in_regions(self) -> Column:
        """Return the region predicate. A region is a set of sites, so it excludes pixels with a null site."""
        if not self.regions:
            return F.lit(True)
        return F.col("region").isin(*self.regions) & F.col("site").isNotNull()

    def in_place_and_time(self) -> Column:
        conditions = [self.in_regions()]
        if self.sites:
            conditions.append(F.col("site").isin(*self.sites))
        if self.start:
            conditions.append(
                F.col("datetime_utc") >= utc_timestamp_literal(self.start)
            )
        if self.end:
            conditions.append(F.col("datetime_utc") <= utc_timestamp_literal(self.end))
        return all_of(conditions)

    def in_named_files(self) -> Column:
        """Match regions on ``file_name``, from which they are derived, to allow predicate pushdown to the scan."""
        file_name = F.col("file_name")
        return any_of(
            file_name.startswith(f"{region}_") | (file_name == region)
            for region in self.regions
        )

    def named_values(self) -> dict[str, tuple[str, ...]]:
        filters = {
            "region": self.regions,
            "site": self.sites,
            "sat_system": self.systems,
        }
        return {name: values for name, values in filters.items() if values}

    def found_values(self) -> dict[str, Column]:
        """Return aggregates that collect the requested values present in the selected pixels."""
        return {name: F.collect_set(name) for name in self.named_values()}


def validate_request(pixels: DataFrame, request: PixelRequest) -> None:
    """Raise ``DataError`` listing all failed checks. Uses one aggregation whose size is bounded by the request."""
    all_rows = F.lit(True)
    checks = [
        ("unknown regions", "region", request.regions, all_rows),
        ("unknown systems", "sat_system", request.systems, all_rows),
        ("unknown sites", "site", request.sites, all_rows),
        ("sites outside the regions", "site", request.sites, request.in_regions()),
        (
            "systems absent from the selection",
            "sat_system",
            request.systems,
            request.in_place_and_time(),
        ),
    ]
    checks = [check for check in checks if check[2]]
    if not checks:
        return
    found_values = pixels.agg(
        *(
            F.collect_set(F.when(F.col(name).isin(*requested) & scope, F.col(name)))
            for _, name, requested, scope in checks
        )
    ).first()
    errors, reported = [], set()
    for (message, name, requested, _), present in zip(checks, found_values):
        if missing := [
            value
            for value in requested
            if value not in present and (name, value) not in reported
        ]:
            errors.append(f"{message}: {missing}")
            reported.update((name, value) for value in missing)
    if errors:
        raise DataError("The pixels cannot meet the request; " + "; ".join(errors))


def require_request_satisfied(
    pixels: DataFrame,
    request: PixelRequest,
    found_values: Mapping[str, Collection[str]],
) -> None:
    """Validate the request against all pixels only if a requested value is missing from ``found_values``."""
    if any(
        set(values).difference(found_values[name])
        for name, values in request.named_values().items()
    ):
        validate_request(pixels, request)


def select_pixels(pixels: DataFrame, request: PixelRequest) -> DataFrame:
    """Filter pixels without validation, keeping the ID columns and any requested columns that exist."""
    selected = pixels.where(request.in_place_and_time())
    available_columns = pixels.columns
    if request.systems:
        selected = selected.where(F.col("sat_system").isin(*request.systems))
    if request.regions and "file_name" in available_columns:
        selected = selected.where(request.in_named_files())
    requested_columns = dict.fromkeys(
        (*_ID_COLUMNS, *(request.columns or available_columns))
    )
    return selected.select(
        *(name for name in requested_columns if name in available_columns)
    )


def subset_pixels(pixels: DataFrame, request: PixelRequest) -> DataFrame:
    """Apply :func:`select_pixels` and fail fast if the pixels do not satisfy the request."""
    selected = select_pixels(pixels, request)
    if aggregates := request.found_values():
        require_request_satisfied(
            pixels, request, selected.agg(*alias_columns(aggregates)).first().asDict()
        )
    return selected


def check_requests(
    pixels: DataFrame, requests: DataFrame, scope: PixelRequest
) -> DataFrame:
    """Validate a table of ``site`` and ``sat_system`` requests that share the regions and time range of ``scope``.

    The pixels are scanned once and counted per site, region and system; all joins use those counts.
    """
    counts = materialize(
        pixels.groupBy("site", "region", "sat_system").agg(
            F.count_if(scope.in_place_and_time()).alias("n")
        )
    )
    systems = counts.select("sat_system", F.lit(True).alias("system_known")).distinct()
    sites = counts.groupBy("site").agg(
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.bool_or(scope.in_regions()).alias("inside"),
    )
    site_system_counts = counts.groupBy("site", "sat_system").agg(F.sum("n").alias("n"))

    joined = join_by_group(requests, systems, ["sat_system"], "left")
    joined = join_by_group(joined, sites, ["site"], "left")
    joined = join_by_group(joined, site_system_counts, ["site", "sat_system"], "left")
    n_rows = F.coalesce("n", F.lit(0))
    error_conditions = {
        "unknown_system": F.col("system_known").isNull(),
        "unknown_site": F.col("regions").isNull(),
        "outside_regions": ~F.col("inside"),
        "system_absent": n_rows == 0,
    }
    return joined.select(
        *requests.columns,
        F.coalesce("regions", F.array()).alias("site_regions"),
        n_rows.alias("n_rows"),
        first_match(error_conditions, "ok").alias("status"),
    )
