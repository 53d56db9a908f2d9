"""Cross-validation by year: each fold validates on one year and tests on the next, with one year held out."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import DataError
from gapcast.functions.columns import any_of, first_match, lookup, stack_rows
from gapcast.layout import PanelLayout
from gapcast.operators.panel import is_sample

FINAL_TEST_YEAR = 2023
FINAL_TEST = "final_test"
FOLD_SPLITS = ("train", "val", "test")
MIN_FOLD_YEARS = len(FOLD_SPLITS)


@dataclass(frozen=True)
class Fold:
    """A fold that validates on one year, tests on another, and trains on the rest, excluding the final test year."""

    val_year: int
    test_year: int
    final_year: int = FINAL_TEST_YEAR

    @property
    def name(self) -> str:
        return f"fold_{self.val_year}"

    def split(self, year: Column) -> Column:
        holdout_years = {
            "val": self.val_year,
            "test": self.test_year,
            FINAL_TEST: self.final_year,
        }
        return first_match(
            {name: year == split_year for name, split_year in holdout_years.items()},
            "train",
        )


@dataclass(frozen=True)
class YearFolds:
    """Cross-validation folds over ``years``, which must be in ascending order and exclude ``final_year``."""

    years: tuple[int, ...]
    final_year: int

    @classmethod
    def over(
        cls, sample_years: Iterable[int], final_year: int = FINAL_TEST_YEAR
    ) -> YearFolds:
        years = sorted(set(sample_years))
        if final_year not in years or len(years) <= MIN_FOLD_YEARS:
            raise DataError(
                f"Samples must cover {final_year} and {MIN_FOLD_YEARS} other years, but they cover {years}"
            )
        return cls(tuple(year for year in years if year != final_year), final_year)

    @classmethod
    def of_samples(
        cls, samples: DataFrame, final_year: int = FINAL_TEST_YEAR
    ) -> YearFolds:
        return cls.over(
            samples.agg(F.collect_set(F.year("obs_date"))).first()[0], final_year
        )

    @property
    def folds(self) -> list[Fold]:
        test_years = (*self.years[1:], self.years[0])
        return [
            Fold(val_year, test_year, self.final_year)
            for val_year, test_year in zip(self.years, test_years)
        ]

    def fold(self, name: str) -> Fold:
        folds_by_name = {fold.name: fold for fold in self.folds}
        if name not in folds_by_name:
            raise DataError(
                f"There is no fold {name!r}; available: {list(folds_by_name)}"
            )
        return folds_by_name[name]

    def split_years(self, fold: Fold) -> dict[str, list[int]]:
        train_years = [
            year for year in self.years if year not in (fold.val_year, fold.test_year)
        ]
        return {
            "train": train_years,
            "val": [fold.val_year],
            "test": [fold.test_year],
            FINAL_TEST: [self.final_year],
        }

    def memberships(self) -> dict[str, Column]:
        """Return expressions for each row's validation fold and test fold; both are null in the final test year."""
        year = F.year("obs_date")
        return {
            "val_fold": lookup(year, {fold.val_year: fold.name for fold in self.folds}),
            "test_fold": lookup(
                year, {fold.test_year: fold.name for fold in self.folds}
            ),
        }


def explode_by_fold(
    samples: DataFrame, folds: Sequence[Fold], splits: Sequence[str] = FOLD_SPLITS
) -> DataFrame:
    """Explode samples to one row per fold, adding ``fold`` and ``split_name`` and filtering to ``splits``.

    If the samples are partitioned by ``obs_year``, partition pruning skips the years that no fold needs.
    """
    year = F.col("obs_year") if "obs_year" in samples.columns else F.year("obs_date")
    if len(folds) == 1:
        # Avoid a generator so that downstream filters on the split are also pushed down to the scan.
        assigned = samples.select(
            F.lit(folds[0].name).alias("fold"),
            folds[0].split(year).alias("split_name"),
            "*",
        )
        return assigned.where(F.col("split_name").isin(*splits))
    filtered = samples.where(any_of(fold.split(year).isin(*splits) for fold in folds))
    assigned = filtered.select(
        stack_rows(
            "fold", {fold.name: {"split_name": fold.split(year)} for fold in folds}
        ),
        "*",
    )
    return assigned.where(F.col("split_name").isin(*splits))


def site_sample_years(
    deduped: DataFrame, layout: PanelLayout, final_year: int = FINAL_TEST_YEAR
) -> DataFrame:
    """Return each site's yearly sample counts and a ``status`` indicating eligibility for per-site training."""
    yearly_counts = deduped.groupBy("site", F.year("obs_date").alias("year")).agg(
        F.count_if(is_sample(layout)).alias("n")
    )
    is_final = F.col("year") == final_year
    site_stats = yearly_counts.groupBy("site").agg(
        F.sort_array(
            F.collect_list(F.when(~is_final & (F.col("n") > 0), F.struct("year", "n")))
        ).alias("years"),
        F.sum(F.when(~is_final, F.col("n"))).alias("n_rotating"),
        F.sum(F.when(is_final, F.col("n")).otherwise(0)).alias("n_final"),
    )
    skip_conditions = {
        "no_final_year": F.col("n_final") == 0,
        "too_few_years": F.size("years") < MIN_FOLD_YEARS,
    }
    return site_stats.withColumn("status", first_match(skip_conditions, "ok"))


def plan_site_folds(
    deduped: DataFrame, layout: PanelLayout, final_year: int = FINAL_TEST_YEAR
) -> DataFrame:
    """Build folds from each site's own samples. Ineligible sites get a single row with the reason in ``status``."""
    is_eligible = F.col("status") == "ok"
    folds = site_sample_years(deduped, layout, final_year).select(
        "*",
        F.posexplode_outer(F.when(is_eligible, F.col("years"))).alias(
            "position", "val"
        ),
    )
    val = F.col("val")
    test = F.coalesce(F.get("years", F.col("position") + 1), F.get("years", 0))
    fold_columns = {
        "val_year": val["year"],
        "test_year": test["year"],
        "train_years": F.array_except(
            F.col("years.year"), F.array(val["year"], test["year"])
        ),
        "n_train": F.col("n_rotating") - val["n"] - test["n"],
        "n_val": val["n"],
        "n_test": test["n"],
        "n_final": F.col("n_final"),
    }
    return folds.select(
        "site",
        F.concat(F.lit("fold_"), val["year"].cast("string")).alias("fold"),
        "status",
        *(F.when(is_eligible, expr).alias(name) for name, expr in fold_columns.items()),
    )
