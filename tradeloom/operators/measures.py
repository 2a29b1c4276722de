"""Reusable measure definitions that can be evaluated with any grouping and filters."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.expressions import all_of, case_of, case_when, literal, is_in
from tradeloom.operators.frames import (
    aggregate,
    attach_row,
    project,
    to_rows,
    union_all,
)

ALL = "(all)"
BLANK = "(blank)"


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from `first` to `last`."""

    first: object
    last: object


# Filter values selected in a report's slicers, keyed by dimension.
Selection = Mapping[str, Collection[object] | Between]

# Named grouping sets, one per subtotal level.
Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True, eq=False)
class MeasureGroup:
    """Measures aggregated from the same source rows.

    `rows` returns the source rows with the requested dimensions, so it only performs the joins it
    needs. Groupings and filters apply only to the listed `dimensions`; the measures ignore any
    others. If `per` is set, the rows are first pre-aggregated to `per_measures` for each value of
    that column, and the measures aggregate those results. Counts and sums over no rows are 0 unless
    `null_if_empty` is set.
    """

    rows: Callable[[Collection[str]], DataFrame]
    dimensions: Collection[str]
    measures: Mapping[str, str]
    per: str | None = None
    per_measures: Mapping[str, str] = field(default_factory=dict)
    null_if_empty: bool = False

    def selected(
        self, selection: Selection, output_dimensions: Collection[str] = ()
    ) -> DataFrame:
        """Return the source rows with `output_dimensions`, applying only the filters on this group's dimensions."""
        filters = {
            name: values
            for name, values in selection.items()
            if name in self.dimensions
        }
        return self.rows({*output_dimensions, *filters}).where(
            all_of(_filter_predicate(name, values) for name, values in filters.items())
        )


@dataclass(frozen=True)
class Formula:
    """A measure derived from other measures."""

    inputs: Sequence[str]
    expression: str


@dataclass(frozen=True)
class Chart:
    """Measures plotted along one dimension. Without an axis they are scalar values, as on KPI cards.

    Points are sorted by the `order_by` measure descending, if set, and then by label ascending.
    """

    axis: str | None
    measures: Sequence[str]
    order_by: str | None = None


@dataclass(frozen=True)
class Model:
    """A semantic model holding the measures of one business domain."""

    groups: Sequence[MeasureGroup]
    formulas: Mapping[str, Formula] = field(default_factory=dict)

    @property
    def measures(self) -> list[str]:
        return [
            *(name for group in self.groups for name in group.measures),
            *self.formulas,
        ]

    @property
    def dimensions(self) -> set[str]:
        return {name for group in self.groups for name in group.dimensions}

    def rows_behind(self, measure: str, selection: Selection) -> DataFrame:
        """Return a measure's source rows, filtered by `selection`."""
        self._require_known([measure], selection)
        return next(
            group for group in self.groups if measure in group.measures
        ).selected(selection)

    def evaluate(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        selection: Selection | None = None,
        levels: Levels | None = None,
    ) -> DataFrame:
        """Compute `measures` for each combination of `by` values present in the first measure's source rows.

        `levels` defines subtotals as named subsets of `by`. The result then has a `level` column,
        and rolled-up dimensions show `(all)`. Where a later measure has no matching rows, its counts
        and sums are 0 by default and its ratios and means are null.
        """
        selection = selection or {}
        self._require_known(measures, [*by, *selection])
        measure_to_group = {
            name: group for group in self.groups for name in group.measures
        }
        formulas = {
            name: self.formulas.get(name, Formula([name], name)) for name in measures
        }
        base_measures = list(
            dict.fromkeys(
                name for formula in formulas.values() for name in formula.inputs
            )
        )
        if unsupported_dimensions := set(by) - set(
            measure_to_group[base_measures[0]].dimensions
        ):
            raise ValueError(
                f"{measures[0]} can't come first, as it ignores {', '.join(sorted(unsupported_dimensions))}"
            )

        result_df = None
        for group in dict.fromkeys(measure_to_group[name] for name in base_measures):
            measure_names = [
                name for name in base_measures if measure_to_group[name] is group
            ]
            group_df = _evaluate_group(
                group, measure_names, by, selection, levels or {}
            )
            result_df = (
                group_df
                if result_df is None
                else _join_measures(
                    result_df, group_df, measure_names, group.null_if_empty
                )
            )
        measure_exprs = {name: formula.expression for name, formula in formulas.items()}
        return project(
            result_df, *(_level_labels(by, levels) if levels else by), **measure_exprs
        )

    def ordered_charts(
        self, charts: Mapping[str, Chart], selection: Selection | None = None
    ) -> DataFrame:
        """Return one row per data point: `chart`, `label`, a 1-based `position` and the measures of all charts.

        The charts must have distinct axes and share a single pass over each measure group. Each window
        partition holds the points of one chart.
        """
        axes = [chart.axis for chart in charts.values() if chart.axis]
        if len({chart.axis for chart in charts.values()}) < len(charts):
            raise ValueError("the charts need different axes")
        measures = list(
            dict.fromkeys(name for chart in charts.values() for name in chart.measures)
        )
        sort_keys = {name: chart.order_by or "0" for name, chart in charts.items()}
        required_measures = dict.fromkeys(
            [
                *measures,
                *(chart.order_by for chart in charts.values() if chart.order_by),
            ]
        )
        levels = {
            name: [chart.axis] if chart.axis else [] for name, chart in charts.items()
        }
        label = case_of(
            "level",
            {
                name: f"string({chart.axis or literal(ALL)})"
                for name, chart in charts.items()
            },
        )
        points_df = project(
            self.evaluate(list(required_measures), axes, selection, levels),
            *required_measures,
            chart="level",
            label=label,
        )
        position = f"row_number() OVER (PARTITION BY chart ORDER BY {case_of('chart', sort_keys)} DESC, label)"
        return points_df.selectExpr(
            "chart", "label", f"{position} AS position", *measures
        )

    def chart_data(
        self, charts: Mapping[str, Chart], selection: Selection | None = None
    ) -> DataFrame:
        """Return the charts' data points in long format: `chart`, axis `label`, `measure` and `value`."""

        def evaluate_chart(name: str, chart: Chart) -> DataFrame:
            measures_df = self.evaluate(
                chart.measures, [chart.axis] if chart.axis else [], selection
            )
            label = f"string({chart.axis or 'NULL'})"
            rows = [
                (literal(name), label, literal(measure), f"double({measure})")
                for measure in chart.measures
            ]
            return to_rows(measures_df, ("chart", "label", "measure", "value"), rows)

        return union_all(evaluate_chart(name, chart) for name, chart in charts.items())

    def _require_known(
        self, measures: Collection[str], dimensions: Collection[str]
    ) -> None:
        if unknown := (set(measures) - set(self.measures)) | (
            set(dimensions) - self.dimensions
        ):
            raise ValueError(
                f"unknown measures or dimensions: {', '.join(sorted(unknown))}"
            )


def _filter_predicate(dimension: str, values: Collection[object] | Between) -> str:
    if isinstance(values, Between):
        return f"{dimension} BETWEEN {literal(values.first)} AND {literal(values.last)}"
    return is_in(dimension, values)


def _rollup_dimensions(by: Sequence[str], levels: Levels) -> list[str]:
    """Return the dimensions that are rolled up in at least one subtotal level."""
    return [
        name
        for name in by
        if any(name not in grouping_set for grouping_set in levels.values())
    ]


def _level_labels(by: Sequence[str], levels: Levels) -> list[str]:
    """Build SQL expressions for `level` and each dimension, labeling rolled-up dimensions as `(all)`."""
    rolled_up = _rollup_dimensions(by, levels)
    level_conditions = {
        label: all_of(f"_all_{name} = {name not in grouping_set}" for name in rolled_up)
        for label, grouping_set in levels.items()
    }
    label_exprs = {
        name: f"if(_all_{name}, {literal(ALL)}, string({name})) AS {name}"
        for name in rolled_up
    }
    return [
        f"{case_when(level_conditions)} AS level",
        *(label_exprs.get(name, name) for name in by),
    ]


def _evaluate_group(
    group: MeasureGroup,
    measure_names: Sequence[str],
    by: Sequence[str],
    selection: Selection,
    levels: Levels,
) -> DataFrame:
    """Aggregate a group's measures by the `by` dimensions it supports. `_all_<dimension>` flags subtotal rows."""
    keys = [name for name in by if name in group.dimensions]
    filtered_df = group.selected(selection, keys)
    measures = {name: group.measures[name] for name in measure_names}
    entity_keys = [group.per] if group.per else []
    first_pass_exprs = group.per_measures if group.per else measures
    subtotal_flags = {
        f"_all_{name}": f"grouping({name}) = 1"
        for name in _rollup_dimensions(keys, levels)
    }
    if subtotal_flags:
        grouping_sets = dict.fromkeys(
            tuple(name for name in keys if name in grouping_set)
            for grouping_set in levels.values()
        )
        grouped = filtered_df.groupingSets(
            [[*grouping_set, *entity_keys] for grouping_set in grouping_sets],
            *keys,
            *entity_keys,
        )
        result_df = grouped.agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in {**subtotal_flags, **first_pass_exprs}.items()
            )
        )
    else:
        result_df = aggregate(filtered_df, *keys, *entity_keys, **first_pass_exprs)
    return (
        aggregate(result_df, *keys, *subtotal_flags, **measures)
        if group.per
        else result_df
    )


def _join_measures(
    result_df: DataFrame,
    group_df: DataFrame,
    measure_names: Sequence[str],
    null_if_empty: bool,
) -> DataFrame:
    """Left join measures of the same or a coarser grain onto `result_df`."""
    join_keys = [column for column in group_df.columns if column not in measure_names]
    if not join_keys:
        return attach_row(result_df, group_df)
    renamed_df = project(
        group_df, *measure_names, **{f"_key_{key}": key for key in join_keys}
    )
    joined_df = result_df.join(
        renamed_df, F.expr(all_of(f"{key} <=> _key_{key}" for key in join_keys)), "left"
    )
    dtypes = dict(group_df.dtypes)
    fill_exprs = {
        name: (
            name
            if null_if_empty or dtypes[name] == "double"
            else f"CAST(coalesce({name}, 0) AS {dtypes[name]})"
        )
        for name in measure_names
    }
    return project(joined_df, *result_df.columns, **fill_exprs)
