"""Dashboard measures and the star query that evaluates them at any grain.

A measure is either *additive* (a count or sum that can be pre-aggregated and
re-summed) or *derived* (a ratio of additive measures).  Derived measures are
always recomputed from the totals of the grain asked for, never averaged from
finer rows.

``star_query`` evaluates measures over a fact at a grain of fact columns and
dimension attributes, with one-way dimension filters (a filter on a dimension
restricts the facts; facts never filter dimensions).  The fact is first
reduced to its own grouping columns plus the dimension keys needed, so every
dimension join runs on aggregated rows, whatever the dimension's size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.functions import month_start, ratio, to_total_money
from caregrid.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Additive:
    name: str
    partial: Callable[[], Column]   # aggregate over fact rows
    dtype: str = "bigint"

    def merge(self) -> Column:
        """Re-aggregation of partial values (sums of sums / counts)."""
        total = F.sum(self.name)
        if self.dtype == "money":
            return to_total_money(total).alias(self.name)
        return F.coalesce(total, F.lit(0)).cast(self.dtype).alias(self.name)


@dataclass(frozen=True)
class Derived:
    name: str
    compute: Callable[[], Column]
    needs: tuple[str, ...] = field(default_factory=tuple)


def _status(value: str) -> Column:
    return F.col("encounter_status") == value


# Encounter measures (over the encounter fact).
ENCOUNTER_MEASURES: dict[str, Additive | Derived] = {m.name: m for m in [
    Additive("total_encounters", lambda: F.count(F.lit(1))),
    Additive("completed_encounters", lambda: F.count_if(_status("completed"))),
    Additive("no_show_encounters", lambda: F.count_if(_status("no_show"))),
    Derived("no_show_rate", lambda: ratio(F.col("no_show_encounters"), F.col("total_encounters")),
            ("no_show_encounters", "total_encounters")),
    Additive("_actual_minutes", lambda: F.sum("actual_duration_minutes"), "bigint"),
    Derived("completed_care_hours", lambda: F.col("_actual_minutes").cast("double") / F.lit(60.0),
            ("_actual_minutes",)),
    Additive("billed_amount", lambda: F.sum("billed_amount"), "money"),
    Additive("allowed_amount", lambda: F.sum("allowed_amount"), "money"),
    Additive("reimbursement_amount", lambda: F.sum("reimbursement_amount"), "money"),
    Additive("outstanding_amount", lambda: F.sum("outstanding_amount"), "money"),
    Derived("reimbursement_rate", lambda: ratio(F.col("reimbursement_amount"), F.col("allowed_amount")),
            ("reimbursement_amount", "allowed_amount")),
    Additive("denied_claims", lambda: F.count_if(F.col("claim_status") == "denied")),
    Additive("submitted_claims", lambda: F.count_if(F.col("claim_status") != "not_submitted")),
    Derived("denial_rate", lambda: ratio(F.col("denied_claims"), F.col("submitted_claims")),
            ("denied_claims", "submitted_claims")),
]}

# Referral measures (over the referral fact).
REFERRAL_MEASURES: dict[str, Additive | Derived] = {m.name: m for m in [
    Additive("referrals", lambda: F.count(F.lit(1))),
    Additive("intake_scheduled", lambda: F.sum("intake_scheduled_flag")),
    Additive("converted_referrals", lambda: F.sum("converted_flag")),
    Derived("referral_conversion_rate", lambda: ratio(F.col("converted_referrals"), F.col("referrals")),
            ("converted_referrals", "referrals")),
]}


@dataclass(frozen=True)
class DimensionLink:
    """One-way relationship from a fact column to a dimension key."""
    frame: DataFrame
    fact_key: str
    dim_key: str
    attributes: tuple[str, ...]


def star_query(fact: DataFrame, catalog: dict[str, Additive | Derived], measures: list[str],
               by: list[str], dims: list[DimensionLink] | None = None,
               fact_columns: dict[str, Column] | None = None,
               dim_filters: dict[str, Column] | None = None,
               fact_filter: Column | None = None, partials: DataFrame | None = None) -> DataFrame:
    """Evaluate ``measures`` grouped by ``by``.

    ``by`` names fact columns, derived fact columns given in ``fact_columns``
    (e.g. ``month_start``) or attributes of the linked dimensions.
    ``dim_filters`` maps an attribute to a predicate on it: one of a linked
    dimension, or one that the fact carries itself, such as the calendar
    attributes of its date and those of the patient version it was matched to.
    Null passes no filter.
    ``partials`` is the result of another star query on the same fact, with the
    additive measures at a finer grain; it is summed up in place of the fact,
    and the filters are those it was made with.
    Output columns: ``by`` then ``measures`` in the order asked.
    """
    dims = dims or []
    fact_columns = fact_columns or {}
    dim_filters = dim_filters or {}
    needed: list[Additive] = []

    def need(name: str) -> None:
        m = catalog[name]
        if isinstance(m, Derived):
            for n in m.needs:
                need(n)
        elif m not in needed:
            needed.append(m)

    for name in measures:
        need(name)
    if partials is not None:
        return _at_grain(partials, catalog, needed, measures, by)

    dim_attrs = {a: d for d in dims for a in d.attributes}
    used_dims = [d for d in dims if any(a in by or a in dim_filters for a in d.attributes)]
    f = fact if fact_filter is None else fact.where(fact_filter)
    f = f.select("*", *[c.alias(n) for n, c in fact_columns.items()])
    for attribute, predicate in dim_filters.items():
        if attribute not in dim_attrs:
            f = f.where(predicate)
    fine_keys = [b for b in by if b not in dim_attrs] + [d.fact_key for d in used_dims]
    fine_keys = list(dict.fromkeys(fine_keys))
    reduced = f.groupBy(*fine_keys).agg(*[m.partial().alias(m.name) for m in needed])
    for d in used_dims:
        cols = [F.col(d.dim_key).alias(d.fact_key)] + [F.col(a) for a in d.attributes
                                                       if a in by or a in dim_filters]
        dim = d.frame
        for a, pred in dim_filters.items():
            if a in d.attributes:
                dim = dim.where(pred)
        reduced = reduced.join(broadcast_if_small(dim.select(*cols), checked=d.frame), d.fact_key)
    return _at_grain(reduced, catalog, needed, measures, by)


def _at_grain(partials: DataFrame, catalog: dict[str, Additive | Derived], needed: list[Additive],
              measures: list[str], by: list[str]) -> DataFrame:
    """Sum up partial values at a grain and derive the ratios from the totals."""
    total = partials.groupBy(*by).agg(*[m.merge() for m in needed])
    derived = [catalog[name].compute() if isinstance(catalog[name], Derived) else F.col(name) for name in measures]
    return total.select(*by, *[c.alias(name) for name, c in zip(measures, derived)])


def additive_measures(catalog: dict[str, Additive | Derived]) -> list[str]:
    """Names of the measures from which all others of a catalog follow."""
    return [name for name, m in catalog.items() if isinstance(m, Additive)]


def encounter_dims(wh) -> list[DimensionLink]:
    return [
        DimensionLink(wh.dim_clinic_location, "clinic_key", "clinic_key", ("clinic_name", "state", "city")),
        DimensionLink(wh.dim_payer, "payer_key", "payer_key", ("payer_name", "payer_type")),
        DimensionLink(wh.dim_provider, "provider_key", "provider_key", ("specialty", "employment_type")),
    ]


def referral_dims(wh) -> list[DimensionLink]:
    return [DimensionLink(wh.dim_clinic_location, "clinic_key", "clinic_key", ("clinic_name", "state", "city"))]


def encounter_month() -> dict[str, Column]:
    return {"month_start": month_start("encounter_date_key")}


def referral_month() -> dict[str, Column]:
    return {"month_start": month_start("referral_date_key")}
