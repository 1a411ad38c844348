"""The marts layer: reports materialized after a load from the warehouse tables and quality check history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from tallyward.clients import duplicates
from tallyward.learning.anomalies import anomaly_scores
from tallyward.market import prices, rates
from tallyward.plans.models import (
    DIM_ADVISOR,
    DIM_CLIENT,
    FCT_HOLDING,
    STG_CLIENTS,
    STG_FX,
    STG_HOLDINGS,
    STG_PRICES,
    Model,
    store_models,
)
from tallyward.portfolio import assets, positions
from tallyward.portfolio.assets import CLIENT_AUM
from tallyward.quality import audits, estimates, history
from tallyward.quality.runner import HISTORY_TABLE
from tallyward.sources.warehouse import Warehouse

CLIENT_AUM_MODEL = Model(CLIENT_AUM, assets.client_aum, (FCT_HOLDING, DIM_CLIENT))


def get_report_models(today: date) -> tuple[Model, ...]:
    """Return the marts that no other mart depends on."""
    return (
        Model(
            "marts.branch_aum_rollup", assets.branch_rollup, (CLIENT_AUM, DIM_ADVISOR)
        ),
        Model("marts.top_clients_per_advisor", assets.top_clients, (CLIENT_AUM,)),
        Model(
            "marts.aum_by_province_and_age",
            partial(assets.by_province_and_age, today=today),
            (CLIENT_AUM, DIM_CLIENT),
        ),
        Model("marts.ticker_exposure", assets.ticker_exposure, (FCT_HOLDING,)),
        Model("marts.position_changes", positions.position_changes, (STG_HOLDINGS,)),
        Model(
            "marts.daily_firm_aum",
            positions.daily_firm_value,
            (STG_HOLDINGS, STG_PRICES, STG_FX),
        ),
        Model(
            "marts.holdings_asof_valuation",
            positions.value_at_latest_close,
            (STG_HOLDINGS, STG_PRICES, STG_FX),
        ),
        Model(
            "marts.approx_distinct_holders", assets.estimated_holders, (STG_HOLDINGS,)
        ),
        Model(
            "marts.approx_value_quantiles", estimates.value_quantiles, (FCT_HOLDING,)
        ),
        Model(
            "marts.duplicate_client_conflicts",
            duplicates.record_conflicts,
            (STG_CLIENTS,),
        ),
        Model(
            "marts.client_near_duplicates", duplicates.near_duplicates, (DIM_CLIENT,)
        ),
        Model(
            "marts.client_identity_clusters",
            duplicates.identity_clusters,
            (DIM_CLIENT,),
        ),
        Model(
            "marts.fx_staleness_by_holding",
            rates.holdings_on_stale_rates,
            (STG_HOLDINGS, STG_FX),
        ),
        Model("marts.price_forward_fill", prices.filled_prices, (STG_PRICES,)),
        Model("marts.price_return_clipping", prices.return_bounds, (STG_PRICES,)),
        Model("marts.price_gap_runs", prices.gap_runs, (STG_PRICES, STG_FX)),
        Model("marts.stale_price_runs", prices.stale_runs, (STG_PRICES,)),
        Model("marts.price_jump_outliers", prices.jump_outliers, (STG_PRICES,)),
        Model(
            "marts.layer_reconciliation",
            audits.reconcile_layers,
            (STG_HOLDINGS, FCT_HOLDING),
        ),
        Model(
            "marts.orphan_exposure", audits.orphan_exposure, (FCT_HOLDING, DIM_CLIENT)
        ),
        Model(
            "marts.currency_misstatement", audits.currency_misstatement, (FCT_HOLDING,)
        ),
        Model(
            "marts.unvalued_holding_causes",
            audits.unvalued_causes,
            (FCT_HOLDING, STG_PRICES),
        ),
        Model(
            "marts.join_fanout_audit",
            audits.join_fanout,
            (STG_HOLDINGS, STG_PRICES, STG_FX),
        ),
        Model(
            "marts.advisor_quality_scorecard",
            partial(audits.advisor_scorecard, today=today),
            (FCT_HOLDING, DIM_CLIENT, DIM_ADVISOR),
        ),
        Model(
            "marts.holding_anomaly_scores", anomaly_scores, (FCT_HOLDING, DIM_CLIENT)
        ),
        Model("marts.dq_run_summary", history.run_summaries, (HISTORY_TABLE,)),
        Model("marts.dq_weekly_trend", history.weekly_trend, (HISTORY_TABLE,)),
        Model("marts.dq_incidents", history.incidents, (HISTORY_TABLE,)),
        Model("marts.dq_count_spikes", history.count_spikes, (HISTORY_TABLE,)),
    )


def build_marts(
    warehouse: Warehouse, today: date, mart_names: Sequence[str] = ()
) -> list[str]:
    """Build all marts, or only ``mart_names`` and their upstream marts, and return the names of the tables written."""
    models_by_name = {
        model.name.removeprefix("marts."): model
        for model in (CLIENT_AUM_MODEL, *get_report_models(today))
    }
    if unknown_names := sorted(set(mart_names) - set(models_by_name)):
        raise ValueError(
            f"there are no marts {unknown_names}; choose from {sorted(models_by_name)}"
        )
    selected = [
        model
        for name, model in models_by_name.items()
        if name in mart_names or not mart_names
    ]
    upstream_models = (
        [CLIENT_AUM_MODEL]
        if any(CLIENT_AUM in (model.name, *model.inputs) for model in selected)
        else []
    )
    report_models = [model for model in selected if model is not CLIENT_AUM_MODEL]
    store_models(warehouse, upstream_models)
    store_models(warehouse, report_models)
    return [model.name for model in upstream_models + report_models]
