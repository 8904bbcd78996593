"""Registry of the jobs available from the command line, keyed by name."""

from ledgermart.history import current_records, employment, transactions, wallets
from ledgermart.models import anomalies, churn, failures, forecast, segments
from ledgermart.network import rank, reach
from ledgermart.plans import charges, dimension_keys, fact
from ledgermart.quality import (
    arrival,
    fact_integrity,
    fanout,
    sampling,
    skipped_rows,
    source_keys,
    tariff_audits,
    values,
)
from ledgermart.reconciliation import fact_totals, matching, operational, settlement
from ledgermart.reports import clients, operations, profit, wallet_activity, wide_table
from ledgermart.sketches import active_wallets, distributions
from ledgermart.sources.declarations import (
    BANK_PAYMENT_TXNS,
    DISBURSEMENT_TXNS,
    TXN_DIM,
)
from ledgermart.streaming.operational import (
    bank_payment_match_job,
    disbursement_fees_job,
)
from ledgermart.streaming.sessions import wallet_sessions_job
from ledgermart.streaming.transactions import hourly_volume_job, latest_status_job

# Each batch job takes ``(spark, source)`` and returns a DataFrame.
JOBS = {
    job.__name__: job
    for job in (
        dimension_keys.txn_dimension_keys,
        fact.fact_collapsed_profit,
        charges.charge_cost_table,
        charges.charge_revenue_table,
        charges.cost_network_fees,
        charges.cost_bill_topup,
        charges.cost_bank_payment,
        charges.cost_sme_deposit,
        charges.revenue_bank_payment,
        charges.revenue_disbursement,
        charges.revenue_atm,
        charges.revenue_direct_fees,
        arrival.source_arrival_lag,
        fact_integrity.fact_foreign_key_check,
        fact_integrity.fact_relationship_check,
        fanout.fanout_cause_audit,
        sampling.audit_sample,
        skipped_rows.late_rows_skipped,
        source_keys.source_catalog_load,
        source_keys.source_reference_check,
        source_keys.source_key_profile,
        tariff_audits.fee_schedule_gaps,
        tariff_audits.rule_coverage,
        tariff_audits.vat_multiplier_audit,
        values.client_json_audit,
        values.fee_text_quarantine,
        values.calendar_gaps,
        current_records.fact_from_current_records,
        employment.employee_open_period_lookup,
        employment.employment_overlaps,
        employment.employment_overlap_counts,
        transactions.txn_latest_version,
        transactions.status_transitions,
        wallets.wallet_as_of_lookup,
        wallets.wallet_history_repair,
        fact_totals.fact_source_reconciliation,
        fact_totals.profit_overstatement_causes,
        matching.p2p_leg_matching,
        matching.atm_reversal_matching,
        matching.double_submission_suspects,
        operational.bank_payment_reconciliation,
        operational.disbursement_reconciliation,
        settlement.interchange_settlement,
        settlement.processing_cost_by_entity,
        settlement.reversed_payment_losses,
        clients.client_monthly_profit,
        clients.employee_activity_share,
        operations.weekday_hour_load,
        operations.commit_latency_percentiles,
        profit.daily_profit_by_type,
        profit.rolling_profit_trend,
        profit.partner_profile_rollup,
        profit.top_wallets_by_profit,
        profit.monthly_vat_statement,
        wallet_activity.wallet_cohort_retention,
        wallet_activity.wallet_month_to_date,
        wallet_activity.wallet_velocity_alerts,
        wide_table.fact_reporting_table,
        active_wallets.approx_active_wallets,
        distributions.approx_amount_quantiles,
        distributions.approx_heavy_wallets,
        rank.wallet_transfer_rank,
        reach.wallet_transfer_groups,
        reach.reversal_exposure_hops,
        anomalies.txn_anomaly_scores,
        churn.wallet_churn_model,
        failures.txn_failure_model,
        forecast.daily_volume_forecast,
        segments.wallet_segments,
    )
}

# Each factory takes one stream per listed table plus a directory, and returns a StreamJob.
STREAM_JOBS = {
    "hourly_volume": (hourly_volume_job, [TXN_DIM]),
    "latest_status": (latest_status_job, [TXN_DIM]),
    "wallet_sessions": (wallet_sessions_job, [TXN_DIM]),
    "bank_payment_matches": (bank_payment_match_job, [TXN_DIM, BANK_PAYMENT_TXNS]),
    "daily_disbursement_fees": (disbursement_fees_job, [DISBURSEMENT_TXNS]),
}
