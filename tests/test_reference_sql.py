"""Every job with reference SQL matches it on the shared test tables,
including the copy with NULLs, repeated rows and repeated keys."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tillbook import jobs
from tillbook.plans import reference_sql as Q

PAIRS = [
    ("report_residual", Q.RESIDUAL_REPORT_SQL),
    ("group_subtotals", Q.RESIDUAL_GROUP_SUBTOTALS_SQL),
    ("drilldown_residual", Q.RESIDUAL_DETAILS_SQL),
    ("residual_amount", Q.RESIDUAL_AMOUNTS_SQL),
    ("cash_card_residual", Q.RESIDUAL_CASH_CARD_SQL),
    ("residual_by_branch_day", Q.RESIDUAL_BY_BRANCH_DAY_SQL),
    ("report_precedence", Q.PRECEDENCE_REPORT_SQL),
    ("precedence_amount", Q.PRECEDENCE_AMOUNTS_SQL),
    ("drilldown_precedence", Q.PRECEDENCE_DETAILS_SQL),
    ("cash_card_precedence", Q.PRECEDENCE_CASH_CARD_SQL),
    ("report_pos_only", Q.POS_ONLY_REPORT_SQL),
    ("pos_only_amount", Q.POS_ONLY_AMOUNTS_SQL),
    ("report_ledger_basic", Q.LEDGER_BASIC_SQL),
    ("report_ledger_branch", Q.LEDGER_BRANCH_SQL),
    ("has_cash_payment", Q.HAS_CASH_PAYMENT_SQL),
    ("no_known_payment", Q.NO_KNOWN_PAYMENT_SQL),
    ("invoice_totals_left", Q.INVOICE_TOTALS_LEFT_SQL),
    ("report_allocation", Q.ALLOCATION_REPORT_SQL),
    ("collection_lines", Q.COLLECTION_LINES_SQL),
    ("cash_card_allocation", Q.ALLOCATION_CASH_CARD_SQL),
    ("credit_balance", Q.CREDIT_BALANCE_SQL),
    ("scan_invoices", Q.SCAN_INVOICES_SQL),
    ("sales_channel", Q.SALES_CHANNEL_SQL),
    ("card_amount", Q.CARD_AMOUNT_SQL),
    ("user_default_branch", Q.USER_DEFAULT_BRANCH_SQL),
    ("invoice_payment_rows", Q.INVOICE_PAYMENT_ROWS_SQL),
    ("entry_references", Q.ENTRY_REFERENCES_SQL),
    ("business_day_range", Q.BUSINESS_DAY_RANGE_SQL),
    ("submitted_only", Q.SUBMITTED_ONLY_SQL),
    ("pos_invoices_only", Q.POS_INVOICES_ONLY_SQL),
    ("one_branch", Q.ONE_BRANCH_SQL),
    ("many_branches", Q.MANY_BRANCHES_SQL),
    ("calendar_range", Q.CALENDAR_RANGE_SQL),
    ("invoice_references", Q.INVOICE_REFERENCES_SQL),
    ("sales_channel_legacy", Q.SALES_CHANNEL_LEGACY_SQL),
    ("cash_by_name", Q.CASH_BY_NAME_SQL),
    ("entry_tender_class", Q.ENTRY_TENDER_CLASS_SQL),
    ("group_label", Q.GROUP_LABEL_SQL),
    ("return_sign", Q.RETURN_SIGN_SQL),
    ("cash_modes", Q.CASH_MODES_SQL),
    ("branch_warehouse", Q.BRANCH_WAREHOUSE_SQL),
    ("mode_types", Q.MODE_TYPES_SQL),
    ("pos_by_mode", Q.POS_BY_MODE_SQL),
    ("entries_by_mode", Q.ENTRIES_BY_MODE_SQL),
    ("entry_rollup", Q.ENTRY_ROLLUP_SQL),
    ("non_cash_paid", Q.NON_CASH_PAID_SQL),
    ("branch_card_amount", Q.BRANCH_CARD_AMOUNT_SQL),
    ("valid_advances", Q.VALID_ADVANCES_SQL),
    ("applied_advances", Q.APPLIED_ADVANCES_SQL),
    ("order_advances", Q.ORDER_ADVANCES_SQL),
    ("distinct_advances", Q.DISTINCT_ADVANCES_SQL),
    ("one_advance_per_entry", Q.ONE_ADVANCE_PER_ENTRY_SQL),
    ("open_advances", Q.OPEN_ADVANCES_SQL),
    ("cash_net_of_change", Q.CASH_NET_OF_CHANGE_SQL),
    ("invoice_tenders", Q.INVOICE_TENDERS_SQL),
    ("allocation_label", Q.ALLOCATION_LABEL_SQL),
    ("positive_lines", Q.POSITIVE_LINES_SQL),
    ("payments_in_scope", Q.PAYMENTS_IN_SCOPE_SQL),
    ("invoice_payments_left", Q.INVOICE_PAYMENTS_LEFT_SQL),
    ("nonzero_details", Q.NONZERO_DETAILS_SQL),
    ("invoice_dual_tenders", Q.INVOICE_DUAL_TENDERS_SQL),
    ("drilldown_pos_only", Q.DRILLDOWN_POS_ONLY_SQL),
    ("report_grand_total", Q.REPORT_GRAND_TOTAL_SQL),
    ("vat_summary", Q.VAT_SUMMARY_SQL),
    ("ledger_totals", Q.LEDGER_TOTALS_SQL),
    ("aggregator_columns", Q.AGGREGATOR_COLUMNS_SQL),
    ("ledger_cash_card", Q.LEDGER_CASH_CARD_SQL),
    ("branch_walkin_split", Q.BRANCH_WALKIN_SPLIT_SQL),
    ("branch_home_cash", Q.BRANCH_HOME_CASH_SQL),
    ("branch_home_card", Q.BRANCH_HOME_CARD_SQL),
    ("branch_home_credit", Q.BRANCH_HOME_CREDIT_SQL),
    ("sort_ledger_by_date", Q.SORT_LEDGER_BY_DATE_SQL),
    ("sort_ledger_by_time", Q.SORT_LEDGER_BY_TIME_SQL),
    ("sort_details", Q.SORT_DETAILS_SQL),
    ("sort_groups", Q.SORT_GROUPS_SQL),
    ("sort_returns_last", Q.SORT_RETURNS_LAST_SQL),
    ("report_tree", Q.REPORT_TREE_SQL),
    ("receipt_lines", Q.RECEIPT_LINES_SQL),
    ("receipt_headline", Q.RECEIPT_HEADLINE_SQL),
    ("ledger_branch_daily_export", Q.LEDGER_BRANCH_DAILY_EXPORT_SQL),
    ("load_sales_invoices", Q.LOAD_SALES_INVOICES_SQL),
    ("load_invoice_payments", Q.LOAD_INVOICE_PAYMENTS_SQL),
    ("load_payment_entries", Q.LOAD_PAYMENT_ENTRIES_SQL),
    ("allocation_by_branch_day", Q.ALLOCATION_BY_BRANCH_DAY_SQL),
    ("daily_closing_summary", Q.DAILY_CLOSING_SUMMARY_SQL),
    ("ledger_branch_totals_by_day", Q.LEDGER_BRANCH_TOTALS_BY_DAY_SQL),
    ("open_advances_aging", Q.OPEN_ADVANCES_AGING_SQL),
    ("closing_reconciliation", Q.CLOSING_RECONCILIATION_SQL),
    ("money_received_by_day", Q.MONEY_RECEIVED_BY_DAY_SQL),
    ("customer_statement", Q.CUSTOMER_STATEMENT_SQL),
    ("overpaid_invoices", Q.OVERPAID_INVOICES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, sf, name, sql):
    folder = data_dir(sf)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)
