"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each ``.sql`` file is a standalone query over the raw tables registered as
views under their table names. Tests compare the Spark queries with these
statements on small data; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The statement of ``<name>.sql`` with the shared warehouse CTEs inlined."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    base = resources.files(__package__).joinpath("warehouse_ctes.sql").read_text()
    return text.replace("-- @warehouse_ctes", base)


NAMES = (
    "classify_feed_files", "check_feed_headers", "report_days", "conform_transactions",
    "quarantine_transaction_rows", "transaction_fact", "passport_blacklist", "card_dimension",
    "account_dimension", "client_dimension", "terminal_history", "parse_amounts", "normalize_results",
    "parse_transaction_times", "clean_transaction_ids", "rule_bad_passport", "rule_expired_account",
    "rule_city_change", "rule_amount_probing", "fraud_report", "city_change_pairs", "probing_runs",
    "fraud_report_for_day", "transactions_with_client", "blacklist_matches", "terminal_city_at_event",
    "current_terminals", "client_full_names", "late_transaction_rows", "orphan_transactions",
    "missing_report_days", "blacklisted_clients", "terminal_city_moves", "ignored_transaction_resends",
    "blacklist_new_entries", "pending_feed_files", "feed_load_order", "validate_terminal_snapshots",
    "daily_fraud_counts", "fraud_hits_by_client",
)
