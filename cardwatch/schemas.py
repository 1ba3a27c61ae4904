"""Fixed names, values and table layouts of the warehouse.

Values in this module are part of the stored data format (labels, sentinels,
synonyms, header aliases); they must stay exactly as written.
"""

from __future__ import annotations

import datetime as dt

# Upper bound of an open SCD2 version.
OPEN_END = dt.datetime(5999, 12, 31, 23, 59, 59)
OPEN_END_SQL = "TIMESTAMP_NTZ'5999-12-31 23:59:59'"

# Report labels of the four fraud rules (stored verbatim in event_type):
# expired or blocked passport, operation under an ended contract,
# operations in different cities within an hour, amount probing.
LABEL_BAD_PASSPORT = "Просроченный или заблокированный паспорт"
LABEL_EXPIRED_ACCOUNT = "Операция при недействующем договоре"
LABEL_CITY_CHANGE = "Операции в разных городах в течение часа"
LABEL_AMOUNT_PROBING = "Подбор суммы"

# Operation outcomes mapped to canonical values after upper-casing and trimming.
SUCCESS_WORDS = ("APPROVED", "ACCEPTED", "OK")
REJECT_WORDS = ("DECLINED", "DENIED", "FAILED")
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Ledger states of a file.
LOADED = "DONE"
REFUSED_LATE = "REFUSED: dated before a snapshot already applied"

# Feed names and the whole-name patterns of their files (DDMMYYYY business date).
FEED_TRANSACTIONS = "transactions"
FEED_TERMINALS = "terminals"
FEED_BLACKLIST = "passport_blacklist"
FEED_PATTERNS = {
    FEED_TRANSACTIONS: r"^transactions_(\d{8})\.txt\z",
    FEED_TERMINALS: r"^terminals_(\d{8})\.xlsx\z",
    FEED_BLACKLIST: r"^passport_blacklist_(\d{8})\.xlsx\z",
}

# Required header columns per feed, and aliases that count as the canonical
# name only when the canonical name itself is absent.
REQUIRED_COLUMNS = {
    FEED_TRANSACTIONS: ("trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"),
    FEED_TERMINALS: ("terminal_id", "terminal_type", "terminal_city", "terminal_address"),
    FEED_BLACKLIST: ("passport_num", "entry_dt"),
}
HEADER_ALIASES = {
    FEED_TRANSACTIONS: {"transaction_id": "trans_id", "transaction_date": "trans_date",
                        "amount": "amt", "terminal_id": "terminal"},
    FEED_TERMINALS: {"id": "terminal_id", "type": "terminal_type", "city": "terminal_city",
                     "address": "terminal_address"},
    FEED_BLACKLIST: {"passport": "passport_num", "date": "entry_dt"},
}
# Candidate delimiters of a text feed header, in tie-breaking order.
TEXT_DELIMITERS = (";", ",", "\t", "|")

# Input columns that must hold a value, and the most characters a text column may hold.
REQUIRED_VALUES = {
    "card_transactions": ("trans_id", "trans_date"),
    "terminal_snapshots": ("terminal_id",),
    "blacklist_entries": ("passport_num", "entry_dt"),
    "cards": ("account",),
}
TEXT_WIDTHS = {
    "card_transactions": {"trans_id": 128, "card_num": 64, "oper_type": 64, "oper_result": 32, "terminal": 64},
    "terminal_snapshots": {"terminal_id": 64, "terminal_type": 64, "terminal_city": 128, "terminal_address": 256},
    "blacklist_entries": {"passport_num": 32},
    "cards": {"card_num": 64, "account": 128},
    "accounts": {"account": 128, "client": 128},
    "cardholders": {"client_id": 128, "last_name": 128, "first_name": 128, "patronymic": 128,
                    "passport_num": 32, "phone": 64},
}

# Tracked attributes of the dimensions.
CARD_KEY, CARD_TRACKED = "card_num", ("account_num",)
ACCOUNT_KEY, ACCOUNT_TRACKED = "account_num", ("valid_to", "client")
CLIENT_KEY, CLIENT_TRACKED = "client_id", (
    "last_name", "first_name", "patronymic", "date_of_birth",
    "passport_num", "passport_valid_to", "phone")
TERMINAL_KEY, TERMINAL_TRACKED = "terminal_id", ("terminal_type", "terminal_city", "terminal_address")

# Warehouse table layouts (Spark DDL strings).
FACT_TRANSACTIONS = ("trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
                     "amt decimal(18,2), oper_result string, terminal string")
FACT_BLACKLIST = "passport_num string, entry_dt date"
DIM_CARDS = "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz"
DIM_ACCOUNTS = ("account_num string, valid_to date, client string, "
                "create_dt timestamp_ntz, update_dt timestamp_ntz")
DIM_CLIENTS = ("client_id string, last_name string, first_name string, patronymic string, "
               "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
               "create_dt timestamp_ntz, update_dt timestamp_ntz")
TERMINAL_HISTORY = ("terminal_id string, terminal_type string, terminal_city string, "
                    "terminal_address string, effective_from timestamp_ntz, "
                    "effective_to timestamp_ntz, deleted_flg int")
STG_TRANSACTIONS = ("file_name string, line_no bigint, trans_id string, trans_date timestamp_ntz, "
                    "card_num string, oper_type string, amt decimal(18,2), oper_result string, "
                    "terminal string, raw_trans_id string, raw_trans_date string, reason string, file_dt date")
STG_TERMINALS = ("file_name string, row_no bigint, terminal_id string, terminal_type string, "
                 "terminal_city string, terminal_address string, file_dt date")
STG_BLACKLIST = "file_name string, row_no bigint, passport_num string, entry_dt date, file_dt date"
QUARANTINE_TRANSACTIONS = ("file_name string, line_no bigint, raw_trans_id string, "
                           "raw_trans_date string, reason string, file_dt date")
QUARANTINE_BLACKLIST = ("file_name string, row_no bigint, passport_num string, "
                        "entry_dt timestamp_ntz, reason string, file_dt date")
LOAD_LEDGER = ("source_name string, file_dt date, filename string, "
               "processed_at timestamp_ntz, status string")
LAST_DATES = "source_name string, last_dt date"
REPORT = ("event_dt timestamp_ntz, passport string, fio string, phone string, "
          "event_type string, report_dt timestamp_ntz")
REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
