"""Ready-made queries over a data folder.

Each function takes a session and the folder holding the Parquet tables
(``balance_ledger.parquet``, ``user_profile.parquet``, ``ledger_lines.parquet``,
``fund_yield.parquet``, ``bank_rates.parquet``), applies the analysis with
its default parameters (overridable by keyword) and returns a lazy DataFrame.
"""
