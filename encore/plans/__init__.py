"""Jobs: multi-output reports and one job per named analysis over a folder of tables."""

from encore.plans.reports import (
    ANALYSIS_FOLDERS,
    analysis_report,
    analysis_results,
    chart_data_report,
    clean_listens,
    read_quarantine,
    read_valid_listens,
)
from encore.plans.shared import run_folder, shared_root

__all__ = [
    "ANALYSIS_FOLDERS",
    "analysis_report",
    "analysis_results",
    "chart_data_report",
    "clean_listens",
    "read_quarantine",
    "read_valid_listens",
    "run_folder",
    "shared_root",
]
