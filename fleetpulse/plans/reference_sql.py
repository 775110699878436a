"""DuckDB statements of what the sample, store and dashboard queries return, kept beside the jobs they describe.

Each statement reads the tables as views under their own names; the tests run
it over the same Parquet files and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return (_HERE / f"{name}.sql").read_text()


#: Which statement states the result of which store job.
STORE_STATEMENTS = {
    "upsert_points": "stored_points",
    "point_series": "point_field_series",
    "pivot_fields": "wide_points",
    "threshold_bands": "point_avg_bands",
    "count_per_series": "points_per_series",
    "sum_per_series": "series_totals",
    "last_per_series": "latest_value_per_series",
    "latest_points_per_series": "newest_points_per_series",
    "points_in_range": "avg_points_last_quarter_hour",
    "downsample_mean": "minute_means",
}

#: Which statement states the result of which dashboard panel at the end of the history.
DASHBOARD_STATEMENTS = {
    "breach_count": "breaching_points_last_five_minutes",
    "breach_count_final_only": "breaching_final_points_last_five_minutes",
    "total_processed": "processed_last_five_minutes",
    "total_processed_final_only": "processed_final_last_five_minutes",
    "current_status": "latest_avg_last_minute",
    "current_status_by_host": "latest_avg_per_host_last_minute",
    "recent_data": "newest_points_last_five_minutes",
    "recent_data_by_host": "newest_points_per_host_last_five_minutes",
    "average_trend": "avg_minute_means_last_quarter_hour",
    "min_max_trend": "min_max_minute_means_last_quarter_hour",
}

#: Which statement states the result of which job over the typed sample table.
SAMPLE_STATEMENTS = {
    "window_stats_samples": "sample_minute_stats",
    "host_stats": "sample_host_stats",
    "overall_stats": "sample_overall_stats",
}
