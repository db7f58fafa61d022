"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on
the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from datataller.plans import forecast, readings_weather, segments
from datataller.plans import charts as G
from datataller.plans import churn as C
from datataller.plans import customers as P
from datataller.plans import etl as E
from datataller.plans import messages as M
from datataller.plans import readings as R
from datataller.plans import sales as S
from datataller.plans import weather as W
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = {
    "readings_dedup": (R.readings_dedup_job, R.READINGS_DEDUP_SQL),
    "monthly_customer_consumption": (R.monthly_customer_consumption_job, R.MONTHLY_CUSTOMER_CONSUMPTION_SQL),
    "town_month_consumption": (R.town_month_consumption_job, R.TOWN_MONTH_CONSUMPTION_SQL),
    "reading_quality_report": (R.reading_quality_report_job, R.READING_QUALITY_REPORT_SQL),
    "numeric_profile": (R.numeric_profile_job, R.NUMERIC_PROFILE_SQL),
    "energy_summary_report": (R.energy_summary_report_job, R.ENERGY_SUMMARY_REPORT_SQL),
    "energy_breakdown_report": (R.energy_breakdown_report_job, R.ENERGY_BREAKDOWN_REPORT_SQL),
    "customer_consumption_check": (R.customer_consumption_check_job, R.CUSTOMER_CONSUMPTION_CHECK_SQL),
    "city_sales_and_customers": (S.city_sales_and_customers_job, S.CITY_SALES_AND_CUSTOMERS_SQL),
    "sales_latest_versions": (S.sales_latest_versions_job, S.SALES_LATEST_VERSIONS_SQL),
    "sales_validation": (S.sales_validation_job, S.SALES_VALIDATION_SQL),
    "monthly_city_sales": (S.monthly_city_sales_job, S.MONTHLY_CITY_SALES_SQL),
    "sales_moving_average": (S.sales_moving_average_job, S.SALES_MOVING_AVERAGE_SQL),
    "top_products_by_city": (S.top_products_by_city_job, S.TOP_PRODUCTS_BY_CITY_SQL),
    "top_customers": (S.top_customers_job, S.TOP_CUSTOMERS_SQL),
    "sales_preview": (S.sales_preview_job, S.SALES_PREVIEW_SQL),
    "sales_kpi_report": (S.sales_kpi_report_job, S.SALES_KPI_REPORT_SQL),
    "warehouse_load": (S.warehouse_load_job, S.WAREHOUSE_LOAD_SQL),
    "sales_fact_upsert": (S.sales_fact_upsert_job, S.SALES_LATEST_VERSIONS_SQL),
    "meter_readings_load": (R.meter_readings_load_job,
                            "SELECT *, CAST(date_trunc('month', read_at) AS DATE) AS read_month "
                            "FROM (SELECT DISTINCT * FROM meter_readings)"),
}

CASES.update({
    "sales_by_city_series": (G.sales_by_city_series_job, G.SALES_BY_CITY_SERIES_SQL),
    "daily_sales_series": (G.daily_sales_series_job, G.DAILY_SALES_SERIES_SQL),
    "purchases_by_customer_series": (G.purchases_by_customer_series_job, G.PURCHASES_BY_CUSTOMER_SERIES_SQL),
    "consumption_by_month_series": (G.consumption_by_month_series_job, G.CONSUMPTION_BY_MONTH_SERIES_SQL),
    "sales_head_rows": (G.sales_head_rows_job, G.SALES_HEAD_ROWS_SQL),
    "customer_kpi_table": (P.customer_kpi_table_job, P.CUSTOMER_KPI_TABLE_SQL),
    "customers_without_churn_record": (P.customers_without_churn_record_job, P.CUSTOMERS_WITHOUT_CHURN_RECORD_SQL),
    "city_value_quartiles": (P.city_value_quartiles_job, P.CITY_VALUE_QUARTILES_SQL),
    "customer_profile_report": (P.customer_profile_report_job, P.CUSTOMER_PROFILE_REPORT_SQL),
    "churn_rate_by_tenure": (C.churn_rate_by_tenure_job, C.CHURN_RATE_BY_TENURE_SQL),
    "holdout_split": (C.holdout_split_job, C.HOLDOUT_SPLIT_SQL),
    "message_tokens": (M.message_tokens_job, M.MESSAGE_TOKENS_SQL),
    "message_term_counts": (M.message_term_counts_job, M.MESSAGE_TERM_COUNTS_SQL),
    "message_vocabulary": (M.message_vocabulary_job, M.MESSAGE_VOCABULARY_SQL),
    "unlabelled_term_counts": (M.unlabelled_term_counts_job, M.UNLABELLED_TERM_COUNTS_SQL),
    "message_class_model": (M.message_class_model_job, M.MESSAGE_CLASS_MODEL_SQL),
    "message_holdout_predictions": (M.message_holdout_predictions_job, M.MESSAGE_HOLDOUT_PREDICTIONS_SQL),
    "message_classifier_accuracy": (M.message_classifier_accuracy_job, M.MESSAGE_CLASSIFIER_ACCURACY_SQL),
    "message_routing": (M.message_routing_job, M.MESSAGE_ROUTING_SQL),
    "top_terms_by_category": (M.top_terms_by_category_job, M.TOP_TERMS_BY_CATEGORY_SQL),
    "message_volume_by_channel": (M.message_volume_by_channel_job, M.MESSAGE_VOLUME_BY_CHANNEL_SQL),
    "csv_round_trip": (M.csv_round_trip_job, M.CSV_ROUND_TRIP_SQL),
})
CASES.update({
    "weather_refresh": (W.weather_refresh_job, W.WEATHER_REFRESH_SQL),
    "readings_with_weather": (readings_weather.readings_with_weather_job, readings_weather.READINGS_WITH_WEATHER_SQL),
    "consumption_forecast": (forecast.consumption_forecast_job, forecast.CONSUMPTION_FORECAST_SQL),
    "customer_value_segments": (segments.customer_value_segments_job, segments.CUSTOMER_VALUE_SEGMENTS_SQL),
    "support_contact_episodes": (M.support_contact_episodes_job, M.SUPPORT_CONTACT_EPISODES_SQL),
    "customer_overview": (P.customer_overview_job, P.CUSTOMER_OVERVIEW_SQL),
    "sales_history": (S.sales_history_job, S.SALES_HISTORY_SQL),
    "weather_ingest": (W.weather_ingest_job, W.WEATHER_INGEST_SQL),
    "weather_daily_summary": (W.weather_daily_summary_job, W.WEATHER_DAILY_SUMMARY_SQL),
    "weather_hourly_series": (W.weather_hourly_series_job, W.WEATHER_HOURLY_SERIES_SQL),
    "weather_fetch_health": (W.weather_fetch_health_job, W.WEATHER_FETCH_HEALTH_SQL),
    "current_weather_table": (W.current_weather_table_job, W.CURRENT_WEATHER_TABLE_SQL),
    "consumption_etl": (E.consumption_etl_job, E.CONSUMPTION_ETL_SQL),
    "late_reading_lag_histogram": (R.late_reading_lag_histogram_job, R.LATE_READING_LAG_HISTOGRAM_SQL),
    "town_name_variants": (R.town_name_variants_job, R.TOWN_NAME_VARIANTS_SQL),
    "message_confusion_matrix": (M.message_confusion_matrix_job, M.MESSAGE_CONFUSION_MATRIX_SQL),
})


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
