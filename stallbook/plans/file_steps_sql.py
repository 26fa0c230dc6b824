"""DuckDB SQL for the ingestion steps that depend only on file names."""

from stallbook.plans.ingestion_sql import DROP_FOLDER_ROUTING_SQL

FEED_FILES_SQL = f"SELECT file_path, feed, file_date FROM ({DROP_FOLDER_ROUTING_SQL}) WHERE feed IS NOT NULL"

PAYMENT_EXPORT_DATES_SQL = (
    f"SELECT file_path, file_date FROM ({FEED_FILES_SQL}) WHERE feed = 'activities'"
)

SETTLEMENT_EXPORT_DATES_SQL = (
    f"SELECT file_path, file_date FROM ({FEED_FILES_SQL}) WHERE feed = 'settlement'"
)

FULFILMENT_EXPORT_DATES_SQL = (
    f"SELECT file_path, file_date FROM ({FEED_FILES_SQL}) WHERE feed = 'stock_full'"
)

SALES_REPORT_DATES_SQL = (
    f"SELECT file_path, file_date FROM ({FEED_FILES_SQL}) WHERE feed = 'sales_report'"
)

ARCHIVE_KEYS_SQL = f"""
SELECT file_path, strftime(file_date, '%Y%m%d') AS date_key FROM ({FEED_FILES_SQL}) WHERE file_date IS NOT NULL
"""
