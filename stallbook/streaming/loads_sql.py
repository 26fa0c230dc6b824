"""DuckDB SQL for the streamed activity rows whose checkout was not booked before their drop."""

from stallbook.plans.common_sql import FAILED, NOT_SHIPPING

STREAM_NEW_REFERENCES_SQL = f"""
WITH bookings AS (
    SELECT external_reference AS booked, DATE '0001-01-01' AS booked_on FROM sales_history
    UNION SELECT external_reference, drop_date FROM activities
          WHERE date_created IS NOT NULL AND NOT {FAILED} AND ({NOT_SHIPPING} OR status = 'refunded')
)
SELECT source_file, row_no, drop_date, operation_id, external_reference, date_created, status, transaction_amount
FROM activities ANTI JOIN bookings ON booked IS NOT DISTINCT FROM external_reference AND booked_on < drop_date
"""
