"""DuckDB SQL for drop folder routing. Steps that decode file contents have no SQL equivalent."""

from stallbook.plans.common_sql import SPANISH_MONTHS, parse_spanish_date

_SPANISH_FILENAME_DATE = parse_spanish_date(
    "file_path", rf"_(\d\d?)_de_({SPANISH_MONTHS})_de_(\d\d\d\d)"
)

DROP_FOLDER_ROUTING_SQL = rf"""
SELECT file_path, file_id, timezone('UTC', modified_at) AS modified_at,
       CASE WHEN contains(file_path, '/') THEN NULL
            WHEN file_path GLOB 'activities-collection*.csv' THEN 'activities'
            WHEN file_path GLOB 'settlement-report*.xlsx' THEN 'settlement'
            WHEN file_path GLOB 'Ventas_CO*.xlsx' THEN 'sales_report'
            WHEN file_path GLOB 'Stock_general_Full*.xlsx' THEN 'stock_full'
            WHEN file_path GLOB 'Inventario MELI (CASA)*.xlsx' THEN 'stock_home'
            WHEN file_path GLOB 'Product_Costs*.xlsx' THEN 'listing_costs' END AS feed,
       CASE feed WHEN 'activities' THEN try_strptime(regexp_extract(file_path, '-(\d{{14}})-', 1), '%Y%m%d%H%M%S')
                 WHEN 'settlement' THEN try_strptime(regexp_extract(file_path, '-(\d{{4}}-\d\d-\d\d?)', 1), '%Y-%m-%d')
                 WHEN 'stock_full' THEN try_strptime(regexp_extract(file_path, '_(\d\d?-\d\d-\d{{4}})_', 1), '%d-%m-%Y')
                 WHEN 'sales_report' THEN {_SPANISH_FILENAME_DATE} END::DATE AS file_date,
       octet_length(content) AS size_bytes
FROM drop_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY drop_files.modified_at DESC, file_id DESC) = 1
"""
