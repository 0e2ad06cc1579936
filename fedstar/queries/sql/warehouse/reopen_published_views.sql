-- uses: earlier_kpi_view_totals, refreshed_kpi_view_totals
SELECT 1 AS run, * FROM earlier_kpi_view_totals
UNION ALL
SELECT 2, * FROM refreshed_kpi_view_totals
